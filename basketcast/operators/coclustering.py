"""Collaborative side of the recommender: co-clustering of customers and products.

The model follows George and Merugu, "A Scalable Collaborative Filtering Framework Based
on Co-clustering" (ICDM 2005). For customer u in cluster g and product i in cluster h,

    estimate = mean(g, h) + (mean(u) - mean(g)) + (mean(i) - mean(h)),

every mean taken over observed ratings, an empty cluster taking the global mean. Each
round moves every customer, then every product, to the cluster whose estimates give the
least squared error on its ratings.

Layout: each customer's ratings (at most the universe size) are packed into one array once
and written. Products are bounded by the universe size, so product means and product
clusters are small driver-side maps that go to the tasks with each round. One Spark job per round
computes the new customer clusters, a batch of customers at a time, with no join or regrouping, and
pre-aggregates the per (product, customer cluster) sums that the product step and the next round's
means need. The lineage does not grow between rounds: each round's plan is the written table and one step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.literals import double_array, nested_double_array, string_array
from basketcast.operators.baskets import lists_of
from basketcast.session import run_folder

log = logging.getLogger(__name__)

#: Products that a model may have: their means travel to the driver, and each customer's ratings are one row.
MOST_PRODUCTS = 20_000


@dataclass
class CoclusterModel:
    k_users: int
    k_items: int
    global_mean: float
    item_mean: dict[str, float]
    item_cluster: dict[str, int]
    # customer step of the last round: offsets per customer cluster and per product
    user_offsets: list[float]
    user_terms: dict[str, list[float]]
    # final means
    cocluster_mean: list[list[float]]
    user_cluster_mean: list[float]
    item_cluster_mean: list[float]
    rounds: int


def _means(stats: dict[tuple[str, int], tuple[int, float]], item_cluster: dict[str, int], ku: int, ki: int, gmean: float):
    n = [[0] * ki for _ in range(ku)]
    s = [[0.0] * ki for _ in range(ku)]
    for (p, g), (cnt, total) in stats.items():
        h = item_cluster[p]
        n[g][h] += cnt
        s[g][h] += total
    co = [[s[g][h] / n[g][h] if n[g][h] else gmean for h in range(ki)] for g in range(ku)]
    nu = [sum(n[g]) for g in range(ku)]
    cu = [sum(s[g]) / nu[g] if nu[g] else gmean for g in range(ku)]
    ni = [sum(n[g][h] for g in range(ku)) for h in range(ki)]
    ci = [sum(s[g][h] for g in range(ku)) / ni[h] if ni[h] else gmean for h in range(ki)]
    return co, cu, ci


def _user_step_params(co, cu, ci, item_mean, item_cluster, ku):
    # est_g(u, p) = umean - cu[g] + co[g][h(p)] + imean(p) - ci[h(p)]
    terms = {p: [co[g][item_cluster[p]] + item_mean[p] - ci[item_cluster[p]] for g in range(ku)] for p in item_mean}
    return list(cu), terms


def _flat_ratings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mean rates of a batch of packed customers; then customer number, item and rate of all their ratings in a row."""
    ratings = batch.column(batch.schema.get_field_index("ratings"))
    item, rate = ratings.flatten().flatten()
    owner = np.repeat(np.arange(len(batch)), pc.list_value_length(ratings).to_numpy(zero_copy_only=False))
    umean = batch.column(batch.schema.get_field_index("umean"))
    return umean.to_numpy(zero_copy_only=False), owner, item.to_numpy(zero_copy_only=False), rate.to_numpy(zero_copy_only=False)


def _nearest_groups(umean: np.ndarray, owner: np.ndarray, item: np.ndarray, rate: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Each customer's cluster with the least squared error over the ratings (nine places; ties to the lower).

    ``terms`` holds, for every customer cluster, each item's part of the estimate, ``offsets`` the customer-cluster means.
    """
    away = rate - umean[owner]
    errors = [np.bincount(owner, (away + offset - by_item[item]) ** 2, len(umean)) for offset, by_item in zip(offsets, terms)]
    return np.argmin(np.round(errors, 9), axis=0)


def _packed(ratings: DataFrame, products: list[str]) -> DataFrame:
    """One row per customer: the mean rate and the ratings as (item, rate), where items number the sorted products."""
    numbers = ratings.sparkSession.range(1).select(F.posexplode(F.expr(string_array(products))).alias("item", "product_code"))
    path = f"{run_folder(ratings.sparkSession, 'packed-ratings')}/customers"
    (
        ratings.join(F.broadcast(numbers), "product_code")
        .groupBy("customer_id")
        .agg(F.avg(F.col("rate").cast("double")).alias("umean"), F.sort_array(F.collect_list(F.struct("item", F.col("rate").cast("double").alias("rate")))).alias("ratings"))
        .write.parquet(path)
    )
    return ratings.sparkSession.read.parquet(path)


def _round_sums(kept: DataFrame, offsets: list[float], terms: list[list[float]], item_means: list[float]) -> DataFrame:
    """One round's customer step, and what the product step needs of it: per item and new customer cluster the number
    of ratings, their sum, and the sums of what customer and item means leave of them (also squared).

    Each task adds up its own customers' ratings, so it returns at most a row per item and cluster.
    """
    by_group, n_items, k = np.array(terms).reshape(-1, len(offsets)).T, len(item_means), len(offsets)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, n_items * k))
        for batch in batches:
            umean, owner, item, rate = _flat_ratings(batch)
            group = _nearest_groups(umean, owner, item, rate, np.array(offsets), by_group)[owner]
            away = rate - umean[owner] + np.array(offsets)[group] - np.array(item_means)[item]
            for total, values in zip(totals, (None, rate, away, away * away)):
                total += np.bincount(item * k + group, values, n_items * k)
        used = np.flatnonzero(totals[0])
        columns = [(used // k).astype(np.int32), (used % k).astype(np.int32), totals[0][used].astype(np.int64), *totals[1:, used]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "g", "n", "s", "s1", "s2"])

    return kept.select("umean", "ratings").mapInArrow(add_up, "item int, g int, n long, s double, s1 double, s2 double")


def fit_coclustering(ratings: DataFrame, k_users: int = 3, k_items: int = 3, rounds: int = 20, seed: int = 0) -> tuple[CoclusterModel, DataFrame]:
    """Fit the co-clustering on (customer_id, product_code, rate) rows.

    Returns the model and the packed ratings (customer_id, umean, ratings), written once, so every round
    plans against a short lineage.
    """
    products = sorted(r["product_code"] for r in ratings.select("product_code").distinct().limit(MOST_PRODUCTS + 1).collect())
    _check_products(products)
    kept = _packed(ratings, products)
    return fit_packed(kept, products, k_users, k_items, rounds, seed), kept


def _check_products(products: list[str]) -> None:
    if len(products) > MOST_PRODUCTS:
        raise ValueError(f"co-clustering takes at most {MOST_PRODUCTS} products; choose a smaller universe")


def fit_packed(kept: DataFrame, products: list[str], k_users: int = 3, k_items: int = 3, rounds: int = 20, seed: int = 0) -> CoclusterModel:
    """Fit the co-clustering on customer rows (customer_id, umean, ratings), whose items number the sorted ``products``; each has a rating."""
    _check_products(products)

    def product_sums(sums: DataFrame) -> dict[tuple[str, int], tuple]:
        """Number and sum of the rates (and further sums) per product and customer cluster."""
        rows = sums.groupBy("item", "g").agg(*[F.sum(c).alias(c) for c in sums.columns[2:]]).collect()
        return {(products[r["item"]], r["g"]): tuple(r[2:]) for r in rows}

    start = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("customer_id")), F.lit(k_users)).cast("int")
    first = product_sums(kept.select(start.alias("g"), F.explode("ratings").alias("r")).select("r.item", "g", F.lit(1).alias("n"), F.col("r.rate").alias("s")))
    total_n = sum(n for n, _ in first.values())
    gmean = (sum(total for _, total in first.values()) / total_n) if total_n else 0.0
    stats = first
    by_item: dict[str, list[tuple]] = {}
    for (p, _), found in first.items():
        by_item.setdefault(p, []).append(found)
    item_mean = {p: sum(total for _, total in by_item[p]) / sum(n for n, _ in by_item[p]) for p in products}
    codes = kept.sparkSession.range(1).select(F.explode(F.expr(string_array(products))).alias("product_code"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("product_code")), F.lit(k_items)).cast("int")
    item_cluster = {r["product_code"]: r["h0"] for r in codes.select("product_code", start.alias("h0")).collect()}

    offsets, terms = [0.0] * k_users, {p: [0.0] * k_users for p in item_mean}
    done = 0
    previous = None
    for _ in range(rounds):
        co, cu, ci = _means(stats, item_cluster, k_users, k_items, gmean)
        offsets, terms = _user_step_params(co, cu, ci, item_mean, item_cluster, k_users)
        # the customer step picks each row's cluster; its ratings then go on to the product step
        sums = product_sums(_round_sums(kept, offsets, [terms[p] for p in products], [item_mean[p] for p in products]))
        done += 1
        log.debug("co-clustering round %d", done)
        new_cluster = {}
        per_product: dict[str, list] = {}
        for (p, g), (n, _, s1, s2) in sums.items():
            per_product.setdefault(p, []).append((g, n, s1, s2))
        for p in item_mean:
            best, best_err = 0, None
            for h in range(k_items):
                err = 0.0
                for g, n, s1, s2 in per_product.get(p, []):
                    b = co[g][h] - ci[h]
                    err += s2 - 2.0 * b * s1 + n * b * b
                err = round(err, 9)
                if best_err is None or err < best_err:
                    best, best_err = h, err
            new_cluster[p] = best
        stats = {key: values[:2] for key, values in sums.items()}
        snapshot = (tuple(sorted(stats.items())), tuple(sorted(new_cluster.items())))
        item_cluster = new_cluster
        if snapshot == previous:
            break
        previous = snapshot

    co, cu, ci = _means(stats, item_cluster, k_users, k_items, gmean)
    return CoclusterModel(
        k_users=k_users, k_items=k_items, global_mean=gmean, item_mean=item_mean, item_cluster=item_cluster,
        user_offsets=offsets, user_terms=terms, cocluster_mean=co, user_cluster_mean=cu, item_cluster_mean=ci, rounds=done,
    )


def nearest_clusters(model: CoclusterModel, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The final cluster and the mean rate of each customer row; then customer number, item and rate of all their ratings in a row."""
    terms = np.array([model.user_terms[p] for p in sorted(model.item_mean)]).reshape(-1, model.k_users).T
    umean, owner, item, rate = _flat_ratings(batch)
    return _nearest_groups(umean, owner, item, rate, np.array(model.user_offsets), terms).astype(np.int32), umean, owner, item, rate


def customer_clusters(model: CoclusterModel, kept: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Final customer clusters with each customer's mean rating and rated products, and the columns ``carry`` of ``kept``."""
    products = sorted(model.item_mean)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(products, pa.string())
        for batch in batches:
            group, umean, owner, item, _ = nearest_clusters(model, batch)
            rated = lists_of(owner, names.take(pa.array(item)), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(group), pa.array(umean), rated, *batch.columns[3:]], ["customer_id", "customer_cluster", "umean", "rated", *carry])

    key, *others = (f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("customer_id", *carry))
    return kept.select("customer_id", "umean", "ratings", *carry).mapInArrow(assign, ", ".join([key, "customer_cluster int, umean double, rated array<string>", *others]))


def product_clusters_of(model: CoclusterModel, spark) -> DataFrame:
    """Cluster and mean rating of every rated product (at most the universe size)."""
    rows = [(p, int(model.item_cluster[p]), float(model.item_mean[p])) for p in sorted(model.item_mean)]
    return spark.createDataFrame(rows, "product_code string, product_cluster int, imean double")


def estimate(model: CoclusterModel, customer_cluster: Column, umean: Column, product_cluster: Column, imean: Column) -> Column:
    """Clipped estimate of a (customer, product) rating from the fitted means."""
    co = F.expr(nested_double_array(model.cocluster_mean))
    cu = F.expr(double_array(model.user_cluster_mean))
    ci = F.expr(double_array(model.item_cluster_mean))
    raw = (
        F.element_at(F.element_at(co, customer_cluster + 1), product_cluster + 1)
        + (umean - F.element_at(cu, customer_cluster + 1))
        + (imean - F.element_at(ci, product_cluster + 1))
    )
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def estimates(model: CoclusterModel, customer_cluster: np.ndarray, umean: np.ndarray, product_cluster: np.ndarray, imean: np.ndarray) -> np.ndarray:
    """``estimate`` for every customer (rows) and product (columns) at once."""
    co, cu, ci = (np.array(x) for x in (model.cocluster_mean, model.user_cluster_mean, model.item_cluster_mean))
    return np.clip(co[customer_cluster][:, product_cluster] + (umean - cu[customer_cluster])[:, None] + (imean - ci[product_cluster]), 0.0, 1.0)


def explode_candidates(model: CoclusterModel, customers: DataFrame, product: str | None = None) -> DataFrame:
    """One row per unrated product of each customer row (at most the universe size each), or only for ``product``.

    ``customers`` needs ``rated``; its other columns are carried along.
    """
    products = F.expr(string_array([p for p in sorted(model.item_mean) if product in (None, p)]))
    keep = [c for c in customers.columns if c != "rated"]
    return customers.select(*keep, F.explode(F.array_except(products, F.col("rated"))).alias("product_code"))


def candidate_estimates(model: CoclusterModel, clusters: DataFrame) -> DataFrame:
    """Every unseen (customer, rated product) pair with its clipped estimate.

    Candidates come from exploding, per customer, the rated products the customer has not
    rated, so no cross or anti join is needed; product-side values come from a broadcast
    join with the (universe-bounded) product table.
    """
    products = F.broadcast(product_clusters_of(model, clusters.sparkSession))
    return (
        explode_candidates(model, clusters.select("customer_id", "customer_cluster", "umean", "rated"))
        .join(products, "product_code")
        .select(
            "customer_id",
            "product_code",
            "customer_cluster",
            "product_cluster",
            estimate(model, F.col("customer_cluster"), F.col("umean"), F.col("product_cluster"), F.col("imean")).alias("estimate"),
        )
    )


def unseen_pairs(ratings: DataFrame) -> DataFrame:
    """Every (rated customer, rated product) pair without a rating.

    The rated products are at most the universe size; each customer's unrated ones are
    exploded from that list, so no cross or anti join is needed.
    """
    products = sorted(r["product_code"] for r in ratings.select("product_code").distinct().collect())
    rated = ratings.groupBy("customer_id").agg(F.collect_list("product_code").alias("rated"))
    return rated.select("customer_id", F.explode(F.array_except(F.expr(string_array(products)), F.col("rated"))).alias("product_code"))
