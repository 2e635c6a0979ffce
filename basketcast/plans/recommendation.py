"""Recommender job: ranked products per customer and its backtest.

For products a customer bought, the score is the actual order inclusion rate. For the
other rated products, it blends the co-clustering estimate with the customer's content
affinity for the product's trait cluster. The backtest checks each customer's top ten
against the first order after the as-of date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from multiprocessing.pool import AsyncResult, ThreadPool

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import DEFAULT_AS_OF
from basketcast.functions.columns import decay_weight, months_before, score_key, timing_class_from_text
from basketcast.functions.literals import string_array
from basketcast.operators import backtest as bt
from basketcast.operators import coclustering as cc
from basketcast.operators.baskets import customer_histories, order_baskets_of_lines, owners
from basketcast.operators.cleaning import sales_lines, time_decay_weight
from basketcast.operators.content import cluster_order_share, cluster_profile, content_affinity, content_by_cluster, product_clusters
from basketcast.operators.ranking import rank_all
from basketcast.operators.reorder import (
    inclusion_rates,
    order_items,
    product_revenue,
    product_universe,
    top_per_customer,
)
from basketcast.session import checkpoint_dir, keep_partitioned, run_folder
from basketcast.sources.readers import read_product_traits, read_receipt_lines, read_timing_classes, validate_product_traits
from basketcast.sources.schemas import TRAIT_COLUMNS
from basketcast.sources.writers import write_table


@dataclass(frozen=True)
class RecommenderSettings:
    """Options of a recommender run.

    ``daypart`` restricts every step, the backtest included; ``decay`` weights recent
    orders more; ``top_n`` caps predicted rows per customer before they meet the actual
    ones; ``product`` ranks customers for one product; ``timing_class`` keeps customers
    of one predicted timing class.
    """

    as_of: date = DEFAULT_AS_OF
    decay: float = 0.0
    universe_size: int = 125
    daypart: str | None = None
    content_ratio: float = 0.5
    new_only: bool = False
    product: str | None = None
    timing_class: int | None = None
    top_n: int | None = None
    product_cluster_count: int = 10
    customer_groups: int = 3
    product_groups: int = 3
    rounds: int = 20
    seed: int = 0


def scored_classes(spark: SparkSession, path: str) -> DataFrame:
    """Distinct (customer, class) pairs of a scored-customer file read as text.

    Classes are trimmed and read as numbers; rows without a readable 0, 1 or 2 drop out.
    """
    raw = read_timing_classes(spark, path)
    return (
        raw.select(
            F.col("token_primary_account_identifier").alias("customer_id"),
            timing_class_from_text("predicted_cluster").alias("predicted_class"),
        )
        .where(F.col("customer_id").isNotNull() & F.col("predicted_class").isNotNull())
        .distinct()
    )


def customers_of_class(classes: DataFrame, timing_class: int) -> DataFrame:
    return classes.where(F.col("predicted_class") == timing_class).select("customer_id").distinct()


def blend(ratio: float, collaborative: Column, content: Column) -> Column:
    """The score of an unseen product: ``ratio`` is the share of the content score."""
    return F.lit(1.0 - ratio) * collaborative + F.lit(float(ratio)) * content


class Recommender:
    """Lazily built stages of one recommender run over a receipt-line table."""

    def __init__(
        self,
        spark: SparkSession,
        lines_path: str,
        traits_path: str,
        settings: RecommenderSettings | None = None,
        validate: bool = False,
        classes_path: str | None = None,
        keep_lines: bool = True,
    ):
        self.spark = spark
        self.keep_lines = keep_lines
        self.settings = settings or RecommenderSettings()
        self.classes_path = classes_path
        self.raw = read_receipt_lines(spark, lines_path)
        traits = read_product_traits(spark, traits_path)
        self.traits = (
            validate_product_traits(traits)
            if validate
            else traits.select(F.col("child_product_code").alias("product_code"), *TRAIT_COLUMNS)
        )

    def with_settings(self, **changes) -> "Recommender":
        other = object.__new__(Recommender)
        other.spark, other.raw, other.traits, other.classes_path, other.keep_lines = self.spark, self.raw, self.traits, self.classes_path, self.keep_lines
        other.settings = replace(self.settings, **changes)
        if not {"as_of", "daypart"} & set(changes):
            other.__dict__["baskets"] = self.baskets
        return other

    # ---------------------------------------------------------------- lines

    @cached_property
    def clean_lines(self) -> DataFrame:
        """Sales lines, written once as a table bucketed by order, for jobs that need single lines.

        Without ``keep_lines``, for jobs that read them once, they aren't written.
        """
        s = self.settings
        if not self.keep_lines:
            return sales_lines(self.raw, self.traits, s.as_of, s.daypart)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return keep_partitioned(sales_lines(self.raw, self.traits, s.as_of, s.daypart, n), "order_id", partitions=n, dealt=True)

    @cached_property
    def baskets(self) -> DataFrame:
        """Sales lines packed by order, written once as a table bucketed by order.

        The universe, the ratings, the content model and the backtest all read it, so the receipt
        lines are scanned and deduplicated once, and per-order work on it needs no further shuffle.
        """
        s = self.settings
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return keep_partitioned(order_baskets_of_lines(self.raw, self.traits, s.as_of, s.daypart, n), "order_id", partitions=n, dealt=True)

    @cached_property
    def lines(self) -> DataFrame:
        s = self.settings
        return time_decay_weight(self.clean_lines, s.as_of, s.decay)

    @property
    def history(self) -> DataFrame:
        return self.lines.where(F.col("side") == "history")

    @property
    def future(self) -> DataFrame:
        """Products of each order after the as-of date, with their first day in it."""
        return self.baskets.where(~F.col("in_history")).select(
            "customer_id", "order_id", F.inline(F.arrays_zip("products", "days")).alias("product_code", "day")
        )

    # ---------------------------------------------------------------- reorder statistics

    @cached_property
    def revenue(self) -> DataFrame:
        if not self.keep_lines:
            return product_revenue(self.history)
        sold = F.inline(F.arrays_zip("products", "sales")).alias("product_code", "gross_sales")
        return product_revenue(self.baskets.where("in_history").select(sold))

    @cached_property
    def universe(self) -> DataFrame:
        """The best-selling products, kept, as the ratings and the backtest both join them."""
        checkpoint_dir(self.spark)
        return product_universe(self.revenue, self.settings.universe_size).checkpoint()

    @cached_property
    def items(self) -> DataFrame:
        return order_items(self.history)

    @property
    def orders(self) -> DataFrame:
        """The history's orders with their products; an order weighs as much as the line of it that weighs most."""
        s = self.settings
        by_day = [decay_weight(months_before(day, s.as_of), s.decay) for day in ("first_day", "last_day")]
        weight = F.greatest(*by_day) if s.decay else F.lit(1.0)
        return self.baskets.where("in_history").select("customer_id", "order_id", weight.alias("order_weight"), "products")

    @property
    def ordered_products(self) -> DataFrame:
        return self.orders.select("customer_id", "order_id", "order_weight", F.explode("products").alias("product_code"))

    @cached_property
    def order_counts(self) -> DataFrame:
        return self.orders.groupBy("customer_id").agg(F.sum("order_weight").alias("n_orders"))

    @cached_property
    def ratings(self) -> DataFrame:
        return inclusion_rates(self.ordered_products, self.universe, self.order_counts)

    @cached_property
    def rated_products(self) -> list[str]:
        """The universe in code order, as ``histories`` number it; one too large for the collaborative model is cut, and its fit refuses it."""
        return sorted(r["product_code"] for r in self.universe.select("product_code").limit(cc.MOST_PRODUCTS + 1).collect())

    @cached_property
    def histories(self) -> DataFrame:
        """One row per customer with all that both models need of the history, written once, so that no later step shuffles customers."""
        with self._beside(lambda: {r["product_code"]: r["cluster_id"] for r in self.product_clusters.where("cluster_id IS NOT NULL").collect()}) as clusters:
            products = self.rated_products
        rows = customer_histories(self.orders, products, clusters.get(), self.settings.product_cluster_count)
        return write_table(rows, f"{run_folder(self.spark, 'histories')}/customers")

    @property
    def rated_customers(self) -> DataFrame:
        """The histories of customers who bought a product of the universe, with their content scores."""
        return content_by_cluster(self.histories.where(F.size("ratings") > 0))

    @property
    def kept_ratings(self) -> DataFrame:
        """The ratings, read from the customers' histories."""
        product = F.get(F.expr(string_array(self.rated_products)), F.col("item"))
        each = self.histories.select("customer_id", "n_orders", F.inline(F.arrays_zip("ratings", "n_inclusions")))
        return each.select("customer_id", "n_orders", "n_inclusions", F.col("ratings.item").alias("item"), F.col("ratings.rate").alias("rate")).select(
            "customer_id", product.alias("product_code"), "n_orders", "n_inclusions", "rate"
        )

    def reorder_ranking(self, n: int = 10) -> DataFrame:
        return top_per_customer(self.ratings, "rate", n).select("customer_id", "rank", "product_code", "rate")

    # ---------------------------------------------------------------- content model

    @cached_property
    def clustering(self) -> tuple[DataFrame, list[list[float]]]:
        return product_clusters(self.traits, self.settings.product_cluster_count)

    @property
    def product_clusters(self) -> DataFrame:
        return self.clustering[0]

    @property
    def cluster_profile(self) -> DataFrame:
        return cluster_profile(self.traits, self.product_clusters)

    @property
    def cluster_shares(self) -> DataFrame:
        return cluster_order_share(self.histories)

    @cached_property
    def affinity(self) -> DataFrame:
        return content_affinity(self.cluster_shares)

    # ---------------------------------------------------------------- collaborative model

    @cached_property
    def cocluster(self) -> cc.CoclusterModel:
        s = self.settings
        return cc.fit_packed(self.rated_customers, self.rated_products, s.customer_groups, s.product_groups, s.rounds, s.seed)

    @property
    def customer_groups(self) -> DataFrame:
        return cc.customer_clusters(self.cocluster, self.rated_customers)

    def coclusters(self) -> DataFrame:
        """Cluster of every rated customer and product, as (side, id, cluster)."""
        model = self.cocluster
        customers = self.customer_groups.select(F.lit("customer").alias("side"), F.col("customer_id").alias("id"), F.col("customer_cluster").alias("cluster"))
        products = cc.product_clusters_of(model, self.spark).select(F.lit("product").alias("side"), F.col("product_code").alias("id"), F.col("product_cluster").alias("cluster"))
        return customers.unionByName(products)

    @cached_property
    def candidate_estimates(self) -> DataFrame:
        model = self.cocluster
        return cc.candidate_estimates(model, self.customer_groups)

    def unseen_candidates(self) -> DataFrame:
        return cc.unseen_pairs(self.ratings)

    # ---------------------------------------------------------------- blend and rank

    @property
    def candidate_customers(self) -> DataFrame:
        """Each rated customer's co-cluster, mean rate, rated products and content score per trait cluster, in one row."""
        return cc.customer_clusters(self.cocluster, self.rated_customers, ["content_by_cluster"])

    @contextmanager
    def _beside(self, work: Callable[[], object]) -> Iterator[AsyncResult]:
        """Do ``work`` while the block runs, and wait for both: model fits are chains of short jobs that leave cores idle."""
        checkpoint_dir(self.spark)
        with ThreadPool(1) as pool:
            result = pool.apply_async(inheritable_thread_target(self.spark)(work))
            yield result
            result.get()

    def fitting(self) -> AbstractContextManager:
        """Fit the models while the block runs, which must not use this recommender."""
        return self._beside(lambda: self.cocluster)

    @cached_property
    def candidate_products(self) -> DataFrame:
        """Co-cluster, mean rate and trait cluster of every rated product (at most the universe size)."""
        model = self.cocluster
        return cc.product_clusters_of(model, self.spark).join(self.product_clusters.withColumnRenamed("cluster_id", "trait_cluster"), "product_code", "left")

    def _parts_of_score(self, product_cluster: Column, imean: Column, trait_cluster: Column) -> tuple[Column, Column]:
        """The collaborative and the content score of a customer row for a product."""
        model = self.cocluster
        collaborative = cc.estimate(model, F.col("customer_cluster"), F.col("umean"), product_cluster, imean)
        return collaborative, F.coalesce(F.try_element_at("content_by_cluster", trait_cluster + 1), F.lit(0.0))

    def _candidates(self, customers: DataFrame, product: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
        model = self.cocluster
        collaborative, content = self._parts_of_score(F.col("product_cluster"), F.col("imean"), F.col("trait_cluster"))
        return (
            cc.explode_candidates(model, customers, product)
            .join(F.broadcast(self.candidate_products), "product_code")
            .select("customer_id", "product_code", collaborative.alias("collaborative"), content.alias("content"), *carry)
        )

    @cached_property
    def candidate_inputs(self) -> DataFrame:
        """Candidates with their collaborative estimate and content score.

        Content scores are attached to the customer rows (customer-sized join) before the
        candidates are exploded; product-side values come by broadcast.
        """
        return self._candidates(self.candidate_customers)

    def hybrid_scores(self, ratio: float | None = None) -> DataFrame:
        return self.candidate_inputs.withColumn("score", blend(self.settings.content_ratio if ratio is None else ratio, F.col("collaborative"), F.col("content")))

    def _scores(self, ratios: Sequence[float]) -> tuple[list[str], Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]]]:
        """The codes of all rated products, and a function that scores them for batches of customers' histories.

        For each part of a batch it gives that part, which products the customers know, in how many orders, and all scores at each content ratio.
        """
        model = self.cocluster
        products = self.candidate_products.orderBy("product_code").collect()
        codes = [r["product_code"] for r in products]
        group = np.array([r["product_cluster"] for r in products], int)
        imean = np.array([r["imean"] for r in products], float)
        trait = np.array([-1 if r["trait_cluster"] is None else r["trait_cluster"] for r in products], int)
        k = self.settings.product_cluster_count

        def score_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            step = max(1, 500_000 // max(1, len(codes)))
            for batch in batches:
                for at in range(0, len(batch), step):
                    part = batch.slice(at, step)
                    cluster, umean, owner, item, rate = cc.nearest_clusters(model, part)
                    seen, inclusions = np.zeros((len(part), len(codes)), bool), np.zeros((len(part), len(codes)))
                    seen[owner, item], inclusions[owner, item] = True, part["n_inclusions"].flatten().to_numpy()
                    # the last column stays 0, for products without traits
                    content = np.zeros((len(part), k + 1))
                    content[:, :k] = part["content_by_cluster"].flatten().to_numpy().reshape(-1, k)
                    collaborative, content = cc.estimates(model, cluster, umean, group, imean), content[:, trait]
                    scores = [(1.0 - ratio) * collaborative + ratio * content for ratio in ratios]
                    for score in scores:
                        score[owner, item] = rate
                    yield part, seen, inclusions, scores

        return codes, score_parts

    def _customer_rows(self, customers: DataFrame | None) -> DataFrame:
        rows = self.rated_customers if customers is None else self.rated_customers.join(customers, "customer_id", "left_semi")
        return rows.select("customer_id", "umean", "ratings", "content_by_cluster", "n_orders", "n_inclusions")

    def ranked_by_ratio(self, ratios: Sequence[float], n: int | None = 10, customers: DataFrame | None = None, known: bool = True, new: bool = True) -> DataFrame:
        """Every rated product of each customer, known or not, ranked at each content ratio.

        ``rank`` counts all products, ``new_rank`` only those that the customer never ordered. Rows are those with a ``rank`` up to ``n`` (if
        ``known``) and new products with a ``new_rank`` up to ``n`` (if ``new``). A batch of customers is scored and ranked at a time, so
        the many (customer, product) rows are neither shuffled nor sorted.
        """
        rows = self._customer_rows(customers)
        codes, score_parts = self._scores(ratios)
        most = len(codes) if n is None else n

        def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, n_codes = pa.array(codes, pa.string()), len(codes)
            for part, seen, inclusions, scores in score_parts(batches):
                for ratio, score in zip(ratios, scores):
                    # by score (nine places), then known products first, then by code, in one number
                    place = np.sort((2 * np.rint(-1e9 * score).astype(np.int64) + ~seen) * n_codes + np.arange(n_codes), axis=1)
                    unseen, item = place // n_codes % 2 == 1, place % n_codes
                    new_rank = np.cumsum(unseen, axis=1, dtype=np.int32)
                    kept = new & unseen & (new_rank <= most)
                    kept[:, :most] |= known
                    row, at = np.nonzero(kept)
                    item, unseen, new_rank = item[row, at], unseen[row, at], new_rank[row, at]
                    columns = [
                        part["customer_id"].take(pa.array(row)), pa.array(np.full(len(row), float(ratio))), names.take(pa.array(item)),
                        pa.array(part["n_orders"].to_numpy()[row], mask=unseen), pa.array(inclusions[row, item], mask=unseen), pa.array(score[row, item]),
                        pa.array((~unseen).astype(np.int32)), pa.array((at + 1).astype(np.int32)), pa.array(new_rank, mask=~unseen),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["customer_id", "content_ratio", "product_code", "n_orders", "n_inclusions", "score", "is_actual", "rank", "new_rank"])

        return rows.mapInArrow(
            rank, "customer_id string, content_ratio double, product_code string, n_orders double, n_inclusions double, score double, is_actual int, rank int, new_rank int"
        )

    def best_unseen(self, ratio: float, n: int | None, customers: DataFrame | None = None) -> DataFrame:
        """The ``n`` best unseen products (or all) of each customer, ranked."""
        return self.ranked_by_ratio([ratio], n, customers, known=False).drop("content_ratio", "rank").withColumnRenamed("new_rank", "rank")

    def all_ranked(self, ratio: float, n: int | None = None, customers: DataFrame | None = None) -> DataFrame:
        """The ``n`` best rated products (or all) of each customer, known or not, ranked."""
        return self.ranked_by_ratio([ratio], n, customers, new=False).drop("content_ratio", "new_rank")

    def score_totals(self, customers: DataFrame | None = None) -> DataFrame:
        """The sum of all customers' scores for each rated product, known or not."""
        rows = self._customer_rows(customers)
        codes, score_parts = self._scores([self.settings.content_ratio])

        def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(codes))
            n = 0
            for part, _, _, (score,) in score_parts(batches):
                totals, n = totals + score.sum(axis=0), n + len(part)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.string()), pa.array(totals)], ["product_code", "score"])

        return rows.mapInArrow(add_up, "product_code string, score double").groupBy("product_code").agg(F.sum("score").alias("score"))

    def top_predictions(self, n: int = 10, ratio: float | None = None) -> DataFrame:
        best = self.best_unseen(self.settings.content_ratio if ratio is None else ratio, n)
        return best.select("customer_id", "rank", "product_code", "score")

    def union_actual_predicted(self, ratio: float | None = None, n: int | None = None, customers: DataFrame | None = None) -> DataFrame:
        """Actual and predicted rows, of each customer at most the ``n`` best predicted ones; only of ``customers`` if given."""
        s = self.settings
        ratio = s.content_ratio if ratio is None else ratio
        limits = [x for x in (n, s.top_n) if x is not None]
        known = self.kept_ratings if customers is None else self.kept_ratings.join(customers, "customer_id", "left_semi")
        if s.product is not None:  # one product's audience is every customer
            known = known.where(F.col("product_code") == F.lit(s.product))
            rows = self.candidate_customers if customers is None else self.candidate_customers.join(customers, "customer_id", "left_semi")
            predicted = self._candidates(rows, s.product).withColumn("score", blend(ratio, F.col("collaborative"), F.col("content")))
        elif limits:
            predicted = self.best_unseen(ratio, min(limits), customers)
        else:
            predicted = self.hybrid_scores(ratio)
            if customers is not None:
                predicted = self._candidates(self.candidate_customers.join(customers, "customer_id", "left_semi")).withColumn(
                    "score", blend(ratio, F.col("collaborative"), F.col("content"))
                )
        actual = known.select("customer_id", "product_code", "n_orders", "n_inclusions", F.col("rate").alias("score"), F.lit(1).alias("is_actual"))
        none = F.lit(None).cast("double")
        return actual.unionByName(predicted.select("customer_id", "product_code", none.alias("n_orders"), none.alias("n_inclusions"), "score", F.lit(0).alias("is_actual")))

    def scored_with(self, customers: DataFrame) -> DataFrame:
        """Every rated product of ``customers`` (one row each) with its score, beside the other columns of that row.

        They meet the customer rows before products are listed, so the many (customer, product) rows are never joined.
        """
        carry = [c for c in customers.columns if c != "customer_id"]
        actual = self.kept_ratings.join(customers, "customer_id").select("product_code", F.col("rate").alias("score"), F.lit(1).alias("is_actual"), *carry)
        predicted = self._candidates(self.candidate_customers.join(customers, "customer_id"), carry=carry)
        score = blend(self.settings.content_ratio, F.col("collaborative"), F.col("content"))
        return actual.unionByName(predicted.select("product_code", score.alias("score"), F.lit(0).alias("is_actual"), *carry))

    def recommendations(self, ratio: float | None = None, n: int | None = None, customers: DataFrame | None = None) -> DataFrame:
        """Ranked recommendations under every option of the settings; with ``customers``, only theirs.

        Customers are chosen before candidates are made, and never before the models are fitted.
        """
        s = self.settings
        if s.timing_class is not None:
            # the scored-customer file is needed only when a class is asked for
            if self.classes_path is None:
                raise ValueError("a timing class filter needs the scored-customer file (classes_path)")
            of_class = customers_of_class(scored_classes(self.spark, self.classes_path), s.timing_class)
            customers = of_class if customers is None else of_class.join(customers, "customer_id", "left_semi")
        limits = [x for x in (n, s.top_n) if x is not None]
        if s.product is None and s.new_only:
            ranked = self.best_unseen(s.content_ratio if ratio is None else ratio, min(limits, default=None), customers)
            return ranked if s.timing_class is None else ranked.withColumn("predicted_class", F.lit(s.timing_class))
        if s.product is None and s.top_n is None:
            ranked = self.all_ranked(s.content_ratio if ratio is None else ratio, n, customers)
            return ranked if s.timing_class is None else ranked.withColumn("predicted_class", F.lit(s.timing_class))
        rows = self.union_actual_predicted(ratio, n, customers)
        if s.new_only:
            rows = rows.where(F.col("is_actual") == 0)
        if s.product is not None:
            ranked = rank_all(rows, score_key("score").desc(), F.col("customer_id").asc()).withColumn("rank", F.col("rank").cast("int"))
            ranked = ranked if n is None else ranked.where(F.col("rank") <= n)
        else:
            ranked = top_per_customer(rows, "score", n, [F.col("is_actual").desc()])
        return ranked if s.timing_class is None else ranked.withColumn("predicted_class", F.lit(s.timing_class))

    def class_targeted(self, classes: DataFrame, timing_class: int) -> DataFrame:
        """Recommendations of customers whose scored class is ``timing_class``, with that class attached."""
        return self.recommendations(customers=customers_of_class(classes, timing_class)).withColumn("predicted_class", F.lit(timing_class))

    # ---------------------------------------------------------------- backtest

    @cached_property
    def future_universe_lines(self) -> DataFrame:
        return bt.future_universe_lines(self.future, self.universe)

    def backtest(self, ranked: DataFrame) -> DataFrame:
        if self.settings.product is not None:
            raise ValueError("the backtest does not run in single-product mode")
        return bt.backtest(ranked, self.future_universe_lines)
