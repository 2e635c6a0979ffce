"""Backtest: does each customer's next order hold one of their top-n recommendations?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import hit_flags, prefix_success
from basketcast.operators.joins import bounded_broadcast

BASKET_SIZES = list(range(1, 11))


def future_universe_lines(future_lines: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct universe products of each future order, with the earliest day of each."""
    return (
        future_lines.join(bounded_broadcast(universe.select("product_code")), "product_code", "left_semi")
        .groupBy("customer_id", "order_id", "product_code")
        .agg(F.min("day").alias("day"))
    )


def next_order(universe_lines: DataFrame) -> DataFrame:
    """Each customer's earliest future order holding a universe product; ties by order id.

    The smallest (day, order) over lines equals the smallest over orders dated by their
    earliest line, so one pre-aggregated minimum per customer suffices.
    """
    first = universe_lines.groupBy("customer_id").agg(
        F.min(F.struct("day", "order_id")).alias("first")
    )
    return first.select("customer_id", F.col("first.order_id").alias("order_id"), F.col("first.day").alias("day"))


def order_baskets(universe_lines: DataFrame) -> DataFrame:
    """Sorted distinct universe products of each future order (at most the universe size)."""
    return universe_lines.groupBy("customer_id", "order_id").agg(
        F.sort_array(F.collect_set("product_code")).alias("items"),
        F.count_distinct("product_code").cast("int").alias("n_items"),
    )


def recommendation_baskets(ranked: DataFrame, size: int = 10) -> DataFrame:
    """Each customer's first ``size`` recommended products in rank order."""
    top = ranked.where(F.col("rank") <= size)
    return top.groupBy("customer_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "product_code"))), lambda s: s["product_code"]
        ).alias("basket")
    )


def next_order_items(universe_lines: DataFrame) -> DataFrame:
    """Each customer's next order with its day and sorted universe products.

    Each order carries its items into the choice of the first one, so they aren't looked up again.
    """
    orders = universe_lines.groupBy("customer_id", "order_id").agg(F.min("day").alias("day"), F.sort_array(F.collect_set("product_code")).alias("items"))
    return orders.groupBy("customer_id").agg(F.min(F.struct("day", "order_id", "items")).alias("first")).select("customer_id", "first.*")


def evaluation_pairs(universe_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Customers with both a next order and a basket, with the order's items and the basket."""
    return next_order_items(universe_lines).join(baskets, "customer_id").select(
        "customer_id", "order_id", F.col("items").alias("ordered"), F.col("basket").alias("recommended")
    )


def recommendation_hits(pairs: DataFrame, size: int = 10) -> DataFrame:
    """Ten 0/1 flags per evaluated customer; positions beyond the basket miss."""
    return pairs.select("customer_id", hit_flags("ordered", "recommended", size).alias("hits"))


def basket_size_success(hits: DataFrame) -> DataFrame:
    """success_n = 1 when any of the first n recommendations was ordered, n = 1..10."""
    return hits.select(
        "customer_id", *[prefix_success("hits", n).cast("int").alias(f"success_{n}") for n in BASKET_SIZES]
    )


def hit_rate_summary(success: DataFrame) -> DataFrame:
    """Rows 'customers' and 'basket_size_n' with value and accuracy = value / customers."""
    totals = success.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.coalesce(F.sum(f"success_{n}"), F.lit(0)).cast("bigint").alias(f"basket_size_{n}") for n in BASKET_SIZES],
    )
    names = ["customers"] + [f"basket_size_{n}" for n in BASKET_SIZES]
    long = totals.select(
        F.col("customers").alias("_n"),
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for i, m in enumerate(names)])
        ).alias("r"),
    )
    return long.select(
        F.col("r.metric").alias("metric"),
        F.col("r.value").alias("value"),
        F.try_divide(F.col("r.value").cast("double"), F.col("_n").cast("double")).alias("accuracy"),
    )


def backtest(ranked: DataFrame, universe_lines: DataFrame, size: int = 10) -> DataFrame:
    """Hit-rate table of a ranked recommendation table against the next orders."""
    pairs = evaluation_pairs(universe_lines, recommendation_baskets(ranked, size))
    return hit_rate_summary(basket_size_success(recommendation_hits(pairs, size)))


def lift_over_fixed_basket(pairs: DataFrame, basket: list[str], size: int = 10) -> DataFrame:
    """Customers whose next order their own basket hits, and those whom one ``basket`` offered to all hits, by basket size."""
    fixed = F.array(*[F.lit(p) for p in basket]).cast("array<string>")
    hits = pairs.select(hit_flags("ordered", "recommended", size).alias("own"), hit_flags("ordered", fixed, size).alias("fixed"))
    sizes = range(1, size + 1)
    totals = hits.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.coalesce(F.sum(prefix_success(side, n)), F.lit(0)).cast("bigint").alias(f"{side}_{n}") for side in ("own", "fixed") for n in sizes],
    )
    rows = [
        F.struct(F.lit(n).alias("basket_size"), F.col("n").alias("n_customers"), F.col(f"own_{n}").alias("personal_hits"), F.col(f"fixed_{n}").alias("best_seller_hits"))
        for n in sizes
    ]
    return totals.select(F.inline(F.array(*rows))).withColumn("lift", F.try_divide(F.col("personal_hits").cast("double"), F.col("best_seller_hits").cast("double")))


def calibration(scored: DataFrame, next_orders: DataFrame, bands: int = 10) -> DataFrame:
    """Scored products by kind and band of the score, with the share that the customer's next order holds.

    Customers without a next order take no part.
    """
    return calibration_bands(scored.join(next_orders.select("customer_id", "items"), "customer_id"), bands)


def calibration_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """``calibration`` of scored products that come with the ``items`` of their customer's next order.

    Bands are equally wide from 0 to 1 and hold their lower end; the last one also holds 1. Bands without products have no row.
    """
    score = F.round("score", 9)  # as decimals, so that 0.3 is exactly where a band starts
    band = F.least(F.floor(score.cast("decimal(10,9)") * bands), F.lit(bands - 1)).cast("int")
    return (
        scored.groupBy("is_actual", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(score).alias("mean_score"), F.count_if(F.array_contains("items", F.col("product_code"))).alias("n_ordered"))
        .withColumn("ordered_share", F.col("n_ordered") / F.col("n_pairs"))
    )
