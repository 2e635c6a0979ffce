"""Reorder statistics: weighted order counts, product inclusions, the universe and rates.

All per-order work runs on lines partitioned by (customer, order); orders are small, so
no task holds a heavy customer's whole history. Per-customer and
per-product totals are sums, which Spark pre-aggregates before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import score_key
from basketcast.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from basketcast.operators.ranking import rank_all


def order_items(weighted_lines: DataFrame) -> DataFrame:
    """One row per (customer, order, product) with the order's weight.

    An order's weight is the largest weight among all of its lines, whatever the product.
    Lines hash-partitioned by order, as the recommender keeps them, need no
    shuffle here: the grouping and the per-order window both fit that partitioning.
    """
    by_order = Window.partitionBy("order_id", "customer_id")  # numbers first, as they sort faster than texts
    return (
        weighted_lines.groupBy("customer_id", "order_id", "product_code")
        .agg(F.max("weight").alias("line_weight"), F.min("day").alias("day"))
        .withColumn("order_weight", F.max("line_weight").over(by_order))
        .drop("line_weight")
    )


def weighted_order_count(items: DataFrame) -> DataFrame:
    """Sum of order weights over each customer's distinct orders."""
    orders = items.groupBy("customer_id", "order_id").agg(F.max("order_weight").alias("w"))
    return orders.groupBy("customer_id").agg(F.sum("w").alias("n_orders"))


def weighted_product_inclusions(items: DataFrame) -> DataFrame:
    """Sum of order weights over the distinct orders holding each product."""
    return items.groupBy("customer_id", "product_code").agg(
        F.sum("order_weight").alias("n_inclusions")
    )


def product_revenue(history_lines: DataFrame) -> DataFrame:
    """History gross sales per product; nulls ignored, 0 when all are null."""
    return history_lines.groupBy("product_code").agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("gross_sales")
    )


def product_universe(revenue: DataFrame, size: int = 125) -> DataFrame:
    """The ``size`` products with the highest sales (compared to the cent), ties by code.

    ``orderBy().limit()`` runs as a top-k per partition, so the product table is never
    sorted in one place; the ranked result holds at most ``size`` rows. A universe too large for one task is ranked by ranges.
    """
    order = [F.round("gross_sales", 2).desc(), F.col("product_code").asc()]
    if size > BROADCAST_ROW_LIMIT:
        ranked = rank_all(revenue, *order).where(F.col("rank") <= size)
    else:
        ranked = revenue.orderBy(*order).limit(size).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_code", "gross_sales")


def inclusion_rates(items: DataFrame, universe: DataFrame, order_counts: DataFrame | None = None) -> DataFrame:
    """Rated pairs: each universe product a customer bought, with its inclusion rate.

    ``universe`` is broadcast if it is small. ``order_counts`` are those of ``items``, if they are known.
    """
    inclusions = weighted_product_inclusions(
        items.join(bounded_broadcast(universe.select("product_code")), "product_code", "left_semi")
    )
    return (
        inclusions.join(weighted_order_count(items) if order_counts is None else order_counts, "customer_id")
        .select(
            "customer_id",
            "product_code",
            "n_orders",
            "n_inclusions",
            (F.col("n_inclusions") / F.col("n_orders")).alias("rate"),
        )
    )


def top_per_customer(
    df: DataFrame, score: str, n: int | None = 10, extra_order: list | None = None
) -> DataFrame:
    """Rank each customer's rows by score (nine places) descending, then product code.

    ``extra_order`` adds tie-breaks between the score and the product code. ``n=None``
    ranks every row; otherwise ranks 1..n are kept, which Spark runs as a per-group limit.
    """
    order = [score_key(score).desc()] + list(extra_order or []) + [F.col("product_code").asc()]
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)).cast("int")
    )
    return ranked if n is None else ranked.where(F.col("rank") <= n)
