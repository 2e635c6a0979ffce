"""Timing features: recency, revenue, frequency, purchase-gap lags and the next-purchase label.

Every feature follows from one table of (customer, day) totals, built with a single
pre-aggregated shuffle of the purchase lines. Per-customer windows then run over purchase
days, whose number per customer is bounded by the date span, never over raw lines.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import NEVER_RETURNS_GAP, timing_label


def daily_totals(purchase_lines: DataFrame) -> DataFrame:
    """One row per (customer, day, side): line count and revenue (price x quantity)."""
    revenue = F.col("price") * F.col("quantity")
    return purchase_lines.groupBy("customer_id", "day", "side").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(revenue).alias("revenue"),
    )


def purchase_days(daily: DataFrame) -> DataFrame:
    """History purchase days with the number of lines bought that day."""
    return daily.where(F.col("side") == "history").select("customer_id", "day", "n_lines")


def purchase_date_bounds(daily: DataFrame) -> DataFrame:
    """Last history day and first future day of each customer with history."""
    hist = F.col("side") == "history"
    return (
        daily.groupBy("customer_id")
        .agg(
            F.max(F.when(hist, F.col("day"))).alias("last_purchase"),
            F.min(F.when(~hist, F.col("day"))).alias("first_next"),
        )
        .where(F.col("last_purchase").isNotNull())
    )


def next_purchase_gap(bounds: DataFrame) -> DataFrame:
    """Days from the last history purchase to the first later one; 999 if none."""
    return bounds.select(
        "customer_id",
        F.coalesce(F.datediff("first_next", "last_purchase"), F.lit(NEVER_RETURNS_GAP)).cast("int").alias("next_purchase_day"),
    )


def timing_labels(gaps: DataFrame, soon: int = 20, later: int = 50) -> DataFrame:
    """Timing class of each history customer: 2 soonest, 1 middle, 0 late or never."""
    return gaps.select("customer_id", "next_purchase_day", timing_label("next_purchase_day", soon, later).alias("label"))


def customer_rfm(daily: DataFrame) -> DataFrame:
    """Recency, revenue and frequency of each history customer.

    Recency counts days to the latest history purchase of anyone, evaluated once as a
    scalar subquery rather than an unpartitioned window.
    """
    hist = daily.where(F.col("side") == "history")
    per_customer = hist.groupBy("customer_id").agg(
        F.max("day").alias("last_day"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.sum("n_lines").cast("bigint").alias("frequency"),
    )
    latest = hist.select(F.max("day")).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(latest, F.col("last_day")).cast("int").alias("recency"),
        "revenue",
        "frequency",
    )


def purchase_gap_lags(days: DataFrame) -> DataFrame:
    """Days since the previous, second previous and third previous purchase day."""
    w = Window.partitionBy("customer_id").orderBy("day")
    return days.select(
        "customer_id",
        "day",
        *[
            F.datediff(F.col("day"), F.lag("day", k).over(w)).cast("int").alias(name)
            for k, name in ((1, "day_diff"), (2, "day_diff2"), (3, "day_diff3"))
        ],
    )


def purchase_gap_stats(lags: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of all consecutive-day gaps per customer."""
    return lags.groupBy("customer_id").agg(
        F.avg("day_diff").alias("gap_mean"), F.stddev_samp("day_diff").alias("gap_std")
    )


def latest_gap_features(lags: DataFrame) -> DataFrame:
    """Lags at each customer's latest purchase day plus gap statistics.

    Customers whose latest row lacks any of the three lags (fewer than four purchase
    days) are left out. One aggregate per customer produces all five values.
    """
    agg = lags.groupBy("customer_id").agg(
        F.max_by(F.struct("day_diff", "day_diff2", "day_diff3"), F.col("day")).alias("last"),
        F.avg("day_diff").alias("gap_mean"),
        F.stddev_samp("day_diff").alias("gap_std"),
    )
    return agg.select(
        "customer_id",
        F.col("last.day_diff").alias("day_diff"),
        F.col("last.day_diff2").alias("day_diff2"),
        F.col("last.day_diff3").alias("day_diff3"),
        "gap_mean",
        "gap_std",
    ).where(F.col("day_diff").isNotNull() & F.col("day_diff2").isNotNull() & F.col("day_diff3").isNotNull())


def history_days(daily: DataFrame) -> DataFrame:
    """Distinct history purchase days of each customer."""
    return daily.where(F.col("side") == "history").select("customer_id", "day")


