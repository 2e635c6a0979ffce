"""Cleaning of receipt lines: the timing path and the recommender path clean differently.

The timing features keep repeated rows and modification lines and only drop lines whose
quantity is not a number. The recommender removes repeated rows and modification lines and
keeps only products that have traits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import (
    business_day,
    date_side,
    decay_weight,
    lenient_number,
    months_before,
)
from basketcast.operators.joins import bounded_broadcast
from basketcast.sources.schemas import LINE_KEY

TOKEN = "token_primary_account_identifier"


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """Remove rows that repeat another row in every column (nulls equal)."""
    return raw.distinct()


def dedupe_lines(projected: DataFrame) -> DataFrame:
    """Remove repeated lines from a projection that includes the line key.

    Rows equal in (order, line sequence) are copies of one line, so distinct rows of a
    projection holding that key are exactly the projected distinct full rows. Only the
    projected columns are shuffled, and the deduplication is a hash aggregate.
    """
    missing = [c for c in LINE_KEY if c not in projected.columns]
    if missing:
        raise ValueError(f"projection lacks the line key columns {missing}")
    return projected.distinct()


def filter_modifications(raw: DataFrame) -> DataFrame:
    """Keep ordinary lines, whose modification code is exactly the text ``N/A``."""
    return raw.where(F.col("modification_product_code") == F.lit("N/A"))


def filter_daypart(raw: DataFrame, daypart: str | None) -> DataFrame:
    """Keep one daypart (exact text); ``None`` or ``'All'`` keeps every row."""
    if daypart is None or daypart == "All":
        return raw
    return raw.where(F.col("daypart_name") == F.lit(daypart))


def split_by_date(raw: DataFrame, cutoff: date) -> DataFrame:
    """Mark each line history (on or before the cutoff day) or future."""
    day = business_day("business_date")
    return raw.select(
        F.col("dw_gc_header").alias("order_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        day.alias("day"),
        date_side(day, cutoff).alias("side"),
    )


def purchase_lines(raw: DataFrame, cutoff: date) -> DataFrame:
    """Typed lines of the timing features.

    Keeps repeated rows and modification lines; drops rows without a customer or whose
    quantity text is not a number. Null prices are kept.
    """
    quantity = lenient_number("actqtysold")
    day = business_day("business_date")
    return (
        raw.select(
            F.col(TOKEN).alias("customer_id"),
            F.col("dw_gc_header").alias("order_id"),
            day.alias("day"),
            quantity.alias("quantity"),
            F.col("actprodprice").cast("double").alias("price"),
        )
        .where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
        .withColumn("side", date_side("day", cutoff))
    )


def kept_sales_lines(raw: DataFrame, traits: DataFrame, daypart: str | None = None) -> DataFrame:
    """The raw lines that ``sales_lines`` keeps, repeated rows included."""
    codes = bounded_broadcast(traits.select(F.col("product_code").alias("child_product_code")).distinct())
    kept = filter_daypart(filter_modifications(raw), daypart).where(F.col(TOKEN).isNotNull())
    return kept.join(codes, "child_product_code", "left_semi")


def sales_lines(
    raw: DataFrame,
    traits: DataFrame,
    as_of: date,
    daypart: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Typed lines of the recommender.

    Repeated rows and modification lines go, as do guest lines without a customer and
    products without a traits row. Row-wise filters run before the deduplication so that
    it shuffles only the lines that survive them. ``traits`` needs a ``product_code``
    column. With ``partitions``, lines are dealt to so many by order: copies meet there, and
    so do the lines of an order, so that later steps per order need no other shuffle.
    """
    day = business_day("business_date")
    kept = kept_sales_lines(raw, traits, daypart).select(
        TOKEN,
        *LINE_KEY,
        "child_product_code",
        "business_date",
        "daypart_name",
        "actgrosssales",
    )
    return dedupe_lines(kept.repartition(partitions, "dw_gc_header") if partitions else kept).select(
        F.col(TOKEN).alias("customer_id"),
        F.col("dw_gc_header").alias("order_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        F.col("child_product_code").alias("product_code"),
        day.alias("day"),
        F.col("daypart_name").alias("daypart"),
        F.col("actgrosssales").cast("double").alias("gross_sales"),
        date_side(day, as_of).alias("side"),
    )


def time_decay_weight(lines: DataFrame, as_of: date, decay: float) -> DataFrame:
    """Attach ``months`` before the as-of date and the decay ``weight`` to each line."""
    months = months_before("day", as_of)
    return lines.withColumn("months", months).withColumn("weight", decay_weight("months", decay))
