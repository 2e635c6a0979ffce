"""Batch ingest of raw receipt lines into a typed line table plus a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.columns import business_day, lenient_number
from basketcast.operators.cleaning import TOKEN
from basketcast.sources.readers import read_receipt_lines
from basketcast.sources.writers import write_table


def typed_line_columns(quantity: Column | None = None) -> list[Column]:
    """Projection of a raw receipt line onto the typed line table."""
    return [
        F.col(TOKEN).alias("customer_id"),
        F.col("dw_gc_header").alias("order_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        business_day("business_date").alias("day"),
        F.col("daypart_name").alias("daypart"),
        F.col("child_product_code").alias("product_code"),
        F.col("modification_product_code").alias("modification_code"),
        (quantity if quantity is not None else lenient_number("actqtysold")).alias("quantity"),
        F.col("actprodprice").cast("double").alias("price"),
        F.col("actgrosssales").cast("double").alias("gross_sales"),
    ]


def quarantine_reason() -> Column:
    """Why a raw line cannot be used, or null when it can."""
    return (
        F.when(F.col(TOKEN).isNull(), F.lit("missing customer token"))
        .when(lenient_number("actqtysold").isNull(), F.lit("quantity is not a number"))
    )


def ingest_receipt_lines(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed lines and quarantined rows; write both under ``target`` and return them.

    The input is read and written once: a row goes to the folder ``kind=line`` with its typed columns, or to
    ``kind=quarantined`` with its raw columns and the reason. Clean plus quarantined rows equal the input rows.
    """
    raw = read_receipt_lines(spark, source)
    reason = quarantine_reason()
    tagged = raw.select(
        F.when(reason.isNull(), F.lit("line")).otherwise(F.lit("quarantined")).alias("kind"),
        F.when(reason.isNull(), F.struct(*typed_line_columns())).alias("line"),
        F.when(reason.isNotNull(), F.struct(reason.alias("reason"), *raw.columns)).alias("quarantined"),
    )
    written = write_table(tagged, target, by=["kind"])
    return written.where("kind = 'line'").select("line.*"), written.where("kind = 'quarantined'").select("quarantined.*")
