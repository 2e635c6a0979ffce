"""Structured Streaming jobs over receipt lines.

Every job reads receipt-line files as a stream with the declared schema and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off. Sinks are
exactly-once: the typed line table uses the file sink and its commit log; the aggregate
jobs keep tables current by key (``KeyedTable``), where a batch that runs again after a
failure changes nothing. Lines count in their own day however late they arrive, because
no watermark drops them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import DEFAULT_AS_OF
from basketcast.functions.columns import business_day, lenient_number
from basketcast.operators import backtest as bt
from basketcast.operators.cleaning import TOKEN
from basketcast.operators.joins import bounded_broadcast
from basketcast.plans.ingest import typed_line_columns
from basketcast.plans.recommendation import Recommender, RecommenderSettings
from basketcast.session import run_folder
from basketcast.sources.readers import table_path
from basketcast.sources.schemas import LINE_KEY, RECEIPT_LINES_SCHEMA
from basketcast.streaming.keyed import KeyedTable


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        root = run_folder(spark, name)
        return StreamPaths(f"{root}/checkpoint", f"{root}/output")


def receipt_stream(spark: SparkSession, folder: str, name: str = "receipt_lines.parquet", files_per_batch: int = 64) -> DataFrame:
    """Stream of raw receipt lines, oldest file first, at most ``files_per_batch`` files per micro-batch.

    ``name`` (a glob) names the table in ``folder``: files, or folders of part files. As a glob, the path may
    be that of a single file, which a stream would refuse otherwise.
    """
    return (
        spark.readStream.schema(RECEIPT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{{{name}}}")
    )


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- typed line table


def start_line_ingest(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Typed, deduplicated lines appended to a Parquet table, one row per line key.

    Deduplication is stateful on (order, line sequence) with no watermark, so a repeat
    is dropped however late it comes.
    """
    typed = stream.select(*typed_line_columns()).dropDuplicates(["order_id", "line_seq"])
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
        .outputMode("append")
    )
    return _run(writer, available_now)


def receipt_stream_ingest(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stream the receipt lines of ``folder`` into the typed line table and return it."""
    paths = paths or StreamPaths.fresh(spark, "receipt_stream_ingest")
    start_line_ingest(receipt_stream(spark, folder), paths)
    return spark.read.parquet(paths.output)


# ---------------------------------------------------------------- customer activity


def _activity_days(output: str) -> KeyedTable:
    columns = {"customer_id": "string", "day": "date", "n_lines": "bigint", "revenue": "double"}
    return KeyedTable(output, columns, ["customer_id", "day"])


def start_customer_activity(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Line counts and revenue of purchase lines, kept current per (customer, day)."""
    quantity = lenient_number("actqtysold")
    lines = stream.select(
        F.col(TOKEN).alias("customer_id"), business_day("business_date").alias("day"),
        quantity.alias("quantity"), F.col("actprodprice").alias("price"),
    ).where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
    parts = lines.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")
    )
    writer = (
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_activity_days(paths.output).write)
    )
    return _run(writer, available_now)


def customer_activity(spark: SparkSession, output: str) -> DataFrame:
    """The maintained activity table: first and last day, days, lines and revenue per customer."""
    days = _activity_days(output).read(spark)
    return days.groupBy("customer_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def stream_customer_activity(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Keep per-customer purchase activity current from the receipt stream of ``folder``."""
    paths = paths or StreamPaths.fresh(spark, "stream_customer_activity")
    start_customer_activity(receipt_stream(spark, folder), paths)
    return customer_activity(spark, paths.output)


# ---------------------------------------------------------------- daily product sales


def _daily_sales(output: str) -> KeyedTable:
    columns = {"day": "date", "product_code": "string", "gross_sales": "double", "n_lines": "bigint", "n_orders": "bigint"}
    return KeyedTable(output, columns, ["day", "product_code"])


def start_daily_product_sales(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Sales, lines and orders of distinct ordinary lines, kept current per (day, product).

    A line is taken apart into two facts: the line itself, and that its order holds its product on its day. Each fact
    counts once however often and however late it comes, so one set of seen facts serves both counts.
    """
    day, product = business_day("business_date"), F.col("child_product_code")
    line = F.struct(
        F.col("lineitem_sequence").alias("line_seq"), F.lit(None).cast("date").alias("on_day"), F.lit(None).cast("string").alias("of_product"),
        F.col("actgrosssales").cast("double").alias("gross_sales"), F.lit(1).alias("lines"), F.lit(0).alias("orders"),
    )
    order = F.struct(
        F.lit(None).cast("int").alias("line_seq"), day.alias("on_day"), product.alias("of_product"),
        F.lit(None).cast("double").alias("gross_sales"), F.lit(0).alias("lines"), F.lit(1).alias("orders"),
    )
    facts = (
        stream.where(F.col("modification_product_code") == F.lit("N/A"))
        .select(day.alias("day"), product.alias("product_code"), F.col("dw_gc_header").alias("order_id"), F.inline(F.array(line, order)))
        .dropDuplicates(["order_id", "line_seq", "on_day", "of_product", "orders"])
    )
    totals = facts.groupBy("day", "product_code").agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0.0)).alias("gross_sales"), F.sum("lines").alias("n_lines"), F.sum("orders").alias("n_orders")
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_daily_sales(paths.output).write)
    )
    return _run(writer, available_now)


def daily_product_sales(spark: SparkSession, output: str) -> DataFrame:
    """The maintained daily table: sales, lines and distinct orders per (day, product)."""
    return _daily_sales(output).read(spark)


def stream_daily_product_sales(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Maintain daily sales per product from the receipt stream of ``folder``."""
    paths = paths or StreamPaths.fresh(spark, "stream_daily_product_sales")
    start_daily_product_sales(receipt_stream(spark, folder), paths)
    return daily_product_sales(spark, paths.output)


# ---------------------------------------------------------------- live backtest


def _future_products(output: str) -> KeyedTable:
    columns = {"customer_id": "string", "order_id": "bigint", "product_code": "string", "day": "date"}
    return KeyedTable(output, columns, ["customer_id", "order_id", "product_code"])


def start_backtest_monitor(stream: DataFrame, universe: DataFrame, traits: DataFrame, paths: StreamPaths, as_of: date = DEFAULT_AS_OF, available_now: bool = True):
    """Future universe lines of the stream, kept as (customer, order, product, first day).

    The universe and traits are static tables, joined by broadcast if they are small.
    """
    codes = bounded_broadcast(traits.select(F.col("product_code").alias("child_product_code")).distinct())
    uni = bounded_broadcast(universe.select(F.col("product_code").alias("child_product_code")))
    day = business_day("business_date")
    lines = (
        stream.where(F.col("modification_product_code") == F.lit("N/A"))
        .where(F.col(TOKEN).isNotNull())
        .where(day > F.lit(as_of))
        .join(codes, "child_product_code", "left_semi")
        .join(uni, "child_product_code", "left_semi")
        .dropDuplicates(LINE_KEY)
        .select(F.col(TOKEN).alias("customer_id"), F.col("dw_gc_header").alias("order_id"), F.col("child_product_code").alias("product_code"), day.alias("day"))
    )
    parts = lines.groupBy("customer_id", "order_id", "product_code").agg(F.min("day").alias("day"))
    writer = (
        parts.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_future_products(paths.output).write)
    )
    return _run(writer, available_now)


def monitored_backtest(spark: SparkSession, ranked: DataFrame, output: str) -> DataFrame:
    """Hit-rate table of ``ranked`` against the future lines seen so far."""
    seen = _future_products(output).read(spark)
    return bt.backtest(ranked, seen)


def stream_backtest_monitor(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Track the reorder backtest as future orders of ``folder``'s receipt stream arrive."""
    paths = paths or StreamPaths.fresh(spark, "stream_backtest_monitor")
    rec = Recommender(spark, table_path(folder, "receipt_lines"), table_path(folder, "product_traits"), RecommenderSettings())
    ranked = rec.reorder_ranking(10)
    start_backtest_monitor(receipt_stream(spark, folder), rec.universe, rec.traits, paths, rec.settings.as_of)
    return monitored_backtest(spark, ranked, paths.output)
