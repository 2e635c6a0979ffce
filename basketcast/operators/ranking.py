"""Rank a whole table in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketcast.session import run_folder


def rank_all(df: DataFrame, *order: Column, rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, as ``row_number`` over one window would, without a task that holds them all.

    Rows are dealt to sorted ranges and written once; a row's rank is its place in its range after the rows of the
    ranges before, of which only the counts meet in one place. Rows that are equal in ``order`` come in any order, so name
    a key last.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "ranges")
    # the id's upper 31 bits number the range, the lower 33 the row in it
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("range", F.shiftright("place", 33))
    before = F.sum("rows").over(W.orderBy("range").rowsBetween(W.unboundedPreceding, -1))
    starts = placed.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), "range").select("row.*", rank.alias(rank_col))
