"""Sinks: write a result table, replacing the previous one, and read it back."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@contextmanager
def _open_writers(spark: SparkSession, n: int) -> Iterator[None]:
    """Let a task keep up to ``n`` files open, so that it needn't sort its rows by folder before it writes them."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(n, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and return the written table.

    CSV output has a header row; array columns are joined with ``", "`` since CSV has no
    array type. Parquet output has a folder for each value of the columns ``by``. Reading the table back both checks the write and gives later steps a
    short lineage.
    """
    spark = df.sparkSession
    if fmt == "csv":
        flat = df.select(
            *[
                F.array_join(F.col(f.name), ", ").alias(f.name)
                if isinstance(f.dataType, T.ArrayType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
        keep_text = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        flat.write.mode("overwrite").options(**keep_text).csv(path)
        return spark.read.schema(flat.schema).options(**keep_text).csv(path)
    with _open_writers(spark, 16) if by else nullcontext():
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``write_table`` wrote as Parquet."""
    return spark.read.parquet(path)
