"""Readers for receipt lines, product traits and scored customers, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.sources.schemas import (
    PRODUCT_TRAITS_SCHEMA,
    RECEIPT_LINES_SCHEMA,
    TIMING_CLASSES_SCHEMA,
    TRAIT_COLUMNS,
)


def _require_columns(spark: SparkSession, path: str, fmt: str, required: list[str]) -> None:
    """Fail early when the stored file lacks a column the declared schema needs.

    Only the file footers are read. A declared schema alone would turn a missing
    column into nulls without notice.
    """
    if fmt != "parquet":
        return
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file by column name: columns may be in any order, and others are left out.

    A value that doesn't fit its column's type is null; a missing column is an error.
    """
    rows = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    if missing := [c for c in schema.fieldNames() if c not in rows.columns]:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])


def read_receipt_lines(
    spark: SparkSession, path: str, required: list[str] | None = None
) -> DataFrame:
    """Read receipt lines (Parquet) with the declared 27-column schema."""
    names = RECEIPT_LINES_SCHEMA.fieldNames()
    _require_columns(spark, path, "parquet", required if required is not None else names)
    return spark.read.schema(RECEIPT_LINES_SCHEMA).parquet(path)


def read_product_traits(spark: SparkSession, path: str) -> DataFrame:
    """Read hand-entered product traits (Parquet or headed CSV) with the declared schema."""
    if path.endswith(".csv"):
        return _read_csv(spark, path, PRODUCT_TRAITS_SCHEMA)
    _require_columns(spark, path, "parquet", PRODUCT_TRAITS_SCHEMA.fieldNames())
    return spark.read.schema(PRODUCT_TRAITS_SCHEMA).parquet(path)


def validate_product_traits(traits: DataFrame) -> DataFrame:
    """Fail unless product codes are present and unique and every trait is a 0/1 flag.

    One aggregate over the (small, hand-entered) table decides; on success the rows are
    returned unchanged with the code renamed to ``product_code``.
    """
    bad_trait = F.lit(False)
    for c in TRAIT_COLUMNS:
        bad_trait = bad_trait | F.col(c).isNull() | ~F.col(c).isin(0, 1)
    check = traits.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("child_product_code").alias("n_codes"),
        F.sum(F.col("child_product_code").isNull().cast("int")).alias("null_codes"),
        F.sum(bad_trait.cast("int")).alias("bad_traits"),
    ).first()
    if check["null_codes"]:
        raise ValueError(f"product traits: {check['null_codes']} rows without a product code")
    if check["n_codes"] != check["n"]:
        raise ValueError("product traits: a product code appears more than once")
    if check["bad_traits"]:
        raise ValueError(f"product traits: {check['bad_traits']} rows with a trait that is null or not 0/1")
    return traits.select(F.col("child_product_code").alias("product_code"), *TRAIT_COLUMNS)


def read_timing_classes(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored-customer file with every column as text (Parquet or headed CSV)."""
    if path.endswith(".csv"):
        return _read_csv(spark, path, TIMING_CLASSES_SCHEMA)
    _require_columns(spark, path, "parquet", TIMING_CLASSES_SCHEMA.fieldNames())
    return spark.read.schema(TIMING_CLASSES_SCHEMA).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
