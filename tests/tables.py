"""Small receipt-line, trait and scored-customer tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketcast.sources.schemas import PRODUCT_TRAITS_SCHEMA, RECEIPT_LINES_SCHEMA, TIMING_CLASSES_SCHEMA, TRAIT_COLUMNS

_DEFAULTS = {
    "dw_gc_header_2": "0001-01-000001",
    "fiscal_week_end": dt.date(2022, 10, 2),
    "fiscal_year": 2022,
    "fiscal_week": 40,
    "daypart_name": "Lunch",
    "lineitem_seq_parent": None,
    "lineitem_description": "ITEM",
    "parent_product_code": None,
    "parent_product_description": "Item",
    "child_product_description": "Item",
    "modification_product_code": "N/A",
    "modification_description": "N/A",
    "actqtysold": "1",
    "actprodprice": 1.0,
    "actgrosssales": 1.0,
    "acttax": 0.0,
    "actnetsales": 1.0,
    "actdiscsales": 0.0,
    "actpromosales": 0.0,
    "actpromoqty": 0,
    "actmodqty": 0,
    "actdiscqty": 0,
}


def receipt_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Receipt lines from partial rows: token, order, seq, date, product and any overrides."""
    full = []
    for r in rows:
        row = dict(_DEFAULTS)
        row.update(r)
        if isinstance(row["business_date"], dt.date) and not isinstance(row["business_date"], dt.datetime):
            row["business_date"] = dt.datetime.combine(row["business_date"], dt.time())
        row.setdefault("parent_product_code", row["child_product_code"])
        full.append(tuple(row.get(f.name) for f in RECEIPT_LINES_SCHEMA.fields))
    return spark.createDataFrame(full, RECEIPT_LINES_SCHEMA)


def product_traits(spark: SparkSession, vectors: dict[str, list[int]]) -> DataFrame:
    rows = [(code, *vec) for code, vec in vectors.items()]
    return spark.createDataFrame(rows, PRODUCT_TRAITS_SCHEMA)


def timing_classes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TIMING_CLASSES_SCHEMA)


def write_folder(folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def trait_vector(**flags: int) -> list[int]:
    return [int(flags.get(c, 0)) for c in TRAIT_COLUMNS]
