"""Inputs as large tables and other tools deliver them: folders of part files, columns in any order."""

import pytest

from basketcast.sources.readers import read_product_traits, read_timing_classes
from basketcast.sources.schemas import PRODUCT_TRAITS_SCHEMA
from basketcast.streaming import receipts


def test_streams_read_a_table_of_part_files(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/receipt_lines.parquet").repartition(3).write.parquet(f"{scratch}/receipt_lines.parquet")
    one, many = (sorted(map(str, receipts.stream_daily_product_sales(spark, f).drop("gross_sales").collect())) for f in (source, scratch))
    assert one and one == many


def test_csv_columns_are_found_by_name(spark, scratch):
    names = PRODUCT_TRAITS_SCHEMA.fieldNames()
    row = spark.createDataFrame([("9", *map(str, range(len(names) - 1)))], [*names[:1][::-1], *names[1:]])
    row.select("egg", *[n for n in names[::-1] if n != "egg"]).withColumn("note", row[names[0]]).write.option("header", True).csv(f"{scratch}/traits.csv")
    found = read_product_traits(spark, f"{scratch}/traits.csv")
    assert found.columns == names and found.first().asDict() == {n: v if i == 0 else int(v) for i, (n, v) in enumerate(row.first().asDict().items())}
    with pytest.raises(ValueError, match="run_date|predicted_cluster"):
        read_timing_classes(spark, f"{scratch}/traits.csv")


def test_scored_customers_need_their_columns(spark, scratch):
    spark.createDataFrame([("a", "1")], "token_primary_account_identifier string, class string").write.parquet(f"{scratch}/classes.parquet")
    with pytest.raises(ValueError, match="predicted_cluster"):
        read_timing_classes(spark, f"{scratch}/classes.parquet")
