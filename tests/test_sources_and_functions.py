"""Readers, validation, ingest quarantine and the lenient number rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast.functions.columns import lenient_number, timing_class_from_text
from basketcast.plans.ingest import ingest_receipt_lines
from basketcast.sources.readers import read_product_traits, read_receipt_lines, validate_product_traits
from tables import product_traits, receipt_lines, trait_vector, write_folder


def test_lenient_number(spark):
    texts = ["1", "1.0", " 2", "2 ", "-1", "N/A", "", None, "NaN", "1e2", "abc", "\t3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_number("t")).collect()]
    assert got == [1.0, 1.0, 2.0, 2.0, -1.0, None, None, None, None, 100.0, None, 3.0]


def test_timing_class_text_rule(spark):
    texts = ["0", " 1", "2 ", "1.0", "3", None, "x", "2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(timing_class_from_text("t")).collect()]
    assert got == [0, 1, 2, 1, None, None, None, None]


@pytest.mark.parametrize(
    "vectors",
    [
        {"A": trait_vector(food=1), "B": trait_vector(food=2)},
        {"A": trait_vector(food=1), None: trait_vector(food=1)},
    ],
)
def test_trait_validation_fails(spark, vectors):
    with pytest.raises(ValueError):
        validate_product_traits(product_traits(spark, vectors))


def test_trait_validation_rejects_repeated_code(spark, scratch):
    df = product_traits(spark, {"A": trait_vector(food=1)}).unionByName(product_traits(spark, {"A": trait_vector(combo=1)}))
    write_folder(scratch, product_traits=df)
    with pytest.raises(ValueError):
        validate_product_traits(read_product_traits(spark, f"{scratch}/product_traits.parquet"))


def test_missing_column_fails(spark, scratch):
    df = receipt_lines(spark, [dict(token_primary_account_identifier="t", dw_gc_header=1, lineitem_sequence=1,
                                    business_date=dt.date(2022, 1, 1), child_product_code="P")])
    write_folder(scratch, receipt_lines=df.drop("actqtysold"))
    with pytest.raises(ValueError):
        read_receipt_lines(spark, f"{scratch}/receipt_lines.parquet")


def test_ingest_quarantines_bad_rows(spark, scratch):
    # made-up receipt lines for the test: a guest line and unreadable quantities among good ones
    base = dict(dw_gc_header=1, business_date=dt.datetime(2022, 1, 1, 13, 5), child_product_code="P")
    rows = [
        dict(base, token_primary_account_identifier="t1", lineitem_sequence=1, actqtysold="1"),
        dict(base, token_primary_account_identifier="t1", lineitem_sequence=1, actqtysold="1"),
        dict(base, token_primary_account_identifier=None, lineitem_sequence=2, actqtysold="2"),
        dict(base, token_primary_account_identifier="t1", lineitem_sequence=3, actqtysold="N/A"),
        dict(base, token_primary_account_identifier="t1", lineitem_sequence=4, actqtysold=" 2"),
    ]
    folder = write_folder(scratch, receipt_lines=receipt_lines(spark, rows))
    clean, bad = ingest_receipt_lines(spark, f"{folder}/receipt_lines.parquet", f"{scratch}/out")
    assert clean.count() + bad.count() == len(rows)
    assert sorted(r["line_seq"] for r in clean.collect()) == [1, 1, 4]
    assert {r["reason"] for r in bad.collect()} == {"missing customer token", "quantity is not a number"}
    assert clean.select(F.min("day")).first()[0] == dt.date(2022, 1, 1)
    assert bad.columns[1:] == clean.sparkSession.read.parquet(f"{folder}/receipt_lines.parquet").columns


def test_ingest_of_an_empty_table(spark, scratch):
    folder = write_folder(scratch, receipt_lines=receipt_lines(spark, []))
    clean, bad = ingest_receipt_lines(spark, f"{folder}/receipt_lines.parquet", f"{scratch}/out")
    assert (clean.count(), bad.count()) == (0, 0)


def test_history_discount_and_its_sign_flip(spark):
    from basketcast.functions.columns import history_discount

    df = spark.createDataFrame([(0.25,), (0.75,), (1.0,), (2.0,), (10.0,)], "n double")
    got = [r[0] for r in df.select(history_discount("n")).collect()]
    assert got == pytest.approx([-0.515717, 0.0, 0.125310, 0.385261, 0.752505], abs=1e-6)
    # with decay a short, stale history falls below 0.75 orders; the affinity takes the
    # absolute value, so such a customer gets a larger factor than one with exactly one order
    assert abs(got[0]) > got[2]


def test_timing_text_matches_training_meaning(spark):
    from basketcast.functions.columns import timing_text

    df = spark.createDataFrame([(0,), (1,), (2,)], "c int")
    assert [r[0] for r in df.select(timing_text("c")).collect()] == ["More than 50 days", "20 to 50 days", "Less than 20 days"]
    assert [r[0] for r in df.select(timing_text("c", legacy=True)).collect()] == ["Less than 20 days", "20 to 50 days", "More than 50 days"]
