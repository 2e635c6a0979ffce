"""CSV sink and CSV sources round-trip exactly."""

import datetime as dt


from basketcast.sources.readers import read_product_traits, read_timing_classes
from basketcast.sources.writers import write_table
from tables import product_traits, timing_classes, trait_vector


def test_table_round_trips_through_csv(spark, scratch):
    df = spark.createDataFrame(
        [("c1", 1, 0.5, ["P1", "P2"], dt.date(2022, 9, 30)), ("c,2", 2, None, [], None)],
        "customer_id string, rank int, score double, basket array<string>, day date",
    )
    back = write_table(df, f"{scratch}/t", fmt="csv")
    rows = sorted(back.collect(), key=lambda r: r["rank"])
    assert [r["customer_id"] for r in rows] == ["c1", "c,2"]
    assert rows[0]["basket"] == "P1, P2" and rows[0]["score"] == 0.5 and rows[0]["day"] == dt.date(2022, 9, 30)
    assert rows[1]["score"] is None


def test_csv_sources_read_with_declared_schemas(spark, scratch):
    traits = product_traits(spark, {"A": trait_vector(food=1), "B": trait_vector(beverage=1)})
    traits.coalesce(1).write.option("header", True).csv(f"{scratch}/traits")
    got = read_product_traits(spark, f"{scratch}/traits/*.csv")
    assert got.schema == traits.schema
    assert sorted(r["child_product_code"] for r in got.collect()) == ["A", "B"]
    # made-up scored-customer rows for the test, with padded and decimal classes
    classes = timing_classes(spark, [("t1", " 1", "9/30/2022"), ("t2", "2.0", "2022-09-30")])
    classes.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/classes")
    text = read_timing_classes(spark, f"{scratch}/classes/*.csv")
    assert dict(text.select("token_primary_account_identifier", "predicted_cluster").collect()) == {"t1": " 1", "t2": "2.0"}
