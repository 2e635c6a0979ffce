"""Campaign jobs: lists at a later date than the model's, and what each timing class orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast.plans import jobs
from basketcast.plans import timing as tm
from tables import product_traits, receipt_lines, timing_classes, trait_vector, write_folder


def lines(spark, orders):
    """Lines from (token, order, day, products)."""
    rows = [
        dict(token_primary_account_identifier=token, dw_gc_header=order, lineitem_sequence=i, business_date=day, child_product_code=p)
        for token, order, day, products in orders
        for i, p in enumerate(products)
    ]
    return receipt_lines(spark, rows)


def test_campaign_list_ignores_lines_after_its_date(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    received = spark.read.parquet(f"{source}/receipt_lines.parquet")
    date = dt.date(2022, 11, 30)
    later = received.where("business_date >= '2022-12-01'").withColumn("child_product_code", F.lit("unheard-of"))
    tables = {}
    for name, table in {"short": received.where("business_date < '2022-12-01'"), "long": received.where("business_date < '2022-12-01'").unionByName(later)}.items():
        tables[name] = write_folder(f"{scratch}/{name}", receipt_lines=table, product_traits=spark.read.parquet(f"{source}/product_traits.parquet"))
    short, long = (sorted(map(tuple, jobs.live_campaign_list(spark, folder, as_of=date).drop("predicted_class", "next_purchase").collect())) for folder in tables.values())
    assert short and short == long
    eligible = tm.TimingFeatures(spark, f"{tables['short']}/receipt_lines.parquet", date).latest_gaps
    assert [r[0] for r in short] == sorted(r["customer_id"] for r in eligible.collect())
    r = jobs._recommender(spark, tables["short"], as_of=date)
    usual = {x["customer_id"]: (x["product_code"], x["rate"]) for x in r.reorder_ranking(1).collect()}
    bought = {(x["customer_id"], x["product_code"]) for x in r.ratings.collect()}
    for customer, product, rate, new, _ in short:
        assert (product, rate) == usual.get(customer, (None, None)) and (customer, new) not in bought


def test_changed_lines_retrain_the_model(spark, data_root, scratch):
    received = spark.read.parquet(f"{data_root}/sf0.001/receipt_lines.parquet")
    folder = write_folder(scratch, receipt_lines=received)
    store = jobs.model_store(spark, folder, jobs.AS_OF)
    jobs.saved_model(spark, folder)
    jobs.saved_model(spark, folder)
    assert store.current_version()[0] == 1
    day_after = received.limit(1).withColumn("business_date", F.lit(dt.datetime(2024, 1, 1)))
    kept = [*received.collect(), *day_after.collect()]
    write_folder(scratch, receipt_lines=spark.createDataFrame(kept, received.schema))
    jobs.saved_model(spark, folder)
    assert store.current_version()[0] == 1  # a later day changes nothing
    write_folder(scratch, receipt_lines=spark.createDataFrame(kept[1:], received.schema))
    jobs.saved_model(spark, folder)
    assert store.current_version()[0] == 2


def test_winback_list(spark, scratch):
    def orders(token, first, days, product="P1"):
        return [(token, 10 * first + i, day, [product]) for i, day in enumerate(days)]

    tens = [dt.date(2022, 1, 1) + dt.timedelta(10 * i) for i in range(4)]
    as_long_as_ever = [dt.date(2022, 9, 20) - dt.timedelta(10 * i) for i in range(4)]
    received = lines(
        spark,
        orders("gone", 1, tens) + orders("gone, no traits", 2, tens, "P2") + orders("equal gap", 3, as_long_as_ever) + orders("too few days", 4, tens[:3])
        + orders("gone", 5, [dt.date(2022, 10, 5)], "P3"),  # after the date of the list
    )
    repeated = received.unionByName(received.where("dw_gc_header = 10"))
    folder = write_folder(scratch, receipt_lines=repeated, product_traits=product_traits(spark, {"P1": trait_vector(food=1), "P3": trait_vector(food=1)}))
    found = sorted(tuple(r) for r in jobs.winback_list(spark, folder).collect())
    assert found == [("gone", tens[-1], 242, 10, 5.0, "P1"), ("gone, no traits", tens[-1], 242, 10, 4.0, None)]
    assert sorted(tuple(r) for r in jobs.result_store(spark, folder, "winback_list").read("winback_list").collect()) == found


@pytest.fixture()
def demand_tables(spark, scratch):
    early, late = dt.date(2022, 9, 1), dt.date(2022, 10, 5)
    orders = [("A", 1, early, ["P1", "P2"]), ("A", 2, early, ["P2", "P2"]), ("B", 3, early, ["P1"]), ("C", 4, early, ["P1"]), ("A", 5, late, ["P1"]), ("B", 6, early, ["none"])]
    folder = write_folder(scratch, receipt_lines=lines(spark, orders))
    traits = product_traits(spark, {"P1": trait_vector(food=1, beef=1), "P2": trait_vector(beverage=1)})
    # made-up scored-customer rows for the test: B is in two classes, C in none that can be read
    classes = timing_classes(spark, [("A", " 2", "9/30/2022"), ("B", "2.0", "9/30/2022"), ("B", "0", "9/30/2022"), ("C", "soon", "9/30/2022")])
    return folder, traits, classes


def test_traits_ordered_by_each_class(spark, demand_tables):
    folder, traits, classes = demand_tables
    keep = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    results = []
    for name, order in (("a", list), ("b", lambda x: ["extra", *reversed(x)])):
        for table, df in (("traits", traits), ("classes", classes)):
            df.withColumn("extra", F.lit(1)).select(order(df.columns)).write.options(**keep).csv(f"{folder}/{name}/{table}.csv")
        found = jobs.class_trait_demand(spark, f"{folder}/receipt_lines.parquet", f"{folder}/{name}/traits.csv", f"{folder}/{name}/classes.csv")
        results.append({(r["predicted_class"], r["trait"]): (r["n_orders"], r["n_with_trait"], r["share"]) for r in found.collect()})
    assert results[0] == results[1] and len(results[0]) == 2 * 17
    assert results[0][2, "food"] == (3, 2, 2 / 3) and results[0][2, "beverage"] == (3, 2, 2 / 3)
    assert results[0][0, "beef"] == (1, 1, 1.0) and results[0][0, "beverage"] == (1, 0, 0.0)


def test_a_missing_column_fails(spark, demand_tables):
    folder, traits, classes = demand_tables
    traits.drop("beef").write.option("header", True).csv(f"{folder}/traits.csv")
    with pytest.raises(ValueError, match="beef"):
        jobs.class_trait_demand(spark, f"{folder}/receipt_lines.parquet", f"{folder}/traits.csv", f"{folder}/traits.csv")
