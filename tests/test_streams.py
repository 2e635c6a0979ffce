"""Streams survive a restart: results after two runs over growing input equal the batch rule."""

import datetime as dt
import os

from basketcast.streaming import receipts as st
from basketcast.streaming.keyed import KeyedTable
from tables import receipt_lines


def _lines(spark, rows):
    return receipt_lines(spark, [
        dict(token_primary_account_identifier=t, dw_gc_header=o, lineitem_sequence=s, business_date=d,
             child_product_code=p, actqtysold=q, actprodprice=1.5, actgrosssales=1.5, modification_product_code=m)
        for t, o, s, d, p, q, m in rows
    ])


FIRST = [
    ("u1", 1, 1, dt.date(2022, 10, 5), "P1", "1", "N/A"),
    ("u1", 1, 2, dt.date(2022, 10, 5), "P2", "2", "N/A"),
    ("u2", 2, 1, dt.date(2022, 10, 6), "P1", "N/A", "N/A"),
]
# a late line dated long before the others, a repeat of a line already seen, and a modification
SECOND = [
    ("u1", 3, 1, dt.date(2021, 11, 1), "P1", "1", "N/A"),
    ("u1", 1, 2, dt.date(2022, 10, 5), "P2", "2", "N/A"),
    ("u2", 4, 1, dt.date(2022, 10, 7), "P1", "1", "M1"),
]


def _run_twice(spark, scratch, start):
    src = f"{scratch}/source"
    paths = st.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/output")
    _lines(spark, FIRST).coalesce(1).write.parquet(f"{src}/part=1")
    start(st.receipt_stream(spark, f"{src}/part=1", "*.parquet"), paths)
    _lines(spark, SECOND).coalesce(1).write.parquet(f"{src}/part=2")
    start(st.receipt_stream(spark, f"{src}/part=*", "*.parquet"), paths)
    return paths


def test_line_ingest_resumes_without_repeats(spark, scratch):
    paths = _run_twice(spark, scratch, st.start_line_ingest)
    rows = spark.read.parquet(paths.output).collect()
    keys = sorted((r["order_id"], r["line_seq"]) for r in rows)
    assert keys == [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)]
    by_key = {(r["order_id"], r["line_seq"]): r for r in rows}
    assert by_key[(2, 1)]["quantity"] is None


def test_customer_activity_counts_late_rows(spark, scratch):
    paths = _run_twice(spark, scratch, st.start_customer_activity)
    got = {r["customer_id"]: r for r in st.customer_activity(spark, paths.output).collect()}
    assert set(got) == {"u1", "u2"}
    u1 = got["u1"]
    assert (u1["first_day"], u1["last_day"], u1["n_days"], u1["n_lines"]) == (dt.date(2021, 11, 1), dt.date(2022, 10, 5), 2, 4)
    assert u1["revenue"] == 1.5 * (1 + 2 + 1 + 2)
    assert (got["u2"]["n_lines"], got["u2"]["n_days"]) == (1, 1)


def test_daily_sales_drop_repeats_and_modifications(spark, scratch):
    paths = _run_twice(spark, scratch, st.start_daily_product_sales)
    got = {(r["day"], r["product_code"]): (r["n_lines"], r["n_orders"], r["gross_sales"]) for r in st.daily_product_sales(spark, paths.output).collect()}
    assert got == {
        (dt.date(2022, 10, 5), "P1"): (1, 1, 1.5),
        (dt.date(2022, 10, 5), "P2"): (1, 1, 1.5),
        (dt.date(2022, 10, 6), "P1"): (1, 1, 1.5),
        (dt.date(2021, 11, 1), "P1"): (1, 1, 1.5),
    }


def test_stream_monitor_equals_batch_backtest(spark, data_root):
    from basketcast.plans import jobs
    from basketcast.streaming import jobs as stream_jobs

    folder = f"{data_root}/sf0.001"
    live = {r["metric"]: (r["value"], r["accuracy"]) for r in stream_jobs.stream_backtest_monitor(spark, folder).collect()}
    batch = {r["metric"]: (r["value"], r["accuracy"]) for r in jobs.reorder_backtest(spark, folder).collect()}
    assert live == batch


def test_keyed_table_keeps_the_newest_row_and_its_size(spark, scratch):
    table = KeyedTable(f"{scratch}/totals", {"name": "string", "total": "bigint"}, ["name"], merge_every=3)
    assert table.read(spark).count() == 0
    want = {}
    for number in range(11):
        changed = {f"k{number % 4}": number, None: 10 * number} | ({"once": 7} if number == 1 else {})
        want |= changed
        batch = spark.createDataFrame(list(changed.items()), "name string, total bigint")
        table.write(batch, number)
        if number in (3, 7):  # the batch failed after its write and runs again
            table.write(batch, number)
        assert {r["name"]: r["total"] for r in table.read(spark).collect()} == want
    assert sorted(os.listdir(f"{scratch}/totals")) == ["batch-1", "batch-2", "whole-0", "whole-1"]


def test_daily_sales_count_an_order_once_over_many_batches(spark, scratch):
    source, paths = f"{scratch}/source", st.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/output")
    day = dt.date(2022, 10, 5)
    for i in range(4):  # lines of one order, each in a file and batch of its own, and a new order in each
        _lines(spark, [("u1", 1, i, day, "P1", "1", "N/A"), ("u1", 10 + i, 1, day, "P1", "1", "N/A")]).coalesce(1).write.parquet(f"{source}/part={i}")
        st.start_daily_product_sales(st.receipt_stream(spark, f"{source}/part=*", "*.parquet", files_per_batch=1), paths)
    (row,) = st.daily_product_sales(spark, paths.output).collect()
    assert (row["n_lines"], row["n_orders"], row["gross_sales"]) == (8, 5, 12.0)
