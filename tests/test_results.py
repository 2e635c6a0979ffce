"""Published results: the last finished run is current, a failed one changes nothing."""

import datetime as dt

import pytest

from basketcast.plans import jobs
from basketcast.sources.results import ResultStore
from tables import product_traits, receipt_lines, trait_vector, write_folder


def test_a_finished_run_replaces_the_one_before(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    assert store.current_version() is None
    with pytest.raises(FileNotFoundError):
        store.read("rows")
    for n in (3, 5):
        with store.new_version() as run:
            run.write("rows", spark.range(n))
            run.write("more", spark.range(1))
        assert store.read("rows").count() == n and store.current_version()[0] == (1 if n == 3 else 2)


def test_a_failed_run_leaves_the_old_result(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    with store.new_version() as run:
        run.write("rows", spark.range(3))
    with pytest.raises(ZeroDivisionError), store.new_version() as run:
        run.write("rows", spark.range(7))
        1 / 0
    assert store.read("rows").count() == 3


def test_a_new_version_may_build_on_the_current_one(spark, scratch):
    store = ResultStore(spark, f"{scratch}/store")
    with store.new_version() as run:
        run.write("rows", spark.range(3))
    with store.new_version() as run:
        run.write("rows", store.read("rows").union(spark.range(2)))
    assert store.read("rows").count() == 5


def test_jobs_replace_their_result(spark, scratch):
    rows = [dict(token_primary_account_identifier="A", dw_gc_header=1, lineitem_sequence=1, business_date=dt.date(2022, 9, 1), child_product_code="P1")]
    folder = write_folder(scratch, receipt_lines=receipt_lines(spark, rows), product_traits=product_traits(spark, {"P1": trait_vector(food=1)}))
    for number in (1, 2):
        assert jobs.reorder_recommendations(spark, folder).count() == 1
        store = jobs.result_store(spark, folder, "reorder_recommendations")
        assert store.current_version()[0] == number and store.read("reorder_recommendations").count() == 1
