"""Plan checks: no Python UDF stages, no cross joins, no shuffle where the layout already fits."""

import pytest

from basketcast.operators.cleaning import sales_lines
from basketcast.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["reorder_backtest", "hybrid_scores", "product_recommendation", "timing_feature_matrix", "cluster_order_share", "products_without_traits"],
)
def test_no_python_udfs_or_cross_joins(spark, folder, name):
    plan = executed(getattr(jobs, name)(spark, folder))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_per_order_work_needs_no_shuffle(spark, folder):
    r = jobs._recommender(spark, folder)
    assert "Exchange" not in executed(r.items)


def test_per_customer_features_need_no_shuffle(spark, folder):
    t = jobs._timing(spark, folder)
    for df in (t.lags, t.bounds):
        assert "Exchange" not in executed(df)


def test_lines_are_dealt_once_for_copies_and_orders(spark, folder):
    r = jobs._recommender(spark, folder)
    orders = sales_lines(r.raw, r.traits, jobs.AS_OF, partitions=4).groupBy("customer_id", "order_id").count()
    plan = orders._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and ("dw_gc_header" in line or "order_id" in line)]
    assert len(shuffles) == 1
