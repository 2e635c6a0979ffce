"""A hand-worked timing case: features, labels and eligibility of three customers."""

import datetime as dt

import pytest

from basketcast.plans.timing import TimingFeatures
from tables import receipt_lines, write_folder

def D(m, d):
    return dt.date(2022, m, d)


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    n = iter(range(1, 100))
    rows = []

    def line(token, day, qty, price, order):
        rows.append(dict(token_primary_account_identifier=token, dw_gc_header=order, lineitem_sequence=next(n),
                         business_date=day, child_product_code="P1", actqtysold=qty, actprodprice=price,
                         actgrosssales=price))

    line("A", D(9, 1), "2", 1.5, 1)
    line("A", D(9, 1), "1", 4.0, 1)
    line("A", D(9, 5), "1", 2.0, 2)
    line("A", D(9, 15), "1", 2.0, 3)
    line("A", D(9, 25), "1", 3.0, 4)
    line("A", D(10, 15), "1", 1.0, 5)
    line("B", D(9, 10), "1", 5.0, 6)
    line("B", D(9, 20), "1", 5.0, 7)
    line("B", D(9, 28), "1", 5.0, 8)
    line("B", D(9, 29), "N/A", 5.0, 9)
    line("C", D(10, 2), "1", 1.0, 10)
    folder = write_folder(str(tmp_path_factory.mktemp("timing")), receipt_lines=receipt_lines(spark, rows))
    return TimingFeatures(spark, f"{folder}/receipt_lines.parquet", D(9, 30))


def by_customer(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_recency_revenue_frequency(case):
    rfm = by_customer(case.rfm)
    assert set(rfm) == {"A", "B"}
    assert (rfm["A"]["recency"], rfm["A"]["revenue"], rfm["A"]["frequency"]) == (3, 14.0, 5)
    assert (rfm["B"]["recency"], rfm["B"]["revenue"], rfm["B"]["frequency"]) == (0, 15.0, 3)


def test_next_gap_and_label(case):
    labels = by_customer(case.labels)
    assert (labels["A"]["next_purchase_day"], labels["A"]["label"]) == (20, 2)
    assert (labels["B"]["next_purchase_day"], labels["B"]["label"]) == (999, 0)


def test_gap_features_and_eligibility(case):
    latest = by_customer(case.latest_gaps)
    assert set(latest) == {"A"}
    a = latest["A"]
    assert (a["day_diff"], a["day_diff2"], a["day_diff3"]) == (10, 20, 24)
    assert a["gap_mean"] == pytest.approx(8.0)
    assert a["gap_std"] == pytest.approx(3.464102, abs=1e-6)
    stats = by_customer(case.gap_stats)
    assert stats["B"]["gap_mean"] == pytest.approx(9.0)
    assert stats["B"]["gap_std"] == pytest.approx(1.414214, abs=1e-6)
    lags = {(r["customer_id"], r["day"]): r for r in case.lags.collect()}
    b = lags[("B", D(9, 28))]
    assert (b["day_diff"], b["day_diff2"], b["day_diff3"]) == (8, 18, None)


def test_feature_matrix_has_one_indicator(case):
    rows = case.feature_matrix().collect()
    assert [r["customer_id"] for r in rows] == ["A"]
    r = rows[0]
    assert r["segment_high"] + r["segment_low"] + r["segment_mid"] == 1
    assert r["label"] == 2
