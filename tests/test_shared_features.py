"""Timing features of two cutoffs that share their (customer, day) totals."""

from datetime import date

from basketcast.plans.timing import TimingFeatures


def test_features_at_another_cutoff_reuse_the_daily_totals(spark, data_root):
    lines, earlier, later = f"{data_root}/sf0.001/receipt_lines.parquet", date(2022, 6, 30), date(2022, 9, 30)
    features = TimingFeatures(spark, lines, earlier, until=later)
    features.daily
    shared = features.at(later, until=later)
    assert "daily" in shared.__dict__ and "daily" not in features.at(later, until=date(2022, 12, 31)).__dict__

    def rows(t):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in t.feature_matrix(with_label=False).collect())

    assert rows(shared) == rows(TimingFeatures(spark, lines, later, until=later))
