"""Tables written with a folder for each value of a column."""

import pytest

from basketcast.sources import writers


@pytest.mark.parametrize("values", [2, 40])
def test_folders_hold_all_rows(spark, scratch, values):
    df = spark.range(500).selectExpr("id", f"id % {values} as part").coalesce(2)
    back = writers.write_table(df, f"{scratch}/parts", by=["part"])
    assert sorted(map(tuple, back.select("id", "part").collect())) == [(i, i % values) for i in range(500)]


def test_several_files_stay_open_only_while_writing(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), writers._open_writers(spark, 16):
        assert int(spark.conf.get(name)) >= 16
        raise ValueError
    assert spark.conf.get(name) == before
