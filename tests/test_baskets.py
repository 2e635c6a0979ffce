"""Orders packed from their lines."""

from datetime import date, datetime

import pyarrow as pa

from basketcast.operators.baskets import _pack, _whole_orders

LINES = ["order_id", "customer_id", "line_seq", "product_code", "business_date", "daypart", "gross_sales"]


def _lines(*rows):
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.timestamp("us"), pa.string(), pa.float64()]
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], LINES)


def test_orders_are_never_cut_between_batches():
    ids = [None, None, 1, 1, 1, 1, 2, 3, 3, 3]
    for size in range(1, len(ids) + 1):
        batches = [pa.record_batch([pa.array(ids[i : i + size], pa.int64())], ["order_id"]) for i in range(0, len(ids), size)]
        groups = [set(t["order_id"].to_pylist()) for t in _whole_orders(batches) if len(t)]
        assert sum(map(len, groups)) == 4 and set().union(*groups) == {None, 1, 2, 3}


def test_baskets_drop_repeated_lines_and_split_at_the_date():
    day, later = datetime(2022, 9, 30, 23), datetime(2022, 10, 1)
    first = (1, "c", 1, "a", day, "Dinner", 2.0)
    rows = [first, first, (1, "c", 2, "a", day, "Dinner", 3.0), (1, "c", 3, "b", day, "Dinner", None), (1, "c", 4, "a", later, "Dinner", 5.0)]
    found = [r for one in _pack([_lines(r) for r in rows], date(2022, 9, 30)) for r in one.to_pylist()]
    past, future = sorted(found, key=lambda r: not r["in_history"])
    assert dict(zip(past["products"], past["sales"])) == {"a": 5.0, "b": None}
    assert (past["first_day"], past["last_day"]) == (date(2022, 9, 30), date(2022, 9, 30))
    assert (future["products"], future["sales"], future["days"]) == (["a"], [5.0], [date(2022, 10, 1)])
