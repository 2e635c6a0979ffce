"""Sales lines packed into one row per order, and orders into one row per customer.

The universe, the ratings, the content model and the backtest all work on orders, so lines are moved
once, to where the other lines of their order are, and deduplicated and packed there. Both models of
the recommender then work on customers, so orders are counted by product and product cluster and moved once more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.cleaning import TOKEN, kept_sales_lines


def owners(lists: pa.ListArray) -> np.ndarray:
    """The row number of each value in a column of lists; null lists have none."""
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())


def lists_of(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """``values``, sorted by ``owner``, as ``n`` lists."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)), values)


def _whole_orders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut only where its value changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        order = batch.column(0)
        last = order[len(order) - 1]
        same = order.is_null() if not last.is_valid else pc.fill_null(pc.equal(order, last), False)
        cut = len(batch) - pc.sum(same).as_py()
        if cut or (waiting and waiting[-1].column(0)[0].as_py() != order[0].as_py()):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _pack(batches: Iterable[pa.RecordBatch], as_of: date) -> Iterator[pa.RecordBatch]:
    """Baskets of lines that come sorted by order; rows that repeat another in every column count once."""
    order, by_product = ["order_id", "customer_id", "in_history"], ["product_code", "gross_sales_sum", "day_min"]
    some = pc.ScalarAggregateOptions(skip_nulls=True, min_count=1)  # sales are null only if all are
    for lines in _whole_orders(batches):
        distinct = lines.group_by(lines.column_names, use_threads=False).aggregate([])
        day = distinct["business_date"].cast(pa.date32())
        distinct = distinct.append_column("day", day).append_column("in_history", pc.fill_null(pc.less_equal(day, pa.scalar(as_of)), False))
        products = distinct.group_by([*order, "product_code"], use_threads=False).aggregate([("gross_sales", "sum", some), ("day", "min"), ("day", "max")])
        packed = products.group_by(order, use_threads=False).aggregate([(c, "list") for c in by_product] + [("day_min", "min"), ("day_max", "max")])
        columns = [*order, "day_min_min", "day_max_max", *(f"{c}_list" for c in by_product)]
        yield from packed.select(columns).rename_columns([*order, "first_day", "last_day", "products", "sales", "days"]).combine_chunks().to_batches()


def order_baskets_of_lines(raw: DataFrame, traits: DataFrame, as_of: date, daypart: str | None, partitions: int) -> DataFrame:
    """One row per order and customer, for the time up to ``as_of`` and after it apart (``in_history``).

    ``products`` holds each product once; ``sales`` and ``days`` are its sales and its first day in the order. The lines are
    those of ``sales_lines``; rows are dealt to ``partitions`` by order, and a task holds a few thousand lines at a time.
    """
    lines = kept_sales_lines(raw, traits, daypart).select(
        F.col("dw_gc_header").alias("order_id"),
        F.col(TOKEN).alias("customer_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        F.col("child_product_code").alias("product_code"),
        "business_date",
        F.col("daypart_name").alias("daypart"),
        F.col("actgrosssales").cast("double").alias("gross_sales"),
    )
    key = lines.schema["order_id"].dataType.simpleString()
    columns = f"order_id {key}, customer_id string, in_history boolean, first_day date, last_day date, products array<string>, sales array<double>, days array<date>"
    return lines.repartition(partitions, "order_id").sortWithinPartitions("order_id").mapInArrow(lambda batches: _pack(batches, as_of), columns)


def _add_up(customers: pa.Array, n_orders: np.ndarray, row: np.ndarray, kind: np.ndarray, counts: np.ndarray, kinds: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Orders of each customer, then how many of them hold each kind of product, as (customer number, kind, count) sorted by both."""
    found = customers.dictionary_encode()
    who = found.indices.to_numpy().astype(np.int64)
    pairs, place = np.unique(who[row] * kinds + kind, return_inverse=True)
    return found.dictionary, np.bincount(who, n_orders, len(found.dictionary)), pairs // kinds, pairs % kinds, np.bincount(place, counts, len(pairs))


def customer_histories(orders: DataFrame, products: list[str], clusters: dict[str, int], k: int) -> DataFrame:
    """One row per customer: what share of their (weighted) orders holds each of ``products``, and each of ``k`` product clusters.

    ``orders`` are ``customer_id``, ``order_weight`` and ``products``, each once. ``ratings`` number the products from 0 and leave out those
    never bought, ``umean`` is the mean of their rates, and ``n_inclusions`` are the orders behind each; ``shares`` has all clusters.
    Orders are first added up where they are, so a customer with a large part of all orders comes as a few rows.
    """
    codes = sorted({*products, *clusters})
    number = {p: i for i, p in enumerate(products)}
    item_of, cluster_of = (np.array([d.get(c, -1) for c in codes] + [-1], np.int64) for d in (number, clusters))
    kinds = k + len(products)  # clusters, then products

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(codes, pa.string())
        for batch in batches:
            customers, weight, bought = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
            order, code = owners(bought), pc.fill_null(pc.index_in(bought.flatten(), known), -1).to_numpy()
            item, cluster = item_of[code], cluster_of[code]
            by_cluster = np.unique((order * k + cluster)[cluster >= 0])  # an order counts once in a cluster
            order = np.concatenate([by_cluster // k, order[item >= 0]])
            kind = np.concatenate([by_cluster % k, item[item >= 0] + k])
            ids, n_orders, who, kind, counts = _add_up(customers, weight, order, kind, weight[order], kinds)
            lists = [lists_of(who, pa.array(x), len(ids)) for x in (kind.astype(np.int32), counts)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(n_orders), *lists], ["customer_id", "n_orders", "kinds", "counts"])

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_orders(batches):
            for part in rows.combine_chunks().to_batches():
                customers, n_orders, kind, counts = part.columns
                ids, n_orders, who, kind, counts = _add_up(customers, n_orders.to_numpy(), owners(kind), kind.flatten().to_numpy(), counts.flatten().to_numpy(), kinds)
                rated, rates = kind >= k, counts / n_orders[who]
                shares = np.zeros((len(ids), k))
                shares[who[~rated], kind[~rated]] = rates[~rated]
                who, item, inclusions, rates = who[rated], (kind[rated] - k).astype(np.int32), counts[rated], rates[rated]
                n_rated = np.bincount(who, minlength=len(ids))
                ratings = pa.StructArray.from_arrays([pa.array(item), pa.array(rates)], ["item", "rate"])
                columns = [
                    ids, pa.array(n_orders), pa.array(np.bincount(who, rates, len(ids)) / np.maximum(n_rated, 1)), lists_of(who, ratings, len(ids)),
                    lists_of(who, pa.array(inclusions), len(ids)), lists_of(np.repeat(np.arange(len(ids)), k), pa.array(shares.ravel()), len(ids)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["customer_id", "n_orders", "umean", "ratings", "n_inclusions", "shares"])

    counted = orders.select("customer_id", "order_weight", "products").mapInArrow(count, "customer_id string, n_orders double, kinds array<int>, counts array<double>")
    return counted.repartition("customer_id").sortWithinPartitions("customer_id").mapInArrow(
        rate, "customer_id string, n_orders double, umean double, ratings array<struct<item: int, rate: double>>, n_inclusions array<double>, shares array<double>"
    )
