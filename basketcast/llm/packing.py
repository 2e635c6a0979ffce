"""Pack the tokens of documents into fixed windows with little padding (best-fit decreasing)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketcast.llm.spans import small_parts
from basketcast.llm.tokens import encoder

POOL_TOKENS = 4_000_000


class OpenWindows:
    """Open windows by remaining capacity: a segment tree over the capacities finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(window + 1)]

    def _mark(self, capacity: int, value: int) -> None:
        i = capacity + self.leaves
        self.filled[i] = value
        while i > 1:
            i >>= 1
            self.filled[i] = self.filled[2 * i] | self.filled[2 * i + 1]

    def add(self, capacity: int, number: int) -> None:
        if not self.by_capacity[capacity]:
            self._mark(capacity, 1)
        self.by_capacity[capacity].append(number)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, number) of a window with the least capacity of at least ``need``."""
        filled, i = self.filled, need + self.leaves
        while not filled[i]:
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.leaves:
            i *= 2
            i += not filled[i]
        capacity = i - self.leaves
        number = self.by_capacity[capacity].pop()
        if not self.by_capacity[capacity]:
            self._mark(capacity, 0)
        return capacity, number


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """The item numbers of each window; every length is between 1 and ``window``."""
    opened, windows = OpenWindows(window), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take_tightest(lengths[item])
        if found is None:
            found = window, len(windows)
            windows.append([])
        windows[found[1]].append(item)
        if found[0] > lengths[item]:
            opened.add(found[0] - lengths[item], found[1])
    return windows


def _without_padding(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut a stream of pieces into full windows and, at its end, windows of power-of-two lengths."""
    left = sum(len(p[3]) for p in pieces)
    room, current = 0, []
    for doc, n_tokens, start, ids in pieces:
        while len(ids):
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
            current.append((doc, n_tokens, start, ids[:room]))
            n = len(current[-1][3])
            start, ids, room, left = start + n, ids[n:], room - n, left - n
            if not room:
                yield current
                current = []


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text, add ``end_id``, and pack the ids into windows of at most ``window`` ids.

    A document longer than a window is first cut into full windows; its rest and the shorter
    documents go, longest first, into the open window that they leave the least room in. Each task
    packs its own input partition in pools of about ``POOL_TOKENS`` ids, so nothing is shuffled. Windows
    that stay more than 1/64 empty go back to the pool; at a partition's end their pieces are cut
    anew into full windows and windows whose length is a power of two, which need no padding.

    Returns a row per piece: the id column, ``start`` (the document's ids before it), ``length``, ``ids``
    (little-endian unsigned 32-bit values as binary), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text has ``end_id`` alone; repeated rows are packed as often as they occur;
    an empty table gives no rows. Only the two named columns are read.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, next_id, pool, waiting, kind = encoder(tokenizer), TaskContext.get().partitionId() << 33, [], 0, None

        def rows(windows: Iterable[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            out = []
            for pieces in windows:
                at = 0
                for doc, n_tokens, start, ids in pieces:
                    out.append((doc, start, len(ids), ids.tobytes(), n_tokens, next_id, at))
                    at += len(ids)
                next_id += 1
                if len(out) >= 1024:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names)

        def packed(last: bool) -> Iterator[list[tuple]]:
            nonlocal pool, waiting
            loose = []
            for items in best_fit_decreasing([len(p[3]) for p in pool], window):
                pieces = [pool[i] for i in items]
                if window - sum(len(p[3]) for p in pieces) <= window // 64:
                    yield pieces
                else:
                    loose += [(d, n, s, ids.copy()) for d, n, s, ids in pieces]
            if last:
                yield from _without_padding(loose, window)
                loose = []
            pool, waiting = loose, sum(len(p[3]) for p in loose)

        for batch in (part for whole in batches for part in small_parts(whole, 1)):
            kind = batch.column(0).type
            ids, bounds = encode.ids(batch.column(1))
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            full = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                cut = b - (b - a) % window
                full += [[(doc, b - a, s - a, ids[s : s + window])] for s in range(a, cut, window)]
                if cut < b:
                    pool.append((doc, b - a, cut - a, ids[cut:b]))
                    waiting += b - cut
            yield from rows(full)
            if waiting >= POOL_TOKENS:
                yield from rows(packed(last=False))
        if pool:
            yield from rows(packed(last=True))

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
