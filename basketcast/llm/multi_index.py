"""Near-duplicate vectors by cosine, found through an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.llm.components import components
from basketcast.llm.nearest import usable
from basketcast.session import run_folder

SAMPLE = 8192
CELL_ROWS = 800
SHELF_ROWS = 4096
VISITORS = 32_768
CROWD = 16


def _centres(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:k]]
    for _ in range(8):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(1) / 2, 1)
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of the vectors; each pair of codes is a cell. Vectors have length 1.

    A vector's way to a cell is the sum of its squared distances to both codes, over that of its own cell. It visits all
    cells up to ``reach``. ``crowds`` are centres with many vectors around them, all within half the largest angle of a link.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float
    crowds: np.ndarray
    crowd_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, least: float, recall: float, seed: int = 12) -> MultiIndex:
        """Codebooks by k-means; ``reach`` so that the share ``recall`` of links of cosine ``least`` is found from one side.

        For that, each sampled vector gets a partner in a random direction at exactly that cosine, the hardest kind of link.
        """
        rng, middle = np.random.default_rng(seed), (sample.shape[1] + 1) // 2
        codes = min(codes, len(sample))
        index = cls((_centres(sample[:, :middle], codes, rng), _centres(sample[:, middle:], codes, rng)), 0.0, np.zeros((0, sample.shape[1])), np.cos(np.arccos(least) / 2) + 1e-9)
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        partners = least * sample + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        ways = sum(own[np.arange(len(sample)), other.argmin(1)] for own, other in zip(index.ways(sample), index.ways(partners)))
        return cls(index.codebooks, float(np.quantile(ways, recall)), index._crowded(sample), index.crowd_cosine)

    def _crowded(self, sample: np.ndarray) -> np.ndarray:
        around = np.concatenate([(sample[i : i + 1024] @ sample.T >= self.crowd_cosine).sum(1) for i in range(0, len(sample), 1024)])
        free, found = np.ones(len(sample), bool), [np.zeros((0, sample.shape[1]))]
        for i in np.argsort(-around, kind="stable")[: (around >= CROWD).sum()]:
            if free[i]:
                near = free & (sample @ sample[i] >= self.crowd_cosine)
                if near.sum() >= CROWD:
                    found.append(sample[i : i + 1])
                    free &= ~near
        return np.concatenate(found)

    def ways(self, vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.split(vectors, [self.codebooks[0].shape[1]], 1)
        far = [(half**2).sum(1, keepdims=True) - 2 * half @ codes.T + (codes**2).sum(1) for half, codes in zip(halves, self.codebooks)]
        return [x - x.min(1, keepdims=True) for x in far]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All cells within reach, nearest codes first, as (place of the vector, cell), ordered by vector; the first is its own.

        Both lists of codes are sorted by their way. For each next code of the first half, those of the second are taken
        as long as the sum is within reach; as soon as no vector takes any, the walk is over.
        """
        ways = self.ways(vectors)
        orders = [np.argsort(way, 1, kind="stable") for way in ways]
        first, second = (np.take_along_axis(way, order, 1) for way, order in zip(ways, orders))
        owners, cells = [], []
        for step in range(first.shape[1]):
            taken = second <= self.reach - first[:, step : step + 1]
            if not taken.any():
                break
            owner, place = np.nonzero(taken)
            owners.append(owner)
            cells.append(orders[0][owner, step] * second.shape[1] + orders[1][owner, place])
        owner, cell = np.concatenate(owners), np.concatenate(cells)
        order = np.argsort(owner, kind="stable")
        return owner[order], cell[order]

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """The crowd that each vector belongs to, or -1."""
        if not len(self.crowds):
            return np.full(len(vectors), -1)
        cosines = vectors @ self.crowds.T
        return np.where(cosines.max(1) >= self.crowd_cosine, cosines.argmax(1), -1)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of ``a`` and ``b`` pairwise; ``root`` has the smallest member of each one's group."""
    while len(a):
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root[:] = root[root]


def compare(visitors: pd.DataFrame, held: pd.DataFrame, least: float, codes: int, dtype: str) -> pd.DataFrame:
    """Links between the visitors of a shelf and the vectors held there: of each linked node the ``links`` and one node of its group.

    A link that both sides find is counted for each where it is the visitor; one that only the visitor finds, for both here.
    """
    visitors, held = visitors.drop_duplicates("node"), held.drop_duplicates("node")
    ask, have = (np.frombuffer(b"".join(df["vector"]), dtype).reshape(len(df), -1).astype(np.float64) for df in (visitors, held))
    norms = [np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (ask, have)]
    nodes, number = np.unique(np.concatenate([visitors["node"], held["node"]]), return_inverse=True)
    asks, has = np.split(number, [len(visitors)])
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    lists = [np.frombuffer(x, "<i4") for x in held["cells"]]
    seen = np.sort(np.repeat(np.arange(len(held)), [len(x) for x in lists]) * codes**2 + np.concatenate(lists))
    own_cell, cell_held = visitors["cell"].to_numpy(), held["cell"].to_numpy()
    lists = [np.frombuffer(x, "<i4") for x in visitors["cells"]]
    visitor, cell = np.repeat(np.arange(len(visitors)), [len(x) for x in lists]), np.concatenate(lists)
    for here in np.unique(cell_held):
        inside, coming = np.flatnonzero(cell_held == here), visitor[cell == here]
        for at in range(0, len(coming), 512):
            part = coming[at : at + 512]
            cosine = ask[part] @ have[inside].T / (norms[0][part, None] * norms[1][inside])
            a, b = np.nonzero(cosine >= least - 1e-9)
            a, b = part[a], inside[b]
            close = np.abs(cosine[cosine >= least - 1e-9] - least) < 1e-9
            if close.any():  # at the limit the sum's order may decide, so it is the same for both sides
                exact = (ask[a[close]] * have[b[close]]).sum(1) / (norms[0][a[close]] * norms[1][b[close]])
                close[close] = exact < least
                a, b = a[~close], b[~close]
            other = asks[a] != has[b]
            a, b = a[other], b[other]
            links += np.bincount(asks[a], minlength=len(links))
            wanted = b * codes**2 + own_cell[a]
            alone = seen[np.minimum(np.searchsorted(seen, wanted), len(seen) - 1)] != wanted
            links += np.bincount(has[b[alone]], minlength=len(links))
            _join(root, asks[a], has[b])
    linked = (links > 0) | (np.bincount(root, minlength=len(root))[root] > 1)
    return pd.DataFrame({"node": nodes[linked], "root": nodes[root[linked]], "links": links[linked]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and groups of all vectors whose cosine is ``least`` or more, verified in double precision.

    An index is fitted to about ``SAMPLE`` vectors and holds every vector in one cell. Each vector visits the cells near it
    (see ``MultiIndex``), so the share ``recall`` of the hardest links is found from one side, and more as both sides look;
    closer vectors are nearly always found. Neighbouring cells lie on a shelf of about ``SHELF_ROWS`` vectors, which is one task's
    work; fuller shelves and many visitors are divided among tasks.

    Vectors within half the angle of a link around one centre all link with each other. Such crowds are counted, not
    compared: their members are only compared with others, so the work stays in proportion to their number.

    Returns the id column, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (whether that is its own), a row for each input row. Vectors that aren't ``usable`` link with
    nothing, nor do vectors of different lengths link with each other. Rows equal in id and vector count as one vector. An empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.expr(usable(f"`{vector_col}`")), F.col(vector_col)).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("id", "vector")))
    lengths = [r["length"] for r in rows.filter("vector is not null").groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()]
    found = None
    for length in lengths:
        part = _links(rows.filter(F.size("vector") == length).select("node", "vector"), least, recall, f"{folder}/{length}")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), f"{folder}/groups")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links")).join(groups, "node", "left")
    joined = rows.select("id", "node").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = joined.filter("n_links is not null").groupBy("root").agg(F.min("id").alias("first"))
    component = F.coalesce("first", "id")
    return joined.join(first, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _links(rows: DataFrame, least: float, recall: float, folder: str) -> DataFrame:
    """(node, root, links) of linked vectors of one length, with several rows for a node."""
    spark, dtype = rows.sparkSession, "<f4" if rows.schema["vector"].dataType.elementType == T.FloatType() else "<f8"
    if dtype == "<f8":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    total = rows.count()
    sample = rows.filter(F.pmod("node", F.lit(total)) < SAMPLE).limit(2 * SAMPLE).select("vector").toArrow()["vector"].combine_chunks()

    def unit(column: pa.Array) -> np.ndarray:
        points = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
        points = points / np.abs(points).max(1, keepdims=True)  # so that no square is too large or small
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    codes = max(2, round((total / CELL_ROWS) ** 0.5))
    index = MultiIndex.fit(unit(sample), codes, least, recall)
    codes = len(index.codebooks[0])
    ranges = min(codes, max(1, round(total / codes / SHELF_ROWS)))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                points = unit(part.column(1))
                owner, cell = shared.value.visits(points)
                cuts = np.searchsorted(owner, np.arange(len(part)))
                cells = [x.astype("<i4").tobytes() for x in np.split(cell, cuts[1:])]
                raw = part.column(1).flatten().to_numpy().astype(dtype).reshape(len(part), -1)
                columns = [pa.array([x.tobytes() for x in raw], pa.binary()), pa.array(cell[cuts]), pa.array(cells, pa.binary()), pa.array(shared.value.crowd_of(points))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["node", "vector", "cell", "cells", "crowd"])

    rows.mapInArrow(place, "node long, vector binary, cell long, cells binary, crowd long").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    def shelf_of(cell: np.ndarray) -> np.ndarray:
        return cell // codes * ranges + cell % codes * ranges // codes

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each shelf that a vector visits, with the cells there."""
        for batch in batches:
            lists = [np.frombuffer(x.as_py(), "<i4") for x in batch.column(3)]
            owner, cell = np.repeat(np.arange(len(batch)), [len(x) for x in lists]), np.concatenate(lists)
            key = owner * codes * ranges + shelf_of(cell)
            order = np.argsort(key, kind="stable")
            keys, cuts = np.unique(key[order], return_index=True)
            cells = [x.tobytes() for x in np.split(cell[order], cuts[1:])]
            own = batch.select(["node", "vector", "cell", "crowd"]).take(pa.array(keys // (codes * ranges)))
            yield pa.RecordBatch.from_arrays([pa.array(keys % (codes * ranges)), pa.array(cells, pa.binary()), *own.columns], ["shelf", "cells", "node", "vector", "cell", "crowd"])

    shelf = F.floor(F.col("cell") / codes) * ranges + F.floor(F.col("cell") % codes * ranges / codes)
    held = placed.withColumn("shelf", shelf)
    visits = placed.mapInArrow(visit, "shelf long, cells binary, node long, vector binary, cell long, crowd long")
    # a crowd's vectors lie apart, so that its own members don't come there
    sizes = held.groupBy("shelf", "crowd").agg(F.ceil(F.count("*") / (2 * SHELF_ROWS)).alias("parts"))
    guests = visits.groupBy("shelf").agg(F.ceil(F.count("*") / VISITORS).alias("slices"))
    sizes.join(guests, "shelf").write.parquet(f"{folder}/shelves")
    shelves = spark.read.parquet(f"{folder}/shelves").withColumnRenamed("crowd", "held_crowd")

    def dealt(number: str) -> Column:
        return F.pmod(F.xxhash64("node"), number)

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    held = held.withColumnRenamed("crowd", "held_crowd").join(shelves, ["shelf", "held_crowd"]).withColumn("part", dealt("parts")).withColumn("slice", every("slices"))
    visits = visits.join(shelves, "shelf").filter("held_crowd = -1 or held_crowd <> crowd").withColumn("slice", dealt("slices")).withColumn("part", every("parts"))
    keys = ["shelf", "held_crowd", "part", "slice"]

    def meet(visitors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(held):
            return pd.DataFrame({"node": [], "root": [], "links": []})
        return compare(visitors, held, least, codes, dtype)

    columns = [*keys, "node", "vector", "cell", "cells"]
    found = visits.select(columns).groupBy(keys).cogroup(held.select(columns).groupBy(keys)).applyInPandas(meet, "node long, root long, links long")
    members = placed.filter("crowd >= 0").select("node", "crowd").distinct()
    crowds = members.groupBy("crowd").agg(F.min("node").alias("root"), F.count("*").alias("members"))
    return found.unionByName(members.join(F.broadcast(crowds), "crowd").select("node", "root", (F.col("members") - 1).alias("links")))
