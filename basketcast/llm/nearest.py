"""Nearest vectors by inner product: a forest of random-projection trees, then exact reranking."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.session import run_folder

SAMPLE = 16_384


@dataclass(frozen=True)
class Forest:
    """Balanced trees of hyperplanes; the children of node i are 2i + 1 and 2i + 2.

    For the inner product to order vectors as angles do, each vector gets one more component that brings
    it to the length of the longest, and a query gets 0 there.
    """

    normals: np.ndarray  # trees x nodes x (dimensions + 1)
    limits: np.ndarray  # trees x nodes
    depth: int
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, longest: float, seed: int = 3) -> Forest:
        """Each node halves its part of the sample across the line between two centres."""
        rng, nodes = np.random.default_rng(seed), (1 << depth) - 1
        forest = cls(np.zeros((trees, nodes, sample.shape[1] + 1), np.float32), np.zeros((trees, nodes), np.float32), depth, longest)
        points = forest.lift(sample)
        for tree in range(trees):
            at = np.zeros(len(points), np.int64)
            for node in range(nodes):
                inside = np.flatnonzero(at == node)
                members = points[rng.permutation(inside)[:128]] if len(inside) > 1 else points[:128]
                centres = members[:2]
                for _ in range(4):
                    near = np.argmax(members @ centres.T - (centres**2).sum(1) / 2, 1)
                    centres = np.array([members[near == i].mean(0) if (near == i).any() else centres[i % len(centres)] for i in (0, 1)])
                normal = centres[0] - centres[1]
                if not normal.any():
                    normal = rng.normal(size=len(normal))
                normal = normal / np.linalg.norm(normal)
                along = points[inside] @ normal
                forest.normals[tree, node] = normal
                forest.limits[tree, node] = np.median(along) if len(along) else 0
                at[inside] = 2 * node + 1 + (along > forest.limits[tree, node])
        return forest

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(1, keepdims=True)))
        return (np.hstack([vectors, rest]) / (self.longest or 1)).astype(np.float32)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered across trees."""
        points, found = self.lift(vectors), np.zeros((len(vectors), len(self.limits)), np.int64)
        for tree, (normals, limits) in enumerate(zip(self.normals, self.limits)):
            at = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (np.einsum("ij,ij->i", points, normals[at]) > limits[at])
            found[:, tree] = (tree << self.depth) + at - (1 << self.depth) + 1
        return found

    def search(self, queries: np.ndarray, leaves: int) -> Iterator[list[int]]:
        """For each query the ``leaves`` leaves, of all trees together, whose way there strays least."""
        inner = (1 << self.depth) - 1
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        for start in range(0, len(unit), 256):
            margins = np.einsum("qd,tnd->qtn", unit[start : start + 256], self.normals[:, :, :-1], optimize=True) - self.limits
            for own in margins.tolist():
                heap, found = [(-np.inf, tree, 0) for tree in range(len(own))], []
                while heap and len(found) < leaves:
                    strays, tree, node = heapq.heappop(heap)
                    while node < inner:
                        margin = own[tree][node]
                        near = 2 * node + 1 + (margin > 0)
                        heapq.heappush(heap, (max(strays, abs(margin)), tree, 4 * node + 3 - near))
                        node = near
                    found.append((tree << self.depth) + node - inner)
                yield found


    def enough_leaves(self, sample: np.ndarray, k: int, recall: float) -> int:
        """How many leaves lead to the share ``recall`` of the ``k`` nearest in the sample, for 256 of it.

        In a larger table the nearest are nearer, so there the same share of leaves leads to more of them.
        """
        asked, held = sample[:256], self.leaves_of(sample)
        scores = asked @ sample.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argpartition(-scores, min(k, len(sample)) - 1, 1)[:, : min(k, max(1, len(sample) - 1))]
        place, needed = np.empty(len(self.limits) << self.depth, np.int64), []
        for own, order in zip(best, self.search(asked, len(place))):
            place[order] = np.arange(1, len(place) + 1)
            needed.append(place[held[own]].min(1))
        return int(np.ceil(np.quantile(np.concatenate(needed), recall)))


def usable(vector: str) -> str:
    """SQL for: the vector is not null, has a component other than 0, and all are finite numbers."""
    return f"coalesce(forall({vector}, x -> x is not null and abs(double(x)) < double('Infinity')) and exists({vector}, x -> x != 0), false)"


NO_ROWS = pd.DataFrame({"query": [], "ids": [], "scores": []}, dtype=object)


def _best_of_branch(asked: pd.DataFrame, held: pd.DataFrame, k: int, dtype: str) -> pd.DataFrame:
    """For each query the ids and scores of its ``k`` best among the vectors in the leaves that it visits, from one branch."""
    wanted, points = (np.frombuffer(b"".join(df["vector"]), dtype).reshape(len(df), -1).astype(np.float64) for df in (asked, held))
    lists = [np.frombuffer(x, "<i4") for x in asked["leaves"]]
    visitor, visited = np.repeat(np.arange(len(asked)), [len(x) for x in lists]), np.concatenate(lists)
    by_leaf = np.argsort(visited, kind="stable")
    visitor, visited, leaf, found = visitor[by_leaf], visited[by_leaf], held["leaf"].to_numpy(), []
    for here in np.unique(leaf):
        inside, coming = np.flatnonzero(leaf == here), visitor[slice(*np.searchsorted(visited, [here, here + 1]))]
        for at in range(0, len(coming), 1024):
            part = coming[at : at + 1024]
            scores = wanted[part] @ points[inside].T
            least = np.partition(scores, -min(k, len(inside)), 1)[:, -min(k, len(inside))]
            query, point = np.nonzero(scores >= (least - 1e-9 * np.abs(least))[:, None])
            found.append((part[query], inside[point]))
    if not found:
        return NO_ROWS
    query, point = (np.concatenate(x) for x in zip(*found))
    scores = (wanted[query] * points[point]).sum(1)  # in one order of summation, so that equal vectors tie
    ids = held["id"].to_numpy()
    order = np.lexsort([np.argsort(np.argsort(ids, kind="stable"), kind="stable")[point], -scores, query])
    query, point, scores = query[order], point[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    query, point, scores = query[kept], point[kept], scores[kept]
    each, cuts = np.unique(query, return_index=True)
    return pd.DataFrame({"query": asked["query"].to_numpy()[each], "ids": np.split(ids[point], cuts[1:]), "scores": np.split(scores, cuts[1:])})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 4,
    leaf_rows: int = 200,
    branch_rows: int = 16_384,
    slice_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query the ``k`` nearest of all vectors but its own row, by inner product.

    A forest is fitted to about ``SAMPLE`` vectors and then holds every vector. A query visits the leaves that one priority
    queue over all trees gives first: as many as lead to the share ``recall`` of the nearest within the sample. The vectors there are
    ranked by their exact inner product in double precision, ties by the smaller id. Where vectors point evenly in all
    directions, no index rules out much: there that takes a fixed share of all leaves, and fewer where vectors form groups.

    Neighbouring leaves of a tree make a branch of about ``branch_rows`` vectors. A query goes once to each branch that it
    visits, with the list of its leaves there, and comes back with its ``k + 1`` best. Fuller branches, as many equal
    vectors make them, and more than ``slice_rows`` queries are divided among tasks.

    Vectors that aren't ``usable``, or whose length isn't the most common one, take no part on either side. Fewer
    candidates than ``k`` give fewer rows; repeated ids are taken as one row's.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``.
    """
    spark, key = vectors.sparkSession, vectors.schema[id_col].dataType
    result = T.StructType([T.StructField("query_id", key), T.StructField("rank", T.IntegerType()), T.StructField(id_col, key), T.StructField("score", T.DoubleType())])
    element = vectors.schema[vector_col].dataType.elementType
    dtype = "<f4" if element == T.FloatType() and queries.schema[vector_col].dataType.elementType == element else "<f8"

    def clean(df: DataFrame) -> DataFrame:
        kind = "float" if dtype == "<f4" else "double"
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector")).filter(usable("vector"))

    rows = clean(vectors)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    common = lengths.orderBy(F.desc("rows"), "length").limit(1).collect()
    if not common:
        return spark.createDataFrame([], result)
    length, n_rows, longest = common[0]
    rows = rows.filter(F.size("vector") == length)
    sampled = rows.filter(F.pmod(F.xxhash64("id", "vector"), F.lit(n_rows)) < SAMPLE).limit(2 * SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = sampled.flatten().to_numpy().astype(np.float64).reshape(-1, length)
    depth = int(np.clip(np.log2(max(1, n_rows / leaf_rows)), 0, np.log2(max(1, len(sample) / 16))))
    forest = Forest.fit(sample, trees, depth, longest)
    n_leaves = forest.enough_leaves(sample, k, recall)
    width = 1 << max(0, depth - round(np.log2(max(1, n_rows / branch_rows))))  # leaves of a branch
    shared = spark.sparkContext.broadcast(forest)

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(1).flatten().to_numpy().reshape(len(batch), -1)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                points = matrix(part)
                leaves = shared.value.leaves_of(points.astype(np.float64)).ravel()
                raw = pa.array([x.tobytes() for x in points.astype(dtype)], pa.binary())
                own = pa.array(np.repeat(np.arange(len(part)), trees))
                yield pa.RecordBatch.from_arrays([pa.array(leaves // width), pa.array(leaves), part.column(0).take(own), raw.take(own)], ["branch", "leaf", "id", "vector"])

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                points = matrix(part)
                owner, branches, lists = [], [], []
                for i, found in enumerate(shared.value.search(points.astype(np.float64), n_leaves)):
                    found = np.sort(np.array(found, "<i4"))
                    branch, cuts = np.unique(found // width, return_index=True)
                    owner += [i] * len(branch)
                    branches.append(branch)
                    lists += [x.tobytes() for x in np.split(found, cuts[1:])]
                raw, own = pa.array([x.tobytes() for x in points.astype(dtype)], pa.binary()), pa.array(owner, pa.int64())
                columns = [pa.array(np.concatenate(branches).astype(np.int64)), pa.array(lists, pa.binary()), part.column(0).take(own), raw.take(own)]
                yield pa.RecordBatch.from_arrays(columns, ["branch", "leaves", "query", "vector"])

    def typed(*fields: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType([T.StructField(*field) for field in fields])

    asked = clean(queries).filter(F.size("vector") == length).dropDuplicates(["id"])
    slices = 1 + asked.count() // slice_rows
    held = rows.mapInArrow(index, typed(("branch", T.LongType()), ("leaf", T.LongType()), ("id", key), ("vector", T.BinaryType())))
    sizes = held.groupBy("branch").agg(F.ceil(F.count("*") / (3 * branch_rows)).alias("parts"))
    sizes.write.parquet(folder := run_folder(spark, "branches"))
    sizes = spark.read.parquet(folder)

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    held = held.join(sizes, "branch").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("slice", every(F.lit(slices)))
    visits = asked.mapInArrow(visit, typed(("branch", T.LongType()), ("leaves", T.BinaryType()), ("query", key), ("vector", T.BinaryType())))
    visits = visits.join(sizes, "branch").withColumn("slice", F.pmod(F.xxhash64("query"), F.lit(slices))).withColumn("part", every(F.col("parts")))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _best_of_branch(asked, held, k + 1, dtype) if len(asked) and len(held) else NO_ROWS

    keys = ["branch", "part", "slice"]
    best = visits.select(*keys, "leaves", "query", "vector").groupBy(keys).cogroup(held.select(*keys, "leaf", "id", "vector").groupBy(keys))
    found = best.applyInPandas(rank, typed(("query", key), ("ids", T.ArrayType(key)), ("scores", T.ArrayType(T.DoubleType()))))
    pairs = F.zip_with("scores", "ids", lambda score, i: F.struct((-score).alias("far"), i.alias("id")))
    merged = found.groupBy("query").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(pairs)))).alias("all"))
    others = F.slice(F.filter("all", lambda x: x["id"] != F.col("query")), 1, k)
    nearest = merged.select("query", F.posexplode(others).alias("place", "x"))
    return nearest.select(F.col("query").alias("query_id"), (F.col("place") + 1).alias("rank"), F.col("x.id").alias(id_col), (-F.col("x.far")).alias("score"))
