"""Groups of near-duplicate texts: an exact metric-space join under the Jaccard distance of word shingles.

Pivots divide the sets of shingles into regions, and a set that lies near a border is also put into the
regions beyond it, as far as the distance limit requires; each region is then joined on its own, again with
pivots.

1. The first pivots are all sets of one shingle. A set is as near to each shingle that it holds, so one order
   of all shingles, rare ones first, decides which region it is in. Two sets within the limit may differ in so
   many shingles only that the first shingle they share is among the first ``n - ceil(t n) + 1`` of each: a set
   goes to the regions of that many shingles.
2. A region is cut by size where no link is possible across. What then shares a set forms a block. From a large
   block go the sets with so many shingles of their own that no other set can be within the limit.
3. A block is divided in the same way by its own counts, until its parts stay whole. There pivots are texts: the
   distances of all others to a pivot bound the distances between them by the triangle inequality, so most pairs
   are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.llm.components import components
from basketcast.llm.spans import mix, shingle_sets
from basketcast.session import run_folder

FREQUENT = 500_000
CELL_SHINGLES = 3_000_000
BITS = 1 << 26


def _digests(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set (0 for an empty one)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat), dtype=np.uint64)])
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)), np.uint64(0)).view(np.int64)


def _first_shingles(flat: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, texts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the regions that each set goes to, and the number of its set."""
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    count = np.zeros(len(flat), np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)
        count = np.where(frequent[place] == flat, texts[place], 0)
    order = np.lexsort([count, owner])  # stable: by hash where counts are equal
    rank = np.arange(len(flat)) - np.repeat(bounds[:-1], n)
    taken = order[rank < np.repeat(n - -(-percent * n // 100) + 1, n)]
    return flat[taken], owner[taken]


def _split(flat: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """The part that each set of a block belongs to, when regions are drawn anew with the block's own counts.

    ``flat`` numbers the shingles from 0. In a region only sets of similar sizes can link, so it is cut where the
    next larger set is too large.
    """
    n, counts = np.diff(bounds), np.bincount(flat).astype(np.int32)
    owner = np.repeat(np.arange(len(n), dtype=np.int32), n)
    order = np.lexsort([flat, counts[flat], owner])
    first = np.arange(len(flat), dtype=np.int32) < np.repeat((bounds[:-1] + n - -(-percent * n // 100) + 1).astype(np.int32), n)
    taken = order[first]
    del order, first
    taken = taken[np.lexsort([n[owner[taken]], flat[taken]])]
    a, b, same = owner[taken][:-1], owner[taken][1:], flat[taken][:-1] == flat[taken][1:]
    a, b = (x[same & (100 * n[a] >= percent * n[b])] for x in (a, b))
    part, before = np.arange(len(n)), None
    while before is None or (part != before).any():
        before = part.copy()
        np.minimum.at(part, a, part[b])
        np.minimum.at(part, b, part[a])
        part = part[part]
    return part


def _numbered(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles numbered from 0, and how many different ones there are.

    Like ``np.unique`` with its inverse, in about half the memory: a cell has far fewer than 2 ** 31 shingles.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    new = np.concatenate([np.zeros(1, bool), shingles[1:] != shingles[:-1]])
    del shingles
    number = np.cumsum(new, dtype=np.int32)
    flat = np.empty(len(order), np.int32)
    flat[order] = number
    return flat, int(number[-1]) + 1


def join_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of one set of its group; sets link where 100 |A and B| >= percent |A or B|.

    The block is split into regions again and again until they stay whole; each is then joined.
    """
    if len(sets) == 1:
        return np.zeros(1, np.int64)
    flat, universe = _numbered(np.concatenate(sets))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    part = _split(flat, bounds, percent)
    if not part.any():
        return _grow_groups(np.split(flat, bounds[1:-1]), universe, percent)
    group, order = np.empty(len(sets), np.int64), np.argsort(part, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        group[members] = members[join_block([sets[i] for i in members], percent)]
    return group


def _grow_groups(parts: list[np.ndarray], universe: int, percent: int) -> np.ndarray:
    """Groups grow from pivots: each newly linked set is compared only with those sets outside whose distance to
    the pivot differs from its own by no more than the limit, as the triangle inequality allows."""
    sizes, marked, limit = np.array([len(s) for s in parts]), np.zeros(universe, bool), 1 - percent / 100 + 1e-9
    group, outside = np.full(len(parts), -1), np.arange(len(parts))

    def shared(one: int, others: np.ndarray) -> np.ndarray:
        marked[parts[one]] = True
        found = np.fromiter((np.count_nonzero(marked[parts[i]]) for i in others), np.int64, len(others))
        marked[parts[one]] = False
        return found

    while len(outside):
        pivot, outside = outside[0], outside[1:]
        group[pivot] = pivot
        both = shared(pivot, outside)
        either = sizes[pivot] + sizes[outside] - both
        linked = 100 * both >= percent * either
        far = 1 - both / either
        waiting = [*zip(outside[linked].tolist(), far[linked].tolist())]
        group[outside[linked]] = pivot
        outside, far = outside[~linked], far[~linked]
        while waiting and len(outside):
            one, distance = waiting.pop()
            near = np.flatnonzero((np.abs(far - distance) <= limit) & (100 * np.minimum(sizes[outside], sizes[one]) >= percent * np.maximum(sizes[outside], sizes[one])))
            if len(near):
                both = shared(one, outside[near])
                hit = near[100 * both >= percent * (sizes[one] + sizes[outside[near]] - both)]
                waiting += zip(outside[hit].tolist(), far[hit].tolist())
                group[outside[hit]] = pivot
                outside, far = np.delete(outside, hit), np.delete(far, hit)
    return group


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """The rows with a column ``likely``: false only where the key is surely none of ``wanted``.

    A bitmap of ``BITS`` bits (8 MB, whatever the tables' sizes) holds the hashes of all wanted keys, so that most rows
    that a join would drop, or leave alone, needn't be shuffled for it. With many more keys than bits all rows are likely.
    """
    hashed = wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(BITS)).alias("bit"))
    maps = hashed.groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits"))
    at = rows.select("*", F.pmod(F.xxhash64(key), F.lit(BITS)).alias("bit"))
    byte = "cast(conv(hex(substring(bits, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)), 16, 10) as int)"
    likely = F.coalesce(F.expr(f"getbit({byte}, cast(bitmap_bit_position(bit) % 8 as int)) = 1"), F.lit(False))
    return at.join(F.broadcast(maps), F.expr("bitmap_bucket_number(bit) = bucket"), "left").select(*rows.columns, likely.alias("likely"))


def _likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    return mark_likely(texts, "id", wanted, "holder").filter("likely").drop("likely")


def _blocks(placed: DataFrame, percent: int, folder: str) -> DataFrame:
    """The block (``root``) of each set that shares a region with another, from rows (shingle, node, n) of sets in regions.

    Only sets of similar sizes can link: a region is cut where the next larger set is too large.
    """
    in_region = W.partitionBy("shingle").orderBy("n", "node")
    begins = F.coalesce(100 * F.lag("n").over(in_region) < percent * F.col("n"), F.lit(True))
    hub = F.last("begin", ignorenulls=True).over(in_region.rowsBetween(W.unboundedPreceding, W.currentRow))
    near = placed.withColumn("begin", F.when(begins, F.col("node"))).select("node", hub.alias("hub")).filter("node <> hub")
    return components(near.select(F.col("node").alias("a"), F.col("hub").alias("b")), folder)


def exact_blocks(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Blocks of sets given as rows (shingle, node, n), with regions drawn by exact counts of these sets' shingles.

    A set then goes to the regions of its rarest shingles, which only its near duplicates share as a rule, so passages
    that unlike texts have in common no longer chain them into one block. A row may be repeated.
    """
    counted = sets.withColumn("sets", F.count("*").over(W.partitionBy("shingle")).cast("int"))
    place = F.dense_rank().over(W.partitionBy("node").orderBy("sets", "shingle"))
    first = counted.withColumn("place", place).filter(F.col("place") <= F.col("n") - F.ceil(percent * F.col("n") / 100) + 1)
    return _blocks(first.select("shingle", "node", "n"), percent, folder)


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document, linking two where 100 |A and B| >= ``percent`` |A or B| for their shingle sets.

    A set holds a whole text's distinct shingles of ``width`` words, A-Z lower-cased; a text with fewer words has
    its word sequence as one shingle, and texts without words have an empty set and no links. No link is lost.

    Equal sets are one set from the start. Counts of frequent shingles only set the order of regions, not the
    result, so they may be rough: those repeated within an Arrow batch are counted, and the ``FREQUENT`` most
    frequent are kept. A block whose sets have over ``CELL_SHINGLES`` shingles first loses the sets that have no links,
    by exact counts; what is left is divided by exact counts as well, and a block that is still as large is joined part by
    part, each pair of parts in a task. Sets and shingles are known by 64-bit hashes.

    Returns the id column, ``n_shingles`` and ``component_id`` (the smallest id in the group), a row for each input row.
    Of repeated ids each row has its own set; an empty table gives no rows. Only the two named columns are read.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = T.StructField("id", docs.schema[id_col].dataType)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), 4000):
                part = batch.slice(at, 4000)
                yield part, *shingle_sets(part.column(part.schema.get_field_index("text")), width)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, flat, bounds in parts(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_digests(flat, bounds)), pa.array(np.diff(bounds))], ["id", "node", "n"])

    def repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, _ in parts(batches):
            shingles, count = np.unique(flat, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles[count > 1].view(np.int64)), pa.array(count[count > 1])], ["shingle", "texts"])

    known = kept(texts.mapInArrow(describe, T.StructType([id_field, T.StructField("node", T.LongType()), T.StructField("n", T.LongType())])), "sets")
    top = texts.select("text").mapInArrow(repeated, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = top.orderBy(F.desc("texts"), "shingle").limit(FREQUENT).toArrow()
    frequent, counts = top["shingle"].to_numpy().view(np.uint64), top["texts"].to_numpy()
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], counts[order]))

    def regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, flat, bounds in parts(batches):
            _, first = np.unique(nodes := _digests(flat, bounds), return_index=True)
            shingles, owner = _first_shingles(flat, bounds, *shared.value, percent)
            once = np.isin(owner, first)
            owner = owner[once]
            yield pa.RecordBatch.from_arrays([pa.array(shingles[once].view(np.int64)), pa.array(nodes[owner]), pa.array(np.diff(bounds)[owner])], ["shingle", "node", "n"])

    placed = texts.select("text").mapInArrow(regions, "shingle long, node long, n long")
    blocks = _blocks(placed, percent, f"{folder}/blocks")

    holders = known.filter("n > 0").groupBy("node").agg(F.min("id").alias("holder"), F.first("n").alias("n"))
    members = kept(blocks.join(holders, "node"), "members")

    def too_large() -> DataFrame:
        return members.groupBy("root").agg(F.sum("n").alias("total")).filter(F.col("total") > CELL_SHINGLES)

    def shingles_of(wanted: DataFrame, one_in: int) -> DataFrame:
        """One in so many of all shingles of the wanted sets, as (shingle, node, n)."""

        def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, flat, bounds in parts(batches):
                node, n = part.column(0).to_numpy(), np.diff(bounds)
                right = np.repeat(_digests(flat, bounds) == node, n) & (flat % np.uint64(one_in) == 0)
                columns = [flat.view(np.int64), np.repeat(node, n), np.repeat(n, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c[right]) for c in columns], ["shingle", "node", "n"])

        held = _likely_among(texts, wanted).join(wanted, F.col("id").eqNullSafe(F.col("holder"))).select("node", "text")
        return held.mapInArrow(take, "shingle long, node long, n long")

    # two linked sets share ceil(t n) shingles at least, so a set with more than n - ceil(t n) that no other holds has no links;
    # most sets without links have nearly all shingles to themselves, so a third of the shingles proves it
    crowded = kept(members.join(too_large(), "root").select("node", "holder"), "crowded")
    owners = shingles_of(crowded, 3).groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("other")).filter("node = other")
    apart = owners.groupBy("node").agg(F.count("*").alias("own")).join(members, "node").filter(F.col("own") > F.col("n") - F.ceil(percent * F.col("n") / 100))
    members = kept(members.join(kept(apart.select("node"), "apart"), "node", "left_anti"), "linkable")

    # what is left of a large block falls into small ones by exact counts; sets outside these have no links
    crowded = kept(members.join(too_large(), "root").select("node", "n", "holder"), "still-crowded")
    if not crowded.isEmpty():
        divided = exact_blocks(shingles_of(crowded.select("node", "holder"), 1), percent, f"{folder}/exact-blocks").join(crowded, "node")
        members = kept(members.join(crowded.select("node"), "node", "left_anti").unionByName(divided), "divided")

    split = kept(too_large().select("root", F.ceil(F.col("total") / CELL_SHINGLES).cast("int").alias("parts")), "split")
    total = members.agg(F.sum("n")).first()[0] or 0
    small = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(1 + 4 * total // CELL_SHINGLES)).alias("cell"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    part = F.pmod("node", "parts").cast("int")
    large = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.col("root").alias("cell"), F.least(part, j).alias("i"), F.greatest(part, j).alias("j")))
    cells = F.when(F.col("parts").isNull(), small).otherwise(large)
    placed = members.join(split, "root", "left").select("node", "root", "holder", cells.alias("at"))

    def take_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, flat, bounds in parts(batches):
            right = _digests(flat, bounds) == part.column(0).to_numpy()
            sets = [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            full = pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sets, pa.binary())], ["node", "root", "at", "shingles"])
            yield full.filter(pa.array(right))

    # a text already knows its cells when its set is taken, so that the wide sets are shuffled only once
    located = _likely_among(texts, members).join(placed.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("holder"))).select("node", "root", "at", "text")
    sets = located.mapInArrow(take_sets, "node long, root long, at array<struct<cell: long, i: int, j: int>>, shingles binary")
    sets = sets.select("node", "root", "shingles", F.explode("at").alias("at")).select("node", "root", "shingles", "at.*")

    def join_cell(cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in cell.drop_duplicates("node").groupby("root"):
            nodes = block["node"].to_numpy()
            group = join_block([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
            found.append(pd.DataFrame({"a": nodes, "b": nodes[group]}))
        return pd.concat(found)

    links = kept(sets.groupBy("cell", "i", "j").applyInPandas(join_cell, "a long, b long"), "links")
    groups = components(links, f"{folder}/groups").select("node", "root")
    grouped = known.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.filter("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    joined = grouped.join(least, "root", "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
