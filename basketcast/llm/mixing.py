"""Mix sources to target weights: exact word quotas, dealt in permuted blocks to output shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from basketcast.llm.quality import SPACES
from basketcast.session import run_folder

SHARD_BLOCKS = 50


def word_count(text: Column) -> Column:
    """Number of runs without U+0020 and U+0009 to U+000D in a text; 0 for null."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SPACES}]+", "x")
    return F.length(F.regexp_replace(kept, f"[{SPACES}]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The target of each source, from rows (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of all sizes.
    A target stops at ``most`` times its source's size; what is over goes to the other sources by
    weight until no target is above. So every open target is one level times its weight: sources are
    closed in the order of their limit by weight until the level left for the rest is within the next
    limit. Returns ``source``, its ``number`` in order,
    ``source_size`` and ``target``.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    closing = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = closing.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    level = F.col("level") * F.col("weight")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
        .withColumns({"place": F.row_number().over(closing), "closed": F.coalesce(F.sum("source_size").over(before), F.lit(0)), "closed_weight": F.coalesce(F.sum("weight").over(before), F.lit(0))})
        .withColumn("level", (F.sum("source_size").over(everything) - most * F.col("closed")) / (F.sum("weight").over(everything) - F.col("closed_weight")))
        .withColumn("level", F.min(F.when(level <= most * F.col("source_size"), F.struct("place", "level"))).over(everything)["level"])
        .select("source", "number", "source_size", F.least(level, (most * F.col("source_size")).cast("double")).alias("target"))
    )


def _split_among_shards(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal blocks (source number, block, copy) to shards by halving the shards again and again.

    A node's blocks are put in random order and cut where the left half of its shards has its part. That
    draws each half's blocks by source from the multivariate hypergeometric distribution, and the
    quotas of the sources stay exact. The table has a row per block, not per document.
    """
    nodes = blocks.withColumns({"first": F.lit(0), "width": F.lit(shards)})
    for level in range(math.ceil(math.log2(shards))):
        node = W.partitionBy("first", "width")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), "number", "block", "copy"), "number", "block", "copy")
        left = F.col("width") - F.floor(F.col("width") / 2).cast("int")
        goes_left = F.row_number().over(order) * F.col("width") <= F.count("*").over(node) * left
        nodes = nodes.withColumn("goes_left", goes_left).withColumns(
            {
                "first": F.when(F.col("goes_left"), F.col("first")).otherwise(F.col("first") + left),
                "width": F.when(F.col("goes_left"), left).otherwise(F.col("width") - left),
            }
        )
    return nodes.select("number", "block", "copy", F.col("first").alias("shard"))


def plan_mix(
    docs: DataFrame,
    size: Column | None = None,
    shards: int | None = None,
    block_words: int = 100_000,
    seed: int = 11,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Take words from each source to its target (see ``source_targets``) and deal them to shards.

    A hash puts each document into one of its source's blocks of about ``block_words`` words and orders it
    there. A source gives all its blocks once for each whole time that the target holds its size, then
    blocks in random order up to the rest; the document at that point gives only its first words. So the
    sum taken is the target, rounded to a word. The blocks go to the shards by a hypergeometric splitting
    tree. Without a number of ``shards`` there are 16, or more where a shard would get over ``SHARD_BLOCKS`` blocks, so
    that its size stays bounded. The same rows always give the same mix.

    Returns a row for each input row: ``document`` (all input columns), ``size`` (words; by default those of
    the column ``text``), ``source_size``, ``target`` (its source's), ``taken`` (words taken, repeats counted)
    and ``copies``, an array of (shard, words). Null texts have no words and no copies; null sources are one
    source, the last; repeated rows each take part; an empty table gives no rows.
    """
    size = word_count(F.col("text")) if size is None else size
    order = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    sized = docs.select(F.struct("*").alias("document"), size.cast("long").alias("size"), F.col(source_col).alias("source"), order.alias("order"))
    folder = run_folder(docs.sparkSession, "mix")

    targets = _kept(source_targets(sized.select("source", "size"), weights, most), f"{folder}/targets").select(
        F.col("source").alias("of"),
        "number",
        "source_size",
        "target",
        F.ceil((F.col("source_size") + 1) / block_words).alias("n_blocks"),
        F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long").alias("times"),
    )
    targets = targets.withColumn("rest", F.round("target").cast("long") - F.col("times") * F.col("source_size"))
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("block", F.pmod("order", "n_blocks"))

    by_chance = W.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    blocks = _kept(
        placed.groupBy("number", "block", "times", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("block_start", F.coalesce(F.sum("words").over(by_chance.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))),
        f"{folder}/blocks",
    )
    copies = blocks.select("number", "block", F.explode(F.expr("filter(sequence(1L, times + 1), c -> c <= times or block_start < rest)")).alias("copy"))
    shards = shards or max(16, math.ceil(copies.count() / SHARD_BLOCKS))
    dealt = (
        _split_among_shards(copies, shards, seed)
        .groupBy("number", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("to"))
    )
    dealt = _kept(blocks.select("number", "block", "block_start", "words", "rest").join(dealt, ["number", "block"], "left"), f"{folder}/dealt")

    # one block of a source is taken in part: its documents in order up to the one where the rest runs out
    cut = F.col("rest") - F.col("block_start")
    partly = dealt.filter((cut > 0) & (cut < F.col("words"))).select("number", "block", cut.alias("cut"))
    in_block = W.partitionBy("number").orderBy("order").rangeBetween(W.unboundedPreceding, W.currentRow)
    ends = (
        placed.select("number", "block", "order", "size")
        .join(partly, ["number", "block"])
        .withColumn("upto", F.sum("size").over(in_block))
        .groupBy("number", "block", "order", "upto", "cut")
        .agg(F.sum("size").alias("together"))
        .filter((F.col("upto") >= F.col("cut")) & (F.col("upto") - F.col("together") < F.col("cut")))
        .select("number", "block", F.col("order").alias("last"), F.col("together"), (F.col("cut") - F.col("upto") + F.col("together")).alias("left"))
    )
    ends = _kept(ends, f"{folder}/ends")
    whole = F.when(cut >= F.col("words"), F.col("size")).when((cut <= 0) | (F.col("order") > F.col("last")), 0).when(F.col("order") < F.col("last"), F.col("size"))
    # documents with the same id have the same place, so they share what is left there
    part = F.coalesce(whole.otherwise(F.floor(F.col("size") * F.col("left") / F.greatest("together", F.lit(1)))), F.lit(0)).cast("long")
    return (
        placed.join(dealt.drop("rest").join(ends, ["number", "block"], "left"), ["number", "block"])
        .withColumn("part", part)
        .select(
            "document",
            "size",
            "source_size",
            "target",
            (F.col("times") * F.col("size") + F.col("part")).alias("taken"),
            F.expr("filter(transform(coalesce(to, array()), (s, i) -> named_struct('shard', s, 'words', if(i < times, size, part))), x -> x.words > 0)").alias("copies"),
        )
    )


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Written and read again, so that Spark knows the table's size and broadcasts it only if it is small."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def deal_documents(mix: DataFrame, seed: int = 11, text_col: str = "text") -> DataFrame:
    """The mixed documents: a row for each copy, with the input's columns, each shard shuffled on its own.

    The copy of a document that is taken in part keeps only its first words.
    """
    copies = mix.select("document", "size", F.posexplode("copies").alias("copy", "taken"))
    starts = f"split(document.`{text_col}`, '(?<=[{SPACES}])(?=[^{SPACES}])')"
    first_words = F.expr(f"array_join(slice({starts}, 1, cast(taken.words as int) + if(document.`{text_col}` rlike '^[{SPACES}]', 1, 0)), '')")
    text = F.when(F.col("taken.words") < F.col("size"), first_words).otherwise(F.col(f"document.`{text_col}`"))
    return (
        copies.select(F.col("document").withField(f"`{text_col}`", text).alias("document"), F.col("taken.shard").alias("shard"), "copy")
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "copy", F.col("document").getField(text_col)))
        .select("document.*")
    )
