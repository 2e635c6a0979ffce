"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last
returns the pieces of training sequences. ``run`` writes each stage's result as Parquet and reads it again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import jaccard, mixing, packing, quality, secrets
from basketcast.session import run_folder


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality policy rejects; their number is an observed metric of the query.

    Null texts are rejected, as they have too few words; repeated rows are judged alike. An empty table stays empty.
    """
    passes = quality.passes(F.col("failures"), "v1")
    ledger = quality.quality_ledger(docs, with_rows=True)
    # the observation also keeps Spark from moving the filter, and with it a second copy of all rules, below the measuring
    observed = ledger.observe("quality rules", F.count("*").alias("documents"), F.count_if(~passes).alias("rejected"))
    return observed.filter(passes).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id; one without an id only if all are.

    Ids may repeat or be null, so a row is known by its id and its text. Of rows that are equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    keyed = docs.select(key.alias("key"), "text", F.struct("*").alias("document"))
    groups = jaccard.near_duplicates(keyed, id_col="key").groupBy("key").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    listed = f"{run_folder(spark, 'copies')}/keys"
    groups.filter("key <> first or rows > 1").select("key", F.expr("key = first").alias("stays")).write.parquet(listed)
    copies = spark.read.parquet(listed)
    # most documents have no copies, and so needn't be moved to look for them
    marked = jaccard.mark_likely(keyed.select("key", "document"), "key", copies, "key")
    looked_up = marked.filter("likely").join(copies, "key", "left")
    single = marked.filter("not likely").select("document").unionByName(looked_up.filter("stays is null").select("document"))
    return single.unionByName(looked_up.filter("stays").groupBy("key").agg(F.min("document").alias("document")).select("document")).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark. Null texts stay null; every row stays."""
    return secrets.redact_secrets(docs, words=_tokenizer()).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source the words that its weight gives it; a document may occur up to three times.

    Null and empty texts have no words and are left out; documents without a source are one source, and repeated rows each take part.
    """
    return mixing.deal_documents(mixing.plan_mix(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 2048. A null text has only its end mark; an empty table gives no pieces."""
    return packing.pack_documents(docs, _tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
