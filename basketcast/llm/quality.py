"""Quality rules as a ledger: measure each document once, keep failures as bits, decide by policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \\u0009-\\u000D"
#: Thai to Myanmar, Khmer, Chinese and Japanese with their punctuation: scripts without spaces between words.
UNSPACED = "\\u0E00-\\u109F\\u1780-\\u17FF\\u3000-\\u30FF\\u31F0-\\u31FF\\u3400-\\u4DBF\\u4E00-\\u9FFF\\uF900-\\uFAFF\\uFF00-\\uFFEF\\x{20000}-\\x{3FFFF}"


@dataclass(frozen=True)
class Rule:
    """A rule fails a document where ``fails`` (SQL over the ledger's measurements) is true."""

    name: str
    fails: str


#: The place of a rule is its bit, so rules are only ever added at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    # runs between spaces are words only where the script puts spaces between words
    Rule("word_length", "2 * n_unspaced <= word_chars and (word_chars < 2 * n_words or word_chars > 15 * n_words)"),
)

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "word_length"),
}


def policy_mask(policy: str) -> int:
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def words(text: Column) -> Column:
    """The words of a text: runs without U+0020 and U+0009 to U+000D. Null and blank texts have none."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACES}]+|[{SPACES}]+\\z", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACES}]+"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_rows: bool = False) -> DataFrame:
    """Measure every whole text once and note each failed rule as a bit of ``failures``.

    Returns the id column, the measurements and ``failures``, a row for each input row; a null text is
    measured as empty and fails ``few_words``. ``n_repeat_words`` counts the words inside 3-word windows
    that occur twice or more in the text, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_unspaced`` the characters of scripts without spaces between words. Nothing is shuffled, and only the two named columns are read; ``with_rows`` adds the whole input row
    as the struct ``document``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    measured = (
        docs.select(F.struct("*" if with_rows else id_col).alias("document"), F.col(text_col).alias("text"))
        .withColumns({"words": words(F.col("text")), "lines": lines})
        .select(
            "document",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, f"[{SPACES}]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", "")).cast("long").alias("n_unspaced"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(
                "if(size(words) < 3, cast(array() as array<bigint>), "
                "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
            ).alias("windows"),
        )
        .withColumn(
            "sorted",
            F.when(
                F.size("windows") > F.size(F.array_distinct("windows")),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("window"), i.alias("at")))),
            ),
        )
        .withColumn(
            "repeated",
            F.expr(
                "filter(transform(sorted, (x, j) -> if(x.window <=> get(sorted, j - 1).window or x.window <=> get(sorted, j + 1).window, x.at, null)), p -> p is not null)"
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.expr("size(array_distinct(flatten(transform(repeated, p -> array(p, p + 1, p + 2)))))"), F.lit(0)).cast("long"),
        )
        .withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0)))
    )
    failures = " | ".join(f"if({r.fails}, {1 << bit}L, 0L)" for bit, r in enumerate(RULES))
    return measured.select(
        *(["document"] if with_rows else []),
        F.col("document").getField(id_col).alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_unspaced",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        F.expr(failures).alias("failures"),
    )


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those kept if only it were dropped.

    The ledger is first counted by failure bits, at most two to the number of rules rows. Returns
    ``rule``, ``failed`` and ``rejected_alone``; for an empty ledger, zeros.
    """
    mask = policy_mask(policy)
    bits = ledger.select(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).groupBy("bits").count()
    sums = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << bit).cast("long")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == 1 << bit, F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
        for bit, r in enumerate(RULES)
        if mask >> bit & 1
    ]
    return bits.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
