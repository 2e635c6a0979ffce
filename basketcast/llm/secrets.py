"""Find secrets in texts: key patterns, and credential values that would be hard to guess."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Where a credential is named in other words than in ASSIGN, and its value. Names may have a prefix, as in DB_PASSWORD, but
#: "compass" and the like are none. In prose, too, words follow "is" and "bearer", so there the value needs a digit, a later capital or
#: (after "is") a symbol that prose has not.
#: A value goes on to its closing quote, or else to the end of the visible characters.
CONTEXT = re.compile(
    r"""(?:
        (?:pass(?:word|wd|phrase|code)|(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)pass|pwd|secret|token|credentials?|(?:api|private|access|auth|secret)[\x20_-]?key|bearer)
        ["']?\x20{0,3}(?:[:=]|=>|\bis\b(?=\x20{0,3}["']?[!-~]*(?:[0-9]|(?-i:[a-z][!-~]*[A-Z])|[^\s\w"'.,;:!?()/-][!-~]*\w)))\x20{0,3}(?P<quote>["'])?(?:bearer\x20{1,3})?
        |authorization["']?\x20{0,3}[:=]\x20{0,3}["']?(?:bearer|basic|token)\x20{1,3}
        |\bbearer\x20{1,3}(?=[!-~]+(?-i:[0-9A-Z])|[0-9])
    )(?P<value>(?(quote)[!-~]*?(?=(?P=quote)(?:[],;:)}>]|[^!-~]|\Z))|(?!))|[!-~]{6,})""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
NAMES = ("pass", "pwd", "secret", "token", "credential", "key", "bearer", "authorization")

#: Words that guessing tools try first, most common first.
COMMON = (
    "password 123456 qwerty secret admin letmein welcome monkey dragon master login abc123 iloveyou sunshine princess football "
    "shadow superman trustno1 hello freedom whatever starwars changeme test guest root user default example the and pass love god "
    "summer winter spring autumn money cheese computer internet server service account please enter none null true false your"
).split()
RANK = {word: i + 1 for i, word in enumerate(COMMON)}


@lru_cache(maxsize=2)
def word_ranks(path: str | None) -> dict[str, int]:
    """Ranks of the common words, then of the words of a byte-level tokenizer's vocabulary, which lists frequent ones first.

    Only tokens that begin a word and have four letters or more count as words.
    """
    if path is None:
        return RANK
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    words = dict.fromkeys(t[1:].lower() for t in sorted(vocabulary, key=vocabulary.get) if t[0] == "\u0120" and len(t) > 4 and t[1:].isascii() and t[1:].isalpha())
    return {word: i + 1 for i, word in enumerate(dict.fromkeys([*COMMON, *words]))}


KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d|(?:19|20)\d\d")
LONGEST_WORD = 20


def _runs(value: str) -> Iterator[tuple[int, int, float]]:
    """Repeats, keyboard walks and dates in a value, as (start, end, log10 of the guesses they take)."""
    for follows, cost in (
        (lambda a, b: a == b, 1.5),
        *((lambda a, b, row=row, step=step: 0 <= (i := row.find(a)) and 0 <= i + step < len(row) and row[i + step] == b, 1.8) for row in KEY_ROWS for step in (1, -1)),
    ):
        start = 0
        for i in range(1, len(value) + 1):
            if i == len(value) or not follows(value[i - 1], value[i]):
                if i - start >= 3:
                    yield start, i, cost + math.log10(i - start)
                start = i
    for m in DATE.finditer(value):
        yield m.start(), m.end(), 2.1 if m.end() - m.start() == 4 else 4.6


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """log10 of the guesses needed for a value: the cheapest way to cut it into parts.

    Parts are common words (by rank, doubled for capitals), dates, repeats, keyboard or alphabet walks, and
    spans tried character by character. Each further part costs a factor of two for the order of parts.
    """
    low = value.lower()
    each = math.log10(sum(size for size, kind in ((10, r"\d"), (26, "[a-z]"), (26, "[A-Z]"), (33, r"[^\dA-Za-z]")) if re.search(kind, value)) or 1)
    parts: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _runs(low):
        parts.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        least = best[end - 1] + each
        for start, cost in parts.get(end, ()):
            least = min(least, best[start] + cost + 0.3)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := ranks.get(low[start:end]):
                least = min(least, best[start] + math.log10(2 * rank) + 0.3 * (value[start:end] != low[start:end]) + 0.3)
        best.append(least)
    return best[-1]


def takes_guesses(value: str, least: float, ranks: dict[str, int] = RANK) -> bool:
    """Whether ``guess_cost`` of a value is ``least`` or more; of most long values only the start is looked at.

    A whole value costs at most 40 less than its start: a part that the cut goes through has up to 19 characters
    before it, of 2 each.
    """
    return (len(value) > 200 and guess_cost(value[:200], ranks) >= least + 40) or guess_cost(value, ranks) >= least


def secret_spans(text: str, least_guesses: float = 10.0, ranks: dict[str, int] = RANK) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, ordered by start and kind."""
    low = text.lower()
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if any(name in low for name in NAMES):
        assigned = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [("assign", *s) for s in assigned]
        m = CONTEXT.search(text)
        while m:
            closed = m["quote"] and text.startswith(m["quote"], m.end())
            value = m["value"] if closed else m["value"].rstrip("\"'.,;:!?)")
            start, end = m.start("value"), m.start("value") + len(value)
            again = max(start, m.end() - 20)  # the end of what is no such secret may name one itself
            if not any(a <= start and end <= b for a, b in assigned) and takes_guesses(value, least_guesses, ranks):
                found.append(("guess", start, end))
                again = m.end()
            m = CONTEXT.search(text, again)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_secrets(docs: DataFrame, least_guesses: float = 10.0, words: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of secrets in every whole text.

    Kinds: ``assign`` (a named credential set to a value of 8 characters or more), ``access`` (cloud access
    keys), ``hex`` (32 or more hexadecimal digits) and ``guess``: other values beside a credential's name
    that take at least ten to the power ``least_guesses`` guesses (``guess_cost``), so that placeholders and
    plain words there are left alone. ``words`` names a byte-level tokenizer file on every node, whose vocabulary
    is the list of words (see ``word_ranks``).

    Returns the id column and ``spans``, an array of (kind, start, end) in code points, a row for each input
    row. Null and empty texts have an empty array; an empty table gives no rows. Only the two named
    columns are read.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", least_guesses, word_ranks(words))] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(scan, T.StructType([docs.schema[id_col], T.StructField("spans", SPANS)]))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, least_guesses: float = 10.0, words: str | None = None, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """The same rows with ``mark`` in place of every secret (see ``find_secrets``); overlapping spans get one."""
    at = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        spans = secret_spans(text, least_guesses, word_ranks(words)) if text else []
        if not spans:
            return text
        out, upto = [], 0
        for _, start, end in spans:
            if start >= upto:
                out += [text[upto:start], mark]
            upto = max(upto, end)
        return "".join(out) + text[upto:]

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, text_col, pa.array([clean(t.as_py()) for t in batch.column(at)], batch.column(at).type))

    return docs.mapInArrow(redact, docs.schema)
