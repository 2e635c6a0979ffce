"""Quality rules, mixing, secrets, languages and toxicity against plain Python versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketcast.llm import languages, mixing, quality, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "a bb ccc the of #tag $5 <b> é ñandú x|y".split()


def random_texts(n=150, seed=2):
    rng = random.Random(seed)
    texts = [None, "", "  \t\n", "one", "\n\na a\na a\n a a\n", " lead and trail x ", "a a a a a", "x " * 30_000]
    return texts + ["".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", "  ", "\n", "\r\n"]) for _ in range(rng.randint(1, 200))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, size long")


def test_quality_measurements(spark):
    texts = random_texts()
    ledger = quality.quality_ledger(frame(spark, texts))
    for r in ledger.collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text[:80])
        assert bool(r.failures & 1) == (len(words) < 50) and bool(r.failures & 2) == (100 * len(repeated) > 50 * len(words))
    rows = ledger.select("failures").collect()
    mask = quality.policy_mask("v1")
    for r in quality.ablation(ledger, "v1").collect():
        bit = 1 << [x.name for x in quality.RULES].index(r.rule)
        assert r.failed == sum(bool(x.failures & bit) for x in rows) and r.rejected_alone == sum(x.failures & mask == bit for x in rows)
    assert {r.failed for r in quality.ablation(ledger.limit(0), "base").collect()} == {0}


def test_word_length_leaves_scripts_without_spaces_alone(spark):
    # made up for the test: 60 sentences of 20 different characters or more, one run each, and as long runs of Latin letters
    rng = random.Random(9)

    def text(first, last, end, n=60):
        return " ".join("".join(chr(rng.randint(ord(first), ord(last))) for _ in range(rng.randint(20, 30))) + end for _ in range(n))

    texts = [text("一", "龥", "。"), text("ぁ", "ん", "。"), text("ก", "ฮ", ""), text("\U00020000", "\U0002A6D0", "。"), text("a", "z", "."), text("가", "힣", "."), text("一", "龥", "。", 5) + text("a", "z", ".")]
    ledger = quality.quality_ledger(frame(spark, texts)).withColumn("kept", quality.passes(F.col("failures"), "v1"))
    assert [r.kept for r in ledger.orderBy("doc_id").collect()] == [True] * 4 + [False] * 3


def targets_by_resharing(sizes, weights=(1, 2, 3), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, excess, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while excess > 1e-9 and open_:
        share = excess / sum(weight[s] for s in open_)
        excess = 0.0
        for s in [*open_]:
            target[s] += share * weight[s]
            if target[s] > most * sizes[s]:
                excess += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.discard(s)
    return target


def test_mix_takes_each_source_to_its_target(spark):
    rng = random.Random(4)
    counts = {"a": 40, "b": 5, "é": 300, "z": 1, None: 30, "empty": 2}
    rows = [(i, " ".join(["w"] * (0 if s == "empty" else rng.randint(1, 400))), s, 7) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    mix = mixing.plan_mix(docs, shards=5, block_words=1000)
    found = mix.select("document.doc_id", "document.source", "size", "source_size", "target", "taken", "copies").collect()
    sizes = {s: sum(len(t.split()) for _, t, x, _ in rows if x == s) for s in counts}
    expected = targets_by_resharing(sizes)
    for s in counts:
        own = [r for r in found if r.source == s]
        assert len(own) == counts[s] and all(r.source_size == sizes[s] and math.isclose(r.target, expected[s], abs_tol=1e-6) for r in own)
        assert abs(sum(r.taken for r in own) - expected[s]) <= 1
    assert all(r.taken == sum(c.words for c in r.copies) <= 3 * r.size for r in found)
    assert {c.shard for r in found for c in r.copies} == {*range(5)}
    again = mixing.plan_mix(docs.repartition(7), shards=5, block_words=1000).select("document.doc_id", "size", "source_size", "target", "taken", "copies")
    assert sorted(map(str, again.collect())) == sorted(str(r) for r in mix.select("document.doc_id", "size", "source_size", "target", "taken", "copies").collect())
    dealt = mixing.deal_documents(mix)
    assert dealt.columns == docs.columns
    taken = Counter()
    for r in dealt.collect():
        taken[r.doc_id] += len(r.text.split())
    assert taken == Counter({r.doc_id: r.taken for r in found if r.taken})
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_shards_grow_in_number_not_in_size(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "'a' as source")
    for block_words, least in ((1000, 16), (10, 17)):  # about a third of the small blocks get no document
        words = Counter()
        for r in mixing.plan_mix(docs, block_words=block_words).select("copies").collect():
            words.update({c.shard: c.words for c in r.copies})
        assert sum(words.values()) == 30_000 and len(words) >= least
        assert block_words == 1000 or max(words.values()) < 2 * mixing.SHARD_BLOCKS * block_words


def test_secret_patterns_and_guess_costs(spark):
    # all credentials here are made up for the test
    cases = {
        "password=abcdefgh1": [("assign", 0, 18)],
        "token=secret:abcdefgh12": [],
        'é "API_KEY": "k/9_x.y=Zz11" AKIAABCDEFGHIJKL12': [("assign", 3, 26), ("access", 28, 46)],
        "f" * 31 + "g" + "0" * 32: [("hex", 32, 64)],
        "my password is Xk#9v!Lq2$wT now": [("guess", 15, 27)],
        "the password is password123 and passphrase: qwertyuiop": [],
        None: [], "": [],
    }
    docs = spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [*cases.values()]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == "[SECRET]" and clean[6] is None and clean[4] == "my password is [SECRET] now" and clean[5] == [*cases][5]
    assert secrets.guess_cost("monkey1999") < secrets.guess_cost("mzqkey1x9w") and secrets.guess_cost("aaaaaaaaaaaa") < 4
    assert secrets.find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "before, secret, after",
    [
        # all credentials here are made up for the test
        ("aws_secret_access_key = ", "wJq7+rXt/FEMI9K7MDbN/bPxRfiCYzzExaMpLeK3", "\n"),
        ("export DB_PASSWORD=", "p@9!xKv#2Lq$", " # local"),
        ("dbpass2 is no name, dbpass: ", "p@9!xKv#2Lq$", ""),
        ("curl -H 'Authorization: Bearer ", "mF_9.B5f-4.1JqM", "' x"),
        ("Authorization: Basic ", "bWFkZTp1cC1mb3ItdGVzdA==", ""),
        ("sent with bearer ", "mF_9.B5f-4.1JqM", ""),
        ("access_token: Bearer ", "mF_9.B5f-4.1JqM", ""),
        ("my_secret: password is ", "Xk#9v!Lq2$wT", " now"),
    ],
)
def test_credentials_named_with_a_prefix_or_in_a_header(before, secret, after):
    found = secrets.secret_spans(before + secret + after)
    assert [s for s in found if s[0] == "guess"] == [("guess", len(before), len(before + secret))]


def test_long_credentials_are_covered_whole():
    # all credentials here are made up for the test
    rng = random.Random(8)
    key = "".join(rng.choices("abcdefghijkmnopqrstuvwxyzABCDEFGH0123456789+/", k=5000))
    assert secrets.secret_spans(f"private_key: {key[:400]} end") == [("guess", 13, 413)]
    assert secrets.secret_spans(f"bearer: {key}") == [("guess", 8, 5008)]
    assert secrets.secret_spans("passphrase: " + "z" * 5000) == []
    # without spaces around it, a quoted value still ends at its quote
    assert secrets.secret_spans(f'{{"auth_key":"{key[:300]}","note":"plain","pwd":"Xk#9v"!Lq2$wT!"}}') == [("guess", 13, 313), ("guess", 337, 337 + len("Xk#9v\"!Lq2$wT!"))]


def test_prose_beside_names_is_no_secret():
    assert secrets.secret_spans("The standard bearer understands that the compass is magnificent; authorization is required.") == []


def test_words_of_a_vocabulary_are_no_secret(tokenizer):
    ranks = secrets.word_ranks(tokenizer)
    prose = """The password is required before the token is generated by the server. The secret is preparation, and this password is
    case-sensitive; the passphrase is optional/unused. Our credentials are checked, a bearer understands why the token is (usually) refreshed.
    passphrase: international auth_key => authentication private key: unavailable"""
    assert secrets.secret_spans(prose, 10.0, ranks) == []
    # all credentials here are made up for the test
    for value in ("kT9#xw2LmQ", "correct$horse7battery", "qZxVbnWpLrTk", "p@9!xKv#2Lq$"):
        assert secrets.secret_spans(f"the password is {value}, ok", 10.0, ranks) == [("guess", 16, 16 + len(value))]


def cheapest_cut(value):
    """The cost over all ways to cut a value, as the sum over parts found one by one."""
    from math import log10

    each = log10(sum(n for n, kind in ((10, str.isdigit), (26, str.islower), (26, str.isupper), (33, lambda c: not c.isalnum())) if any(map(kind, value))) or 1)
    runs = {(a, b): cost for a, b, cost in reversed(sorted(secrets._runs(value.lower()), key=lambda r: r[2]))}

    def cost(start, end):
        options = [each] if end == start + 1 else []
        if (start, end) in runs:
            options.append(runs[start, end] + 0.3)
        if rank := secrets.RANK.get(value[start:end].lower()) if end - start > 2 else None:
            options.append(log10(2 * rank) + 0.3 * (value[start:end] != value[start:end].lower()) + 0.3)
        return min(options, default=float("inf"))

    def best(start):
        return min((cost(start, end) + best(end) for end in range(start + 1, len(value) + 1)), default=0.0)

    return best(0)


@pytest.mark.parametrize("value", ["Monkey99", "aaaab1", "qwertyX", "p4ss2019!", "loveLOVE", "20210304", "zxcvb", "k"])
def test_guess_cost_is_that_of_the_cheapest_cut(value):
    assert abs(secrets.guess_cost(value) - cheapest_cut(value)) < 1e-9


def test_a_last_line_separator_is_a_word(spark):
    texts = ["one two \x85", "one two \u2028", "one two \n"]
    assert [r.n_words for r in quality.quality_ledger(frame(spark, texts)).orderBy("doc_id").collect()] == [3, 3, 2]


def test_rare_letters_count():
    assert languages.profiles().text("\U00030005\U00030006 \U00031350") is not None and languages.profiles().text("12 ...") is None


LANGUAGES = {"en": "the of and that with this thing ring", "fr": "que les été dans pour être avec où", "de": "über nicht sch ung keit der und ein"}


def test_held_out_languages(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(LANGUAGES[lang].split(), k=20)), lang) for i, lang in enumerate([*LANGUAGES] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 34 !", "fr"), (902, "that thing", None)], "doc_id long, text string, lang string")
    prototypes = languages.language_prototypes(docs.filter("doc_id < 60 or doc_id >= 900"))
    found = {r.doc_id: r for r in languages.predict_language(docs, prototypes).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[60:]]) > 0.97
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "en"] and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in languages.predict_language(docs.limit(3), {}).collect()} == {"und"}
    assert languages.language_prototypes(docs.limit(0)) == {}


def test_ordinal_model_orders_severity(spark):
    # "vile", "nasty" and "foul" stand in for insults, made up for the test
    rng = random.Random(5)
    plain = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + rng.sample(["vile", "nasty", "foul"], i % 4)), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:400]] + [(1, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()}
    assert np.mean([found[i].toxic == bool(x) for i, _, x in rows[400:]]) > 0.98 and not found[9000].toxic
    by_number = [np.mean([found[i].severity for i, _, _ in rows[400:] if i % 4 == n]) for n in range(4)]
    assert by_number == sorted(by_number)
    assert toxicity.score_severity(docs, toxicity.fit_severity(docs, labels.limit(0))).agg(F.max("severity")).first()[0] == 0


@pytest.mark.parametrize("grades", [[0, 1, 2, 3], [0, 1]])
def test_thresholds_are_ordered(grades):
    texts = [np.array([g + 1], np.uint64) for g in grades for _ in range(20)]
    model = toxicity.SeverityModel.fit(texts, np.repeat(grades, 20))
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == max(grades)
    assert model.chances(pa.array(["x", None])).shape == (2, max(grades))
