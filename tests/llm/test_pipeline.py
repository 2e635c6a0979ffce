"""The stages together on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    # texts and the credential are made up for the test
    rng = random.Random(6)
    texts = [" ".join(rng.choice("alpha beta gamma delta rho sigma tau omega kappa".split()) + str(rng.randint(0, 99)) for _ in range(80)) for _ in range(30)]
    texts += [texts[0], texts[1] + " more", None, "", "too short", texts[2][:300] + " password=abcdefgh12345 " + texts[3]]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
        if name == "near duplicates":
            assert {r.doc_id for r in kept.collect()} == {*range(30), 35}
        if name == "secret scan":
            assert not kept.filter("text like '%abcdefgh12345%'").count() and kept.filter("text like '%[SECRET]%'").count() == 1
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} <= {*range(30), 35} and all(p.length > 0 for p in pieces)
    assert corpus_pipeline.pack_into_sequences(spark, kept.limit(0), scratch).count() == 0


def test_near_duplicates_with_repeated_and_null_ids(spark, scratch):
    # texts are made up for the test
    rng = random.Random(7)
    a, b, c, d, e, f = (" ".join(f"w{rng.randint(0, 9999)}" for _ in range(60)) for _ in range(6))
    rows = [
        (1, a, "x"), (1, a, "x"), (1, a, "y"),  # loaded again, once from another source
        (2, b, "x"), (2, a + " more", "x"),  # one id for a text of its own and a copy
        (None, c, "x"), (None, c, "x"), (None, d, "x"),  # no ids
        (3, e, "x"), (None, e, "x"), (4, e, "x"),
        (5, f, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(f"{scratch}/docs"), scratch)
    assert kept.columns == docs.columns
    expected = [(1, a, "x"), (2, b, "x"), (None, c, "x"), (None, d, "x"), (3, e, "x"), (5, f, "x")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
