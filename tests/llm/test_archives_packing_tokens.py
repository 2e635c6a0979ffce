"""Archives, packing and token counts: round trips and comparisons with the tokenizer's own library."""

import base64
import hashlib
import random

import numpy as np
from tokenizers import Tokenizer

from basketcast.llm.packing import best_fit_decreasing, pack_documents
from basketcast.llm.token_counts import count_tokens
from basketcast.llm.warc import read_archives, write_archives

TEXTS = [
    "", None, " ", "a b  c  d 　 e\n\n f", "x<|endoftext|>y <|endoftext|>", "it's don't !'s ''s 's's\t a 'é ×÷ a×b ª º a²",
    "日本 語   z \x00 a\x7f b", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "many words here " * 3000, "a" * 9000, "same text", "same text",
]


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, f"http://x/{i} y", i) for i, t in enumerate(texts)], "doc_id long, text string, url string, length long")


def test_pages_survive_the_archive(spark, scratch):
    pages = rows(spark, [*TEXTS, "ü" * 40_000]).union(spark.createDataFrame([(None, "no key", None, 1)], "a long, b string, c string, d long"))
    write_archives(pages, f"{scratch}/warc", key_col="doc_id", text_col="text")
    found = read_archives(spark, f"{scratch}/warc").collect()
    assert len(found) == pages.count() and all(r.complete for r in found)
    texts = {r.doc_id: (r.text or "").encode() for r in pages.collect()}
    keeper = {}
    for key, payload in texts.items():
        keeper[payload] = max(keeper.get(payload, -1), -1 if key is None else key)
    for r in found:
        key = None if r.key is None else int(r.key)
        payload = texts[key]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        if key is None or keeper[payload] == key:
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", str(keeper[payload]), None)


def test_a_missing_segment_is_noticed(spark, scratch):
    write_archives(rows(spark, ["long page " * 5000]), f"{scratch}/warc", key_col="doc_id", text_col="text")
    archive = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").collect())
    records = archive.split(b"WARC/1.1\r\n")[1:]
    for name, kept in (("whole", records), ("twice and unordered", records[::-1] + records), ("cut", records[:1] + records[2:])):
        folder = f"{scratch}/{len(kept)}"
        spark.createDataFrame([(b"WARC/1.1\r\n".join([b"", *kept])[:-4],)], "value binary").selectExpr("cast(value as string)").coalesce(1).write.option("lineSep", "\r\n\r\n").text(folder)
        (found,) = read_archives(spark, folder).collect()
        assert found.complete == (name != "cut") and (found.payload is None) == (name == "cut"), name


def test_no_pages_make_no_records(spark, scratch):
    write_archives(rows(spark, []), f"{scratch}/warc", key_col="doc_id", text_col="text")
    assert read_archives(spark, f"{scratch}/warc").count() == 0


def test_each_item_goes_to_the_tightest_window():
    rng = random.Random(1)
    lengths = [rng.randint(1, 64) for _ in range(400)]
    room, expected = [], []
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [w for w in range(len(room)) if room[w] >= lengths[i]]
        if not fits:
            room.append(64)
            expected.append([])
            fits = [len(room) - 1]
        w = min(fits, key=lambda w: room[w])
        room[w] -= lengths[i]
        expected[w].append(i)
    found = best_fit_decreasing(lengths, 64)
    assert sorted(i for w in found for i in w) == [*range(400)]
    assert sorted(sum(lengths[i] for i in w) for w in found) == sorted(sum(lengths[i] for i in w) for w in expected)


def test_every_id_is_packed_once(spark, tokenizer):
    docs = rows(spark, TEXTS * 3)
    plain = Tokenizer.from_file(tokenizer)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS * 3)}
    pieces = pack_documents(docs, tokenizer, window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.doc_tokens == len(ids[p.doc_id]) and len(p.ids) == 4 * p.length
    for doc, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids[doc]
    assert by_doc.keys() == ids.keys()
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 256
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding <= 0.02 * sum(map(len, ids.values()))
    assert pack_documents(rows(spark, []), tokenizer).count() == 0


def test_counts_come_from_the_cache_or_are_added(spark, scratch, tokenizer):
    docs, plain = rows(spark), Tokenizer.from_file(tokenizer)
    cache = f"{scratch}/cache"
    for texts, stored in ((docs, len(set(TEXTS) - {None})), (docs.union(docs), len(set(TEXTS) - {None})), (rows(spark, ["new", *TEXTS]), len(set(TEXTS)))):
        found = count_tokens(texts, tokenizer, cache).collect()
        texts = texts.collect()
        expected = sorted((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids)) for r in texts)
        assert sorted(map(tuple, found)) == expected
        assert spark.read.parquet(cache).count() == stored
    assert count_tokens(rows(spark, []), tokenizer, cache).count() == 0


def test_null_ids_are_counted(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(None, "one two"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in count_tokens(docs, tokenizer, f"{scratch}/cache").collect()) == [0, 2]
