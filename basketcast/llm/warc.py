"""Write pages as WARC archives with Spark's text writer, and read archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.session import run_folder

END = b"\r\n\r\n"
CHUNK = 4096

RECORDS = "record_id string, record_type string, key string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, complete boolean"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _chunked(payload: bytes) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for i in range(0, len(payload), CHUNK) if (c := payload[i : i + CHUNK])]
    return b"".join(parts) + b"0" + END


def _unchunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2 + size
        parts.append(body[line_end + 2 : at])
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is not closed")
        at += 2


def _head(fields: dict[str, object], length: int) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {length}"]
    return "\r\n".join(lines).encode() + END


def _records(key: object, uri: str | None, payload: bytes, keeper: object, revisit: bool, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page, each without the blank lines that end it."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-Key": key,
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        block = http + b"Content-Length: %d" % len(payload) + END
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-Key": keeper}
        yield _head(fields | profile, len(block)) + block
        return
    block = http + b"Transfer-Encoding: chunked" + END + _chunked(payload)
    if len(block) <= segment:
        yield _head(fields, len(block)) + block
        return
    for number, at in enumerate(range(0, len(block), segment), 1):
        part = block[at : at + segment]
        more = {"WARC-Segment-Number": number}
        if number > 1:
            more |= {"WARC-Segment-Origin-ID": record_id}
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date}
        if at + segment >= len(block):
            more |= {"WARC-Segment-Total-Length": len(block)}
        yield _head(fields | more, len(part)) + part


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, segment: int = 16_384, records_per_file: int = 4096, key_col: str = "page_id", uri_col: str = "url", text_col: str = "html") -> None:
    """Write one response or revisit record per row, with the text in UTF-8 as payload.

    Of rows with equal payloads of at least ``revisit_from`` bytes, those with the largest key are responses
    and the others revisits of it; smaller payloads are always responses. Blocks longer than ``segment``
    bytes are cut into a first record and continuation records, so a file has at most
    ``records_per_file`` times ``segment`` bytes besides heads. Null texts have an empty payload; a null
    key or address leaves out its field; an empty table writes no record. Only the named columns are read.

    Archives go through Spark's text writer, whose line separator is the blank lines that end a record,
    so they can be written wherever Spark can write.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key_col).alias("key"), F.col(uri_col).alias("uri"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    digests = rows.filter(F.length("payload") >= revisit_from).select("key", "digest")
    keepers = digests.groupBy("digest").agg(F.max("key").alias("keeper"))
    revisits = f"{run_folder(spark, 'warc')}/revisits"
    digests.distinct().join(keepers, "digest").filter(~F.col("key").eqNullSafe(F.col("keeper"))).write.parquet(revisits)
    # read again so that Spark knows the size: with few revisits the payloads aren't shuffled
    known = spark.read.parquet(revisits).select(F.col("key").alias("of"), F.col("digest").alias("same"), "keeper")
    labelled = rows.join(known, F.col("key").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(5))):
                found = [*_records(*(x.as_py() for x in row), date, segment)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    labelled.select("key", "uri", "payload", "keeper", F.col("same").isNotNull().alias("revisit")).mapInArrow(records, "record binary").select(
        F.col("record").cast("string").alias("value")
    ).write.option("lineSep", END.decode()).option("maxRecordsPerFile", records_per_file).text(folder)


def _parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record of an archive."""
    archive, at = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive, 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        head_end = archive.index(END, at)
        lines = archive[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = head_end + 4 + int(fields["content-length"])
        yield fields, archive[head_end + 4 : at]


def _finished(fields: dict[str, str], block: bytes | None) -> tuple:
    """A row of RECORDS; ``block`` is None where segments are missing."""
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind, payload, size = fields.get("warc-type"), None, None
    try:
        head, _, body = (block or b"").partition(END)
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
        if kind == "revisit":
            size = int(http["content-length"]) if "content-length" in http else None
        elif block is not None:
            payload = _unchunked(body) if http.get("transfer-encoding", "").lower() == "chunked" else body if head.startswith(b"HTTP/") else block
            if digest and payload_digest(payload) != digest:
                payload = None
    except ValueError:
        payload = None
    if payload is not None:
        digest, size = payload_digest(payload), len(payload)
    return fields.get("warc-record-id"), kind, fields.get("page-key"), fields.get("warc-target-uri"), fields.get("refers-to-page-key"), payload, size, digest, kind == "revisit" or payload is not None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every response, revisit or other record of the archives in a folder, with its payload decoded.

    Records in segments are put together: their continuation records are grouped by the identifier of
    the first, ordered by segment number and checked against the total length. Chunked transfer framing
    is then removed and the payload held against its digest. Where a segment is missing, a length or the
    framing is wrong or the digest differs, ``payload`` is null and ``complete`` false. A segment that is in the
    archives twice counts once. Revisits have no payload; their ``payload_bytes`` and ``payload_digest`` are those
    that they state. Only records in segments are shuffled. A file is read whole, so it must fit a task's
    memory; gzip files can be read too.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for fields, block in _parse(archive.as_py()):
                    if "warc-segment-number" not in fields and fields.get("warc-type") != "warcinfo":
                        rows.append(_finished(fields, block))
                        held += len(block)
                        if held > 4_000_000:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [
                    (f.get("warc-segment-origin-id") or f.get("warc-record-id"), int(f["warc-segment-number"]), [*f.items()], b)
                    for f, b in _parse(archive.as_py())
                    if "warc-segment-number" in f
                ]
                kinds = [pa.string(), pa.int64(), pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])), pa.binary()]
                rows = [(o, n, [{"name": k, "value": v} for k, v in f], b) for o, n, f, b in rows]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["origin", "number", "fields", "block"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column(0):
                by_number = {p["number"]: p for p in parts.as_py()}
                ordered = [by_number[n] for n in sorted(by_number)]
                fields = {f["name"]: f["value"] for p in reversed(ordered) for f in p["fields"]}
                block = b"".join(p["block"] for p in ordered)
                if [*by_number] and sorted(by_number) != [*range(1, len(by_number) + 1)] or str(len(block)) != fields.get("warc-segment-total-length"):
                    block = None
                yield _batch([_finished(fields, block)])

    cut = files.mapInArrow(segments, "origin string, number long, fields array<struct<name string, value string>>, block binary")
    rejoined = cut.groupBy("origin").agg(F.collect_list(F.struct("number", "fields", "block")).alias("parts")).select("parts").mapInArrow(join, RECORDS)
    return files.mapInArrow(whole, RECORDS).unionByName(rejoined)
