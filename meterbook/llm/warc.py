"""Web archives (WARC): pages written as segmented, chunked responses and revisits, and read back whole."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """A payload in HTTP chunked transfer framing."""
    parts = (payload[k : k + size] for k in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The payload of a chunked body; null when the framing is broken or incomplete."""
    at, parts = 0, []
    while (end := framed.find(b"\r\n", at)) >= 0:
        try:
            size = int(framed[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if size < 0 or len(parts[-1]) < size or framed[at - 2 : at] != b"\r\n":
            return None
    return None


def _record(kind: str, record_id: str, block: bytes, **headers: object) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + block


def page_records(page_id: int, copy: int, url: str | None, html: bytes, response_of: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of ``response_of``, or a response with continuations as needed."""
    record_id, digest = f"urn:page:{page_id}:{copy}", f"sha1:{payload_digest(html)}"
    common = {"WARC_Date": date, "WARC_Target_URI": url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url), "WARC_Payload_Digest": digest}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    if response_of:
        block = http + b"Content-Length: %d" % len(html) + END
        yield _record("revisit", record_id, block, **common, WARC_Refers_To=f"<{response_of}>", WARC_Profile=REVISIT_PROFILE)
        return
    block = http + b"Transfer-Encoding: chunked" + END + chunked(html)
    if len(block) <= segment_bytes:
        yield _record("response", record_id, block, **common)
        return
    cuts = range(0, len(block), segment_bytes)
    for number, at in enumerate(cuts, 1):
        total = {"WARC_Segment_Total_Length": len(block)} if at == cuts[-1] else {}
        if number == 1:
            yield _record("response", record_id, block[:segment_bytes], **common, WARC_Segment_Number=1)
        else:
            yield _record("continuation", f"{record_id}:{number}", block[at : at + segment_bytes], WARC_Date=date, WARC_Segment_Origin_ID=f"<{record_id}>", WARC_Segment_Number=number, **total)


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", segment_bytes: int = 8192) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as compressed archives in the new folder ``path``.

    Of the pages with equal payloads, that with the largest id is a response and
    the others revisit it; a row repeated with that id is a response too.  A null
    html is an empty payload; a null url has no target header.  Blocks over
    ``segment_bytes`` continue in further records.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    largest = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(largest, "digest", "left").withColumn("copy", F.monotonically_increasing_id()).drop("digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for r in zip(*(batch.column(c).to_pylist() for c in ("page_id", "copy", "url", "html", "response_id")), strict=True):
                refers = f"urn:page:{r[4]}" if r[4] is not None and r[4] != r[0] else None
                records += page_records(*r[:4], refers, date, segment_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in a byte stream given piece by piece."""
    data, fields, need = bytearray(), None, 0
    for piece in pieces:
        data += piece
        while True:
            if fields is None:
                start = next((k for k, c in enumerate(data) if c not in b"\r\n"), len(data))
                end = data.find(END, start)
                if end < 0:
                    break
                lines = bytes(data[start:end]).decode("utf-8", "replace").split("\r\n")[1:]
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
                need = int(fields.get("content-length", 0))
                del data[: end + len(END)]
            if len(data) < need:
                break
            yield fields, bytes(data[:need])
            del data[:need]
            fields = None


@F.pandas_udf(BinaryType())
def _payload(block: pd.Series) -> pd.Series:
    """The decoded body of an HTTP message."""
    def body(b: bytes | None) -> bytes | None:
        if b is None:
            return None
        head, _, rest = b.partition(END)
        return unchunked(rest) if b"transfer-encoding: chunked" in head.lower() else rest

    return pd.Series([body(b) for b in block], dtype=object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read compressed archives: one row per response or revisit, its segments put together again.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``payload_digest``,
    ``refers_to``, ``http_length`` (a revisit's payload length) and ``payload``.
    Continuations are grouped by their origin and ordered by segment number,
    whichever file holds them.  The payload is null where a segment is missing
    or repeated, the total length differs, or the chunked framing is broken.

    Files are streamed record by record; compressed ones are never split, so a
    task needs memory for one record, not for an archive.
    """
    lines = spark.read.option("lineSep", END.decode()).text(path).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def files() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(batch.column("file").to_pylist(), batch.column("value").to_pylist(), strict=True)

        from itertools import groupby

        names = ["record-id", "type", "target-uri", "payload-digest", "refers-to", "segment-origin-id", "segment-number", "segment-total-length"]
        for _, pieces in groupby(files(), key=lambda x: x[0]):
            rows: list[tuple] = []
            for fields, block in parse_records(p + END for _, p in pieces):
                rows.append((*(fields.get(f"warc-{n}") for n in names), block))
                if len(rows) == 500:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 9
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:8]), pa.array(columns[8], pa.binary())], names=[*"abcdefgh", "block"])

    bare = lambda c: F.regexp_replace(c, "^<|>$", "")
    records = lines.mapInArrow(run, "a string, b string, c string, d string, e string, f string, g string, h string, block binary").select(
        bare("a").alias("record_id"), F.col("b").alias("record_type"), F.col("c").alias("target_uri"), F.regexp_replace("d", "^sha1:", "").alias("payload_digest"),
        bare("e").alias("refers_to"), bare("f").alias("origin"), F.col("g").cast("int").alias("number"), F.col("h").cast("long").alias("total"), "block")

    fixed = ["record_type", "target_uri", "payload_digest", "refers_to"]
    whole = records.where("number is null").select("record_id", *fixed, "block")
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = records.where("number is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in fixed), parts.alias("parts"), F.max("total").alias("total"))
    # Built-in concatenation of an array works on strings, which keep the bytes as they are.
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    in_order = F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(1), F.size("parts"))
    joined = joined.withColumn("block", block).withColumn("block", F.when(in_order & (F.length("block") == F.col("total")), F.col("block")))
    out = whole.unionByName(joined.select("record_id", *fixed, "block")).where("record_type in ('response', 'revisit')")
    length = F.regexp_extract(F.col("block").cast("string"), r"(?i)\r\nContent-Length: *(\d+)", 1)
    return out.select(
        "record_id", *fixed,
        F.when(F.col("record_type") == "revisit", F.nullif(length, F.lit("")).cast("long")).alias("http_length"),
        F.when(F.col("record_type") == "response", _payload("block")).alias("payload"))
