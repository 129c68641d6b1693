"""Writes pages as WARC archives and assembles the records of each capture.

A capture is three records: the request, the response and metadata.  A response
whose payload an earlier page already has is stored as a revisit of that page's
record.  Reading joins the records of a capture through their concurrent-to
identifiers into one nested row.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import RowWriter, named, read_table, written
from tidemark.session import new_run_dir

LEAST_SHARED = 100              # smaller payloads are always stored in full
ARCHIVE_BYTES = 32 << 20        # payload bytes per archive, about
_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FIELDS = ["record_id", "record_type", "uri", "concurrent_to", "refers_to", "payload_digest",
           "payload_bytes", "content"]
_RECORD = "record_id string, record_type string, uri string, concurrent_to string, " \
          "refers_to string, payload_digest string, payload_bytes bigint, content binary"


# What the block of each record type holds.
_CONTENT_TYPES = {
    "request": "application/http; msgtype=request",
    "response": "application/http; msgtype=response",
    "revisit": "application/http; msgtype=response",
    "metadata": "application/warc-fields",
}


def _record(kind: str, record_id: Column, date: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One WARC record without its closing blank lines; null headers are left out."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.lit(f"WARC-Date: {date}"),
             F.lit(f"Content-Type: {_CONTENT_TYPES[kind]}"),
             F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             *(F.concat(F.lit(f"{name}: "), value) for name, value in headers),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Writes gzipped archives of about `ARCHIVE_BYTES` of payload to ``path``.

    Of equal payloads of at least `LEAST_SHARED` bytes, the page with the
    smallest id is a response and the others revisit it.  Each row is a capture
    with record ids of its own, also if its page id is repeated or null; no other
    run gives the same ids.  All records are dated with the time of writing.  The
    metadata record names the page and, for a revisit, the page revisited.  A
    null html is an empty payload, a null url an empty address.  An empty table
    gives an empty folder.
    """
    html = F.coalesce(named(html_col), F.lit(""))
    # Written once, so that every later step sees the same row numbers.
    rows = written(pages.select(
        F.monotonically_increasing_id().alias("row"), named(id_col).alias("id"),
        F.regexp_replace(F.coalesce(named(url_col), F.lit("")), r"[\r\n]", "").alias("url"),
        html.alias("html"), F.octet_length(html).cast("long").alias("size"),
        F.sha2(html.cast("binary"), 256).alias("digest")), "page-rows", compression="zstd")
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    shared = (rows.filter(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # Found among ids and digests alone, so that payloads are shuffled only once.
    revisits = (rows.select("row", "digest").join(shared, "digest").filter(F.col("first.row") != F.col("row"))
                .select("row", F.col("first.row").alias("first"), F.col("first.id").alias("first_id")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows = rows.repartition(max(1, -(-total // ARCHIVE_BYTES)), "row").join(revisits, "row", "left")

    run, date = uuid.uuid4().hex, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda kind, i: F.concat(F.lit(f"urn:capture:{run}:{kind}:"), i.cast("string"))
    field = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(_END)), F.lit(""))
    revisit = F.col("first").isNotNull()
    response = name("response", F.col("row"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_END * 2))
    target = ("WARC-Target-URI", F.col("url"))
    together = ("WARC-Concurrent-To", F.concat(F.lit("<"), response, F.lit(">")))
    records = F.array(
        _record("request", name("request", F.col("row")), date, [target, together],
                F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{_END * 2}"))),
        F.when(revisit, _record("revisit", response, date, [
            target, digest, ("WARC-Profile", F.lit(_REVISIT)),
            ("WARC-Refers-To", F.concat(F.lit("<"), name("response", F.col("first")), F.lit(">")))], head))
        .otherwise(_record("response", response, date, [target, digest], F.concat(head, F.col("html")))),
        _record("metadata", name("metadata", F.col("row")), date, [target, together],
                F.concat(field("page", F.col("id")), field("revisited-page", F.col("first_id")))))
    (rows.select(F.explode(records).alias("value"))
     .write.text(path, compression="gzip", lineSep=_END * 2))


def _parse(archive: bytes, payloads: bool) -> Iterator[tuple]:
    """The records of one gzipped archive, one at a time."""
    with gzip.open(io.BytesIO(archive)) as file:
        while line := file.readline():
            if line == b"\r\n":
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a WARC record: " + repr(line[:80]))
            headers = _headers(file)
            block = io.BytesIO(file.read(int(headers["content-length"])))
            kind, size, content = headers["warc-type"], None, None
            if kind in ("response", "revisit"):
                block.readline()
                size = int(_headers(block)["content-length"])
            if payloads or kind == "metadata":
                content = block.read()
            bare = lambda key: headers.get(key, "").strip("<>") or None
            yield (bare("warc-record-id"), kind, headers.get("warc-target-uri"), bare("warc-concurrent-to"),
                   bare("warc-refers-to"), headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                   size, content)


def _headers(file) -> dict[str, str]:
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per capture in the archives at ``path``: capture_id and the
    structs response, request and metadata, the latter two null if missing.

    A revisit's response has record_type revisit, the size and digest of the
    full payload, and refers_to, the response that holds it.  Without
    ``payloads`` the content of requests and responses is left out.
    """
    schema = pa.schema([(f, pa.string()) for f in _FIELDS[:6]] + [("payload_bytes", pa.int64()), ("content", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(schema)
        for batch in batches:
            for archive in batch.column(0):
                for row in _parse(archive.as_py(), payloads):
                    if out.add(row, len(row[-1] or b"")):
                        yield from out.flush()
        yield from out.flush()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    # Written once, so that each archive is parsed once for all record types.
    records = written(files.select("content").mapInArrow(parse, _RECORD), "archive-records", compression="zstd")
    whole = F.struct(*_FIELDS)
    responses = records.filter("record_type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), whole.alias("response"))
    for kind in ("request", "metadata"):
        part = records.filter(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("capture_id"), whole.alias(kind))
        responses = responses.join(part, "capture_id", "left")
    return responses


def warc_job(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and tells, from the archives, how each is stored."""
    path = new_run_dir(spark, "page-archives")
    write_archives(read_table(spark, root, "pages"), path)
    return stored_pages(read_captures(spark, path, payloads=False))


def stored_pages(captures: DataFrame) -> DataFrame:
    """How each capture of a page with a numeric id, or none, is stored; refers_to
    is the id of the page that a revisit refers to."""
    page = lambda key: F.regexp_extract(F.col("metadata.content").cast("string"), rf"(?m)^{key}: (-?\d+)", 1).try_cast("long")
    return captures.select(
        page("page").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        page("revisited-page").alias("refers_to"))
