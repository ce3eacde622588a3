"""Web archives that store each payload once.

Records are matched by payload digest: the first page with a payload keeps it as
a ``response``, later ones become ``revisit`` records that refer to it.  Archives
are gzip-compressed WARC 1.1 files, written by Spark's text writer with the
record separator as line end and read back record by record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.storage import new_run_dir, read_table

RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_PAYLOAD = 100
RECORDS_PER_FILE = 20_000
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_PAYLOAD) -> DataFrame:
    """Pages with ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    ``refers_to`` is the smallest ``page_id`` with the same payload, or null for
    that page itself and for payloads under ``min_bytes``.  Rows that repeat the
    smallest id all keep their payload; a page without an id refers to one with.
    Only digests and ids are grouped, so one very common payload is counted in
    parts before it meets.
    """
    html = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", html.alias("html")).withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha2(F.col("html").cast("binary"), 256)}
    )
    first = (
        records.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    later = F.coalesce(F.col("page_id") > F.col("original"), F.col("original").isNotNull())
    return records.join(first, "payload_digest", "left").withColumn("refers_to", F.when(later, F.col("original"))).drop("original")


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field without a value is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def _record_id(page_id: str) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def write_archives(records: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write one WARC record for each row of ``resolve_revisits`` under ``path``."""
    date = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _fields(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("payload_bytes").cast("string"))),
        F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id("page_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        ("WARC-Refers-To", F.when(revisit, _record_id("refers_to"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", length.cast("string")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), http, F.when(revisit, "").otherwise(F.col("html")))
    (
        records.select(record.alias("record")).write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(digits) if digits else None


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive, with digests taken from the stored payload."""
    while stream.readline():
        fields = _header(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(len(RECORD_END))
        block.readline()
        size, payload = int(_header(block)["Content-Length"]), block.read()
        response = fields["WARC-Type"] == "response"
        if response and len(payload) != size:
            raise ValueError(f"record {fields['WARC-Record-ID']} holds {len(payload)} of {size} bytes")
        yield {
            "page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives under ``path``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for content in batch.column("content"):
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    rows = []
                    for record in parse_archive(io.BufferedReader(stream)):
                        rows.append(record)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages as archives without repeated payloads under ``path`` and read them back."""
    write_archives(resolve_revisits(pages), path)
    return read_archives(pages.sparkSession, path)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages; one row for each record read back."""
    records = archive_pages(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
