"""Web captures in WARC files: request, response or revisit, and metadata records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.config import new_run_dir
from statemood.llm.texts import kept
from statemood.operators.joins import fresh_key

CRLF = "\r\n"
# A file is read as a whole by one task.
RECORDS_PER_FILE = 30_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
           "head string, payload binary, payload_bytes long, payload_digest string")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, five bytes at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, fields: list[tuple[str, Column | str]], block: Column) -> Column:
    """One record's text; fields that are null are left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields,
             ("Content-Length", F.octet_length(block).cast("string"))]
    head = [F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value),
                                F.lit(CRLF)), F.lit("")) for name, value in lines]
    return F.concat(F.lit("WARC/1.1" + CRLF), *head, F.lit(CRLF), block)


def with_first_page(rows: DataFrame) -> DataFrame:
    """Rows of page_id and digest with ``first_id``, the largest page_id that has the digest.

    A payload that most pages share, such as an empty one, is split over tasks.
    """
    first = rows.groupBy("digest").agg(F.max("page_id").alias("first_id"))
    return rows.join(first.withColumn("digest", fresh_key("digest")), "digest")


def write_captures(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write each row of page_id, url and html as one capture to gzipped WARC files.

    Of pages with the same payload the one with the largest page_id is kept as
    the response, the others revisit it. Payloads of fewer than
    ``min_revisit_bytes`` bytes are always kept. A null html is an empty
    payload, a null url leaves out the target, and rows with the same page_id
    each give a capture. The last record of a file ends as the others do.
    """
    digest = base32_sha1(F.col("html").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce(F.col("html"), F.lit("")).alias("html")).withColumn("digest", digest)
    rows = with_first_page(rows)

    def name(kind: str, page: Column) -> Column:
        return F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(page.cast("string"), F.lit("")),
                        F.lit(":"), F.col("digest"), F.lit(">"))

    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) | (
        F.octet_length("html") < min_revisit_bytes)
    own = name("page", F.col("page_id"))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    common = [("WARC-Date", date), ("WARC-Target-URI", uri)]
    digests = [("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
               ("Content-Type", "application/http; msgtype=response")]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF + CRLF))
    target = F.coalesce(F.regexp_extract(uri, r"://[^/?#]*([^#]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract(uri, r"://([^/?#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)),
                       F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF + CRLF))
    notes = F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(CRLF))
    records = F.array(
        _record("request", name("request", F.col("page_id")),
                [*common, ("WARC-Concurrent-To", own),
                 ("Content-Type", "application/http; msgtype=request")], request),
        F.when(is_first, _record("response", own, [*common, *digests], F.concat(http, F.col("html"))))
        .otherwise(_record("revisit", own, [*common, ("WARC-Profile", PROFILE),
                                            ("WARC-Refers-To", name("page", F.col("first_id"))), *digests], http)),
        _record("metadata", name("metadata", F.col("page_id")),
                [*common, ("WARC-Concurrent-To", own), ("Content-Type", "application/warc-fields")], notes))
    (rows.select(F.explode(records).alias("value")).write
     .option("lineSep", CRLF + CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one unzipped WARC file, field by field; blocks are taken by their length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        head, payload = block, None
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["warc-type"]
        whole = kind == "response"
        yield (fields["warc-record-id"], kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), head.decode("utf-8", "replace"), payload if whole else None,
               len(payload) if whole else None,
               base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else None)


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.string()] * 6 + [pa.binary(), pa.int64(), pa.string()]
    for batch in batches:
        for content in batch.column("content"):
            rows: list[tuple] = []
            size = 0
            for row in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                rows.append(row)
                size += len(row[6] or b"") + 200
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped WARC files below ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_parsed, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its response or revisit, request and metadata.

    Records are joined through their concurrent-to identifiers. A capture
    without a request or metadata has null or an empty list there; of several
    requests the one with the smallest record_id stays. A revisit has the
    payload's size and digest from the response that it refers to, which may lie
    in another file, and no payload of its own.
    """
    part = F.struct("record_id", "head")
    beside = (records.where("type IN ('request', 'metadata') AND concurrent_to IS NOT NULL")
              .groupBy(F.col("concurrent_to").alias("capture_id"))
              .agg(F.min(F.when(F.col("type") == "request", part)).alias("request"),
                   F.sort_array(F.collect_list(F.when(F.col("type") == "metadata", part))).alias("metadata")))
    answers = records.where("type IN ('response', 'revisit')")
    # Most captures may revisit the same response.
    payloads = (answers.where("type = 'response'").groupBy("record_id")
                .agg(F.max("payload_bytes").alias("full_bytes"), F.max("payload_digest").alias("full_digest"))
                .select(fresh_key("record_id").alias("full_id"), "full_bytes", "full_digest"))
    return (answers.join(beside, F.col("record_id") == F.col("capture_id"), "left")
            .join(payloads, F.coalesce("refers_to", "record_id") == F.col("full_id"), "left")
            .select("record_id", "type", "target_uri", "refers_to",
                    F.struct("head", "payload", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
                             F.coalesce("payload_digest", "full_digest").alias("payload_digest")).alias("response"),
                    "request", F.coalesce("metadata", F.array().cast("array<struct<record_id:string,head:string>>"))
                    .alias("metadata")))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and list the captures that the archives hold."""
    path = new_run_dir(spark, "warc")
    write_captures(spark.read.parquet(table_path(folder, "pages")), path, "2024-01-01T00:00:00Z")
    # Only what this list needs is kept from the archives, which are unzipped once.
    records = kept(read_records(spark, path).drop("payload"), "records").withColumn(
        "payload", F.lit(None).cast("binary"))

    def number(text: Column) -> Column:
        return F.nullif(F.regexp_extract(text, r"(?:page_id: |<urn:capture:page:)(-?\d+)", 1),
                        F.lit("")).cast("long")

    return assemble_captures(records).select(
        number(F.get("metadata", F.lit(0))["head"]).alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("type").alias("record_type"),
        number(F.col("refers_to")).alias("refers_to"))
