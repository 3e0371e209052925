"""WARC archives of web captures: write transactions, read them back, assemble them.

A capture is written as three records in one archive file: the response (or a
revisit, when an equal payload is archived already), the request and a metadata
record. The last two name the first in ``WARC-Concurrent-To``. Reading back
parses every record by its content length and puts the records of a capture
together again through that identifier, wherever they are stored.

Archives are written by Spark's text writer, one record per row: a record ends
with two line breaks, which serve as the row separator. So they can lie in any
store that Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.stages import materialize

RECORD_END = "\r\n\r\n"
CAPTURED = "1970-01-01T00:00:00Z"
# Salts that spread the captures of one payload over tasks.
SALTS = 16

RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "target_uri string, content_type string, payload_bytes long, "
                 "payload_digest string, payload string")


def _one_line(text: Column) -> Column:
    """Text that fits on one header line: line breaks are percent-encoded; null is empty."""
    return F.coalesce(F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")),
                                F.lit("\n"), F.lit("%0A")), F.lit(""))


def plan_captures(pages: DataFrame, min_revisit_bytes: int = 100,
                  stored: bool = False) -> DataFrame:
    """Decide for each page whether it is archived as a response or as a revisit.

    ``pages`` has page_id, url and html; other columns are ignored and a null
    html is empty. Of pages with equal payloads of at least ``min_revisit_bytes``
    the one with the smallest page_id is the response (of repeated ids, one row).
    Adds record_id (unique per row), payload_bytes, payload_digest and refers_to,
    the record id of the response that a revisit repeats.

    Rows are numbered and read twice, so they are stored first: rows that come out of
    a shuffle would get other numbers the second time. ``stored`` says that ``pages``
    is read straight from files, which makes the copy needless.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select(
        "page_id", "url", html.alias("html"),
        F.octet_length(html).cast("bigint").alias("payload_bytes"),
        F.sha2(html.cast("binary"), 256).alias("payload_digest"),
        F.monotonically_increasing_id().alias("row"))
    if not stored:
        captures = materialize(captures)
    record_id = lambda page, row: F.concat(
        F.lit("<urn:capture:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"),
        row.cast("string"), F.lit(">"))
    first = (captures.where(F.col("payload_bytes") >= min_revisit_bytes)
             .groupBy("payload_digest")
             .agg(F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row"))
                  .alias("first"), F.count("*").alias("n"))
             .where("n > 1")
             .select("payload_digest", "first.page_id", "first.row",
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
             .select("payload_digest", "salt", record_id(F.col("page_id"), F.col("row"))
                     .alias("response_id")))
    planned = (captures
               .withColumn("salt", (F.col("row") % SALTS).cast("int"))
               .withColumn("record_id", record_id(F.col("page_id"), F.col("row")))
               .join(first, ["payload_digest", "salt"], "left"))
    return planned.select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", "record_id",
        F.when(F.col("response_id") != F.col("record_id"), F.col("response_id"))
        .alias("refers_to"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]],
            block: Column) -> Column:
    """A whole record without its closing line breaks; headers with a null value are left out."""
    lines = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind),
             ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(CAPTURED)), *headers,
             ("Content-Length", F.octet_length(block).cast("string"))]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"),
                         *(F.concat(F.lit(f"{name}: "), value) for name, value in lines))
    return F.concat(header, F.lit(RECORD_END), block)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write the result of ``plan_captures`` as gzipped WARC files in the new folder ``path``."""
    url = _one_line(F.col("url"))
    is_revisit = F.col("refers_to").isNotNull()
    related = lambda name: F.concat(F.substring_index("record_id", ">", 1), F.lit(f":{name}>"))
    http_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(RECORD_END))
    answer = _record(
        F.when(is_revisit, "revisit").otherwise("response"), F.col("record_id"),
        [("WARC-Target-URI", url),
         ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
         ("WARC-Refers-To", F.col("refers_to")),
         ("WARC-Profile", F.when(is_revisit, F.lit(
             "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.concat(http_head, F.when(is_revisit, "").otherwise(F.col("html"))))
    request = _record(
        "request", related("request"),
        [("WARC-Target-URI", url), ("WARC-Concurrent-To", F.col("record_id")),
         ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1" + RECORD_END)))
    metadata = _record(
        "metadata", related("metadata"),
        [("WARC-Concurrent-To", F.col("record_id")),
         ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                 F.lit("\r\n")))
    (captures.select(F.explode(F.array(answer, request, metadata)).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one uncompressed archive. Raises ValueError where it is damaged."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {first[:80]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield _described(fields, block)


def _described(fields: dict, block: bytes) -> dict:
    """One row of RECORD_SCHEMA. A revisit has no payload; its headers tell size and digest."""
    kind = fields["warc-type"]
    payload = block
    size, digest = len(block), None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(head.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
    return {
        "record_id": fields["warc-record-id"], "record_type": kind,
        "concurrent_to": fields.get("warc-concurrent-to"),
        "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
        "content_type": fields.get("content-type"), "payload_bytes": size,
        "payload_digest": digest or hashlib.sha256(payload).hexdigest(), "payload": payload}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzipped archives in ``path`` (see RECORD_SCHEMA).

    ``payload_bytes`` and ``payload_digest`` are taken from the whole payload.
    ``with_payload=False`` leaves the payload of responses null, for jobs that
    need only these two.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                held = 0
                for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    keep = with_payload or record["record_type"] == "metadata"
                    record["payload"] = record["payload"].decode() if keep else None
                    rows.append(record)
                    held += record["payload_bytes"] if keep else 200
                    if held > 8_000_000:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: capture_id, response, requests and metadata.

    Records meet through ``concurrent_to``; a response or revisit stands for
    itself. Requests or metadata whose response is missing keep a row with a
    null response.
    """
    is_answer = F.col("record_type").isin("response", "revisit")
    whole = F.struct("record_id", "record_type", "refers_to", "target_uri", "payload_bytes",
                     "payload_digest", "payload")
    part = F.struct("record_id", "target_uri", "payload")
    return (records
            .groupBy(F.when(is_answer, F.col("record_id")).otherwise(F.col("concurrent_to"))
                     .alias("capture_id"))
            .agg(F.first(F.when(is_answer, whole), ignorenulls=True).alias("response"),
                 F.collect_list(F.when(F.col("record_type") == "request", part))
                 .alias("requests"),
                 F.collect_list(F.when(F.col("record_type") == "metadata", part))
                 .alias("metadata")))


def page_id_of(record_id: Column) -> Column:
    """The page id inside a record id that ``plan_captures`` made."""
    return F.split_part(record_id, F.lit(":"), F.lit(3)).try_cast("bigint")
