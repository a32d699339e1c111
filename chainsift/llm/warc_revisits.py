"""Web archives (WARC) in which repeated payloads are stored once.

Headers alone are grouped by payload digest; of the pages with equal payloads,
that with the largest id keeps it as a response record, and the others become
revisit records that refer to it.  Spark writes the records as gzip-compressed
archives: a text file whose line end is the blank line between two records.

A null page is an empty payload.  A page without id revisits a page with one;
copies of a row that keeps its payload keep theirs, too.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 5000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: four characters for every five hexadecimal digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: Column | str | None) -> Column:
    """Header lines; a null line is left out."""
    return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in lines])


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives below ``path``.

    Payloads under ``least_bytes`` are always stored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"),
        base32_sha1(payload).alias("digest"),
    )
    kept = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept_id"))
    rows = rows.join(kept, "digest", "left")
    stored = (F.col("size") < least_bytes) | F.col("page_id").eqNullSafe(F.col("kept_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size"),
        F.lit(RECORD_END),
    )
    block = F.when(stored, F.concat(http, "payload")).otherwise(http)
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = _lines(
        "WARC/1.1",
        F.when(stored, "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), _page_urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(~stored, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(~stored, F.concat(F.lit("WARC-Refers-To: "), _page_urn(F.col("kept_id")))),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    record = F.concat(header, F.lit(RECORD_END), block)
    writer = rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Named fields up to the blank line; the first line is left out."""
    fields, line = {}, stream.readline()
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Headers, HTTP headers and stored payload of every record of a compressed archive."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.peek(1):
            fields = _headers(stream)
            block = io.BytesIO(stream.read(int(fields["Content-Length"])))
            yield fields, _headers(block), block.read()
            stream.read(len(RECORD_END))


def _page_id(urn: str | None) -> int | None:
    digits = urn[len("<urn:page:") : -1] if urn else ""
    return int(digits) if digits else None


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record below ``path``; with ``payloads``, what response records store, too."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("url", pa.string()),
        ]
        + [("payload", pa.binary())] * payloads
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [
                    (
                        _page_id(warc["WARC-Record-ID"]),
                        int(http["Content-Length"]),
                        warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                        warc["WARC-Type"],
                        _page_id(warc.get("WARC-Refers-To")),
                        warc.get("WARC-Target-URI"),
                        *([payload if warc["WARC-Type"] == "response" else None] * payloads),
                    )
                    for warc, http, payload in records(archive.as_py())
                ]
                if rows:
                    arrays = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, kinds + ", payload binary" * payloads)
