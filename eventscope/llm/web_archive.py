"""Web captures written to and read from WARC 1.1 archives.

A capture has three records: the request, the response and metadata.  A response
whose payload equals an earlier capture's is written as a ``revisit`` that refers
to it and has no payload.  Request and metadata name the response they belong to
in ``WARC-Concurrent-To``.  :func:`read_captures` reads the records of any
number of archives and joins them through that identifier, one row for each
response or revisit.

Archives are gzip files written by Spark, so any folder that Spark can reach
serves.  Each holds at most ``RECORDS_PER_FILE`` records, since one task reads a
whole archive.

Defined results: a null payload is empty; a null url is empty; a capture without
request or metadata has null in their place; repeated capture ids are not
allowed.  Of captures with equal payloads the one with the smallest id is the
response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators.skew import join_spread

RECORDS_PER_FILE = 3000
DATE = "1970-01-01T00:00:00Z"
END = "\r\n\r\n"

_RECORD = (
    "record_id string, type string, url string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes long, block string"
)
_SCHEMA = pa.schema(
    [(c.split()[0], pa.int64() if c.split()[1] == "long" else pa.string()) for c in _RECORD.split(", ")]
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, capture: int, headers: dict[str, str], block: str) -> str:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:capture:{capture}:{'response' if kind == 'revisit' else kind}>",
        "WARC-Date": DATE,
        **headers,
        "Content-Length": str(len(block.encode())),
    }
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + block


def _records(capture: int, url: str, payload: str, original: int | None) -> list[str]:
    body = payload.encode()
    url = re.sub(r"\s", "%20", url)
    target = {"WARC-Target-URI": url}
    response = {**target, "WARC-Payload-Digest": f"sha1:{payload_digest(body)}"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    if original is None:
        main = _record("response", capture, response, http + payload)
    else:
        response["WARC-Refers-To"] = f"<urn:capture:{original}:response>"
        response["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        main = _record("revisit", capture, response, http)
    beside = {**target, "WARC-Concurrent-To": f"<urn:capture:{capture}:response>"}
    return [
        _record("request", capture, beside, f"GET {url} HTTP/1.1\r\n\r\n"),
        main,
        _record("metadata", capture, beside, f"capture: {capture}\r\n"),
    ]


def write_captures(captures: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``capture_id`` (long), ``url`` and ``payload`` (text) to new archives
    in the folder ``path``.  Payloads under ``min_revisit_bytes`` are always
    written in full."""
    captures = captures.select("capture_id", "url", F.coalesce("payload", F.lit("")).alias("payload"))
    digests = captures.where(F.octet_length("payload") >= min_revisit_bytes).select(
        "capture_id", F.sha1(F.encode("payload", "UTF-8")).alias("digest")
    )
    originals = digests.groupBy("digest").agg(F.min("capture_id").alias("original"))
    revisits = (
        join_spread(digests, originals, "digest", "capture_id")
        .where("original < capture_id")
        .select("capture_id", "original")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                made = _records(row["capture_id"], row["url"] or "", row["payload"], row["original"])
                yield pa.RecordBatch.from_arrays([pa.array(made)], ["value"])

    (
        captures.join(revisits, "capture_id", "left")
        .mapInArrow(records, "value string")
        .write.option("lineSep", END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _parse(archive: bytes) -> Iterator[dict]:
    at = 0
    while at < len(archive):
        head_end = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(
            line.split(": ", 1) for line in archive[at:head_end].decode().split("\r\n")[1:-2]
        )
        end = head_end + int(fields["Content-Length"])
        block = archive[head_end:end]
        kind = fields["WARC-Type"]
        row = {
            "record_id": fields["WARC-Record-ID"],
            "type": kind,
            "url": fields.get("WARC-Target-URI"),
            "concurrent_to": fields.get("WARC-Concurrent-To"),
            "refers_to": fields.get("WARC-Refers-To"),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
        }
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                row["payload_bytes"], row["payload_digest"] = len(payload), payload_digest(payload)
                block = payload
            else:
                row["payload_bytes"] = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                block = None
        row["block"] = None if block is None else block.decode(errors="replace")
        yield row
        at = end + len(END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in the folder ``path``; ``block`` is the
    payload of a response, and the whole block of a request or metadata."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in _parse(gzip.decompress(content.as_py())):
                    rows.append(row)
                    size += len(row["block"] or "")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parsed, _RECORD)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row for each capture in the archives: ``record_id``, ``url``, and the
    structs ``request``, ``response`` and ``metadata``."""
    records = read_records(spark, path)

    def beside(kind: str, *columns: str) -> DataFrame:
        return (
            records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
            .groupBy(F.col("concurrent_to").alias("record_id"))
            .agg(F.min(F.struct(*columns)).alias(kind))
        )

    responses = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id",
        "url",
        F.struct(
            "type", "payload_bytes", "payload_digest", "refers_to", F.col("block").alias("payload")
        ).alias("response"),
    )
    return (
        responses.join(beside("request", "record_id", "block"), "record_id", "left")
        .join(beside("metadata", "record_id", "block"), "record_id", "left")
        .select("record_id", "url", "request", "response", "metadata")
    )
