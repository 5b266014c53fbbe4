"""Web archives: pages as WARC records, one gzip member each, and a sequential reader for them.

Equal payloads are stored once. Of the pages with equal payloads the one with the least page_id is
a ``response``; the others are ``revisit`` records, which hold its headers and refer to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.texts import new_shared_folder, open_for_reading, open_for_writing, read_table, spread_files

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
MANIFEST = "path string, n_records long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"
CHUNK = 1 << 16


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit leaves the payload out and keeps its length in the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    pack = zlib.compressobj(wbits=31)
    return pack.compress("\r\n".join([*lines, "", ""]).encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record, read in sequence, a chunk of the file at a time.

    Raises ValueError where a member is cut short, isn't one whole record, or where the length in
    the header doesn't frame the block.
    """
    rest = file.read(CHUNK)
    while rest:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else file.read(CHUNK)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = _headers(head)
        length = int(headers.get("content-length", -1))
        if not head.startswith(b"WARC/") or len(body) != length + 4 or not body.endswith(b"\r\n\r\n"):
            raise ValueError("a gzip member isn't one whole WARC record")
        yield headers, body[:length]
        rest = rest or file.read(CHUNK)


def describe_record(headers: dict[str, str], block: bytes) -> dict:
    """The row of a record. ``intact`` says whether the digests of the block and of a stored payload hold."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    intact = hashlib.sha256(block).hexdigest() == headers["warc-block-digest"].removeprefix("sha256:")
    number = lambda name: int(found) if (found := headers.get(name, "").strip("<>").removeprefix(RECORD_ID)) else None
    revisit = headers["warc-type"] == "revisit"
    return {
        "page_id": number("warc-record-id"),
        "payload_bytes": int(_headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": digest,
        "record_type": headers["warc-type"],
        "refers_to": number("warc-refers-to"),
        "intact": intact and (revisit or hashlib.sha256(payload).hexdigest() == digest),
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, archive_bytes: int = 1 << 30) -> DataFrame:
    """Writes a record for every page to archives below ``folder`` and returns their manifest.

    ``pages`` has page_id, url and html; other columns are ignored. A null html is an empty payload.
    Payloads under ``least_bytes`` are always stored. Repeated rows give a record each, and those
    with the least page_id of their payload are all responses, as are pages without a page_id.
    """
    digest = F.sha2("html", 256)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", digest)
    keys = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = keys.join(firsts, "digest").where("page_id > refers_to").distinct()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files = TaskContext.get(), []
        out, written = None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or written > archive_bytes:
                    if out:
                        out.close()
                    path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}-{len(files):04d}.warc.gz"
                    out, written = open_for_writing(path), 0
                    files.append([path, 0])
                page_id, digest, url, html, refers_to = row
                record = record_bytes(page_id, url, html.encode(), digest, refers_to, date)
                out.write(record)
                written += len(record)
                files[-1][1] += 1
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in files], pa.string()), pa.array([f[1] for f in files], pa.int64())], names=["path", "n_records"])

    placed = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "digest", "url", "html", "refers_to")
    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """A row for every record of the archives in column ``path``, each archive read by one task in sequence."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_for_reading(path) as file:
                    for headers, block in read_records(file):
                        rows.append(describe_record(headers, block))
                        if len(rows) == 5_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spread_files(manifest.select("path")).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives ``pages`` in the shared folder and reads the archives back."""
    return read_archives(write_archives(read_table(spark, base_dir, "pages"), new_shared_folder(spark, "archives")))
