"""WARC archives of web pages: a parallel writer and a sequential reader.

Every record is a gzip member of its own. Of pages with equal payloads the one
with the smallest page_id is stored in full (`response`), the others refer to
it (`revisit`). The reader goes through an archive from front to back in small
pieces: it inflates one member at a time, takes the block by its
Content-Length, and compares the payload with its digest.

A null page is an empty payload. Rows without a page_id are left out and rows
that repeat one are stored once. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.shared_files import new_file, open_file
from stormlake.llm.tables import partitions
from stormlake.session import run_folder

#: An archive is closed when it has grown to this.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: str) -> str:
    """Without the control characters and spaces that would break a header line."""
    return re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", value)


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_header_value(url)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(["WARC/1.1", *headers, "", ""]).encode()) + deflate.compress(block + b"\r\n\r\n") + deflate.flush()


@dataclass
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def members(file: pa.NativeFile) -> Iterator[bytes]:
    """The inflated content of each gzip member."""
    waiting = b""
    while waiting or (waiting := file.read(READ_BYTES)):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not waiting and not (waiting := file.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(waiting))
            waiting = inflate.unused_data
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def read_records(file: pa.NativeFile) -> Iterator[Record]:
    """The records of an archive in order; ValueError where a length or digest is wrong."""
    for member in members(file):
        top, _, rest = member.partition(b"\r\n\r\n")
        headers = _headers(top)
        length = int(headers["content-length"])
        if not top.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} isn't as long as it says")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        said = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response" and payload_digest(payload) != said:
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't match its digest")
        yield Record(headers, _headers(http), payload)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
    row = next(rows, None)
    while row is not None:
        with new_file(folder, ".warc.gz") as (uri, out):
            count = written = 0
            while row is not None and written < ARCHIVE_BYTES:
                payload = row["html"].encode()
                written += out.write(record(row["page_id"], row["url"], payload, payload_digest(payload), row["refers_to"], date))
                count += 1
                row = next(rows, None)
        yield pa.record_batch({"path": [uri], "records": pa.array([count], pa.int64())})


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write the pages (page_id, url, html) into archives in the folder; returns the path and number of records of each.

    Equal payloads of fewer than least_bytes bytes are all stored in full.
    """
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("digest"))
    # Pages with equal payloads aren't brought together: their number and smallest id are summed up in each task first.
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    stored = pages.join(revisits, "page_id", "left").dropDuplicates(["page_id"]).select("page_id", "url", "html", "refers_to")
    return stored.mapInArrow(partial(_write, folder=folder, date=date), "path string, records long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = re.compile(r"<urn:page:(-?\d+)>")
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        with open_file(uri) as file:
            rows, held = [], 0
            for found in read_records(file):
                refers_to = number.fullmatch(found.headers.get("warc-refers-to", ""))
                rows.append({
                    "page_id": int(number.fullmatch(found.headers["warc-record-id"])[1]),
                    "url": found.headers["warc-target-uri"],
                    "payload_bytes": int(found.http["content-length"]),
                    "payload_digest": found.headers["warc-payload-digest"].removeprefix("sha1:"),
                    "record_type": found.headers["warc-type"],
                    "refers_to": int(refers_to[1]) if refers_to else None,
                    "payload": found.payload,
                })
                held += len(found.payload)
                if held > 8 << 20 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def _without_payload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        yield batch.drop_columns(["url", "payload"])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in the column path: page_id, payload_bytes, payload_digest, record_type and refers_to.

    With payloads also url and payload, which is empty for a revisit.
    """
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    spread = archives.select("path").repartition(partitions(archives))
    if not payloads:
        return spread.mapInArrow(_without_payload, fields)
    return spread.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages into archives in the folder and list what the archives hold, without payloads."""
    return read_archives(write_archives(pages, folder).checkpoint(), payloads=False)


def archived_pages_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """archived_pages over the table `pages` of a folder, in a new folder of the session's shared storage."""
    return archived_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), run_folder(spark, "warc"))
