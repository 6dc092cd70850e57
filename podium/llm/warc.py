"""WARC archives written and read as a table of payload chunks.

A record is a run of rows with a record id and a chunk number, each holding at
most ``CHUNK_BYTES`` of payload.  Writing and reading stream these chunks, so
no Python process ever holds a whole oversized record, and the SHA-256 digest
is carried along from chunk to chunk.

Records of equal payload are stored once: the one with the smallest id is the
``response``, the others are ``revisit`` records that refer to it.  Archives
are gzip files with one member per record, written by tasks into a shared
folder through Arrow's file systems (local, HDFS, S3, GCS).  Each task attempt
writes files of its own name, and the manifest lists the files of successful
attempts only, so retried and lost tasks leave nothing that is read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import materialize

CHUNK_BYTES = 64 * 1024
FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, refers_to string, url string, chunk_no long,"
    " payload_bytes long, payload_digest string, last boolean, payload binary"
)


def chunk_records(pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """One row per chunk of each page's payload (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8; a null html is an empty payload, which
    still has one chunk.  Payloads under ``min_revisit_bytes`` are never
    revisits.  Rows that share the smallest id of their payload are all
    responses, as is a row without an id when no equal payload has one.
    """
    records = pages.select(
        F.col("page_id").cast("string").alias("record_id"),
        "page_id",
        "url",
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    repeated = materialize(
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
        .select("digest", "first_id"),
        "repeated-payloads",
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    typed = records.join(repeated, "digest", "left").select(
        "record_id", "url", "payload", "digest", "size",
        F.when(revisit, F.col("first_id").cast("string")).alias("refers_to"),
    )
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.floor((stored - 1) / CHUNK_BYTES), F.lit(0)).cast("long")
    return typed.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "record_id", "url", "refers_to", "digest", "size", "chunk_no",
        (F.col("chunk_no") == last).alias("last"),
        F.when(
            F.col("refers_to").isNull(),
            F.substr("payload", (F.col("chunk_no") * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES)),
        ).otherwise(F.lit(b"")).alias("payload"),
    )


def _head(row, date: str) -> bytes:
    """WARC and HTTP header of a record, up to where the payload begins."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row.size}\r\n\r\n"
    )
    revisit = row.refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row.record_id is None else row.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row.url is None else "%0A".join(row.url.replace("\r", "%0D").split("\n")),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Refers-To": f"<urn:page:{row.refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row.size),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def write_archives(chunks: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write the chunk rows as WARC files in ``folder``; returns the manifest (``file``, ``records``)."""
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        file = stream = member = name = None
        records = 0
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, records = system.open_output_stream(f"{root}/{name}"), 0
                if row.chunk_no == 0:
                    member = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=3, mtime=0)
                    member.write(_head(row, date))
                member.write(row.payload)
                if row.last:
                    member.write(b"\r\n\r\n")
                    member.close()
                    records += 1
                    if file.tell() >= FILE_BYTES:
                        file.close()
                        file = None
                        yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [records]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [records]})

    return materialize(chunks.mapInPandas(write, "file string, records long"), "warc-manifest")


def _fields(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(reference: str | None) -> str | None:
    return (reference or "")[len("<urn:page:") : -1] or None


def _record_chunks(stream, fields: dict[str, str]) -> Iterator[dict]:
    start = stream.tell()
    http = _fields(stream)
    left = int(fields["content-length"]) - (stream.tell() - start)
    stated = fields["warc-payload-digest"].removeprefix("sha256:")
    shared = {
        "record_id": _page(fields["warc-record-id"]),
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"),
    }
    if fields["warc-type"] == "revisit":
        size = int(http["content-length"])
        yield shared | {
            "chunk_no": 0, "payload_bytes": size, "payload_digest": stated, "last": True, "payload": b""
        }
    else:
        digest, done, number = hashlib.sha256(), 0, 0
        while left or not number:
            payload = stream.read(min(left, CHUNK_BYTES))
            if left and not payload:
                raise ValueError(f"record {shared['record_id']} ends early")
            digest.update(payload)
            left, done = left - len(payload), done + len(payload)
            if not left and digest.hexdigest() != stated:
                raise ValueError(f"payload of record {shared['record_id']} does not match its digest")
            yield shared | {
                "chunk_no": number, "payload_bytes": done, "payload_digest": digest.hexdigest(),
                "last": not left, "payload": payload,
            }
            number += 1
    if stream.read(4) != b"\r\n\r\n":
        raise ValueError(f"record {shared['record_id']} is longer than it states")


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """The chunk table of all archives in ``manifest``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the chunk; in the row marked ``last`` they cover all of it.  For revisits
    they are those of the payload referred to, which is not stored again.
    With ``payload=False`` only the ``last`` rows come back, without the bytes.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in CHUNKS.split(", ")]
        for batch in batches:
            for name in batch["file"]:
                system, path = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with system.open_input_stream(path) as file, gzip.GzipFile(fileobj=file) as stream:
                    while stream.readline():
                        for chunk in _record_chunks(stream, _fields(stream)):
                            if payload or chunk["last"]:
                                rows.append(chunk if payload else chunk | {"payload": None})
                                size += len(chunk["payload"]) + 500
                            if size > 16 * CHUNK_BYTES * 8:
                                yield pd.DataFrame(rows, columns=columns)
                                rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    # One task per file: adaptive execution would otherwise merge the small manifest into one task.
    files = manifest.select("file").repartition(max(1, manifest.count()))
    return files.mapInPandas(read, CHUNKS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to WARC archives in ``folder`` and return their manifest."""
    return write_archives(chunk_records(pages), folder)
