"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

A record has two binary columns. ``header`` is everything before the payload, byte for byte: the
WARC fields and, if the record contains an HTTP message, its HTTP headers. ``payload`` is the rest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Terminator that follows every record in a file.
RECORD_END = 2 * CRLF

_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 16 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.binary(),
        "payload": pa.binary(),
        "intact": pa.bool_(),
    }
)


def warc_field(name: str, header: Column | str = "header") -> Column:
    """Extract the value of a WARC field, or null if it is missing. HTTP headers are ignored."""
    fields = F.substring_index(F.decode(header, "ISO-8859-1"), RECORD_END, 1)
    value = F.regexp_extract(fields, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.encode(value, "ISO-8859-1").cast("string"), F.lit(""))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``(file, header, payload, intact)`` rows.

    ``intact`` indicates whether the payload matches the record's declared digest; it is null if
    there is no digest to verify. A truncated or non-WARC file fails the job, and an empty file
    yields no records. A task loads a whole file into memory as stored, so files must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "file string, header binary, payload binary, intact boolean"
    return files.mapInArrow(_parse_files, schema)


def write_warc(records: DataFrame, path: str, *, compress: bool = True) -> None:
    """Write ``(header, payload)`` rows to a new directory, with one WARC file per partition.

    A null payload is written as empty, and rows with a null header are skipped.
    """
    content = F.concat("header", F.coalesce("payload", F.lit(b"")))
    # The text writer does not validate the bytes of a string, so binary payloads are preserved.
    lines = records.filter(F.isnotnull("header")).select(content.cast("string"))
    lines.write.text(
        path, compression="gzip" if compress else "none", lineSep=RECORD_END
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            for record in _parse_records(stream, path):
                rows.append(record)
                buffered_bytes += len(record["header"]) + len(record["payload"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {version[:40]!r}")
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        pairs = (line.decode("latin-1").partition(":") for line in lines[1:])
        fields = {key.strip().lower(): value.strip() for key, _, value in pairs}
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{path}: record {fields.get('warc-record-id')} is cut short"
            )
        payload_start = 0
        if fields.get("content-type", "").lower().startswith("application/http"):
            payload_start = (
                blank_line.end()
                if (blank_line := _BLANK_LINE_RE.search(block))
                else len(block)
            )
        header = b"".join(lines) + block[:payload_start]
        payload = block[payload_start:]
        yield dict(
            zip(
                _RECORD_SCHEMA.names,
                (path, header, payload, _verify_payload_digest(fields, payload)),
            )
        )


def _verify_payload_digest(fields: dict[str, str], payload: bytes) -> bool | None:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS or fields.get("warc-type") == "revisit":
        return None
    digest = hashlib.new(algorithm, payload).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return declared_digest.rstrip("=") in encoded_digests
