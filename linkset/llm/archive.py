"""A content-addressed web archive that stores each payload once, keyed by its SHA-256 digest.

An archive is a directory with two Parquet tables. ``payloads`` maps each digest to its bytes.
``headers`` holds the exact header and content digest of every WARC record, so a join restores the
records and header-only queries never read payloads. To handle skew from widely shared payloads,
they are deduplicated within each task before the shuffle, and joins on their digests are salted.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkset.llm.warc import CRLF, warc_field
from linkset.operators.skew import HotKeys, skew_join
from linkset.scratch import measure, release, stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:linkset:page:"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write a new archive with one WARC record per row of ``(page_id, url, html)``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages sharing a payload of
    at least ``min_revisit_bytes``, the one with the smallest id is a ``response`` and the rest are
    ``revisit`` records that refer to it. ``captured_at`` is the record date and defaults to now.

    Rows that duplicate the smallest id or have a null id are also responses. A null URL is written
    as ``about:blank``, and line breaks, tabs and spaces in a URL are percent-encoded. Other
    columns are ignored. Empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    captures = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    _write_payloads(captures, path)

    metadata = stage(
        captures.selectExpr("page_id", "url", "digest", "length(payload) AS n_bytes")
    )
    originals, stats = measure(
        metadata.filter(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1"),
        stage,
        most="coalesce(max(n_pages), 0)",
    )
    hot_keys = HotKeys.find(
        originals, ["digest"], count="n_pages", at_most=stats["most"]
    )
    # Small payloads skip the join: they never become revisits, and the empty one may be a hot key.
    is_small = F.col("n_bytes") < min_revisit_bytes
    records = hot_keys.join(metadata.filter(~is_small), originals, "left").unionByName(
        metadata.filter(is_small), allowMissingColumns=True
    )
    records = records.withColumn(
        "is_revisit", F.expr("coalesce(page_id > original, false)")
    )
    header = _build_page_header(captured_at or datetime.now(UTC))
    _write_headers(records.withColumn("header", header), path)
    release(metadata, originals)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from ``(header, payload)`` WARC records, as read by :mod:`.warc`.

    Null payloads are stored as empty, rows with a null header are dropped, and duplicates are kept.
    A revisit record that declares a hexadecimal SHA-256 digest is linked to that content.
    """
    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    hashed = records.filter(F.isnotnull("header")).select("header", payload)
    hashed = hashed.withColumn("digest", F.sha2("payload", 256))
    _write_payloads(hashed, path)
    declared_digest = F.regexp_extract(
        warc_field("WARC-Payload-Digest"), "^sha256:([0-9a-f]{64})$", 1
    )
    is_revisit = (
        (warc_field("WARC-Type") == "revisit")
        & (F.length("payload") == 0)
        & (declared_digest != "")
    )
    flagged = hashed.withColumn("is_revisit", F.coalesce(is_revisit, F.lit(False)))
    digest = F.when(F.col("is_revisit"), declared_digest).otherwise(F.col("digest"))
    _write_headers(flagged.withColumn("digest", digest), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(header, payload, content, digest)`` for every record in an archive.

    ``header`` and ``payload`` are the original record, byte for byte. ``content`` equals the
    payload, except for revisit records, where it is the referenced payload or null if that is not
    in the archive. Reading a payload that is missing or does not match its digest fails the job.
    """
    header_reader = spark.read.schema(
        "header binary, digest string, is_revisit boolean"
    )
    payload_reader = spark.read.schema("digest string, payload binary")
    verified_payloads = payload_reader.parquet(f"{path}/payloads").select(
        "digest",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
        .otherwise(_raise_payload_error("damaged"))
        .alias("content"),
    )
    joined = skew_join(
        header_reader.parquet(f"{path}/headers"), verified_payloads, ["digest"], "left"
    )
    is_revisit = F.col("is_revisit")
    stored_payload = F.coalesce("content", _raise_payload_error("missing"))
    return joined.select(
        "header",
        F.when(is_revisit, F.lit(b"")).otherwise(stored_payload).alias("payload"),
        F.when(is_revisit, F.col("content")).otherwise(stored_payload).alias("content"),
        "digest",
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`archive_pages`, or return null."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")


def _write_payloads(df: DataFrame, path: str) -> None:
    unique_payloads = df.select("digest", "payload").dropDuplicates(["digest"])
    unique_payloads.write.parquet(f"{path}/payloads", compression="zstd")


def _write_headers(df: DataFrame, path: str) -> None:
    """Write the headers table. Call this last so a partial archive cannot be read as complete."""
    headers = df.select("header", "digest", "is_revisit")
    headers.write.parquet(f"{path}/headers", compression="zstd")


def _build_page_header(captured_at: datetime) -> Column:
    def format_record_id(id_col: str) -> Column:
        return F.format_string(f"<{_PAGE_URN}%s:%.16s>", id_col, "digest")

    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    is_revisit = F.col("is_revisit")
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("n_bytes"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, format_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("n_bytes")),
    }
    return F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(start_line), *lines, F.lit(CRLF))


def _raise_payload_error(reason: str) -> Column:
    return F.raise_error(
        F.format_string(f"the archived payload %s is {reason}", "digest")
    )
