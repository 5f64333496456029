"""Round-trip tests for WARC files and the content-addressed archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkset.llm import (
    archive_pages,
    archive_records,
    read_archive,
    read_warc,
    warc_field,
    write_warc,
)
from linkset.llm.archive import parse_page_id
from tests.comparison import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string, digest string"
LARGE, SMALL = "é" * 50, "é" * 49 + "x"
HTML_WITH_WARC_HEADERS = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 20_000


def make_warc_record(record_type: str, payload: bytes, digest_input: bytes) -> bytes:
    """Build a synthetic WARC record resembling web crawler output."""
    block = b"HTTP/1.0 200 OK\r\nWARC-Type: no\xff\r\n\r\n" + payload
    digest = base64.b32encode(hashlib.sha1(digest_input).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type:  {record_type}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_revisit_records_and_deduplicated_payloads(
    spark, table, tmp_path, tight_limits
):
    pages = [(i, "u", LARGE, None) for i in range(30, 0, -1)] + [(1, "u", LARGE, "x")]
    pages += [
        (41, "a b\r\nX: é", SMALL, "x"),
        (42, None, SMALL, "x"),
        (None, "u", LARGE, "x"),
    ]
    pages += [
        (-43, "u", None, "x"),
        (44, "u", "", "x"),
        (45, "u", HTML_WITH_WARC_HEADERS, "x"),
    ]
    archive_pages(table(pages, PAGES_SCHEMA), str(tmp_path / "first"))
    assert pq.read_table(tmp_path / "first/payloads").num_rows == 4

    records_df = read_archive(spark, str(tmp_path / "first"))
    fields_df = records_df.select(
        parse_page_id(warc_field("WARC-Record-ID")),
        warc_field("WARC-Target-URI"),
        records_df["content"].cast("string"),
        warc_field("WARC-Type"),
        parse_page_id(warc_field("WARC-Refers-To")),
    )
    responses = [
        (1, "u", LARGE),
        (1, "u", LARGE),
        (None, "u", LARGE),
        (45, "u", HTML_WITH_WARC_HEADERS),
    ]
    responses += [(41, "a%20b%0D%0AX:%20é", SMALL), (42, "about:blank", SMALL)]
    responses += [(-43, "u", ""), (44, "u", "")]
    revisits = [(i, "u", LARGE, "revisit", 1) for i in range(2, 31)]
    assert_rows_equal(
        fields_df, revisits + [(*row, "response", None) for row in responses]
    )

    write_warc(records_df, str(tmp_path / "files"))
    parsed_df = read_warc(spark, str(tmp_path / "files"))
    assert_rows_equal(parsed_df.groupBy("intact").count(), [(True, 8), (None, 29)])
    archive_records(parsed_df, str(tmp_path / "second"))
    assert_rows_equal(
        read_archive(spark, str(tmp_path / "second")), records_df.collect()
    )


def test_crawled_files_are_restored_byte_for_byte(spark, tmp_path):
    binary = bytes(range(256))
    originals = [make_warc_record("response", binary, binary)] * 2 + [
        make_warc_record("resource", b"a", b"not a")
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[:2])))
    (tmp_path / "in/b.warc").write_bytes(originals[2])
    parsed_df = read_warc(spark, str(tmp_path / "in"))
    expected = [("response", True), ("response", True), ("resource", False)]
    assert_rows_equal(parsed_df.select(warc_field("WARC-Type"), "intact"), expected)

    archive_records(parsed_df, str(tmp_path / "archive"))
    restored_df = (
        read_archive(spark, str(tmp_path / "archive")).orderBy("payload").coalesce(1)
    )
    write_warc(restored_df, str(tmp_path / "out"), compress=False)
    assert [part.read_bytes() for part in tmp_path.glob("out/part-*")] == [
        b"".join(originals)
    ]


@pytest.mark.parametrize(
    "named, complaint", [(b"text", "damaged"), (b"test", "missing")]
)
def test_corrupt_or_missing_payload_raises(spark, table, tmp_path, named, complaint):
    archive_pages(
        table([(1, "u", "text", None)], PAGES_SCHEMA), str(tmp_path / "sound")
    )
    # Copy the archive with a deliberately corrupted payload.
    payloads = {"digest": [hashlib.sha256(named).hexdigest()], "payload": [b"test"]}
    pq.write_to_dataset(pa.table(payloads), tmp_path / "copy/payloads")
    pq.write_to_dataset(
        pq.read_table(tmp_path / "sound/headers"), tmp_path / "copy/headers"
    )
    with pytest.raises(Exception, match=complaint):
        read_archive(spark, str(tmp_path / "copy")).collect()


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", b"0123456789", b"")[:-9]
    )
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, table, tmp_path):
    archive_pages(table([], PAGES_SCHEMA), str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []


def test_deduplication_of_random_pages_matches_reference(spark, table, tmp_path):
    rng = random.Random(1)
    pages = [
        (i, "u", rng.choice("aé") * rng.choice([0, 50, 99, 100]), "") for i in range(60)
    ]
    first_id_by_html, expected = {}, []
    for page_id, _, html, _ in pages:
        first_id = first_id_by_html.setdefault(html, page_id)
        is_revisit = first_id < page_id and len(html.encode()) >= 100
        expected.append((page_id, html, first_id if is_revisit else None))
    archive_pages(
        table(rng.sample(pages, len(pages)), PAGES_SCHEMA), str(tmp_path / "archive")
    )
    record_id, refers_to_id = (
        parse_page_id(warc_field(f"WARC-{name}")) for name in ("Record-ID", "Refers-To")
    )
    records_df = read_archive(spark, str(tmp_path / "archive"))
    assert_rows_equal(
        records_df.select(
            record_id, records_df["content"].cast("string"), refers_to_id
        ),
        expected,
    )
