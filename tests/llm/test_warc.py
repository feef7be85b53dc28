"""Test writing pages to WARC archives and reading them back. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from airward.llm import warc_records
from airward.llm.warc import coalesce_ranges, read_pages, write_archives
from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    with_extra_columns,
)


def pages(spark, bodies, ids=None, urls=None):
    urls = urls or [f"http://example.com/{i}" for i in range(len(bodies))]
    return make_corpus(spark, bodies, ids, source=urls).selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html"
    )


@pytest.mark.parametrize("least", [0, 5])
def test_payloads_round_trip_and_duplicates_are_stored_once(spark, tmp_path, least):
    bodies = [
        *EDGE_CASE_TEXTS,
        "x",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        "<p>" * 400_000,
        *["<p>popular</p>"] * 20,
        "last",
    ]
    pages_df = with_extra_columns(pages(spark, bodies), "digest", "payload")
    index_df = write_archives(pages_df, str(tmp_path), least, archive_bytes=900)
    rows = collect_sorted_by_id(read_pages(str(tmp_path), index_df), "page_id")
    payloads = [(body or "").encode() for body in bodies]
    for page_id, (payload, row) in enumerate(zip(payloads, rows, strict=True)):
        canonical_id = max(
            other_id
            for other_id, other_payload in enumerate(payloads)
            if other_payload == payload
        )
        is_revisit = page_id != canonical_id and len(payload) >= least
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
        assert base64.b32decode(row["payload_digest"]) == hashlib.sha1(payload).digest()
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) > 3 and b"".join(archives).count(b"popular") == 1
    assert values(
        read_pages(str(tmp_path), index_df.where("page_id = 10")), "payload"
    ) == [b"<p>popular</p>"]


def test_handles_invalid_urls_null_ids_and_duplicate_rows(spark, tmp_path):
    urls = [None, "http://example.com/é\r\nWARC-Type: forged", "", ""]
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    index_df = write_archives(
        pages(spark, ["same"] * 4, [None, 1, 2, 2], urls),
        str(tmp_path),
        captured_at=captured_at,
    )
    assert values(
        read_pages(str(tmp_path), index_df), "page_id", "url", "refers_to"
    ) == [
        (None, "about:blank", 2),
        (1, "http://example.com/%C3%A9%0D%0AWARC-Type:%20forged", 2),
        *[(2, "about:blank", None)] * 2,
    ]
    assert b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in gzip.decompress(
        next(tmp_path.glob("*.gz")).read_bytes()
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert (
        read_pages(
            str(tmp_path), write_archives(pages(spark, []), str(tmp_path))
        ).count()
        == 0
    )


def test_coalesces_ranges_per_file_within_gap_and_size_limits():
    file_offsets = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("b", 51),
        ("b", 61),
        ("b", 71),
        ("b", 81),
        ("b", 91),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in file_offsets
    ]
    groups = coalesce_ranges(entries, gap_bytes=5, read_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41],
        [51, 61, 71, 81],
        [91],
    ]


def test_rejects_truncated_record():
    gzip_member = warc_records.encode(
        warc_records.Capture(1, None, "A"), b"payload", None, "2025-01-01T00:00:00Z", 1
    )
    with pytest.raises(ValueError, match="whole WARC record"):
        warc_records.decode(gzip.compress(gzip.decompress(gzip_member)[:-6]))
