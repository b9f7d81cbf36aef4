"""Test WARC write/read round trips and the ordering of the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, id_sort_key, edge_case_documents
from tests.support import assert_rows_equal
from tunelode.llm.capture_index import add_capture_history, merge_runs, url_key
from tunelode.llm.warc import read_archives, read_warc_files, write_archives
from tunelode.llm.warc_records import CorruptArchiveError, encode_record, read_records
from tunelode.session import create_small_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
URLS = [
    None,
    "",
    "http://example.com/a b\r\nWARC-Type: x",
    "https://example.com/é",
    "no url",
]
PAGES = [
    (page_id, URLS[i % len(URLS)], html)
    for i, (page_id, html) in enumerate(
        [*edge_case_documents(), (40, "\r\n\r\nWARC/1.1\r\n\r\n")]
    )
]
PAGES += PAGES[6:7]


@pytest.mark.parametrize("min_revisit_bytes", [0, 11])
def test_round_trip(spark, tmp_path, min_revisit_bytes):
    expected, page_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: id_sort_key(page[0])):
        payload = (html or "").encode()
        row = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in page_id_by_payload and len(payload) >= min_revisit_bytes:
            expected.append((*row, "revisit", page_id_by_payload[payload], None))
        else:
            expected.append((*row, "response", None, payload))
            page_id_by_payload[payload] = page_id

    archive_dir = tmp_path / "a b+c%20"
    pages_df = create_small_dataframe(spark, PAGES, PAGE_SCHEMA).withColumns(
        {n: F.lit(0) for n in CONFLICTING_COLUMNS}
    )
    write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=min_revisit_bytes, file_bytes=2000
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    record_ids = re.findall(rb"\r\nWARC-Record-ID: (\S+)", content)
    assert len(set(record_ids)) == len(record_ids)
    assert set(re.findall(rb"\r\nWARC-Refers-To: (\S+)", content)) < set(record_ids)

    # Simulate the partial file a task leaves behind when its executor is lost.
    (archive_dir / "abandoned.warc.gz").write_bytes(b"\x1f\x8b")
    captures_df = read_archives(spark, str(archive_dir), with_payloads=True)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(captures_df.select(columns), expected)
    for capture in captures_df.collect():
        gzip_member = (archive_dir / capture.file).read_bytes()[capture.offset :][
            : capture.stored_bytes
        ]
        assert gzip.decompress(gzip_member).endswith(
            b"\r\n\r\n%b\r\n\r\n" % (capture.payload or b"")
        )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_corrupt_records_raise_errors(spark, tmp_path):
    # These records are deliberately corrupted for the test.
    record = encode_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:A"}, b"\r\n\r\nx"
    )
    for corrupt_bytes in (record[:-3], record + b"junk", gzip.compress(b"no record")):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupt_bytes)))
    (tmp_path / "one.warc.gz").write_bytes(record)
    with pytest.raises(Exception, match="wrong payload digest"):
        read_warc_files(
            create_small_dataframe(spark, [("one.warc.gz",)], "file string"),
            str(tmp_path),
        ).collect()


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.Example.com:80/A/b/?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "https://blog.example.com.:8443": "com,example,blog:8443)/",
        "example.org/?": "org,example)/",
        None: ")/",
    }
    urls_df = create_small_dataframe(spark, zip(expected_keys), "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


def test_capture_history_is_ordered_across_ranges_with_skewed_urls(spark, tmp_path):
    rng = random.Random(7)
    paths = ["hot"] * 3 + ["a", "a/b", "a-b", "ab", "z"]
    rows = [
        (
            rng.choice(paths),
            datetime(2025, 1, rng.randint(1, 9), 23, tzinfo=UTC),
            page_id,
        )
        for page_id in rng.sample(range(-200, 200), 300)
    ]
    pages_df = create_small_dataframe(
        spark, rows, "path string, seen timestamp, page_id long"
    ).repartition(5)
    pages_df = pages_df.selectExpr(
        "*", "'http://example.com/' || path AS url", "path AS html"
    )
    write_archives(pages_df, str(tmp_path / "crawl"), captured_at=F.col("seen"))
    history_df = add_capture_history(
        read_archives(spark, str(tmp_path / "crawl")), range_captures=25
    )

    total_counts = Counter(row[0] for row in rows)
    running_counts = Counter()
    expected = []
    for position, (path, captured_at, page_id) in enumerate(sorted(rows)):
        running_counts[path] += 1
        iso_timestamp = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        expected.append(
            (position, page_id, iso_timestamp, running_counts[path], total_counts[path])
        )
    columns = ["position", "page_id", "captured_at", "capture_number", "n_captures"]
    assert_rows_equal(history_df.select(columns), expected)
