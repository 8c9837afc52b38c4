"""Tests for WARC round trips, revisit records and the merged capture index."""

import base64
import gzip
import hashlib
import heapq
import io
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.llm.capture_index import build_capture_index, url_key
from stowline.llm.loser_tree import merge_runs
from stowline.llm.queries import archived_captures
from stowline.llm.warc import read_pages, read_records, write_archives
from stowline.llm.warc_format import (
    Capture,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tests.compare import collect_records, rows
from tests.harness import create_df
from tests.llm.corpus import (
    collect_by_id,
    generate_prose,
    read_corpus_table,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE = Capture(1, "http://example.com/", "2024-05-01T00:00:00Z")


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_stably(runs):
    runs = [[[value] for value in run] for run in runs]
    assert list(map(id, merge_runs(runs))) == list(map(id, heapq.merge(*runs)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages, some of which mimic WARC record framing.
    bodies = [
        "",
        "é😀\0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_prose(1, 30_000),
        "é😀\0",
    ]
    pages = [
        (page_id, f"http://example.com/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages += [(None, None, None), (9, "http://example.com/a b\r\nX: é", "x")]
    archive_dir = str(tmp_path / "with space")

    manifest_df = write_archives(
        with_clashing_columns(create_df(spark, pages, PAGE_SCHEMA)), archive_dir
    )

    assert rows(read_pages(spark, archive_dir).drop("date")) == [
        *pages[:5],
        (9, "http://example.com/a%20b%0D%0AX:%20%C3%A9", "x"),
        (None, "about:blank", ""),
    ]
    assert sum(entry["records"] for entry in collect_records(manifest_df)) == len(pages)
    for record in collect_records(read_records(spark, archive_dir)):
        archive_data = (tmp_path / "with space" / record["archive"]).read_bytes()
        member = gzip.decompress(archive_data[record["offset"] :][: record["length"]])
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {record['record_type']}\r\n".encode()
        )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archives(create_df(spark, pages, PAGE_SCHEMA), archive_dir)


def test_deduplication_keeps_max_id_as_response_and_skips_small_payloads(
    spark, tmp_path
):
    ids_by_body = {"same": [3, None, 7, 5], "tie": [8, 8], "ab": [1, 2]}
    pages = [
        (page_id, "u", body)
        for body, page_ids in ids_by_body.items()
        for page_id in page_ids
    ]
    write_archives(
        create_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    # Simulate an orphan file left by an executor lost mid-write.
    (tmp_path / "stray.warc.gz").write_bytes(encode_record(CAPTURE, b"stray", None))

    records_df = read_records(spark, str(tmp_path))
    assert rows(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == [
        (1, "response", None, 2),
        (2, "response", None, 2),
        (3, "revisit", 7, 4),
        (5, "revisit", 7, 4),
        (7, "response", None, 4),
        (8, "response", None, 3),
        (8, "response", None, 3),
        (None, "revisit", 7, 4),
    ]


def test_corrupt_archives_are_rejected():
    # Simulate corruption by truncating or modifying a valid record.
    member = encode_record(CAPTURE, b"payload", None)
    with pytest.raises(ValueError, match="ends within"):
        list(iter_gzip_members(io.BytesIO(member + member[:-3])))
    with pytest.raises(ValueError, match="digest"):
        decode_record(gzip.decompress(member).replace(b"payload", b"changed"))
    with pytest.raises(ValueError, match="length"):
        decode_record(gzip.decompress(member).replace(b"payload", b"short"))


def test_equivalent_urls_normalize_to_same_key(spark):
    expected_keys = {
        "https://www.Example.com:443/a/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@example.com/a?x=1&y=2": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "http://example.com?": "com,example)/",
        "About:Blank": "about:blank",
        None: "",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(rows(urls_df.select("url", url_key(F.col("url"))))) == expected_keys


def test_index_is_globally_ordered_when_one_url_spans_multiple_ranges(spark, tmp_path):
    rng = random.Random(1)
    start = datetime(2024, 5, 1, tzinfo=UTC)
    pages = [
        (
            page_id,
            f"http://{rng.choice('abcdmmmmmmxyz')}.example.com/",
            f"version {rng.randrange(40)}",
            start + timedelta(days=rng.randrange(9)) if page_id % 10 else None,
        )
        for page_id in range(400)
    ]
    pages = create_df(spark, pages, f"{PAGE_SCHEMA}, captured_at timestamp")
    manifest_df = write_archives(
        pages, str(tmp_path), crawl_time=start, archive_bytes=8000
    )

    index_df = build_capture_index(
        read_records(spark, str(tmp_path)), captures_per_range=30
    )

    sorted_rows = sorted(
        collect_records(index_df),
        key=lambda row: (row["url_key"], row["date"], row["page_id"]),
    )
    assert manifest_df.count() > 10
    assert [row["index_position"] for row in sorted_rows] == list(range(400))
    assert min(row["date"] for row in sorted_rows) == "2024-05-01T00:00:00Z"
    capture_counts, latest_digests = Counter(), {}
    for row in sorted_rows:
        capture_counts[row["url_key"]] += 1
        assert row["capture_no"] == capture_counts[row["url_key"]]
        assert row["previous_digest"] == latest_digests.get(row["url_key"])
        latest_digests[row["url_key"]] = row["payload_digest"]


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert rows(write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))) == []
    assert rows(build_capture_index(read_records(spark, str(tmp_path)))) == []


def test_sample_digests_match_page_payloads(spark, sample):
    captures = collect_by_id(archived_captures(spark, sample), "page_id")
    for page in read_corpus_table(sample, "pages"):
        payload = page["html"].encode()
        capture = captures.pop(page["page_id"])
        assert capture["payload_bytes"] == len(payload)
        assert (
            base64.b32decode(capture["payload_digest"])
            == hashlib.sha1(payload).digest()
        )
    assert not captures
