import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskframe.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from riskframe.llm.queries import archive_pages
from riskframe.llm.warc import read_archives, write_archives
from riskframe.llm.warc_records import Record, compress_record, read_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def reference_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(
            payloads, key=lambda row: (row[0] is not None, row[0])
        )
    }
    for page_id, payload in payloads:
        is_revisit = (
            page_id != max_id_by_payload[payload] and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )


def collect_records(captures):
    return to_multiset(
        captures.select(
            "id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merge_is_stable(runs):
    mixed_type_runs = [
        [float(item) if run_index % 2 else item for item in run]
        for run_index, run in enumerate(runs)
    ]
    assert list(map(repr, loser_tree_merge(mixed_type_runs))) == list(
        map(repr, sorted(sum(mixed_type_runs, [])))
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages, including one that mimics WARC record framing.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_random_text(random.Random(1), 300_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: revisit",
        "https://ü.example/é",
    ]
    rows = [
        (page_id, urls[page_id % 4], body) for page_id, body in enumerate(bodies * 2)
    ]
    rows += [(None, urls[3], "one"), *[(-5, urls[2], "repeated row")] * 2]
    pages = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "payload", "content", "original"
    )
    manifest = write_archives(pages, str(tmp_path / "a crawl"), archive_bytes=2000)
    captures = read_archives(manifest, with_payload=True)
    assert (
        collect_records(captures) == to_multiset(reference_records(rows))
        and manifest.count() > 3
    )
    html_by_id = {page_id: body or "" for page_id, _, body in rows}
    for capture in captures.collect():
        gzip_member = Path.from_uri(capture.archive).read_bytes()[
            capture.offset : capture.offset + capture.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}\r\n".encode()
        )
        assert capture.payload == (
            html_by_id[capture.id].encode()
            if capture.record_type == "response"
            else None
        )
        assert capture.url in (
            "about:blank",
            "http://a.example/x%20y%0D%0AWARC-Type:%20revisit",
            urls[3],
        )


def test_small_payloads_skip_deduplication_and_timestamps_are_preserved(
    spark, tmp_path
):
    rows = [
        (page_id, "http://a.example/", "xy"[: 1 + page_id % 2]) for page_id in range(6)
    ]
    timestamp_col = F.timestamp_micros(F.col("page_id") * 1_000_001)
    manifest = write_archives(
        create_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        timestamp=timestamp_col,
        min_revisit_bytes=2,
    )
    captures = read_archives(manifest)
    assert collect_records(captures) == to_multiset(reference_records(rows, 2))
    assert captures.filter("unix_micros(timestamp) = id * 1000001").count() == 6


def test_truncated_or_corrupt_archive_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="ends inside"):
        list(
            read_records(
                io.BytesIO(compress_record(Record({}, {}, b"payload"), 1)[:-3])
            )
        )
    manifest = write_archives(
        create_df(spark, [(1, None, "genuine")], PAGES_SCHEMA), str(tmp_path)
    )
    # Corrupt the payload to trigger a digest mismatch.
    archive = Path.from_uri(manifest.first().archive)
    archive.write_bytes(
        gzip.compress(
            gzip.decompress(archive.read_bytes()).replace(b"genuine", b"altered")
        )
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(manifest).collect()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "about:blank": "about:blank",
        None: "",
    }
    assert (
        dict(
            create_df(spark, zip(expected_keys), "url string")
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


@pytest.mark.parametrize(
    "shape",
    [{}, {"fan_in": 3}, {"max_ranges": 2}],
    ids=["one_zone", "zones", "long_ranges"],
)
def test_captures_are_numbered_per_url_across_ranges_and_runs(
    spark, like_a_cluster, shape
):
    rng = random.Random(2)
    urls = (
        ["hot"] * 150
        + ["é", "😀", "￿", None] * 5
        + [f"u{rng.randrange(60)}" for _ in range(130)]
    )
    rows = [(url, rng.choice([None, 1, 2, 3]), "a", rng.randrange(200)) for url in urls]
    rows += [("twin", 1, None, None)] * 50
    captures = create_df(
        spark, rows, "url string, second int, archive string, offset bigint", 5
    )
    captures = with_conflicting_columns(
        captures.withColumn("timestamp", F.timestamp_seconds("second")),
        "position",
        "run",
    )
    index = (
        build_capture_index(captures, range_rows=20, **shape)
        .orderBy("position")
        .collect()
    )
    capture_counts, expected = Counter(), []
    for position, sort_key in enumerate(
        sorted(
            (url or "", second or 0, archive or "", offset or 0)
            for url, second, archive, offset in rows
        )
    ):
        capture_counts[sort_key[0]] += 1
        expected.append((*sort_key, position, capture_counts[sort_key[0]]))
    assert [
        (r.url_key, r.second or 0, r.archive, r.offset, r.position, r.capture_number)
        for r in index
    ] == expected


def test_empty_input_produces_no_archives_or_captures(spark, tmp_path):
    manifest = write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert manifest.count() == build_capture_index(read_archives(manifest)).count() == 0


def test_job_round_trips_all_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    index = archive_pages(spark, tables).collect()
    assert to_multiset(row[:5] for row in index) == to_multiset(
        reference_records(pages)
    )
    assert [row.position for row in sorted(index, key=lambda row: row[5:])] == list(
        range(len(pages))
    )
