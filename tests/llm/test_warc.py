"""Test exact WARC round trips, and the capture index against a reference sort. Pages and corruption are synthetic."""

import gzip
import io
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from quotelake.llm import queries, queries_sql
from quotelake.llm.capture_index import build_capture_index, url_key
from quotelake.llm.loser_tree import merge_runs
from quotelake.llm.warc import (
    UNKNOWN_TIME,
    fetch_record,
    read_archives,
    read_manifest,
    write_archives,
)
from quotelake.llm.warc_records import CorruptArchiveError, encode_record, read_records
from tests.comparing import assert_tables_equal
from tests.llm.corpora import SCHEMAS, prose, run_sql
from tests.samples import RUN_TIMESTAMP, collect_sorted_rows, table


def test_sample_pages_round_trip_matches_reference_sql(spark, export_dir):
    captures = queries.archived_pages(spark, export_dir).toArrow().sort_by("position")
    expected = run_sql(queries_sql.ARCHIVED_PAYLOADS, export_dir)
    assert_tables_equal(captures.select(expected.column_names), expected)
    assert captures["position"].to_pylist() == list(range(len(expected)))
    assert captures["url_key"].to_pylist() == sorted(captures["url_key"].to_pylist())


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    body_100_bytes = "é" * 50
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        body_100_bytes,
        body_100_bytes,
        warc_like_body,
        prose(1, 50_000),
        body_100_bytes,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        rows[4],
        rows[8],
        (9, None, "a"),
        (10, "http://é.example/a b\r\nWARC-Type: x", "a"),
        (None, "", body_100_bytes),
    ]
    pages_df = (
        table(spark, rows, SCHEMAS["pages"])
        .coalesce(2)
        .withColumns({"doc_id": lit(0), "payload": lit(0)})
    )
    output_dir = str(tmp_path / "the crawl+é%20")
    write_archives(
        pages_df,
        output_dir,
        when(col("page_id") != 9, lit(RUN_TIMESTAMP)),
        archive_bytes=1_000,
    )
    Path(output_dir, "archives", "of-a-lost-task.warc.gz").write_bytes(b"cut off")
    manifest_df = read_manifest(spark, output_dir)
    captures = (
        read_archives(manifest_df, with_payload=True)
        .toArrow()
        .sort_by("page_id")
        .to_pylist()
    )

    assert manifest_df.count() > 4
    revisits = {5: 4, 8: 4}
    assert [
        (row["page_id"], row["refers_to"], row["payload_bytes"], row["payload"])
        for row in captures
    ] == [
        (
            page_id,
            revisits.get(page_id),
            len(payload),
            None if page_id in revisits else payload,
        )
        for page_id, payload in sorted(
            (page_id, (html or "").encode()) for page_id, _, html in rows[:-1]
        )
    ]
    assert [(row["url"], row["captured_at"]) for row in captures[-2:]] == [
        ("", UNKNOWN_TIME),
        ("http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x", RUN_TIMESTAMP),
    ]
    response, revisit = (
        fetch_record(row["archive"], row["offset"])
        for row in (captures[4], captures[6])
    )
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert (
        revisit.fields["warc-payload-digest"] == response.fields["warc-payload-digest"]
    )
    archive_data = Path(captures[4]["archive"].removeprefix("file:")).read_bytes()
    decompressed = gzip.decompress(archive_data[response.offset :][: response.length])
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and decompressed.endswith(f"{body_100_bytes}\r\n\r\n".encode())


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-3],
        lambda data: data + b"junk",
        lambda _: gzip.compress(b"x"),
    ],
)
def test_corrupt_archive_raises_error(damage):
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(
                io.BytesIO(
                    damage(encode_record({"WARC-Type": "response"}, b"block", 1))
                )
            )
        )


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(n_runs):
    rng = random.Random(n_runs)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(12))) for _ in range(n_runs)]
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://example.com/a?a=1&b=2&": "com,example)/a?a=1&b=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com#x": "com,example)/",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_capture_index_is_globally_sorted_when_skewed_url_spans_multiple_ranges(spark):
    rng = random.Random(0)
    paths = [
        "hot" if page_id % 3 == 0 else f"p{rng.randrange(150)}"
        for page_id in range(900)
    ]
    timestamps = [UNKNOWN_TIME + timedelta(days=rng.randint(-3, 3)) for _ in paths]
    rows = [
        (f"http://a.example/{path}", timestamps[i], i - 450, "old")
        for i, path in enumerate(paths)
    ]
    rows += [
        rows[0],
        rows[1],
        ("http://a.example/hot", None, None, "old"),
        (None, RUN_TIMESTAMP, 1, "old"),
    ]
    captures_df = table(
        spark, rows, "url string, captured_at timestamp, page_id long, position string"
    ).repartition(7)
    index_df = build_capture_index(
        captures_df.withColumn("key", lit(1)), captures_per_range=60
    )

    sorted_rows = [row[:3] for row in collect_sorted_rows(captures_df)]
    urls = [url for url, *_ in sorted_rows]
    assert collect_sorted_rows(
        index_df,
        "position",
        "url",
        "captured_at",
        "page_id",
        "capture_no",
        "n_captures",
        "key",
    ) == [
        (position, *row, position - urls.index(row[0]) + 1, urls.count(row[0]), 1)
        for position, row in enumerate(sorted_rows)
    ]
