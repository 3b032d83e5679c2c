"""Test the extraction, Gold, mart and refresh jobs on the local filesystem. Invalid responses are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelake import cli, schemas
from quotelake.errors import ColumnError, FatalFileError, MissingLayerError
from quotelake.jobs.audit import read_runs
from quotelake.jobs.extract import extract
from quotelake.jobs.gold import build_gold, refresh_changed_days
from quotelake.jobs.housekeeping import compact_bronze
from quotelake.jobs.marts import publish_marts
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.silver import ingest
from quotelake.operators.marts import compute_average_change, select_top_and_bottom_k
from quotelake.sources.lake import ANALYTICS, ARCHIVE, GOLD, RESPONSE_LOG
from tests.samples import (
    RUN_TIMESTAMP,
    day,
    get_file_mtimes,
    write_bronze_file,
    payload,
    collect_sorted_rows,
    silver,
    table,
    make_bronze_json,
)

LATE_EVENING = datetime(2025, 3, 14, 23, 59, tzinfo=UTC)
PAST_MIDNIGHT = datetime(2025, 3, 15, 0, 1, tzinfo=UTC)


def command(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def write_overlapping_bronze_files(lake):
    quotes_a = [("AAA", "2024-01-02", "10.0000", "100")] * 2 + [
        ("AAA", "2024-01-03", "11.0000", "200")
    ]
    quotes_a += [
        ("BBB", "2024-01-02", "50.0000", "0"),
        ("BBB", "2024-01-03", "0", "10"),
        (None, "2024-01-03", "5", "10"),
    ]
    quotes_b = [
        ("AAA", "2024-01-03", "12", "300"),
        ("BBB", "2024-01-02", "n/a", "10"),
        ("BBB", "2024-02-01", "40", "50"),
    ]
    quotes_b += [
        ("CCC", "2024-01-02", "7", "-1"),
        ("CCC", None, "7", "1"),
        ("CCC", "2024-01-03", "8", "5"),
    ]
    write_bronze_file(lake, "a.json", make_bronze_json(*quotes_a))
    write_bronze_file(lake, "b.json", make_bronze_json(*quotes_b))


def read_symbols_in_file_order(lake, mart):
    part_files = sorted(Path(lake.path(ANALYTICS, mart)).glob("*.parquet"))
    return [
        symbol
        for part_file in part_files
        for symbol in pq.read_table(part_file)["symbol"].to_pylist()
    ]


def get_gold_partition_files(lake):
    """Return the files in each daily Gold partition with their modification times."""
    partition_dirs = Path(lake.path(GOLD)).glob("year=*/month=*/day=*")
    return {
        str(path.relative_to(lake.path(GOLD))): get_file_mtimes(str(path))
        for path in partition_dirs
    }


def test_extract_reports_bad_responses_and_overwrites_only_affected_partitions(
    spark, lake
):
    responses = [
        (1, "A", LATE_EVENING, payload({"2025-03-13": " 1.0", "bad": ""})),
        (2, "B", PAST_MIDNIGHT, payload({"2025-03-14": "2"})),
        (3, "C", PAST_MIDNIGHT, '{"Notice": "no Time Series (Daily) for now"}'),
        (4, "D", PAST_MIDNIGHT, "<html>"),
    ]
    counts = extract(spark, lake.root, table(spark, responses, schemas.RESPONSES))
    assert counts == {
        "responses_loaded": 2,
        "responses_no_series": 1,
        "responses_failed": 1,
        "records_extracted": 3,
    }
    bad_responses_df = lake.read(RESPONSE_LOG, schemas.RESPONSE_STATUS).filter(
        "status != 'loaded'"
    )
    assert collect_sorted_rows(bad_responses_df, "symbol", "status") == [
        ("C", "no_series"),
        ("D", "failed"),
    ]
    (part_file,) = Path(lake.bronze.path).glob("batch_day=20250315/*/*.json")
    assert (
        json.loads(part_file.read_text()).items()
        >= {"symbol": "B", "date": "2025-03-14", "4. close": "2"}.items()
    )

    extract(
        spark,
        lake.root,
        table(
            spark,
            [(5, "C", PAST_MIDNIGHT, payload({"2025-03-14": "3"}))],
            schemas.RESPONSES,
        ),
    )
    assert collect_sorted_rows(
        lake.bronze.read_batches(), "batch_day", "symbol", "raw_date", "raw_close"
    ) == [
        ("20250314", "A", "2025-03-13", " 1.0"),
        ("20250314", "A", "bad", ""),
        ("20250315", "C", "2025-03-14", "3"),
    ]


def test_concurrent_writes_do_not_mix_quotes_across_symbols(spark, lake):
    closes = sorted((f"S{i}", str(i)) for i in range(5_000))
    responses = [
        (int(close), symbol, RUN_TIMESTAMP, payload({"2024-01-01": close}))
        for symbol, close in closes
    ]
    feeds = ("a", "b", "c")
    for feed in feeds:
        extract(spark, lake.root, table(spark, responses, schemas.RESPONSES), feed)
    assert collect_sorted_rows(
        lake.bronze.read_batches(), "symbol", "raw_close"
    ) == sorted(closes * len(feeds))


def test_part_files_in_same_batch_have_equal_precedence(spark, lake):
    for feed, close in {"a": "9", "z": "1"}.items():
        responses_df = table(
            spark,
            [(1, "A", RUN_TIMESTAMP, payload({"2024-01-01": close}))],
            schemas.RESPONSES,
        )
        extract(spark, lake.root, responses_df, feed)
    ingest(spark, lake.root, RUN_TIMESTAMP)
    assert collect_sorted_rows(lake.silver.read(), "price", "source_file") == [
        (9.0, "01-bronze/quotes_20250405.json")
    ]


def test_cli_refresh_populates_all_layers_and_is_idempotent(spark, lake):
    write_overlapping_bronze_files(lake)
    expected = [
        ("AAA", 11, 400, 10, 12, 20),
        ("BBB", 45, 50, 50, 40, -20),
        ("CCC", 8, 5, 8, 8, 0),
    ]
    for _ in range(2):
        command(spark, "refresh", lake.root)
        assert collect_sorted_rows(lake.read_marts()) == expected
    expected_partitions = [
        "year=2024/month=01/day=02",
        "year=2024/month=01/day=03",
        "year=2024/month=02/day=01",
    ]
    assert sorted(get_gold_partition_files(lake)) == expected_partitions
    assert read_symbols_in_file_order(lake, "avg_price") == ["BBB", "AAA", "CCC"]
    assert (
        read_symbols_in_file_order(lake, "total_volume")
        == read_symbols_in_file_order(lake, "price_variation")
        == ["AAA", "BBB", "CCC"]
    )
    assert collect_sorted_rows(
        select_top_and_bottom_k(lake.read_marts(), k=1), "side", "symbol"
    ) == [("bottom", "BBB"), ("top", "AAA")]
    assert collect_sorted_rows(compute_average_change(lake.read_marts())) == [(3, 0.0)]
    counts = read_runs(lake, "refresh").filter("run_no = 1").first()["counts"]
    assert (
        counts.items()
        >= {
            "records_read": 12,
            "records_valid": 6,
            "silver_after": 5,
            "gold_rows_read": 5,
        }.items()
    )


def test_stage_failure_skips_downstream_stages(spark, lake):
    lake.silver.replace(silver(spark, {"A": [1]}))
    write_bronze_file(lake, "stray.txt", "plain text")
    with pytest.raises(FatalFileError):
        refresh_lake(spark, lake.root, RUN_TIMESTAMP, strict=True)
    assert (
        not Path(lake.path(GOLD)).exists() and not Path(lake.path(ANALYTICS)).exists()
    )
    assert collect_sorted_rows(read_runs(lake, "refresh"), "status", "reason") == [
        ("failed", "unreadable")
    ]


def test_gold_and_marts_raise_on_missing_input(spark, lake):
    with pytest.raises(MissingLayerError):
        build_gold(spark, lake.root)
    lake.silver.replace(silver(spark, {"A": [1]}).drop("price", "volume"))
    with pytest.raises(ColumnError, match="price, volume"):
        build_gold(spark, lake.root)
    with pytest.raises(MissingLayerError):
        publish_marts(spark, lake.root)


def test_gold_overwrites_affected_partitions_and_ignores_non_parquet_files(spark, lake):
    lake.silver.replace(silver(spark, {"A": [1, 2], "B": [3, 4]}))
    build_gold(spark, lake.root)
    for subdir in ("", "year=2024/month=01/day=01"):
        Path(lake.path(GOLD, subdir), "notes.txt").write_text("not Parquet")
    mtimes_before = get_gold_partition_files(lake)["year=2024/month=01/day=01"]
    lake.silver.replace(silver(spark, {"A": [None, 5]}))
    build_gold(spark, lake.root)
    assert collect_sorted_rows(lake.read_gold(), "day", "symbol", "avg_price") == [
        (1, "A", 1.0),
        (1, "B", 3.0),
        (2, "A", 5.0),
    ]
    assert get_gold_partition_files(lake)["year=2024/month=01/day=01"] == mtimes_before
    assert publish_marts(spark, lake.root) == {"gold_rows_read": 3, "symbols": 2}


def test_incremental_build_skips_unchanged_months_and_matches_full_build(spark, lake):
    lake.silver.replace(silver(spark, {"A": [1, *[None] * 40, 2]}))
    build_gold(spark, lake.root, incremental=True)
    lake.silver.append(silver(spark, {"B": [3]}))
    assert build_gold(spark, lake.root, incremental=True) == {"gold_rows_written": 2}
    incremental_rows = collect_sorted_rows(lake.read_gold())
    assert build_gold(spark, lake.root) == {"gold_rows_written": 3}
    assert collect_sorted_rows(lake.read_gold()) == incremental_rows


def test_refresh_rewrites_only_changed_days_after_multiple_ingestions(spark, lake):
    write_bronze_file(
        lake,
        "a",
        make_bronze_json(
            *[
                (symbol, f"2024-01-0{day_of_month}", "1", "1")
                for symbol in "AB"
                for day_of_month in (1, 2)
            ]
        ),
    )
    ingest(spark, lake.root, RUN_TIMESTAMP)
    assert refresh_changed_days(spark, lake.root).count() == 2
    partitions_before = get_gold_partition_files(lake)
    write_bronze_file(
        lake,
        "b",
        make_bronze_json(
            ("A", "2024-01-01", "1.0", "1"), ("A", "2024-01-02", "2", "1")
        ),
    )
    ingest(spark, lake.root, RUN_TIMESTAMP)
    write_bronze_file(lake, "c", make_bronze_json(("A", "2024-02-01", "3", "1")))
    ingest(spark, lake.root, RUN_TIMESTAMP)

    assert collect_sorted_rows(refresh_changed_days(spark, lake.root)) == [
        (day(1), 0, 1, 0),
        (day(31), 1, 0, 0),
    ]
    assert (
        get_gold_partition_files(lake)["year=2024/month=01/day=01"]
        == partitions_before["year=2024/month=01/day=01"]
    )
    assert collect_sorted_rows(
        lake.read_gold().filter("day = 2"), "symbol", "avg_price"
    ) == [("A", 2.0), ("B", 1.0)]
    assert refresh_changed_days(spark, lake.root).isEmpty()


def test_housekeeping_is_idempotent_and_does_not_modify_bronze(spark, lake):
    write_overlapping_bronze_files(lake)
    write_bronze_file(lake, "stray.txt", "plain text")
    bronze_mtimes = get_file_mtimes(lake.bronze.path)
    for job in ("compact", "quarantine") * 2:
        command(spark, job, lake.root)
    assert [run["counts"] for run in read_runs(lake, "compact").collect()] == [
        {"records_archived": 12}
    ] * 2
    assert [run["counts"] for run in read_runs(lake, "quarantine").collect()] == [
        {"records_quarantined": 5}
    ] * 2
    assert (
        len(list(Path(lake.path(ARCHIVE)).glob("data/*/entry=record/*/*.parquet"))) == 1
    )
    assert get_file_mtimes(lake.bronze.path) == bronze_mtimes


def test_archive_adds_new_files_and_retains_files_deleted_from_bronze(spark, lake):
    write_bronze_file(
        lake, "old.json", make_bronze_json(("OLD", "bad date", " 1 ", ""))
    )
    old_file = Path(lake.bronze.path, "old.json")
    os.utime(old_file, (RUN_TIMESTAMP.timestamp(), RUN_TIMESTAMP.timestamp()))
    compact_bronze(spark, lake.root)
    old_file.unlink()
    write_bronze_file(
        lake, "new.json", make_bronze_json(("NEW", "2024-01-01", "1", "1"))
    )
    archive_df = compact_bronze(spark, lake.root)
    assert collect_sorted_rows(archive_df, "symbol") == [("NEW",), ("OLD",)]
    april_df = archive_df.filter("landing_month = '2025-04'")
    assert collect_sorted_rows(
        april_df, "raw_date", "raw_open", "raw_close", "raw_volume"
    ) == [("bad date", None, " 1 ", "")]


def test_cli_query_writes_parquet_output(spark, export_dir, tmp_path):
    command(
        spark,
        "query",
        "dashboard.top_bottom_performers",
        export_dir,
        "--output",
        str(tmp_path / "result"),
    )
    assert pq.read_table(tmp_path / "result").num_rows == 10
