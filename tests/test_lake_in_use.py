"""Test a lake across multiple runs: re-extraction, oversized files, archiving, repair, retraction and retention.

All quotes and malformed files are synthetic.
"""

import json
import os
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake import schemas
from quotelake.errors import FatalFileError
from quotelake.jobs.extract import extract
from quotelake.jobs.gold import build_gold, refresh_changed_days
from quotelake.jobs.housekeeping import compact_bronze, vacuum_silver
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.retraction import retract_files
from quotelake.jobs.silver import ingest, rebuild
from quotelake.sources import json_arrays
from quotelake.sources.bronze_folder import BronzeFolder
from quotelake.sources.lake import GOLD, MART_SUBTOTALS, Lake
from quotelake.streaming.uploads import count_uploads, ingest_folder
from tests.samples import (
    RUN_TIMESTAMP,
    make_arrow_table,
    day,
    get_file_mtimes,
    write_bronze_file,
    payload,
    collect_sorted_rows,
    silver,
    silver_rows,
    table,
    make_bronze_json,
)

NEXT_DAY = RUN_TIMESTAMP + timedelta(days=1)
WIDE_QUOTE = {
    "symbol": "A",
    "date": "2024-01-01",
    "1. open": "1",
    "2. high": "3",
    "3. low": "0.5",
    "5. volume": "1",
}


def extract_response(lake, fetched_at, close):
    """Run extraction on one response for symbol A. A ``close`` of ``None`` simulates a failed response."""
    body = payload({"2024-01-01": close}) if close else "<html>"
    extract(
        lake.spark,
        lake.root,
        table(lake.spark, [(1, "A", fetched_at, body)], schemas.RESPONSES),
    )


def read_silver_prices(lake):
    return collect_sorted_rows(lake.silver.read(), "symbol", "price")


def names(lake, *file_names):
    return table(
        lake.spark, [(f"01-bronze/{name}",) for name in file_names], schemas.LEDGER
    )


def test_identical_reextraction_preserves_corrections_and_changed_batch_is_ingested(
    spark, lake
):
    extract_response(lake, RUN_TIMESTAMP, "10")
    extract_response(lake, NEXT_DAY, "11")
    ingest(spark, lake.root, NEXT_DAY)
    compact_bronze(spark, lake.root)
    archive_mtimes = get_file_mtimes(lake.archive.table.path)

    extract_response(lake, RUN_TIMESTAMP, "10")
    assert ingest(spark, lake.root, NEXT_DAY).status == "idle" and read_silver_prices(
        lake
    ) == [("A", 11.0)]
    assert (
        compact_bronze(spark, lake.root).count() == 2
        and get_file_mtimes(lake.archive.table.path) == archive_mtimes
    )

    extract_response(lake, NEXT_DAY, "9")
    rebuild(spark, lake.root, NEXT_DAY)
    assert read_silver_prices(lake) == [("A", 9.0)]
    extract_response(lake, NEXT_DAY, "8")
    ingest(spark, lake.root, NEXT_DAY)
    assert read_silver_prices(lake) == [("A", 8.0)]
    assert collect_sorted_rows(compact_bronze(spark, lake.root), "raw_close") == [
        ("10",),
        ("8",),
    ]


def test_reextraction_with_only_failed_responses_clears_batch(spark, lake):
    extract_response(lake, RUN_TIMESTAMP, "10")
    extract_response(lake, NEXT_DAY, "11")
    extract_response(lake, NEXT_DAY, None)
    assert collect_sorted_rows(
        lake.bronze.read_batches(), "batch_day", "raw_close"
    ) == [("20250405", "10")]
    counts = ingest(spark, lake.root, NEXT_DAY, strict=True).counts
    assert (counts["files_unreadable"], counts["records_read"]) == (0, 1)


@pytest.mark.parametrize(
    "job", [ingest, rebuild, lambda spark, root, _: ingest_folder(spark, root)]
)
def test_batch_day_determines_precedence_among_uploads(spark, lake, job):
    write_bronze_file(
        lake,
        "quotes_20250303_0000001.json",
        make_bronze_json(("A", "2024-01-01", "10", "1")),
    )
    write_bronze_file(
        lake,
        "quotes_20250403_0000001.json",
        make_bronze_json(("A", "2024-01-02", "5", "1")),
    )
    body = payload({"2024-01-01": "9", "2024-01-02": "9"})
    extract(
        spark,
        lake.root,
        table(
            spark, [(1, "A", datetime(2025, 4, 2, tzinfo=UTC), body)], schemas.RESPONSES
        ),
    )
    job(spark, lake.root, RUN_TIMESTAMP)
    assert collect_sorted_rows(lake.silver.read(), "date", "price") == [
        (day(0), 9.0),
        (day(1), 5.0),
    ]


def test_oversized_files_are_loaded_if_valid_and_reported_if_unreadable(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_arrays, "STRETCH_BYTES", 500)
    monkeypatch.setattr(json_arrays, "MAX_PIECE_BYTES", 1_000)
    write_bronze_file(
        lake,
        "large.txt",
        make_bronze_json(*((f"S{i}", "2024-01-01", "1", "1") for i in range(100))),
    )
    write_bronze_file(lake, "stray.txt", "plain text " * 1_000)
    write_bronze_file(
        lake, "_small.json", make_bronze_json(("A", "2024-01-01", "1", "1"))
    )
    streaming_lake = Lake(spark, shutil.copytree(lake.root, str(tmp_path / "streamed")))

    with pytest.raises(FatalFileError, match="stray.txt: unreadable"):
        ingest(spark, lake.root, RUN_TIMESTAMP, strict=True)
    assert (
        ingest(spark, lake.root, RUN_TIMESTAMP).counts.items()
        >= {"files_unreadable": 1, "silver_after": 101}.items()
    )
    expected = [
        ("01-bronze/_small.json", 1),
        ("01-bronze/large.txt", 100),
        ("01-bronze/stray.txt", None),
    ]
    for streaming_job in (count_uploads, ingest_folder, ingest_folder):
        assert (
            collect_sorted_rows(
                streaming_job(spark, streaming_lake.root),
                "source_file",
                "valid_records",
            )
            == expected
        )
    assert read_silver_prices(streaming_lake) == read_silver_prices(lake)


def test_streaming_ingest_preserves_evolved_silver_schema(spark, lake):
    write_bronze_file(lake, "a.json", json.dumps([WIDE_QUOTE | {"4. close": "2"}]))
    ingest(spark, lake.root, RUN_TIMESTAMP, keep_range=True)
    write_bronze_file(lake, "b.json", json.dumps([WIDE_QUOTE | {"4. close": "2.5"}]))
    ingest_folder(spark, lake.root)
    assert collect_sorted_rows(lake.silver.read(), "price", "open", "high", "low") == [
        (2.5, 1.0, 3.0, 0.5)
    ]


def test_compaction_does_not_reread_unchanged_files(spark, lake, monkeypatch):
    for name, body in {
        "a.json": make_bronze_json(("A", "2024-01-01", "1", "1")),
        "empty.json": "[]",
        "stray.txt": "x",
    }.items():
        write_bronze_file(lake, name, body)
    compact_bronze(spark, lake.root)
    with monkeypatch.context() as patch:
        patch.delattr(BronzeFolder, "_upload_records")
        assert compact_bronze(spark, lake.root).count() == 1
    write_bronze_file(
        lake, "stray.txt", make_bronze_json(("B", "2024-01-01", "1", "1"))
    )
    assert compact_bronze(spark, lake.root).count() == 2


@pytest.mark.parametrize(("as_landed", "winning_price"), [(False, 2.0), (True, 2.5)])
def test_rebuild_reads_archive_and_preserves_price_range_columns(
    spark, lake, as_landed, winning_price
):
    write_bronze_file(
        lake,
        "z.json",
        json.dumps(
            [
                WIDE_QUOTE | {"4. close": "2"},
                WIDE_QUOTE | {"symbol": "OLD", "4. close": "1"},
            ]
        ),
    )
    old_file = Path(lake.bronze.path, "z.json")
    os.utime(old_file, (1e9, 1e9))
    compact_bronze(spark, lake.root)
    write_bronze_file(lake, "a.json", json.dumps([WIDE_QUOTE | {"4. close": "2.5"}]))
    rebuild(spark, lake.root, RUN_TIMESTAMP, as_landed=as_landed, keep_range=True)
    rows_before = collect_sorted_rows(lake.silver.read()), collect_sorted_rows(
        lake.ledger.read()
    )
    old_file.unlink()
    rebuild(spark, lake.root, RUN_TIMESTAMP, as_landed=as_landed)
    assert (
        collect_sorted_rows(lake.silver.read()),
        collect_sorted_rows(lake.ledger.read()),
    ) == rows_before
    assert collect_sorted_rows(lake.silver.read(), "symbol", "price", "high") == [
        ("A", winning_price, 3.0),
        ("OLD", 1.0, 3.0),
    ]


def test_refresh_repairs_only_months_with_modified_or_missing_gold_partitions(
    spark, lake
):
    write_bronze_file(
        lake,
        "a.json",
        make_bronze_json(
            *(("A", f"2024-0{month}-01", "10", "1") for month in (1, 2, 3))
        ),
    )
    refresh_lake(spark, lake.root, RUN_TIMESTAMP)
    expected = collect_sorted_rows(lake.read_marts())
    (modified_file,) = Path(lake.path(GOLD)).glob("*/month=01/*/*.parquet")
    gold_table = pq.ParquetFile(modified_file).read()
    pq.write_table(
        gold_table.set_column(
            gold_table.schema.get_field_index("avg_price"),
            "avg_price",
            pa.array([99.0]),
        ),
        modified_file,
    )
    shutil.rmtree(lake.path(GOLD, "year=2024/month=02"))
    assert refresh_lake(spark, lake.root, NEXT_DAY).counts["gold_rows_written"] == 2
    assert collect_sorted_rows(lake.read_marts()) == expected
    assert (
        refresh_lake(spark, lake.root, NEXT_DAY, full=True).counts["gold_rows_written"]
        == 3
    )


def test_refresh_reaggregates_only_changed_gold_months(spark, lake):
    write_bronze_file(
        lake,
        "a.json",
        make_bronze_json(
            ("A", "2024-01-01", "10", "1"), ("A", "2024-02-01", "20", "2")
        ),
    )
    refresh_lake(spark, lake.root, RUN_TIMESTAMP)
    write_bronze_file(lake, "b.json", make_bronze_json(("A", "2024-02-01", "30", "4")))
    refresh_lake(spark, lake.root, NEXT_DAY)
    assert collect_sorted_rows(lake.read_marts()) == [
        ("A", 20.0, 5.0, 10.0, 30.0, 200.0)
    ]
    subtotal_partitions = sorted(
        path.name
        for path in Path(lake.path(MART_SUBTOTALS)).glob("data/*/part_month=*")
    )
    assert subtotal_partitions == [
        "part_month=2024-01",
        "part_month=2024-02",
        "part_month=2024-02",
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, root: build_gold(spark, root, incremental=True),
        refresh_changed_days,
    ],
)
def test_gold_updates_when_unversioned_silver_file_is_overwritten(spark, lake, job):
    Path(lake.silver.path).mkdir(parents=True)
    for price in (1.0, 2.0):
        pq.write_table(
            make_arrow_table(silver_rows({"A": [price]}), schemas.SILVER),
            f"{lake.silver.path}/quotes.parquet",
        )
        job(spark, lake.root)
        assert collect_sorted_rows(lake.read_gold(), "avg_price") == [(price,)]


def test_retraction_propagates_downstream_and_survives_rebuild(spark, lake):
    write_bronze_file(
        lake,
        "a.json",
        make_bronze_json(("A", "2024-01-01", "10", "1"), ("B", "2024-01-01", "5", "1")),
    )
    write_bronze_file(
        lake,
        "b.json",
        make_bronze_json(
            ("A", "2024-01-01", "99", "2"), ("A", "2024-02-01", "98", "2")
        ),
    )
    refresh_lake(spark, lake.root, RUN_TIMESTAMP)
    write_bronze_file(lake, "c.json", make_bronze_json(("A", "2024-01-01", "97", "3")))
    bronze_mtimes = get_file_mtimes(lake.bronze.path)
    for _ in range(2):
        assert collect_sorted_rows(
            retract_files(spark, lake.root, names(lake, "b.json", "c.json"), NEXT_DAY)
        ) == [
            (
                "A",
                day(0),
                "restored",
                99.0,
                2,
                "01-bronze/b.json",
                10.0,
                1,
                "01-bronze/a.json",
            ),
            ("A", day(31), "removed", 98.0, 2, "01-bronze/b.json", None, None, None),
        ]
        assert collect_sorted_rows(lake.silver.read(), "price", "processed_at") == [
            (5.0, RUN_TIMESTAMP),
            (10.0, NEXT_DAY),
        ]
        assert collect_sorted_rows(lake.read_gold(), "date", "avg_price") == [
            (day(0), 5.0),
            (day(0), 10.0),
        ]
        assert collect_sorted_rows(lake.read_marts(), "symbol", "last_price") == [
            ("A", 10.0),
            ("B", 5.0),
        ]
    assert get_file_mtimes(lake.bronze.path) == bronze_mtimes
    assert ingest(spark, lake.root, NEXT_DAY).status == "idle"
    rebuild(spark, lake.root, NEXT_DAY)
    assert read_silver_prices(lake) == [("A", 10.0), ("B", 5.0)]


def test_batch_is_retracted_by_its_logical_file_name(spark, lake):
    extract_response(lake, RUN_TIMESTAMP, "10")
    refresh_lake(spark, lake.root, RUN_TIMESTAMP)
    changes_df = retract_files(
        spark, lake.root, names(lake, "quotes_20250405.json"), NEXT_DAY
    )
    assert collect_sorted_rows(changes_df, "action") == [("removed",)]
    assert (
        read_silver_prices(lake)
        == collect_sorted_rows(lake.read_gold())
        == collect_sorted_rows(lake.read_marts())
        == []
    )


@pytest.fixture
def versioned(spark, lake):
    """Return a lake with three Silver versions that share the February partition, and Gold built from the first."""
    lake.silver.replace(silver(spark, {"A": [1, *[None] * 40, 2]}))
    build_gold(spark, lake.root)
    for symbol in "BC":
        lake.silver.append(silver(spark, {symbol: [3]}))
    return lake


def test_vacuum_removes_data_unreferenced_by_retained_versions(spark, versioned):
    retained_rows = [
        collect_sorted_rows(versioned.silver.read(versioned.silver.version(version)))
        for version in (2, 3)
    ]
    versioned.silver.stage_replacement(silver(spark, {"NEVER_PUBLISHED": [1]}))
    report = vacuum_silver(spark, versioned.root, keep=2).collect()
    assert len(report) == 2 and all(row.removed and row.bytes > 0 for row in report)
    assert len(list(Path(versioned.silver.path).glob("data/*/part_month=*"))) == 3
    assert [
        collect_sorted_rows(versioned.silver.read(versioned.silver.version(version)))
        for version in (2, 3)
    ] == retained_rows
    assert vacuum_silver(spark, versioned.root, keep=2).isEmpty()
    assert collect_sorted_rows(
        refresh_changed_days(spark, versioned.root), "date", "inserted"
    ) == [(day(0), 3)]
    with pytest.raises(ValueError, match="at least one"):
        vacuum_silver(spark, versioned.root, keep=0)


def test_vacuum_reports_but_does_not_delete_externally_written_directories(
    spark, versioned, tmp_path
):
    copied_lake = Lake(
        spark, shutil.copytree(versioned.root, str(tmp_path / "inherited"))
    )
    mtimes_before = get_file_mtimes(copied_lake.silver.path)
    assert collect_sorted_rows(
        vacuum_silver(spark, copied_lake.root, keep=1), "removed"
    ) == [(False,), (False,)]
    assert get_file_mtimes(copied_lake.silver.path) == mtimes_before
