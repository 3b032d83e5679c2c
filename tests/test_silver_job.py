"""Ingestion tests on a real filesystem: reruns, corrections, crashes and corruption. Malformed files are synthetic."""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from quotelake import schemas
from quotelake.errors import FatalFileError, MissingLayerError
from quotelake.jobs.audit import read_runs
from quotelake.jobs.silver import IngestionStep, ingest, rebuild
from quotelake.jobs.takeover import import_ledger
from quotelake.plans.ingestion import (
    SimulatedCrash,
    silver_widen_to_ohlcv,
    crash_at_step,
    strict_ingest_abort,
)
from quotelake.sources.lake import FILE_QUALITY_LOG, RUN_LOG
from tests.odd_export import write_export
from tests.samples import (
    RUN_TIMESTAMP,
    make_arrow_table,
    day,
    get_file_mtimes,
    write_bronze_file,
    collect_sorted_rows,
    silver_rows,
    make_bronze_json,
)

NEXT_DAY = RUN_TIMESTAMP + timedelta(days=1)


@pytest.fixture
def loaded(spark, lake):
    """Return a lake with one Bronze file already ingested."""
    write_bronze_file(
        lake,
        "m.json",
        make_bronze_json(
            ("A", "2024-01-01", "10", "1"), ("A", "2024-02-01", "11", "1")
        ),
    )
    ingest(spark, lake.root, RUN_TIMESTAMP)
    return lake


def get_silver_and_ledger_mtimes(lake):
    return get_file_mtimes(lake.silver.path), get_file_mtimes(lake.ledger.path)


def test_initial_load_logs_file_quality_and_keeps_unreadable_files_pending(spark, lake):
    quote = ("A", "2024-01-01", "10", "1")
    write_bronze_file(
        lake,
        "a.json",
        make_bronze_json(
            quote, ("A", "2024-01-01", "10.00", "1e0"), ("B", "2024-01-01", "0", "1")
        ),
    )
    write_bronze_file(lake, "empty.json", "[]")
    write_bronze_file(
        lake, "cut.json", make_bronze_json(("C", "2024-01-01", "5", "1"))[:-1]
    )
    run = ingest(spark, lake.root, RUN_TIMESTAMP)
    assert collect_sorted_rows(lake.silver.read()) == [
        ("A", day(0), 10.0, 1, RUN_TIMESTAMP, "01-bronze/a.json")
    ]
    assert collect_sorted_rows(lake.ledger.read()) == [
        ("01-bronze/a.json",),
        ("01-bronze/empty.json",),
    ]
    assert collect_sorted_rows(
        lake.read(FILE_QUALITY_LOG, schemas.FILE_QUALITY).drop("run_date", "run_id")
    ) == [
        ("01-bronze/a.json", True, 3, 1, 2),
        ("01-bronze/cut.json", False, None, None, None),
        ("01-bronze/empty.json", True, 0, 0, 0),
    ]
    assert (
        run.counts["files_unreadable"],
        run.counts["records_read"],
        run.counts["records_valid"],
    ) == (1, 3, 1)

    write_bronze_file(lake, "cut.json", make_bronze_json(("C", "2024-01-01", "5", "1")))
    ingest(spark, lake.root, NEXT_DAY)
    assert collect_sorted_rows(lake.silver.read(), "symbol", "processed_at") == [
        ("A", RUN_TIMESTAMP),
        ("C", NEXT_DAY),
    ]


def test_rerun_leaves_silver_and_ledger_unchanged(spark, loaded):
    mtimes_before = get_silver_and_ledger_mtimes(loaded)
    ingest(spark, loaded.root, NEXT_DAY)
    assert get_silver_and_ledger_mtimes(loaded) == mtimes_before
    assert collect_sorted_rows(
        read_runs(loaded, "ingest"), "run_no", "status", "run_date"
    ) == [
        (1, "ok", RUN_TIMESTAMP.date()),
        (2, "idle", NEXT_DAY.date()),
    ]
    assert Path(loaded.path(RUN_LOG, "run_date=2025-04-06")).is_dir()


def test_run_with_only_unreadable_files_publishes_nothing(spark, loaded):
    write_bronze_file(loaded, "stray.txt", "plain text")
    mtimes_before = get_silver_and_ledger_mtimes(loaded)
    assert ingest(spark, loaded.root, NEXT_DAY).counts["files_unreadable"] == 1
    assert get_silver_and_ledger_mtimes(loaded) == mtimes_before


def test_initial_load_without_valid_quotes_creates_empty_silver(spark, lake):
    write_bronze_file(lake, "_empty.json", "[]")
    ingest(spark, lake.root, RUN_TIMESTAMP)
    assert (
        lake.silver.exists()
        and collect_sorted_rows(lake.silver.read(), "symbol", "source_file") == []
    )
    assert collect_sorted_rows(lake.ledger.read()) == [("01-bronze/_empty.json",)]


def test_late_arriving_file_rewrites_affected_partition_and_ignores_invalid_corrections(
    spark, loaded
):
    snapshot_before = loaded.silver.current()
    write_bronze_file(
        loaded,
        "a.json",
        make_bronze_json(
            ("A", "2024-01-01", "9", "2"), ("A", "2024-02-01", "n/a", "1")
        ),
    )
    ingest(spark, loaded.root, NEXT_DAY)
    assert collect_sorted_rows(loaded.silver.read(), "price", "processed_at") == [
        (9.0, NEXT_DAY),
        (11.0, RUN_TIMESTAMP),
    ]
    assert list(loaded.silver.current().without(snapshot_before).parts) == ["2024-01"]


def test_empty_bronze_raises_and_logs_failed_run(spark, lake):
    with pytest.raises(MissingLayerError):
        ingest(spark, lake.root, RUN_TIMESTAMP)
    (audit_row,) = read_runs(lake, "ingest").collect()
    assert (audit_row.status, audit_row.error) == (
        "failed",
        "MissingLayerError: Bronze holds no files",
    )
    assert audit_row.duration_seconds > 0 and not lake.silver.exists()


@pytest.mark.parametrize(
    ("step", "price_after_stop"),
    [(IngestionStep.SILVER_STAGED, 10.0), (IngestionStep.SILVER_PUBLISHED, 20.0)],
)
def test_restart_after_crash_recovers_without_data_loss_or_duplicates(
    spark, loaded, step, price_after_stop
):
    write_bronze_file(
        loaded, "n.json", make_bronze_json(("A", "2024-01-01", "20", "1"))
    )
    with pytest.raises(SimulatedCrash):
        ingest(spark, loaded.root, NEXT_DAY, on_step=crash_at_step(step))
    assert collect_sorted_rows(loaded.silver.read(), "date", "price") == [
        (day(0), price_after_stop),
        (day(31), 11.0),
    ]
    assert collect_sorted_rows(loaded.ledger.read()) == [("01-bronze/m.json",)]

    ingest(spark, loaded.root, NEXT_DAY)
    assert collect_sorted_rows(loaded.silver.read(), "date", "price") == [
        (day(0), 20.0),
        (day(31), 11.0),
    ]
    assert collect_sorted_rows(loaded.ledger.read()) == [
        ("01-bronze/m.json",),
        ("01-bronze/n.json",),
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        "02-silver/data/*/*2024-02/*.parquet",
        "02-silver/_snapshots/*.json",
        "metadata/**/*.parquet",
    ],
)
def test_corrupt_files_fail_ingest_without_overwriting_and_rebuild_recovers(
    spark, loaded, pattern
):
    for path in Path(loaded.root).glob(pattern):
        path.write_text("damaged")
    write_bronze_file(
        loaded, "n.json", make_bronze_json(("A", "2024-01-01", "20", "1"))
    )
    mtimes_before = get_silver_and_ledger_mtimes(loaded)
    with pytest.raises(Py4JJavaError):
        ingest(spark, loaded.root, NEXT_DAY)
    assert get_silver_and_ledger_mtimes(loaded) == mtimes_before

    rebuild(spark, loaded.root, NEXT_DAY)
    assert collect_sorted_rows(loaded.silver.read(), "date", "price") == [
        (day(0), 20.0),
        (day(31), 11.0),
    ]
    assert loaded.ledger.read().count() == 2


def test_strict_mode_merges_nothing_until_invalid_file_is_fixed(spark, loaded):
    write_bronze_file(
        loaded,
        "good.json",
        make_bronze_json(("B", "2024-01-01", "1", "1"), ("B", "", "1", "1")),
    )
    write_bronze_file(loaded, "x.json", make_bronze_json(("C", "01/02/2024", "1", "1")))
    mtimes_before = get_silver_and_ledger_mtimes(loaded)
    with pytest.raises(FatalFileError, match="01-bronze/x.json: bad_date"):
        ingest(spark, loaded.root, NEXT_DAY, strict=True)
    assert get_silver_and_ledger_mtimes(loaded) == mtimes_before
    failed_runs_df = read_runs(loaded, "ingest").filter("status = 'failed'")
    assert collect_sorted_rows(failed_runs_df, "failed_file", "reason") == [
        ("01-bronze/x.json", "bad_date")
    ]

    write_bronze_file(loaded, "x.json", make_bronze_json(("C", "2024-02-01", "1", "1")))
    ingest(spark, loaded.root, NEXT_DAY, strict=True)
    assert collect_sorted_rows(loaded.silver.read(), "symbol") == [
        ("A",),
        ("A",),
        ("B",),
        ("C",),
    ]


def test_evolved_ohlcv_schema_persists_in_later_runs(spark, loaded):
    quote = {
        "symbol": "A",
        "1. open": "1",
        "2. high": "3",
        "3. low": "bad",
        "4. close": "2",
        "5. volume": "1",
    }
    write_bronze_file(loaded, "n.json", json.dumps([quote | {"date": "2024-01-01"}]))
    ingest(spark, loaded.root, NEXT_DAY, keep_range=True)
    write_bronze_file(loaded, "o.json", json.dumps([quote | {"date": "2024-03-01"}]))
    ingest(spark, loaded.root, NEXT_DAY)
    assert collect_sorted_rows(loaded.silver.read(), "date", "open", "high", "low") == [
        (date(2024, 1, 1), 1.0, 3.0, None),
        (date(2024, 2, 1), None, None, None),
        (date(2024, 3, 1), 1.0, 3.0, None),
    ]


def test_plans_return_full_schema_when_export_has_no_pending_files(spark, tmp_path):
    tables = {
        "bronze_files": [("done", RUN_TIMESTAMP)],
        "bronze_uploads": [("done", "plain text")],
        "processed_files": [("done",)],
        "silver_quotes": silver_rows({"A": [1]}),
    }
    export_path = write_export(tmp_path, tables)
    assert collect_sorted_rows(silver_widen_to_ohlcv(spark, export_path)) == [
        ("A", day(0), None, None, None, 1.0, 100)
    ]
    assert collect_sorted_rows(strict_ingest_abort(spark, export_path)) == [
        ("ok", 0, None, None, None, None)
    ]


def test_replay_matches_daily_incremental_runs(spark, lake):
    daily_batches = [{"m": "1", "z": "2"}, {"a": "3", "b": "4"}]
    for offset, files in enumerate(daily_batches):
        midnight = RUN_TIMESTAMP.replace(hour=0) + timedelta(days=offset)
        for name, price in files.items():
            write_bronze_file(
                lake,
                name,
                make_bronze_json(
                    ("BOTH", "2024-01-01", price, "1"),
                    (f"DAY{offset}", "2024-01-01", price, "1"),
                ),
            )
            landed_at = midnight.timestamp() + 80_000 - ord(name)
            os.utime(Path(lake.bronze.path, name), (landed_at, landed_at))
        ingest(spark, lake.root, midnight)
    incremental_rows = collect_sorted_rows(lake.silver.read())
    rebuild(spark, lake.root, RUN_TIMESTAMP, as_landed=True)
    assert collect_sorted_rows(lake.silver.read()) == incremental_rows
    assert [quote[2] for quote in incremental_rows] == [4.0, 2.0, 4.0]


def test_migrates_legacy_lake_with_single_silver_file_and_json_ledger(
    spark, lake, tmp_path
):
    midnight = RUN_TIMESTAMP.replace(year=2024, month=1, day=1, hour=0, tzinfo=None)
    legacy_schema = schemas.SILVER.replace("date date", "date timestamp_ntz")
    Path(lake.silver.path).mkdir(parents=True)
    pq.write_table(
        make_arrow_table([("A", midnight, 10.0, 1, RUN_TIMESTAMP)], legacy_schema),
        f"{lake.silver.path}/quotes.parquet",
    )
    write_bronze_file(
        lake, "done.json", make_bronze_json(("A", "2024-01-01", "99", "1"))
    )
    write_bronze_file(lake, "new.json", make_bronze_json(("B", "2024-01-01", "5", "1")))
    (tmp_path / "names.json").write_text(
        json.dumps(["01-bronze/done.json"] * 2, indent=2)
    )
    import_ledger(spark, lake.root, str(tmp_path / "names.json"))
    ingest(spark, lake.root, NEXT_DAY)
    assert collect_sorted_rows(lake.silver.read(), "symbol", "date", "price") == [
        ("A", day(0), 10.0),
        ("B", day(0), 5.0),
    ]
    assert collect_sorted_rows(lake.ledger.read()) == [
        ("01-bronze/done.json",),
        ("01-bronze/new.json",),
    ]
