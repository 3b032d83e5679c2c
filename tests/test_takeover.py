"""Tests for migrating a legacy lake written by pandas. The quotes and corrupt files are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pytest

from quotelake.errors import ColumnError, UnreadableLayerError
from quotelake.jobs.refresh import refresh_lake
from quotelake.jobs.silver import ingest
from quotelake.jobs.takeover import LEGACY_LEDGER_PATH, LEGACY_SILVER_PATH, take_over
from quotelake.sources.lake import GOLD, Lake
from tests.samples import (
    RUN_TIMESTAMP,
    day,
    get_file_mtimes,
    write_bronze_file,
    collect_sorted_rows,
    make_bronze_json,
)

LEGACY_GOLD_FILE = f"{GOLD}/year=2023/month=12/day=29/stock_analytics.parquet"
# This wall-clock time falls in the DST gap of the session time zone.
LEGACY_TIMESTAMP = datetime(2024, 9, 29, 2, 30, 0, 123456, tzinfo=UTC)


def write_pandas_parquet(lake, name, unit="ns", **columns):
    pandas_df = pd.DataFrame({column: [value] for column, value in columns.items()})
    path = Path(lake.path(name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pandas_df.astype(
        dict.fromkeys(pandas_df.select_dtypes("datetime"), f"datetime64[{unit}]")
    ).to_parquet(path, index=False)


def write_legacy_lake(lake, unit="ns"):
    naive_timestamp = LEGACY_TIMESTAMP.replace(tzinfo=None)
    quote = {"symbol": " a", "date": datetime(2024, 1, 1), "price": 10, "volume": 7.0}
    write_pandas_parquet(
        lake, LEGACY_SILVER_PATH, unit, **quote, processed_at=naive_timestamp
    )
    measures = {
        "avg_price": 5.0,
        "max_price": 5.0,
        "min_price": 5.0,
        "avg_volume": float("nan"),
    }
    date_parts = {"date": datetime(2023, 12, 29), "year": 2023, "month": 12, "day": 29}
    write_pandas_parquet(
        lake,
        LEGACY_GOLD_FILE,
        unit,
        symbol=" a",
        last_pipeline_run=naive_timestamp,
        **measures,
        **date_parts,
    )
    Path(lake.path(GOLD, "notes.txt")).write_text("not Parquet")
    Path(lake.path(LEGACY_LEDGER_PATH)).parent.mkdir()
    Path(lake.path(LEGACY_LEDGER_PATH)).write_text(
        json.dumps(["01-bronze/done.json"] * 2)
    )
    write_bronze_file(
        lake, "done.json", make_bronze_json((" a", "2024-01-01", "99", "1"))
    )


def get_layer_mtimes(lake):
    return {
        name: mtime
        for name, mtime in get_file_mtimes(lake.root).items()
        if not name.startswith("logs")
    }


@pytest.mark.parametrize("unit", ["ns", "us"])
def test_jobs_resume_from_migrated_lake(spark, lake, unit):
    write_legacy_lake(lake, unit)
    take_over(spark, lake.root, RUN_TIMESTAMP)
    assert collect_sorted_rows(lake.silver.read()) == [
        (" a", day(0), 10.0, 7, LEGACY_TIMESTAMP, None)
    ]
    assert collect_sorted_rows(lake.read_gold()) == [
        (" a", day(-3), 5.0, 5.0, 5.0, None, LEGACY_TIMESTAMP, 2023, 12, 29)
    ]
    assert collect_sorted_rows(lake.ledger.read()) == [("01-bronze/done.json",)]

    write_bronze_file(
        lake, "new.json", make_bronze_json((" a", "2024-01-02", "15", "1"))
    )
    refresh_lake(spark, lake.root, RUN_TIMESTAMP)
    assert collect_sorted_rows(lake.read_marts()) == [
        (" a", 10.0, 8.0, 5.0, 15.0, 200.0)
    ]
    mtimes_before = get_layer_mtimes(lake)
    assert (
        take_over(spark, lake.root, RUN_TIMESTAMP).status == "idle"
        and get_layer_mtimes(lake) == mtimes_before
    )


def test_migration_interrupted_after_gold_write_completes_on_retry(
    spark, lake, monkeypatch
):
    def write_gold_then_raise(self, gold_df, original_write_gold=Lake.write_gold):
        original_write_gold(self, gold_df)
        raise InterruptedError

    write_legacy_lake(lake)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Lake, "write_gold", write_gold_then_raise)
        take_over(spark, lake.root, RUN_TIMESTAMP)
    assert take_over(spark, lake.root, RUN_TIMESTAMP).counts == {
        "silver_rows": 1,
        "gold_rows": 1,
        "ledger_entries": 1,
    }
    assert collect_sorted_rows(lake.read_gold(), "last_run_at") == [(LEGACY_TIMESTAMP,)]


@pytest.mark.parametrize(
    "damaged", [LEGACY_SILVER_PATH, LEGACY_GOLD_FILE, LEGACY_LEDGER_PATH]
)
def test_unreadable_layer_is_reported_and_nothing_is_overwritten(spark, lake, damaged):
    write_legacy_lake(lake)
    Path(lake.path(damaged)).write_text('["cut off')
    mtimes_before = get_layer_mtimes(lake)
    with pytest.raises(UnreadableLayerError, match=damaged.partition("/")[0]):
        take_over(spark, lake.root, RUN_TIMESTAMP)
    assert get_layer_mtimes(lake) == mtimes_before


def test_error_lists_all_missing_columns(spark, lake):
    write_legacy_lake(lake)
    write_pandas_parquet(
        lake, LEGACY_SILVER_PATH, symbol="A", date=datetime(2024, 1, 1), volume=1.0
    )
    with pytest.raises(ColumnError, match="price, processed_at"):
        take_over(spark, lake.root, RUN_TIMESTAMP)


def test_ingest_on_legacy_lake_raises_with_migration_hint(spark, lake):
    write_legacy_lake(lake)
    with pytest.raises(UnreadableLayerError, match="take-over"):
        ingest(spark, lake.root, RUN_TIMESTAMP)
