"""Skew tests: one file holds a third of all records, so AQE must be able to split its partition in non-broadcast joins."""

from contextlib import ExitStack

import pytest

from quotelake import schemas
from quotelake.jobs.housekeeping import compact_bronze
from quotelake.jobs.silver import with_processed_at
from quotelake.operators.deliveries import arrival_lags
from quotelake.operators.ledger import find_pending_files
from quotelake.operators.quotes import get_latest_quotes, standardize
from quotelake.operators.reconcile import reconcile_silver
from quotelake.operators.sketches import distinct_per_week
from quotelake.session import temporary_setting
from quotelake.sources.archive import Archive
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.scratch import cached, materialize
from tests.samples import silver, table

# Disable auto-broadcast and lower the AQE size thresholds so the small test dataset triggers skew handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture(scope="module")
def bronze(spark):
    records_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS source_file",
        "hex(xxhash64(id)) AS symbol",
        "'2024-01-01' AS raw_date",
        *(f"string(id + 1) AS {name}" for name in schemas.QUOTE_JSON_KEYS),
    )
    files_df = records_df.selectExpr(
        "source_file", "timestamp_seconds(1710000000) AS landed_at"
    ).distinct()
    with ExitStack() as stack:
        for key, value in SKEW_JOIN_CONF.items():
            stack.enter_context(temporary_setting(spark, key, value))
        yield BronzeTables(materialize(files_df), materialize(records_df))


@pytest.fixture
def assert_split(capsys):
    def assert_skew_joins(df, joins=1):
        assert df.toArrow().num_rows > 0
        df.explain()
        assert capsys.readouterr().out.count("skew=true") >= joins

    return assert_skew_joins


def test_ingestion_uses_skew_join_for_pending_files(spark, bronze, assert_split):
    pending_df = find_pending_files(
        bronze.listing(), table(spark, [("1",)], schemas.LEDGER)
    )
    assert_split(get_latest_quotes(bronze.read(pending_df)))
    with cached(standardize(bronze.read(pending_df))) as typed_df:
        assert_split(typed_df)


def test_replay_uses_skew_join(bronze, assert_split):
    with cached(standardize(bronze.read(bronze.files))) as typed_df:
        assert_split(with_processed_at(typed_df, bronze.files), joins=2)


def test_compaction_uses_skew_join(spark, lake, bronze, assert_split, monkeypatch):
    monkeypatch.setattr(
        Archive, "add", lambda _, records, notes: assert_split(records, joins=2)
    )
    compact_bronze(spark, lake.root, bronze=bronze)


@pytest.mark.parametrize("report", [arrival_lags, distinct_per_week])
def test_landing_time_reports_use_skew_join(bronze, assert_split, report):
    assert_split(report(bronze.files, bronze.records))


def test_silver_reconciliation_uses_skew_join_for_processed_files(
    spark, bronze, assert_split
):
    assert_split(
        reconcile_silver(
            bronze.records,
            bronze.files.select("source_file"),
            silver(spark, {"A": [1]}),
        )
    )
