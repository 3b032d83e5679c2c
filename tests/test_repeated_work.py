"""Tests that jobs avoid redundant parsing and counting without changing results. All test data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import udf

from quotelake import schemas
from quotelake.jobs import gold, retraction
from quotelake.jobs import silver as silver_job
from quotelake.jobs.refresh import refresh_lake
from quotelake.operators import gold as gold_operators
from quotelake.plans.upkeep import extraction_rerun_to_silver
from quotelake.sources.bronze import BronzeTables
from quotelake.sources.snapshots import MonthlyTable
from tests.odd_export import write_export
from tests.samples import (
    RUN_TIMESTAMP,
    day,
    payload,
    record,
    collect_sorted_rows,
    silver,
    table,
    make_bronze_json,
)

NEXT_DAY = RUN_TIMESTAMP + timedelta(days=1)


def make_bronze_tables(spark, *records):
    files = [
        (name, RUN_TIMESTAMP) for name in {source_file for source_file, *_ in records}
    ]
    return BronzeTables(
        table(spark, files, schemas.BRONZE_LISTING),
        table(spark, records, schemas.BRONZE_RECORDS),
    )


def withdraw(lake, bronze, source_file):
    refresh_lake(lake.spark, lake.root, RUN_TIMESTAMP, bronze=bronze)
    files_df = table(lake.spark, [(source_file,)], schemas.LEDGER)
    return retraction.retract_files(
        lake.spark, lake.root, files_df, NEXT_DAY, bronze=bronze
    )


def add_read_counter(df, column):
    """Return ``df`` with a pass-through UDF on a string column, and an accumulator counting the values read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value):
        read_counter.add(1)
        return value

    return df.withColumn(column, udf(count_read)(column)), read_counter


@pytest.fixture
def inputs_of(monkeypatch):
    """Return a helper that spies on a module's function and returns a list collecting each call's first argument."""

    def spy_on(module, name):
        original, inputs = getattr(module, name), []

        def spy(first_arg, *args):
            inputs.append(first_arg)
            return original(first_arg, *args)

        monkeypatch.setattr(module, name, spy)
        return inputs

    return spy_on


@pytest.fixture
def silver_reads(monkeypatch):
    """Record the input files of each Silver read, skipping reads with no files."""
    original_read, reads = MonthlyTable.read, []

    def spy_read(*args):
        df = original_read(*args)
        if files := df.inputFiles():
            reads.append(set(files))
        return df

    monkeypatch.setattr(MonthlyTable, "read", spy_read)
    return reads


def test_retraction_parses_only_records_for_affected_symbols_and_dates(
    spark, lake, inputs_of
):
    history = [
        record("a", symbol, f"2024-01-0{day_of_month}", "1")
        for symbol in "ABC"
        for day_of_month in (1, 2, 3)
    ]
    parsed_dfs = inputs_of(retraction, "standardize")
    changes_df = withdraw(
        lake,
        make_bronze_tables(spark, *history, record("b", "B", "2024-01-02", "9")),
        "b",
    )
    assert collect_sorted_rows(changes_df) == [
        ("B", day(1), "restored", 9.0, 1, "b", 1.0, 1, "a")
    ]
    assert [collect_sorted_rows(df, "symbol", "raw_date") for df in parsed_dfs] == [
        [("B", "2024-01-02")]
    ]


@pytest.mark.parametrize("one_bucket", [False, True])
def test_retraction_restores_only_from_valid_records_with_same_key(
    spark, lake, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr(retraction, "_SYMBOL_BUCKETS", 1)
    duplicates = [
        record("a", symbol, "2024-01-01", close)
        for symbol in ("", "a", "A ", None)
        for close in "122"
    ]
    invalid_dates = [
        record("a", "A", raw_date, "3")
        for raw_date in ("2024-1-1", " 2024-01-01", "2024-01-01T00", "", None)
    ]
    other_records = [
        record("a", "A", "2024-01-01", None),
        record("a", "A", "2024-02-01", "4"),
    ]
    retracted = [
        record("b", symbol, "2024-01-01", "9") for symbol in ("", "A", "A", None)
    ]
    changes_df = withdraw(
        lake,
        make_bronze_tables(
            spark, *duplicates, *invalid_dates, *other_records, *retracted
        ),
        "b",
    )
    assert collect_sorted_rows(changes_df, "symbol", "action", "new_price") == [
        ("", "restored", 2.0),
        ("A", "removed", None),
    ]
    expected = [
        ("", day(0), 2.0),
        ("A", day(31), 4.0),
        ("A ", day(0), 2.0),
        ("a", day(0), 2.0),
    ]
    assert (
        collect_sorted_rows(lake.silver.read(), "symbol", "date", "price") == expected
    )
    assert (
        collect_sorted_rows(lake.read_gold(), "symbol", "date", "avg_price") == expected
    )
    assert list(lake.silver.current().without(lake.silver.version(1)).parts) == [
        "2024-01"
    ]


def test_gold_rewrite_reuses_daily_counts_to_size_tasks_and_find_empty_days(
    spark, lake, inputs_of
):
    lake.silver.replace(silver(spark, {"A": [1, 2, 3]}))
    gold.build_gold(spark, lake.root)
    quotes = [("A", day(0), 5.0, 1, RUN_TIMESTAMP)] * 2 + [
        (None, day(1), 6.0, 1, RUN_TIMESTAMP)
    ]
    lake.silver.replace(table(spark, quotes, schemas.SILVER))
    row_counts = inputs_of(gold_operators, "tasks_for")
    scanned_dfs = inputs_of(gold, "dates_of")
    assert gold.rewrite_days(
        spark, lake.root, [str(day(offset)) for offset in range(3)]
    ) == {"gold_rows_written": 1}
    assert collect_sorted_rows(lake.read_gold(), "date", "avg_price") == [
        (day(0), 5.0),
        (day(1), 2.0),
    ]
    assert row_counts == [len(quotes)]
    assert {path for df in scanned_dfs for path in df.inputFiles()}.isdisjoint(
        lake.silver.read().inputFiles()
    )


def test_ingest_reads_each_record_once_before_concurrent_writes(
    spark, lake, monkeypatch
):
    bronze = make_bronze_tables(
        spark,
        *(record("a", symbol, "2024-01-01", "1") for symbol in ("A", "A", "B", None)),
    )
    records_df, read_counter = add_read_counter(bronze.records, "raw_close")
    original_concurrently = silver_job.concurrently
    reads_before_writes = []

    def spy_concurrently(*args):
        reads_before_writes.append(read_counter.value)
        return original_concurrently(*args)

    monkeypatch.setattr(silver_job, "concurrently", spy_concurrently)
    run = silver_job.ingest(
        spark, lake.root, RUN_TIMESTAMP, bronze=BronzeTables(bronze.files, records_df)
    )
    assert reads_before_writes == [read_counter.value] == [4]
    assert (
        run.counts.items()
        >= {"records_read": 4, "records_valid": 2, "silver_after": 2}.items()
    )


def test_ingest_does_not_reread_written_partitions(spark, lake, silver_reads):
    lake.silver.replace(silver(spark, {"A": [1, *[None] * 40, 2]}))
    existing_files = set(lake.silver.read().inputFiles())
    run = silver_job.ingest(
        spark,
        lake.root,
        RUN_TIMESTAMP,
        bronze=make_bronze_tables(spark, record("a", "B", "2024-01-01", "1")),
    )
    assert (
        run.counts["silver_after"] == 3 and set().union(*silver_reads) == existing_files
    )


def test_audited_silver_row_counts_handle_null_keys_duplicates_and_no_valid_quotes(
    spark, lake, tmp_path
):
    keys = [
        ("A", day(0)),
        ("A", day(0)),
        (None, day(0)),
        ("A", None),
        ("A", None),
        ("A", day(31)),
    ]
    table(
        spark, [(*key, 1.0, 1, RUN_TIMESTAMP) for key in keys], schemas.SILVER
    ).write.parquet(str(tmp_path / "quotes"))
    lake.silver.attach(str(tmp_path / "quotes"))
    for name, close, expected_counts in (
        ("B", "2", (6, 5)),
        ("C", "3", (5, 6)),
        ("D", None, (6, 6)),
    ):
        bronze = make_bronze_tables(
            spark, *[record(name, name, "2024-01-01", close)] * 2
        )
        counts = silver_job.ingest(
            spark, lake.root, RUN_TIMESTAMP, bronze=bronze
        ).counts
        assert (counts["silver_before"], counts["silver_after"]) == expected_counts
        assert lake.silver.read().count() == counts["silver_after"]


def test_extraction_rerun_reads_silver_only_for_second_audit_and_result(
    spark, tmp_path, silver_reads
):
    response_bodies = [payload({"2024-01-01": "2", "": "3"})] * 2 + [
        None,
        "",
        payload({}),
    ]
    quotes = [(symbol, "2024-01-01", "9", "1") for symbol in ("A", "B", "B", None)]
    tables = {
        "api_responses": [(1, "A", RUN_TIMESTAMP, body) for body in response_bodies],
        "bronze_uploads": [
            ("01-bronze/a.json", make_bronze_json(*quotes)),
            ("01-bronze/b.json", "["),
            ("01-bronze/c", "[]"),
        ],
    }
    result = extraction_rerun_to_silver(spark, write_export(tmp_path, tables))
    assert collect_sorted_rows(result, "symbol", "price") == [("A", 2.0), ("B", 9.0)]
    assert len(silver_reads) == 2
