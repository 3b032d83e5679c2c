"""Tests for record validation, deduplication precedence and schema checks, using hand-written rows."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from quotelake import schemas
from quotelake.errors import ColumnError
from quotelake.operators.columns import conform_silver
from quotelake.operators.gold import build_daily_gold
from quotelake.operators.quality import find_rejected_records
from quotelake.operators.quotes import keep_best, get_latest_quotes, upsert
from tests.samples import RUN_TIMESTAMP, day, record, collect_sorted_rows, silver, table

QUOTES_SCHEMA = (
    "symbol string, date date, price double, volume bigint, source_file string"
)


def test_deduplicates_by_greatest_source_file_then_price_then_volume(spark):
    records = [
        record("a", "FILE", "2024-01-01", "99"),
        record("b", "FILE", "2024-01-01", "1"),
        record("c", "FILE", "2024-01-01", "n/a"),
        record("a", "PRICE", "2024-01-01", "9", "500"),
        record("a", "PRICE", "2024-01-01", "10", "1"),
        record("a", "", "2024-01-01", "5", "9"),
        record("a", "", "2024-01-01", "5.0", "10"),
    ]
    latest_df = get_latest_quotes(table(spark, records, schemas.BRONZE_RECORDS))
    assert collect_sorted_rows(
        latest_df, "symbol", "source_file", "price", "volume"
    ) == [
        ("", "a", 5.0, 10),
        ("FILE", "b", 1.0, 1),
        ("PRICE", "a", 10.0, 1),
    ]


def test_rejected_record_lists_all_failed_rules(spark):
    records = [
        record("fine", "", "2024-01-01", "0.01", "0"),
        record("all", None, None, None, None),
        record("ranges", "A", "2024-01-01", "0", "-1"),
        record("date", "A", "2024-02-30", "1", "1"),
    ]
    rejected_df = find_rejected_records(table(spark, records, schemas.BRONZE_RECORDS))
    assert collect_sorted_rows(rejected_df, "source_file", "broken_rules") == [
        ("all", "symbol,date,price,volume"),
        ("date", "date"),
        ("ranges", "price,volume"),
    ]


def test_late_arriving_file_takes_precedence_in_upsert_but_not_in_stream_merge(spark):
    source_files = {"A": "new", "B": None, "C": None}
    existing_df = table(
        spark,
        [
            (symbol, day(0), 9.0, 1, source_file)
            for symbol, source_file in source_files.items()
        ],
        QUOTES_SCHEMA,
    )
    late_df = table(
        spark,
        [("A", day(0), 1.0, 1, "earlier"), ("B", day(0), 1.0, 1, "earlier")],
        QUOTES_SCHEMA,
    )
    assert collect_sorted_rows(upsert(existing_df, late_df), "symbol", "price") == [
        ("A", 1.0),
        ("B", 1.0),
        ("C", 9.0),
    ]
    assert collect_sorted_rows(keep_best(existing_df, late_df), "symbol", "price") == [
        ("A", 9.0),
        ("B", 1.0),
        ("C", 9.0),
    ]


def test_gold_aggregates_duplicate_keys_and_drops_null_keys(spark):
    later_timestamp = RUN_TIMESTAMP.replace(hour=13)
    rows = [
        ("A", day(1), 10.0, 1, RUN_TIMESTAMP),
        ("A", day(1), 20.0, 2, later_timestamp),
        (None, day(1), 1.0, 1, RUN_TIMESTAMP),
    ]
    gold_df = build_daily_gold(
        table(spark, [*rows, ("A", None, 1.0, 1, RUN_TIMESTAMP)], schemas.SILVER)
    )
    assert collect_sorted_rows(gold_df) == [
        ("A", day(1), 15.0, 20.0, 10.0, 1.5, later_timestamp, 2024, 1, 2)
    ]


def test_column_names_are_normalized_but_values_are_not(spark):
    drifted_df = silver(spark, {" Ab ": [1]}).toDF(
        " SYMBOL", "Date ", "PRICE", "volume", "Processed_At"
    )
    assert collect_sorted_rows(
        conform_silver(drifted_df), "symbol", "date", "price"
    ) == [(" Ab ", day(0), 1.0)]


def test_column_error_lists_all_missing_and_ambiguous_columns(spark):
    with pytest.raises(
        ColumnError,
        match="missing columns: price, processed_at; ambiguous columns: volume",
    ):
        conform_silver(
            silver(spark, {"A": [1]}).toDF(
                "symbol", "date", " Volume", "volume", "note"
            )
        )


@pytest.mark.parametrize(
    ("value", "kind"),
    [("2024-01-01", "string"), (datetime(2024, 1, 1, 23, tzinfo=UTC), "timestamp")],
)
def test_conform_silver_casts_string_and_timestamp_to_date(spark, value, kind):
    stored_df = table(
        spark,
        [("A", value, 1.0, 1, RUN_TIMESTAMP)],
        schemas.SILVER.replace("date date", f"date {kind}"),
    )
    assert collect_sorted_rows(conform_silver(stored_df), "date") == [
        (date(2024, 1, 1),)
    ]


def test_conform_silver_raises_on_malformed_date(spark):
    stored_df = table(
        spark,
        [("A", "2024-13-45", 1.0, 1, RUN_TIMESTAMP)],
        schemas.SILVER.replace("date date", "date string"),
    )
    with pytest.raises(PySparkException, match="malformed date: 2024-13-45"):
        conform_silver(stored_df).collect()
