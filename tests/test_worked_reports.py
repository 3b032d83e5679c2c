"""Report tests on small synthetic datasets, with hand-computed results covering ties, nulls and boundaries."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from quotelake import schemas
from quotelake.plans import (
    analysis,
    dashboard,
    history,
    monitoring,
    publishing,
    quality,
)
from tests.odd_export import write_export
from tests.samples import (
    RUN_TIMESTAMP,
    day,
    payload,
    record,
    collect_sorted_rows,
    silver_rows,
)

MONDAY = datetime(2024, 1, 8, tzinfo=UTC)
ONE_SECOND = timedelta(seconds=1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        query(spark, write_export(tmp_path, tables))
    )


def make_gold_row(symbol, day_offset, price, volume):
    quote_date = day(day_offset)
    return (
        symbol,
        quote_date,
        price,
        price,
        price,
        volume,
        RUN_TIMESTAMP,
        quote_date.year,
        quote_date.month,
        quote_date.day,
    )


def test_marts_ignore_nulls_and_return_null_change_for_zero_base_price(report):
    rows_with_nulls = [
        make_gold_row("GAPS", *values)
        for values in [(0, None, 1.5), (1, 4.0, None), (2, 6.0, 2.0), (3, None, None)]
    ]
    other_rows = [
        make_gold_row("NONE", 0, None, None),
        make_gold_row("ONE", 0, 3.0, 1.0),
    ]
    other_rows += [
        make_gold_row("ZERO", 0, 0.0, 1.0),
        make_gold_row("ZERO", 1, 2.0, 1.0),
    ]
    assert report(
        publishing.gold_to_marts, gold_quotes=rows_with_nulls + other_rows
    ) == [
        ("GAPS", 5.0, 3.5, 4.0, 6.0, 50.0),
        ("NONE", None, 0.0, None, None, None),
        ("ONE", 3.0, 1.0, 3.0, 3.0, 0.0),
        ("ZERO", 1.0, 2.0, 0.0, 2.0, None),
    ]


def test_security_marts_merge_symbols_with_at_least_five_matching_days(report):
    prices = {
        "OLD": [1, 2, 3, 4, 5, 6],
        "NEW": [None, 2, 3, 4, 5, 6, 7],
        "FOUR": [None, None, 3, 4, 5, 6],
    }
    assert report(dashboard.security_marts, silver_quotes=silver_rows(prices)) == [
        ("FOUR", 4, 4.5, 400.0, 3.0, 6.0, 100.0),
        ("NEW", 7, 4.0, 700.0, 1.0, 7.0, 600.0),
    ]


def test_point_in_time_prices_use_only_files_landed_before_midnight_cutoff(report):
    files = [
        ("z", MONDAY - 2 * ONE_SECOND),
        ("a", MONDAY - ONE_SECOND),
        ("b", MONDAY - ONE_SECOND),
        ("late", MONDAY),
    ]
    close_prices = [
        ("z", "9"),
        ("a", "8"),
        ("b", "1"),
        ("b", "2"),
        ("late", "3"),
        ("unlisted", "4"),
    ]
    records = [
        record(source_file, "A", "2024-01-05", close)
        for source_file, close in close_prices
    ]
    records += [
        record("late", "A", "2024-01-04", "7"),
        record("late", "A", "2024-01-08", "0"),
    ]
    assert report(
        history.prices_as_known, bronze_files=files, bronze_quotes=records
    ) == [
        (date(2024, 1, 8), "A", day(4), 2.0),
        (date(2024, 1, 15), "A", day(4), 3.0),
    ]


def test_refetch_list_uses_latest_response_and_breaks_ties_by_id(report):
    empty_series = f'{{"{schemas.SERIES_JSON_KEY}": {{}}}}'
    responses = [
        (1, "HEALED", RUN_TIMESTAMP, None),
        (2, "HEALED", RUN_TIMESTAMP, empty_series),
        (9, "UNLISTED", RUN_TIMESTAMP, None),
    ]
    responses += [
        (3, "BROKE", RUN_TIMESTAMP, payload({})),
        (4, "BROKE", RUN_TIMESTAMP, "{}"),
        (0, "BROKE", RUN_TIMESTAMP + ONE_SECOND, "<html>"),
    ]
    responses += [
        (5, "BROKE", RUN_TIMESTAMP - ONE_SECOND, None),
        (6, "NEVER_LOADED", RUN_TIMESTAMP, ""),
    ]
    universe = [
        (symbol,) for symbol in ("HEALED", "BROKE", "BROKE", "NEVER_LOADED", "healed")
    ]
    assert report(
        monitoring.refetch_list, api_responses=responses, symbol_universe=universe
    ) == [
        ("BROKE", 2, RUN_TIMESTAMP, RUN_TIMESTAMP + ONE_SECOND),
        ("NEVER_LOADED", 1, None, RUN_TIMESTAMP),
        ("healed", 0, None, None),
    ]


def test_run_log_summary_splits_runs_on_start_and_matches_messages_exactly(report):
    messages = [
        "INFO - records read: 9",
        "INFO - run started",
        "INFO - records read: 2",
        "INFO - records read: 03",
    ]
    messages += ["DEBUG - records kept: 1", "INFO - run ended", "INFO - run ended"]
    messages += ["INFO - run started", "ERROR - run failed - x", "INFO - run ended"]
    messages += [
        "INFO - run started",
        "WARNING - records dropped: 4",
        "INFO - run ended ",
    ]
    log_lines = [
        ("log", line_number, f"2024-01-08 00:00:{line_number:02d},000 - {message}")
        for line_number, message in enumerate(messages, 1)
    ]
    assert report(monitoring.run_log_summary, run_logs=log_lines) == [
        ("log", 2, MONDAY + 2 * ONE_SECOND, "ok", 5, 0, 0, 4_000),
        ("log", 8, MONDAY + 8 * ONE_SECOND, "failed", 0, 0, 0, 2_000),
        ("log", 11, MONDAY + 11 * ONE_SECOND, "killed", 0, 0, 4, None),
    ]


def test_period_bars_handle_cross_month_weeks_and_skip_missing_price_ranges(report):
    records = [
        ("a", "A", "2024-01-31", "0", "bad", None, "5", "1"),
        ("a", "A", "2024-02-04", "6", "9", "2", "7", "2"),
        ("a", "A", "2024-02-04", None, "99", "1", "7", "2"),
        ("a", "A", "2024-02-05", "7", "8", "3", "4", "4"),
    ]
    assert report(dashboard.period_bars, bronze_quotes=records) == [
        ("A", "month", date(2024, 1, 1), None, None, None, 5.0, 1, 1),
        ("A", "month", date(2024, 2, 1), 6.0, 9.0, 2.0, 4.0, 6, 2),
        ("A", "week", date(2024, 1, 29), 6.0, 9.0, 2.0, 7.0, 3, 2),
        ("A", "week", date(2024, 2, 5), 7.0, 8.0, 3.0, 4.0, 4, 1),
    ]


def test_monthly_turnover_raises_on_volume_overflow(spark, tmp_path):
    export_path = write_export(
        tmp_path, {"silver_quotes": silver_rows({"A": [1, 1]}, {"A": [2**62, 2**62]})}
    )
    with pytest.raises(PySparkException, match="does not fit"):
        dashboard.monthly_turnover(spark, export_path).collect()


def test_max_drawdown_breaks_ties_by_earliest_date(report):
    prices = {
        "TWICE": [10, 10, 5, 10, 5, 20],
        "NEVER_BACK": [4, 8, 6, 7],
        "RISING": [1, 1, 2],
    }
    assert report(analysis.max_drawdown, silver_quotes=silver_rows(prices)) == [
        ("NEVER_BACK", 25.0, day(1), day(2), None),
        ("RISING", 0.0, None, None, None),
        ("TWICE", 50.0, day(0), day(2), day(3)),
    ]


def test_trailing_changes_use_latest_price_on_or_before_lookback_date(report):
    prices = {-1: 4.0, 0: 5.0, 33: 8.0, 34: 9.0, 40: 10.0}
    quotes = [
        ("A", day(day_offset), price, 1, RUN_TIMESTAMP)
        for day_offset, price in prices.items()
    ] + silver_rows({"NEW": [1, 2]})
    assert report(dashboard.trailing_changes, silver_quotes=quotes) == [
        ("A", day(40), 10.0, 25.0, 100.0, None, 150.0),
        ("NEW", day(1), 2.0, None, None, None, None),
    ]


def test_silver_row_reconciles_if_any_processed_bronze_record_matches(report):
    raw_quotes = [
        ("a", "OUTDATED", "1.0", "1e2"),
        ("b", "OUTDATED", "2", "100"),
        ("a", "MIXED", "1", "5"),
    ]
    raw_quotes += [
        ("b", "MIXED", "2", "100"),
        ("a", "LOST", "1", "1"),
        ("a", "LOST", "2", "1"),
    ]
    raw_quotes += [("pending", "UNBACKED", "1", "100"), ("a", "UNBACKED", "0", "100")]
    assert report(
        quality.bronze_silver_reconcile,
        bronze_quotes=[
            record(source_file, symbol, "2024-01-01", *values)
            for source_file, symbol, *values in raw_quotes
        ],
        processed_files=[("a",), ("a",), ("b",)],
        silver_quotes=silver_rows({"OUTDATED": [1], "MIXED": [1], "UNBACKED": [1]}),
    ) == [
        ("LOST", day(0), "missing_in_silver", 1, None, None),
        ("MIXED", day(0), "differs", 2, 1.0, 100),
        ("UNBACKED", day(0), "not_in_bronze", 0, 1.0, 100),
    ]


def test_null_measure_or_unmatched_row_marks_gold_partition_stale(report):
    gold_rows = [
        make_gold_row("A", 0, 1.0, 100.0),
        make_gold_row("A", 1, 1.0, None),
        make_gold_row("a", 2, 1.0, 100.0),
    ]
    tables = {
        "gold_quotes": [*gold_rows, make_gold_row("A", 4, 1.0, 100.0)],
        "silver_quotes": silver_rows({"A": [1] * 4}),
    }
    assert report(quality.silver_gold_reconcile, **tables) == [
        (day(0), "current", 0, 0, 1, 0),
        (day(1), "stale", 0, 0, 0, 1),
        (day(2), "stale", 1, 1, 0, 0),
        (day(3), "missing", 1, 0, 0, 0),
        (day(4), "orphan", 0, 1, 0, 0),
    ]
