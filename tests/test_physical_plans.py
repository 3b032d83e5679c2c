"""Tests for the physical plan properties that the jobs rely on at scale. Query results are not checked here."""

import re

import pytest

from quotelake import schemas
from quotelake.analytics import alerts, indicators, outliers, returns, splits
from quotelake.operators import marts
from quotelake.operators.gold import (
    repartition_by_date_range,
    build_daily_gold,
    summarize_month,
)
from quotelake.operators.quotes import get_latest_quotes, to_ohlcv
from quotelake.operators.responses import classify_responses, flatten_series
from quotelake.session import temporary_setting
from quotelake.sources.export import Export
from tests.samples import RUN_TIMESTAMP, day, table


@pytest.fixture
def read(spark, export_dir):
    return Export(spark, export_dir).table


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_latest_quotes_parses_once_prunes_columns_and_preaggregates_before_single_shuffle(
    read, plan_of
):
    plan = plan_of(get_latest_quotes(read("bronze_quotes")))
    _, map_side_plan = plan.split("Exchange")
    assert "partial_max" in map_side_plan
    assert plan.count("RLIKE(raw_date") == 1
    assert "raw_open" not in plan and "PushedFilters: [IsNotNull(symbol)]" in plan


def test_parser_codegen_stays_under_jit_method_size_limit(read, capsys):
    to_ohlcv(read("bronze_quotes")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_flattening_parses_each_payload_once_and_does_not_shuffle(read, plan_of):
    plan = plan_of(flatten_series(classify_responses(read("api_responses"))))
    assert plan.count("from_json") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "analysis",
    [
        returns.running_changes,
        returns.changes_to_date,
        indicators.moving_statistics,
        indicators.exponential_averages,
        indicators.deepest_drawdowns,
        indicators.growth_trends,
        alerts.price_jumps,
        alerts.frozen_runs,
        alerts.unusual_volumes,
        outliers.sigma_clipped_returns,
        splits.adjust_for_splits,
    ],
)
def test_time_series_analysis_shuffles_once_without_python_udfs(
    read, plan_of, analysis
):
    plan = plan_of(analysis(read("silver_quotes")))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "processed_at" not in plan


def test_gold_aggregation_and_partitioning_share_one_shuffle(read, plan_of):
    assert (
        plan_of(
            build_daily_gold(repartition_by_date_range(read("silver_quotes")))
        ).count("Exchange")
        == 1
    )


def test_top_and_bottom_k_applies_partial_limit_before_shuffle(read, plan_of):
    plan = plan_of(
        marts.select_top_and_bottom_k(marts.summarize_symbols(read("gold_quotes")))
    )
    assert re.search(
        r"Exchange hashpartitioning\(side.*\n.*WindowGroupLimit.*5, Partial", plan
    )


def test_gold_month_summary_uses_partition_pruning(spark, lake, plan_of):
    lake.write_gold(
        build_daily_gold(
            table(spark, [("A", day(0), 1.0, 1, RUN_TIMESTAMP)], schemas.SILVER)
        )
    )
    plan = plan_of(summarize_month(lake.read_gold(), 2024, 7))
    assert re.search(
        r"PartitionFilters: \[.*\(year#\d+ = 2024\), \(month#\d+ = 7\)\]", plan
    )
