"""Compare each query that is fully expressible in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.plans import (
    analysis,
    analysis_sql,
    dashboard,
    dashboard_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_PLAN = {
    ingestion.extract_to_bronze: ingestion_sql.EXTRACTED_RECORDS,
    ingestion.bronze_json_scan: ingestion_sql.SCANNED_UPLOADS,
    ingestion.bronze_compaction: ingestion_sql.ARCHIVED_RECORDS,
    ingestion.typed_ohlcv: ingestion_sql.TYPED_RECORDS,
    ingestion.clean_bronze_records: ingestion_sql.CLEAN_RECORDS,
    ingestion.json_files_to_silver: ingestion_sql.INITIAL_SILVER,
    ingestion.bronze_to_silver: ingestion_sql.UPSERTED_SILVER,
    ingestion.silver_widen_to_ohlcv: ingestion_sql.SILVER_WITH_RANGE_COLUMNS,
    ingestion.silver_change_feed: ingestion_sql.PENDING_CHANGES,
    ingestion.silver_rebuild: ingestion_sql.REBUILT_SILVER,
    ingestion.silver_arrival_replay: ingestion_sql.REPLAYED_SILVER,
    ingestion.strict_ingest_abort: ingestion_sql.STRICT_RUN_OUTCOME,
    ingestion.silver_restart_after_stop: ingestion_sql.RECOVERED_SILVER,
    publishing.silver_to_gold: publishing_sql.DAILY_GOLD,
    publishing.gold_partition_overwrite: publishing_sql.OVERWRITTEN_GOLD,
    publishing.gold_changed_days_refresh: publishing_sql.REWRITTEN_DAYS,
    publishing.gold_month_scan: publishing_sql.MONTH_SUMMARY,
    publishing.gold_to_marts: publishing_sql.MARTS_FROM_GOLD,
    publishing.responses_to_marts: publishing_sql.MARTS_FROM_RESPONSES,
    publishing.scheduled_lake_refresh: publishing_sql.REFRESHED_MARTS,
    dashboard.price_variation: dashboard_sql.PRICE_VARIATION,
    dashboard.mart_rankings: dashboard_sql.RANKINGS,
    dashboard.top_bottom_performers: dashboard_sql.TOP_AND_BOTTOM_PERFORMERS,
    dashboard.security_marts: dashboard_sql.MARTS_PER_SECURITY,
    dashboard.market_average: dashboard_sql.AVERAGE_CHANGE,
    dashboard.monthly_performers: dashboard_sql.MONTHLY_TOP_AND_BOTTOM_PERFORMERS,
    dashboard.trailing_changes: dashboard_sql.TRAILING_CHANGES,
    dashboard.market_daily_index: dashboard_sql.EQUAL_WEIGHT_INDEX,
    dashboard.monthly_turnover: dashboard_sql.MONTHLY_TURNOVER,
    dashboard.period_bars: dashboard_sql.PERIOD_BARS,
    dashboard.filled_price_panel: dashboard_sql.FILLED_PANEL,
    quality.upload_preflight: quality_sql.UPLOAD_VALIDATION_RESULTS,
    quality.file_quality_counts: quality_sql.RECORD_COUNTS_PER_FILE,
    quality.quarantine_records: quality_sql.REJECTED_RECORDS,
    quality.bronze_field_profile: quality_sql.FIELD_PROFILE,
    quality.ohlc_violations: quality_sql.RANGE_VIOLATIONS,
    quality.bronze_silver_reconcile: quality_sql.SILVER_DISCREPANCIES,
    quality.silver_gold_reconcile: quality_sql.GOLD_DAY_STATES,
    quality.missing_day_gaps: quality_sql.DATE_GAPS,
    quality.price_jump_alerts: quality_sql.PRICE_JUMPS,
    quality.frozen_price_runs: quality_sql.STALE_PRICE_RUNS,
    monitoring.response_status: monitoring_sql.RESPONSE_STATUSES,
    monitoring.refetch_list: monitoring_sql.SYMBOLS_TO_REFETCH,
    monitoring.ledger_reconcile: monitoring_sql.FILE_STATES,
    monitoring.symbol_freshness: monitoring_sql.FRESHNESS,
    monitoring.run_log_summary: monitoring_sql.RUN_SUMMARIES,
    history.daily_version_aggregate: history_sql.QUOTE_VERSION_STATS,
    history.quote_revision_history: history_sql.REVISIONS,
    history.file_novelty: history_sql.CHANGE_COUNTS_PER_FILE,
    history.prices_as_known: history_sql.WEEKLY_SNAPSHOTS,
    history.arrival_lag_profile: history_sql.ARRIVAL_LAGS,
    analysis.daily_returns: analysis_sql.RUNNING_CHANGES,
    analysis.rolling_indicators: analysis_sql.MOVING_STATISTICS,
    analysis.ema_prices: analysis_sql.EXPONENTIAL_AVERAGES,
    analysis.max_drawdown: analysis_sql.MAX_DRAWDOWNS,
    analysis.price_trend_fit: analysis_sql.GROWTH_TRENDS,
    analysis.volume_spikes: analysis_sql.UNUSUAL_VOLUMES,
    analysis.clipped_return_stats: analysis_sql.CLIPPED_RETURNS,
    analysis.market_beta: analysis_sql.BETAS,
    analysis.liquid_correlations: analysis_sql.MOST_TRADED_CORRELATIONS,
    analysis.alias_groups: analysis_sql.ALIAS_GROUPS,
    streams.stream_responses_to_bronze: streams_sql.STREAMED_BRONZE,
    streams.stream_extraction_health: streams_sql.HOURLY_HEALTH,
    streams.stream_json_files_to_silver: streams_sql.SILVER_WITH_UPLOADS,
    streams.stream_quality_counts: streams_sql.UPLOAD_COUNTS,
    streams.stream_bronze_to_silver: streams_sql.SILVER_WITH_RECORDS,
    streams.stream_distinct_quotes: streams_sql.DISTINCT_QUOTES,
    streams.stream_symbol_marts: streams_sql.MARTS_FROM_RECORDS,
    streams.stream_silver_to_gold: streams_sql.GOLD_DAY_TOTALS,
    upkeep.silver_second_increment: upkeep_sql.SILVER_AFTER_TWO_RUNS,
    upkeep.extraction_rerun_to_silver: upkeep_sql.SILVER_FROM_UPLOADS_AND_BATCHES,
    upkeep.bronze_delivery_retraction: upkeep_sql.RETRACTED_QUOTES,
    upkeep.silver_version_retention: upkeep_sql.LAST_TWO_SNAPSHOTS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, export_dir, odd_export_dir):
    """Yield a future per selected test case. Cases run concurrently because a single one leaves most cores idle."""
    export_dirs = {"sample": export_dir, "odd": odd_export_dir}

    def compare(export, query):
        assert_matches_sql(
            query(spark, export_dirs[export]), SQL_BY_PLAN[query], export_dirs[export]
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.nodeid: pool.submit(compare, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_BY_PLAN, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, export, query):
    comparisons[request.node.nodeid].result()
