"""Test queries with approximate or measured output against exact results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quotelake.analytics import hyperplanes, pairs
from quotelake.analytics.similarity import find_similar_pairs
from quotelake.plans import (
    analysis,
    analysis_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
)
from quotelake.sources.scratch import materialize
from tests.comparing import assert_matches_sql, run_sql
from tests.odd_export import write_export
from tests.samples import collect_sorted_rows, silver, silver_rows


@pytest.fixture(params=["export_dir", "odd_export_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(query, export_path):
    return sorted(
        tuple(row.values()) for row in run_sql(query, export_path).to_pylist()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = get_exact_rows(monitoring_sql.EXACT_DISTINCT_COUNTS, folder)
    for estimate, exact in zip(
        collect_sorted_rows(monitoring.approx_distinct_counts(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_approx_frequent_symbols_includes_frequent_and_excludes_rare(spark, folder):
    estimates = {
        symbol: counts
        for symbol, *counts in collect_sorted_rows(
            monitoring.approx_frequent_symbols(spark, folder)
        )
    }
    for symbol, record_count, total in get_exact_rows(
        monitoring_sql.EXACT_SYMBOL_COUNTS, folder
    ):
        if symbol in estimates:
            assert record_count >= 0.008 * total
            assert estimates.pop(symbol) == [
                pytest.approx(record_count, abs=0.002 * total),
                total,
            ]
        else:
            assert record_count < 0.01 * total
    assert not estimates


def test_approx_quantiles_are_within_one_percent_rank_error(spark, folder):
    exact_rows = get_exact_rows(analysis_sql.SORTED_DAILY_RETURNS, folder)
    for estimate, (date, returns) in zip(
        collect_sorted_rows(analysis.approx_daily_quantiles(spark, folder)),
        exact_rows,
        strict=True,
    ):
        count = len(returns)
        assert estimate[:2] == (date, count)
        for quantile, value in zip((0.05, 0.5, 0.95), estimate[2:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = min(count, math.ceil((quantile + 0.01) * count))
            assert returns[min_rank - 1] <= value <= returns[max_rank - 1]


def test_approx_similar_symbols_matches_exact_sql(spark, folder):
    assert_matches_sql(
        analysis.approx_similar_symbols(spark, folder),
        analysis_sql.EXACT_SIMILAR_PAIRS,
        folder,
    )


def test_finds_borderline_pairs_and_pairs_identical_series_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)
    rng = np.random.default_rng(5)
    returns_by_symbol = {}
    for cluster in range(150):
        base_returns = rng.normal(size=120)
        returns_by_symbol |= {
            f"F{cluster}.{member}": base_returns + rng.normal(scale=0.33, size=120)
            for member in range(3)
        }
    returns_by_symbol |= {f"COPY{i}": returns_by_symbol["F0.0"] for i in range(15)}
    returns_by_symbol |= {
        f"NEAR{i}": returns_by_symbol["F0.0"] + rng.normal(scale=0.01, size=120)
        for i in range(15)
    }
    prices = {
        symbol: 100 * np.cumprod(1 + returns / 100)
        for symbol, returns in returns_by_symbol.items()
    }
    export_path = write_export(tmp_path, {"silver_quotes": silver_rows(prices)})

    exact_pairs = {
        (a, b): similarity
        for a, b, similarity in get_exact_rows(
            analysis_sql.EXACT_SIMILAR_PAIRS, export_path
        )
    }
    borderline_count = sum(similarity < 0.92 for similarity in exact_pairs.values())
    for a, b, similarity in collect_sorted_rows(
        analysis.approx_similar_symbols(spark, export_path)
    ):
        assert similarity == pytest.approx(exact_pairs.pop((a, b)), abs=1e-12)
    assert borderline_count > 100 and len(exact_pairs) <= 0.02 * borderline_count


@pytest.mark.parametrize("symbols", [1_000, 10_000])
def test_random_lsh_collisions_per_band_stay_bounded_in_correlated_market(
    spark, symbols
):
    rng = np.random.default_rng(1)
    num_days = 100
    num_bands = 60
    returns = 0.6 * rng.normal(size=num_days) + rng.normal(size=(symbols, num_days))
    vectors = pa.table(
        {
            "id": np.arange(symbols),
            "days": [np.arange(num_days)] * symbols,
            "returns": list(returns),
        }
    )
    signatures_df = materialize(
        hyperplanes.with_signatures(spark.createDataFrame(vectors))
    )
    band_width = hyperplanes.choose_band_width(
        signatures_df, symbols, math.acos(0.9) / math.pi
    )
    bucket_counts_df = (
        hyperplanes.assign_lsh_buckets(
            signatures_df, hyperplanes.band_masks(band_width, num_bands)
        )
        .groupBy("bucket")
        .count()
    )
    (collisions,) = bucket_counts_df.selectExpr("sum(count * (count - 1))").first()
    assert (
        0.4
        < collisions / (symbols * num_bands * hyperplanes.MAX_RANDOM_COLLISIONS)
        < 1.3
    )


def test_lsh_finds_all_pairs_in_large_market_with_few_bands(spark, monkeypatch):
    original_band_masks = hyperplanes.band_masks
    band_counts = []
    monkeypatch.setattr(
        hyperplanes,
        "band_masks",
        lambda width, n: band_counts.append(n) or original_band_masks(width, n),
    )
    rng = np.random.default_rng(2)
    num_symbols = 4_000
    num_days = 100
    returns = 0.6 * rng.normal(size=num_days) + rng.normal(size=(num_symbols, num_days))
    returns[-50:] = returns[:50] + rng.normal(scale=0.4, size=(50, num_days))
    vectors = pa.table(
        {
            "id": np.arange(num_symbols),
            "days": [np.arange(num_days)] * num_symbols,
            "returns": list(returns),
        }
    )
    similar_pairs = collect_sorted_rows(
        hyperplanes.find_similar_vectors(spark.createDataFrame(vectors), 0.9, 0.001),
        "id_a",
        "id_b",
    )
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    assert len(similar_pairs) > 40 and similar_pairs == [
        (a, b) for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.9) if a < b
    ]
    assert sum(band_counts) < 25


def test_similar_pairs_exclude_short_and_constant_histories(spark):
    quotes_df = silver(
        spark,
        {
            "FLAT": [1] * 70,
            "FLAT2": [2] * 70,
            "SHORT": range(1, 61),
            "SHORT2": range(1, 61),
        },
    )
    assert find_similar_pairs(quotes_df).isEmpty()


def test_ingest_audit_reports_exact_counts_and_positive_duration(spark, folder):
    audit_df = ingestion.ingest_run_audit(spark, folder)
    assert_matches_sql(
        audit_df.drop("duration_seconds"), ingestion_sql.AUDITED_COUNTS, folder
    )
    assert all(
        seconds > 0 for (seconds,) in collect_sorted_rows(audit_df, "duration_seconds")
    )
