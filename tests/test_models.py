"""Model tests: holdout accuracy, look-ahead leakage, determinism and small inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from quotelake.errors import LakeError
from quotelake.models import segments
from quotelake.models.anomalies import score_quotes
from quotelake.models.direction import backtest_direction
from quotelake.models.factor import compute_factor_loadings
from quotelake.models.segments import FEATURES, assign_segments, build_symbol_features
from quotelake.models.volume import backtest_volume
from quotelake.plans import learning, learning_sql
from quotelake.plans.learning import BACKTEST_START
from quotelake.sources.export import Export
from tests.comparing import assert_matches_sql, run_sql
from tests.samples import day, collect_sorted_rows, silver


@pytest.fixture
def quotes(spark, export_dir):
    return Export(spark, export_dir).table("silver_quotes")


def perturb_quotes_from(quotes, start_date):
    should_perturb = col("date") >= start_date
    noise = pmod(xxhash64("symbol", "date"), lit(100)) + 1
    return quotes.withColumns(
        {
            name: when(should_perturb, noise).otherwise(col(name))
            for name in ("price", "volume")
        }
    )


@pytest.mark.parametrize(
    ("export", "max_directions"),
    [("export_dir", 256), ("export_dir", 100), ("odd_export_dir", 256)],
    ids=["one pass", "iterated", "odd"],
)
def test_factor_loadings_match_dense_svd(spark, request, export, max_directions):
    export_path = request.getfixturevalue(export)
    quotes = Export(spark, export_path).table("silver_quotes")
    entries = run_sql(learning_sql.CLIPPED_RETURN_ENTRIES, export_path).to_pandas()
    matrix = entries.pivot(index="symbol", columns="date", values="value").fillna(0)
    expected = matrix @ np.linalg.svd(matrix).Vh[0]
    expected *= np.sign(expected.sum())
    result = (
        compute_factor_loadings(quotes, max_directions=max_directions)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert list(result.index) == list(matrix.index)
    np.testing.assert_allclose(result.loading, expected, atol=1e-8)
    np.testing.assert_allclose(
        result.explained_share, expected**2 / (matrix**2).sum(axis=1), atol=1e-8
    )


def test_explained_share_is_null_for_constant_prices(spark):
    assert collect_sorted_rows(
        compute_factor_loadings(
            silver(spark, {"FLAT": [1] * 25, "SHORT": range(1, 21)})
        )
    ) == [("FLAT", 0.0, None)]
    assert compute_factor_loadings(silver(spark, {})).isEmpty()


def test_classifier_beats_base_rate_on_holdout_set(spark, export_dir):
    result = learning.next_move_classifier(spark, export_dir)
    assert_matches_sql(
        result.drop("probability"), learning_sql.HELD_OUT_MOVES, export_dir
    )
    moves = run_sql(learning_sql.NEXT_MOVES, export_dir).to_pandas()
    scored = result.toPandas()
    base_rate = moves[moves.next_date < BACKTEST_START].went_up.mean()
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability - scored.went_up) ** 2).mean() < 0.98 * (
        (base_rate - scored.went_up) ** 2
    ).mean()


def test_volume_forecast_beats_naive_baseline_on_holdout_set(spark, export_dir):
    result = learning.volume_forecast(spark, export_dir)
    assert_matches_sql(
        result.drop("predicted_volume"), learning_sql.VOLUMES_TO_FORECAST, export_dir
    )
    log_volumes = np.log1p(result.drop("symbol", "date").toPandas())
    rmsle = log_volumes.sub(log_volumes.volume, axis=0).pow(2).mean(skipna=False) ** 0.5
    assert (
        log_volumes.predicted_volume >= 0
    ).all() and rmsle.predicted_volume < 0.97 * rmsle.previous_volume


@pytest.mark.parametrize(
    ("backtest", "prediction", "first_altered"),
    [
        (backtest_direction, "probability", date(2025, 1, 16)),
        (backtest_volume, "predicted_volume", date(2025, 1, 15)),
    ],
    ids=["direction", "volume"],
)
def test_predictions_are_independent_of_future_data_and_partitioning(
    quotes, backtest, prediction, first_altered
):
    original, perturbed = (
        collect_sorted_rows(
            backtest(df, BACKTEST_START).where("date <= '2025-01-15'"),
            "symbol",
            "date",
            prediction,
        )
        for df in (
            quotes,
            perturb_quotes_from(quotes, first_altered).repartition(5, "symbol"),
        )
    )
    assert original and original == perturbed


@pytest.mark.parametrize(
    ("query", "learned", "exact_part"),
    [
        (learning.next_move_classifier, ["probability"], learning_sql.HELD_OUT_MOVES),
        (
            learning.volume_forecast,
            ["predicted_volume"],
            learning_sql.VOLUMES_TO_FORECAST,
        ),
        (learning.symbol_segments, ["segment"], learning_sql.SYMBOL_FEATURES),
        (
            learning.quote_anomaly_scores,
            ["price_score", "volume_score", "anomaly_score", "is_anomaly"],
            learning_sql.QUOTES_TO_SCORE,
        ),
    ],
    ids=["direction", "volume", "segments", "anomalies"],
)
def test_models_preserve_rows_and_return_finite_scores_on_edge_cases(
    spark, odd_export_dir, query, learned, exact_part
):
    result = query(spark, odd_export_dir)
    assert_matches_sql(result.drop(*learned), exact_part, odd_export_dir)
    scores = result.select(learned).toPandas().to_numpy(dtype=float)
    assert scores.size and np.isfinite(scores).all() and (scores >= 0).all()


def test_models_fall_back_to_priors_without_training_data(spark):
    quotes = silver(spark, {"A": range(1, 25)})
    assert set(
        collect_sorted_rows(backtest_direction(quotes, day(0)), "probability")
    ) == {(0.5,)}
    assert (
        collect_sorted_rows(backtest_volume(quotes, day(0)), "predicted_volume")
        == [(pytest.approx(100),)] * 4
    )


def test_models_fit_on_thirty_training_rows(spark):
    quotes = silver(spark, {"A": [10, 11] * 30}, {"A": [100, 1_000] * 30})
    moves = collect_sorted_rows(
        backtest_direction(quotes, day(32)), "went_up", "probability"
    )
    assert moves and all(
        abs(probability - went_up) < 0.1 for went_up, probability in moves
    )
    forecasts = collect_sorted_rows(
        backtest_volume(quotes, day(50)), "volume", "predicted_volume"
    )
    assert forecasts and all(
        predicted == pytest.approx(volume, rel=0.05) for volume, predicted in forecasts
    )


def test_models_fit_on_single_training_row(spark):
    quotes = silver(spark, {"A": range(30, 1, -1)})
    assert set(
        collect_sorted_rows(backtest_direction(quotes, day(3)), "probability")
    ) == {(0.0,)}
    assert (
        collect_sorted_rows(backtest_volume(quotes, day(21)), "predicted_volume")
        == [(pytest.approx(100, rel=1e-4),)] * 8
    )


def test_assign_segments_raises_when_not_converged(quotes, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 2)
    monkeypatch.setattr(segments, "_SETTLED_SHIFT", 0)
    with pytest.raises(LakeError, match="not settled"):
        assign_segments(build_symbol_features(quotes))


def test_segments_are_compact_converged_and_independent_of_partitioning(
    spark, quotes, export_dir
):
    result = learning.symbol_segments(spark, export_dir)
    assert_matches_sql(result.drop("segment"), learning_sql.SYMBOL_FEATURES, export_dir)
    symbols = result.toPandas()
    points = symbols[list(FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = points.groupby(symbols.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.log_price.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == symbols.segment).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() < 0.3 * (points**2).to_numpy().sum()
    repartitioned_result = assign_segments(
        build_symbol_features(quotes.repartition(5, "symbol"))
    )
    assert collect_sorted_rows(
        repartitioned_result, "symbol", "segment"
    ) == collect_sorted_rows(result, "symbol", "segment")


@pytest.mark.parametrize("symbols", ["", "A", "ABC"])
def test_symbols_with_identical_features_share_one_segment(spark, symbols):
    features = build_symbol_features(silver(spark, dict.fromkeys(symbols, [0.1] * 21)))
    assert collect_sorted_rows(assign_segments(features), "symbol", "segment") == [
        (symbol, 0) for symbol in symbols
    ]


def test_flags_injected_anomalies_but_not_adjacent_days_stock_splits_or_zero_volume(
    spark,
):
    rng = np.random.default_rng(8)
    volatilities = {f"S{i}": 0.005 if i < 10 else 0.05 for i in range(20)}
    prices = {
        symbol: 50 * np.exp(rng.normal(scale=sigma, size=120).cumsum())
        for symbol, sigma in volatilities.items()
    }
    volumes = {symbol: rng.lognormal(12, 0.3, size=120) for symbol in volatilities}
    prices["S0"][40] *= 1.2
    prices["S15"][0] *= 10
    volumes["S1"][70] *= 1000
    prices["S2"][60:] /= 4
    volumes["S3"][10:13] = 0
    scored = score_quotes(
        silver(spark, prices | {"ONE_DAY": [5], "FLAT": [1] * 9}, volumes)
    )
    assert collect_sorted_rows(scored.where("is_anomaly"), "symbol", "date") == [
        ("S0", day(40)),
        ("S1", day(70)),
        ("S15", day(0)),
    ]
    assert scored.where("anomaly_score >= 0").count() == 20 * 120 + 10
