"""Test analytics on synthetic price histories against brute-force results or known ground truth."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quotelake import schemas
from quotelake.analytics import pairs
from quotelake.analytics.aliases import find_alias_groups
from quotelake.analytics.components import connected_components
from quotelake.analytics.indicators import exponential_averages
from quotelake.analytics.splits import adjust_for_splits
from quotelake.plans.dashboard import split_adjusted_performers
from tests.odd_export import write_export
from tests.samples import (
    RUN_TIMESTAMP,
    day,
    collect_sorted_rows,
    silver,
    silver_rows,
    table,
)


def generate_random_walk(seed, length, volatility=0.01):
    return 100 * np.exp(
        np.cumsum(np.random.default_rng(seed).normal(scale=volatility, size=length))
    )


def brute_force_groups(rows):
    quotes_by_symbol = {symbol: set() for symbol, *_ in rows}
    for symbol, date, price, volume, _ in rows:
        if volume:
            quotes_by_symbol[symbol].add((date, price, volume))
    groups = {symbol: {symbol} for symbol in quotes_by_symbol}
    for a, b in combinations(quotes_by_symbol, 2):
        if len(quotes_by_symbol[a] & quotes_by_symbol[b]) >= 5:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted((symbol, min(group), len(group)) for symbol, group in groups.items())


def test_exponential_averages_match_pandas_on_long_history(spark):
    prices = generate_random_walk(1, 9_000, volatility=0.05)
    prices[[0, 412, 413, 4_000]] = 1e60, 1e-6, 1e9, 1e200
    averages = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                exponential_averages(silver(spark, {"A": prices}))
            )
        ]
    )
    for column, span in enumerate((12, 26)):
        expected = pd.Series(prices).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(averages[:, column], expected, rtol=1e-11)


@pytest.mark.parametrize(
    ("kind", "name"), [("string", "N{:03d}".format), ("long", int)]
)
def test_connected_components_merge_across_tasks(spark, kind, name):
    nodes = [name(i) for i in range(120)]
    random.Random(4).shuffle(nodes)
    chain, star = nodes[:70], nodes[70:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
    ]
    edges_df = table(
        spark, random.Random(5).sample(edges, len(edges)), f"a {kind}, b {kind}"
    )
    roots_df = connected_components(edges_df, edges_per_task=30)
    assert collect_sorted_rows(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )


def test_aliases_require_five_shared_trading_days_and_are_transitive(spark):
    prices = list(generate_random_walk(2, 40))
    day_ranges = {
        "OLD": (0, 10),
        "MIDDLE": (5, 20),
        "NEW": (15, 30),
        "FOUR_DAYS": (26, 40),
    }
    histories = {
        symbol: [None] * start + prices[start:end]
        for symbol, (start, end) in day_ranges.items()
    }
    histories |= {"IDLE": [1] * 9, "IDLE2": [1] * 9} | {
        f"COPY{i}": generate_random_walk(3, 12) for i in range(300)
    }
    rows = silver_rows(histories, {"IDLE": [0] * 9, "IDLE2": [0] * 9})
    groups = collect_sorted_rows(find_alias_groups(table(spark, rows, schemas.SILVER)))
    assert groups == brute_force_groups(rows)
    assert {("OLD", "MIDDLE", 3), ("COPY7", "COPY0", 300)} < set(groups)
    assert {("FOUR_DAYS", "FOUR_DAYS", 1), ("IDLE2", "IDLE2", 1)} < set(groups)


def test_alias_groups_include_edges_between_non_hub_symbols(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 10)
    rng = random.Random(6)
    rows = [
        (f"S{i}", day(offset), float(rng.randint(1, 9)), 1, RUN_TIMESTAMP)
        for i in range(250)
        for offset in range(10)
    ]
    expected = brute_force_groups(rows)
    assert 20 < sum(size > 1 for _, _, size in expected) < 230
    assert (
        collect_sorted_rows(find_alias_groups(table(spark, rows, schemas.SILVER)))
        == expected
    )


def test_adjusts_injected_splits_without_false_positives(spark):
    true_prices = generate_random_walk(7, 90)
    injected_splits = {
        "TWO": {30: 2},
        "REVERSE": {50: 1 / 5},
        "TWICE": {20: 3, 60: 4},
        "SMALL": {40: 1.5},
        "NONE": {},
    }
    prices, volumes = {}, {}
    for symbol, splits in injected_splits.items():
        factors = np.array(
            [
                np.prod(
                    [ratio for split_day, ratio in splits.items() if split_day > offset]
                )
                for offset in range(90)
            ]
        )
        prices[symbol], volumes[symbol] = true_prices * factors, 6_000 / factors
    spiked_prices = true_prices.copy()
    spiked_prices[[0, 30, 60, 61, 89]] *= 10
    non_split_prices = {
        "SPIKES": spiked_prices,
        "BAD_NEWS": np.concatenate([true_prices[:40], true_prices[40:] / 1.5]),
        "HALTED": [*true_prices[:20], *[None] * 40, *(true_prices[20:] / 2)],
        "ONE_DAY": [5],
    }

    adjusted = (
        adjust_for_splits(silver(spark, prices | non_split_prices, volumes))
        .toPandas()
        .sort_values("date")
    )
    detected = (
        adjusted.dropna(subset="split_ratio")
        .set_index(["symbol", "date"])
        .split_ratio.to_dict()
    )
    expected = {
        (symbol, day(split_day)): ratio
        for symbol, splits in injected_splits.items()
        for split_day, ratio in splits.items()
    }
    assert detected == pytest.approx(expected)
    for symbol in injected_splits:
        np.testing.assert_allclose(
            adjusted[adjusted.symbol == symbol].adjusted_price, true_prices
        )
    np.testing.assert_allclose(
        adjusted.adjusted_price * adjusted.adjusted_volume,
        adjusted.price * adjusted.volume,
    )


def test_splits_do_not_affect_performer_ranking(spark, tmp_path):
    prices = {
        "SPLIT": [100] * 9 + [25] * 9,
        "REVERSE": [1] * 9 + [5] * 9,
        "UP": [10, 11],
        "DOWN": [10, 9],
        "": [3],
    }
    quotes = silver_rows(
        prices, {"SPLIT": [100] * 9 + [400] * 9, "REVERSE": [500] * 9 + [100] * 9}
    )
    performers_df = split_adjusted_performers(
        spark, write_export(tmp_path, {"silver_quotes": quotes}), k=1
    )
    assert collect_sorted_rows(performers_df, "side", "symbol", "change_pct") == [
        ("bottom", "DOWN", -10.0),
        ("top", "UP", 10.0),
    ]


def test_crashes_and_rallies_are_ranked_without_split_adjustment(spark, tmp_path):
    final_prices = {
        "FALL45": 55,
        "FALL50": 50,
        "FALL72": 28,
        "FALL87": 13,
        "PANIC": 25,
        "OFF_RATIO": 47,
        "RISE80": 180,
    }
    prices = {
        symbol: [100] * 30 + [price] * 30 for symbol, price in final_prices.items()
    }
    volumes = {
        "PANIC": [100] * 30 + [900] * 4 + [100] * 26,
        "OFF_RATIO": [100] * 30 + [200] * 30,
    }
    export_path = write_export(
        tmp_path, {"silver_quotes": silver_rows(prices, volumes)}
    )
    bottom_df = split_adjusted_performers(
        spark, export_path, k=len(final_prices)
    ).where("side = 'bottom'")
    assert dict(collect_sorted_rows(bottom_df, "symbol", "change_pct")) == {
        symbol: price - 100 for symbol, price in final_prices.items()
    }
