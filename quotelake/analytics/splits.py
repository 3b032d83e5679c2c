"""Stock splits, inferred from prices and volumes. The feed reports neither splits nor adjusted prices."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    exp,
    greatest,
    lag,
    least,
    lit,
    ln,
    median,
    nullif,
    product,
    rint,
    signum,
    size,
    sort_array,
    when,
)

from quotelake.analytics.returns import filter_priced_quotes
from quotelake.functions.evaluation import evaluate_once
from quotelake.functions.measures import median_of_sorted
from quotelake.functions.windows import (
    symbol_window,
    preceding_window,
    forward_window,
    unbounded_symbol_window,
)

# Normal trading also moves the price on a split day, so the move may deviate from the split ratio by this multiple
# of the symbol's median daily move, clamped to these bounds.
TOLERANCE_MOVE_MULTIPLIER = 6
MIN_TOLERANCE, MAX_TOLERANCE = 0.02, 0.08
# Unlike a crash, a split scales trading volume. The log volume change must exceed this fraction of the log price move.
MIN_VOLUME_RESPONSE = 0.25
# Normal trading can produce a 3-for-2 move, or any move after a long gap in quotes, so these use stricter thresholds.
SMALL_RATIO = 1.5
SMALL_RATIO_TOLERANCE = 0.03
MAX_ORDINARY_GAP_DAYS = 7
STRONG_VOLUME_RESPONSE = 0.6

_PRICE_WINDOW_ROWS = 5
_VOLUME_WINDOW_ROWS = 20


def with_split_ratios(silver: DataFrame) -> DataFrame:
    """Add ``split_ratio`` (new shares per old share) to the first quote after each split; null elsewhere.

    A split is detected as a sustained price shift of about n-for-1, 1-for-n or 3-for-2, together with a
    sustained volume shift in the opposite direction. Crashes and rallies are excluded because they leave the
    volume level unchanged. A single bad price is excluded because the window medians ignore outliers.
    A move on a symbol's latest quote is not flagged until a later quote confirms it.
    """
    price = col("price")
    nonzero_volume = nullif("volume", lit(0))
    quotes = filter_priced_quotes(silver)
    features = quotes.withColumns(
        {
            "fall": ln(lag(price).over(symbol_window()) / price),
            "gap_days": datediff("date", lag("date").over(symbol_window())),
            "before": collect_list(price).over(preceding_window(_PRICE_WINDOW_ROWS)),
            "after": collect_list(price).over(forward_window(_PRICE_WINDOW_ROWS)),
            "traded_before": collect_list(nonzero_volume).over(
                preceding_window(_VOLUME_WINDOW_ROWS)
            ),
            "traded_after": collect_list(nonzero_volume).over(
                forward_window(_VOLUME_WINDOW_ROWS)
            ),
        }
    ).withColumn("usual_move", median(F.abs("fall")).over(unbounded_symbol_window()))
    magnitude = F.abs("fall")
    direction = signum("fall")
    is_small_move = magnitude < math.log(2) - MAX_TOLERANCE
    ratio = when(is_small_move, SMALL_RATIO).otherwise(rint(exp(magnitude)))
    max_tolerance = when(is_small_move, SMALL_RATIO_TOLERANCE).otherwise(MAX_TOLERANCE)
    tolerance = least(
        greatest(TOLERANCE_MOVE_MULTIPLIER * col("usual_move"), lit(MIN_TOLERANCE)),
        max_tolerance,
    )
    matches_ratio = F.abs(magnitude - ln(ratio)) <= tolerance
    is_sustained = (
        direction * ln(_window_median("before") / _window_median("after"))
        > 0.6 * magnitude
    )
    is_ambiguous = is_small_move | (col("gap_days") > MAX_ORDINARY_GAP_DAYS)
    min_response = when(is_ambiguous, STRONG_VOLUME_RESPONSE).otherwise(
        MIN_VOLUME_RESPONSE
    )
    volume_confirms = (
        direction * ln(_window_median("traded_after") / _window_median("traded_before"))
        > min_response * magnitude
    )
    is_split = matches_ratio & is_sustained & volume_confirms
    return features.select(
        *quotes.columns, when(is_split, F.pow(ratio, direction)).alias("split_ratio")
    )


def adjust_for_splits(silver: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes to the symbol's latest share basis. Traded value (price * volume) is unchanged.

    ``split_factor`` is the product of the ratios of all later splits.
    """
    later_rows = (
        Window.partitionBy("symbol")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("split_factor")
    return (
        with_split_ratios(silver)
        .withColumn(
            "split_factor", coalesce(product("split_ratio").over(later_rows), lit(1.0))
        )
        .withColumns(
            {
                "adjusted_price": col("price") / factor,
                "adjusted_volume": col("volume") * factor,
            }
        )
    )


def to_adjusted_quotes(adjusted: DataFrame) -> DataFrame:
    """Project the output of :func:`adjust_for_splits` to the standard quote columns for downstream analysis."""
    return adjusted.selectExpr(
        "symbol", "date", "adjusted_price AS price", "adjusted_volume AS volume"
    )


def _window_median(col_name: str) -> Column:
    """Return the median of an array column, or null if it has fewer than two values, too few to establish a level."""
    return when(
        size(col_name) > 1, evaluate_once(sort_array(col_name), median_of_sorted)
    )
