"""Return statistics that are robust to outliers such as stock splits and bad prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from quotelake.analytics.returns import compute_returns
from quotelake.functions.evaluation import evaluate_once, with_pushdown_barrier
from quotelake.functions.measures import array_sum


def sigma_clipped_returns(
    silver: DataFrame, sigmas: float = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's mean return and volatility after dropping returns beyond ``sigmas`` standard deviations.

    Removing outliers shrinks the standard deviation and exposes new ones, so clipping repeats until it
    converges. A symbol has at most one return per date, so its returns are collected into an array once and
    clipped independently of other symbols, which avoids shuffling the whole table on every iteration.
    """
    returns = col("returns")

    def remove_outliers(state: Column, iteration: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            return value.between(state["low"], state["high"]) & (
                F.abs(value - state["mean"]) <= sigmas * state["sd"]
            )

        def summarize_if_clipped(inliers: Column) -> Column:
            return when(
                size(inliers) < state["kept"], _summarize_values(inliers, iteration)
            )

        not_converged = state["passes"] == iteration - 1
        return coalesce(
            when(
                not_converged,
                evaluate_once(F.filter(returns, is_inlier), summarize_if_clipped),
            ),
            state,
        )

    returns_by_symbol = (
        compute_returns(silver)
        .groupBy("symbol")
        .agg(sort_array(collect_list("return_pct")).alias("returns"))
    )
    # Every iteration but the last removes a return, so the number of returns bounds the iteration count.
    final_state = aggregate(
        sequence(lit(1), size(returns)),
        _summarize_values(returns, lit(0)),
        remove_outliers,
    )
    return with_pushdown_barrier(
        returns_by_symbol.filter(size(returns) >= min_returns), final=final_state
    ).selectExpr(
        "symbol",
        "bigint(size(returns)) AS days",
        "bigint(final.kept) AS kept",
        "final.passes AS rounds",
        "final.mean AS mean_return_pct",
        "final.sd AS volatility",
    )


def _summarize_values(values: Column, iterations: Column) -> Column:
    """Build the clipping state after ``iterations``. Only extremes are removed, so min and max identify the inliers."""
    count = size(values)

    def build_state(mean: Column) -> Column:
        sum_squared_deviations = array_sum(
            transform(values, lambda value: (value - mean) ** 2)
        )
        return struct(
            iterations.alias("passes"),
            count.alias("kept"),
            array_min(values).alias("low"),
            array_max(values).alias("high"),
            mean.alias("mean"),
            sqrt(try_divide(sum_squared_deviations, count - 1)).alias("sd"),
        )

    return evaluate_once(try_divide(array_sum(values), count), build_state)
