"""Pairwise correlation and cosine similarity of symbols' returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    exists,
    expr,
    format_string,
    unhex,
    xxhash64,
)

from quotelake.analytics.hyperplanes import find_similar_vectors
from quotelake.analytics.pairs import tiled_join
from quotelake.analytics.returns import filter_priced_quotes, compute_returns
from quotelake.analytics.vectors import build_return_vectors
from quotelake.functions.measures import safe_corr
from quotelake.sources.scratch import materialize


def compute_most_traded_correlations(
    silver: DataFrame, k: int = 200, min_days: int = 20
) -> DataFrame:
    """Compute the return correlation, over common dates, for each pair of the top ``k`` symbols by volume.

    Only the top-k selection processes all of Silver. The self-join is bounded by ``k`` and the number of dates.
    """
    quotes = filter_priced_quotes(silver)
    total_volumes = quotes.groupBy("symbol").agg(
        F.sum(col("volume").cast("decimal(28)")).alias("traded")
    )
    top_symbols = total_volumes.orderBy(desc("traded"), "symbol").limit(k)
    # An explicit partition count stops AQE from coalescing these few rows into one task before the join fans out.
    num_partitions = min(k, silver.sparkSession.sparkContext.defaultParallelism)
    returns = compute_returns(
        quotes.join(broadcast(top_symbols), "symbol", "left_semi").repartition(
            num_partitions, "symbol"
        )
    )
    returns_a = returns.selectExpr(
        "date", "symbol AS symbol_a", "return_pct AS return_a"
    )
    returns_b = returns.selectExpr(
        "date", "symbol AS symbol_b", "return_pct AS return_b"
    )
    pairs = (
        returns_a.join(broadcast(returns_b), "date")
        .filter("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
    )
    correlations = pairs.agg(
        count("*").alias("days"), safe_corr("return_a", "return_b").alias("correlation")
    )
    return correlations.filter(col("days") >= min_days)


def find_similar_pairs(
    silver: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 60,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return the symbol pairs whose return vectors have a cosine ``similarity`` of at least ``threshold``.

    Similarities are exact and there are no false positives; about ``miss_rate`` of the pairs near the threshold
    are missed. Identical return vectors are deduplicated before the search, so duplicates add only the cost
    of writing out their pairs.
    """
    nonzero_vectors = build_return_vectors(silver, min_returns).filter(
        exists("returns", lambda value: value != 0)
    )
    fingerprint = format_string(
        "%016x%016x", xxhash64("days", "returns"), xxhash64("returns", "days")
    )
    symbol_vectors = materialize(nonzero_vectors.withColumn("id", unhex(fingerprint)))
    id_counts = symbol_vectors.groupBy("id").count()
    self_matches = id_counts.filter("count > 1").selectExpr(
        "id AS id_a", "id AS id_b", "1D AS similarity"
    )
    matches = find_similar_vectors(
        symbol_vectors.drop("symbol").dropDuplicates(["id"]), threshold, miss_rate
    ).union(self_matches)
    sized_matches = materialize(
        matches.join(id_counts.toDF("id_a", "left_rows"), "id_a")
        .join(id_counts.toDF("id_b", "right_rows"), "id_b")
        .withColumn("bucket", concat("id_a", "id_b"))
    )
    left, right = (
        sized_matches.join(symbol_vectors.selectExpr(f"id AS {key}", "symbol"), key)
        for key in ("id_a", "id_b")
    )
    return tiled_join(
        left, right, "symbol", expr("a.id_a != a.id_b OR a.symbol < b.symbol")
    ).selectExpr(
        "least(a.symbol, b.symbol) AS symbol_a",
        "greatest(a.symbol, b.symbol) AS symbol_b",
        "a.similarity",
    )
