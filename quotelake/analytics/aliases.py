"""Entity resolution for symbols that refer to the same security under different spellings or successive names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from quotelake.analytics.components import connected_components
from quotelake.analytics.pairs import tiled_join
from quotelake.operators.quotes import deduplicate_by_key
from quotelake.sources.scratch import materialize, materialize_with_metrics


def find_alias_groups(silver: DataFrame, min_days: int = 5) -> DataFrame:
    """Map every symbol to its alias group's smallest symbol and the group's size.

    Two symbols are linked if they have the same price and the same non-zero volume on at least ``min_days``
    dates, and each group is a connected component of those links. Symbols that share one such quote form a
    bucket. A self-join per bucket would be quadratic in the number of duplicates, so links are found in two
    steps that together still yield the exact groups:

    1. Compare each symbol only with one representative, the bucket's hub. This merges exact duplicates.
    2. In buckets that still span several groups, compare the symbols outside the largest group with
       those of other groups. Pairs within a group cannot change the result.
    """
    shared_quotes = materialize(
        _find_shared_quotes(silver).filter(size("quotes") >= min_days)
    )
    # Prefix filtering: a pair with min_days shared quotes shares at least one outside the min_days - 1 most
    # frequent, so those are skipped. This keeps quotes common to many unrelated symbols out of both steps.
    prefix_quotes = shared_quotes.select(
        "symbol", inline(F.slice("quotes", 1, size("quotes") - min_days + 1))
    )

    hub_pairs = prefix_quotes.filter("symbol != hub").select("symbol", "hub")
    roots = _find_component_roots(
        _verify_candidate_pairs(hub_pairs, shared_quotes, min_days)
    )

    members = _with_root(prefix_quotes.select("symbol", "bucket"), roots)
    multi_group_buckets, metrics = materialize_with_metrics(
        _find_multi_group_buckets(members)
    )
    if metrics["rows"]:
        sized_members = members.join(multi_group_buckets, "bucket")
        is_cross_group = expr("b.root = b.largest OR a.root < b.root")
        candidates = tiled_join(
            sized_members.filter("root != largest"),
            sized_members,
            "symbol",
            is_cross_group,
        )
        roots = _find_component_roots(
            roots.union(
                _verify_candidate_pairs(
                    candidates.select("a.symbol", "b.symbol"), shared_quotes, min_days
                )
            )
        )

    group_sizes = materialize(roots.groupBy("root").agg((count("*") + 1).alias("size")))
    grouped = _with_root(silver.select("symbol").distinct(), roots).join(
        group_sizes, "root", "left"
    )
    return grouped.selectExpr(
        "symbol", "root AS group_symbol", "coalesce(size, 1) AS group_size"
    )


def merge_aliases(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate to one quote per alias group and date, keyed by the group's symbol.

    Conflicts are resolved by the latest ``processed_at``, then the highest price and volume.
    """
    precedence = ("processed_at", "price", "volume")
    renamed = silver.join(groups, "symbol").select(
        col("group_symbol").alias("symbol"), "date", *precedence
    )
    return deduplicate_by_key(renamed, precedence=precedence)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("symbol", "root")


def _find_shared_quotes(silver: DataFrame) -> DataFrame:
    """Collect each symbol's traded ``quotes`` that other symbols share, rarest first and at most one per date."""
    quote_key = ["price", "volume", "date"]
    traded = silver.filter("volume > 0").select("symbol", *quote_key)
    # Picking the hub by hash makes it likely to belong to the bucket's dominant group.
    hub = F.min(struct(xxhash64("symbol"), "symbol"))["symbol"]
    shared = (
        traded.groupBy(*quote_key)
        .agg(count("*").alias("holders"), hub.alias("hub"))
        .filter("holders > 1")
    )
    buckets = materialize(shared.withColumn("bucket", monotonically_increasing_id()))
    quotes = sort_array(collect_list(struct("holders", "bucket", "hub")))
    return traded.join(buckets, quote_key).groupBy("symbol").agg(quotes.alias("quotes"))


def _verify_candidate_pairs(
    candidates: DataFrame, shared_quotes: DataFrame, min_days: int
) -> DataFrame:
    """Return the distinct candidate pairs that share at least ``min_days`` quotes."""
    pairs = candidates.toDF("symbol_a", "symbol_b").distinct()
    for side in "ab":
        symbol_buckets = shared_quotes.selectExpr(
            f"symbol AS symbol_{side}", f"quotes.bucket AS buckets_{side}"
        )
        pairs = pairs.join(symbol_buckets, f"symbol_{side}")
    return pairs.filter(
        size(array_intersect("buckets_a", "buckets_b")) >= min_days
    ).select("symbol_a", "symbol_b")


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span several groups, with the ``largest`` group and symbol counts outside it and in total."""
    group_counts = members.groupBy("bucket", "root").count()
    buckets = group_counts.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("left_rows"),
        F.sum("count").alias("right_rows"),
    )
    return buckets.filter("left_rows > 0")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "symbol", "left").withColumn(
        "root", coalesce("root", "symbol")
    )
