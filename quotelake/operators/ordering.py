"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when one group holds much or all
of the table. Such groups are instead range-partitioned by their sort order into evenly sized *buckets*.
Windows run within each bucket, and a group that spans a boundary adds a *carry*: its aggregate over the
preceding buckets. Only a bucket's first group can have started earlier, so each bucket has at most one carry.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quotelake.sources.scratch import materialize, materialize_with_metrics

# Keys with more rows than this are treated as skewed and split across tasks.
MAX_ROWS_PER_KEY = 100_000

_BUCKET_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over groups that are each small enough for a standard window function.

    The ``group`` columns must not be null, and ``order`` must be unique within a group.
    """

    table: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding the internal bucket column."""
        return self.table.drop(_BUCKET_COLUMN)

    def with_preceding_max(self, name: str, value: Column) -> Self:
        """Add the maximum ``value`` over the group's preceding rows, or null if there are none.

        For a struct whose leading fields are the sort keys, this is equivalent to ``lag``.
        """
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        return replace(
            self, table=self.table.withColumn(name, F.max(value).over(preceding_window))
        )

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a running count of the group's rows that match ``condition``, including the current row."""
        running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        return replace(
            self,
            table=self.table.withColumn(name, count_if(condition).over(running_window)),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)


class _BucketedGroups(OrderedGroups):
    """Running aggregates over groups of any size, computed per bucket and combined with the bucket's carry."""

    def with_preceding_max(self, name: str, value: Column) -> Self:
        carries = self._carries(self.table.withColumn("_total", value), F.max)
        return (
            super()
            .with_preceding_max(name, value)
            ._carried(carries, name, greatest("_carry", name))
        )

    def with_running_count(self, name: str, condition: Column) -> Self:
        totals = self.table.groupBy(_BUCKET_COLUMN, *self.group).agg(
            count_if(condition).alias("_total")
        )
        carries = self._carries(totals, F.sum)
        return (
            super()
            .with_running_count(name, condition)
            ._carried(carries, name, zeroifnull("_carry") + col(name))
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _BUCKET_COLUMN).orderBy(*self.order)

    def _carries(
        self, totals: DataFrame, agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """Compute the cumulative aggregate of each bucket's last group, keyed by the next bucket's ID."""
        last_groups = totals.groupBy(_BUCKET_COLUMN).agg(
            F.max(struct(*self.group, "_total")).alias("tail")
        )
        # One row per shuffle partition regardless of data size, so a single task and a broadcast are safe.
        return last_groups.select(_BUCKET_COLUMN, "tail.*").select(
            *self.group,
            agg_func("_total")
            .over(Window.partitionBy(*self.group).orderBy(_BUCKET_COLUMN))
            .alias("_carry"),
            lead(_BUCKET_COLUMN)
            .over(Window.orderBy(_BUCKET_COLUMN))
            .alias(_BUCKET_COLUMN),
        )

    def _carried(self, carries: DataFrame, name: str, combined: Column) -> Self:
        joined = self.table.join(
            broadcast(carries), [_BUCKET_COLUMN, *self.group], "left"
        )
        return replace(
            self, table=joined.withColumn(name, combined).select(*self.table.columns)
        )


OrderingStrategy = Callable[
    [DataFrame, Sequence[str], Sequence[Column | str]], OrderedGroups
]


def in_slices(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition ``rows`` into buckets and return an :class:`OrderedGroups` for groups of any size.

    Spark resamples the range boundaries on every evaluation, so the bucketed rows are materialized once.
    """
    bucketed = rows.repartitionByRange(*group, *order).withColumn(
        _BUCKET_COLUMN, spark_partition_id()
    )
    return _BucketedGroups(materialize(bucketed), group, order)


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, or across the whole table, without moving the rows to a single task."""
    return in_slices(rows, group, order).with_running_count(name, lit(True)).rows


def apply_with_skew_handling(
    rows: DataFrame,
    keys: DataFrame,
    transform: Callable[[DataFrame, OrderingStrategy], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, ordering)``, using bucketed windows for skewed keys and standard windows otherwise.

    Bucketing costs several shuffles, so it is limited to skewed keys; the other keys are shuffled once.
    Each group that ``transform`` orders must fall within a single key value. ``keys`` contains only the
    key column, selected from ``rows`` or from a superset that is cheaper to read.
    """
    (key,) = keys.columns
    skewed_keys, metrics = materialize_with_metrics(
        keys.groupBy(key).count().filter(col("count") > MAX_ROWS_PER_KEY)
    )
    if not metrics["rows"]:
        return transform(rows.repartition(key), OrderedGroups)
    non_skewed = transform(
        rows.join(skewed_keys, key, "left_anti").repartition(key), OrderedGroups
    )
    return non_skewed.unionByName(
        transform(rows.join(skewed_keys, key, "left_semi"), in_slices)
    )
