"""Skew-tolerant ordered window functions.

A standard window sorts a whole group in one task. These helpers first range-partition by the group
and ordering columns, which splits a skewed group into normal-sized partitions however its rows are
distributed. The window runs within each partition, and only a few rows cross partition boundaries.

The group and ordering columns together must uniquely identify a row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadlake.session import materialize

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
POSITION_MASK = (1 << 33) - 1


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results from adjacent partitions can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Build a mergeable sum of ``value``, which is 0 if there are no values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def highest(value: Column | str) -> MergeableAggregate:
    """Build a mergeable maximum of ``value``, which is null if there are no values."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> MergeableAggregate:
    """Build a mergeable minimum of ``value``, which is null if there are no values."""
    return MergeableAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add a column per aggregate over the group's preceding rows, excluding the current row."""
    # Spark samples the range boundaries, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(*keys))

    preceding_partitions = _preceding_frame(
        Window.partitionBy("_group").orderBy("_block")
    )
    prefix_aggregates = (
        partitioned.groupBy("_group", "_block")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            "_group",
            "_block",
            F.count("*").over(preceding_partitions).alias("_earlier"),
            F.struct(
                *[
                    agg.aggregate(name).over(preceding_partitions).alias(name)
                    for name, agg in aggregates.items()
                ]
            ).alias("_carried"),
        )
        .filter(F.col("_earlier") > 0)
    )

    # Only a partition's first group can start in an earlier partition, so `prefix_aggregates` has
    # at most one row per partition and is safe to broadcast.
    preceding_rows = _preceding_frame(
        Window.partitionBy("_block", *keys).orderBy(*order_by)
    )
    return partitioned.join(
        F.broadcast(prefix_aggregates), ["_group", "_block"], "left"
    ).select(
        *rows.columns,
        *[
            agg.combine(
                agg.aggregate(agg.value).over(preceding_rows), F.col("_carried")[name]
            ).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def with_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    **window_funcs: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows within their group.

    Partitions are numbered newest first. Each replicates its latest ``reach`` rows to the next
    ``reach`` partitions in time order, which is enough even if those hold a single row each.
    """
    descending_order = [F.desc(name) for name in (*keys, *order_by)]
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    source_partition = F.col("_home")
    window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    return (
        rows.repartitionByRange(*descending_order)
        .sortWithinPartitions(*descending_order)
        .withColumns(
            {
                "_home": F.spark_partition_id(),
                "_lent": F.when(position < reach, reach).otherwise(0),
            }
        )
        .withColumn(
            "_block",
            F.explode(F.sequence(source_partition - F.col("_lent"), source_partition)),
        )
        .withColumns({name: func(window) for name, func in window_funcs.items()})
        .filter(F.col("_block") == source_partition)
        .drop("_home", "_lent", "_block")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
