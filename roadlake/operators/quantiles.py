"""Exact quantiles from histograms.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. These
helpers work on a histogram instead: one row per group and distinct value, with the columns
``weight`` (the value's frequency) and ``below`` (the cumulative frequency of smaller values).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.cells import DECIMAL_TYPE
from roadlake.operators.joins import with_group_total
from roadlake.operators.ordered import total, with_running_aggregates


def rank_histogram(histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``below`` and the group ``size`` for low-cardinality values such as prices."""
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(value))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return histogram.withColumns(
        {
            "below": F.sum("weight").over(cumulative_window) - F.col("weight"),
            "size": F.sum("weight").over(full_window),
        }
    )


def rank_wide_histogram(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the same columns as ``rank_histogram``, for high-cardinality values."""
    ranked = with_running_aggregates(histogram, keys, [value], below=total("weight"))
    return with_group_total(ranked, keys, F.col("weight"), "size")


def median(value: str) -> Column:
    """Aggregate a ranked histogram to its median, averaging the middle values for an even size."""
    lower, upper = (middle.cast("double") for middle in _middle_values(value))
    return (lower + upper) / 2


def percentile(value: str, percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile, without interpolation."""
    return _value_at_rank(value, F.col("size") * percent / 100)


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the group's median, as an exact decimal, to each row of an unranked histogram."""
    window = Window.partitionBy(*keys)
    lower, upper = (
        middle.over(window).try_cast(DECIMAL_TYPE) for middle in _middle_values(value)
    )
    ranked = rank_histogram(histogram, keys, value)
    return ranked.withColumn(name, ((lower + upper) / 2).cast(DECIMAL_TYPE)).drop(
        "below", "size"
    )


def _value_at_rank(value: str, rank: Column) -> Column:
    return F.min(F.when(F.col("below") + F.col("weight") >= rank, F.col(value)))


def _middle_values(value: str) -> tuple[Column, Column]:
    half = F.col("size") / 2
    return _value_at_rank(value, half), _value_at_rank(value, F.floor(half) + 1)
