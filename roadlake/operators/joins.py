"""Skew-tolerant joins between large DataFrames and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` without sending all rows of a hot key to one task.

    The lookup is broadcast if its row count, ``lookup_rows``, is given and small enough. Otherwise
    adaptive query execution (AQE) picks the strategy. AQE splits a skewed partition only if both
    sides come directly from a shuffle, which is not true of a lookup just aggregated on the join
    keys. The rebalance hint adds that shuffle and exposes the lookup's actual size.
    """
    use_broadcast = lookup_rows is not None and lookup_rows <= BROADCAST_ROWS
    return rows.join(
        F.broadcast(lookup) if use_broadcast else lookup.hint("rebalance"),
        list(keys),
        how,
    )


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the group sum of ``value`` using a join, as a window would send a group to one task."""
    # Wrap the keys in a struct to make the join null-safe.
    keyed = rows.withColumn("_group", F.struct(*keys))
    totals = keyed.groupBy("_group").agg(F.sum(value).alias(name))
    return attach(keyed, totals, ["_group"]).drop("_group")
