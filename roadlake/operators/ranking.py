"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies this limit in every map task before the shuffle (``WindowGroupLimit``), so a
    skewed group shuffles only ``n`` rows per task. Adding another window alongside this one would
    disable that optimisation.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by the ``order_by`` columns."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")
