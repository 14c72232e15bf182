"""Gap filling for series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], step_col: str, steps: Column
) -> DataFrame:
    """Return one row per group and element of the ``steps`` array, zero-filling missing measures.

    ``counts`` contains the ``keys``, ``step_col`` and additive measures, with at most one row per
    group and step. Group size is therefore bounded by the length of ``steps``.
    """
    measures = [name for name in counts.columns if name not in (*keys, step_col)]
    measures_by_step = F.map_from_entries(
        F.collect_list(F.struct(step_col, F.struct(*measures)))
    )
    return (
        counts.groupBy(*keys)
        .agg(measures_by_step.alias("known"))
        .select(*keys, "known", F.explode(steps).alias(step_col))
        .select(
            *keys, step_col, F.try_element_at("known", F.col(step_col)).alias("found")
        )
        .select(
            *keys,
            step_col,
            *[F.zeroifnull(f"found.{name}").alias(name) for name in measures],
        )
    )
