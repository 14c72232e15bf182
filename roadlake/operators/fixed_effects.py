"""Two-way fixed effects (period and unit) estimated by least squares.

There are many units and few periods. Demeaning by unit eliminates the unit effects from the normal
equations, leaving one equation per period. The coefficients are aggregated in parallel, and only
the reduced system, whose size is bounded by the number of periods, is solved in one task per group.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.components import label_local_components

SUM_COLUMNS = ("observations", "total", "centred_total", "overlap")


def fit_period_effects(observations: DataFrame) -> DataFrame:
    """Fit ``value = level(period) + effect(unit)`` within each ``group``.

    ``observations`` has at most one row per ``group`` (string), ``unit`` and ``period`` (int).
    Returns ``group``, ``period``, ``observations``, ``raw_mean`` and ``level``. Within each set of
    periods connected by shared units, the unit effects average zero over the observations.
    """
    histories = observations.groupBy("group", "unit").agg(
        F.collect_list(F.struct("period", "value")).alias("history")
    )
    return (
        histories.select("group", "history.period", "history.value")
        .sortWithinPartitions("group")
        .mapInPandas(
            _build_normal_equations,
            "group string, period int, other int, "
            + ", ".join(f"{name} double" for name in SUM_COLUMNS),
        )
        .groupBy("group", "period", "other")
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        .groupBy("group")
        .applyInPandas(
            _solve_normal_equations,
            "group string, period int, observations bigint, raw_mean double, level double",
        )
    )


def _build_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial period-by-period matrix, with per-period sums on the diagonal."""
    for batch in batches:
        for group, units in batch.groupby("group"):
            lengths = units["period"].map(len).to_numpy()
            unit_idx = np.repeat(np.arange(len(units)), lengths)
            values = np.concatenate(units["value"].to_list())
            observed_periods = np.concatenate(units["period"].to_list())
            periods, period_idx = np.unique(observed_periods, return_inverse=True)
            incidence = np.zeros((len(units), len(periods)))
            incidence[unit_idx, period_idx] = 1
            overlap = incidence.T @ (incidence / lengths[:, None])
            centred = values - (np.bincount(unit_idx, values) / lengths)[unit_idx]

            row, column = np.nonzero(overlap)
            period_sums = (
                np.bincount(period_idx, weights) for weights in (None, values, centred)
            )
            sums = [np.where(row == column, sum_[row], 0.0) for sum_ in period_sums]
            yield pd.DataFrame(
                {
                    "group": group,
                    "period": periods[row],
                    "other": periods[column],
                    **dict(zip(SUM_COLUMNS, [*sums, overlap[row, column]])),
                }
            )


def _solve_normal_equations(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one group's normal equations for the period effects."""
    diagonal = terms[terms["period"] == terms["other"]].sort_values("period")
    counts = diagonal["observations"].to_numpy()
    totals = diagonal["total"].to_numpy()
    row, column = (
        np.searchsorted(diagonal["period"], terms[name]) for name in ("period", "other")
    )
    matrix = np.diag(counts)
    matrix[row, column] -= terms["overlap"].to_numpy()

    # Period effects are identified only up to a constant per connected component. Constraining
    # their weighted sum to the observed total (zero-mean unit effects) makes the solution unique.
    component = label_local_components(len(counts), row, column)
    share = counts / np.bincount(component, counts)[component]
    matrix += np.outer(share, counts) * (component[:, None] == component)
    rhs = (
        diagonal["centred_total"].to_numpy()
        + share * np.bincount(component, totals)[component]
    )
    return diagonal[["group", "period"]].assign(
        observations=counts.astype("int64"),
        raw_mean=totals / counts,
        level=np.linalg.solve(matrix, rhs),
    )
