"""Unpenalised logistic regression with standard errors.

MLlib's solvers return coefficients even when features are collinear or the classes are separable.
Newton's method on a few aggregated sums detects when there is no unique finite solution.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.errors import ConvergenceError

MAX_STEPS = 200
STEP_TOLERANCE = 1e-8
MAX_CONDITION_NUMBER = 1e12

# Thresholds for detecting class separation: steps stay large while the likelihood barely improves.
RUNAWAY_STEP, NO_GAIN = 1e-3, 1e-10


class LogisticFit(NamedTuple):
    """Maximum-likelihood estimates, in feature order."""

    coefficients: np.ndarray
    std_errors: np.ndarray


def fit_logistic(
    cells: DataFrame, features: Sequence[Column], trials: Column, successes: Column
) -> LogisticFit | None:
    """Fit a binomial logistic regression on ``features``; return None if no unique fit exists.

    Each iteration aggregates ``cells`` to a single row, so materialize it first. A step that lowers
    the likelihood is halved. Raises ``ConvergenceError`` after ``MAX_STEPS`` iterations.
    """
    num_features = len(features)
    triu_idx = np.triu_indices(num_features)
    x = [F.col(f"x{index}") for index in range(num_features)]
    design = cells.select(
        *[
            feature.cast("double").alias(f"x{index}")
            for index, feature in enumerate(features)
        ],
        trials.alias("trials"),
        successes.alias("successes"),
    )
    log_odds = sum(F.col("beta")[index] * x[index] for index in range(num_features))
    p_success = 1 / (1 + F.exp(-log_odds))
    p_failure = 1 / (1 + F.exp(log_odds))
    softplus = F.greatest(log_odds, F.lit(0)) + F.log1p(F.exp(-F.abs(log_odds)))
    terms = {
        "residual": F.col("successes") * p_failure
        - (F.col("trials") - F.col("successes")) * p_success,
        "weight": F.col("trials") * p_success * p_failure,
        "loss": F.col("trials") * softplus - F.col("successes") * log_odds,
    }
    sums = [
        F.sum("loss"),
        F.array(*[F.sum(F.col("residual") * feature) for feature in x]),
        F.array(
            *[
                F.sum(F.col("weight") * x[row] * x[column])
                for row, column in zip(*triu_idx)
            ]
        ),
    ]

    beta = np.zeros(num_features)
    step = np.zeros(num_features)
    hessian = np.zeros((num_features, num_features))
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        candidate = design.withColumn(
            "beta", F.lit((beta + step).tolist())
        ).withColumns(terms)
        loss, score, hessian_upper = (
            np.array(part, dtype=float) for part in candidate.agg(*sums).first()
        )
        # The tolerance allows for floating-point error accumulated in the sum.
        if loss > best_loss + 1e-9 * (1 + best_loss):
            step = step / 2
            continue
        hessian[triu_idx] = hessian.T[triu_idx] = hessian_upper
        if not _is_invertible(hessian):
            return None
        covariance = np.linalg.inv(hessian)
        beta = beta + step
        step = covariance @ score
        best_loss = loss
        relative_step = np.abs(step).max() / max(1.0, np.abs(beta).max())
        if relative_step < STEP_TOLERANCE:
            return LogisticFit(beta + step, np.sqrt(np.diag(covariance)))
        if relative_step > RUNAWAY_STEP and score @ step < NO_GAIN:
            return None
    raise ConvergenceError(f"the fit was still moving after {MAX_STEPS} steps")


def _is_invertible(hessian: np.ndarray) -> bool:
    """Check the condition number after scaling to a unit diagonal to ignore feature scale."""
    diagonal = np.diag(hessian)
    if not np.isfinite(hessian).all() or (diagonal <= 0).any():
        return False
    scale = np.sqrt(diagonal)
    return np.linalg.cond(hessian / np.outer(scale, scale)) < MAX_CONDITION_NUMBER
