"""Two-dimensional k-means for many groups at once.

MLlib fits one model per call, and a ``groupBy`` into pandas would send a whole group to one task.
Instead, each group is first aggregated onto a fixed-size grid, small enough for multiple restarts.
The best initialization is then refined over all points with regular DataFrame aggregations.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.errors import ConvergenceError
from roadlake.operators.joins import attach
from roadlake.session import materialize, materialize_to_table, spread

GRID_CELLS = 96
NUM_RESTARTS = 8
ITERATIONS_PER_RESTART = 60
MAX_STEPS = 1000
SETTLED_SHARE = 0.99


def cluster_points(points: DataFrame, keys: Sequence[str], clusters: int) -> DataFrame:
    """Split each group's points (``x``, ``y``) into non-empty clusters.

    A group gets fewer than ``clusters`` only if it has fewer distinct points. Adds ``centre_x`` and
    ``centre_y``, the centroid of the row's cluster, and ``cluster``, its 1-based index in centroid
    order. Iteration stops once 99% of all points are nearest to their own cluster's centroid.
    Raises ``ConvergenceError`` if that does not happen within ``MAX_STEPS`` iterations.
    """
    columns = points.columns
    points = materialize(points.withColumn("_group", F.struct(F.lit(0), *keys)))
    bounding_boxes = materialize(
        points.groupBy("_group").agg(
            *[F.min(axis).alias(f"_low_{axis}") for axis in "xy"],
            *[(F.max(axis) - F.min(axis)).alias(f"_span_{axis}") for axis in "xy"],
        )
    )
    n_groups = bounding_boxes.count()

    def join_to_points(lookup_df: DataFrame) -> DataFrame:
        return attach(points, lookup_df, ["_group"], lookup_rows=n_groups)

    def run_iteration(model: DataFrame) -> DataFrame:
        cluster_stats = _compute_cluster_means(join_to_points(model), clusters)
        return materialize_to_table(_update_model(model, cluster_stats, clusters))

    model = run_iteration(
        materialize(_init_model(join_to_points(bounding_boxes), clusters))
    )
    for _ in range(MAX_STEPS):
        model = run_iteration(model)
        if _has_settled(model):
            break
    else:
        raise ConvergenceError(
            f"the clusters were still moving after {MAX_STEPS} steps"
        )

    # The last iteration only confirms convergence, so return the previous one's clusters and means.
    return (
        join_to_points(model.withColumn("_in_order", F.sort_array("_previous")))
        .transform(_with_nearest_centre, "_before_previous", clusters, "_cluster")
        .withColumn("_centre", F.get("_previous", "_cluster"))
        .select(
            *columns,
            F.array_position("_in_order", F.col("_centre"))
            .cast("int")
            .alias("cluster"),
            F.col("_centre.x").alias("centre_x"),
            F.col("_centre.y").alias("centre_y"),
        )
    )


def fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, clusters: int
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs on one group's grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centres[:, 0]) ** 2 + (cells[:, 1:] - centres[:, 1]) ** 2

    def fit_once() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < clusters and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(ITERATIONS_PER_RESTART):
            labels = squared_distances(centres).argmin(axis=1)
            cluster_weights = np.bincount(labels, weights)
            sums = np.column_stack(
                [np.bincount(labels, weights * coords) for coords in cells.T]
            )
            centres, prev_centres = (
                sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None],
                centres,
            )
            if np.array_equal(centres, prev_centres):
                break
        return centres

    candidates = [fit_once() for _ in range(NUM_RESTARTS)]
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _init_model(points_with_bounds: DataFrame, clusters: int) -> DataFrame:
    """Initialize each group's centres by running weighted k-means on its grid cells."""

    @F.pandas_udf("array<struct<x:double,y:double>>")
    def init_centres(grids: pd.Series) -> pd.Series:
        matrices = (np.stack(grid) for grid in grids)
        group_centres = (
            fit_weighted_kmeans(matrix[:, :2], matrix[:, 2], clusters)
            for matrix in matrices
        )
        return pd.Series(
            [[{"x": x, "y": y} for x, y in centres] for centres in group_centres]
        )

    def cell_index(axis: str) -> Column:
        offset = F.try_divide(
            F.col(axis) - F.col(f"_low_{axis}"), F.col(f"_span_{axis}")
        )
        return F.floor(offset * GRID_CELLS).alias(f"_cell_{axis}")

    summary = F.array(F.avg("x"), F.avg("y"), F.count("*").cast("double"))
    grid = F.sort_array(F.collect_list(F.struct("_cell_x", "_cell_y", "_summary")))[
        "_summary"
    ]
    return (
        points_with_bounds.groupBy("_group", cell_index("x"), cell_index("y"))
        .agg(summary.alias("_summary"))
        .transform(spread, "_group")
        .groupBy("_group")
        .agg(grid.alias("_grid"))
        .select("_group", init_centres("_grid").alias("_centres"))
        .withColumns({"_previous": F.col("_centres"), "_whole": F.lit(False)})
    )


def _with_nearest_centre(
    points: DataFrame, centres: str, clusters: int, name: str
) -> DataFrame:
    """Add the nearest centre's index as column ``name``, and the squared ``_distance`` to it."""
    distance_template = "pow(get({0}, {1}).x - x, 2) + pow(get({0}, {1}).y - y, 2)"
    distances = F.array(
        *[F.expr(distance_template.format(centres, index)) for index in range(clusters)]
    )
    return (
        points.withColumn("_distances", distances)
        .withColumn("_distance", F.array_min("_distances"))
        .withColumn(
            name, (F.array_position("_distances", F.col("_distance")) - 1).cast("int")
        )
    )


def _compute_cluster_means(points: DataFrame, clusters: int) -> DataFrame:
    """Run one Lloyd iteration per group: assign points to ``_centres`` and compute the ``means``.

    ``_stayed`` counts the points whose assignment is unchanged from the ``_previous`` centres.
    ``spare`` is the point farthest from its centre among clusters with multiple distinct points.
    """
    prev_assigned = _with_nearest_centre(
        points, "_previous", clusters, "_earlier_cluster"
    )
    assigned = _with_nearest_centre(prev_assigned, "_centres", clusters, "_cluster")
    is_splittable = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
    farthest_point = F.struct(
        *[F.max_by(axis, "_distance").alias(axis) for axis in "xy"]
    )
    return (
        assigned.groupBy("_group", "_cluster")
        .agg(
            F.struct(F.avg("x").alias("x"), F.avg("y").alias("y")).alias("mean"),
            F.when(
                is_splittable,
                F.struct(F.max("_distance"), farthest_point.alias("point")),
            ).alias("spare"),
            F.count("*").alias("points"),
            F.count_if(F.col("_cluster") == F.col("_earlier_cluster")).alias("stayed"),
        )
        .groupBy("_group")
        .agg(
            F.sort_array(F.collect_list(F.struct("_cluster", "mean")))["mean"].alias(
                "means"
            ),
            F.max("spare")["point"].alias("spare"),
            F.sum("points").alias("_points"),
            F.sum("stayed").alias("_stayed"),
        )
    )


def _update_model(
    model: DataFrame, cluster_stats: DataFrame, clusters: int
) -> DataFrame:
    """Set the centres to the cluster means, adding the ``spare`` point if there are too few.

    ``_whole`` is true if the new centres are exactly the means of the old centres' clusters, with
    none added or dropped.
    """
    means = F.col("means")
    farthest_point = F.col("spare")
    needs_reseed = (F.size(means) < clusters) & farthest_point.isNotNull()
    return cluster_stats.join(
        model.select("_group", "_previous", "_centres", "_whole"), "_group"
    ).select(
        "_group",
        "_points",
        "_stayed",
        F.col("_previous").alias("_before_previous"),
        F.col("_centres").alias("_previous"),
        F.col("_whole").alias("_previous_whole"),
        F.when(needs_reseed, F.array_append(means, farthest_point))
        .otherwise(means)
        .alias("_centres"),
        (~needs_reseed & (F.size(means) == F.size("_centres"))).alias("_whole"),
    )


def _has_settled(model: DataFrame) -> bool:
    converged = F.every("_previous_whole") & (
        F.sum("_stayed") >= F.sum("_points") * SETTLED_SHARE
    )
    return model.agg(F.coalesce(converged, F.lit(True))).first()[0]
