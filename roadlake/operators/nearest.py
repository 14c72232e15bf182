"""Exact k-nearest-neighbour search on the globe using a hierarchical grid.

A single grid with cells as wide as the search radius would join every point in a city to every site
in it. Instead, each cell at each level is summarised by a bounding box and a representative site
(the ``_witness`` columns). Representatives give an upper bound on a point's search distance, and
boxes beyond that bound are pruned before the next, finer level is joined. The depth adapts to the
densest area, so each point is compared with a few dozen sites regardless of local density.

When the points are also sites, initial bounds are computed from neighbouring points. The search
then refines only dense cells and joins directly to the sites of all other cells.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.geo import arc_km, cartesian_km, z_order
from roadlake.operators.joins import attach
from roadlake.operators.ranking import top_n_per_group
from roadlake.session import materialize, spread

AXES = ("x", "y", "z")
SPLITS_PER_LEVEL = 4
MAX_DEPTH = 12
SITES_PER_CELL = 32

# Points are compared in chunks of this size, so no window partition holds a whole city.
POINTS_PER_RUN = 4096

# Sites up to this far beyond the k-th nearest are also returned, so callers can break ties.
TOLERANCE_KM = 2e-6


class _DenseCells(NamedTuple):
    """The cells at one grid level that exceed the site threshold, and the count of those cells."""

    cells: DataFrame
    number: int

    def divide(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into the rows inside these cells and the rows outside them."""
        keys = self.cells.columns
        return [
            attach(df, self.cells, keys, how, self.number) for how in ("semi", "anti")
        ]


def find_candidate_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    radius_km: float,
    keys: Sequence[str] = (),
    sites_per_cell: int = SITES_PER_CELL,
    points_are_sites: bool = False,
) -> DataFrame:
    """Join each point to a few candidate sites that include its ``k`` nearest within the radius.

    ``points`` has ``point_id``, ``lat`` and ``lon``; ``sites`` has ``site_id``, ``lat`` and
    ``lon``. Only rows with equal ``keys`` are joined. The result has ``distance_km`` and the other
    columns of both sides. Ties between sites at the same position go to the smallest IDs.

    Set ``points_are_sites`` only if every point is also a distinct site. Neighbouring points then
    provide a tight initial distance bound, which is used instead of the radius.
    """
    sites = top_n_per_group(
        sites, [*keys, "lat", "lon"], ["site_id"], k, "_place"
    ).drop("_place")
    sites = materialize(_to_cartesian(sites, "_site"))
    max_distance = radius_km + TOLERANCE_KM
    widths = [
        2 * max_distance / SPLITS_PER_LEVEL**level for level in range(MAX_DEPTH + 1)
    ]
    levels, site_count = _find_dense_cells(sites, keys, widths, sites_per_cell)

    bound = F.lit(max_distance)
    if points_are_sites:
        points, bound = _with_z_order_bound(points, keys, k, max_distance), F.col(
            "_limit"
        )

    # Partition by point up front, so the pairs need no shuffle as long as the sites are broadcast.
    frontier = spread(_to_cartesian(points, "_point"), "point_id").withColumn(
        "_limit", bound
    )
    for axis in AXES:
        first, last = (
            F.floor((F.col(f"_point_{axis}") + d) / widths[0]) for d in (-bound, bound)
        )
        frontier = frontier.withColumn(
            f"_cell_{axis}", F.explode(F.sequence(first, last))
        )

    cell_keys = [*keys, *_axis_column_names("_cell")]
    leaf_points = []
    leaf_sites = []
    for level, dense_cells in enumerate(levels):
        if points_are_sites:
            frontier, sparse_points = dense_cells.divide(materialize(frontier))
            dense_sites, sparse_sites = dense_cells.divide(
                _assign_grid_cells(sites, widths[level])
            )
            sites = materialize(dense_sites)
            leaf_points.append(sparse_points)
            leaf_sites.append(sparse_sites)
        children = _summarise_child_cells(sites, keys, widths[level], widths[level + 1])
        candidates = attach(frontier, children, cell_keys, lookup_rows=site_count)
        frontier = _prune_candidate_cells(candidates, keys, k)

    frontier = _union_levels(*leaf_points, frontier)
    sites = _union_levels(*leaf_sites, _assign_grid_cells(sites, widths[len(levels)]))
    pairs = attach(frontier, sites, [*cell_keys, "_level"], lookup_rows=site_count)
    return (
        pairs.filter(_distance_to("_site") <= F.col("_limit"))
        .withColumn("distance_km", arc_km(_distance_to("_site")))
        .filter(F.col("distance_km") <= radius_km)
        .drop(
            "_limit",
            "_level",
            *_axis_column_names("_point"),
            *_axis_column_names("_site"),
            *_axis_column_names("_cell"),
        )
    )


def _axis_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{axis}" for axis in AXES]


def _to_cartesian(df: DataFrame, prefix: str) -> DataFrame:
    position = cartesian_km(F.col("lat"), F.col("lon"))
    return df.withColumns(dict(zip(_axis_column_names(prefix), position))).drop(
        "lat", "lon"
    )


def _cell(width: float | Column, prefix: str) -> list[Column]:
    return [
        F.floor(F.col(f"_site_{axis}") / width).alias(f"{prefix}_{axis}")
        for axis in AXES
    ]


def _assign_grid_cells(sites: DataFrame, width: float) -> DataFrame:
    return sites.drop(*_axis_column_names("_cell")).select("*", *_cell(width, "_cell"))


def _union_levels(*levels: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.withColumn("_level", F.lit(level)) for level, df in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _vector_norm(sql_template: str) -> Column:
    """Return the Euclidean norm of ``sql_template`` evaluated with each axis in place of ``{0}``."""
    squares = [f"pow({sql_template.format(axis)}, 2)" for axis in AXES]
    return F.expr(f"sqrt({' + '.join(squares)})")


def _distance_to(prefix: str) -> Column:
    return _vector_norm(prefix + "_{0} - _point_{0}")


def _distance_to_box() -> Column:
    return _vector_norm("least(greatest(_point_{0}, _low_{0}), _high_{0}) - _point_{0}")


def _distance_to_far_corner() -> Column:
    return _vector_norm("greatest(_point_{0} - _low_{0}, _high_{0} - _point_{0})")


def _with_z_order_bound(
    points: DataFrame, keys: Sequence[str], k: int, max_distance: float
) -> DataFrame:
    """Add ``_limit``, a distance bound covering ``k`` of the surrounding points in Z-order.

    The bound is capped at ``max_distance``. Any ``k`` sites give a valid bound, so the ordering
    affects only how tight it is.
    """
    lat, lon = F.col("lat"), F.col("lon")
    sort_cols = [*keys, "_z_order", "point_id"]
    chunked = (
        points.withColumn("_z_order", z_order(lat, lon))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_run", F.floor(F.col("_row") / POINTS_PER_RUN))
        .repartition("_run")
    )
    position = dict(zip(_axis_column_names("_point"), cartesian_km(lat, lon)))
    neighbour_window = (
        Window.partitionBy("_run", *keys).orderBy("_row").rowsBetween(-k, k)
    )
    distances = F.transform(
        "_beside",
        lambda other: F.sqrt(
            sum((other[name] - F.col(name)) ** 2 for name in position)
        ),
    )
    kth_distance = F.get(F.sort_array(distances), k - 1)
    return (
        chunked.withColumns(position)
        .withColumn(
            "_beside", F.collect_list(F.struct(*position)).over(neighbour_window)
        )
        .select(
            *points.columns,
            F.least(F.lit(max_distance), kth_distance + TOLERANCE_KM).alias("_limit"),
        )
    )


def _find_dense_cells(
    sites: DataFrame, keys: Sequence[str], widths: Sequence[float], sites_per_cell: int
) -> tuple[list[_DenseCells], int]:
    """Return the dense cells of each level that has any, and the total site count.

    Only a dense cell can have dense children, so the next level counts only sites in dense cells.
    """
    levels, site_count = [], sites.count()
    for width in widths[:MAX_DEPTH]:
        sites = _assign_grid_cells(sites, width)
        cell_counts = sites.groupBy(*keys, *_axis_column_names("_cell")).count()
        cells = materialize(
            cell_counts.filter(F.col("count") > sites_per_cell).drop("count")
        )
        dense_cells = _DenseCells(cells, cells.count())
        if not dense_cells.number:
            break
        levels.append(dense_cells)
        sites, _ = dense_cells.divide(sites)
    return levels, site_count


def _summarise_child_cells(
    sites: DataFrame, keys: Sequence[str], width: float, child_width: float
) -> DataFrame:
    """Return each non-empty child cell's parent, site count, bounding box and representative."""
    return sites.groupBy(
        *keys, *_cell(width, "_cell"), *_cell(child_width, "_child")
    ).agg(
        F.count("*").alias("_sites"),
        *[F.min(f"_site_{axis}").alias(f"_low_{axis}") for axis in AXES],
        *[F.max(f"_site_{axis}").alias(f"_high_{axis}") for axis in AXES],
        *[
            F.min_by(f"_site_{axis}", "site_id").alias(f"_witness_{axis}")
            for axis in AXES
        ],
    )


def _prune_candidate_cells(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Tighten each point's distance bound and descend into the child cells still within it."""
    distance_cols = {
        "_to_box": _distance_to_box(),
        "_to_witness": _distance_to("_witness"),
        "_to_enough": F.when(F.col("_sites") >= k, _distance_to_far_corner()),
    }
    within_bound = F.col("_to_box") <= F.col("_limit")
    return (
        pairs.withColumns(distance_cols)
        .drop(
            "_sites",
            *_axis_column_names("_cell"),
            *_axis_column_names("_low"),
            *_axis_column_names("_high"),
            *_axis_column_names("_witness"),
        )
        .filter(within_bound)
        .withColumn(
            "_limit",
            F.least(F.col("_limit"), _knn_distance_bound(keys, k) + TOLERANCE_KM),
        )
        .filter(within_bound)
        .drop(*distance_cols)
        .withColumnsRenamed(
            dict(zip(_axis_column_names("_child"), _axis_column_names("_cell")))
        )
    )


def _knn_distance_bound(keys: Sequence[str], k: int) -> Column:
    """Return a distance covering ``k`` representatives or a whole cell with at least ``k`` sites."""
    point_window = Window.partitionBy("point_id", *keys)
    if k == 1:
        return F.min("_to_witness").over(point_window)
    distance_window = point_window.orderBy("_to_witness").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.least(
        F.nth_value("_to_witness", k).over(distance_window),
        F.min("_to_enough").over(distance_window),
    )
