"""Test the operators against reference implementations, with groups spanning several partitions."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlake.errors import ConvergenceError
from roadlake.operators import ordered, quantiles
from roadlake.operators.clustering import cluster_points
from roadlake.operators.components import connected_components
from roadlake.operators.fixed_effects import fit_period_effects
from roadlake.operators.joins import BROADCAST_ROWS, attach, with_group_total
from roadlake.operators.logistic import fit_logistic
from roadlake.operators.sampling import stratified_sample
from roadlake.operators.series import fill_gaps
from tests.brute_force import group_by_key
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def readings(spark):
    """Return skewed data with about half the rows on one hot key and some null keys and values."""
    rng = Random(3)
    keys = ["hot"] * 4 + ["a", "z", "", None]
    values = [*range(-20, 90), *[None] * 9]
    rows = [(rng.choice(keys), step, rng.choice(values)) for step in range(400)]
    return make_df(spark, "key string, step int, value int", [*rows, ("lone", 0, 5)])


def test_running_aggregates_match_native_window(readings):
    aggregates = {
        "total": ordered.total("value"),
        "highest": ordered.highest("value"),
        "lowest": ordered.lowest("value"),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        "total": F.zeroifnull(F.sum("value").over(window)),
        "highest": F.max("value").over(window),
        "lowest": F.min("value").over(window),
    }
    result_df = ordered.with_running_aggregates(
        readings, ["key"], ["step"], **aggregates
    )
    assert_same_rows(result_df, readings.withColumns(expected_cols))


@pytest.mark.parametrize("partitions", [3, 60])
def test_trailing_window_spans_partitions_of_any_size(readings, configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})

    def trailing_sum(window):
        return F.sum("value").over(window.rowsBetween(-20, -1))

    result_df = ordered.with_trailing_window(
        readings, ["key"], ["step"], 20, total=trailing_sum
    )
    expected_col = trailing_sum(Window.partitionBy("key").orderBy("step"))
    assert_same_rows(result_df, readings.withColumn("total", expected_col))


@pytest.mark.parametrize(
    "rank", [quantiles.rank_histogram, quantiles.rank_wide_histogram]
)
def test_histogram_quantiles_are_exact(readings, rank):
    histogram_df = readings.groupBy("key", "value").agg(
        F.count("value").alias("weight")
    )
    actual = rank(histogram_df, ["key"], "value").groupBy("key")
    actual = actual.agg(quantiles.median("value"), quantiles.percentile("value", 95))
    expected = {
        key: (np.median(values), values[math.ceil(len(values) * 95 / 100) - 1])
        for key, values in group_by_key(
            collect_sorted_tuples(readings.dropna(subset="value"), "key", "value")
        ).items()
    }
    assert {
        key: (median, p95) for key, median, p95 in collect_sorted_tuples(actual)
    } == expected


def test_group_total_treats_null_key_as_a_group(readings):
    totals_df = with_group_total(readings, ["key"], F.lit(1), "size")
    assert dict(collect_sorted_tuples(totals_df, "key", "size")) == Counter(
        key for (key,) in collect_sorted_tuples(readings, "key")
    )


def test_lookup_is_broadcast_only_when_known_to_be_small(readings):
    lookup_df = readings.groupBy("key").count()
    for row_count, expect_broadcast in (
        (5, True),
        (BROADCAST_ROWS + 1, False),
        (None, False),
    ):
        plan = get_physical_plan(
            attach(readings, lookup_df, ["key"], lookup_rows=row_count)
        )
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_lookup_join_splits_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(100_000, numPartitions=8).withColumn("key", join_key)
    joined_df = attach(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(joined_pdf) == 100_000
    assert joined_pdf[joined_pdf["key"] == -1]["task"].nunique() > 1


def test_gaps_are_filled_with_zeros(spark):
    counts_df = make_df(
        spark, "key string, step int, n bigint", [("a", 2, 7), (None, 1, 4)]
    )
    filled_df = fill_gaps(counts_df, ["key"], "step", F.lit([1, 2]))
    assert collect_sorted_tuples(filled_df) == [
        (None, 1, 4),
        (None, 2, 0),
        ("a", 1, 0),
        ("a", 2, 7),
    ]


@pytest.mark.parametrize("bucket_bits", [1, 5, 12])
def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(
    readings, bucket_bits
):
    hashed_rows = collect_sorted_tuples(
        readings.withColumn("lot", F.xxhash64("step")), "lot", "key", "step"
    )
    strata = group_by_key((key, step) for _, key, step in hashed_rows)
    shuffled_df = readings.orderBy(F.desc("value")).repartition(3)
    sample_df = stratified_sample(shuffled_df, ["key"], "step", 10, bucket_bits)
    assert group_by_key(collect_sorted_tuples(sample_df, "key", "step")) == {
        key: sorted(steps[: math.ceil(len(steps) / 10)])
        for key, steps in strata.items()
    }


def test_connected_components_span_partitions(spark):
    path_nodes = list(range(100, 400))
    Random(5).shuffle(path_nodes)
    star_edges = [(1000, leaf) for leaf in range(900, 1000)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, (-5, 7), (7, -5), (50, 50)]
    result_df = connected_components(
        make_df(spark, "left bigint, right bigint", edges), 150
    )
    expected = (
        dict.fromkeys(path_nodes, 100)
        | dict.fromkeys(range(900, 1001), 900)
        | {-5: -5, 7: -5}
    )
    assert collect_sorted_tuples(result_df) == sorted(expected.items())


def test_clustering_separates_blobs_and_caps_k_at_distinct_point_count(spark):
    rng = Random(9)
    blob_rows = [("many", 10 * (n % 3) + rng.random(), rng.random()) for n in range(90)]
    # The outlier forces the two nearby points into the same cell of the initialisation grid.
    close_rows = [("close", 0.0, 0.0), ("close", 1e-6, 0.0), ("close", 50.0, 50.0)]
    rows = blob_rows + close_rows + [(None, 1.0, 1.0)] * 5 + [(None, 2.0, 1.0)]
    clustered_df = cluster_points(
        make_df(spark, "key string, x double, y double", rows), ["key"], 3
    )
    actual = group_by_key(
        (key, (x, label))
        for key, x, label in collect_sorted_tuples(clustered_df, "key", "x", "cluster")
    )
    assert all(label == x // 10 + 1 for x, label in actual["many"])
    assert actual["close"] == [(0.0, 1), (1e-6, 2), (50.0, 3)]
    assert set(actual[None]) == {(1.0, 1), (2.0, 2)}


def test_plan_size_estimates_do_not_grow_with_clustering_iterations(
    spark, monkeypatch, capsys
):
    convergence_flags = iter([False] * 3 + [True])
    monkeypatch.setattr(
        "roadlake.operators.clustering._has_settled", lambda _: next(convergence_flags)
    )
    points_df = spark.range(50).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    cluster_points(points_df, [], 3).explain("cost")
    assert not re.search(r"sizeInBytes=[0-9.]+E\+", capsys.readouterr().out)


def test_period_effects_stay_constant_when_a_unit_enters_the_panel(spark):
    rows = [("g", 1, 1, 1.0), ("g", 1, 2, 1.0), ("g", 2, 2, 4.0), ("g", 3, 9, 7.0)]
    effects_df = fit_period_effects(
        make_df(spark, "group string, unit int, period int, value double", rows)
    )
    assert np.allclose(
        collect_sorted_tuples(effects_df, "period", "raw_mean", "level"),
        [(1, 1, 2), (2, 2.5, 2), (9, 7, 7)],
    )


def fit(spark, cells, *features):
    df = make_df(spark, "x int, trials int, hits int", cells).coalesce(1)
    return fit_logistic(df, [F.lit(1), *features], F.col("trials"), F.col("hits"))


def test_logistic_fit_matches_closed_form_for_two_by_two_table(spark):
    model = fit(spark, [(0, 40, 10), (1, 50, 30)], F.col("x"))
    assert np.exp(model.coefficients) == pytest.approx([10 / 30, (30 / 20) / (10 / 30)])
    assert model.std_errors[1] == pytest.approx(
        math.sqrt(1 / 10 + 1 / 30 + 1 / 30 + 1 / 20)
    )


def test_logistic_fit_returns_none_for_separated_classes_or_collinear_features(spark):
    assert fit(spark, [(0, 40, 10), (1, 50, 50)], F.col("x")) is None
    assert fit(spark, [(0, 40, 10), (1, 50, 30)], F.col("x"), 1 - F.col("x")) is None


def test_logistic_fit_recovers_from_a_step_that_overshoots(spark):
    cells = [(0, 50, 1), (1, 50, 49), (100, 5, 0), (-1, 10, 0), (2, 1000, 999)]
    x, trials, successes = np.array(cells, float).T
    intercept, slope = fit(spark, cells, F.col("x")).coefficients
    residuals = successes - trials / (1 + np.exp(-intercept - slope * x))
    assert [residuals.sum(), residuals @ x] == pytest.approx([0, 0], abs=1e-6)


def test_exceeding_max_iterations_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr("roadlake.operators.logistic.MAX_STEPS", 2)
    with pytest.raises(ConvergenceError):
        fit(spark, [(0, 40, 10), (1, 50, 30)], F.col("x"))
    monkeypatch.setattr("roadlake.operators.clustering.MAX_STEPS", 1)
    monkeypatch.setattr("roadlake.operators.clustering.SETTLED_SHARE", 2)
    with pytest.raises(ConvergenceError):
        cluster_points(
            spark.range(50).select(F.rand(1).alias("x"), F.rand(2).alias("y")), [], 3
        )
