"""Reports on sensor readings, which may be heavily skewed by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.ordered import with_trailing_window
from roadlake.operators.quantiles import median, percentile, rank_wide_histogram
from roadlake.sources.tables import read_table

BASELINE_READINGS, SPIKE_FACTOR = 20, 3


def sensor_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean, exact median and 95th percentile, and latest value per location.

    Error codes such as -999 are not filtered out, so a mean far from the median indicates a faulty
    sensor. The latest reading is the one with the highest id.
    """
    value, weight = F.col("value"), F.col("weight")
    histogram_df = (
        read_table(spark, data_dir, "sensors")
        .groupBy("location", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count(value).alias("weight"),
            F.max("id").alias("last_id"),
        )
    )
    return (
        rank_wide_histogram(histogram_df, ["location"], "value")
        .groupBy("location")
        .agg(
            F.sum("rows").alias("readings"),
            F.sum(F.col("rows") - weight).alias("missing_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight)).alias(
                "avg_value"
            ),
            median("value").alias("median_value"),
            percentile("value", 95).alias("p95_value"),
            F.max_by(value, F.when(value.isNotNull(), F.col("last_id"))).alias(
                "latest_value"
            ),
        )
    )


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above three times the mean of the previous 20 at the same location.

    Each location has its own baseline. Null and negative values are excluded, and a location's
    first 20 readings are never flagged.
    """
    value = F.col("value")
    trailing_sum = F.col("earlier_total")
    windowed_df = with_trailing_window(
        read_table(spark, data_dir, "sensors").filter(
            F.col("location").isNotNull() & (value >= 0)
        ),
        ["location"],
        ["id"],
        reach=BASELINE_READINGS,
        earlier_total=lambda window: F.sum(value).over(
            window.rowsBetween(-BASELINE_READINGS, -1)
        ),
        earliest=lambda window: F.lag("id", BASELINE_READINGS).over(window),
    )
    is_spike = value.cast("bigint") * BASELINE_READINGS > trailing_sum * SPIKE_FACTOR
    return windowed_df.filter(F.col("earliest").isNotNull() & is_spike).select(
        "id", "location", value, (trailing_sum / BASELINE_READINGS).alias("baseline")
    )


def sensor_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing ids between consecutive readings.

    A failed insert leaves a short gap. A long gap suggests deleted or lost readings.
    """
    current_id = F.col("id")
    previous_id = F.col("previous")
    ids_df = read_table(spark, data_dir, "sensors").select(current_id)
    return (
        with_trailing_window(
            ids_df,
            [],
            ["id"],
            reach=1,
            previous=lambda window: F.lag(current_id).over(window),
        )
        .filter(previous_id + 1 < current_id)
        .select(
            (previous_id + 1).alias("first_missing"),
            (current_id - 1).alias("last_missing"),
            F.try_subtract(current_id - 1, previous_id).alias("missing_ids"),
        )
    )
