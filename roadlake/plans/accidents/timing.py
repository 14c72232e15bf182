"""Hourly patterns and daily trends in accident counts."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.functions.dates import parse_minute_of_day
from roadlake.operators.series import fill_gaps
from roadlake.sources.tables import read_tables
from roadlake.views.accidents import (
    accident_day,
    flag_two_wheeler_accidents,
    two_wheeler_accidents,
)

BASELINE_DAYS = 28
UNUSUAL_FROM, UNUSUAL_FACTOR = 3, 2


def accident_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident count and two-wheeler share for each of the week's 168 hours.

    Commuting and weekend trips show as separate peaks. Monday is day 1 and times are local, as
    recorded. Accidents without a parseable date and time are excluded.
    """
    hour = F.floor(parse_minute_of_day(F.col("hrmn"), colon_optional=True) / 60)
    counts = (
        flag_two_wheeler_accidents(
            *read_tables(spark, data_dir, "accidents", "vehicles")
        )
        .groupBy((F.weekday(accident_day()) * 24 + hour).alias("slot"))
        .agg(
            F.count("*").alias("accidents"),
            F.count_if("has_two_wheeler").alias("two_wheeler_accidents"),
        )
    )
    all_hours = spark.range(7 * 24, numPartitions=1).toDF("slot")
    hour_of_week = F.col("slot")
    return (
        all_hours.join(counts, "slot", "left")
        .fillna(0)
        .select(
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("day_of_week"),
            (hour_of_week % 24).cast("int").alias("hour_of_day"),
            "accidents",
            "two_wheeler_accidents",
            F.try_divide("two_wheeler_accidents", "accidents").alias(
                "two_wheeler_share"
            ),
        )
    )


def accident_daily_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count two-wheeler accidents per department for every day of the year, with moving averages.

    A day is ``unusual`` if its count is at least three and over twice the previous 28 days' mean.
    """
    daily_counts = (
        two_wheeler_accidents(*read_tables(spark, data_dir, "accidents", "vehicles"))
        .filter(F.col("an") == year)
        .groupBy(F.col("dep").alias("department"), accident_day().alias("accident_day"))
        .agg(F.count("*").alias("accidents"))
        .dropna()
    )
    date_spine = F.sequence(
        F.lit(datetime.date(year, 1, 1)), F.lit(datetime.date(year, 12, 31))
    )
    window = Window.partitionBy("department").orderBy("accident_day")
    accidents = F.col("accidents")
    moving_averages = {
        "avg_7d": F.avg(accidents).over(window.rowsBetween(-6, 0)),
        "avg_previous_28d": F.when(
            F.dayofyear("accident_day") > BASELINE_DAYS,
            F.avg(accidents).over(window.rowsBetween(-BASELINE_DAYS, -1)),
        ),
    }
    is_unusual = (accidents >= UNUSUAL_FROM) & (
        accidents > F.col("avg_previous_28d") * UNUSUAL_FACTOR
    )
    return (
        fill_gaps(daily_counts, ["department"], "accident_day", date_spine)
        .withColumns(moving_averages)
        .withColumn("unusual", is_unusual.eqNullSafe(True))
    )
