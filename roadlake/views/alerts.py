"""Sequence patterns in each city's alerts. Skewed cities are split across multiple tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.dates import MINUTE_US
from roadlake.operators.joins import attach
from roadlake.operators.ordered import (
    lowest,
    total,
    with_running_aggregates,
    with_trailing_window,
)
from roadlake.sources.alerts import TOP_SEVERITY

ESCALATION_WINDOW_US = 15 * MINUTE_US
FOLLOW_UP_WINDOW_US = 10 * MINUTE_US


def find_escalations(alerts: DataFrame) -> DataFrame:
    """Find three consecutive event times in a city, within 15 minutes, with rising max severity."""
    max_severity_df = alerts.groupBy("city", "event_time").agg(
        F.max("severity").alias("to_severity")
    )
    lagged_df = with_trailing_window(
        max_severity_df,
        ["city"],
        ["event_time"],
        reach=2,
        started_at=lambda window: F.lag("event_time", 2).over(window),
        from_severity=lambda window: F.lag("to_severity", 2).over(window),
        middle=lambda window: F.lag("to_severity").over(window),
    )
    is_increasing = (F.col("from_severity") < F.col("middle")) & (
        F.col("middle") < F.col("to_severity")
    )
    is_within_window = (
        F.unix_micros("event_time") - F.unix_micros("started_at")
        <= ESCALATION_WINDOW_US
    )
    return lagged_df.filter(is_increasing & is_within_window).select(
        "city",
        "started_at",
        F.col("event_time").alias("ended_at"),
        "from_severity",
        "to_severity",
    )


def count_follow_ups(alerts: DataFrame) -> DataFrame:
    """For each top-severity alert, count the alerts in the same city over the next ten minutes.

    To avoid a range self-join, a running count of later alerts is evaluated at both window
    boundaries. The difference is the number of alerts inside the window.
    """
    timestamped_df = alerts.withColumn("at", F.unix_micros("event_time"))
    time_us = F.col("at")
    is_top_severity = F.col("severity") == TOP_SEVERITY

    # Each top-severity alert also emits a marker at its window end, which is not counted as an alert.
    is_window_end = F.col("closing")
    markers_df = (
        timestamped_df.withColumn(
            "closing", _explode_boundary_flags(F.lit(True), is_top_severity)
        )
        .groupBy(
            "city",
            F.when(is_window_end, time_us + FOLLOW_UP_WINDOW_US)
            .otherwise(time_us)
            .alias("at"),
        )
        .agg(
            F.count_if(~is_window_end).alias("alerts"),
            F.bool_or(is_top_severity & ~is_window_end).alias("opens"),
            F.bool_or(is_window_end).alias("closes"),
        )
    )
    running_totals_df = with_running_aggregates(
        markers_df,
        ["city"],
        [F.desc("at")],
        later=total("alerts"),
        next_at=lowest(F.when(F.col("alerts") > 0, time_us)),
    )
    follow_up_count = F.max("later") - F.min("later")
    windows_df = (
        running_totals_df.withColumn(
            "closing", _explode_boundary_flags(F.col("opens"), F.col("closes"))
        )
        .groupBy(
            "city",
            F.when(is_window_end, time_us - FOLLOW_UP_WINDOW_US)
            .otherwise(time_us)
            .alias("at"),
        )
        .agg(follow_up_count.alias("follow_ups"), F.min("next_at").alias("next_at"))
    )
    first_follow_up = F.when(F.col("follow_ups") > 0, F.timestamp_micros("next_at"))
    return attach(
        timestamped_df.filter(is_top_severity), windows_df, ["city", "at"]
    ).select(
        "message_id",
        "city",
        "event_time",
        "follow_ups",
        first_follow_up.alias("first_follow_up"),
    )


def _explode_boundary_flags(is_start: Column, is_end: Column) -> Column:
    """Emit a row with false if ``is_start`` is true, and a row with true if ``is_end`` is true."""
    return F.explode(
        F.array_compact(F.array(F.when(is_start, False), F.when(is_end, True)))
    )
