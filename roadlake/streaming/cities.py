"""Streaming alert aggregations per city.

All jobs use map-side partial aggregation, so a skewed city with a third of the alerts costs no more
than any other. Late alerts are always counted, and aggregates that grow over time are partitioned
by event day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.cells import normalize_text
from roadlake.functions.dates import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    time_bucket_index,
    utc_date,
)
from roadlake.sources.alerts import SEVERE_FROM, decode_valid_alerts
from roadlake.streaming.runner import (
    LiveJob,
    start_upsert_stream,
    start_incremental_aggregation,
)
from roadlake.views.prices import (
    filter_latest_day,
    price_entries,
    map_towns_to_departments,
    with_department,
)

SESSION_GAP_MINUTES = 10
SURGE_MIN_ALERTS = 5
SURGE_FACTOR = 3
BASELINE_HOURS = 24

ALERT_AGGREGATES = {"alerts": F.sum, "max_severity": F.max}


def hourly_counts(
    messages: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Count alerts per city and UTC hour of event time; a late alert updates its own hour."""
    start_us = time_bucket_index(F.col("event_time"), HOUR_US) * HOUR_US
    alerts = decode_valid_alerts(messages).select(
        "city",
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + HOUR_US).alias("window_end"),
        *_single_alert_measures(),
        _is_severe().cast("long").alias("severe_alerts"),
    )
    day_partition = time_bucket_index(F.col("window_start"), DAY_US)
    aggregates = {**ALERT_AGGREGATES, "severe_alerts": F.sum}
    return start_incremental_aggregation(
        alerts, day_partition, folder, "city_hours", every, **aggregates
    )


def surges(messages: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Detect hours with at least five alerts and over three times the city's prior 24-hour mean."""

    def filter_surges(hourly_df: DataFrame) -> DataFrame:
        baseline_window = (
            Window.partitionBy("city")
            .orderBy(time_bucket_index(F.col("window_start"), HOUR_US))
            .rangeBetween(-BASELINE_HOURS, -1)
        )
        alert_count = F.col("alerts")
        prior_count = F.col("earlier")
        return (
            hourly_df.withColumn(
                "earlier", F.zeroifnull(F.sum(alert_count).over(baseline_window))
            )
            .filter(alert_count >= SURGE_MIN_ALERTS)
            .filter(alert_count * BASELINE_HOURS > prior_count * SURGE_FACTOR)
            .select(
                "city",
                "window_start",
                alert_count,
                (prior_count / BASELINE_HOURS).alias("baseline"),
            )
        )

    return hourly_counts(messages, folder, every).viewed_as(filter_surges)


def city_state(messages: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain each city's running totals and latest alert, by event time rather than arrival."""
    state = (
        decode_valid_alerts(messages)
        .groupBy("city")
        .agg(
            F.max(F.struct("event_time", "message_id", "severity")).alias("last"),
            F.count("*").alias("alerts"),
            F.avg("severity").alias("avg_severity"),
            F.max(F.when(_is_severe(), F.col("event_time"))).alias("last_severe_time"),
        )
        .select(
            "city",
            F.col("last.event_time").alias("last_event_time"),
            F.col("last.severity").alias("last_severity"),
            F.col("last.message_id").alias("last_message_id"),
            "alerts",
            "avg_severity",
            "last_severe_time",
        )
    )
    return start_upsert_stream(state, ["city"], folder, "city_state", every)


def incidents(messages: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Sessionize each city's alerts into incidents separated by gaps of more than ten minutes.

    The stream pre-aggregates ten-minute slots, which are too short to contain a session gap.
    Adjacent slots are merged on read, so a late alert can merge two incidents without retractions.
    """
    session_gap_us = SESSION_GAP_MINUTES * MINUTE_US
    alerts = decode_valid_alerts(messages).select(
        "city",
        time_bucket_index(F.col("event_time"), session_gap_us).alias("slot"),
        *[F.col("event_time").alias(name) for name in ("first_alert", "last_alert")],
        *_single_alert_measures(),
    )
    aggregates = {"first_alert": F.min, "last_alert": F.max, **ALERT_AGGREGATES}

    def sessionize(slots_df: DataFrame) -> DataFrame:
        city_window = Window.partitionBy("city").orderBy("slot")
        gap_us = F.unix_micros("first_alert") - F.unix_micros(
            F.lag("last_alert").over(city_window)
        )
        return (
            slots_df.withColumn("opens", gap_us > session_gap_us)
            .withColumn("incident", F.count_if("opens").over(city_window))
            .groupBy("city", "incident")
            .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
            .drop("incident")
        )

    day_partition = time_bucket_index(F.col("first_alert"), DAY_US)
    return start_incremental_aggregation(
        alerts, day_partition, folder, "city_slots", every, **aggregates
    ).viewed_as(sessionize)


def department_days(
    messages: DataFrame, stations: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Count alerts per department and UTC day, with the department's latest mean fuel price.

    The stream aggregates per town. Departments and prices are joined from ``stations`` on read, so
    a skewed city contributes only one row per day to the join, and a town's past alerts are
    attributed to its department once it gains a station.
    """
    keys = {
        "town": normalize_text(F.col("city")),
        "alert_day": utc_date(F.col("event_time")),
    }
    alerts = (
        decode_valid_alerts(messages)
        .withColumns(keys)
        .select(*keys, *_single_alert_measures())
    )

    def aggregate_by_department(town_days_df: DataFrame) -> DataFrame:
        prices = (
            price_entries(
                with_department(filter_latest_day(stations)).dropDuplicates(
                    ["station_id"]
                )
            )
            .groupBy("department")
            .agg(F.avg("price").alias("avg_fuel_price"))
        )
        return (
            town_days_df.join(map_towns_to_departments(stations), "town", "left")
            .groupBy("department", "alert_day")
            .agg(
                F.sum("alerts").alias("alerts"),
                F.max("max_severity").alias("max_severity"),
            )
            .join(prices, "department", "left")
        )

    day_partition = F.unix_date("alert_day")
    return start_incremental_aggregation(
        alerts, day_partition, folder, "town_days", every, **ALERT_AGGREGATES
    ).viewed_as(aggregate_by_department)


def _is_severe() -> Column:
    return F.col("severity") >= SEVERE_FROM


def _single_alert_measures() -> list[Column]:
    return [
        F.lit(1).cast("long").alias("alerts"),
        F.col("severity").alias("max_severity"),
    ]
