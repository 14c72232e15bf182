"""Batch reports on the alert topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.cells import normalize_text
from roadlake.functions.dates import (
    MINUTE_US,
    parse_minute_of_day,
    time_bucket_index,
    utc_date,
    make_utc_timestamp,
)
from roadlake.operators.joins import attach
from roadlake.operators.ordered import highest, with_running_aggregates
from roadlake.session import cached
from roadlake.sources.alerts import decode_valid_alerts
from roadlake.sources.tables import read_for_parsing, read_tables
from roadlake.views.accidents import accident_day, distinct_accidents
from roadlake.views.prices import map_towns_to_departments

MATCH_WINDOW_MINUTES = 30


def alert_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure alert lateness per topic partition and arrival day to help choose a watermark.

    Lateness is how far an alert's event time lags the maximum event time received before it.
    """
    keys = ["topic_partition"]
    order_cols = ["received_at", "message_id"]
    messages = read_for_parsing(spark, data_dir, "alert_messages")
    with cached(
        decode_valid_alerts(messages).select(*keys, *order_cols, "event_time")
    ) as alerts:
        with_running_max = with_running_aggregates(
            alerts, keys, order_cols, newest=highest("event_time")
        )
    lateness_us = F.greatest(
        F.unix_micros("newest") - F.unix_micros("event_time"), F.lit(0)
    )
    return with_running_max.groupBy(
        *keys, utc_date(F.col("received_at")).alias("arrival_day")
    ).agg(
        F.count("*").alias("alerts"),
        F.count_if(lateness_us > 0).alias("out_of_order"),
        F.count_if(lateness_us > 10 * MINUTE_US).alias("beyond_10_minutes"),
        F.count_if(F.col("received_at") < F.col("event_time")).alias("ahead_of_clock"),
        F.max(lateness_us).alias("max_disorder_us"),
    )


def alert_accident_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accident to the first alert in its department within the next 30 minutes.

    Accident times have minute precision, so only the first alert of each minute is a candidate.
    Exploding each candidate over the minutes it matches turns the as-of join into an equi-join.
    """
    accidents, stations = read_tables(spark, data_dir, "accidents", "fuel_stations")
    minute = F.col("minute")
    first_alerts = (
        decode_valid_alerts(read_for_parsing(spark, data_dir, "alert_messages"))
        .groupBy(
            normalize_text(F.col("city")).alias("town"),
            time_bucket_index(F.col("event_time"), MINUTE_US).alias("minute"),
        )
        .agg(F.min(F.struct("event_time", "message_id", "severity")).alias("first"))
        .transform(attach, map_towns_to_departments(stations), ["town"])
        .groupBy("department", minute)
        .agg(F.min("first").alias("first"))
    )
    minute_after_prev = (
        F.lag(minute).over(Window.partitionBy("department").orderBy(minute)) + 1
    )
    alert_lookup = (
        first_alerts.withColumn(
            "since", F.greatest(minute_after_prev, minute - MATCH_WINDOW_MINUTES)
        )
        .withColumn("minute", F.explode(F.sequence("since", minute)))
        .filter(
            F.unix_micros("first.event_time")
            <= (minute + MATCH_WINDOW_MINUTES) * MINUTE_US
        )
        .withColumn("accident_time", F.timestamp_micros(minute * MINUTE_US))
    )
    accident_times = distinct_accidents(accidents).select(
        "num_acc",
        F.col("dep").alias("department"),
        make_utc_timestamp(accident_day(), parse_minute_of_day(F.col("hrmn"))).alias(
            "accident_time"
        ),
    )
    matched = attach(accident_times, alert_lookup, ["department", "accident_time"])
    return matched.select(
        "num_acc",
        "accident_time",
        "first.message_id",
        "first.event_time",
        "first.severity",
    )
