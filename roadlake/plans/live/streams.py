"""Entry points that stream the input tables through each job and return its final result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.jobs.alert_history import BY_BATCH, compact_history, read_history
from roadlake.session import new_scratch_path
from roadlake.sources.alerts import decode_trusted_messages, decode_valid_alerts
from roadlake.sources.tables import read_for_parsing, read_table, stream_table
from roadlake.streaming import cities, closing, departments, sequences, topic
from roadlake.streaming.runner import LiveJob


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending outbox reports and return the decoded messages.

    Reports without a time, a city or a severity from 1 to 5 are rejected.
    """
    reports = stream_table(spark, data_dir, "alert_outbox")
    return decode_trusted_messages(_run(topic.publish_alerts, reports))


def alert_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return each message's decoded fields or quarantine reason.

    No messages are dropped: late and duplicate alerts are also stored.
    """
    ingested = _run(topic.ingest_alerts, _read_message_stream(spark, data_dir))
    return ingested.select(
        "message_id", "status", "event_time", "city", "alert", "severity"
    )


def compact_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the alert history into daily files and return each alert with its day and file.

    The history is first written in the streaming sink's layout, using one batch per topic partition
    so that each batch spans all days. Late and duplicate alerts are retained.
    """
    history_dir = new_scratch_path(spark, "history")
    alerts = decode_valid_alerts(read_for_parsing(spark, data_dir, "alert_messages"))
    batches = alerts.withColumn("batch", F.col("topic_partition"))
    batches.write.partitionBy("batch").parquet(f"{history_dir}/{BY_BATCH}")
    compact_history(spark, history_dir)
    return read_history(spark, history_dir).drop(
        "topic_partition", "received_at", "batch"
    )


def alert_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts, keeping the ID of one source message for each.

    Producers may resend messages. Duplicates are identified by event time, city and severity,
    regardless of JSON formatting.
    """
    return _run(topic.deduplicate_alerts, _read_message_stream(spark, data_dir))


def alert_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count and maximum severity per city and hour.

    Windows use UTC event time, so an alert that arrives days late is still counted in its original
    hour.
    """
    return _run(cities.hourly_counts, _read_message_stream(spark, data_dir))


def alert_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly surges in each city's alert count.

    A surge has at least five alerts and more than three times the hourly mean of the preceding
    24 hours, including hours with no alerts.
    """
    return _run(cities.surges, _read_message_stream(spark, data_dir))


def alert_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest alert and running totals.

    Alerts are ordered by event time, so a late-arriving alert never overwrites a newer one.
    """
    return _run(cities.city_state, _read_message_stream(spark, data_dir))


def alert_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized 15-minute sliding windows of each city's on-time alerts.

    Intended for append-only consumers. A window is finalized once an alert arrives with an event
    time ten minutes past the window's end.
    """
    return _run(closing.closed_windows, _read_message_stream(spark, data_dir))


def alert_incident_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's alerts into incidents, with a maximum gap of ten minutes.

    One crash triggers several alerts, so incidents are the more useful metric. A late alert may
    merge two sessions.
    """
    return _run(cities.incidents, _read_message_stream(spark, data_dir))


def alert_department_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per department and day, enriched with the department's latest fuel price.

    Alerts only specify a city, which is mapped to the most common department among its stations.
    Unknown cities are grouped under a null department.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    return _run(cities.department_days, _read_message_stream(spark, data_dir), stations)


def alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive alerts of increasing severity in a city within 15 minutes.

    This pattern indicates a worsening incident. Alerts with the same event time count as one, using
    their maximum severity.
    """
    return _run(sequences.escalations, _read_message_stream(spark, data_dir))


def alert_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each maximum-severity alert to its follow-up alerts within ten minutes.

    Serious accidents are rarely reported only once, so an alert with no follow-up from the same
    city may be a false positive.
    """
    return _run(sequences.follow_ups, _read_message_stream(spark, data_dir))


def fuel_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean price per dated snapshot and department as files arrive.

    Unlike the format job, this does not need a complete snapshot: a late-arriving file updates the
    means for its snapshot date.
    """
    files = read_for_parsing(spark, data_dir, "fuel_files", streaming=True)
    return _run(departments.snapshot_means, files)


def live_risk_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute department accident totals and risk categories from the accident and vehicle streams.

    An accident and its vehicles may arrive in any order and with any delay. The totals match those
    in the usage table.
    """
    streams = [
        stream_table(spark, data_dir, name) for name in ("accidents", "vehicles")
    ]
    return _run(departments.risk_categories, *streams)


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "alert_messages", streaming=True)


def _run(job: Callable[..., LiveJob], *inputs: DataFrame) -> DataFrame:
    return job(*inputs, new_scratch_path(inputs[0].sparkSession, job.__name__)).finish()
