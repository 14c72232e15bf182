"""Streaming jobs that publish to and ingest from the alert topic."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.dates import DAY_US, time_bucket_index
from roadlake.jobs.alert_history import ALERTS_SCHEMA, BY_BATCH, read_history
from roadlake.session import cached, run_concurrently
from roadlake.sources.alerts import (
    TOPIC,
    decode_messages,
    encode_alert,
    is_valid_severity,
    decode_valid_alerts,
)
from roadlake.streaming.runner import LiveJob, append_to_folder, start
from roadlake.streaming.tables import AppendTable, LiveTable


def publish_alerts(
    reports: DataFrame,
    folder: str,
    every: str | None = None,
    kafka: Mapping[str, str] | None = None,
) -> LiveJob:
    """Publish valid reports as keyless JSON messages and write the rest to ``invalid_reports``.

    With ``kafka`` options, messages go to the broker at least once, as a batch may be resent after
    a restart. Otherwise they are written exactly once as text lines in a directory named after the
    topic. The job's result is the ``payload`` of every published message.
    """
    rejection_reason = (
        F.when(F.col("reported_at").isNull(), "no_time")
        .when(F.col("city").isNull() | (F.col("city") == ""), "no_city")
        .when(~is_valid_severity(F.col("severity")), "bad_severity")
    )
    message = encode_alert(F.col("reported_at"), F.col("city"), F.col("severity"))
    messages = reports.filter(rejection_reason.isNull()).select(message.alias("value"))
    if kafka:
        topic = kafka.get("topic", TOPIC)
        sink_format, options = "kafka", {**kafka, "topic": topic, "subscribe": topic}
    else:
        sink_format, options = "text", {"path": f"{folder}/{TOPIC}"}

    def read_published() -> DataFrame:
        records = (
            reports.sparkSession.read.format(sink_format).options(**options).load()
        )
        return records.select(F.col("value").cast("string").alias("payload"))

    invalid_df = reports.filter(rejection_reason.isNotNull()).withColumn(
        "reason", rejection_reason
    )
    queries = [
        start(
            messages.writeStream.format(sink_format).options(**options),
            folder,
            TOPIC,
            every,
        ),
        append_to_folder(invalid_df, folder, "invalid_reports", every),
    ]
    return LiveJob(queries, read_published)


def ingest_alerts(
    messages: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Append decoded alerts to ``alerts`` and raw invalid messages to ``quarantine``.

    The job's result is the union of both tables, distinguished by ``status``. It includes the
    alerts that ``compact_history`` has moved to day partitions.
    """
    spark = messages.sparkSession
    is_valid = F.col("status") == "ok"
    decoded_df = decode_messages(messages).withColumn(
        "payload", F.when(~is_valid, F.col("payload"))
    )

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(is_valid).drop("status", "payload")

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter(~is_valid).select(*messages.columns, "status")

    alerts_table = AppendTable(spark, f"{folder}/{BY_BATCH}", ALERTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{folder}/quarantine", select_invalid(decoded_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, fill=True):
            run_concurrently(
                batch_df.sparkSession,
                partial(alerts_table.append, select_valid(batch_df), batch_id),
                partial(
                    quarantine_table.append,
                    select_invalid(batch_df).hint("rebalance"),
                    batch_id,
                ),
            )

    def read_ingested() -> DataFrame:
        history_df = read_history(spark, folder).select(
            *select_valid(decoded_df).columns
        )
        history_df = history_df.withColumn("status", F.lit("ok"))
        return history_df.unionByName(quarantine_table.read(), allowMissingColumns=True)

    return LiveJob(
        [
            start(
                decoded_df.writeStream.foreachBatch(process_batch),
                folder,
                "alerts",
                every,
            )
        ],
        read_ingested,
    )


def deduplicate_alerts(
    messages: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Append each distinct alert to ``distinct_alerts`` once, however late its duplicates arrive.

    ``dropDuplicates`` without a watermark would hold every alert ever seen in the state store and
    shuffle all duplicates of an alert to a single task. Instead, the output table serves as state:
    each batch is deduplicated with a partial aggregation and then anti-joined against the stored
    alerts for its event days.
    """
    dedup_keys = ["event_us", "city", "severity"]
    alert_columns = ["event_time", "city", "severity"]
    alerts = decode_valid_alerts(messages).select(
        F.unix_micros("event_time").alias("event_us"), *alert_columns, "message_id"
    )
    day_partition = time_bucket_index(F.col("event_time"), DAY_US)
    table = LiveTable(
        messages.sparkSession, f"{folder}/distinct_alerts", alerts.schema, day_partition
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.groupBy("event_us", *alert_columns).agg(
            F.min("message_id").alias("message_id")
        )
        if batch_id == 0:
            table.add(deduped_df, batch_id)
            return
        with cached(deduped_df):
            min_event_us, max_event_us = deduped_df.agg(
                F.min("event_us"), F.max("event_us")
            ).first()
            existing_df = table.read(batch_id, around=deduped_df).filter(
                F.col("event_us").between(min_event_us, max_event_us)
            )
            table.add(deduped_df.join(existing_df, dedup_keys, "left_anti"), batch_id)

    query = start(
        alerts.writeStream.foreachBatch(process_batch), folder, "distinct_alerts", every
    )
    return LiveJob([query], lambda: table.read().drop("event_us"))
