"""Append-only sliding-window aggregates of on-time alerts.

A watermark would close windows based on the latest alert from any topic partition and silently drop
alerts still pending in another partition or a later file. Instead, micro-batches only aggregate
five-minute slots, and windows are closed in a separate step once no more input can affect them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.dates import DAY_US, MINUTE_US, time_bucket_index
from roadlake.session import cached, run_concurrently
from roadlake.sinks.tables import list_partition_names
from roadlake.sources.alerts import decode_valid_alerts
from roadlake.streaming.runner import LiveJob, start
from roadlake.streaming.tables import AppendTable, LiveTable, merge_totals_by_key

ALLOWED_LATENESS_US = 10 * MINUTE_US
SLOT_US = 5 * MINUTE_US
SLOTS_PER_WINDOW = 3
SLOTS_PER_DAY = DAY_US // SLOT_US

SLOTS_SCHEMA = (
    "city string, slot bigint, alerts bigint, severity_total bigint, max_severity int"
)
PROGRESS_SCHEMA = "topic_partition int, received_us bigint, on_time_us bigint"
WINDOWS_SCHEMA = "city string, window_start timestamp, alerts bigint, avg_severity double, max_severity int"


class _ClosedWindowTable:
    """Table of closed windows. Each ``close`` appends a batch whose ID is its exclusive end slot."""

    def __init__(self, spark: SparkSession, path: str, slots_table: LiveTable):
        self._spark = spark
        self._path = path
        self._slots = slots_table

    def closed_until(self) -> int:
        """Return the exclusive end slot of the last closed window, or 0 if there is none."""
        # An interrupted write can leave the latest day partition empty.
        for day in self._numbers(self._path)[::-1]:
            if batch_ids := self._numbers(f"{self._path}/day={day}"):
                return batch_ids[-1]
        return 0

    def _numbers(self, folder: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in list_partition_names(self._spark, folder)
        )

    def close(self, progress_us: int | None) -> None:
        """Write the windows that no on-time alert received at or after ``progress_us`` can affect."""
        previous_end = self.closed_until()
        new_end = ((progress_us or 0) - ALLOWED_LATENESS_US) // SLOT_US
        if new_end <= previous_end:
            return
        days_df = self._spark.range(
            previous_end - SLOTS_PER_WINDOW, new_end + SLOTS_PER_DAY, SLOTS_PER_DAY
        ).toDF("slot")
        end_slots = F.explode(
            F.sequence(F.col("slot") + 1, F.col("slot") + SLOTS_PER_WINDOW)
        )
        window_start = F.timestamp_micros((F.col("end") - SLOTS_PER_WINDOW) * SLOT_US)
        windows_df = (
            self._slots.read(around=days_df if previous_end else None)
            .withColumn("end", end_slots)
            .filter(F.col("end").between(previous_end + 1, new_end))
            .groupBy("city", window_start.alias("window_start"))
            .agg(
                F.sum("alerts").alias("alerts"),
                (F.sum("severity_total") / F.sum("alerts")).alias("avg_severity"),
                F.max("max_severity").alias("max_severity"),
            )
        )
        day_path = f"{self._path}/day={new_end // SLOTS_PER_DAY}"
        AppendTable(self._spark, day_path, WINDOWS_SCHEMA).append(windows_df, new_end)

    def read(self) -> DataFrame:
        """Read all closed windows."""
        return AppendTable(self._spark, self._path, WINDOWS_SCHEMA).read().drop("day")


def closed_windows(
    messages: DataFrame,
    folder: str,
    every: str | None = None,
    topic_partitions: int = 1,
) -> LiveJob:
    """Append each city's 15-minute sliding windows once, when no on-time alert can affect them.

    An alert is on time if it reaches the broker within ten minutes of its event time. A window can
    close once there is an on-time alert with an event time at least ten minutes past its end. It is
    closed after the backlog is processed or, in a long-running job, when all topic partitions have
    passed that time. At least ``topic_partitions`` partitions must have been seen in that case.

    Other alerts go to ``untimely_alerts`` as ``early`` or ``late``. An on-time alert read after one
    of its windows was written also goes there, as ``window_closed``, but still counts in its open
    windows.
    """
    spark = messages.sparkSession
    is_on_time = F.col("reason").isNull()
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    reason = F.when(delay_us < 0, "early").when(delay_us > ALLOWED_LATENESS_US, "late")
    alerts = decode_valid_alerts(messages).withColumn("reason", reason)

    merge_slots = merge_totals_by_key(
        ["city", "slot"], alerts=F.sum, severity_total=F.sum, max_severity=F.max
    )
    merge_progress = merge_totals_by_key(
        ["topic_partition"], received_us=F.max, on_time_us=F.max
    )
    slots_table = LiveTable(
        spark,
        f"{folder}/slots",
        SLOTS_SCHEMA,
        F.floor(F.col("slot") / SLOTS_PER_DAY),
        merge_slots,
    )
    progress_table = LiveTable(
        spark, f"{folder}/progress", PROGRESS_SCHEMA, merge=merge_progress
    )
    untimely_table = AppendTable(spark, f"{folder}/untimely_alerts", alerts.schema)
    windows_table = _ClosedWindowTable(spark, f"{folder}/closed_windows", slots_table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = time_bucket_index(F.col("event_time"), SLOT_US)
        slot_totals_df = (
            batch_df.filter(is_on_time)
            .groupBy("city", slot.alias("slot"))
            .agg(
                F.count("*").alias("alerts"),
                F.sum("severity").alias("severity_total"),
                F.max("severity").alias("max_severity"),
            )
        )
        progress_df = batch_df.groupBy("topic_partition").agg(
            F.max(F.unix_micros("received_at")).alias("received_us"),
            F.max(F.when(is_on_time, F.unix_micros("event_time"))).alias("on_time_us"),
        )
        closed_reason = F.when(slot < windows_table.closed_until(), "window_closed")
        untimely_df = batch_df.withColumn(
            "reason", F.coalesce("reason", closed_reason)
        ).filter(~is_on_time)
        with cached(batch_df, fill=True):
            run_concurrently(
                batch_df.sparkSession,
                lambda: slots_table.add(slot_totals_df, batch_id),
                lambda: progress_table.add(progress_df, batch_id),
                lambda: untimely_table.append(untimely_df.hint("rebalance"), batch_id),
            )
        if every:
            progress_us = F.least(
                F.min("received_us"), F.zeroifnull(F.max("on_time_us"))
            )
            all_partitions_seen = F.count("*") >= topic_partitions
            windows_table.close(
                progress_table.read()
                .agg(F.when(all_partitions_seen, progress_us))
                .first()[0]
            )

    def close_backlog_windows() -> None:
        windows_table.close(progress_table.read().agg(F.max("on_time_us")).first()[0])

    query = start(
        alerts.writeStream.foreachBatch(process_batch), folder, "closed_windows", every
    )
    return LiveJob(
        [query], windows_table.read, None if every else close_backlog_windows
    )
