"""Alert history: partitioned by batch on ingestion, then compacted into a few files per event day.

Compacted alerts keep their batch id. Readers use it to tell which days of a batch are already
compacted, so they see each alert exactly once even if a compaction was interrupted.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.dates import utc_date
from roadlake.operators.joins import attach
from roadlake.sinks.tables import (
    list_partition_names,
    read_partitioned,
    replacing_partitions,
    archive_version,
)

log = logging.getLogger(__name__)

BY_BATCH, BY_DAY = "alerts", "alerts_by_day"
ALERTS_SCHEMA = (
    "message_id bigint, topic_partition int, received_at timestamp, event_time timestamp,"
    " city string, alert string, severity int"
)
ALERTS_PER_FILE = 1_000_000


class CompactionResult(NamedTuple):
    """Metrics for one compaction run."""

    files_before: int
    files_after: int
    days_rewritten: int


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored alert exactly once, with its ``batch``, ``alert_day`` and ``data_file``."""
    compacted_df = _read_compacted(spark, folder)
    batches = list_partition_names(spark, f"{folder}/{BY_BATCH}")
    return (
        compacted_df.unionByName(_read_pending_alerts(folder, batches, compacted_df))
        if batches
        else compacted_df
    )


def compact_history(
    spark: SparkSession, folder: str, alerts_per_file: int = ALERTS_PER_FILE
) -> CompactionResult:
    """Compact the existing batches into the affected day partitions, then archive the batches.

    Each day gets at most twice the files that ``alerts_per_file`` requires, written by as many tasks.
    """
    batches = list_partition_names(spark, f"{folder}/{BY_BATCH}")
    compacted_df = _read_compacted(spark, folder)
    files_before = len(read_history(spark, folder).inputFiles())
    affected_days = []
    if batches:
        pending_df = _read_pending_alerts(folder, batches, compacted_df)
        affected_days = [
            day for (day,) in pending_df.select("alert_day").distinct().collect()
        ]
        alerts = (
            compacted_df.filter(F.col("alert_day").isin(affected_days))
            .unionByName(pending_df)
            .drop("data_file")
        )
        file_counts = alerts.groupBy("alert_day").agg(
            F.ceil(F.count("*") / alerts_per_file).alias("files")
        )
        with replacing_partitions(spark, f"{folder}/{BY_DAY}") as staging_path:
            (
                attach(
                    alerts, file_counts, ["alert_day"], lookup_rows=len(affected_days)
                )
                .repartition("alert_day", F.pmod(F.xxhash64("message_id"), "files"))
                .drop("files")
                .write.partitionBy("alert_day")
                .option("maxRecordsPerFile", alerts_per_file)
                .parquet(staging_path)
            )
        for name in batches:
            archive_version(
                spark, f"{folder}/{BY_BATCH}/{name}", f"{folder}/{BY_BATCH}"
            )
    result = CompactionResult(
        files_before, len(read_history(spark, folder).inputFiles()), len(affected_days)
    )
    log.info("%d files of alerts became %d; %d days were rewritten", *result)
    return result


def _read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{ALERTS_SCHEMA}, batch bigint, alert_day date"
    return read_partitioned(
        spark, f"{folder}/{BY_DAY}", schema, file_column="data_file"
    )


def _read_pending_alerts(
    folder: str, batches: list[str], compacted_df: DataFrame
) -> DataFrame:
    """Read the alerts in ``batches`` whose (day, batch) pair has not been compacted yet."""
    table_path = f"{folder}/{BY_BATCH}"
    reader = compacted_df.sparkSession.read.schema(f"{ALERTS_SCHEMA}, batch bigint")
    alerts = reader.option("basePath", table_path).parquet(
        *[f"{table_path}/{name}" for name in batches]
    )
    min_batch_id = min(int(name.partition("=")[2]) for name in batches)
    compacted_keys = (
        compacted_df.filter(F.col("batch") >= min_batch_id)
        .select("alert_day", "batch")
        .distinct()
    )
    derived_cols = {
        "alert_day": utc_date(F.col("event_time")),
        "data_file": F.col("_metadata.file_path"),
    }
    return attach(
        alerts.withColumns(derived_cols),
        compacted_keys,
        ["alert_day", "batch"],
        "left_anti",
    )
