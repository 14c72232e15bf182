"""Sensor ingestion jobs, using the ``sensors`` table in place of the source database."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs import sensors
from roadlake.layout import quarantine
from roadlake.session import new_scratch_path
from roadlake.sinks.tables import read_current_version
from roadlake.sources.database import parquet_table
from roadlake.sources.tables import read_for_parsing, table_path


def extract_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full sensor table to CSV and return the extracted rows.

    Commas, quotes, newlines and surrounding spaces are preserved. An empty location is read back
    as null.
    """
    source = parquet_table(table_path(data_dir, "sensors"))
    return sensors.extract(spark, source, new_scratch_path(spark, "raw"))


def sensor_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed sensor files to a new table and return its contents.

    The load is append-only, so duplicate ids are kept. Records that do not match the schema are
    quarantined.
    """
    zone_path = new_scratch_path(spark, "sensors")
    target_path = f"{zone_path}/readings"
    files_df = read_for_parsing(spark, data_dir, "raw_files")
    sensors.append_files(
        files_df, parquet_table(target_path), quarantine(zone_path, "sensor_lines")
    )
    return read_current_version(spark, target_path, sensors.SCHEMA)


def sensor_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the lake's stale replica and return the inserts, updates and deletes applied.

    The source has no change log, so changes are detected by diffing source and replica on id.
    """
    replica_path = f"{new_scratch_path(spark, 'sensors')}/readings"
    sensors.write_replica(read_for_parsing(spark, data_dir, "raw_files"), replica_path)
    return sensors.sync_replica(
        spark, parquet_table(table_path(data_dir, "sensors")), replica_path
    )
