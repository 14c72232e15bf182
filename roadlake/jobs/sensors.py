"""Transfer sensor readings between the source database and the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import null_if_empty
from roadlake.layout import SENSOR_EXTRACT
from roadlake.operators.ranking import last_per_key
from roadlake.session import cached, materialize, run_concurrently
from roadlake.sinks.tables import (
    read_current_version,
    replace_table,
    replacing,
    resolve_current_path,
)
from roadlake.sources.database import ExternalTable
from roadlake.sources.delimited import CSV_OPTIONS
from roadlake.sources.deliveries import (
    DELIVERY_ORDER,
    get_rejected_lines,
    good_lines,
    sensor_lines,
)
from roadlake.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["sensors"]
COLUMNS = ("id", "location", "value")

# A multiline CSV file is read by a single task, so extracts are split across files.
ROWS_PER_FILE = 2_000_000


def read_source(spark: SparkSession, source: ExternalTable) -> DataFrame:
    """Read the source table with empty locations as null; CSV extracts cannot distinguish them."""
    readings = source.read(spark, SCHEMA, key="id")
    return readings.withColumn("location", null_if_empty(F.col("location")))


def extract(
    spark: SparkSession,
    source: ExternalTable,
    raw: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the raw zone's CSV extract with the full source table, and return its contents."""
    target_path = f"{raw}/{SENSOR_EXTRACT}"
    options = {**CSV_OPTIONS, "lineSep": "\n"}
    with replacing(spark, target_path, outside=raw) as staging_path:
        writer = read_source(spark, source).write
        writer.options(**options, maxRecordsPerFile=rows_per_file).csv(staging_path)
    return spark.read.options(**options, multiLine=True, mode="FAILFAST").csv(
        target_path, SCHEMA
    )


def append_files(files: DataFrame, table: ExternalTable, quarantine_path: str) -> None:
    """Append valid records from landed sensor files to a table, creating it if needed.

    Rejected records are appended to the Parquet table at ``quarantine_path``.
    """
    with cached(sensor_lines(files), fill=True) as lines:
        run_concurrently(
            files.sparkSession,
            partial(table.append, good_lines(lines).select(*COLUMNS)),
            partial(
                get_rejected_lines(lines).hint("rebalance").write.parquet,
                quarantine_path,
                mode="append",
            ),
        )


def write_replica(files: DataFrame, replica_path: str) -> DataFrame:
    """Write the lake's replica from landed extracts, keeping the last record for each id."""
    records = last_per_key(good_lines(sensor_lines(files)), ["id"], DELIVERY_ORDER)
    return replace_table(records.select(*COLUMNS), replica_path)


def find_changes(replica: DataFrame, source: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes needed to make ``replica`` match ``source``."""

    def nest_values(readings: DataFrame, alias: str) -> DataFrame:
        return readings.select("id", F.struct("location", "value").alias(alias))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        nest_values(replica, "old")
        .join(nest_values(source, "new"), "id", "full")
        .filter(~old.eqNullSafe(new))
        .select("id", action.alias("action"), "new.location", "new.value")
    )


def apply_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``replica`` with the changes applied. This operation is idempotent."""
    upserts = changes.filter(F.col("action") != "delete").select(*COLUMNS)
    return replica.join(changes, "id", "left_anti").unionByName(upserts)


def sync_replica(
    spark: SparkSession, source: ExternalTable, replica_path: str
) -> DataFrame:
    """Sync the replica with the source, creating it if needed, and return the changes."""
    current = read_source(spark, source)
    replica = (
        read_current_version(spark, replica_path, SCHEMA)
        if resolve_current_path(spark, replica_path)
        else current.limit(0)
    )
    changes = materialize(find_changes(replica, current))
    replace_table(apply_changes(replica, changes), replica_path)
    return changes
