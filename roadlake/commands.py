"""CLI command handlers. Each one calls a job with its inputs and lake paths.

The function name is the command name, and the parameters after ``spark`` are its CLI arguments.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from roadlake.errors import LakeError, MissingInputError
from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.jobs import (
    accident_tables,
    alert_history,
    combining,
    downloads,
    formatting,
    indexing,
    landing,
    price_tables,
    road_users,
    sensors,
    stations,
)
from roadlake.jobs.refresh import refresh_lake
from roadlake.jobs.upload import upload_tree
from roadlake.layout import (
    ACCIDENT_FOLDER,
    CHARACTERISTICS_FILE,
    FUEL_FOLDER,
    SENSOR_FOLDER,
    Lake,
    quarantine,
)
from roadlake.plans.definitions import discover_queries
from roadlake.sinks.search import BULK_BYTES
from roadlake.sinks.tables import replace_table, resolve_current_path
from roadlake.sources.alerts import read_topic
from roadlake.sources.archives import ARCHIVE_SUFFIX
from roadlake.sources.database import ExternalTable
from roadlake.sources.deliveries import RawFolder
from roadlake.sources.file_tree import read_tree
from roadlake.sources.tables import read_table, read_tables, stream_table
from roadlake.storage import get_file_store
from roadlake.streaming import cities, closing, departments, sequences, topic

# Maps each streaming job name to its entry point and input tables.
STREAMS = {
    "ingest": (topic.ingest_alerts, ["alert_messages"]),
    "deduplicate": (topic.deduplicate_alerts, ["alert_messages"]),
    "hourly-counts": (cities.hourly_counts, ["alert_messages"]),
    "surges": (cities.surges, ["alert_messages"]),
    "city-state": (cities.city_state, ["alert_messages"]),
    "closed-windows": (closing.closed_windows, ["alert_messages"]),
    "incidents": (cities.incidents, ["alert_messages"]),
    "department-days": (cities.department_days, ["alert_messages", "fuel_stations"]),
    "escalations": (sequences.escalations, ["alert_messages"]),
    "follow-ups": (sequences.follow_ups, ["alert_messages"]),
    "snapshot-means": (departments.snapshot_means, ["fuel_files"]),
    "risk-categories": (departments.risk_categories, ["accidents", "vehicles"]),
}


def land_accidents(
    spark: SparkSession, lake: Lake, year: int = DEFAULT_YEAR
) -> DataFrame:
    """List the four accident files to download for a year, from the landed catalogue response."""
    return downloads.land_accident_year(spark, lake, year)


def land_prices(
    spark: SparkSession, lake: Lake, arrivals: str, day: datetime.date | None = None
) -> DataFrame:
    """Validate the downloaded price feed archive and extract it into a dated folder."""
    return downloads.land_price_snapshot(
        spark, lake, arrivals, day or datetime.date.today()
    )


def unpack(spark: SparkSession, lake: Lake) -> DataFrame:
    """Extract every fuel archive in the raw zone in place."""
    archives = _read_raw_files(spark, lake, FUEL_FOLDER, ARCHIVE_SUFFIX)
    return landing.unpack_fuel_archives(archives, lake.raw, lake.landing, in_place=True)


def format_tables(
    spark: SparkSession,
    lake: Lake,
    year: int = DEFAULT_YEAR,
    snapshot: str | None = None,
) -> None:
    """Build the formatted accident and fuel tables from the raw zone."""
    formatting.format_raw_zone(spark, lake.raw, lake.formatted, year, snapshot)


def format_road_users(
    spark: SparkSession, lake: Lake, year: int | None = None
) -> DataFrame:
    """Build the road users table for all landed years, or rebuild a single year."""
    return road_users.format_road_users(
        RawFolder(spark, lake.raw), lake.formatted, year
    )


def format_stations(spark: SparkSession, lake: Lake, tables: str) -> DataFrame:
    """Build the fuel station table from all snapshots."""
    return stations.format_stations(
        read_table(spark, tables, "fuel_files"), lake.formatted
    ).table


def combine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build the usage outputs: accident totals joined with the mean fuel price per department."""
    return combining.combine_departments(spark, lake.formatted, lake.usage)


def index(
    spark: SparkSession, lake: Lake, destination: ExternalTable | None = None
) -> DataFrame:
    """Rebuild the department search documents from the usage output."""
    return indexing.index_risk_documents(
        spark, lake.usage, lake.risk_index, destination
    )


def deliver(
    spark: SparkSession,
    lake: Lake,
    tables: str,
    destination: ExternalTable,
    bulk_bytes: int = BULK_BYTES,
) -> None:
    """Rebuild both search indexes and overwrite them on a search server or any other sink."""
    inputs = read_tables(
        spark, tables, "accidents", "vehicles", "road_users", "road_places"
    )
    risk_docs = indexing.build_department_documents(spark, lake.usage)
    accident_docs = indexing.build_accident_documents(*inputs)
    indexing.publish_indexes(
        risk_docs, accident_docs, lake.search, destination, bulk_bytes
    )


def refresh(spark: SparkSession, lake: Lake, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the unpack, format, combine and index steps, resuming an interrupted run."""
    return refresh_lake(spark, lake.root, year)


def upload(
    spark: SparkSession,
    lake: Lake,
    bucket: str,
    store: dict | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Copy the raw zone files to a bucket."""
    stores = get_file_store(spark, lake.raw), get_file_store(spark, bucket, store)
    return upload_tree(spark, *stores, f"{lake.landing}/uploads", changed_only)


def extract_sensors(
    spark: SparkSession, lake: Lake, database: ExternalTable
) -> DataFrame:
    """Extract the sensor table from a database to the raw zone as CSV."""
    return sensors.extract(spark, database, lake.raw)


def load_sensors(spark: SparkSession, lake: Lake, database: ExternalTable) -> None:
    """Append the sensor files delivered to the raw zone to a database table."""
    files = _read_raw_files(spark, lake, SENSOR_FOLDER, ".csv")
    sensors.append_files(files, database, quarantine(lake.landing, "sensor_lines"))


def sync_sensors(spark: SparkSession, lake: Lake, database: ExternalTable) -> DataFrame:
    """Sync the lake's sensor table from a database and show the changes."""
    return sensors.sync_replica(spark, database, f"{lake.formatted}/sensors")


def merge_corrections(
    spark: SparkSession, lake: Lake, tables: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Upsert corrections from the raw zone into the lake's copy of the accident table."""
    table_path = f"{lake.formatted}/accidents_corrected"
    if resolve_current_path(spark, table_path) is None:
        accident_tables.init_corrected_table(
            read_table(spark, tables, "accidents"), table_path
        )
    files = _read_raw_files(
        spark, lake, f"{ACCIDENT_FOLDER}/{year}", CHARACTERISTICS_FILE
    )
    accident_tables.merge_corrections(
        files, table_path, quarantine(lake.formatted, "corrections"), year
    )
    return accident_tables.read_corrected(spark, table_path)


def validate_accidents(
    spark: SparkSession, lake: Lake, tables: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Split the accidents into valid and quarantine tables, and show the quarantined rows."""
    accidents = read_table(spark, tables, "accidents")
    _, rejected_df = accident_tables.validate(accidents, lake.formatted, year)
    return rejected_df


def index_accidents(spark: SparkSession, lake: Lake, tables: str) -> DataFrame:
    """Rebuild the search documents for individual accidents."""
    inputs = read_tables(
        spark, tables, "accidents", "vehicles", "road_users", "road_places"
    )
    return indexing.index_accident_documents(*inputs, lake.accident_index)


def merge_prices(spark: SparkSession, lake: Lake, tables: str) -> DataFrame:
    """Upsert station snapshots into the lake's current prices table."""
    stations = read_table(spark, tables, "fuel_stations")
    return price_tables.upsert_current_prices(
        stations, f"{lake.formatted}/current_prices"
    )


def publish(
    spark: SparkSession,
    tables: str,
    folder: str,
    kafka: dict | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish pending accident reports from the outbox to the alert topic."""
    reports = stream_table(spark, tables, "alert_outbox")
    return topic.publish_alerts(reports, folder, every, kafka).finish()


def stream(
    spark: SparkSession,
    job: str,
    folder: str,
    tables: str | None = None,
    kafka: dict | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    topic_partitions: int = 1,
) -> DataFrame:
    """Run a streaming job once on the new data since its last run, or keep it running."""

    def read_source(name: str) -> DataFrame:
        if name == "alert_messages" and kafka:
            return read_topic(spark, kafka)
        if tables is None:
            raise MissingInputError(
                f"the job reads {name}; give its folder with --tables"
            )
        if name == "fuel_stations":
            return read_table(spark, tables, name)
        return stream_table(spark, tables, name, batch_bytes)

    start_job, table_names = STREAMS[job]
    options = (
        {"topic_partitions": topic_partitions}
        if start_job is closing.closed_windows
        else {}
    )
    return start_job(*map(read_source, table_names), folder, every, **options).finish()


def compact_alerts(
    spark: SparkSession,
    folder: str,
    alerts_per_file: int = alert_history.ALERTS_PER_FILE,
) -> None:
    """Compact the ingest stream's micro-batch output into a few files per event day."""
    alert_history.compact_history(spark, folder, alerts_per_file)


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a folder of raw tables."""
    queries = discover_queries()
    if name not in queries:
        raise LakeError(f"there is no query named {name}")
    result = getattr(queries[name], "strict", queries[name])(spark, tables)
    return replace_table(result, output) if output else result


def _read_raw_files(
    spark: SparkSession, lake: Lake, folder: str, suffix: str
) -> DataFrame:
    return read_tree(spark, get_file_store(spark, lake.raw), folder, suffix)


COMMANDS = (
    land_accidents,
    land_prices,
    unpack,
    format_tables,
    format_road_users,
    format_stations,
    combine,
    index,
    deliver,
    refresh,
    upload,
    extract_sensors,
    load_sensors,
    sync_sensors,
    merge_corrections,
    validate_accidents,
    index_accidents,
    merge_prices,
    publish,
    stream,
    compact_alerts,
    query,
)
