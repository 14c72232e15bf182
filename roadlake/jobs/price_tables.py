"""Maintain the price record, current price and price history tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.session import cached, run_concurrently
from roadlake.sinks.tables import (
    safe_partition_value,
    list_partition_names,
    read_partitioned,
    read_current_version,
    replace_table,
    replacing_partitions,
    resolve_current_path,
)
from roadlake.sources.price_feed import parse_files, price_records
from roadlake.views.prices import price_entries, quote_history_window, quotes

RECORDS_SCHEMA = "file_id bigint, folder string, station string, department string, fuel string, price double"


def load_price_records(files: DataFrame, table_path: str, load_log_path: str) -> None:
    """Load price records from XML files, overwriting only the partitions for those files' folders.

    The partition column is ``snapshot``. Each file's ``status`` is written to ``load_log_path``.
    """
    spark = files.sparkSession
    parsed = parse_files(files).select("file_id", "folder", "status", "records")

    def write_by_folder(df: DataFrame, path: str) -> None:
        keyed = df.withColumn("snapshot", safe_partition_value(F.col("folder")))
        keyed.hint("rebalance", "snapshot").write.partitionBy("snapshot").parquet(path)

    with (
        cached(parsed, fill=True),
        replacing_partitions(spark, load_log_path) as log_staging_path,
        replacing_partitions(spark, table_path) as staging_path,
    ):
        records = price_records(parsed, "file_id", "folder").drop("cp", "valeur")
        run_concurrently(
            spark,
            partial(write_by_folder, records, staging_path),
            partial(write_by_folder, parsed.drop("records"), log_staging_path),
        )
        # If all of a folder's files are now rejected, an empty partition clears its old rows.
        for name in list_partition_names(spark, log_staging_path):
            storage.make_folder(spark, f"{staging_path}/{name}")


def read_price_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored price records. The result is empty until the first folder is loaded."""
    return read_partitioned(spark, table_path, f"{RECORDS_SCHEMA}, snapshot string")


def upsert_current_prices(stations: DataFrame, table_path: str) -> DataFrame:
    """Upsert snapshots into the current price table, creating it if needed, and return it.

    Keeps the most recently updated price, regardless of its snapshot. The table also stores that
    price's snapshot day, so the upsert is idempotent and snapshots can be merged in any order.
    """
    spark = stations.sparkSession
    day = F.col("snapshot_day")
    candidates = (
        price_entries(stations)
        .dropna(subset=["fuel", "maj"])
        .select(
            "station_id",
            "fuel",
            "price",
            F.col("maj").alias("updated_at"),
            *[day.alias(name) for name in ("served_on", "first_seen", "last_seen")],
        )
    )
    if resolve_current_path(spark, table_path):
        candidates = candidates.union(
            read_current_version(spark, table_path, candidates.schema)
        )
    precedence = F.struct("updated_at", "served_on", -F.col("price"), "price")
    merged = candidates.groupBy("station_id", "fuel").agg(
        F.max(precedence).alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    latest_columns = {
        name: F.col("winner")[name] for name in ("price", "updated_at", "served_on")
    }
    current = merged.withColumns(latest_columns).select(*candidates.columns)
    return replace_table(current, table_path).drop("served_on")


def price_periods(stations: DataFrame) -> DataFrame:
    """Collapse consecutive equal quotes into validity periods (SCD Type 2) per station and fuel."""
    window = quote_history_window()
    price = F.col("price")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep only the first quote of each period; the start of the next period marks its end.
    period_starts = (
        quotes(stations)
        .withColumns(
            {
                "number": F.row_number().over(window),
                "past_last": F.count("*").over(unbounded_window) + 1,
                "opens": ~F.lag(price).over(window).eqNullSafe(price),
            }
        )
        .filter("opens")
    )
    valid_to = F.lead("snapshot_day").over(window)
    return period_starts.select(
        "station_id",
        "fuel",
        F.col("snapshot_day").alias("valid_from"),
        valid_to.alias("valid_to"),
        price,
        (
            F.coalesce(F.lead("number").over(window), "past_last") - F.col("number")
        ).alias("quotes"),
        valid_to.isNull().alias("is_current"),
    )


def write_price_history(stations: DataFrame, table_path: str) -> DataFrame:
    """Overwrite and return the price history table."""
    return replace_table(price_periods(stations), table_path)
