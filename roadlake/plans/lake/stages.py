"""Entry points that run each lake stage together with its upstream dependencies."""

import logging
from collections.abc import Callable
from functools import partial, reduce, wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.errors import NoRecordsError
from roadlake.functions.means import round_price
from roadlake.jobs import combining, formatting, indexing, road_users, stations
from roadlake.jobs.refresh import refresh_lake
from roadlake.layout import FINAL_OUTPUT, FUEL_CLEAN, RISK_INDEX, SCHEMAS, Lake
from roadlake.session import cached, new_scratch_path, run_concurrently
from roadlake.sinks.search import read_bulk_lines
from roadlake.sources.database import parquet_table
from roadlake.sources.price_feed import find_latest_folder, parse_files, price_records
from roadlake.sources.raw_zone import RawTables
from roadlake.sources.tables import read_for_parsing, read_table, read_tables
from roadlake.views.accidents import two_wheeler_accidents
from roadlake.views.departments import (
    accident_totals_from_raw,
    join_totals_with_prices,
    mean_fuel_prices,
    build_risk_documents,
    with_rounded_price,
)

log = logging.getLogger(__name__)


def _empty_on_missing_input(schema: str) -> Callable:
    """Decorate a query to log ``NoRecordsError`` and return an empty DataFrame with ``schema``.

    Callers that persist the result must use ``strict`` instead, so that the empty fallback is not
    mistaken for real output.
    """

    def decorator(query: Callable) -> Callable:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoRecordsError as exc:
                log.error("a formatted table was not written: %s", exc)
                return spark.createDataFrame([], schema)

        wrapper.strict = query
        return wrapper

    return decorator


@_empty_on_missing_input(SCHEMAS[FUEL_CLEAN])
def format_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted fuel table: the mean price per department in the latest XML snapshot.

    The mean covers all fuel types. A file that is truncated or has an unparseable price is
    quarantined in full, with no fallback to an older snapshot.
    """
    snapshot = RawTables(spark, data_dir).price_files()
    return formatting.format_fuel(snapshot, _create_scratch_lake(spark).formatted).table


def format_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the format stage and return the outcome for each of its two tables.

    A snapshot without prices is reported as a ``failed`` row. Any other failure is raised.
    """
    try:
        outcomes = formatting.format_raw_zone(
            spark, data_dir, _create_scratch_lake(spark).formatted
        )
    except formatting.FormatError as exc:
        outcomes = exc.outcomes
        if not all(
            isinstance(outcome.error, NoRecordsError | None) for outcome in outcomes
        ):
            raise
    columns = ("dataset", "status", "source_records", "rows_written", "rejected_files")
    return spark.createDataFrame(
        pa.table(
            {name: [getattr(outcome, name) for outcome in outcomes] for name in columns}
        )
    )


@_empty_on_missing_input(SCHEMAS[FINAL_OUTPUT])
def combine_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department usage table: two-wheeler accidents, mean weather code and fuel price.

    Both formatted tables are built first, then inner-joined on the exact department code. A
    department missing from either table is dropped.
    """
    lake = _build_formatted_lake(spark, data_dir)
    return combining.combine_departments(spark, lake.formatted, lake.usage)


@_empty_on_missing_input(SCHEMAS[RISK_INDEX])
def index_risk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one search document per department, including its risk category.

    The tables are formatted and combined first, and the documents are read back from the index.
    """
    lake = _build_formatted_lake(spark, data_dir)
    combining.combine_departments(spark, lake.formatted, lake.usage)
    return indexing.index_risk_documents(spark, lake.usage, lake.risk_index)


@_empty_on_missing_input(f"{SCHEMAS[FINAL_OUTPUT]}, risk_category string")
def lake_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw files and return the usage rows with their risk categories.

    The year's CSV deliveries are combined, and prices come from the archives in the latest dated
    folder. Invalid lines, files and archives are quarantined.
    """
    files = read_for_parsing(spark, data_dir, "raw_files")
    return refresh_lake(spark, _create_scratch_lake(spark).root, files=files)


def risk_index_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search documents created, updated or deleted by the latest price snapshot.

    Unlike a full rebuild, an incremental update keeps the index online. A price that is unchanged
    to three decimals does not trigger an update.
    """
    file_listing = read_table(spark, data_dir, "fuel_files")
    latest_folder = find_latest_folder(file_listing)
    prev_folder = find_latest_folder(file_listing, before=latest_folder)
    files = read_for_parsing(spark, data_dir, "fuel_files").filter(
        F.col("folder").isin(prev_folder, latest_folder)
    )
    records = price_records(parse_files(files), "folder")
    price = round_price(F.col("avg_fuel_price"))
    prices = (
        mean_fuel_prices(records, "folder")
        .groupBy("department")
        .agg(
            F.max(F.when(F.col("folder") == prev_folder, price)).alias("old_price"),
            F.max(F.when(F.col("folder") == latest_folder, price)).alias("new_price"),
        )
    )
    totals = accident_totals_from_raw(
        *read_tables(spark, data_dir, "accidents", "vehicles")
    )
    output_dir = new_scratch_path(spark, "index-changes")
    return indexing.write_index_changes(
        totals.join(prices, "department"), f"{output_dir}/bulk"
    )


def accident_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drill-down index of two-wheeler accidents with vehicles, roads and fatalities.

    The search engine does not support joins, so the four accident files are denormalized into one
    nested document per accident.
    """
    tables = read_tables(
        spark, data_dir, "accidents", "vehicles", "road_users", "road_places"
    )
    return indexing.index_accident_documents(
        *tables, _create_scratch_lake(spark).accident_index
    )


def deliver_search_indexes(
    spark: SparkSession, data_dir: str, bulk_bytes: int = 1_000_000
) -> DataFrame:
    """Publish both dashboard indexes and return each document with its bulk file.

    Each bulk file is small enough for a single request. One Parquet directory per index simulates
    the search server and holds the same documents.
    """
    lake = _create_scratch_lake(spark)
    tables = read_tables(
        spark, data_dir, "accidents", "vehicles", "road_users", "road_places"
    )
    prices = mean_fuel_prices(RawTables(spark, data_dir).latest_records())
    server = parquet_table(f"{lake.root}/server/{{index}}")

    # Cache the two-wheeler accidents for both indexes; the totals query also reuses this cache.
    accidents = tables[0].select("num_acc", "dep", "mois", "atm")
    vehicles = tables[1]
    with cached(
        two_wheeler_accidents(accidents, vehicles), fill=True
    ) as two_wheeler_df:
        usage = with_rounded_price(
            join_totals_with_prices(
                accident_totals_from_raw(accidents, vehicles), prices
            )
        )
        accident_docs = indexing.build_accident_documents(
            two_wheeler_df.select(*accidents.columns), *tables[1:]
        )
        indexing.publish_indexes(
            build_risk_documents(usage), accident_docs, lake.search, server, bulk_bytes
        )

    index_dfs = [
        read_bulk_lines(spark, f"{lake.search}/{name}").select(
            F.lit(name).alias("index_name"),
            F.json_tuple("document", id_column, "department").alias(
                "document_id", "department"
            ),
            "bulk_file",
            "document",
        )
        for name, id_column in indexing.ID_COLUMNS.items()
    ]
    return reduce(DataFrame.union, index_dfs)


def format_road_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the formatted road user table, enriched with vehicle, accident and speed limit data.

    Each year's deliveries are combined and deduplicated by key, keeping the last delivered row.
    Rows are never matched across years, and users with no matching vehicle or accident are kept.
    """
    files = read_for_parsing(spark, data_dir, "raw_files")
    return road_users.format_road_users(files, _create_scratch_lake(spark).formatted)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every station in the dated snapshots with its latest address, location and services.

    The first and last snapshot folders show when it was listed. Delisted stations are retained.
    """
    files = read_for_parsing(spark, data_dir, "fuel_files")
    return stations.format_stations(files, _create_scratch_lake(spark).formatted).table


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(new_scratch_path(spark, "lake"))


def _build_formatted_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_scratch_lake(spark)
    raw = RawTables(spark, data_dir)
    run_concurrently(
        spark,
        partial(formatting.format_accidents, *raw.accident_files(), lake.formatted),
        lambda: formatting.format_fuel(raw.price_files(), lake.formatted),
    )
    return lake
