"""Read the format stage's inputs from a raw zone of either landed files or Parquet tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.errors import MissingInputError
from roadlake.functions.cells import integer
from roadlake.functions.dates import DATE_FOLDER_PATTERN
from roadlake.layout import (
    ACCIDENT_FOLDER,
    ACCIDENT_SEPARATOR,
    CHARACTERISTICS_FILE,
    FUEL_FOLDER,
    VEHICLES_FILE,
)
from roadlake.session import run_concurrently
from roadlake.sinks.tables import resolve_partition_paths
from roadlake.sources.archives import read_xml_files
from roadlake.sources.delimited import read_csv
from roadlake.sources.deliveries import RawFolder
from roadlake.sources.file_tree import read_tree
from roadlake.sources.price_feed import find_latest_folder, parse_files, price_records
from roadlake.sources.tables import read_table, repartition_for_parsing, table_path


def read_accident_csv(
    spark: SparkSession, folder: str, **options: str
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV exports of the characteristics and vehicles tables.

    Department and category remain strings, since ``01`` and ``2A`` are codes, not numbers.
    """

    def read_export(file_name: str, *columns: str) -> DataFrame:
        path = f"{folder}/{file_name}"
        df = read_csv(spark, path, ["num_acc", *columns], ACCIDENT_SEPARATOR, **options)
        return df.withColumn("num_acc", integer(F.col("num_acc"), "bigint"))

    code_columns = {name: integer(F.trim(name)) for name in ("mois", "lum", "atm")}
    return read_export(CHARACTERISTICS_FILE, "dep", *code_columns).withColumns(
        code_columns
    ), read_export(VEHICLES_FILE, "catv")


@dataclass(frozen=True)
class LandedFiles:
    """A raw zone with one folder of CSV files per year and one folder of XML files per snapshot."""

    spark: SparkSession
    folder: str
    year: int

    def deliveries(self) -> RawFolder:
        """Return the location of the accident files."""
        return RawFolder(self.spark, self.folder)

    def price_files(self, snapshot: str | None = None) -> DataFrame:
        """Recursively read a snapshot's XML files, defaulting to the latest dated snapshot."""
        snapshots_root = f"{self.folder}/{FUEL_FOLDER}"
        snapshot_paths = resolve_partition_paths(
            self.spark, snapshots_root, outside=self.folder
        )
        snapshot_dates = [
            name for name in snapshot_paths if re.fullmatch(DATE_FOLDER_PATTERN, name)
        ]
        snapshot_name = snapshot or max(snapshot_dates, default=None)
        if snapshot_name not in snapshot_paths:
            raise MissingInputError(
                f"{snapshots_root} has no folder {snapshot or 'named after a date'}"
            )
        files = read_tree(
            self.spark,
            storage.get_file_store(self.spark, snapshot_paths[snapshot_name]),
            ending=".xml",
        )
        prefixed_path = F.concat(F.lit(f"{snapshot_name}/"), "file_path")
        return read_xml_files(files).withColumn("file_path", prefixed_path)


@dataclass(frozen=True)
class RawTables:
    """A raw zone stored as the Parquet tables ``accidents``, ``vehicles`` and ``fuel_files``."""

    spark: SparkSession
    folder: str

    def accident_files(self) -> tuple[DataFrame, DataFrame]:
        """Read the year's accident characteristics and vehicles."""
        accidents = read_table(self.spark, self.folder, "accidents")
        return accidents, read_table(self.spark, self.folder, "vehicles")

    def price_files(self, snapshot: str | None = None) -> DataFrame:
        """Read a snapshot's ``fuel_files`` rows, defaulting to the latest dated snapshot."""
        table = read_table(self.spark, self.folder, "fuel_files")
        files = table.filter(F.col("folder") == (snapshot or find_latest_folder(table)))
        return repartition_for_parsing(
            files, table, table_path(self.folder, "fuel_files")
        )

    def latest_records(self) -> DataFrame:
        """Return the price records of the latest dated snapshot.

        Query planning runs concurrently with the snapshot lookup; the filter is still pushed down.
        """
        table = read_table(self.spark, self.folder, "fuel_files")

        def build_price_records() -> DataFrame:
            files = repartition_for_parsing(
                table, table, table_path(self.folder, "fuel_files")
            )
            return price_records(parse_files(files), "folder")

        snapshot, records = run_concurrently(
            self.spark, lambda: find_latest_folder(table), build_price_records
        )
        return records.filter(F.col("folder") == snapshot)


RawZone = LandedFiles | RawTables


def open_raw_zone(spark: SparkSession, folder: str, year: int) -> RawZone:
    """Return ``LandedFiles`` if ``folder`` contains a landing folder, otherwise ``RawTables``."""
    landing_folders = {ACCIDENT_FOLDER, FUEL_FOLDER} & set(
        storage.child_names(spark, folder)
    )
    return (
        LandedFiles(spark, folder, year)
        if landing_folders
        else RawTables(spark, folder)
    )
