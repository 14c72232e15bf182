"""Ingest the catalogue response and the price archive downloaded by a scheduler."""

import datetime
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.errors import MissingInputError, TransferError
from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.jobs.landing import plan_accident_landing, unpack_fuel_archives
from roadlake.layout import (
    ACCIDENT_FOLDER,
    CATALOGUE_FOLDER,
    FUEL_ARCHIVE,
    FUEL_FOLDER,
    Lake,
)
from roadlake.session import cached
from roadlake.sources.catalogue import read_response_files
from roadlake.sources.file_tree import list_tree, read_files


def land_accident_year(
    spark: SparkSession, lake: Lake, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write and return a year's accident file manifest, built from the landed catalogue response.

    The scheduler downloads each ``url`` in the manifest to its ``landing_path`` under the raw zone.
    """
    response_path = f"{lake.raw}/{CATALOGUE_FOLDER}/{ACCIDENT_FOLDER}.json"
    if not storage.exists(spark, response_path):
        raise MissingInputError(f"there is no catalogue answer at {response_path}")
    return plan_accident_landing(
        read_response_files(spark, response_path), lake.landing, year
    )


def land_price_snapshot(
    spark: SparkSession, lake: Lake, download_dir: str, day: datetime.date
) -> DataFrame:
    """Copy the downloaded archive to the folder for ``day``, extract it and return its members.

    The archive is written to the raw zone only after it passes validation. If it is corrupt (such as
    an error page), ``TransferError`` is raised and the day's existing archive is left in place.
    """
    if not storage.exists(spark, f"{download_dir}/{FUEL_ARCHIVE}"):
        raise MissingInputError(f"there is no {FUEL_ARCHIVE} in {download_dir}")
    archive_path = f"{FUEL_FOLDER}/{day.isoformat()}/{FUEL_ARCHIVE}"
    source_store = storage.get_file_store(spark, download_dir)
    raw_store = storage.get_file_store(spark, lake.raw)
    listing = list_tree(spark, source_store).filter(F.col("file_path") == FUEL_ARCHIVE)
    with cached(
        read_files(listing, source_store).withColumn("file_path", F.lit(archive_path))
    ) as files:
        members = unpack_fuel_archives(files, lake.raw, lake.landing, in_place=True)
        if not members.filter(F.col("status") == "corrupt").isEmpty():
            raise TransferError(f"{archive_path} is not a sound zip archive")
        files.foreach(
            lambda row: raw_store.put(archive_path, io.BytesIO(row["file_bytes"]))
        )
    return members
