"""Raw to formatted: build the fuel station directory."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.cells import integer, null_if_empty, parse_plain_decimal
from roadlake.functions.dates import is_date_folder
from roadlake.functions.geo import is_placed
from roadlake.layout import STATION_DIRECTORY, quarantine
from roadlake.session import cached
from roadlake.sinks.tables import replace_tables
from roadlake.sources.price_feed import parse_listings, rejected_files

log = logging.getLogger(__name__)

# Feed coordinates are in hundred-thousandths of a degree.
UNITS_PER_DEGREE = 100_000


class Directory(NamedTuple):
    """The station table, with counts of listings without a valid id and of rejected files."""

    table: DataFrame
    without_id: int
    rejected_files: int


def _parse_station_id(listing: Column) -> Column:
    return integer(listing["id"], "bigint")


def _trim_to_null(text: Column) -> Column:
    return null_if_empty(F.trim(text))


def _get_latest_listings(parsed: DataFrame) -> DataFrame:
    """Return each station's latest listing, with the first and last folders it appears in."""
    listing = F.col("listing")
    lat, lon = (
        parse_plain_decimal(listing[name]) / UNITS_PER_DEGREE
        for name in ("latitude", "longitude")
    )
    services = F.array_compact(F.transform(listing["services"], _trim_to_null))
    return (
        parsed.select("*", F.posexplode("listings").alias("n", "listing"))
        .groupBy(_parse_station_id(listing).alias("station_id"))
        .agg(
            F.min("folder").alias("first_folder"),
            F.max("folder").alias("last_folder"),
            F.max_by(listing, F.struct("folder", "landed_at", "file_id", "n")).alias(
                "listing"
            ),
        )
        .filter(F.col("station_id").isNotNull())
        .withColumns(
            {
                "postal_code": listing["cp"],
                "address": _trim_to_null(listing["address"]),
                "town": _trim_to_null(listing["town"]),
                "latitude": F.when(is_placed(lat, lon), lat),
                "longitude": F.when(is_placed(lat, lon), lon),
                "services": F.sort_array(F.array_distinct(services)),
            }
        )
        .drop("listing")
    )


def format_stations(files: DataFrame, formatted: str) -> Directory:
    """Rebuild the directory from all dated snapshots, including stations no longer listed.

    Empty and malformed files are quarantined. Prices are ignored and never cause a rejection.
    """
    with cached(
        parse_listings(files.filter(is_date_folder(F.col("folder"))))
    ) as parsed:
        missing_ids_per_file = F.array_size(
            F.filter("listings", lambda listing: _parse_station_id(listing).isNull())
        )
        counts = parsed.agg(
            F.zeroifnull(F.sum(missing_ids_per_file)),
            F.count_if(F.col("status") != "ok"),
        )
        missing_id_count, rejected_count = counts.first()
        rejected = rejected_files(parsed, *files.columns).hint("rebalance")
        table, _ = replace_tables(
            (_get_latest_listings(parsed), f"{formatted}/{STATION_DIRECTORY}"),
            (rejected, quarantine(formatted, STATION_DIRECTORY)),
        )
    log.info(
        "%d stations have no usable id; %d files were rejected",
        missing_id_count,
        rejected_count,
    )
    return Directory(table, missing_id_count, rejected_count)
