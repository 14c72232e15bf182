"""Ingest data into the raw zone."""

import logging
import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.errors import TransferError
from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.functions.dates import DATE_FOLDER_PATTERN
from roadlake.layout import FUEL_FOLDER, quarantine
from roadlake.operators.ranking import last_per_key
from roadlake.operators.tasks import flat_map_rows
from roadlake.session import cached, run_concurrently
from roadlake.sinks.tables import (
    read_current_version,
    replace_table,
    replace_tables,
    replacing_partitions,
    resolve_partition_paths,
    resolve_current_path,
)
from roadlake.sources.archives import ARCHIVE_SUFFIX, MEMBERS_SCHEMA, unpack_members
from roadlake.sources.catalogue import (
    TARGET_FILES_BY_KEYWORD,
    select_resource_per_target,
    parse_responses,
    filter_target_resources,
)
from roadlake.sources.price_feed import ROOT_TAG, STATION_TAG

log = logging.getLogger(__name__)

# Each XML file is parsed in full by a single task, so large snapshots are split across files.
STATIONS_PER_FILE = 50_000
STATION_SCHEMA = (
    "_id string, _cp string, prix array<struct<_nom: string, _valeur: string>>"
)


def plan_accident_landing(
    responses: DataFrame, zone: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Write and return the manifest of each dataset's four accident files.

    Uses each dataset's latest valid response, and the last resource if several match one file.
    Invalid responses are quarantined. Logs warnings for those and for datasets with missing files.
    """
    resources = filter_target_resources(F.col("resources"))
    is_valid = F.col("problem").isNull()
    with cached(
        parse_responses(responses, year).withColumn("resources", resources), fill=True
    ) as parsed:
        invalid = parsed.filter(~is_valid).drop("resources").hint("rebalance")
        manifest, quarantined = replace_tables(
            (
                _build_manifest(parsed.filter(is_valid), year),
                f"{zone}/manifests/{year}",
            ),
            (invalid, quarantine(zone, "catalogue_answers")),
        )
    incomplete = manifest.filter(~F.col("complete"))
    invalid_count, incomplete_count = run_concurrently(
        responses.sparkSession, quarantined.count, incomplete.count
    )
    if invalid_count:
        log.warning(
            "%d catalogue answers failed or are malformed; see the quarantine",
            invalid_count,
        )
    if incomplete_count:
        log.warning(
            "%d datasets have fewer than four files for %d",
            incomplete_count // len(TARGET_FILES_BY_KEYWORD),
            year,
        )
    return manifest


def _build_manifest(responses: DataFrame, year: int) -> DataFrame:
    is_complete = F.size(F.array_distinct("resources.target")) == len(
        TARGET_FILES_BY_KEYWORD
    )
    return (
        last_per_key(responses, ["dataset"], ["fetched_at", "answer_id"])
        .select(
            "dataset",
            is_complete.alias("complete"),
            select_resource_per_target(F.col("resources")),
        )
        .withColumn("landing_path", F.concat("dataset", F.lit(f"/{year}/"), "target"))
        .select("dataset", "target", "matches", "url", "landing_path", "complete")
    )


def unpack_fuel_archives(
    files: DataFrame, destination: str, zone: str, in_place: bool = False
) -> DataFrame:
    """Extract all fuel archives in the landed files, and return a listing of their members.

    A valid archive's members replace its previous set of members under ``destination``. Stale
    members are moved to ``zone``, which also holds the member manifest and corrupt archives. Set
    ``in_place`` if the archives are also in ``destination``. A failed write does not stop the
    other members; ``TransferError`` is raised at the end.
    """
    spark = files.sparkSession
    path = F.col("file_path")
    status = F.col("status")
    store = storage.get_file_store(spark, destination)
    manifest_path = f"{zone}/manifests/archive_members"
    archives = files.filter(
        path.startswith(f"{FUEL_FOLDER}/") & path.endswith(ARCHIVE_SUFFIX)
    )
    quarantine_store = storage.get_file_store(spark, quarantine(zone, "archives"))
    members = unpack_members(archives, store, quarantine_store, in_place).hint(
        "rebalance"
    )
    if resolve_current_path(spark, manifest_path):
        members = replace_table(members, f"{zone}/manifests/last_unpacked")
        backup_path = f"{zone}/replaced_members/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        _update_manifest(
            manifest_path, members, store, storage.get_file_store(spark, backup_path)
        )
    else:
        members = replace_table(members, manifest_path)
    if (
        failed := members.filter(status == "failed")
        .select("archive_path", "member")
        .take(1)
    ):
        raise TransferError(
            f"some members could not be written, such as {tuple(failed[0])}"
        )
    return members


def _update_manifest(
    manifest_path: str,
    members: DataFrame,
    store: storage.FileStore,
    backup_store: storage.FileStore,
) -> None:
    """Update the manifest, and move files it no longer lists to ``backup_store``."""
    previous = read_current_version(members.sparkSession, manifest_path, MEMBERS_SCHEMA)
    not_corrupt = F.col("status") != "corrupt"
    unchanged = previous.join(
        members.filter(not_corrupt), "archive_path", "left_anti"
    ).filter(not_corrupt)
    current = unchanged.unionByName(members)
    previous_paths = previous.select("landed_path").dropna().distinct()
    stale_paths = previous_paths.join(current, "landed_path", "left_anti")

    def move_to_backup(landed_path: str) -> list[dict]:
        store.move(landed_path, backup_store)
        return [{"landed_path": landed_path}]

    moved_count = flat_map_rows(
        stale_paths, move_to_backup, "landed_path string"
    ).count()
    log.info("%d members of earlier archives were replaced", moved_count)
    replace_table(current, manifest_path)


def land_snapshots(
    stations: DataFrame, raw: str, stations_per_file: int = STATIONS_PER_FILE
) -> None:
    """Write station records as feed XML to one folder per day, overwriting only those days."""
    prices = F.transform(
        F.array_compact("prix"),
        lambda entry: F.struct(
            entry["nom"].alias("_nom"), entry["valeur"].alias("_valeur")
        ),
    )
    elements = stations.select(
        "snapshot_day",
        F.col("station_id").alias("_id"),
        F.col("cp").alias("_cp"),
        prices.alias("prix"),
    )
    with replacing_partitions(
        stations.sparkSession,
        f"{raw}/{FUEL_FOLDER}",
        lambda name: name.partition("=")[2],
        raw,
    ) as staging_path:
        (
            elements.hint("rebalance", "snapshot_day")
            .write.partitionBy("snapshot_day")
            .options(
                rootTag=ROOT_TAG,
                rowTag=STATION_TAG,
                maxRecordsPerFile=stations_per_file,
            )
            .format("xml")
            .save(staging_path)
        )


def read_landed_stations(spark: SparkSession, raw: str) -> DataFrame:
    """Read the station elements written by ``land_snapshots``, adding a ``folder`` column."""
    partition_paths = resolve_partition_paths(
        spark, f"{raw}/{FUEL_FOLDER}", outside=raw
    )
    folders = [
        path
        for name, path in partition_paths.items()
        if re.fullmatch(DATE_FOLDER_PATTERN, name)
    ]
    options = {
        "rowTag": STATION_TAG,
        "ignoreSurroundingSpaces": "false",
        "mode": "FAILFAST",
    }
    stations = spark.read.load(
        folders, "xml", STATION_SCHEMA, pathGlobFilter="*.xml", **options
    )
    folder = F.regexp_extract(
        "_metadata.file_path", f".*/({FUEL_FOLDER}/{DATE_FOLDER_PATTERN})/", 1
    )
    return stations.withColumn("folder", folder)
