"""Resumable end-to-end pipeline from landed files to search documents."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.functions.paths import matches, segment
from roadlake.jobs.combining import combine_departments
from roadlake.jobs.formatting import format_accidents, format_fuel, store_valid_lines
from roadlake.jobs.indexing import index_risk_documents
from roadlake.layout import (
    FINAL_OUTPUT,
    FUEL_ARCHIVE,
    FUEL_FOLDER,
    PRICE_FILE,
    SCHEMAS,
    Lake,
    quarantine,
)
from roadlake.session import run_concurrently
from roadlake.sinks.search import read_index
from roadlake.sinks.tables import read_current_version, replace_table_and_quarantine
from roadlake.sources.archives import XML_MEMBER_SCHEMA, read_xml_member
from roadlake.sources.deliveries import RawFolder
from roadlake.sources.file_tree import list_tree, read_files
from roadlake.sources.price_feed import find_latest_folder

log = logging.getLogger(__name__)


class RunLog:
    """Tracks completed refresh stages with marker files in a numbered folder per run.

    The last run is resumed if it had the same inputs and did not complete. Otherwise a new run
    is started, since the lake's tables no longer reflect any older run.
    """

    _END = "complete"

    def __init__(self, spark: SparkSession, folder: str, inputs: str):
        self._spark = spark
        last_run = max(storage.child_names(spark, folder), default="0-")
        run_number, _, last_inputs = last_run.partition("-")
        self._run = f"{folder}/{last_run}"
        if last_inputs != inputs or self.is_finished(self._END):
            self._run = f"{folder}/{int(run_number) + 1:08d}-{inputs}"
            self.mark("started")

    def perform(self, stage: str, run_stage: Callable[[], object]) -> None:
        """Run a stage unless it has already completed in this run."""
        if self.is_finished(stage):
            log.info("stage %s was finished before", stage)
            return
        run_stage()
        self.mark(stage)
        log.info("stage %s is finished", stage)

    def is_finished(self, stage: str) -> bool:
        """Return whether a stage has completed in this run."""
        return storage.exists(self._spark, f"{self._run}/{stage}")

    def mark(self, stage: str) -> None:
        """Mark a stage as complete."""
        storage.write_text(self._spark, f"{self._run}/{stage}", "")

    def close(self) -> None:
        """Mark the run as complete."""
        self.mark(self._END)


def refresh_lake(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    files: DataFrame | None = None,
) -> DataFrame:
    """Unpack, format, combine and index, and return the usage rows with their risk category.

    ``files`` holds the landed files, with the schema of the ``raw_files`` table; by default they
    are read directly from the raw zone. A failed stage stops downstream stages. Rerunning with
    the same files resumes from that stage.
    """
    lake = Lake(root)
    store = storage.get_file_store(spark, lake.raw) if files is None else None
    listing = list_tree(spark, store) if store else files
    deliveries = RawFolder(spark, lake.raw) if store else files
    run = RunLog(spark, f"{root}/runs", f"{year}-{_fingerprint_files(listing)}")

    def run_fuel_stages() -> None:
        run.perform("unpack", lambda: _unpack(listing, store, lake))
        run.perform("format_fuel", lambda: _format_unpacked(spark, lake))

    def format_deliveries() -> None:
        format_accidents(
            *store_valid_lines(deliveries, year, lake.formatted), lake.formatted
        )

    def run_accident_stage() -> None:
        run.perform("format_accidents", format_deliveries)

    run_concurrently(spark, run_fuel_stages, run_accident_stage)
    run.perform(
        "combine", lambda: combine_departments(spark, lake.formatted, lake.usage)
    )
    run.perform(
        "index", lambda: index_risk_documents(spark, lake.usage, lake.risk_index)
    )
    run.close()

    usage = read_current_version(
        spark, f"{lake.usage}/{FINAL_OUTPUT}", SCHEMAS[FINAL_OUTPUT]
    )
    risks = read_index(
        spark, lake.risk_index, "department string, risk_category string"
    )
    return usage.join(risks, "department")


def _fingerprint_files(files: DataFrame) -> str:
    """Hash file metadata to detect added, removed or modified files without reading contents."""
    metadata_hash = F.xxhash64("file_path", "modified_at")
    count, checksum = files.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    return f"{count}-{(checksum or 0) % 2**64:016x}"


def _unpack(files: DataFrame, store: storage.FileStore | None, lake: Lake) -> None:
    """Extract the latest snapshot's price files. The delivery folder is optional in a ``store``."""
    path = F.col("file_path")
    is_archive = matches(path, f"{FUEL_FOLDER}/*/*/{FUEL_ARCHIVE}")
    if store:
        is_archive |= matches(path, f"{FUEL_FOLDER}/*/{FUEL_ARCHIVE}")
    archives = files.filter(is_archive).withColumn("folder", segment(path, 2))
    latest = archives.filter(F.col("folder") == find_latest_folder(archives))
    latest = read_files(latest, store) if store else latest
    output_paths = f"{lake.unpacked}/price_files", quarantine(
        lake.formatted, "fuel_archives"
    )
    replace_table_and_quarantine(
        read_xml_member(latest, PRICE_FILE), F.col("problem").isNull(), *output_paths
    )


def _format_unpacked(spark: SparkSession, lake: Lake) -> None:
    unpacked = read_current_version(
        spark, f"{lake.unpacked}/price_files", XML_MEMBER_SCHEMA
    )
    format_fuel(unpacked.drop("problem"), lake.formatted)
