"""Raw to formatted: build the clean accident table and the mean fuel price per department."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.errors import LakeError, NoRecordsError
from roadlake.functions.codes import DEFAULT_YEAR, TWO_WHEELER_CODES
from roadlake.layout import ACCIDENTS_CLEAN, COLUMN_RENAMES, FUEL_CLEAN, quarantine
from roadlake.session import cached, run_concurrently
from roadlake.sinks.tables import (
    replace_table_and_quarantine,
    replace_table,
    replace_tables,
)
from roadlake.sources.deliveries import Deliveries, characteristics_lines, vehicle_lines
from roadlake.sources.price_feed import (
    price_records,
    rejected_files,
    parse_files_for_load,
)
from roadlake.sources.raw_zone import LandedFiles, RawZone, open_raw_zone
from roadlake.views.accidents import two_wheelers
from roadlake.views.departments import mean_fuel_prices

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FormatResult:
    """Counts and error, if any, from formatting one dataset."""

    dataset: str
    source_records: int = 0
    rows_written: int = 0
    rejected_files: int = 0
    error: Exception | None = None

    @property
    def status(self) -> str:
        """``written`` or ``failed``."""
        return "written" if self.error is None else "failed"


@dataclass(frozen=True)
class FormattedFuel:
    """The formatted fuel table, with counts of price records and rejected files."""

    table: DataFrame
    price_records: int
    rejected_files: int


class NoPriceRecordsError(NoRecordsError):
    """The snapshot has no valid price records, so the existing fuel table was left unchanged."""

    def __init__(self, rejected_files: int):
        super().__init__(
            f"the snapshot has no price record; {rejected_files} files were rejected"
        )
        self.rejected_files = rejected_files


class FormatError(LakeError):
    """At least one dataset failed to format. ``outcomes`` holds the result of every dataset."""

    def __init__(self, outcomes: Sequence[FormatResult]):
        failures = [
            f"{outcome.dataset}: {outcome.error}"
            for outcome in outcomes
            if outcome.error
        ]
        super().__init__("; ".join(failures))
        self.outcomes = list(outcomes)


def clean_accidents(
    accidents: DataFrame, vehicles: DataFrame, codes: Sequence[int] = TWO_WHEELER_CODES
) -> DataFrame:
    """Return one row per two-wheeler with its accident's characteristics, without deduplicating."""
    characteristics = accidents.select("num_acc", *COLUMN_RENAMES).withColumnsRenamed(
        COLUMN_RENAMES
    )
    return characteristics.join(
        two_wheelers(vehicles, codes).select("num_acc"), "num_acc"
    )


def format_accidents(
    accidents: DataFrame, vehicles: DataFrame, formatted: str
) -> DataFrame:
    """Overwrite and return the formatted accident table."""
    return replace_table(
        clean_accidents(accidents, vehicles), f"{formatted}/{ACCIDENTS_CLEAN}"
    )


def store_valid_lines(files: Deliveries, year: int, formatted: str) -> list[DataFrame]:
    """Write and return a year's valid accident and vehicle lines, and quarantine the rest.

    A line with an unparseable code is kept, with the code set to null. Raises
    ``NoRecordsError`` if either dataset has no valid lines.
    """

    def write_lines(
        read_lines: Callable[[Deliveries, int], DataFrame], name: str
    ) -> DataFrame:
        is_valid = F.col("status").isin("ok", "bad_cell")
        paths = f"{formatted}/{name}", quarantine(formatted, name)
        valid_lines, _ = replace_table_and_quarantine(
            read_lines(files, year), is_valid, *paths
        )
        if valid_lines.isEmpty():
            raise NoRecordsError(f"no usable {name} were delivered for {year}")
        return valid_lines

    return run_concurrently(
        files.sparkSession,
        partial(write_lines, characteristics_lines, "accident_lines"),
        partial(write_lines, vehicle_lines, "vehicle_lines"),
    )


def format_fuel(snapshot: DataFrame, formatted: str) -> FormattedFuel:
    """Overwrite the formatted fuel table with the mean prices from one snapshot's files.

    Quarantines rejected files with the reason. Raises ``NoPriceRecordsError`` if no records remain.
    """
    with cached(parse_files_for_load(snapshot)) as parsed:
        is_valid = F.col("status") == "ok"
        counts = parsed.agg(
            F.sum(F.when(is_valid, F.size("records"))), F.count_if(~is_valid)
        )
        record_count, rejected_count = counts.first()
        rejected = rejected_files(parsed, *snapshot.columns).hint("rebalance")
        quarantine_path = quarantine(formatted, "fuel_files")
        if not record_count:
            replace_table(rejected, quarantine_path)
            raise NoPriceRecordsError(rejected_count)
        means = mean_fuel_prices(price_records(parsed)).drop("price_records")
        table, _ = replace_tables(
            (means, f"{formatted}/{FUEL_CLEAN}"), (rejected, quarantine_path)
        )
    log.info(
        "the snapshot has %d price records; %d files were rejected",
        record_count,
        rejected_count,
    )
    return FormattedFuel(table, record_count, rejected_count)


def format_raw_zone(
    spark: SparkSession,
    raw: str,
    formatted: str,
    year: int = DEFAULT_YEAR,
    snapshot: str | None = None,
) -> list[FormatResult]:
    """Build both formatted tables independently, so a failure in one does not stop the other.

    Prices are read from the ``snapshot`` folder, by default the latest dated one. A failed table
    keeps its previous version, and ``FormatError`` is raised after both builds finish.
    """
    zone = open_raw_zone(spark, raw, year)
    outcomes = run_concurrently(
        spark,
        partial(
            _try_format,
            ACCIDENTS_CLEAN,
            partial(_run_accidents_format, zone, formatted),
        ),
        partial(
            _try_format,
            FUEL_CLEAN,
            partial(_run_fuel_format, zone, snapshot, formatted),
        ),
    )
    for outcome in outcomes:
        log.info(
            "%s: %s, %d rows", outcome.dataset, outcome.status, outcome.rows_written
        )
    if errors := [outcome.error for outcome in outcomes if outcome.error]:
        raise FormatError(outcomes) from errors[0]
    return outcomes


def _try_format(dataset: str, build: Callable[[], FormatResult]) -> FormatResult:
    try:
        return build()
    except NoPriceRecordsError as error:
        return FormatResult(dataset, rejected_files=error.rejected_files, error=error)
    except Exception as error:
        return FormatResult(dataset, error=error)


def _run_accidents_format(zone: RawZone, formatted: str) -> FormatResult:
    if isinstance(zone, LandedFiles):
        accidents, vehicles = store_valid_lines(zone.deliveries(), zone.year, formatted)
    else:
        accidents, vehicles = zone.accident_files()
    source_count = two_wheelers(vehicles).count()
    table = format_accidents(accidents, vehicles, formatted)
    return FormatResult(ACCIDENTS_CLEAN, source_count, table.count())


def _run_fuel_format(
    zone: RawZone, snapshot: str | None, formatted: str
) -> FormatResult:
    fuel = format_fuel(zone.price_files(snapshot), formatted)
    return FormatResult(
        FUEL_CLEAN, fuel.price_records, fuel.table.count(), fuel.rejected_files
    )
