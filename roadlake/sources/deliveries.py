"""Parse CSV deliveries into typed rows, from raw zone folders or a table of landed files.

Every line is returned with its file path and position. Its ``status`` is ``ok`` or a rejection
reason. Rejected lines also retain their raw ``text``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import is_null_or_integer, integer
from roadlake.functions.paths import matches
from roadlake.layout import (
    ACCIDENT_FOLDER,
    ACCIDENT_SEPARATOR,
    CHARACTERISTICS_FILE,
    SENSOR_FILES_GLOB,
    VEHICLES_FILE,
)
from roadlake.sources.delimited import (
    extract_named_fields,
    parse_named_records,
    scan_records,
    split_records,
)

LINE_COLUMNS = ("file_path", "modified_at", "position", "text", "status")

# Sort order for applying deliveries; later lines take precedence.
DELIVERY_ORDER = ("modified_at", "file_path", "position")

# Header name of the accident ID, and the alias used in one year's files.
KEY_COLUMN = "num_acc"
FORMER_KEY_NAME = "accident_id"
FORMER_KEY_YEAR = 2022


class RawFolder(NamedTuple):
    """A raw zone scanned directly from storage, which supports files of any size.

    Files are stored directly in each year's folder or in its delivery subfolders.
    """

    sparkSession: SparkSession
    path: str


Deliveries = DataFrame | RawFolder


def characteristics_lines(files: Deliveries, year: int | None = None) -> DataFrame:
    """Parse the accident characteristics files for one year, or all years by default.

    A ``bad_cell`` line has a valid key, and nulls in the fields that failed to parse as integers.
    """
    code_columns = ("mois", "lum", "atm")
    lines = _read_accident_records(
        files, year, CHARACTERISTICS_FILE, ["dep", *code_columns], needed=True
    )
    mois_valid, lum_valid, atm_valid = (
        is_null_or_integer(F.col(name)) for name in code_columns
    )
    return _with_status(lines, "num_acc", mois_valid & lum_valid & atm_valid).select(
        *LINE_COLUMNS,
        "num_acc",
        "dep",
        *[integer(F.col(name)).alias(name) for name in code_columns],
    )


def vehicle_lines(files: Deliveries, year: int | None = None) -> DataFrame:
    """Parse the vehicle files for one year, or all years by default."""
    lines = _read_accident_records(files, year, VEHICLES_FILE, ["catv"], needed=True)
    return _with_status(lines, "num_acc", F.lit(True)).select(
        *LINE_COLUMNS, "num_acc", "catv"
    )


def parse_keyed_lines(
    files: Deliveries, year: int | None, file_name: str, key: str, *cells: str
) -> DataFrame:
    """Parse any accident file, with ``num_acc`` and ``key`` as bigints and ``cells`` as strings."""
    extra_keys = [key] if key != "num_acc" else []
    return (
        _read_accident_records(files, year, file_name, [*extra_keys, *cells])
        .withColumns(
            {column: integer(F.col(column), "bigint") for column in extra_keys}
        )
        .withColumn("both_keys", F.when(F.col("num_acc").isNotNull(), F.col(key)))
        .transform(_with_status, "both_keys", F.lit(True))
        .select(*LINE_COLUMNS, "num_acc", *extra_keys, *cells)
    )


def sensor_lines(files: DataFrame) -> DataFrame:
    """Parse the sensor extracts, whose quoted fields may span multiple lines."""
    extracts = files.filter(matches(F.col("file_path"), SENSOR_FILES_GLOB))
    columns = {name: [name] for name in ("id", "location", "value")}
    return (
        parse_named_records(extracts, ",", columns, multiline=True)
        .withColumn("id", integer(F.col("id"), "bigint"))
        .transform(_with_status, "id", is_null_or_integer(F.col("value")))
        .select(*LINE_COLUMNS, "id", "location", integer(F.col("value")).alias("value"))
    )


def is_valid_line() -> Column:
    """Check whether a line's status is ``ok``."""
    return F.col("status") == "ok"


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with the columns needed for quarantine."""
    return lines.filter(~is_valid_line()).select(*LINE_COLUMNS)


def good_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines without ``status`` and ``text``."""
    return lines.filter(is_valid_line()).drop("status", "text")


def _read_accident_records(
    files: Deliveries,
    year: int | None,
    file_name: str,
    columns: Sequence[str],
    needed: bool = False,
) -> DataFrame:
    folder = f"{ACCIDENT_FOLDER}/{year or '*'}"
    if isinstance(files, RawFolder):
        patterns = [f"{folder}/{file_name}", f"{folder}/*/{file_name}"]
        records = scan_records(
            *files, patterns, ACCIDENT_SEPARATOR, columns if needed else ()
        )
    else:
        matching_files = files.filter(
            matches(F.col("file_path"), f"{folder}/*/{file_name}")
        )
        records = split_records(matching_files, ACCIDENT_SEPARATOR)
    key_aliases = (
        [KEY_COLUMN, FORMER_KEY_NAME]
        if year in (None, FORMER_KEY_YEAR)
        else [KEY_COLUMN]
    )
    aliases = {"num_acc": key_aliases, **{column: [column] for column in columns}}
    return extract_named_fields(records, aliases).withColumn(
        "num_acc", integer(F.col("num_acc"), "bigint")
    )


def _with_status(records: DataFrame, key: str, cells_fit: Column) -> DataFrame:
    status = (
        F.when(~F.col("fits_header"), "bad_shape")
        .when(F.col(key).isNull(), "bad_key")
        .when(~cells_fit, "bad_cell")
        .otherwise("ok")
    )
    validated = records.withColumn("status", status)
    return validated.withColumn("text", F.when(~is_valid_line(), F.col("text")))
