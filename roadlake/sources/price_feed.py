"""Parse and validate the XML files of the fuel price feed.

The root element contains stations (``pdv``), each with a postal code and prices (``prix``).
Only direct children are read. Each file is accepted or rejected as a whole, because partially
loading a truncated file would silently bias the department averages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.cells import PLAIN_DECIMAL_PATTERN
from roadlake.functions.codes import postal_department
from roadlake.functions.dates import is_date_folder
from roadlake.sources.xml_text import CHUNK_CHARS, children

ROOT_TAG, STATION_TAG = "pdv_liste", "pdv"

_STATION_PRICES_SCHEMA = (
    "`@id` string, `@cp` string, prix array<struct<`@nom` string, `@valeur` string>>"
)

_TEXT_ELEMENTS_SCHEMA = "array<struct<`#text` array<string>>>"
_STATION_DETAILS_SCHEMA = (
    "`@id` string, `@cp` string, `@latitude` string, `@longitude` string,"
    f" adresse {_TEXT_ELEMENTS_SCHEMA}, ville {_TEXT_ELEMENTS_SCHEMA}, services array<struct<service {_TEXT_ELEMENTS_SCHEMA}>>"
)

_VALID_STATIONS_SQL = "filter(listed, station -> length(station.`@cp`) >= 2)"

_PRICE_ENTRIES_SQL = f"""
    flatten(transform({_VALID_STATIONS_SQL}, station -> transform(
        coalesce(station.prix, array()),
        price -> struct(
            station.`@id` AS station, station.`@cp` AS cp,
            price.`@nom` AS fuel, price.`@valeur` AS valeur
        )
    )))"""

_BAD_PRICE_COUNT_SQL = f"array_size(filter(records, entry -> entry.valeur NOT RLIKE r'{PLAIN_DECIMAL_PATTERN}'))"

_UNREADABLE_CASES_SQL = "WHEN xml_text IS NULL OR xml_text = '' THEN 'empty' WHEN listed IS NULL THEN 'malformed'"
_STATUS_SQL = f"CASE {_UNREADABLE_CASES_SQL} WHEN {_BAD_PRICE_COUNT_SQL} > 0 THEN 'bad_price' ELSE 'ok' END AS status"

_LISTINGS_SQL = """
    transform(listed, station -> struct(
        station.`@id` AS id, station.`@cp` AS cp,
        station.`@latitude` AS latitude, station.`@longitude` AS longitude,
        array_join(get(station.adresse, 0).`#text`, '') AS address,
        array_join(get(station.ville, 0).`#text`, '') AS town,
        transform(
            flatten(filter(coalesce(station.services.service, array()), some -> some IS NOT NULL)),
            service -> array_join(service.`#text`, '')
        ) AS services
    ))"""


def find_latest_folder(files: DataFrame, before: str | None = None) -> str | None:
    """Return the latest date-named ``folder``, optionally limited to those earlier than ``before``.

    Filtering on the returned name lets a scan prune the other snapshots.
    """
    folder = F.col("folder")
    predicate = (
        is_date_folder(folder)
        if before is None
        else is_date_folder(folder) & (folder < before)
    )
    latest = files.select(folder).filter(predicate).orderBy(folder.desc()).first()
    return latest.folder if latest else None


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``xml_text`` and add the ``status`` and ``records`` columns.

    ``status`` is ``ok``, or ``empty``, ``malformed`` or ``bad_price`` for a rejected file.
    ``records`` contains the non-empty prices of stations with a usable postal code. It is null
    if the file could not be parsed.
    """
    return _with_records(files, CHUNK_CHARS).selectExpr(
        *files.columns, _STATUS_SQL, "records"
    )


def audit_files(files: DataFrame, piece_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add ``status`` as in ``parse_files``, plus station and price counts for parseable files."""
    return _with_records(files, piece_chars).selectExpr(
        *files.columns,
        _STATUS_SQL,
        "array_size(listed) AS stations",
        f"array_size(listed) - array_size({_VALID_STATIONS_SQL}) AS skipped_stations",
        f"array_size({_PRICE_ENTRIES_SQL}) - array_size(records) AS blank_prices",
        f"array_size(records) - {_BAD_PRICE_COUNT_SQL} AS good_prices",
        f"{_BAD_PRICE_COUNT_SQL} AS bad_prices",
    )


def parse_listings(files: DataFrame) -> DataFrame:
    """Add ``status`` and ``listings``, which holds each station's raw attributes and text values.

    ``xml_text`` is retained only for ``empty`` or ``malformed`` files, for quarantine.
    """
    return _with_stations(files, _STATION_DETAILS_SCHEMA, CHUNK_CHARS).selectExpr(
        *[name for name in files.columns if name != "xml_text"],
        "if(listed IS NULL, xml_text, NULL) AS xml_text",
        f"CASE {_UNREADABLE_CASES_SQL} ELSE 'ok' END AS status",
        f"{_LISTINGS_SQL} AS listings",
    )


def parse_files_for_load(files: DataFrame) -> DataFrame:
    """Apply ``parse_files``, retaining ``xml_text`` only for rejected files, for quarantine."""
    rejected_text = F.when(F.col("status") != "ok", F.col("xml_text"))
    return parse_files(files).withColumn("xml_text", rejected_text)


def price_records(parsed_files: DataFrame, *file_columns: str) -> DataFrame:
    """Explode the accepted files into one row per price, retaining ``file_columns``.

    ``valeur`` is the raw price string, for exact sums; ``price`` is the same value cast to double.
    """
    return (
        parsed_files.filter(F.col("status") == "ok")
        .select(*file_columns, F.inline("records"))
        .withColumns(
            {
                "department": postal_department(F.col("cp")),
                "price": F.col("valeur").cast("double"),
            }
        )
    )


def rejected_files(parsed_files: DataFrame, *file_columns: str) -> DataFrame:
    """Return ``file_columns`` and the rejection ``reason`` for each rejected file."""
    return parsed_files.filter(F.col("status") != "ok").select(
        *file_columns, F.col("status").alias("reason")
    )


def _with_stations(files: DataFrame, schema: str, piece_chars: int) -> DataFrame:
    stations_sql = children("xml_text", ROOT_TAG, STATION_TAG, schema, piece_chars)
    return files.selectExpr("*", f"explode(array({stations_sql})) AS listed")


def _with_records(files: DataFrame, piece_chars: int) -> DataFrame:
    # As in ``with_computed``, a generator prevents the records from being recomputed on each use.
    records_sql = f"explode(array(filter({_PRICE_ENTRIES_SQL}, entry -> entry.valeur != ''))) AS records"
    return _with_stations(files, _STATION_PRICES_SCHEMA, piece_chars).selectExpr(
        "*", records_sql
    )
