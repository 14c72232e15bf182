"""Fuel price views over the station snapshot history."""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadlake.functions.cells import normalize_text, parse_plain_decimal
from roadlake.functions.codes import postal_department
from roadlake.functions.evaluation import with_computed
from roadlake.functions.geo import is_placed
from roadlake.operators.ranking import top_n_per_group

# Prices per litre outside these bounds are data entry errors and are excluded from the models.
LOWEST_PLAUSIBLE, HIGHEST_PLAUSIBLE = 0.5, 4.0


def with_department(stations: DataFrame) -> DataFrame:
    """Derive ``department`` from the postal code and drop rows where it is null."""
    enriched = stations.withColumn("department", postal_department(F.col("cp")))
    return enriched.filter(F.col("department").isNotNull())


def get_latest_days(stations: DataFrame, count: int) -> list[datetime.date]:
    """Return the ``count`` most recent snapshot days in descending order."""
    days = stations.select("snapshot_day").distinct().orderBy(F.desc("snapshot_day"))
    return [row.snapshot_day for row in days.take(count)]


def filter_latest_day(stations: DataFrame) -> DataFrame:
    """Filter to the latest snapshot day, which is collected first to allow predicate pushdown."""
    return stations.filter(F.col("snapshot_day").isin(get_latest_days(stations, 1)))


def get_latest_geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return the latest day's rows with valid coordinates, renamed to ``lat`` and ``lon``."""
    latest = filter_latest_day(stations).withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )
    return latest.filter(is_placed(F.col("lat"), F.col("lon")))


def lowest_price(fuel: str) -> Column:
    """Return a station row's lowest positive price for ``fuel``, or null if there is none."""
    fuel_entries = F.filter("prix", lambda entry: entry["nom"] == fuel)
    prices = F.transform(
        fuel_entries, lambda entry: parse_plain_decimal(entry["valeur"])
    )
    return F.array_min(F.filter(prices, lambda price: price > 0))


def price_entries(stations: DataFrame) -> DataFrame:
    """Explode to one row per positive ``price``, with ``fuel``, ``maj`` and the station columns."""
    return (
        stations.select("*", F.inline("prix"))
        .withColumn("fuel", F.col("nom"))
        .transform(with_computed, price=parse_plain_decimal(F.col("valeur")))
        .filter(F.col("price") > 0)
        .drop("prix", "nom", "valeur")
    )


def quotes(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lowest ``price`` per station, ``snapshot_day`` and ``fuel``.

    Station columns in ``extra_cols`` are retained as additional grouping keys.
    """
    return (
        price_entries(stations)
        .filter(F.col("fuel").isNotNull())
        .groupBy("station_id", "snapshot_day", "fuel", *extra_cols)
        .agg(F.min("price").alias("price"))
    )


def get_department_quotes(stations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return quotes with their ``department``, excluding stations that have none."""
    return quotes(with_department(stations), "department", *extra_cols)


def is_plausible_price() -> Column:
    """Return whether ``price`` is within the plausible range, bounds included."""
    return F.col("price").between(LOWEST_PLAUSIBLE, HIGHEST_PLAUSIBLE)


def quote_history_window() -> WindowSpec:
    """Return a date-ordered window per station and fuel. The day count bounds partition size."""
    return Window.partitionBy("station_id", "fuel").orderBy("snapshot_day")


def trailing_days_window(days: int, *keys: str) -> WindowSpec:
    """Return a trailing window of ``days`` calendar days over daily totals, current day included."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("snapshot_day"))
        .rangeBetween(1 - days, 0)
    )


def map_towns_to_departments(stations: DataFrame) -> DataFrame:
    """Map each ``town`` to the ``department`` with the most stations under that town name."""
    station_counts = (
        with_department(stations)
        .groupBy(normalize_text(F.col("ville")).alias("town"), "department")
        .agg(F.count_distinct("station_id").alias("stations"))
    )
    top_matches = top_n_per_group(
        station_counts, ["town"], [F.desc("stations"), "department"], 1
    )
    return top_matches.select("town", "department")
