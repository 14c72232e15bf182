"""Views of accidents, two-wheelers and riders.

The raw tables contain duplicates, and one accident may have any number of vehicles, people and
locations. Each view reduces its inputs to one row per join key before joining, so neither
duplicates nor multi-vehicle accidents cause join fan-out or task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codes import (
    AT_THE_CONTROLS,
    KILLED,
    PASSENGER,
    TWO_WHEELER_CODES,
    is_known_injury,
    is_serious,
    is_two_wheeler,
    parse_vehicle_category,
)
from roadlake.functions.dates import calendar_date
from roadlake.functions.evaluation import with_computed
from roadlake.functions.geo import degrees, is_placed
from roadlake.operators.joins import attach


def accident_day() -> Column:
    """Return the accident date, or null if the year, month and day do not form a valid date."""
    return calendar_date(F.col("an"), F.col("mois"), F.col("jour"))


def distinct_accidents(accidents: DataFrame) -> DataFrame:
    """Deduplicate accidents by ``num_acc``, recording each one's source row count in ``copies``."""
    first_values = [
        F.first(name).alias(name) for name in accidents.columns if name != "num_acc"
    ]
    return accidents.groupBy("num_acc").agg(*first_values, F.count("*").alias("copies"))


def filter_valid_coordinates(
    accidents: DataFrame, data_type: str = "double"
) -> DataFrame:
    """Parse ``lat`` and ``lon`` as ``data_type`` and keep the rows with valid coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    parsed_df = with_computed(
        accidents, lat=degrees(lat, data_type), lon=degrees(lon, data_type)
    )
    return parsed_df.filter(is_placed(lat, lon))


def two_wheelers(
    vehicles: DataFrame, codes: Sequence[int] = TWO_WHEELER_CODES
) -> DataFrame:
    """Return the two-wheeler rows, including duplicates, with their numeric ``category``."""
    categorized_df = vehicles.withColumn(
        "category", parse_vehicle_category(F.col("catv"))
    )
    return categorized_df.filter(is_two_wheeler(F.col("category"), codes))


def two_wheeler_accidents(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return one row per accident involving a two-wheeler.

    ``pairs`` is the accident's row count in the formatted accident table, where every two-wheeler
    row is joined to every duplicate of the accident.
    """
    return (
        distinct_accidents(accidents)
        .join(two_wheelers(vehicles).groupBy("num_acc").count(), "num_acc")
        .withColumn("pairs", F.col("copies") * F.col("count"))
        .drop("count")
    )


def flag_two_wheeler_accidents(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return one row per accident with a ``has_two_wheeler`` flag."""
    return (
        distinct_accidents(accidents)
        .join(two_wheelers(vehicles).groupBy("num_acc").count(), "num_acc", "left")
        .withColumn("has_two_wheeler", F.col("count").isNotNull())
        .drop("count")
    )


def with_outcome(accidents: DataFrame, road_users: DataFrame) -> DataFrame:
    """Flag each accident as ``serious`` if anyone was seriously hurt and ``fatal`` if anyone died."""
    outcomes = (
        road_users.filter(is_serious(F.col("grav")))
        .groupBy("num_acc")
        .agg(F.bool_or(F.col("grav") == KILLED).alias("fatal"))
    )
    return accidents.join(outcomes, "num_acc", "left").withColumns(
        {
            "serious": F.col("fatal").isNotNull(),
            "fatal": F.col("fatal").eqNullSafe(True),
        }
    )


def is_vehicle_occupant() -> Column:
    """Return whether a road user was a driver or passenger rather than a pedestrian."""
    return F.col("catu").isin(AT_THE_CONTROLS, PASSENGER)


def riders(vehicles: DataFrame, road_users: DataFrame) -> DataFrame:
    """Return one row per two-wheeler occupant with a known injury level, joined to the vehicle."""
    occupants = road_users.filter(
        is_vehicle_occupant() & is_known_injury(F.col("grav"))
    )
    distinct_two_wheelers = (
        two_wheelers(vehicles).drop("num_acc").dropDuplicates(["id_vehicule"])
    )
    return attach(
        occupants.dropDuplicates(["id_usager"]), distinct_two_wheelers, ["id_vehicule"]
    )
