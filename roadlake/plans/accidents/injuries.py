"""Injury severity reports for two-wheeler accidents."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.codes import (
    DEFAULT_YEAR,
    IN_HOSPITAL,
    KILLED,
    PEDESTRIAN,
    is_known_injury,
    is_serious,
    is_two_wheeler,
    parse_vehicle_category,
)
from roadlake.operators.joins import attach
from roadlake.session import materialize, spread
from roadlake.sources.tables import read_table, read_tables
from roadlake.views.accidents import (
    distinct_accidents,
    is_vehicle_occupant,
    riders,
    two_wheelers,
    with_outcome,
)

AGE_BANDS = ((0, 17), (18, 24), (25, 44), (45, 64), (65, 110))
HELMET, UNKNOWN_CATEGORY = 2, -1
PATTERN_MIN_PERCENT, PATTERN_MIN_ACCIDENTS = 1, 5


def rider_injury_rates(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate rider deaths and hospitalisations by vehicle category, age band and helmet use.

    Accident counts alone do not show the effect of a helmet or a lighter vehicle. ``helmet`` is
    null when the safety equipment is unknown, and invalid ages fall in the ``unknown`` band.
    """
    age = year - F.col("an_nais").cast("bigint")
    equipment = F.col("secu1")
    bands = [F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS]
    return (
        riders(*read_tables(spark, data_dir, "vehicles", "road_users"))
        .groupBy(
            "category",
            F.coalesce(*bands, F.lit("unknown")).alias("age_band"),
            F.when(equipment >= 0, equipment == HELMET).alias("helmet"),
        )
        .agg(F.count("*").alias("riders"), *_injury_aggregates())
    )


def pedestrian_injury_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pedestrian deaths and hospitalisations by the striking vehicle's category.

    The other reports treat two-wheelers as victims; this one compares the injuries they cause.
    Missing vehicles and vehicles with an unparseable category are assigned category -1.
    """
    vehicles, users = read_tables(spark, data_dir, "vehicles", "road_users")
    pedestrians = users.filter(
        (F.col("catu") == PEDESTRIAN) & is_known_injury(F.col("grav"))
    )
    return (
        pedestrians.dropDuplicates(["id_usager"])
        .transform(attach, _get_vehicle_categories(vehicles), ["id_vehicule"], "left")
        .fillna({"category": UNKNOWN_CATEGORY})
        .groupBy("category", is_two_wheeler(F.col("category")).alias("two_wheeler"))
        .agg(F.count("*").alias("pedestrians"), *_injury_aggregates())
    )


def collision_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-wheeler collisions, and those with a seriously injured rider, by category pair.

    Vehicles are pre-aggregated by accident and category, and pair counts are the product of those
    counts, so a multi-vehicle accident produces at most six rows per category involved.
    """
    vehicles, users = read_tables(spark, data_dir, "vehicles", "road_users")
    serious_injuries = (
        users.filter(is_vehicle_occupant() & is_serious(F.col("grav")))
        .groupBy("id_vehicule")
        .count()
    )
    category_counts = (
        _get_vehicle_categories(vehicles)
        .join(serious_injuries, "id_vehicule", "left")
        .groupBy("num_acc", "category")
        .agg(F.count("*").alias("vehicles"), F.count("count").alias("with_hurt"))
    )
    two_wheeler = F.col("own")
    partner = F.col("partner")
    partner_count = partner["vehicles"] - (
        two_wheeler["category"] == partner["category"]
    ).cast("int")
    two_wheeler_groups = F.collect_list(
        F.when(is_two_wheeler(partner["category"]), partner)
    )
    return (
        category_counts.select(
            "num_acc", F.struct("category", "vehicles", "with_hurt").alias("partner")
        )
        .withColumn("owns", two_wheeler_groups.over(Window.partitionBy("num_acc")))
        .select(partner, F.explode("owns").alias("own"))
        .filter(partner_count > 0)
        .groupBy(
            two_wheeler["category"].alias("category"),
            partner["category"].alias("partner_category"),
        )
        .agg(
            F.sum(two_wheeler["vehicles"] * partner_count).alias("pairs"),
            F.count("*").alias("accidents"),
            F.sum(two_wheeler["with_hurt"] * partner_count).alias("serious_pairs"),
        )
    )


def road_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count serious and fatal two-wheeler accidents by road class, speed limit and surface.

    This distinguishes high-severity roads from those that are merely busy. An accident at a
    junction counts once for each distinct road type at that junction.
    """
    vehicles, users, places = read_tables(
        spark, data_dir, "vehicles", "road_users", "road_places"
    )
    renames = {"catr": "road_class", "vma": "speed_limit", "surf": "surface"}
    accidents = with_outcome(two_wheelers(vehicles).select("num_acc").distinct(), users)
    roads = places.select("num_acc", *renames).distinct().withColumnsRenamed(renames)
    return (
        roads.join(accidents, "num_acc")
        .groupBy(*renames.values())
        .agg(
            F.count("*").alias("accidents"),
            F.count_if("serious").alias("serious_accidents"),
            F.count_if("fatal").alias("fatal_accidents"),
            F.avg(F.col("serious").cast("int")).alias("serious_rate"),
        )
    )


def accident_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two-wheeler accident conditions (support >= 1%) with severity."""
    baskets = materialize(_build_accident_baskets(spark, data_dir))
    accident_count = baskets.count()
    min_count = max(
        PATTERN_MIN_ACCIDENTS, math.ceil(accident_count * PATTERN_MIN_PERCENT / 100)
    )
    # Subtract 0.5 so rounding the support back up to a count cannot raise the threshold by one.
    fp_growth = FPGrowth(
        itemsCol="basket", minSupport=(min_count - 0.5) / max(accident_count, min_count)
    )
    pattern_key = F.array_join(F.sort_array("items"), ",")
    patterns = materialize(
        fp_growth.fit(baskets).freqItemsets.withColumn("pattern", pattern_key)
    )

    # Join on each pattern's first item, its least frequent, to limit the candidate baskets.
    serious_baskets = spread(baskets.filter("serious").groupBy("basket").count())
    serious_counts = (
        attach(
            serious_baskets.withColumn("item", F.explode("basket")),
            patterns.withColumn("item", F.col("items")[0]),
            ["item"],
            lookup_rows=patterns.count(),
        )
        .filter(F.size(F.array_except("items", "basket")) == 0)
        .groupBy("pattern")
        .agg(F.sum("count").alias("serious_accidents"))
    )
    return patterns.join(serious_counts, "pattern", "left").select(
        "pattern",
        F.size("items").alias("traits"),
        F.col("freq").alias("accidents"),
        F.try_divide("freq", F.lit(accident_count)).alias("support"),
        F.zeroifnull("serious_accidents").alias("serious_accidents"),
    )


def _get_vehicle_categories(vehicles: DataFrame) -> DataFrame:
    category = F.coalesce(
        parse_vehicle_category(F.col("catv")), F.lit(UNKNOWN_CATEGORY)
    )
    vehicle_categories = vehicles.select(
        "id_vehicule", "num_acc", category.alias("category")
    )
    return vehicle_categories.dropDuplicates(["id_vehicule"])


def _injury_aggregates() -> list[Column]:
    severity = F.col("grav")
    return [
        F.count_if(severity == KILLED).alias("killed"),
        F.count_if(severity == IN_HOSPITAL).alias("hospitalised"),
        F.avg(is_serious(severity).cast("int")).alias("serious_rate"),
    ]


def _condition_items(*columns: str) -> Column:
    """Build an array of ``name=code`` items, skipping columns with an unknown code."""
    items = [
        F.when(F.col(name) >= 0, F.concat(F.lit(f"{name}="), name)) for name in columns
    ]
    return F.array_compact(F.array(*items))


def _build_accident_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents, users = read_tables(spark, data_dir, "accidents", "road_users")
    # Set size is bounded by the number of distinct codes, regardless of the vehicle count.
    vehicle_conditions = (
        two_wheelers(read_table(spark, data_dir, "vehicles"))
        .select(
            "num_acc", F.explode_outer(_condition_items("choc", "manv")).alias("trait")
        )
        .groupBy("num_acc")
        .agg(F.collect_set("trait").alias("traits"))
    )
    basket = F.sort_array(
        F.concat(_condition_items("agg", "atm", "col", "lum"), "traits")
    )
    joined = distinct_accidents(accidents).join(vehicle_conditions, "num_acc")
    return with_outcome(joined, users).select(basket.alias("basket"), "serious")
