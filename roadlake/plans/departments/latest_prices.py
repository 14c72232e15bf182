"""Comparisons of the year's accidents with the latest XML price snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.codes import RED_ABOVE, accident_zone, postal_zone
from roadlake.jobs.combining import PREVIEW_ROWS
from roadlake.operators.joins import with_group_total
from roadlake.session import materialize
from roadlake.sources.raw_zone import RawTables
from roadlake.views.departments import (
    accident_totals_from_raw,
    join_totals_with_prices,
    price_descending_order,
    mean_fuel_prices,
    with_rounded_price,
)

# Fuel types in the price feed, lower-cased.
FUELS = ("gazole", "sp95", "sp98", "e10", "e85", "gplc")


def accidents_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-wheeler accident row count and mean weather code per department.

    This is the accident side of the usage table, including departments without prices. Every
    two-wheeler row joins to every row of its accident, and the mean includes unknown weather codes.
    """
    return accident_totals_from_raw(*RawTables(spark, data_dir).accident_files())


def fuel_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mean fuel price and price record count per department.

    This is the fuel side of the usage table, computed without writing it. All fuels are pooled, and
    zero prices and duplicate stations are included.
    """
    return mean_fuel_prices(_read_latest_records(spark, data_dir))


def dearest_departments(
    spark: SparkSession, data_dir: str, top_n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the ``top_n`` departments with the most expensive fuel, ranked by unrounded price.

    This previews the usage table without writing it. Ties are broken by ascending department code.
    """
    top_departments = (
        _join_accidents_and_prices(spark, data_dir)
        .orderBy(*price_descending_order())
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*price_descending_order()))
    return with_rounded_price(top_departments.select(rank.alias("price_rank"), "*"))


def price_quartile_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents by department price quartile, where quartile 1 is the most expensive.

    If fuel price had an effect, mean accidents would trend across the quartiles. The unpartitioned
    window ranks only the hundred or so rows of the usage table.
    """
    accident_count = F.col("total_accidents")
    return (
        with_rounded_price(_join_accidents_and_prices(spark, data_dir))
        .withColumn(
            "quartile", F.ntile(4).over(Window.orderBy(*price_descending_order()))
        )
        .groupBy("quartile")
        .agg(
            F.count("*").alias("departments"),
            F.min("avg_fuel_price").alias("min_price"),
            F.max("avg_fuel_price").alias("max_price"),
            F.sum(accident_count).alias("total_accidents"),
            F.avg(accident_count).alias("mean_accidents"),
            F.count_if(accident_count > RED_ABOVE).alias("red_departments"),
        )
    )


def unmatched_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department codes found on only one side of the join and the share of records dropped.

    Accident data and postal codes encode some departments differently, and the usage table silently
    drops those. A null department is also reported as unmatched.
    """
    accident_count = F.col("total_accidents")
    price_count = F.col("price_records")
    counts_by_side = (
        accidents_by_department(spark, data_dir)
        .join(fuel_by_department(spark, data_dir), "department", "full")
        .withColumn("lost", accident_count.isNull() | price_count.isNull())
        .unpivot(
            ["department", "lost"],
            [accident_count.alias("accidents"), price_count.alias("fuel")],
            "side",
            "lost_records",
        )
        .filter(F.col("lost_records").isNotNull())
    )
    return (
        with_group_total(
            materialize(counts_by_side), ["side"], F.col("lost_records"), "side_records"
        )
        .filter("lost")
        .withColumn("lost_share", F.col("lost_records") / F.col("side_records"))
        .select("side", "department", "lost_records", "lost_share")
    )


def combine_aligned_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accidents and prices on normalized codes, keeping Corsica and overseas departments.

    Missing leading zeros are also restored. A zone found on only one side is kept, with a count of
    zero for the other.
    """
    accidents = (
        accidents_by_department(spark, data_dir)
        .groupBy(accident_zone(F.col("department")).alias("zone_code"))
        .agg(F.sum("total_accidents").alias("total_accidents"))
        .filter(F.col("zone_code").isNotNull())
    )
    prices = (
        _read_latest_records(spark, data_dir)
        .groupBy(postal_zone(F.col("cp")).alias("zone_code"))
        .agg(
            F.count("*").alias("price_records"), F.avg("price").alias("avg_fuel_price")
        )
    )
    zones = accidents.join(prices, "zone_code", "full")
    return zones.fillna(0, ["total_accidents", "price_records"])


def combine_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each department's accident total with its mean prices, pivoted by fuel type.

    A pooled mean is lower wherever many stations sell cheap E85 or LPG, regardless of petrol
    prices. ``other_records`` counts the prices of unknown fuel types.
    """
    fuel = F.col("fuel")
    prices = (
        _read_latest_records(spark, data_dir)
        .withColumn("fuel", F.lower(fuel))
        .groupBy("department")
        .agg(
            *[
                F.avg(F.when(fuel == name, F.col("price"))).alias(name)
                for name in FUELS
            ],
            F.count_if(fuel.isNull() | ~fuel.isin(*FUELS)).alias("other_records"),
        )
    )
    accidents = accidents_by_department(spark, data_dir).drop("avg_weather_score")
    return accidents.join(prices, "department")


def _read_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).latest_records()


def _join_accidents_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_totals_with_prices(
        accidents_by_department(spark, data_dir), fuel_by_department(spark, data_dir)
    )
