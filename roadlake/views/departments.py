"""Accidents and fuel prices per department: the data lake's core analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codes import risk_category
from roadlake.functions.means import exact_mean, round_price
from roadlake.views.accidents import two_wheeler_accidents


def accident_totals(accidents_clean: DataFrame) -> DataFrame:
    """Return the formatted accident row count and mean weather code per department."""
    return accidents_clean.groupBy("department").agg(
        F.count("num_acc").alias("total_accidents"),
        F.avg("weather").alias("avg_weather_score"),
    )


def accident_totals_from_raw(accidents: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute ``accident_totals`` from raw tables, weighting rows instead of duplicating them."""
    pair_count = F.col("pairs")
    weather = F.col("atm").cast("double")
    mean_weather = F.sum(weather * pair_count) / F.sum(
        F.when(weather.isNotNull(), pair_count)
    )
    return (
        two_wheeler_accidents(accidents, vehicles)
        .groupBy(F.col("dep").alias("department"))
        .agg(
            F.sum(pair_count).alias("total_accidents"),
            mean_weather.alias("avg_weather_score"),
        )
    )


def mean_fuel_prices(records: DataFrame, *keys: str) -> DataFrame:
    """Return the record count and mean price across all fuels, by ``keys`` and department."""
    return records.groupBy(*keys, "department").agg(
        F.count("*").alias("price_records"),
        exact_mean(F.col("valeur")).alias("avg_fuel_price"),
    )


def join_totals_with_prices(totals: DataFrame, mean_prices: DataFrame) -> DataFrame:
    """Inner join accident totals with unrounded mean fuel prices on department.

    Fuel department codes are two characters, so the result stays small at any input size.
    """
    return totals.join(mean_prices.select("department", "avg_fuel_price"), "department")


def price_descending_order() -> list[Column]:
    """Return the sort order of the combined table. Apply it before ``with_rounded_price``."""
    return [F.desc("avg_fuel_price"), F.asc("department")]


def with_rounded_price(departments: DataFrame) -> DataFrame:
    """Round ``avg_fuel_price`` to its published precision."""
    return departments.withColumn(
        "avg_fuel_price", round_price(F.col("avg_fuel_price"))
    )


def build_risk_documents(departments: DataFrame) -> DataFrame:
    """Build one search document per usage output row, cast to the index's field types."""
    return departments.select(
        "department",
        F.col("total_accidents").cast("int"),
        F.col("avg_fuel_price").cast("float"),
        risk_category(F.col("total_accidents")).alias("risk_category"),
    )
