"""Accident rates normalized by fleet size and population, and a commune-level panel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import null_if_empty
from roadlake.functions.codes import normalize_department_code, pad_postal_code
from roadlake.functions.dates import calendar_date
from roadlake.operators.joins import attach
from roadlake.sources.tables import read_table, read_tables
from roadlake.views.accidents import two_wheeler_accidents
from roadlake.views.prices import quotes


def accident_rates_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-wheeler accident rates by fleet size and population, per department and year.

    Raw counts mostly reflect department size. Unknown census counts are excluded from the sums and
    are not imputed from other years. A rate is null if its denominator is missing or zero.
    """

    def aggregate_by_department_year(df: DataFrame, *aggregates: Column) -> DataFrame:
        keys = {
            "department": normalize_department_code(F.col("dep")),
            "year": F.col("an"),
        }
        return (
            df.withColumns(keys)
            .dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(*aggregates)
        )

    def sum_non_negative(name: str) -> Column:
        return F.sum(F.when(F.col(name) >= 0, F.col(name)))

    accidents = two_wheeler_accidents(
        *read_tables(spark, data_dir, "accidents", "vehicles")
    )
    districts = read_table(spark, data_dir, "district_counts").drop("com").distinct()
    census = aggregate_by_department_year(
        districts,
        sum_non_negative("two_wheelers").alias("registered_two_wheelers"),
        sum_non_negative("inhabitants").alias("inhabitants"),
    )
    accident_count = F.col("accidents")
    return (
        aggregate_by_department_year(accidents, F.count("*").alias("accidents"))
        .join(census, ["department", "year"], "full")
        .fillna(0, ["accidents"])
        .withColumns(
            {
                "per_1000_two_wheelers": F.try_divide(
                    accident_count * 1000, "registered_two_wheelers"
                ),
                "per_100000_inhabitants": F.try_divide(
                    accident_count * 100_000, "inhabitants"
                ),
            }
        )
    )


def commune_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate two-wheeler accidents, quoting stations and mean fuel price by commune and month.

    A quote counts in every commune that its postal code serves. Stations with the same postal codes
    in a month are pre-aggregated, so the join to communes does not fan out for every quote.
    """
    accidents, vehicles, stations, postal_rounds = read_tables(
        spark, data_dir, "accidents", "vehicles", "fuel_stations", "postal_rounds"
    )
    keys = ["commune", "month_start"]
    postal_code = null_if_empty(pad_postal_code(F.col("cp")))
    commune = null_if_empty(F.col("com")).alias("commune")
    accident_counts = (
        two_wheeler_accidents(accidents, vehicles)
        .groupBy(
            commune,
            calendar_date(F.col("an"), F.col("mois"), F.lit(1)).alias("month_start"),
        )
        .agg(F.count("*").alias("accidents"))
        .dropna(subset=keys)
    )
    postal_code_totals = (
        quotes(stations.withColumn("cp", postal_code).dropna(subset="cp"), "cp")
        .groupBy(
            "station_id", F.trunc("snapshot_day", "month").alias("month_start"), "cp"
        )
        .agg(F.sum("price").alias("total"), F.count("*").alias("quotes"))
        .groupBy("station_id", "month_start")
        .agg(
            F.sort_array(F.collect_list(F.struct("cp", "total", "quotes"))).alias(
                "sums"
            )
        )
        .select("month_start", F.col("sums.cp").alias("codes"), F.inline("sums"))
        .groupBy("month_start", "codes", "cp")
        .agg(F.count("*").alias("stations"), *_price_sum_aggregates())
    )
    commune_lookup = (
        postal_rounds.select(postal_code.alias("cp"), commune).dropna().distinct()
    )
    prices = (
        attach(postal_code_totals, commune_lookup, ["cp"])
        .groupBy(*keys, "codes")
        .agg(F.max("stations").alias("stations"), *_price_sum_aggregates())
        .groupBy(*keys)
        .agg(
            F.sum("stations").alias("stations"),
            (F.sum("total") / F.sum("quotes")).alias("avg_fuel_price"),
        )
    )
    return accident_counts.join(prices, keys, "full").fillna(
        0, ["accidents", "stations"]
    )


def _price_sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total", "quotes")]
