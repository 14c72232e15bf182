"""Fuel price levels and distributions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import DECIMAL_TYPE
from roadlake.functions.dates import utc_date
from roadlake.operators.fixed_effects import fit_period_effects
from roadlake.operators.joins import attach
from roadlake.operators.quantiles import median, rank_histogram, with_median
from roadlake.sources.tables import read_table
from roadlake.views.prices import (
    get_department_quotes,
    is_plausible_price,
    price_entries,
    quotes,
    trailing_days_window,
    with_department,
)

# Station location types (the pop column).
ON_ROAD, ON_MOTORWAY = "R", "A"

STALE_AFTER_DAYS = 7
OUTLIER_MIN_GAP = Decimal("0.25")
OUTLIER_DEVIATIONS = 6

# The relative rank error of an approximate quantile is at most 1/2,000.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def fuel_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per department, fuel and snapshot, with a 28-day moving average.

    Mistyped prices are not filtered out. The median is exact and, unlike the means, robust to them.
    ``avg_28d`` weights every quote equally.
    """
    keys = ["department", "fuel", "snapshot_day"]
    histogram = (
        get_department_quotes(read_table(spark, data_dir, "fuel_stations"))
        .groupBy(*keys, "price")
        .agg(F.count("*").alias("weight"))
    )
    window_28d = trailing_days_window(28, "department", "fuel")
    return (
        rank_histogram(histogram, keys, "price")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("stations"),
            F.min("price").alias("min_price"),
            median("price").alias("median_price"),
            F.max("price").alias("max_price"),
            F.sum(F.col("price") * F.col("weight")).alias("total"),
        )
        .select(
            *keys,
            "stations",
            "min_price",
            "median_price",
            (F.col("total") / F.col("stations")).alias("avg_price"),
            "max_price",
            (
                F.sum("total").over(window_28d) / F.sum("stations").over(window_28d)
            ).alias("avg_28d"),
        )
    )


def fuel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices more than both 0.25 and six median absolute deviations from the day's median.

    These are likely typos, and one misplaced decimal point can move a small department to the top
    of the ranking. Medians cover all stations per fuel; thresholds are compared as exact decimals.
    """
    keys = ["snapshot_day", "fuel"]
    price = F.col("price")
    quotes_df = quotes(read_table(spark, data_dir, "fuel_stations"))
    histogram = quotes_df.groupBy(*keys, price).agg(F.count("*").alias("weight"))

    # Run decimal arithmetic on the histogram only, then join the outlier prices back to the quotes.
    # A price that overflows the decimal type has a null gap and is treated as an outlier.
    abs_deviation = F.col("gap")
    median_deviation = F.col("median_deviation")
    threshold = F.greatest(
        F.lit(OUTLIER_MIN_GAP), median_deviation * OUTLIER_DEVIATIONS
    )
    outlier_prices = (
        with_median(histogram, keys, "price", "median_price")
        .withColumn("gap", F.abs(price.try_cast(DECIMAL_TYPE) - F.col("median_price")))
        .transform(with_median, keys, "gap", "median_deviation")
        .filter(abs_deviation.isNull() | (abs_deviation > threshold))
    )
    return attach(quotes_df, outlier_prices, [*keys, "price"]).select(
        "station_id",
        *keys,
        price,
        F.col("median_price").cast("double"),
        median_deviation.cast("double"),
        F.when(price > F.col("median_price"), "high")
        .otherwise("low")
        .alias("direction"),
    )


def stale_fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prices over a week old per snapshot and department, with overall and fresh-only means.

    Stations that stop reporting make a department's mean lag the market. Every listed positive
    price is included, and prices without an update time are counted as ``undated``.
    """
    stations = with_department(read_table(spark, data_dir, "fuel_stations"))
    is_stale = F.datediff("snapshot_day", utc_date(F.col("maj"))) > STALE_AFTER_DAYS
    return (
        price_entries(stations.dropDuplicates(["station_id", "snapshot_day"]))
        .groupBy("snapshot_day", "department")
        .agg(
            F.count_if(~is_stale).alias("fresh"),
            F.count_if(is_stale).alias("stale"),
            F.count_if(F.col("maj").isNull()).alias("undated"),
            F.avg("price").alias("avg_price"),
            F.avg(F.when(~is_stale, F.col("price"))).alias("avg_fresh_price"),
        )
    )


def motorway_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the motorway price premium over other roads, per fuel and month.

    A large share of motorway stations inflates a department's mean price. Each plausible motorway
    quote is compared with the road quotes for the same department and day, if there are any.
    """
    price = F.col("price")
    location_type = F.col("pop")
    weight = F.col("quotes")
    daily_prices = (
        get_department_quotes(read_table(spark, data_dir, "fuel_stations"), "pop")
        .filter(is_plausible_price())
        .groupBy("fuel", "snapshot_day", "department")
        .agg(
            F.count_if(location_type == ON_MOTORWAY).alias("quotes"),
            F.avg(F.when(location_type == ON_MOTORWAY, price)).alias("motorway_price"),
            F.avg(F.when(location_type == ON_ROAD, price)).alias("road_price"),
        )
        .dropna()
    )
    weighted_means = [
        (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
        for name in ("motorway_price", "road_price")
    ]
    return (
        daily_prices.groupBy(
            "fuel", F.trunc("snapshot_day", "month").alias("month_start")
        )
        .agg(F.sum(weight).alias("motorway_quotes"), *weighted_means)
        .withColumn("premium", F.col("motorway_price") - F.col("road_price"))
    )


def fuel_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per fuel and day, adjusted for stations entering or leaving the feed.

    A least-squares fixed-effects model fits each plausible quote as a day effect plus a station
    effect. ``raw_mean`` is the unadjusted mean, for comparison.
    """
    observations = (
        quotes(read_table(spark, data_dir, "fuel_stations"))
        .filter(is_plausible_price())
        .select(
            F.col("fuel").alias("group"),
            F.col("station_id").alias("unit"),
            F.unix_date("snapshot_day").alias("period"),
            F.col("price").alias("value"),
        )
    )
    return fit_period_effects(observations).select(
        F.col("group").alias("fuel"),
        F.date_from_unix_date("period").alias("snapshot_day"),
        F.col("observations").alias("stations"),
        "raw_mean",
        F.col("level").alias("adjusted_level"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per fuel and month.

    These give the typical price range using fixed-size sketches. Each estimate is an observed
    price, not an interpolated one.
    """
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        quotes(read_table(spark, data_dir, "fuel_stations"))
        .groupBy("fuel", F.trunc("snapshot_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("quotes"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
