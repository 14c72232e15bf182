"""Comparisons of accidents with fuel prices from the same period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.dates import calendar_date
from roadlake.operators.joins import attach
from roadlake.sources.tables import read_tables
from roadlake.views.accidents import accident_day, two_wheeler_accidents
from roadlake.views.prices import get_department_quotes

TABLES = ("accidents", "vehicles", "fuel_stations")
PRICE_VALID_DAYS = 14
MIN_DEPARTMENTS = 3

# Round means before ranking: beyond this many decimals they differ only by summation order.
RANK_ROUNDING_DECIMALS = 9


def department_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate two-wheeler accidents, quoting stations and mean price by department and month.

    The usage table compares a year's accidents with one day's prices; here both cover the same
    month. ``previous_accidents`` is null if the previous month has no row.
    """
    accidents, vehicles, stations = read_tables(spark, data_dir, *TABLES)
    keys = ["department", "month_start"]
    accident_counts = (
        two_wheeler_accidents(accidents, vehicles)
        .groupBy(
            F.col("dep").alias("department"),
            calendar_date(F.col("an"), F.col("mois"), F.lit(1)).alias("month_start"),
        )
        .agg(F.count("*").alias("accidents"))
        .dropna(subset=keys)
    )
    prices = (
        get_department_quotes(stations)
        .groupBy("department", F.trunc("snapshot_day", "month").alias("month_start"))
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.avg("price").alias("avg_fuel_price"),
        )
    )
    window = Window.partitionBy("department").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(window), 1) == F.col(
        "month_start"
    )
    return (
        accident_counts.join(prices, keys, "full")
        .fillna(0, ["accidents", "stations"])
        .withColumn(
            "previous_accidents",
            F.when(is_consecutive, F.lag("accidents").over(window)),
        )
    )


def price_accident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly correlation between fuel price and accident count across departments.

    Departments with a price in the monthly panel are weighted equally. Spearman's coefficient is
    reported alongside Pearson's because one large city can skew the latter. All metrics are null
    with fewer than three departments, or if either variable is constant.
    """
    price = F.col("avg_fuel_price")
    accident_count = F.col("accidents")
    ranked = (
        department_month_panel(spark, data_dir)
        .filter(price.isNotNull())
        .withColumn("price_rank", _mean_rank(F.round(price, RANK_ROUNDING_DECIMALS)))
        .withColumn("count_rank", _mean_rank(accident_count))
    )
    price_rank = F.col("price_rank")
    count_rank = F.col("count_rank")
    is_defined = (
        (F.count("*") >= MIN_DEPARTMENTS)
        & (F.min(price_rank) < F.max(price_rank))
        & (F.min(count_rank) < F.max(count_rank))
    )
    metrics = {
        "pearson": _safe_correlation(price, accident_count),
        "spearman": _safe_correlation(price_rank, count_rank),
        "slope": F.regr_slope(accident_count, price),
        "intercept": F.regr_intercept(accident_count, price),
    }
    return ranked.groupBy("month_start").agg(
        F.count("*").alias("departments"),
        *[F.when(is_defined, value).alias(name) for name, value in metrics.items()],
    )


def price_at_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each two-wheeler accident to its department's latest mean price, at most 14 days old.

    Each price is exploded to one row per day of validity, so the as-of join is an equi-join.
    """
    accidents, vehicles, stations = read_tables(spark, data_dir, *TABLES)
    day = F.col("price_day")
    next_day = F.lead(day).over(Window.partitionBy("department").orderBy(day))
    effective_prices = (
        get_department_quotes(stations)
        .groupBy("department", F.col("snapshot_day").alias("price_day"))
        .agg(F.avg("price").alias("avg_fuel_price"))
        .withColumn(
            "max_age", F.least(F.datediff(next_day, day) - 1, F.lit(PRICE_VALID_DAYS))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), "max_age")))
        .select(
            "department",
            F.date_add(day, "age").alias("accident_day"),
            day,
            "avg_fuel_price",
        )
    )
    dated_accidents = two_wheeler_accidents(accidents, vehicles).select(
        "num_acc",
        F.col("dep").alias("department"),
        accident_day().alias("accident_day"),
    )
    return attach(
        dated_accidents, effective_prices, ["department", "accident_day"], "left"
    ).select(*dated_accidents.columns, "price_day", "avg_fuel_price")


def _mean_rank(value: Column) -> Column:
    """Rank values within each month, assigning ties their average rank."""
    window = Window.partitionBy("month_start").orderBy(value)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def _safe_correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant column (where ``corr`` raises)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
