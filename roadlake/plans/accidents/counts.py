"""Accident counts by location and conditions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.codes import is_known_weather, risk_category
from roadlake.layout import COLUMN_RENAMES
from roadlake.operators.ranking import top_n_per_group
from roadlake.operators.series import fill_gaps
from roadlake.sources.tables import read_tables
from roadlake.views.accidents import (
    distinct_accidents,
    two_wheeler_accidents,
    two_wheelers,
)


def two_wheeler_accident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accidents per department and average the known weather codes.

    The usage table counts an accident once per two-wheeler and includes unknown weather codes in
    its mean. This report deduplicates and keeps departments without two-wheelers, with zero counts.
    """
    accidents, vehicles = read_tables(spark, data_dir, "accidents", "vehicles")
    two_wheeler_counts = (
        two_wheelers(vehicles)
        .groupBy("num_acc")
        .agg(F.count_distinct("id_vehicule").alias("machines"))
    )
    include_weather = F.col("machines").isNotNull() & is_known_weather(F.col("atm"))
    return (
        distinct_accidents(accidents)
        .join(two_wheeler_counts, "num_acc", "left")
        .groupBy(F.col("dep").alias("department"))
        .agg(
            F.count("*").alias("accidents"),
            F.count("machines").alias("two_wheeler_accidents"),
            F.zeroifnull(F.sum("machines")).alias("two_wheelers"),
            (F.count("machines") / F.count("*")).alias("two_wheeler_share"),
            F.avg(F.when(include_weather, F.col("atm"))).alias("avg_known_weather"),
        )
    )


def accident_conditions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of two-wheeler accident counts by department, month, lighting and weather.

    ``rolled_up`` is the grouping ID, with a bit per rolled-up dimension: 8, 4, 2 and 1 respectively.
    """
    dimensions = list(COLUMN_RENAMES.values())
    measures = ("total_accidents", "distinct_accidents")
    # Each accident belongs to one group at the finest grain, so even distinct counts are additive
    # and can be pre-aggregated before the cube.
    return (
        two_wheeler_accidents(*read_tables(spark, data_dir, "accidents", "vehicles"))
        .withColumnsRenamed(COLUMN_RENAMES)
        .groupBy(*dimensions)
        .agg(
            F.sum("pairs").alias("total_accidents"),
            F.count("*").alias("distinct_accidents"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures]
        )
        .select(F.col("rolled_up").cast("int"), *dimensions, *measures)
    )


def risk_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's running accident total and risk category by month.

    Accidents are counted as in the usage table, so month 12 matches the risk index category.
    ``entered`` flags months in which the category changes. Tied departments share a rank.
    """
    monthly_counts = (
        two_wheeler_accidents(*read_tables(spark, data_dir, "accidents", "vehicles"))
        .filter(F.col("dep").isNotNull() & F.col("mois").between(1, 12))
        .groupBy(F.col("dep").alias("department"), F.col("mois").alias("month"))
        .agg(F.sum("pairs").alias("accidents"))
    )
    running_total = F.col("running_total")
    ytd_window = Window.partitionBy("department").orderBy("month")
    rank_window = Window.partitionBy("month").orderBy(running_total.desc())
    return (
        fill_gaps(
            monthly_counts, ["department"], "month", F.sequence(F.lit(1), F.lit(12))
        )
        .withColumn("running_total", F.sum("accidents").over(ytd_window))
        .withColumns(
            {
                "risk_category": risk_category(running_total),
                "entered": risk_category(running_total)
                != risk_category(running_total - F.col("accidents")),
                "department_rank": F.rank().over(rank_window),
            }
        )
    )


def top_accident_communes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` communes with the most two-wheeler accidents in each department.

    These show where prevention would have the most impact. Ties go to the smaller commune code.
    ``department_share`` is relative to all communes in the department, not just the top ``n``.
    """
    commune_counts = (
        two_wheeler_accidents(*read_tables(spark, data_dir, "accidents", "vehicles"))
        .filter(F.col("dep").isNotNull() & F.col("com").isNotNull())
        .groupBy(F.col("dep").alias("department"), F.col("com").alias("commune"))
        .agg(F.count("*").alias("accidents"))
    )
    totals = commune_counts.groupBy("department").agg(F.sum("accidents").alias("total"))
    order_by = [F.desc("accidents"), "commune"]
    return (
        top_n_per_group(commune_counts, ["department"], order_by, n, "commune_rank")
        .join(totals, "department")
        .withColumn("department_share", F.col("accidents") / F.col("total"))
        .select(
            "department", "commune_rank", "commune", "accidents", "department_share"
        )
    )
