"""Data quality checks for the accident files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.jobs.accident_tables import validate
from roadlake.session import new_scratch_path
from roadlake.sources.tables import read_table, read_tables


def accident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined accident and failed validation rule.

    The rules validate each record's date, time, department, lighting, weather and position against
    the code lists, so the result tells the publisher what to correct.
    """
    accidents = read_table(spark, data_dir, "accidents")
    _, quarantined = validate(accidents, new_scratch_path(spark, "validation"))
    return quarantined.select(
        "num_acc",
        F.explode("broken_rules").alias("rule_name"),
        F.size("broken_rules").alias("rules_broken"),
    )


def accident_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine key uniqueness and referential integrity checks across the four accident files.

    Joins silently drop orphan rows and fan out on duplicate keys, so this counts both beforehand.
    A road user's vehicle must belong to the same accident.
    """
    accidents, vehicles, users, places = read_tables(
        spark, data_dir, "accidents", "vehicles", "road_users", "road_places"
    )
    accident_checks = _build_check_report(
        _count_rows_per_key(
            ["num_acc"], accident=accidents, vehicle=vehicles, user=users, place=places
        ),
        _repeated("accident"),
        _orphan_check("accident", "vehicle"),
        _orphan_check("accident", "place"),
        _orphan_check("vehicle", "accident"),
        _orphan_check("user", "accident"),
        _orphan_check("place", "accident"),
    )
    vehicle_checks = _build_check_report(
        _count_rows_per_key(["id_vehicule", "num_acc"], vehicle=vehicles, user=users),
        _repeated("vehicle"),
        _orphan_check("user", "vehicle"),
    )
    user_checks = _build_check_report(
        _count_rows_per_key(["id_usager"], user=users), _repeated("user")
    )
    checks = accident_checks.union(vehicle_checks).union(user_checks)
    return checks.withColumn("passed", F.col("rows_failed") == 0)


def _count_rows_per_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one column per table, using a single shuffle and no join."""
    flagged_dfs = [
        df.select(*keys, *[F.lit(int(other == name)).alias(other) for other in tables])
        for name, df in tables.items()
    ]
    sums = [F.sum(name).alias(name) for name in tables]
    return reduce(DataFrame.union, flagged_dfs).groupBy(*keys).agg(*sums)


def _build_check(name: str, row_count: Column, failed_count: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.zeroifnull(F.sum(row_count)).alias("rows_checked"),
        F.zeroifnull(F.sum(failed_count)).alias("rows_failed"),
    )


def _repeated(table: str) -> Column:
    row_count = F.col(table)
    return _build_check(
        f"{table}_repeated", row_count, F.when(row_count > 1, row_count - 1)
    )


def _orphan_check(table: str, ref_table: str) -> Column:
    row_count = F.col(table)
    return _build_check(
        f"{table}_without_{ref_table}",
        row_count,
        F.when(F.col(ref_table) == 0, row_count),
    )


def _build_check_report(counts: DataFrame, *checks: Column) -> DataFrame:
    return counts.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
