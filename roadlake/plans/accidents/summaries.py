"""Approximate summaries of the accident table: sketches and a stratified sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import normalize_text, null_if_empty
from roadlake.functions.sketches import build_hll_sketch, estimate_distinct_count
from roadlake.operators.sampling import stratified_sample
from roadlake.session import new_scratch_path
from roadlake.sinks.tables import replace_table
from roadlake.sources.tables import read_table, read_tables
from roadlake.views.accidents import distinct_accidents, two_wheeler_accidents

INVERSE_MIN_SUPPORT = 2000

# With this many counters the sketch error is below n / 9,000, so fewer than 2,600 addresses can
# appear to be frequent and the top 4,000 includes them all.
TRACKED_ADDRESSES, LISTED_ADDRESSES = 20_000, 4000

# Per-task sketches are first merged in this many groups, so that no task has to merge them all.
SKETCH_MERGE_TASKS = 128


def approx_distinct_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct two-wheeler accidents per department and month, with rollup totals.

    An HLL sketch is stored per department and month, so any total can later be computed without
    rescanning the accidents. ``total_accidents`` is exact and is counted as in the usage table.
    """
    monthly_sketches = (
        two_wheeler_accidents(*read_tables(spark, data_dir, "accidents", "vehicles"))
        .groupBy(F.col("dep").alias("department"), F.col("mois").alias("month"))
        .agg(F.sum("pairs").alias("pairs"), build_hll_sketch("num_acc").alias("sketch"))
    )
    rollup_level = F.grouping_id()
    return (
        replace_table(
            monthly_sketches, f"{new_scratch_path(spark, 'sketches')}/accident_months"
        )
        .rollup("department", "month")
        .agg(
            F.when(rollup_level == 0, "month")
            .when(rollup_level == 1, "department")
            .otherwise("all")
            .alias("grain"),
            F.sum("pairs").alias("total_accidents"),
            estimate_distinct_count("sketch").alias("approx_accidents"),
        )
        .select("grain", "department", "month", "total_accidents", "approx_accidents")
    )


def frequent_accident_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that account for more than one in 2,000 accidents.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by address.
    """
    addresses = (
        distinct_accidents(read_table(spark, data_dir, "accidents"))
        .select(
            F.col("com").alias("commune"),
            null_if_empty(normalize_text(F.col("adr"))).alias("address"),
        )
        .dropna()
    )
    max_tracked = F.lit(TRACKED_ADDRESSES)
    address_json = F.to_json(F.struct(*addresses.columns))
    sketch = F.call_function("approx_top_k_accumulate", address_json, max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(LISTED_ADDRESSES)
    )
    return (
        addresses.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(F.count("*").alias("accidents"), sketch.alias("sketch"))
        # Group by a constant: without a grouping key, the merge fails in a task that has no sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("accidents").alias("accidents"), top_k.alias("top"))
        .select("accidents", F.inline("top"))
        .filter(F.col("count") * INVERSE_MIN_SUPPORT > F.col("accidents"))
        .withColumn("place", F.from_json("item", addresses.schema))
        .select("place.*", F.col("count").alias("approx_accidents"))
    )


def stratified_accident_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Return a deterministic sample of accidents (10% by default), stratified by department.

    Intended for prototyping dashboards on a small dataset. The weights sum to the total accident
    count. Sample sizes are rounded up, so even the smallest department is represented.
    """
    accidents = distinct_accidents(read_table(spark, data_dir, "accidents")).select(
        "num_acc",
        F.col("dep").alias("department"),
        F.col("mois").alias("month"),
        F.col("atm").alias("weather"),
    )
    return stratified_sample(accidents, ["department"], "num_acc", one_in)
