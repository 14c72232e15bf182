"""Streaming jobs that incrementally maintain the lake's two department tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.codes import risk_category
from roadlake.functions.dates import is_date_folder
from roadlake.functions.means import DECIMAL_SUM_TYPE, exact_total, mean_from_total
from roadlake.session import cached, run_concurrently
from roadlake.sources.price_feed import (
    price_records,
    rejected_files,
    parse_files_for_load,
)
from roadlake.streaming.runner import LiveJob, start
from roadlake.streaming.tables import AppendTable, LiveTable, merge_latest_by_key
from roadlake.views.accidents import two_wheelers

MEANS_SCHEMA = (
    "folder string, department string, price_records bigint, price_total double,"
    f" exact_records bigint, exact_total {DECIMAL_SUM_TYPE}, avg_fuel_price double"
)
LEDGER_SCHEMA = "num_acc bigint, dep string, atm int, copies bigint, machines bigint"
TOTALS_SCHEMA = (
    "department string, total_accidents bigint, weather_total double, weather_pairs bigint,"
    " avg_weather_score double, risk_category string"
)

# The ledger co-locates ranges of this many accident IDs in a bounded number of partitions.
LEDGER_RUN, LEDGER_PARTS = 65_536, 1024


def snapshot_means(files: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain the mean price per dated snapshot and department as XML files land, even days late.

    Each file is parsed once, for both the means and the ``quarantine`` of rejected files.
    """
    spark = files.sparkSession
    keys = ["folder", "department"]
    parsed_df = parse_files_for_load(files.filter(is_date_folder(F.col("folder"))))
    rejected_schema = rejected_files(parsed_df, *files.columns).schema
    quarantine_table = AppendTable(spark, f"{folder}/quarantine", rejected_schema)
    means_table = LiveTable(
        spark,
        f"{folder}/snapshot_means",
        MEANS_SCHEMA,
        merge=merge_latest_by_key(*keys),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, fill=True):
            exact_price = exact_total(F.col("valeur"))
            record_count = F.col("price_records")
            deltas_df = price_records(batch_df, "folder").select(
                *keys,
                F.lit(1).alias("price_records"),
                F.col("price").alias("price_total"),
                exact_price.isNotNull().cast("int").alias("exact_records"),
                exact_price.alias("exact_total"),
            )
            mean_price = F.when(
                F.col("exact_records") == record_count,
                mean_from_total(F.col("exact_total"), record_count),
            ).otherwise(F.col("price_total") / record_count)
            totals_df = _apply_deltas(
                means_table.read(before=batch_id), deltas_df, keys
            )
            updates_df = totals_df.withColumn("avg_fuel_price", mean_price)
            rejected_df = rejected_files(batch_df, *files.columns).hint("rebalance")
            run_concurrently(
                batch_df.sparkSession,
                partial(means_table.add, updates_df, batch_id),
                partial(quarantine_table.append, rejected_df, batch_id),
            )

    query = start(
        parsed_df.writeStream.foreachBatch(process_batch),
        folder,
        "snapshot_means",
        every,
    )
    return LiveJob(
        [query],
        lambda: means_table.read().select(*keys, "price_records", "avg_fuel_price"),
    )


def risk_categories(
    accidents: DataFrame, vehicles: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Maintain each department's accident total and risk category from both input streams.

    A stream-stream join would keep every row in state indefinitely and emit every pair. Instead, a
    ledger table counts the rows seen per accident. With ``a`` accident rows and ``v`` two-wheelers,
    an accident has ``a * v`` pairs, and each batch adds the increase in that product to the
    department's total.
    """
    spark, one = accidents.sparkSession, F.lit(1)
    combined_df = accidents.select(
        "num_acc", "dep", "atm", one.alias("copies")
    ).unionByName(
        two_wheelers(vehicles).select("num_acc", one.alias("machines")),
        allowMissingColumns=True,
    )
    ledger_partition = F.pmod(
        F.floor(F.col("num_acc") / LEDGER_RUN), F.lit(LEDGER_PARTS)
    )
    ledger_table = LiveTable(spark, f"{folder}/ledger", LEDGER_SCHEMA, ledger_partition)
    merge_latest = merge_latest_by_key("department")
    totals_table = LiveTable(
        spark, f"{folder}/department_totals", TOTALS_SCHEMA, merge=merge_latest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("num_acc", "dep", "atm").agg(
            F.count("copies").alias("copies"), F.count("machines").alias("machines")
        )
        new_df = ledger_table.add(counts_df, batch_id)
        deltas_df = _compute_pair_deltas(
            ledger_table.read(batch_id, around=new_df), new_df
        )
        updates_df = _apply_deltas(
            totals_table.read(before=batch_id), deltas_df, ["department"]
        ).withColumns(
            {
                "avg_weather_score": F.try_divide("weather_total", "weather_pairs"),
                "risk_category": risk_category(F.col("total_accidents")),
            }
        )
        totals_table.add(updates_df, batch_id)

    query = start(
        combined_df.writeStream.foreachBatch(process_batch),
        folder,
        "department_totals",
        every,
    )
    return LiveJob(
        [query], lambda: totals_table.read().drop("weather_total", "weather_pairs")
    )


def _compute_pair_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the accident-vehicle pairs that the ledger rows in ``new_df`` add to each accident."""
    # Accident IDs increase over time, so a range filter lets the scan skip most of a partition.
    in_id_range = F.col("num_acc").between(
        *new_df.agg(F.min("num_acc"), F.max("num_acc")).first()
    )
    affected_df = existing_df.filter(in_id_range).join(new_df, "num_acc", "left_semi")
    accident_count = F.col("copies")
    vehicle_count = F.col("machines")
    is_existing = F.col("old")
    pair_delta = F.sum(accident_count) * F.sum(vehicle_count) - F.sum(
        accident_count * is_existing
    ) * F.sum(vehicle_count * is_existing)
    new_pairs = F.col("total_accidents")
    return (
        affected_df.withColumn("old", F.lit(1))
        .unionByName(new_df.withColumn("old", F.lit(0)))
        .groupBy("num_acc")
        .agg(
            F.max("dep").alias("department"),
            F.max("atm").cast("double").alias("weather"),
            pair_delta.alias("total_accidents"),
        )
        .filter(new_pairs > 0)
        .select(
            "department",
            new_pairs,
            (F.col("weather") * new_pairs).alias("weather_total"),
            F.when(F.col("weather").isNotNull(), new_pairs).alias("weather_pairs"),
        )
    )


def _apply_deltas(
    existing_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``deltas_df``, whose non-key columns are increments."""
    sums = [F.sum(name).alias(name) for name in deltas_df.columns if name not in keys]
    return (
        deltas_df.withColumn("changed", F.lit(True))
        .unionByName(
            existing_df.select(*deltas_df.columns, F.lit(False).alias("changed"))
        )
        .groupBy(*keys)
        .agg(*sums, F.bool_or("changed").alias("changed"))
        .filter("changed")
        .drop("changed")
    )
