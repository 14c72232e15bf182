"""Station price changes across snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.jobs.price_tables import upsert_current_prices, write_price_history
from roadlake.session import new_scratch_path
from roadlake.sources.tables import read_table
from roadlake.views.prices import get_latest_days, quote_history_window, quotes


def station_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price per station and fuel after upserting the latest snapshot.

    The feed sometimes replays stale data, so precedence is based on the price's update time rather
    than the snapshot date. Stations that are no longer in the feed are retained.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    table_path = f"{new_scratch_path(spark, 'prices')}/current_prices"
    is_latest = F.col("snapshot_day").isin(get_latest_days(stations, 1))
    upsert_current_prices(stations.filter(~is_latest), table_path)
    return upsert_current_prices(stations.filter(is_latest), table_path)


def station_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history, with one row per station, fuel and validity period.

    It is far smaller than the snapshots and supports point-in-time lookups. ``valid_to`` is
    exclusive, and null for the current period. A day without a quote does not close a period.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    return write_price_history(
        stations, f"{new_scratch_path(spark, 'prices')}/price_periods"
    )


def fuel_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices added, removed, raised and lowered between consecutive snapshots, per fuel.

    A snapshot with no changes, or with many removed prices, suggests a fault in the feed.
    ``mean_move`` is the mean absolute change among the prices that changed.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    day = F.col("snapshot_day")
    price_changes = (
        quotes(stations)
        .withColumn(
            "move", F.col("price") - F.lag("price").over(quote_history_window())
        )
        .withColumn("quoted_before", F.lag(day).over(quote_history_window()))
        .groupBy(day, "fuel", "quoted_before", F.signum("move").alias("direction"))
        .agg(F.count("*").alias("stations"), F.sum(F.abs("move")).alias("distance"))
    )
    in_new_snapshot = F.col("new_day") == day
    direction = F.col("direction")
    in_both = in_new_snapshot & (F.col("quoted_before") == F.col("previous_day"))

    def count_stations(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("stations")).otherwise(0))

    total_abs_change = F.sum(F.when(in_both, F.col("distance")))
    return (
        price_changes.join(_consecutive_snapshot_pairs(stations), "snapshot_day")
        .groupBy("new_day", "fuel", "previous_day")
        .agg(
            (count_stations(in_new_snapshot) - count_stations(in_both)).alias("added"),
            (count_stations(~in_new_snapshot) - count_stations(in_both)).alias(
                "removed"
            ),
            count_stations(in_both & (direction > 0)).alias("raised"),
            count_stations(in_both & (direction < 0)).alias("lowered"),
            count_stations(in_both & (direction == 0)).alias("unchanged"),
            F.try_divide(
                total_abs_change, count_stations(in_both & (direction != 0))
            ).alias("mean_move"),
        )
        .withColumnRenamed("new_day", "snapshot_day")
    )


def fuel_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outage periods in which a listed station did not quote a fuel it had quoted before.

    Each station's snapshots are numbered; an outage is a gap in the row numbers of a fuel's quotes.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    day = F.col("snapshot_day")
    window = Window.partitionBy("station_id").orderBy(day)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "number": F.row_number().over(window),
        "day_before": F.lag(day).over(window),
        "day_after": F.lead(day).over(window),
        "past_last": F.count("*").over(unbounded_window) + 1,
        "last_listed": F.max(day).over(unbounded_window),
    }
    station_days = stations.dropDuplicates(["station_id", "snapshot_day"]).withColumns(
        window_columns
    )

    def get_next_quote_value(name: str) -> Column:
        return F.lead(name).over(quote_history_window())

    next_row_number = F.coalesce(get_next_quote_value("number"), "past_last")
    return (
        quotes(station_days, *window_columns)
        .select(
            "station_id",
            "fuel",
            F.col("day_after").alias("first_day"),
            F.coalesce(get_next_quote_value("day_before"), "last_listed").alias(
                "last_day"
            ),
            (next_row_number - F.col("number") - 1).alias("snapshots"),
            F.col("price").alias("price_before"),
            get_next_quote_value("snapshot_day").alias("restored_day"),
        )
        .filter(F.col("snapshots") > 0)
    )


def _consecutive_snapshot_pairs(stations: DataFrame) -> DataFrame:
    """Return each pair of consecutive snapshot dates twice, keyed once by each date.

    The unpartitioned window is bounded by the number of calendar days.
    """
    return (
        stations.select(F.col("snapshot_day").alias("new_day"))
        .distinct()
        .withColumn("previous_day", F.lag("new_day").over(Window.orderBy("new_day")))
        .dropna()
        .withColumn("snapshot_day", F.explode(F.array("previous_day", "new_day")))
    )
