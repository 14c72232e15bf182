"""K-means clustering of accidents and fuel stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.clustering import cluster_points
from roadlake.operators.joins import attach
from roadlake.session import materialize
from roadlake.sources.tables import read_table
from roadlake.views.accidents import distinct_accidents, filter_valid_coordinates
from roadlake.views.prices import is_plausible_price, quote_history_window, quotes

# A feature with a smaller standard deviation is constant apart from floating-point error.
MIN_STDDEV = 1e-12


def department_accident_centres(
    spark: SparkSession, data_dir: str, centres: int = 5
) -> DataFrame:
    """Assign each accident to one of its department's cluster centres (five by default).

    Centres are computed by k-means on coordinates in degrees and suggest where to station rescue
    teams. They are numbered from south to north.
    """
    points = (
        filter_valid_coordinates(
            distinct_accidents(read_table(spark, data_dir, "accidents"))
        )
        .filter(F.col("dep").isNotNull())
        .select(
            "num_acc",
            F.col("dep").alias("department"),
            F.col("lat").alias("x"),
            F.col("lon").alias("y"),
        )
    )
    renames = {"cluster": "centre", "centre_x": "centre_lat", "centre_y": "centre_lon"}
    return (
        cluster_points(points, ["department"], centres)
        .drop("x", "y")
        .withColumnsRenamed(renames)
    )


def station_price_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster stations into segments (four by default) by relative price and price change rate.

    ``relative_price`` is relative to each fuel's daily mean. Both features are scaled to unit
    variance for k-means, and segments are numbered from cheapest to most expensive.
    """
    price = F.col("price")
    market_keys = ["snapshot_day", "fuel"]
    valid_quotes = quotes(read_table(spark, data_dir, "fuel_stations")).filter(
        is_plausible_price()
    )
    market_prices = valid_quotes.groupBy(*market_keys).agg(
        F.avg(price).alias("market_price")
    )
    price_changed = price != F.lag(price).over(quote_history_window())
    station_features = materialize(
        attach(valid_quotes, market_prices, market_keys)
        .withColumn("changed", price_changed.cast("int"))
        .groupBy("station_id")
        .agg(
            F.avg(price / F.col("market_price")).alias("relative_price"),
            F.avg("changed").alias("change_rate"),
        )
        .filter(F.col("change_rate").isNotNull())
    )

    axes = {"x": F.col("relative_price"), "y": F.col("change_rate")}
    stddevs = [
        F.greatest(F.stddev_pop(value), F.lit(MIN_STDDEV)) for value in axes.values()
    ]
    scales = dict(zip(axes, station_features.agg(*stddevs).first()))
    points = station_features.withColumns(
        {axis: value / scales[axis] for axis, value in axes.items()}
    )
    clustered = cluster_points(points, [], segments)
    return clustered.select(
        *station_features.columns, F.col("cluster").alias("segment")
    )
