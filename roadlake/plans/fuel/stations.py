"""Comparisons between fuel stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import normalize_text
from roadlake.functions.geo import is_placed
from roadlake.functions.sketches import build_hll_sketch, estimate_distinct_count
from roadlake.operators.components import connected_components
from roadlake.operators.joins import attach
from roadlake.operators.nearest import find_candidate_sites
from roadlake.operators.ranking import top_n_per_group
from roadlake.session import materialize
from roadlake.sources.tables import read_table
from roadlake.views.prices import (
    get_department_quotes,
    get_latest_geolocated_stations,
    price_entries,
    quotes,
    trailing_days_window,
    with_department,
)

NEIGHBOURS, NEIGHBOUR_RADIUS_KM = 5, 10.0

# Distances are rounded to multiples of this step so that floating-point error does not break ties.
DISTANCE_STEP_KM = 1e-9

# Each quote's search radius is known up front, so the join itself filters out more distant pairs.
# A few hundred comparisons per quote in the join cost less than shuffling through a finer grid.
QUOTES_PER_CELL = 512


def cheapest_stations(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` cheapest stations and the mean price per snapshot, department and fuel.

    The difference from the mean shows the savings from shopping around. Price ties are broken by
    ascending station id.
    """
    keys = ["snapshot_day", "department", "fuel"]
    quotes_df = get_department_quotes(
        read_table(spark, data_dir, "fuel_stations"), "ville"
    )
    avg_prices = quotes_df.groupBy(*keys).agg(
        F.avg("price").alias("department_avg_price")
    )
    return (
        top_n_per_group(quotes_df, keys, ["price", "station_id"], top_n, "price_rank")
        .join(avg_prices, keys)
        .select(
            *keys, "price_rank", "station_id", "ville", "price", "department_avg_price"
        )
    )


def station_neighbour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's latest prices with those of its five nearest neighbours within 10 km.

    A station competes with its neighbours rather than its whole department. Only stations quoting
    the same fuel are considered, and distance ties are broken by ascending station id.
    """
    stations = get_latest_geolocated_stations(
        read_table(spark, data_dir, "fuel_stations")
    )
    latest_quotes = materialize(quotes(stations, "lat", "lon"))
    points = latest_quotes.withColumnRenamed("station_id", "point_id")
    sites = latest_quotes.withColumnsRenamed(
        {"station_id": "site_id", "price": "other_price"}
    )

    # Self-matches are kept and ranked last, so stations without neighbours stay in the result.
    is_other_station = F.col("site_id") != F.col("point_id")
    candidate_pairs = find_candidate_sites(
        points,
        sites,
        NEIGHBOURS + 1,
        NEIGHBOUR_RADIUS_KM,
        keys=["fuel"],
        sites_per_cell=QUOTES_PER_CELL,
        points_are_sites=True,
    )
    nearest_first = [
        ~is_other_station,
        F.rint(F.col("distance_km") / DISTANCE_STEP_KM),
        "site_id",
    ]
    neighbour_price = F.when(is_other_station, F.col("other_price"))
    return (
        top_n_per_group(
            candidate_pairs, ["point_id", "fuel"], nearest_first, NEIGHBOURS
        )
        .groupBy(F.col("point_id").alias("station_id"), "fuel", "price")
        .agg(
            F.count(neighbour_price).alias("neighbours"),
            F.count_if(neighbour_price < F.col("price")).alias("cheaper_neighbours"),
            F.avg(neighbour_price).alias("neighbour_avg_price"),
        )
    )


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station ids to sites using connected components over shared positions or addresses.

    A station gets a new id when its ownership changes, which would split its price history. Each
    site is identified by its smallest station id.
    """
    lat = F.col("latitude")
    lon = F.col("longitude")
    address = normalize_text(F.col("adresse"))
    station_locations = materialize(
        read_table(spark, data_dir, "fuel_stations")
        .groupBy("station_id", "latitude", "longitude", "cp", "adresse")
        .agg(
            F.min("snapshot_day").alias("first_day"),
            F.max("snapshot_day").alias("last_day"),
        )
    )
    positions = station_locations.filter(is_placed(lat, lon)).select(
        "station_id", lat, lon
    )
    addresses = station_locations.filter((F.col("cp") != "") & (address != "")).select(
        "station_id", "cp", address.alias("address")
    )
    components = connected_components(
        _link_to_min_station(positions).union(_link_to_min_station(addresses))
    )
    site_members = materialize(
        station_locations.groupBy("station_id")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .join(components.withColumnRenamed("node", "station_id"), "station_id", "left")
        .withColumn("site_id", F.coalesce("component", "station_id"))
    )
    sites = site_members.groupBy("site_id").agg(
        F.count("*").alias("site_stations"),
        F.min("first_day").alias("site_first_day"),
        F.max("last_day").alias("site_last_day"),
    )
    return attach(site_members, sites, ["site_id"]).select("station_id", *sites.columns)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active stations per department: exactly per day, and approximately over 28 days.

    A mean based on few stations is unreliable. The 28-day count merges daily HLL sketches, which
    avoids replicating each station row 28 times.
    """
    window_28d = trailing_days_window(28, "department")
    return (
        price_entries(with_department(read_table(spark, data_dir, "fuel_stations")))
        .select("department", "snapshot_day", "station_id")
        .distinct()
        .groupBy("department", "snapshot_day")
        .agg(
            F.count("*").alias("stations_today"),
            build_hll_sketch("station_id").alias("sketch"),
        )
        .withColumn(
            "approx_stations_28d", estimate_distinct_count("sketch", window_28d)
        )
        .drop("sketch")
    )


def _link_to_min_station(stations: DataFrame) -> DataFrame:
    """Link each station to the smallest station id that matches it on all other columns.

    This emits at most one edge per row instead of one per pair of matching stations.
    """
    join_keys = [name for name in stations.columns if name != "station_id"]
    min_ids = (
        stations.groupBy(*join_keys)
        .agg(F.min("station_id").alias("right"), F.max("station_id").alias("greatest"))
        .filter(F.col("right") < F.col("greatest"))
    )
    return attach(stations, min_ids, join_keys).select(
        F.col("station_id").alias("left"), "right"
    )
