"""Raw to formatted: enrich road users with their vehicle, accident and road details."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.functions.cells import integer
from roadlake.functions.codes import parse_vehicle_category
from roadlake.functions.paths import segment
from roadlake.layout import (
    CHARACTERISTICS_FILE,
    PLACES_FILE,
    ROAD_USERS,
    USERS_FILE,
    VEHICLES_FILE,
    quarantine,
)
from roadlake.operators.joins import attach
from roadlake.operators.ranking import last_per_key
from roadlake.session import materialize, run_concurrently
from roadlake.sinks.tables import (
    safe_partition_value,
    read_partitioned,
    replacing_partitions,
)
from roadlake.sources.deliveries import (
    DELIVERY_ORDER,
    Deliveries,
    get_rejected_lines,
    good_lines,
    parse_keyed_lines,
)

SCHEMA = (
    "folder_year string, id_usager bigint, num_acc bigint, user_role int, injury int, category int,"
    " department string, month int, speed_limit int"
)

# For each file, the key column followed by the other required columns.
REQUIRED_COLUMNS_BY_FILE = {
    USERS_FILE: ("id_usager", "id_vehicule", "catu", "grav"),
    VEHICLES_FILE: ("id_vehicule", "catv"),
    CHARACTERISTICS_FILE: ("num_acc", "dep", "mois"),
    PLACES_FILE: ("num_acc", "vma"),
}


def road_users(
    users: DataFrame, vehicles: DataFrame, accidents: DataFrame, places: DataFrame
) -> DataFrame:
    """Join the valid lines of the four files into one row per year and road user.

    Keeps the last delivered line for each key. Users with no join match are kept, with nulls.
    """

    def select_latest(lines: DataFrame, key: str, **columns) -> DataFrame:
        latest = last_per_key(lines, ["folder_year", key], DELIVERY_ORDER).withColumns(
            columns
        )
        return latest.select(*dict.fromkeys(["folder_year", "num_acc", key, *columns]))

    join_keys = ["folder_year", "num_acc"]
    users = select_latest(
        users,
        "id_usager",
        id_vehicule=integer(F.col("id_vehicule"), "bigint"),
        user_role=integer(F.col("catu")),
        injury=integer(F.col("grav")),
    )
    vehicles = select_latest(
        vehicles, "id_vehicule", category=parse_vehicle_category(F.col("catv"))
    )
    accidents = select_latest(
        accidents, "num_acc", department=F.col("dep"), month=integer(F.col("mois"))
    )
    speed_limits = places.groupBy(*join_keys).agg(
        F.max(integer(F.col("vma"))).alias("speed_limit")
    )
    with_vehicle = attach(users, vehicles, [*join_keys, "id_vehicule"], "left")
    enriched = attach(
        with_vehicle, accidents.join(speed_limits, join_keys, "full"), join_keys, "left"
    )
    return enriched.select([column.split()[0] for column in SCHEMA.split(",")])


def format_road_users(
    files: Deliveries, formatted: str, year: int | None = None
) -> DataFrame:
    """Overwrite the partitions of all delivered years, or only ``year``, and return the full table.

    Lines with the wrong field count or an invalid key are quarantined, also partitioned by year.
    """
    spark = files.sparkSession

    def parse_file(name: str) -> DataFrame:
        lines = parse_keyed_lines(files, year, name, *REQUIRED_COLUMNS_BY_FILE[name])
        return materialize(
            lines.withColumn("folder_year", segment(F.col("file_path"), 2))
        )

    def write_by_year(df: DataFrame, path: str) -> None:
        keyed = df.withColumn("year", safe_partition_value(F.col("folder_year")))
        keyed.hint("rebalance", "year").write.partitionBy("year").parquet(path)

    lines = run_concurrently(
        spark, *[partial(parse_file, name) for name in REQUIRED_COLUMNS_BY_FILE]
    )
    all_lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lines)
    rejected = get_rejected_lines(all_lines).withColumn(
        "folder_year", segment(F.col("file_path"), 2)
    )
    with ExitStack() as stack:
        targets = quarantine(formatted, ROAD_USERS), f"{formatted}/{ROAD_USERS}"
        staging_paths = [
            stack.enter_context(replacing_partitions(spark, target))
            for target in targets
        ]
        *_, years = run_concurrently(
            spark,
            partial(write_by_year, rejected, staging_paths[0]),
            partial(
                write_by_year, road_users(*map(good_lines, lines)), staging_paths[1]
            ),
            all_lines.select(safe_partition_value(F.col("folder_year")))
            .distinct()
            .collect,
        )
        # If a year now has no users or no rejected lines, an empty partition clears the old ones.
        for folder in (
            f"{path}/year={key}" for path in staging_paths for (key,) in years
        ):
            storage.make_folder(spark, folder)
    return read_road_users(spark, formatted)


def read_road_users(spark: SparkSession, formatted: str) -> DataFrame:
    """Read the formatted road users table."""
    table = read_partitioned(
        spark, f"{formatted}/{ROAD_USERS}", f"{SCHEMA}, year string"
    )
    return table.drop("year")
