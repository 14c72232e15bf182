"""Usage to search: build and index the dashboard's search documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codes import (
    KILLED,
    is_two_wheeler,
    risk_category,
    normalize_road_name,
    parse_vehicle_category,
)
from roadlake.layout import FINAL_OUTPUT, FINAL_OUTPUT_JSON, SCHEMAS
from roadlake.session import materialize, run_concurrently
from roadlake.sinks.search import (
    BULK_BYTES,
    bulk_delete_entry,
    bulk_index_entry,
    replace_index,
    sized_entries,
    write_bulk,
)
from roadlake.sinks.tables import read_current_version, replacing
from roadlake.sources.database import ExternalTable
from roadlake.views.accidents import distinct_accidents
from roadlake.views.departments import build_risk_documents

# Document ID column for each dashboard index.
ID_COLUMNS = {"departments": "department", "accidents": "num_acc"}


def build_department_documents(spark: SparkSession, usage: str) -> DataFrame:
    """Build one search document per department from the usage JSON."""
    departments = read_current_version(
        spark, f"{usage}/{FINAL_OUTPUT_JSON}", SCHEMAS[FINAL_OUTPUT], "json"
    )
    return build_risk_documents(departments)


def index_risk_documents(
    spark: SparkSession,
    usage: str,
    index_path: str,
    destination: ExternalTable | None = None,
) -> DataFrame:
    """Rebuild the department index from the usage JSON, and return its documents."""
    return replace_index(
        build_department_documents(spark, usage), "department", index_path, destination
    )


def publish_indexes(
    departments: DataFrame,
    accidents: DataFrame,
    search: str,
    destination: ExternalTable,
    bulk_bytes: int = BULK_BYTES,
) -> None:
    """Rebuild both dashboard indexes, as bulk files in ``search`` and at ``destination``.

    A failure in one index does not stop the other.
    """
    tasks = [
        partial(
            replace_index,
            documents,
            id_column,
            f"{search}/{name}",
            destination,
            bulk_bytes,
        )
        for documents, (name, id_column) in zip(
            (departments, accidents), ID_COLUMNS.items()
        )
    ]
    run_concurrently(departments.sparkSession, *tasks)


def write_index_changes(departments: DataFrame, output_path: str) -> DataFrame:
    """Write bulk actions that apply price changes to the department index, and return the changes.

    ``departments`` has ``total_accidents`` and the published ``old_price`` and ``new_price``, each
    null where that snapshot has no price for the department.
    """
    old, new = F.col("old_price"), F.col("new_price")
    action = (
        F.when(old.isNull(), "create").when(new.isNull(), "delete").otherwise("update")
    )
    changes = materialize(
        departments.filter(~old.eqNullSafe(new)).select(
            "department",
            action.alias("action"),
            old,
            new,
            F.col("total_accidents").cast("int"),
            risk_category(F.col("total_accidents")).alias("risk_category"),
        )
    )
    documents = build_risk_documents(changes.withColumn("avg_fuel_price", new))
    entry = F.when(
        F.col("avg_fuel_price").isNull(), bulk_delete_entry(F.col("department"))
    ).otherwise(bulk_index_entry(F.col("department"), F.struct(*documents.columns)))
    with (
        sized_entries(documents, entry) as entries,
        replacing(departments.sparkSession, output_path) as staging_path,
    ):
        write_bulk(entries, staging_path)
    return changes


def build_accident_documents(
    accidents: DataFrame,
    vehicles: DataFrame,
    road_users: DataFrame,
    road_places: DataFrame,
) -> DataFrame:
    """Build one nested document per two-wheeler accident from all four accident files."""
    user_counts = (
        road_users.dropDuplicates(["id_usager"])
        .groupBy("num_acc", "id_vehicule")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("grav") == KILLED).alias("killed"),
        )
    )
    distinct_vehicles = vehicles.select(
        "num_acc",
        "id_vehicule",
        parse_vehicle_category(F.col("catv")).alias("category"),
        F.lit(True).alias("listed"),
    ).dropDuplicates(["num_acc", "id_vehicule"])
    vehicle = F.struct("id_vehicule", "category", F.zeroifnull("users").alias("users"))
    # Use an outer join so road users with no matching vehicle still count toward fatalities.
    accident_summaries = (
        distinct_vehicles.join(user_counts, ["num_acc", "id_vehicule"], "full")
        .groupBy("num_acc")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("listed"), vehicle))).alias(
                "vehicles"
            ),
            F.zeroifnull(F.sum("killed")).alias("killed"),
            F.bool_or(is_two_wheeler(F.col("category"))).alias("has_two_wheeler"),
        )
        .filter("has_two_wheeler")
    )
    roads = road_places.groupBy("num_acc").agg(
        F.sort_array(F.collect_set(normalize_road_name(F.col("voie")))).alias("roads")
    )
    return (
        distinct_accidents(accidents)
        .join(accident_summaries, "num_acc")
        .join(roads, "num_acc", "left")
        .select(
            "num_acc",
            F.col("dep").alias("department"),
            F.col("mois").alias("month"),
            F.col("atm").alias("weather"),
            "vehicles",
            F.coalesce("roads", F.array()).alias("roads"),
            "killed",
        )
    )


def index_accident_documents(
    accidents: DataFrame,
    vehicles: DataFrame,
    road_users: DataFrame,
    road_places: DataFrame,
    index_path: str,
) -> DataFrame:
    """Rebuild the accident drill-down index, and return its documents."""
    documents = build_accident_documents(accidents, vehicles, road_users, road_places)
    return replace_index(documents, "num_acc", index_path)
