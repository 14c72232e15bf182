"""Read the raw Parquet tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from roadlake import storage
from roadlake.errors import MissingInputError

SCHEMAS = {
    "accidents": (
        "num_acc bigint, jour int, mois int, an int, hrmn string, lum int, dep string, com string,"
        " agg int, atm int, col int, adr string, lat string, lon string"
    ),
    "vehicles": (
        "id_vehicule bigint, num_acc bigint, num_veh string, catv string, choc int, manv int"
    ),
    "road_users": (
        "id_usager bigint, num_acc bigint, id_vehicule bigint, catu int, grav int, sexe int,"
        " an_nais int, secu1 int"
    ),
    "road_places": "num_acc bigint, catr int, voie string, pr int, surf int, vma int",
    "fuel_files": "file_id bigint, folder string, landed_at timestamp, xml_text string",
    "fuel_stations": (
        "station_id bigint, snapshot_day date, cp string, pop string, adresse string, ville string,"
        " latitude double, longitude double,"
        " prix array<struct<nom: string, maj: timestamp, valeur: string>>"
    ),
    "catalogue_answers": (
        "answer_id bigint, dataset string, fetched_at timestamp, http_status int, body string"
    ),
    "sensors": "id bigint, location string, value int",
    "alert_messages": (
        "message_id bigint, topic_partition int, received_at timestamp, payload string"
    ),
    "alert_outbox": "report_id bigint, reported_at timestamp, city string, severity int",
    "raw_files": "file_path string, modified_at timestamp, file_bytes binary",
    "district_counts": (
        "district_id bigint, an int, dep string, com string, inhabitants int, two_wheelers int"
    ),
    "postal_rounds": "round_id bigint, cp string, com string, ville string",
}

# Typical size of a Parquet row group, the smallest unit a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20

# By default, a file stream ignores new files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple raw tables and return them in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a raw table as a stream that picks up new files as they arrive.

    ``batch_bytes`` splits a large backlog into micro-batches, so progress survives a restart.
    """
    if not storage.exists(spark, table_path(data_dir, table_name)):
        raise MissingInputError(
            f"there is no table at {table_path(data_dir, table_name)}"
        )
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **rate_limit, maxFileAge=UNLIMITED_FILE_AGE
    )
    # A file stream requires a folder or a glob; the braces turn a single-file path into a glob.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def read_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str, streaming: bool = False
) -> DataFrame:
    """Read a table of documents, repartitioning it if the scan would leave cores idle."""
    table = read_table(spark, data_dir, table_name)
    df = stream_table(spark, data_dir, table_name) if streaming else table
    return repartition_for_parsing(df, table, table_path(data_dir, table_name))


def repartition_for_parsing(
    df: DataFrame, source_table: DataFrame, path: str
) -> DataFrame:
    """Repartition ``df`` if its source files at ``path`` are too few and small to use all cores.

    Parsing costs far more than reading, which justifies the shuffle. Larger tables are left as is.
    """
    spark = source_table.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    has_few_files = len(source_table.inputFiles()) < parallelism
    if (
        has_few_files
        and storage.size_bytes(spark, path) < parallelism * ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, source_table.columns[0])
    return df
