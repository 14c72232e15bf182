"""Ingestion and data quality checks for accident CSV deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.cells import INTEGER_PATTERN, is_plain_decimal
from roadlake.functions.paths import matches, segment
from roadlake.jobs import accident_tables
from roadlake.layout import ACCIDENT_FOLDER, ACCIDENT_SEPARATOR, quarantine
from roadlake.session import new_scratch_path
from roadlake.sources.catalogue import TARGET_FILES_BY_KEYWORD
from roadlake.sources.delimited import fits_header, split_records, unquote_field
from roadlake.sources.tables import read_for_parsing, read_table

# Ordered from narrowest to widest: each type can hold the values of those before it.
CELL_TYPES = ("empty", "int", "bigint", "double", "string")


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the four accident files are missing from each delivery folder.

    A missing vehicles file raises no error downstream: the accidents match no two-wheeler and are
    silently dropped from the totals. This check uses paths only and never reads file contents.
    """
    path = F.col("file_path")
    missing = [
        F.when(~F.bool_or(segment(path, -1) == name), name)
        for name in TARGET_FILES_BY_KEYWORD.values()
    ]
    return (
        read_table(spark, data_dir, "raw_files")
        .filter(matches(path, f"{ACCIDENT_FOLDER}/*/*/*"))
        .groupBy(
            segment(path, 2).alias("folder_year"), segment(path, 3).alias("delivery")
        )
        .agg(
            F.count("*").alias("files"),
            F.max("modified_at").alias("last_landed_at"),
            F.concat_ws(",", *missing).alias("missing"),
        )
        .withColumn("complete", F.col("missing") == "")
    )


def accident_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the characteristics files, returning typed values or a rejection reason for each line.

    Column order, case and names vary between deliveries, so each file is parsed using its own
    header. ``status`` is ``ok``, ``bad_shape``, ``bad_key`` or ``bad_cell``.
    """
    files = read_for_parsing(spark, data_dir, "raw_files")
    valid_df, rejected_df = accident_tables.load_characteristics(
        files, new_scratch_path(spark, "lines")
    )
    lines = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    year = segment(F.col("file_path"), 2).alias("folder_year")
    return lines.select(
        "file_path", year, "status", "num_acc", "dep", "mois", "lum", "atm"
    )


def accident_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the year's later deliveries into the accident table and return the result.

    The last delivered record for an accident replaces the entire row, and no rows are deleted.
    ``outcome`` indicates whether a row was inserted, updated or unchanged.
    """
    zone = new_scratch_path(spark, "corrections")
    table_path = f"{zone}/accidents"
    accident_tables.init_corrected_table(
        read_table(spark, data_dir, "accidents"), table_path
    )
    files = read_for_parsing(spark, data_dir, "raw_files")
    accident_tables.merge_corrections(
        files, table_path, quarantine(zone, "accident_lines")
    )
    return accident_tables.read_corrected(spark, table_path)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the widest type per file name and column, and count the deliveries that differ.

    Shows the effect of schema inference: ``dep`` is numeric in one file, where ``01`` loses its
    leading zero, and a string in another.
    """
    path = F.col("file_path")
    files = (
        read_for_parsing(spark, data_dir, "raw_files")
        .filter(path.startswith(f"{ACCIDENT_FOLDER}/") & path.endswith(".csv"))
        .select(path, segment(path, -1).alias("file_name"), "file_bytes")
    )
    # Treat the header as a row of empty cells so that header-only files still report their columns.
    value = F.when(F.col("position") > 0, unquote_field(F.col("cell"))).otherwise("")
    file_types = (
        split_records(files, ACCIDENT_SEPARATOR)
        .filter(fits_header())
        .select("*", F.posexplode("cells").alias("index", "cell"))
        .withColumns({"column_name": F.get("header", "index"), "value": value})
        .groupBy(path, "file_name", "column_name")
        .agg(F.max(_type_rank(F.col("value"))).alias("type_rank"))
    )
    column_stats = (
        file_types.groupBy("file_name", "column_name", "type_rank")
        .count()
        .groupBy("file_name", "column_name")
        .agg(
            F.sum("count").alias("files_with"),
            F.max("type_rank").alias("widest"),
            F.max_by("count", "type_rank").alias("files_widest"),
        )
    )
    return column_stats.join(files.groupBy("file_name").count(), "file_name").select(
        "file_name",
        "column_name",
        "files_with",
        (F.col("count") - F.col("files_with")).alias("files_without"),
        F.get(F.lit(list(CELL_TYPES)), "widest").alias("merged_type"),
        (F.col("files_with") - F.col("files_widest")).alias("files_narrower"),
    )


def _type_rank(text: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can hold the value."""
    rank = CELL_TYPES.index
    number = text.try_cast("bigint")
    integer_rank = (
        F.when(number.between(-(2**31), 2**31 - 1), rank("int"))
        .when(number.isNotNull(), rank("bigint"))
        .otherwise(rank("double"))
    )
    return (
        F.when(text == "", rank("empty"))
        .when(text.rlike(INTEGER_PATTERN), integer_rank)
        .when(is_plain_decimal(text), rank("double"))
        .otherwise(rank("string"))
    )
