"""Ingestion and audits of the price feed's XML snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.functions.cells import null_if_empty
from roadlake.functions.dates import is_date_folder, utc_date
from roadlake.jobs.landing import land_snapshots, read_landed_stations
from roadlake.jobs.price_tables import load_price_records, read_price_records
from roadlake.session import new_scratch_path
from roadlake.sources.price_feed import audit_files
from roadlake.sources.tables import read_for_parsing, read_table


def fuel_snapshot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed folder's size, whether its name is a date, and whether it is the latest.

    Shows which folder the format job will read. Selection depends only on the folder name, so
    late-arriving files and backup folders do not affect it.
    """
    char_count = F.zeroifnull(F.length("xml_text"))
    is_dated = F.col("dated")
    folder_window = Window.partitionBy("dated").orderBy("folder")
    return (
        read_table(spark, data_dir, "fuel_files")
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.count_if(char_count == 0).alias("empty_files"),
            F.sum(char_count).alias("total_chars"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("dated", is_date_folder(F.col("folder")))
        .withColumns(
            {
                "is_latest": is_dated & F.lead("folder").over(folder_window).isNull(),
                "previous_folder": F.when(
                    is_dated, F.lag("folder").over(folder_window)
                ),
            }
        )
    )


def fuel_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each XML file and count the records that a load would skip.

    ``status`` is ``ok``, ``empty``, ``malformed`` or ``bad_price``. The counts are null for a file
    that cannot be parsed.
    """
    count_cols = (
        "stations",
        "skipped_stations",
        "blank_prices",
        "good_prices",
        "bad_prices",
    )
    return audit_files(read_for_parsing(spark, data_dir, "fuel_files")).select(
        "file_id",
        "folder",
        "status",
        *[F.col(name).cast("bigint") for name in count_cols],
    )


def fuel_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dated snapshot's completeness by days elapsed since the snapshot date.

    The format job reads the latest folder even if it is incomplete, so this shows how long to delay
    the job. ``share_landed`` is the cumulative fraction of the snapshot's price records.
    """
    folder = F.col("folder")
    record_count = F.col("price_records")
    files = read_for_parsing(spark, data_dir, "fuel_files").withColumn(
        "days_late", F.datediff(utc_date(F.col("landed_at")), folder.try_cast("date"))
    )
    accepted_prices = F.when(F.col("status") == "ok", F.col("good_prices")).otherwise(0)
    snapshot_window = Window.partitionBy(folder)
    running_total = F.sum(record_count).over(snapshot_window.orderBy("days_late"))
    return (
        audit_files(
            files.filter(is_date_folder(folder) & F.col("days_late").isNotNull())
        )
        .groupBy(folder, "days_late")
        .agg(F.count("*").alias("files"), F.sum(accepted_prices).alias("price_records"))
        .withColumn(
            "share_landed",
            F.try_divide(running_total, F.sum(record_count).over(snapshot_window)),
        )
    )


def fuel_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the prices in all accepted files into a table partitioned by snapshot folder.

    This saves downstream jobs from re-parsing the XML. Undated folders, duplicate stations and zero
    prices are all retained.
    """
    zone = new_scratch_path(spark, "prices")
    files = read_for_parsing(spark, data_dir, "fuel_files")
    load_price_records(files, f"{zone}/price_records", f"{zone}/loaded_files")
    return read_price_records(spark, f"{zone}/price_records").drop("snapshot")


def land_fuel_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station history as XML snapshots and return counts for each dated folder.

    The format job can then replay any of these days. Values are written unchanged, including
    invalid prices, and the counts are computed by reading the files back.
    """
    raw_dir = new_scratch_path(spark, "raw")
    land_snapshots(read_table(spark, data_dir, "fuel_stations"), raw_dir)
    prices = F.coalesce("prix", F.array())
    non_empty_prices = F.filter(prices, lambda price: price["_valeur"] != "")
    return (
        read_landed_stations(spark, raw_dir)
        .withColumns({"prices": F.size(prices), "filled": F.size(non_empty_prices)})
        .groupBy("folder")
        .agg(
            F.count("*").alias("stations"),
            F.count_distinct("_id").alias("distinct_stations"),
            F.count_distinct(null_if_empty(F.col("_cp"))).alias("postal_codes"),
            F.sum("prices").alias("price_elements"),
            F.sum("filled").alias("filled_prices"),
        )
    )
