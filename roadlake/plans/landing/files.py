"""File-level operations and reports for the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.jobs.landing import unpack_fuel_archives
from roadlake.jobs.upload import upload_files
from roadlake.layout import Lake
from roadlake.operators.joins import attach
from roadlake.session import materialize, new_scratch_path
from roadlake.sources.tables import read_for_parsing, read_table
from roadlake.storage import get_file_store


def land_fuel_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fuel archives and report their members and any corrupt archives.

    Each member is listed with its uncompressed size and checksum. Members whose path escapes the
    target directory (path traversal) are marked ``unsafe`` and not written.
    """
    files = read_for_parsing(spark, data_dir, "raw_files")
    lake = Lake(new_scratch_path(spark, "lake"))
    return unpack_fuel_archives(files, lake.raw, lake.landing)


def upload_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the raw zone to a directory that simulates a bucket and return the stored objects.

    Empty and hidden files are included. Backslashes are normalized to slashes, and the newest file
    is kept if object keys then collide.
    """
    output_dir = new_scratch_path(spark, "upload")
    files = read_for_parsing(spark, data_dir, "raw_files")
    return upload_files(
        files, get_file_store(spark, f"{output_dir}/bucket"), f"{output_dir}/report"
    )


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and sizes for every folder; the root is the empty string.

    Useful for tracking storage usage and spotting stale sources. Empty and hidden files are
    included.
    """
    size = F.octet_length("file_bytes").cast("bigint")
    segments = F.split("file_path", "/")
    # Pre-aggregate by parent folder so that only the subtotals are rolled up to its ancestors.
    parent_stats = (
        read_table(spark, data_dir, "raw_files")
        .select("file_path", "modified_at", size.alias("size"))
        .groupBy(F.slice(segments, 1, F.size(segments) - 1).alias("parent"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
            F.sum("size").alias("total_bytes"),
            F.max("modified_at").alias("newest"),
            F.min(F.struct(-F.col("size"), "file_path")).alias("largest"),
        )
    )
    depth = F.col("depth")
    return (
        parent_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size("parent")))
        )
        .withColumn("folder", F.array_join(F.slice("parent", 1, depth), "/"))
        .filter((depth == 0) | (F.col("folder") != ""))
        .groupBy("folder", "depth")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("files", "empty_files", "total_bytes")
            ],
            F.max("newest").alias("newest_modified_at"),
            F.min("largest")["file_path"].alias("largest_file"),
        )
    )


def raw_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files by content hash, shuffling digests rather than file contents.

    A delivery ingested twice is double-counted in a refresh. The earliest copy is treated as the
    original, empty files are excluded, and nothing is deleted.
    """
    digests = materialize(
        read_table(spark, data_dir, "raw_files")
        .select(
            "file_path",
            "modified_at",
            F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
            F.unhex(F.sha2("file_bytes", 256)).alias("digest"),
        )
        .filter(F.col("size_bytes") > 0)
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
                "original_path"
            ),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        attach(digests, duplicate_digests, ["digest"])
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "size_bytes", "copies")
    )
