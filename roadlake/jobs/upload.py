"""Upload the raw zone to the object store."""

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.errors import TransferError
from roadlake.functions.paths import object_key
from roadlake.operators.joins import attach
from roadlake.operators.tasks import flat_map_rows
from roadlake.session import materialize, spread
from roadlake.sinks.tables import replace_table
from roadlake.sources.file_tree import list_tree
from roadlake.storage import FileStore

KEY_PREFIX = "raw"

REPORT_SCHEMA = (
    "object_key string, source_path string, source_files bigint, size_bytes bigint, sha256 string,"
    " error string"
)


def upload_files(files: DataFrame, bucket: FileStore, report_path: str) -> DataFrame:
    """Upload each landed file in ``files`` as an object, and return one row per object.

    Uploads run in Spark tasks and are safe to rerun if interrupted. A failed file does not stop the
    rest: its ``error`` is written to ``report_path``, and ``TransferError`` is raised at the end.
    """
    return _copy_to_bucket(
        _deduplicate_by_object_key(files), bucket, report_path, source=None
    )


def upload_tree(
    spark: SparkSession,
    raw_store: FileStore,
    bucket: FileStore,
    report_path: str,
    changed_only: bool = False,
) -> DataFrame:
    """Upload a directory tree like ``upload_files``. Files are streamed and need not fit in memory.

    ``changed_only`` skips a file if its object in the bucket is newer and has the same size.
    """
    files = _deduplicate_by_object_key(list_tree(spark, raw_store))
    if changed_only and bucket.has_folder(KEY_PREFIX):
        objects = list_tree(spark, bucket, KEY_PREFIX).toDF(
            "object_key", "stored_at", "stored"
        )
        same_size = F.col("size_bytes") == F.col("stored")
        is_up_to_date = same_size & (F.col("stored_at") > F.col("modified_at"))
        files = files.join(objects, "object_key", "left").filter(
            ~is_up_to_date.eqNullSafe(True)
        )
    return _copy_to_bucket(spread(files, "file_path"), bucket, report_path, raw_store)


def _copy_to_bucket(
    files: DataFrame, bucket: FileStore, report_path: str, source: FileStore | None
) -> DataFrame:
    """Stream each file from ``source``, or upload its ``file_bytes`` if ``source`` is None."""

    def upload_file(file_bytes: bytes | None = None, **row) -> Iterator[dict]:
        try:
            with (
                source.open(row["source_path"]) if source else io.BytesIO(file_bytes)
            ) as stream:
                result = bucket.put(row["object_key"], stream)._asdict()
        except (OSError, ValueError) as error:
            result = {"error": str(error)}
        yield {**row, **result}

    uploads = files.select(
        "object_key",
        F.col("file_path").alias("source_path"),
        "source_files",
        *([] if source else ["file_bytes"]),
    )
    report = replace_table(
        flat_map_rows(uploads, upload_file, REPORT_SCHEMA).hint("rebalance"),
        report_path,
    )
    if failed_count := report.filter(F.col("error").isNotNull()).count():
        raise TransferError(
            f"{failed_count} files were not copied; {report_path} lists them"
        )
    return report.drop("error")


def _deduplicate_by_object_key(files: DataFrame) -> DataFrame:
    """Keep the latest file among those whose paths differ only by path separator.

    Key collisions are detected from paths alone. If there are few, file contents are not shuffled.
    """
    keyed = files.withColumn(
        "object_key", object_key(F.col("file_path"), f"{KEY_PREFIX}/")
    )
    collisions = materialize(
        keyed.groupBy("object_key")
        .agg(
            F.count("*").alias("source_files"),
            F.max(F.struct("modified_at", "file_path"))["file_path"].alias("winner"),
        )
        .filter(F.col("source_files") > 1)
    )
    return (
        attach(
            keyed, collisions, ["object_key"], "left", lookup_rows=collisions.count()
        )
        .filter(F.col("winner").isNull() | (F.col("winner") == F.col("file_path")))
        .fillna({"source_files": 1})
    )
