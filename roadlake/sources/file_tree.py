"""List and read a directory tree as a DataFrame of files.

Spark's ``binaryFile`` source skips empty files and names that start with a dot or an underscore.
Inventories and backups need every file, so the tree is listed breadth-first on the executors.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.errors import MissingInputError
from roadlake.operators.tasks import flat_map_rows
from roadlake.session import materialize
from roadlake.storage import FileStore

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes bigint, is_folder boolean"
)


def list_tree(spark: SparkSession, store: FileStore, folder: str = "") -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``size_bytes`` for every file under ``folder``."""

    def list_folder(file_path: str) -> Iterator[dict]:
        for key, info in store.entries(file_path):
            yield {
                "file_path": key,
                "modified_at": info.mtime,
                "size_bytes": info.size,
                "is_folder": info.type == FileType.Directory,
            }

    if not store.has_folder(folder):
        raise MissingInputError(f"there is no folder at {store.uri}/{folder}")
    parallelism = spark.sparkContext.defaultParallelism
    pending_folders = spark.range(1).select(F.lit(folder).alias("file_path"))
    files_by_level = []
    while not pending_folders.isEmpty():
        entries = flat_map_rows(pending_folders, list_folder, _ENTRY_SCHEMA)
        entries = materialize(entries.repartition(parallelism, "file_path"))
        files_by_level.append(entries.filter(~F.col("is_folder")).drop("is_folder"))
        pending_folders = entries.filter("is_folder").select("file_path")
    return reduce(DataFrame.union, files_by_level)


def read_files(listing: DataFrame, store: FileStore) -> DataFrame:
    """Read the listed files into the ``raw_files`` schema. Filter the listing before calling."""

    def read_file(file_path: str, modified_at: datetime) -> Iterator[dict]:
        with store.open(file_path) as stream:
            yield {
                "file_path": file_path,
                "modified_at": modified_at,
                "file_bytes": stream.read(),
            }

    schema = "file_path string, modified_at timestamp, file_bytes binary"
    return flat_map_rows(
        listing.select("file_path", "modified_at"), read_file, schema, batch_rows=1
    )


def read_tree(
    spark: SparkSession, store: FileStore, folder: str = "", ending: str = ""
) -> DataFrame:
    """Apply ``read_files`` to all files under ``folder`` with the suffix ``ending``."""
    listing = list_tree(spark, store, folder)
    return read_files(listing.filter(F.col("file_path").endswith(ending)), store)
