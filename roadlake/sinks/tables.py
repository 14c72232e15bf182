"""Replace stored tables without exposing partial writes.

Spark's ``overwrite`` mode deletes the old table before the job has produced a row. Here the new
version is written to a staging directory and renamed into place once complete, so a job can also
read the table it replaces. Previous versions are archived in ``_versions/<table>/`` next to the
table, or next to the ancestor directory passed as ``outside``.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake import storage
from roadlake.errors import MissingInputError
from roadlake.session import run_concurrently


def new_staging_path(target: str, outside: str | None = None) -> str:
    """Return a unique staging path that can be renamed to ``target``."""
    return f"{_versions(target, outside)}/staged-{uuid.uuid4().hex}"


def resolve_current_path(
    spark: SparkSession, target: str, outside: str | None = None
) -> str | None:
    """Return the path of the current version of ``target``, or None if there is none.

    This is ``target`` itself, unless ``publish`` was interrupted between its two renames.
    """
    candidates = (target, f"{_versions(target, outside)}/outgoing")
    return next((path for path in candidates if storage.exists(spark, path)), None)


def resolve_partition_paths(
    spark: SparkSession, table_path: str, outside: str | None = None
) -> dict[str, str]:
    """Map each partition directory to its current path, for a table replaced per partition."""
    paths = {
        name: f"{table_path}/{name}" for name in storage.child_names(spark, table_path)
    }
    for name in storage.child_names(spark, _versions(table_path, outside)):
        if name not in paths and (
            path := resolve_current_path(
                spark, f"{table_path}/{name}", outside or table_path
            )
        ):
            paths[name] = path
    return paths


def read_current_version(
    spark: SparkSession,
    target: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current version of a table, or raise ``MissingInputError`` if there is none."""
    path = resolve_current_path(spark, target)
    if path is None:
        raise MissingInputError(f"there is no table at {target}")
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_partitioned(
    spark: SparkSession, table_path: str, schema: str, file_column: str | None = None
) -> DataFrame:
    """Read the current version of each partition of a Parquet table; empty if there are none.

    The partition column must be last in ``schema``. Set ``file_column`` to add a column with each
    row's source file path.
    """
    *_, partition_field = StructType.fromDDL(schema)
    metadata_columns = (
        [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    )

    def read_parquet(*paths: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths).select("*", *metadata_columns)

    dfs = [
        (
            read_parquet(table_path)
            if storage.exists(spark, table_path)
            else read_parquet()
        )
    ]
    for name, path in resolve_partition_paths(spark, table_path).items():
        if path != f"{table_path}/{name}":
            partition_value = F.lit(name.partition("=")[2]).cast(
                partition_field.dataType
            )
            dfs.append(
                read_parquet(path).withColumn(partition_field.name, partition_value)
            )
    return reduce(DataFrame.union, dfs)


def publish(
    spark: SparkSession, staging_path: str, target: str, outside: str | None = None
) -> None:
    """Promote a fully written staging directory to the current version of ``target``."""
    outgoing_path = f"{_versions(target, outside)}/outgoing"
    if storage.exists(spark, target):
        archive_version(spark, outgoing_path, target, outside)
        storage.move(spark, target, outgoing_path)
    storage.move(spark, staging_path, target)
    archive_version(spark, outgoing_path, target, outside)


def archive_version(
    spark: SparkSession, version_path: str, table_path: str, outside: str | None = None
) -> None:
    """Move a superseded directory, if it exists, into the table's version history."""
    if storage.exists(spark, version_path):
        archive_name = f"retired-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        storage.move(
            spark, version_path, f"{_versions(table_path, outside)}/{archive_name}"
        )


@contextmanager
def replacing(
    spark: SparkSession, target: str, outside: str | None = None
) -> Iterator[str]:
    """Yield a staging path that replaces ``target`` if the block exits without an error."""
    staging_path = new_staging_path(target, outside)
    yield staging_path
    publish(spark, staging_path, target, outside)


@contextmanager
def replacing_partitions(
    spark: SparkSession,
    target: str,
    rename: Callable[[str], str] = str,
    outside: str | None = None,
) -> Iterator[str]:
    """Yield a staging path, then overwrite only the partitions that were written to it.

    ``rename`` maps Spark's ``column=value`` to the directory name under ``target``.
    """
    staging_path = new_staging_path(target, outside)
    yield staging_path
    for name in list_partition_names(spark, staging_path):
        publish(
            spark,
            f"{staging_path}/{name}",
            f"{target}/{rename(name)}",
            outside or target,
        )


def safe_partition_value(value: Column) -> Column:
    """Return ``value`` if it is a portable directory name, otherwise its SHA-1 hash."""
    return F.when(value.rlike(r"\A[0-9a-z][0-9a-z_.-]{0,31}\z"), value).otherwise(
        F.sha1(value)
    )


def list_partition_names(spark: SparkSession, table_path: str) -> list[str]:
    """List the ``column=value`` directories of a partitioned table."""
    return [name for name in storage.child_names(spark, table_path) if "=" in name]


def replace_table(rows: DataFrame, target: str) -> DataFrame:
    """Replace a Parquet table and return its new contents."""
    spark = rows.sparkSession
    with replacing(spark, target) as staging_path:
        rows.write.parquet(staging_path)
    return read_current_version(spark, target, rows.schema)


def replace_tables(*writes: tuple[DataFrame, str]) -> list[DataFrame]:
    """Run ``replace_table`` concurrently for each ``(rows, target)`` pair."""
    spark = writes[0][0].sparkSession
    return run_concurrently(
        spark, *[partial(replace_table, rows, target) for rows, target in writes]
    )


def replace_table_and_quarantine(
    rows: DataFrame, is_valid: Column, table_path: str, quarantine_path: str
) -> list[DataFrame]:
    """Replace the table with the valid rows and the quarantine with the rest, and return both.

    Both come from a single partitioned write, so ``rows`` are computed once without caching.
    """
    spark = rows.sparkSession
    staging_path = new_staging_path(table_path)
    flagged_df = rows.withColumn("accepted", is_valid.eqNullSafe(True))
    flagged_df.write.partitionBy("accepted").parquet(staging_path)
    for partition_value, target in (("false", quarantine_path), ("true", table_path)):
        partition_path = f"{staging_path}/accepted={partition_value}"
        if not storage.exists(spark, partition_path):
            rows.limit(0).write.parquet(partition_path)
        publish(spark, partition_path, target)
    return [
        read_current_version(spark, target, rows.schema)
        for target in (table_path, quarantine_path)
    ]


def _versions(target: str, outside: str | None) -> str:
    parent = posixpath.dirname((outside or target).rstrip("/"))
    return posixpath.join(parent, "_versions", target.removeprefix(parent).strip("/"))
