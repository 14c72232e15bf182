"""Parquet tables with idempotent micro-batch writes.

Spark replays the last micro-batch after a restart. Each batch is therefore written to a staging
path and committed by renaming it to directories named after its batch ID. A replayed batch leaves
existing directories unchanged.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlake import storage
from roadlake.operators.ranking import last_per_key
from roadlake.sinks.tables import (
    list_partition_names,
    archive_version,
    new_staging_path,
)

# A LiveTable partition is compacted once it has this many directories.
MERGE_AT = 16


def _with_batch_field(schema: StructType | str) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([*fields, StructField("batch", LongType())])


class AppendTable:
    """An append-only table partitioned as ``batch=<id>``, readable as standard Parquet."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = _with_batch_field(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        batch_path = f"{self._path}/batch={batch_id}"
        staging_path = new_staging_path(self._path)
        if not storage.exists(self._spark, batch_path):
            df.write.parquet(staging_path)
            storage.move(self._spark, staging_path, batch_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self._path] if storage.exists(self._spark, self._path) else []
        return self._spark.read.schema(self._schema).parquet(*paths).drop("batch")


class LiveTable:
    """A merge-on-read table of streaming state, where a batch only pays for partitions it touches.

    ``part`` computes a row's partition number, such as its event day. Each partition holds
    ``batch-<id>`` directories for recent batches and a compacted ``merged-<id>`` directory for all
    batches up to and including that ID. ``merge`` combines rows from multiple batches, including
    their ``batch`` column; without it, all rows are kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = _with_batch_field(schema)
        self._part = part
        self._merge = merge or (lambda df: df)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently and return its committed rows."""
        staging_path = new_staging_path(self._path)
        partition_col = F.lit(0) if self._part is None else self._part
        df = df.withColumns(
            {"batch": F.lit(batch_id).cast("long"), "part": partition_col}
        )
        df = df if self._part is None else df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(staging_path)

        batch_paths = []
        for partition_name in list_partition_names(self._spark, staging_path):
            if batch_id > 0:
                self._tidy(partition_name, batch_id)
            batch_paths.append(f"{self._path}/{partition_name}/batch-{batch_id}")
            if not storage.exists(self._spark, batch_paths[-1]):
                storage.move(
                    self._spark, f"{staging_path}/{partition_name}", batch_paths[-1]
                )
        return self._scan(batch_paths).drop("batch")

    def read(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before the batch with ID ``before``.

        If ``around`` is given, only the partitions that its rows map to are read.
        """
        if before == 0:
            partition_names = []
        elif around is None:
            partition_names = list_partition_names(self._spark, self._path)
        else:
            partition_names = [
                f"part={part}"
                for (part,) in around.select(self._part).distinct().collect()
            ]
        paths_per_partition = [self._current(name, before) for name in partition_names]
        df = self._scan(path for paths in paths_per_partition for path in paths)
        return (
            self._merge(df) if any(paths[1:] for paths in paths_per_partition) else df
        ).drop("batch")

    def _folders(
        self, partition_name: str, before: int | None
    ) -> list[tuple[int, bool, str]]:
        """List a partition's directories as ``(batch_id, is_compacted, path)``, oldest first."""
        entries = []
        for child in storage.child_names(self._spark, f"{self._path}/{partition_name}"):
            prefix, _, batch_id = child.partition("-")
            if before is None or int(batch_id) < before:
                entries.append(
                    (
                        int(batch_id),
                        prefix == "merged",
                        f"{self._path}/{partition_name}/{child}",
                    )
                )
        return sorted(entries)

    def _current(self, partition_name: str, before: int | None) -> list[str]:
        entries = self._folders(partition_name, before)
        start_index = max(
            (
                index
                for index, (_, is_compacted, _) in enumerate(entries)
                if is_compacted
            ),
            default=0,
        )
        return [path for *_, path in entries[start_index:]]

    def _tidy(self, partition_name: str, batch_id: int) -> None:
        """Compact a partition's earlier batches, which won't be replayed, once enough accumulate."""
        active_paths = self._current(partition_name, batch_id)
        staging_path = new_staging_path(self._path)
        if len(active_paths) >= MERGE_AT:
            superseded_entries = self._folders(partition_name, batch_id)
            self._merge(self._scan(active_paths)).hint("rebalance").write.parquet(
                staging_path
            )
            storage.move(
                self._spark,
                staging_path,
                f"{self._path}/{partition_name}/merged-{batch_id - 1}",
            )
            for *_, path in superseded_entries:
                archive_version(self._spark, path, self._path)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


def merge_latest_by_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row from the latest batch for each key (upsert)."""
    return lambda df: last_per_key(df, keys, ["batch"])


def merge_totals_by_key(
    keys: Sequence[str], **aggregates: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that combines partial results by key, with one aggregate per column."""
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {**aggregates, "batch": F.max}.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)
