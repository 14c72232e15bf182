"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadlake.streaming.tables import (
    LiveTable,
    merge_latest_by_key,
    merge_totals_by_key,
)


@dataclass(frozen=True)
class LiveJob:
    """Running queries, a reader for their current result, and an optional completion callback."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    conclude: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, all are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        if self.conclude:
            self.conclude()
        return self.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveJob":
        """Return a copy of this job that applies ``transform`` to its result on read."""
        return replace(self, read=lambda: transform(self.read()))


def start(
    writer: DataStreamWriter, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/checkpoints/{name}"
    )


def append_to_folder(
    rows: DataFrame, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``folder/name`` with exactly-once semantics."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return start(writer, folder, name, every)


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    name: str,
    every: str | None,
) -> LiveJob:
    """Upsert the changed rows of a streaming aggregation into the table ``folder/name``."""
    path = f"{folder}/{name}"
    table = LiveTable(
        aggregated_df.sparkSession,
        path,
        aggregated_df.schema,
        merge=merge_latest_by_key(*keys),
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.add)
    return LiveJob([start(writer, folder, name, every)], table.read)


def start_incremental_aggregation(
    rows: DataFrame,
    day: Column,
    folder: str,
    name: str,
    every: str | None,
    **aggregates: Callable[[str], Column],
) -> LiveJob:
    """Maintain ``aggregates`` in the table ``folder/name``, grouped by all remaining columns.

    No state store or watermark is used: each batch appends its partial aggregates to the day
    partitions it touches, however late the data is. Each aggregate must preserve its column's type.
    """
    merge = merge_totals_by_key(
        [column for column in rows.columns if column not in aggregates], **aggregates
    )
    table = LiveTable(rows.sparkSession, f"{folder}/{name}", rows.schema, day, merge)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(merge(batch_df.withColumn("batch", F.lit(batch_id))), batch_id)

    return LiveJob(
        [start(rows.writeStream.foreachBatch(process_batch), folder, name, every)],
        table.read,
    )
