"""Corpus-wide aggregation by shingle, window or trigger, without shuffling the text.

The corpus is written once, in blocks of a few megabytes bucketed by block ID. Each block
pre-aggregates to one request per key and sends it to the shard that owns the key. Shards respond
only for shared keys, and the responses are joined back to the bucketed blocks in place. This limits
skew: even a hot key found in a third of all documents reaches its shard only once per block.

Requests and responses are shuffled as packets: one row holds all records for a (block, shard) pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.llm.arrays import (
    to_binary_array,
    distinct_pairs,
    index_in,
    records,
    find_runs,
    from_binary_array,
)
from roadlake.llm.tables import select_id_and_text, materialize_bucketed
from roadlake.llm.texts import (
    BATCH_BYTES,
    TextBuffer,
    make_arrow_table_builder,
    rebatch_by_size,
    to_text_buffer,
)

PACKET_SCHEMA = "shard int, block bigint, records binary"
KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u2")])
MAX_DOC_FREQUENCY = np.iinfo(np.uint16).max
NULL_ID_SENTINEL = np.iinfo(np.int64).max


class Block(NamedTuple):
    """One block's documents in ascending ID order. ``ids`` maps nulls to the maximum int64."""

    number: int
    doc_id: pa.ChunkedArray
    ids: np.ndarray
    texts: TextBuffer


class ShuffleRecords(NamedTuple):
    """Shuffled records, each with its shard ID and block ID."""

    shards: np.ndarray
    blocks: np.ndarray
    records: np.ndarray

    def addresses(self) -> np.ndarray:
        """Combine each record's shard ID and key, in the format returned by ``address``."""
        return self.shards.astype(np.uint64) << 32 | self.records["key"]


def address(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a shard ID (upper 32 bits) and a key within that shard (lower 32 bits).

    Shards have a fixed size, so about one key in a few thousand collides and appears shared,
    regardless of corpus size. Collisions can cause false positives, but never false negatives.
    """
    return ((hashes >> 32) * np.uint64(shards) >> 32) << 32 | (hashes & 0xFFFFFFFF)


def pack_records(
    shards: np.ndarray | int, blocks: np.ndarray | int, payload: np.ndarray
) -> dict:
    """Pack records into packets. The records must already be grouped by shard and block."""
    shards, blocks = (
        np.broadcast_to(column, len(payload)) for column in (shards, blocks)
    )
    starts, lengths = find_runs(shards, blocks)
    return {
        "shard": shards[starts],
        "block": blocks[starts],
        "records": to_binary_array(payload, lengths),
    }


def unpack(packets: pa.Table, dtype: np.dtype) -> ShuffleRecords:
    """Unpack packets into individual records."""
    payload, lengths = from_binary_array(packets["records"], dtype)
    shards, blocks = (
        np.repeat(packets[name].to_numpy(), lengths) for name in ("shard", "block")
    )
    return ShuffleRecords(shards, blocks, payload)


def _rows_to_block(rows: pa.Table) -> Block:
    rows = rows.sort_by("place")
    ids = rows["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
    return Block(
        rows["block"][0].as_py(), rows["doc_id"], ids, to_text_buffer(rows["text"])
    )


@dataclass(frozen=True)
class BlockedCorpus:
    """A bucketed corpus table and its size in bytes.

    The columns are ``block``, ``place`` (row index within the block), ``doc_id`` and ``text``.
    """

    rows: DataFrame
    n_bytes: int
    block_bytes: int

    def shards(self, blocks_per_shard: int) -> int:
        """Return the shard count that gives each about ``blocks_per_shard`` blocks' worth of keys."""
        return max(1, math.ceil(self.n_bytes / (blocks_per_shard * self.block_bytes)))

    def map(self, func: Callable[[Block], dict], schema: str) -> DataFrame:
        """Apply ``func`` to each block to produce columns matching ``schema``."""
        build_table = make_arrow_table_builder(schema)
        return self.rows.groupBy("block").applyInArrow(
            lambda rows: build_table(func(_rows_to_block(rows))), schema
        )

    def map_with(
        self, other_df: DataFrame, func: Callable[[Block, pa.Table], dict], schema: str
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``other_df`` by block. Only ``other_df`` is shuffled."""
        build_table = make_arrow_table_builder(schema)
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: build_table(
                func(_rows_to_block(rows), other_rows)
            ),
            schema,
        )


def store_blocks(docs: DataFrame, block_bytes: int = BATCH_BYTES) -> BlockedCorpus:
    """Split each partition's documents into blocks and write them to shared storage."""
    schema = "block bigint, place int, doc_id bigint, text string"
    build_table = make_arrow_table_builder(schema)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch_by_size(batches, block_bytes), first_id
        ):
            ids, texts = batch.sort_by("doc_id").columns
            block_columns = {
                "block": np.full(len(ids), block_id),
                "place": np.arange(len(ids)),
            }
            yield from build_table(
                {**block_columns, "doc_id": ids, "text": texts}
            ).to_batches()

    rows = (
        select_id_and_text(docs)
        .mapInArrow(split_into_blocks, schema)
        .withColumn("n_bytes", F.octet_length("text"))
    )
    rows = materialize_bucketed(rows, "block")
    n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    return BlockedCorpus(rows.drop("n_bytes"), n_bytes, block_bytes)


def assign_batch_ids(df: DataFrame, id_col: str, batch_bytes: int) -> DataFrame:
    """Add a batch ID column that groups consecutive rows into about ``batch_bytes`` of ``text``."""

    def append_batch_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            rebatch_by_size(batches, batch_bytes), first_id
        ):
            yield from batch.append_column(
                id_col, pa.array(np.full(len(batch), batch_id))
            ).to_batches()

    return df.mapInArrow(
        append_batch_ids, StructType(list(df.schema)).add(id_col, "long")
    )


def process_shard_requests(
    requests_df: DataFrame,
    dtype: np.dtype,
    handler: Callable[[ShuffleRecords], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Group request packets by shard and return the response packets.

    ``handler`` returns a selector for the requests that get a response, and the response records.
    """
    build_table = make_arrow_table_builder(PACKET_SCHEMA)

    def process_shard(packets: pa.Table) -> pa.Table:
        requests = unpack(packets, dtype)
        selected, responses = handler(requests)
        return build_table(
            pack_records(
                requests.shards[selected], requests.blocks[selected], responses
            )
        )

    return requests_df.groupBy("shard").applyInArrow(process_shard, PACKET_SCHEMA)


def count_doc_frequencies(
    corpus: BlockedCorpus,
    extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    shards: int,
) -> DataFrame:
    """Return per-block packets with the document frequency of each key found in multiple documents.

    ``extract_keys`` returns a block's hashes and their row indices. Counts saturate at 65,535.
    """

    def build_requests(block: Block) -> dict:
        hashes, row_indices = extract_keys(block)
        keys, _ = distinct_pairs(address(hashes, shards), row_indices)
        starts, counts = find_runs(keys)
        payload = records(
            KEY_COUNT_DTYPE,
            key=keys[starts],
            count=np.minimum(counts, MAX_DOC_FREQUENCY),
        )
        return pack_records(keys[starts] >> 32, block.number, payload)

    def sum_counts(requests: ShuffleRecords) -> tuple[np.ndarray, np.ndarray]:
        keys = requests.records["key"]
        _, inverse = np.unique(keys, return_inverse=True)
        totals = np.minimum(
            np.bincount(inverse, requests.records["count"]), MAX_DOC_FREQUENCY
        )[inverse]
        is_shared = totals > 1
        return is_shared, records(
            KEY_COUNT_DTYPE, key=keys[is_shared], count=totals[is_shared]
        )

    return process_shard_requests(
        corpus.map(build_requests, PACKET_SCHEMA), KEY_COUNT_DTYPE, sum_counts
    )


def lookup_doc_frequencies(
    hashes: np.ndarray, packets: pa.Table, shards: int
) -> np.ndarray:
    """Look up each hash's document frequency in its block's ``count_doc_frequencies`` packets."""
    responses = unpack(packets, KEY_COUNT_DTYPE)
    counts = np.append(responses.records["count"].astype(np.int64), 1)
    return counts[index_in(address(hashes, shards), responses.addresses())]
