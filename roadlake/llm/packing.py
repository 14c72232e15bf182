"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Tasks tokenize the documents and split them into pieces. A single packing plan is computed for the
corpus from the histogram of piece lengths, and each piece is assigned a slot by its rank among
pieces of the same length.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from roadlake.llm.encoding import encode_texts, read_tokenizer
from roadlake.llm.packing_plan import Layout, plan_sequences
from roadlake.llm.tables import select_id_and_text, get_shuffle_partitions, stored
from roadlake.llm.texts import make_arrow_table_builder
from roadlake.operators.joins import attach

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_seats",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    keep_ids: bool = False,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split it into pieces of ``capacity`` tokens.

    Splits are aligned to the end of the text, so only the first piece can be shorter.
    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids_crc32``, the
    checksum of the token IDs as little-endian 32-bit integers. With ``keep_ids``, those bytes are
    also returned as ``ids``. An empty text produces a single one-token piece.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    schema = f"{PIECES_SCHEMA}, ids binary" if keep_ids else PIECES_SCHEMA
    build_table = make_arrow_table_builder(schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids, token_counts in encode_texts(
            batches, tokenizer_bc.value, special_as_text
        ):
            ids = np.insert(ids, np.cumsum(token_counts), eos_token_id).astype("<u4")
            n_pieces = token_counts // capacity + 1
            row_idx = segment_ids(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            ends = token_counts[row_idx] % capacity + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            bounds = lengths_to_offsets(lengths).tolist()
            columns = {
                "doc_id": rows["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])
                ],
                "ids": to_binary_array(ids, lengths),
            }
            yield from build_table(columns).to_batches()

    return (
        select_id_and_text(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(tokenize_partition, schema)
    )


def build_slot_ranges(layouts: list[Layout]) -> pa.Table:
    """Return the rank range and starting sequence and offset for each length in each layout."""
    rows, next_rank, seq_id = [], {}, 0
    for content, count in layouts:
        offset = 0
        for length, copies in content:
            rows.append(
                (
                    length,
                    next_rank.get(length, 0),
                    count * copies,
                    copies,
                    seq_id,
                    offset,
                )
            )
            next_rank[length] = next_rank.get(length, 0) + count * copies
            offset += length * copies
        seq_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, salting to avoid skew from common lengths."""
    order_cols = "doc_id", "piece", "ids_crc32"
    # The file row index spreads even duplicate rows across salts and is stable across reads.
    row_hash = F.xxhash64(*order_cols, "_metadata.row_index")
    n_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("salt", F.pmod(row_hash, F.lit(n_salts)))
    window = Window.partitionBy("length").orderBy("salt")
    offsets = salted.groupBy("length", "salt").count()
    offsets = offsets.withColumn(
        "base", F.sum("count").over(window) - F.col("count")
    ).drop("count")
    row_num = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*order_cols)
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("base") + row_num - 1
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 64,
    small_item_ratio: float = 1 / 16,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to the output of ``tokenize_and_split``.

    Sequence IDs start at 0 and each sequence is filled contiguously from offset 0. See
    ``plan_sequences`` for the parameters. Only the length histogram (at most ``capacity`` rows) is
    collected to the driver.
    """
    pieces = stored(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    if max(histogram, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(histogram)} tokens fits no sequence of {capacity}"
        )
    slot_ranges = build_slot_ranges(
        plan_sequences(histogram, capacity, n_groups, small_item_ratio)
    )
    slot_ranges_df = pieces.sparkSession.createDataFrame(slot_ranges)
    return (
        attach(
            _rank_within_length(pieces),
            slot_ranges_df,
            ["length"],
            "inner",
            slot_ranges.num_rows,
        )
        .withColumn("seat", F.col("rank") - F.col("first_rank"))
        .filter("seat >= 0 AND seat < n_seats")
        .select(
            *pieces.columns,
            F.expr("first_sequence + seat DIV copies").alias("sequence_id"),
            F.expr("first_offset + seat % copies * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``.

    Requires pieces produced with ``keep_ids=True``.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )
