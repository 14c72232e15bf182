"""Vectorized text processing that stores each batch in one byte array to avoid per-word loops."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    hash_spans,
    mix64,
    concat_ranges,
    find_runs,
    from_binary_array,
)

BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a batch of empty texts is bounded too.
ROW_BYTES = 64

# Translation table: 0 for the ASCII whitespace that separates words, 1 for any other byte.
WORD_BYTE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts, each followed by a newline, with eight more as trailing padding."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordSpans(NamedTuple):
    """Byte offsets and hashes of all words in order, plus the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def to_text_buffer(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Convert a string column to a ``TextBuffer``, treating nulls as empty strings."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    binary_texts = column.cast(pa.large_binary()).fill_null(b"")
    data, lengths = from_binary_array(
        pc.binary_join_element_wise(binary_texts, empty, newline), np.uint8
    )
    offsets = lengths_to_offsets(lengths)
    return TextBuffer(
        np.append(data, np.full(8, ord("\n"), np.uint8)), offsets[:-1], offsets[1:] - 1
    )


def split_lines(texts: TextBuffer) -> tuple[TextBuffer, np.ndarray]:
    """Return the non-empty lines as a view of the same buffer, and the line count of each text."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    counts = np.diff(np.searchsorted(starts, texts.starts), append=len(starts))
    return TextBuffer(texts.data, starts, ends), counts


def split_words(texts: TextBuffer) -> WordSpans:
    """Split texts into words on ASCII whitespace. Word hashes are ASCII case-insensitive."""
    raw = texts.data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(raw.translate(WORD_BYTE_MASK), bool), prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    hashes = hash_spans(np.frombuffer(raw.lower(), np.uint8), starts, ends)
    counts = np.diff(np.searchsorted(starts, texts.starts), append=len(starts))
    return WordSpans(starts, ends, hashes, counts)


def hash_shingles(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``width``-word shingle, and the shingle count of each text.

    A text with at least one word but fewer than ``width`` yields one shingle of all its words.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    rolling_hashes = padded[: offsets[-1]].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : offsets[-1] + shift]
    return mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), counts


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``batch_bytes`` bytes of ``text`` each."""
    pending, total_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        offsets = total_bytes + lengths_to_offsets(row_sizes)
        for start, length in zip(*find_runs(offsets[:-1] // batch_bytes)):
            pending.append(batch.slice(start, length))
            if offsets[start + length] // batch_bytes > offsets[start] // batch_bytes:
                yield pa.Table.from_batches(pending)
                pending = []
        total_bytes = offsets[-1]
    if pending:
        yield pa.Table.from_batches(pending)


def make_arrow_table_builder(schema: str) -> Callable[[dict], pa.Table]:
    """Return a function that builds Arrow tables with a Spark schema's column order and types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.Table], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of about ``batch_bytes`` bytes of ``text``, without a shuffle.

    ``batch_fn`` must return the columns of ``schema``.
    """
    build_table = make_arrow_table_builder(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes):
            yield from build_table(batch_fn(batch)).to_batches()

    return df.mapInArrow(map_partition, schema)
