"""NumPy helpers for ragged arrays, represented as a flat array plus segment lengths."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. Unsigned sums wrap on overflow."""
    cumulative = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of elements that are equal in all columns."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct_pairs(
    keys: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (64-bit key, row index) pairs and sort them by key, then by row."""
    order = np.argsort(keys)
    keys = keys[order]
    is_run_start = run_start_mask(keys)
    pairs = np.sort((np.cumsum(is_run_start) - 1) << 32 | row_indices[order])
    pairs = pairs[run_start_mask(pairs)]
    return keys[is_run_start][pairs >> 32], pairs & 0xFFFFFFFF


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def sliding_reduce(
    values: np.ndarray, width: int, reducer: Callable = np.minimum
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``reducer`` (minimum by default)."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted. Ends are exclusive."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def machine_word_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """View a byte array as overlapping machine words, one per byte offset."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray((count,), dtype, data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Requires 8 bytes of padding after the last span."""
    words = machine_word_view(data)
    lengths = ends - starts
    first_words = words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_words ^ lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_words)
    span_ids = np.repeat(long_spans, n_tail_words)
    tail_words = (
        words[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(tail_words ^ ~offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_tail_words),
    )
    return hashes


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, avoiding per-element overhead in Spark."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array and per-row element counts."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    lengths = pc.binary_length(binary).to_numpy() // np.dtype(dtype).itemsize
    if not lengths.any():
        return np.empty(0, dtype), lengths
    _, offsets, data = binary.buffers()
    start = np.frombuffer(offsets, np.int64, 1, 8 * binary.offset)[0]
    return np.frombuffer(data, dtype, lengths.sum(), start), lengths


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a NumPy structured array from the given columns."""
    packed = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        packed[name] = values
    return packed
