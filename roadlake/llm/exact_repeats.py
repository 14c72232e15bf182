"""Exact substring deduplication using suffix arrays over a prefix-free parse.

A *trigger* is a substring of about half the repeat length whose minimum rolling hash is at its
first or last position. This depends only on the substring, and triggers are dense enough that every
repeat contains one after its first byte. A *phrase* runs from one trigger through the next. Phrase
suffixes longer than a trigger are prefix-free, so the corpus suffixes can be sorted by

1. the rank of their phrase suffix in the suffix array of the dictionary, then by
2. the rank of the parse suffix that follows the phrase.

Both orderings are only needed up to the repeat length, and equal substrings have the same first
trigger, so the arrays are sharded by each phrase's closing trigger. Phrases whose trigger occurs in
no other document are never shuffled, and each distinct phrase and right context (the bytes after
it) is sorted only once. Hashes are used only for partitioning and pruning; every match is verified
by comparing bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    hash_spans,
    merge_spans,
    uncovered_mask,
    segment_ids,
    concat_ranges,
    records,
    run_start_mask,
    sliding_reduce,
    machine_word_view,
)
from roadlake.llm.blocks import (
    PACKET_SCHEMA,
    Block,
    ShuffleRecords,
    address,
    process_shard_requests,
    count_doc_frequencies,
    lookup_doc_frequencies,
    pack_records,
    store_blocks,
    unpack,
)
from roadlake.llm.tables import stored
from roadlake.llm.texts import BATCH_BYTES, TextBuffer

# The rolling hash multiplies each four-byte window by this odd constant.
HASHED_BYTES = 4
ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Result for a block's n-th distinct phrase and right context: the first document containing it, and
# a bitmask of the start positions in the phrase whose substring occurs in an even earlier document.
REPEAT_RESULT_DTYPE = np.dtype([("index", "<u4"), ("doc", "<i8"), ("repeated", "<u8")])


class PhraseParams(NamedTuple):
    """Parsing parameters derived from the repeat length."""

    repeat: int

    @property
    def trigger(self) -> int:
        """The longest trigger length guaranteed in every repeat, capped at 64 starts per phrase."""
        return min((self.repeat + HASHED_BYTES) // 2, 64 + HASHED_BYTES)

    @property
    def entry(self) -> np.dtype:
        """The shuffle dtype for a phrase and its right context; ``lead`` is the trigger offset."""
        max_length = self.trigger - HASHED_BYTES + self.repeat - 1
        metadata_fields = [
            ("length", "<u2"),
            ("lead", "u1"),
            ("index", "<u4"),
            ("doc", "<i8"),
        ]
        return np.dtype([("bytes", "u1", max_length), *metadata_fields])


class Phrases(NamedTuple):
    """Phrase occurrences. ``ends`` includes the right context that a repeat could extend into."""

    starts: np.ndarray
    triggers: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    trigger_hashes: np.ndarray

    def take(self, selection: np.ndarray) -> "Phrases":
        """Select occurrences by index array or boolean mask."""
        return type(self)(*(column[selection] for column in self))


def parse_phrases(texts: TextBuffer, params: PhraseParams) -> Phrases:
    """Return the phrases in which a repeat-length substring starts, in text order."""
    rolling_hashes = (
        machine_word_view(texts.data, "<u4") + ROLLING_HASH_MULTIPLIER
    ) * ROLLING_HASH_MULTIPLIER
    last_offset = params.trigger - HASHED_BYTES
    minima = sliding_reduce(rolling_hashes, last_offset + 1)
    triggers = np.flatnonzero(
        (minima == rolling_hashes[: len(minima)])
        | (minima == rolling_hashes[last_offset:])
    )

    rows = segment_ids(
        np.diff(np.searchsorted(triggers, texts.starts), append=len(triggers))
    )
    starts = np.maximum(np.append(0, triggers)[:-1], texts.starts[rows])
    ends = np.minimum(triggers + params.repeat - 1, texts.ends[rows])
    valid = np.flatnonzero(ends - starts >= params.repeat)
    triggers = triggers[valid]
    hashes = hash_spans(texts.data, triggers, triggers + params.trigger)
    return Phrases(starts[valid], triggers, ends[valid], rows[valid], hashes)


def rank_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank each byte span by the number of spans that sort before it; equal spans share a rank.

    Each pass sorts the spans that are still tied by their next few bytes.
    """
    words = machine_word_view(data)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    offsets = starts
    remaining = ends - starts
    groups = np.zeros(len(starts), np.uint64)
    while len(tied):
        # The sort key packs the group, the next bytes, and four bits for if and where the span ends.
        step = min(7, (60 - int(groups[-1]).bit_length()) // 8)
        next_bytes = (
            words[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, step)]
        ).byteswap() >> 64 - 8 * step
        keys = (groups << 8 * step | next_bytes) << 4 | np.minimum(
            remaining, step + 1
        ).astype(np.uint64)
        order = np.argsort(keys)
        tied = tied[order]
        offsets = offsets[order] + step
        remaining = remaining[order] - step

        positions = np.arange(len(tied))
        is_run_start = run_start_mask(keys[order])
        ranks[tied] += np.maximum.accumulate(positions * is_run_start)
        ranks[tied] -= np.maximum.accumulate(positions * run_start_mask(groups))
        unresolved = np.flatnonzero(
            (remaining > 0) & ~(is_run_start & np.roll(is_run_start, -1))
        )
        groups = np.cumsum(is_run_start[unresolved], dtype=np.uint64)
        tied = tied[unresolved]
        offsets = offsets[unresolved]
        remaining = remaining[unresolved]
    return ranks


def find_repeated_starts(entries: np.ndarray, params: PhraseParams) -> np.ndarray:
    """Return a bitmask per distinct entry of starts whose substring occurs in a smaller ``doc``."""
    data = entries.view(np.uint8)
    starts = np.arange(len(entries)) * entries.itemsize
    phrase_ends = starts + entries["lead"] + params.trigger
    ends = starts + entries["length"]

    # Build the phrase dictionary and rank its suffixes.
    _, dictionary, phrase_ids = np.unique(
        rank_strings(data, starts, phrase_ends), return_index=True, return_inverse=True
    )
    lead_lengths = entries["lead"][dictionary].astype(np.int64)
    suffix_ranks = rank_strings(
        data,
        concat_ranges(starts[dictionary], lead_lengths),
        np.repeat(phrase_ends[dictionary], lead_lengths),
    )

    # Rank the parse suffixes. Phrases are prefix-free, so phrase order matches byte order.
    parse_ranks = rank_strings(data, phrase_ends - params.trigger, ends)

    # Combine both ranks to sort every start position into corpus suffix order.
    counts = ends - starts - params.repeat + 1
    entry_ids = segment_ids(counts)
    offsets = concat_ranges(0, counts)
    suffix_keys = suffix_ranks[
        (np.cumsum(lead_lengths) - lead_lengths)[phrase_ids][entry_ids] + offsets
    ]
    order = np.argsort(suffix_keys << 32 | parse_ranks[entry_ids])
    entry_ids = entry_ids[order]
    offsets = offsets[order]

    # Adjacent starts with the same phrase suffix match if enough of their right context is equal.
    is_run_start = run_start_mask(suffix_keys[order])
    tied = np.flatnonzero(~is_run_start)
    curr_ends = phrase_ends[entry_ids[tied]]
    prev_ends = phrase_ends[entry_ids[tied - 1]]
    remaining = starts[entry_ids[tied]] + offsets[tied] + params.repeat - curr_ends
    words = machine_word_view(data)
    for pos in range(0, params.repeat - params.trigger - 1, 8):
        diff_bits = (words[curr_ends + pos] ^ words[prev_ends + pos]) & LOW_BYTE_MASKS[
            np.clip(remaining - pos, 0, 8)
        ]
        is_run_start[tied[diff_bits != 0]] = True

    doc_ids = entries["doc"][entry_ids]
    is_repeat = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    bitmasks = np.zeros(len(entries), np.uint64)
    np.bitwise_or.at(
        bitmasks,
        entry_ids[is_repeat],
        np.uint64(1) << offsets[is_repeat].astype(np.uint64),
    )
    return bitmasks


def _find_shard_repeats(
    requests: ShuffleRecords, params: PhraseParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and results for the shard entries that repeat text from an earlier document."""
    entries = requests.records
    starts = np.arange(len(entries)) * entries.itemsize
    ranks = rank_strings(entries.view(np.uint8), starts, starts + entries["length"])
    _, first_indices, inverse = np.unique(ranks, return_index=True, return_inverse=True)
    distinct = entries[first_indices]
    np.minimum.at(distinct["doc"], inverse, entries["doc"])
    first_doc_ids = distinct["doc"][inverse]
    bitmasks = find_repeated_starts(distinct, params)[inverse]
    mask = (first_doc_ids < entries["doc"]) | (bitmasks != 0)
    return mask, records(
        REPEAT_RESULT_DTYPE,
        index=entries["index"][mask],
        doc=first_doc_ids[mask],
        repeated=bitmasks[mask],
    )


def _find_shared_phrases(
    block: Block, counts: pa.Table, shards: int, params: PhraseParams
) -> tuple[Phrases, np.ndarray, np.ndarray]:
    """Return a block's phrases with a shared trigger, plus first-occurrence and inverse indices."""
    phrases = parse_phrases(block.texts, params)
    phrases = phrases.take(
        lookup_doc_frequencies(phrases.trigger_hashes, counts, shards) > 1
    )
    ranks = rank_strings(block.texts.data, phrases.starts, phrases.ends)
    _, first_indices, inverse = np.unique(ranks, return_index=True, return_inverse=True)
    return phrases, first_indices, inverse


def _pack_phrase_entries(
    block: Block, phrases: Phrases, shards: int, params: PhraseParams
) -> dict:
    """Pack distinct phrases into shuffle packets, sharded by trigger hash."""
    shard_ids = address(phrases.trigger_hashes, shards) >> 32
    order = np.argsort(shard_ids, kind="stable")
    phrases = phrases.take(order)
    (width,) = params.entry["bytes"].shape
    padded = np.append(block.texts.data, np.zeros(width, np.uint8))
    content = np.lib.stride_tricks.sliding_window_view(padded, width)[phrases.starts]
    lengths = phrases.ends - phrases.starts
    content[np.arange(width) >= lengths[:, None]] = 0
    entries = records(
        params.entry,
        bytes=content,
        length=lengths,
        lead=phrases.triggers - phrases.starts,
        index=order,
        doc=block.ids[phrases.rows],
    )
    return pack_records(shard_ids[order], block.number, entries)


def _repeated_spans(
    phrases: Phrases,
    is_full_repeat: np.ndarray,
    bitmasks: np.ndarray,
    params: PhraseParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the byte spans of fully repeated phrases and of the repeats flagged in ``bitmasks``."""
    partial_indices = np.flatnonzero(~is_full_repeat & (bitmasks != 0))
    set_bits = np.flatnonzero(
        np.unpackbits(bitmasks[partial_indices].view(np.uint8), bitorder="little")
    )
    repeat_starts = phrases.starts[partial_indices[set_bits // 64]] + set_bits % 64
    return merge_spans(
        np.concatenate([phrases.starts[is_full_repeat], repeat_starts]),
        np.concatenate([phrases.ends[is_full_repeat], repeat_starts + params.repeat]),
    )


def _cut(block: Block, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove the given spans from a block and return its output columns."""
    texts = block.texts
    rows = np.searchsorted(texts.starts, starts, "right") - 1
    n_bytes = texts.ends - texts.starts
    n_removed = np.bincount(rows, ends - starts, len(n_bytes)).astype(np.int64)
    keep_mask = uncovered_mask(starts, ends, texts.ends[-1] + 1)
    keep_mask[texts.ends] = False
    doc_starts = texts.starts[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": block.doc_id,
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(rows, range(len(n_bytes) + 1)), spans
        ),
        "kept": to_binary_array(
            texts.data[: len(keep_mask)][keep_mask], n_bytes - n_removed
        ),
    }


def remove_exact_repeats(
    docs: DataFrame, repeat_bytes: int = 50, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every substring of ``repeat_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns, per row, ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (``start``, exclusive ``end``) and the remaining bytes in ``kept``. That column is binary because
    a span can end inside a multi-byte character.

    Substrings are matched against the original input and never cross document boundaries. Repeats
    within a document, or between rows with the same id, are retained. Null ids sort last.
    """
    if not 8 <= repeat_bytes <= 1024:
        raise ValueError("repeat_bytes must be between 8 and 1024")
    params = PhraseParams(repeat_bytes)
    corpus = store_blocks(docs, block_bytes)
    trigger_shards = corpus.shards(4)
    phrase_shards = corpus.shards(1)

    def extract_triggers(block: Block) -> tuple[np.ndarray, np.ndarray]:
        phrases = parse_phrases(block.texts, params)
        return phrases.trigger_hashes, phrases.rows

    def build_requests(block: Block, counts: pa.Table) -> dict:
        phrases, first_indices, _ = _find_shared_phrases(
            block, counts, trigger_shards, params
        )
        return _pack_phrase_entries(
            block, phrases.take(first_indices), phrase_shards, params
        )

    def remove_block_repeats(block: Block, packets: pa.Table) -> dict:
        counts = packets.filter(pc.invert(packets["is_verdict"]))
        phrases, first_indices, inverse = _find_shared_phrases(
            block, counts, trigger_shards, params
        )
        doc_ids = block.ids[phrases.rows]
        first_doc_ids = doc_ids[first_indices]
        bitmasks = np.zeros(len(first_indices), np.uint64)
        results = unpack(
            packets.filter(packets["is_verdict"]), REPEAT_RESULT_DTYPE
        ).records
        first_doc_ids[results["index"]], bitmasks[results["index"]] = (
            results["doc"],
            results["repeated"],
        )
        return _cut(
            block,
            *_repeated_spans(
                phrases, doc_ids > first_doc_ids[inverse], bitmasks[inverse], params
            )
        )

    counts = stored(count_doc_frequencies(corpus, extract_triggers, trigger_shards))
    entries = corpus.map_with(counts, build_requests, PACKET_SCHEMA)
    responses = stored(
        process_shard_requests(
            entries,
            params.entry,
            lambda requests: _find_shard_repeats(requests, params),
        )
    )
    packets = counts.withColumn("is_verdict", F.lit(False)).union(
        responses.withColumn("is_verdict", F.lit(True))
    )
    return corpus.map_with(
        packets,
        remove_block_repeats,
        "doc_id bigint, n_bytes bigint, n_removed bigint,"
        " spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
