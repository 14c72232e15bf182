"""Near-duplicate passage removal using MinHash compact windows.

A text's tokens are its word shingles. For one hash function, the smallest token is the MinHash of
every subsequence that contains it, and the same holds recursively to its left and right. This
Cartesian tree groups the quadratically many subsequences into one *compact window* per node, and
only about two nodes per passage length are wide enough to matter (Peng, Wang and Deng,
SIGMOD 2023).

Each window is matched to the first document with the same MinHash, so a passage in a million
documents costs a million comparisons. Overlapping the windows' intervals gives the subsequences
that collide under enough hash functions, which are then verified against that source. Each text's
prefix, suffix and full content are also looked up by content hash to match exact duplicates.

The first source may contain only a fragment. A colliding span that still has uncovered words, a
*candidate*, is therefore compared with other sources until it is covered or none are left. A
passage begins and ends with a token of its source, so the posting list of the rarer end token
includes every possible source. These pairs are never materialized as rows: each task compares a
*tile* of similar sources with a salted group of its candidates.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct_pairs,
    index_in,
    lists,
    merge_spans,
    mix64,
    uncovered_mask,
    segment_ids,
    concat_ranges,
    records,
    run_start_mask,
    find_runs,
    from_binary_array,
)
from roadlake.llm.blocks import (
    NULL_ID_SENTINEL,
    PACKET_SCHEMA,
    Block,
    BlockedCorpus,
    ShuffleRecords,
    address,
    process_shard_requests,
    assign_batch_ids,
    pack_records,
    store_blocks,
    unpack,
)
from roadlake.llm.tables import stored, materialize_bucketed
from roadlake.llm.texts import (
    BATCH_BYTES,
    WordSpans,
    make_arrow_table_builder,
    map_text_batches,
    hash_shingles,
    split_words,
    to_text_buffer,
)
from roadlake.operators.joins import attach
from roadlake.session import spread

# Break hash ties by scrambled position, which keeps the tree of a periodic text shallow.
HASH_MULTIPLIER = 0x9E3779B1
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 32)

# Probability of missing a given window whose similarity equals the threshold.
MISS_PROBABILITY = 0.01

# Colliding windows that must point to a source for it to be verified in the first pass.
VOTES_PER_SOURCE = 2

# Approximate number of sources tried per token in the first round, and the growth factor per round.
FIRST_HOLDERS, HOLDER_GROWTH = 4, 32

# A group of similar sources larger than this fraction of a tile gets dedicated tiles.
HEAVY_LOAD_THRESHOLD = 0.25

# Sources a candidate needs in a tile to use the vectorized prefilter, and its chunk size in tokens.
SCREENED_SOURCES, SCREENED_TOKENS = 24, 256

# Candidates and tiles are shuffled in waves of half the corpus size, or this many bytes if larger.
WAVE_BYTES = 256 << 20

# Sentinel ``source_block`` values: spans that collide with an earlier text, or with any other text.
SUSPECT, SHARED = -1, -2

KEY_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("place", "<u4"), ("doc", "<i8")])
SOURCE_LOCATION_DTYPE = np.dtype([("key", "<u4"), ("place", "<u4"), ("block", "<i8")])
TOKEN_REQUEST_DTYPE = np.dtype([("token", "<u8"), ("doc", "<i8")])
POSTING_DTYPE = np.dtype([("token", "<u8"), ("source", "<i8"), ("source_id", "<i8")])
TOKEN_STATS_DTYPE = np.dtype(
    [("token", "<u8"), ("first_id", "<i8"), ("n_holders", "<u4")]
)

# Sentinel batch id for packets of ``POSTING_DTYPE`` records, which belong to no candidate batch.
POSTINGS_BATCH_ID = -1

PROBES_SCHEMA = (
    "block bigint, place int, doc bigint, source_block bigint, source_place int, probe string,"
    " starts array<bigint>, lengths array<bigint>"
)
PASSAGE_FIELDS = {
    "start": "bigint",
    "end": "bigint",
    "source_id": "bigint",
    "source_start": "bigint",
    "source_end": "bigint",
    "similarity": "double",
}
PASSAGE_SCHEMA = ", ".join(
    f"`{name}` {sql_type}" for name, sql_type in PASSAGE_FIELDS.items()
)

# ``remains`` flags the words that no passage covers. ``n_holders`` is the source count per token.
# ``sought`` is the same count for only the ``wanted`` tokens, which are still to be looked up.
CANDIDATE_KEY = ["block", "place", "offset"]
SPANS_SCHEMA = (
    "block bigint, place int, offset bigint, doc bigint, text string, remains binary"
)
CANDIDATES_SCHEMA = (
    f"{SPANS_SCHEMA}, n_holders binary, sought binary, wanted array<bigint>"
)


class PassageConfig(NamedTuple):
    """Near-duplicate passage criteria and the number of hash functions used for detection."""

    min_words: int
    shingle_words: int
    threshold: float
    n_hashes: int

    @property
    def width(self) -> int:
        """Minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1

    @property
    def longest(self) -> int:
        """Maximum span length that can meet the threshold with only ``width`` shared tokens."""
        return math.ceil(self.width / self.threshold)

    @property
    def votes(self) -> int:
        """Maximum number of collisions that can be required within ``MISS_PROBABILITY``."""
        n, p = self.n_hashes, self.threshold
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return max(1, int(np.searchsorted(np.cumsum(pmf), MISS_PROBABILITY, "right")))


class Windows(NamedTuple):
    """Compact windows: subsequences of ``[left, right)`` containing ``centre`` share a MinHash."""

    hashes: np.ndarray
    rows: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def compact_windows(
    tokens: np.ndarray, counts: np.ndarray, width: int, n_hashes: int
) -> Windows:
    """Build the Cartesian tree nodes of at least ``width`` tokens for all texts, level by level."""
    bounds = lengths_to_offsets(counts)
    long_rows = np.flatnonzero(counts >= width)
    padded = np.append(tokens, np.uint64(0))
    tie_breakers = np.arange(len(padded), dtype=np.uint32) * np.uint32(HASH_MULTIPLIER)
    levels = [(tokens[:0], *[long_rows[:0]] * 4)]
    for multiplier in mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1:
        values = padded * multiplier
        values.view("<u4")[0::2] = tie_breakers
        rows = long_rows
        edges = np.column_stack([bounds[long_rows], bounds[long_rows + 1]])
        while len(rows):
            minima = np.minimum.reduceat(values, edges.ravel())[0::2]
            centre = (
                minima.astype(np.uint32) * np.uint32(HASH_MULTIPLIER_INVERSE)
            ).astype(np.int64)
            left, right = edges.T
            levels.append((tokens[centre] ^ multiplier, rows, left, centre, right))
            edges = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
            wide = np.flatnonzero(edges[:, 1] - edges[:, 0] >= width)
            rows = rows[wide >> 1]
            edges = edges.take(wide, axis=0)
    return Windows(*map(np.concatenate, zip(*levels)))


class _Intervals(NamedTuple):
    """Lookup hashes for the minimum-length passages that start in ``[firsts, lasts]``."""

    hashes: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def _min_hash_intervals(windows: Windows, width: int) -> _Intervals:
    firsts = np.maximum(windows.left, windows.centre - width + 1)
    lasts = np.minimum(windows.centre, windows.right - width)
    return _Intervals(windows.hashes, windows.rows, firsts, lasts)


def _content_hash_intervals(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> _Intervals:
    """Hash the sums of each text's first ``width`` tokens, last ``width`` tokens and all tokens.

    An edited text shares nearly all MinHashes with its original, and an edit near either end falls
    in very few windows. MinHashes alone therefore often miss it as the source of its own copies.
    """
    bounds = lengths_to_offsets(counts)
    long_rows = np.flatnonzero(counts >= width)
    left = bounds[long_rows]
    right = bounds[long_rows + 1]
    starts = np.concatenate([left, right - width, left])
    ends = np.concatenate([left + width, right, right])
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens))
    return _Intervals(
        mix64(prefix_sums[ends] - prefix_sums[starts]),
        np.tile(long_rows, 3),
        starts,
        ends - width,
    )


def has_min_overlap(firsts: np.ndarray, lasts: np.ndarray, needed: int) -> np.ndarray:
    """Return whether each closed interval has a point covered by at least ``needed`` intervals."""
    starts, ends = np.sort(firsts), np.sort(lasts)
    depth = np.arange(1, len(starts) + 1) - np.searchsorted(ends, starts)
    points = starts[depth >= needed]
    return np.searchsorted(points, firsts) < np.searchsorted(points, lasts, "right")


class _BlockIndex(NamedTuple):
    """A block's intervals, their indices (``which``) into ``keys``, and each key's first row."""

    words: WordSpans
    token_bounds: np.ndarray
    intervals: _Intervals
    keys: np.ndarray
    which: np.ndarray
    first_rows: np.ndarray


def _build_block_index(
    block: Block, settings: PassageConfig, shards: int
) -> _BlockIndex:
    words = split_words(block.texts)
    tokens, counts = hash_shingles(words, settings.shingle_words)
    windows = compact_windows(tokens, counts, settings.width, settings.n_hashes)
    # A content hash match alone justifies reading a source, so give it all the required votes.
    exact = [_content_hash_intervals(tokens, counts, settings.width)] * VOTES_PER_SOURCE
    intervals = _Intervals(
        *map(np.concatenate, zip(_min_hash_intervals(windows, settings.width), *exact))
    )
    keys, key_idx = np.unique(address(intervals.hashes, shards), return_inverse=True)
    first_rows = np.full(len(keys), len(counts))
    np.minimum.at(first_rows, key_idx, intervals.rows)
    return _BlockIndex(
        words, lengths_to_offsets(counts), intervals, keys, key_idx, first_rows
    )


def _pack_key_requests(block: Block, index: _BlockIndex) -> dict:
    """Pack one request per hash key, identifying the block's first document with that key."""
    # Sort by document within each shard, since runs of the same id compress well.
    order = np.argsort(index.keys >> 32 << 32 | index.first_rows.astype(np.uint64))
    keys = index.keys[order]
    rows = index.first_rows[order]
    return pack_records(
        keys >> 32,
        block.number,
        records(KEY_REQUEST_DTYPE, key=keys, place=rows, doc=block.ids[rows]),
    )


def _resolve_first_sources(mail: ShuffleRecords) -> tuple[np.ndarray, np.ndarray]:
    """Resolve requests for shared keys to the smallest id's location, or their own on a tie."""
    sorted_keys = np.sort(
        mail.records["key"].astype(np.int64) << 32 | np.arange(len(mail.records))
    )
    is_run_start = run_start_mask(sorted_keys >> 32)
    shared = np.zeros(len(sorted_keys), bool)
    shared[sorted_keys[~(is_run_start & np.roll(is_run_start, -1))] & 0xFFFFFFFF] = True
    shared = np.flatnonzero(shared)

    requests = mail.records.take(shared)
    blocks = mail.blocks[shared]
    keys, key_idx = np.unique(requests["key"], return_inverse=True)
    best = np.arange(len(requests))
    for column in (requests["doc"], blocks):
        minima = np.full(len(keys), NULL_ID_SENTINEL)
        np.minimum.at(minima, key_idx[best], column[best])
        best = best[column[best] == minima[key_idx[best]]]
    first_idx = best[np.argsort(key_idx[best])][key_idx]
    has_earlier = requests["doc"][first_idx] < requests["doc"]
    source_idx = np.where(has_earlier, first_idx, np.arange(len(requests)))
    source_rows = requests["place"][source_idx]
    return shared, records(
        SOURCE_LOCATION_DTYPE,
        key=requests["key"],
        place=source_rows,
        block=blocks[source_idx],
    )


class _Collisions(NamedTuple):
    """Windows sharing a hash with an earlier source, with their shortest subsequences' starts."""

    rows: np.ndarray
    first_starts: np.ndarray
    last_starts: np.ndarray
    source_blocks: np.ndarray
    source_places: np.ndarray


def _find_collisions(
    block: Block,
    index: _BlockIndex,
    locations: ShuffleRecords,
    resolved_idx: np.ndarray,
    settings: PassageConfig,
) -> _Collisions:
    """Return the windows of subsequences that collide under enough hash functions."""
    source_blocks = np.full(len(index.keys), block.number)
    source_rows = index.first_rows.copy()
    source_blocks[resolved_idx], source_rows[resolved_idx] = (
        locations.records["block"],
        locations.records["place"],
    )

    (_, rows, firsts, lasts), key_idx = index.intervals, index.which
    has_earlier = block.ids[index.first_rows[key_idx]] < block.ids[rows]
    hits = np.flatnonzero(has_earlier | (source_blocks[key_idx] != block.number))
    # Sort by text position, since binary searches for ascending values are several times faster.
    hits = hits[firsts[hits].argsort()]
    hits = hits[has_min_overlap(firsts[hits], lasts[hits], settings.votes)]
    keys = key_idx[hits]
    return _Collisions(
        rows[hits], firsts[hits], lasts[hits], source_blocks[keys], source_rows[keys]
    )


def _merge_collisions(
    found: _Collisions, bounds: np.ndarray, settings: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the collisions of each (document, source) pair into word spans.

    Returns each span's representative collision index, start and length, grouped by pair.
    """
    pair_ids = found.rows
    for column in (
        np.unique(found.source_blocks, return_inverse=True)[1],
        found.source_places,
    ):
        _, first_idx, pair_ids = np.unique(
            pair_ids << 32 | column, return_index=True, return_inverse=True
        )

    # Shift each pair into a disjoint range so that a single sweep handles all pairs.
    stride = bounds[-1] + 1
    votes = min(VOTES_PER_SOURCE, settings.votes)
    shift = pair_ids * stride
    margin = settings.width // 2
    has_votes = has_min_overlap(
        shift + found.first_starts, shift + found.last_starts, votes
    )

    # The margin lets verification extend a passage past its last collision.
    starts = np.maximum(found.first_starts - margin, bounds[found.rows])
    ends = np.minimum(
        found.last_starts + settings.width + margin, bounds[found.rows + 1]
    )
    starts, ends = merge_spans((shift + starts)[has_votes], (shift + ends)[has_votes])
    collision_idx = first_idx[starts // stride]
    n_words = ends - starts + settings.shingle_words - 1
    return collision_idx, starts % stride - bounds[found.rows[collision_idx]], n_words


def _find_shared_intervals(
    index: _BlockIndex, resolved_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last starts of intervals whose key occurs in any other row."""
    (_, rows, firsts, lasts), key_idx = index.intervals, index.which
    is_shared = np.zeros(len(index.keys), bool)
    is_shared[resolved_idx] = True
    is_shared[key_idx[rows != index.first_rows[key_idx]]] = True
    return firsts[is_shared[key_idx]], lasts[is_shared[key_idx]]


def _find_dense_spans(
    firsts: np.ndarray, lasts: np.ndarray, bounds: np.ndarray, settings: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, starts and lengths of the word spans where enough intervals overlap."""
    n_opened, n_closed = (
        np.bincount(positions, minlength=bounds[-1] + 1)
        for positions in (firsts, lasts + 1)
    )
    points = np.flatnonzero(np.cumsum(n_opened - n_closed) >= settings.votes)
    rows = np.searchsorted(bounds, points, "right") - 1
    margin = settings.width // 2
    run_starts, lengths = find_runs(rows, points - np.arange(len(points)))
    rows, firsts, lasts = (
        rows[run_starts],
        points[run_starts],
        points[run_starts] + lengths - 1,
    )
    starts = np.maximum(firsts - margin, bounds[rows]) - bounds[rows]
    ends = np.minimum(lasts + settings.width + margin, bounds[rows + 1]) - bounds[rows]
    starts, ends = merge_spans(rows << 32 | starts, rows << 32 | ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends - starts + settings.shingle_words - 1


def _build_probes(
    block: Block, index: _BlockIndex, locations: ShuffleRecords, settings: PassageConfig
) -> dict:
    """Build one row per (document, source) pair with the word spans to compare.

    Each ``SUSPECT`` and ``SHARED`` span also gets its own row.
    """
    resolved_idx = index.keys.searchsorted(locations.addresses())
    words = index.words
    collisions = _find_collisions(block, index, locations, resolved_idx, settings)
    data = block.texts.data
    collision_idx, starts, lengths = _merge_collisions(
        collisions, index.token_bounds, settings
    )
    sources = (
        collisions.source_blocks[collision_idx],
        collisions.source_places[collision_idx],
    )
    parts = [(collisions.rows[collision_idx], starts, lengths, *sources)]
    by_kind = {
        SUSPECT: (collisions.first_starts, collisions.last_starts),
        SHARED: _find_shared_intervals(index, resolved_idx),
    }
    for kind, intervals in by_kind.items():
        rows, starts, lengths = _find_dense_spans(
            *intervals, index.token_bounds, settings
        )
        parts.append(
            (rows, starts, lengths, np.full(len(rows), kind), np.arange(len(rows)))
        )
    rows, starts, lengths, source_blocks, source_rows = map(np.concatenate, zip(*parts))

    # Include each span's trailing whitespace to separate it from the next span.
    first_words = lengths_to_offsets(words.counts)[rows] + starts
    byte_starts = words.starts[first_words]
    byte_ends = words.ends[first_words + lengths - 1] + 1
    content = np.concatenate(
        [data[:0], *(data[start:end] for start, end in zip(byte_starts, byte_ends))]
    )
    run_starts, n_spans = find_runs(rows, source_blocks, source_rows)
    return {
        "block": np.full(len(run_starts), block.number),
        "place": rows[run_starts],
        "doc": block.ids[rows[run_starts]],
        "source_block": source_blocks[run_starts],
        "source_place": source_rows[run_starts],
        "probe": to_binary_array(
            content, np.add.reduceat(byte_ends - byte_starts, run_starts)
        ).view(pa.string()),
        "starts": lists(starts, n_spans),
        "lengths": lists(lengths, n_spans),
    }


def _fetch_source_texts(block: Block, wanted: pa.Table) -> dict:
    rows = wanted["source_place"].to_numpy()
    starts = block.texts.starts[rows]
    lengths = (block.texts.ends - block.texts.starts)[rows]
    return {
        "source_block": wanted["block"],
        "source_place": rows,
        "source_id": block.doc_id.take(rows),
        "source": to_binary_array(
            block.texts.data[concat_ranges(starts, lengths)], lengths
        ).view(pa.string()),
    }


def _n_distinct(tokens: np.ndarray) -> int:
    sorted_tokens = np.sort(tokens)
    return len(sorted_tokens) - np.count_nonzero(
        sorted_tokens[1:] == sorted_tokens[:-1]
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    union = _n_distinct(np.concatenate([left, right]))
    return (_n_distinct(left) + _n_distinct(right) - union) / union


def _find_matching_span(
    passage: np.ndarray,
    source: np.ndarray,
    prefix_sums: np.ndarray,
    endpoints: tuple[np.ndarray, np.ndarray],
    threshold: float,
) -> tuple[int, int, float] | None:
    """Find a source span similar to the passage, given its possible start and end positions.

    The source's ``prefix_sums`` are used to deduplicate spans with the same tokens, as in a
    periodic text, so that each is compared only once.
    """
    starts, ends = endpoints
    if len(starts) * len(ends) > 1:
        ends = ends[np.searchsorted((ends[:-1] + ends[1:]) / 2, starts + len(passage))]
        length_diff = np.abs(ends - starts - len(passage))
        closest = np.flatnonzero(length_diff == length_diff.min())
        if len(closest) > 1:
            checksums = prefix_sums[ends[closest]] - prefix_sums[starts[closest]]
            closest = np.sort(closest[np.unique(checksums, return_index=True)[1]])
        starts, ends = starts[closest], ends[closest]
    for start, end in zip(starts.tolist(), ends.tolist()):
        source_span = source[start:end]
        if min(len(source_span), len(passage)) < threshold * max(
            len(source_span), len(passage)
        ):
            break
        if (similarity := _jaccard(passage, source_span)) >= threshold:
            return start, end, similarity
    return None


def _can_meet_threshold(
    probe_lengths: np.ndarray,
    source_lengths: np.ndarray,
    n_shared: np.ndarray,
    settings: PassageConfig,
) -> np.ndarray:
    """Return whether spans of these lengths sharing ``n_shared`` tokens can meet the threshold."""
    return (source_lengths >= n_shared) & (
        n_shared >= settings.threshold * (probe_lengths + source_lengths - n_shared)
    )


def verify_probe(
    probe: np.ndarray,
    source: np.ndarray,
    order: np.ndarray,
    settings: PassageConfig,
    remains: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield matching token spans of the probe and the source, with their similarity.

    ``order`` is a stable argsort of the source. A passage begins and ends with a shared token. The
    shortest plausible passages are merged, and a merged passage that fails the exact check is
    bisected. If the ``remains`` mask is given, only passages with a flagged word are considered.
    """
    sorted_source = source[order]
    low = index_in(probe, sorted_source)
    (hits,) = (low >= 0).nonzero()
    is_run_start = run_start_mask(sorted_source)
    high = np.append(is_run_start.nonzero()[0], len(sorted_source))[
        is_run_start.cumsum()[low]
    ]
    end_hits = lengths_to_offsets(low >= 0).take(hits + settings.width - 1, mode="clip")
    end_hits = end_hits[end_hits < len(hits)]
    firsts = hits[: len(end_hits)]
    lasts = hits[end_hits]
    n_shared = end_hits - np.arange(len(end_hits)) + 1

    probe_lengths = lasts - firsts + 1
    unambiguous = (high - low)[firsts] * (high - low)[lasts] == 1
    source_lengths = np.where(
        unambiguous, order[low[lasts]] - order[low[firsts]] + 1, probe_lengths
    )
    plausible = _can_meet_threshold(probe_lengths, source_lengths, n_shared, settings)
    if remains is not None:
        cum_uncovered = lengths_to_offsets(remains)
        plausible &= (
            cum_uncovered[lasts + settings.shingle_words] > cum_uncovered[firsts]
        )
    firsts = firsts[plausible]
    lasts = lasts[plausible]
    if not len(firsts):
        return

    source_sums = np.append(np.uint64(0), source).cumsum()
    probe_sums = probe.cumsum()
    cache = {}
    splits = [0, *np.flatnonzero(firsts[1:] > lasts[:-1]) + 1, len(firsts)]
    pending = list(zip(splits, splits[1:]))
    covered = bytearray(len(probe))
    while pending:
        begin, end = pending.pop()
        first = firsts.item(begin)
        last = lasts.item(end - 1)
        if covered.find(0, first, last + 1) < 0:
            continue
        # A periodic probe repeats the same passage, so cache by end tokens and token checksum.
        cache_key = (
            probe.item(first),
            probe.item(last),
            (probe_sums.item(last) - probe_sums.item(first)) % (1 << 64),
        )
        if cache_key not in cache:
            endpoints = (
                order[low[first] : high[first]],
                order[low[last] : high[last]] + 1,
            )
            passage = probe[first : last + 1]
            cache[cache_key] = _find_matching_span(
                passage, source, source_sums, endpoints, settings.threshold
            )
        if match := cache[cache_key]:
            covered[first : last + 1] = b"\1" * (last + 1 - first)
            yield first, last + 1, *match
        elif end - begin > 1:
            # Try the outermost passages first, since they often cover everything in between.
            middle = (begin + end) // 2
            parts = (
                (begin + 1, middle),
                (middle, end - 1),
                (begin, begin + 1),
                (end - 1, end),
            )
            pending += [part for part in parts if part[0] < part[1]]


def _stable_argsort(tokens: np.ndarray) -> np.ndarray:
    """Compute a stable argsort from two unstable sorts, which is several times faster."""
    order = tokens.argsort()
    return np.sort(run_start_mask(tokens[order]).cumsum() << 32 | order) & 0xFFFFFFFF


def _verify_pairs(pairs: pa.Table, settings: PassageConfig) -> dict:
    """Return each pair's verified passages. ``text`` holds the probe spans, then the source."""
    tokens, counts = hash_shingles(
        split_words(to_text_buffer(pairs["text"])), settings.shingle_words
    )
    spans = zip(pairs["starts"].to_pylist(), pairs["lengths"].to_pylist())
    matches = []
    bounds = lengths_to_offsets(counts)
    extra_words = settings.shingle_words - 1
    cached_source, order = tokens[:0], counts[:0]
    for row, (starts, lengths) in enumerate(spans):
        offset = bounds[row]
        source = tokens[bounds[row] + sum(lengths) : bounds[row + 1]]
        for start, length in zip(starts, lengths):
            probe = tokens[offset : offset + length - extra_words]
            offset = offset + length
            if np.array_equal(probe, source):
                matches.append((row, start, start + len(probe), 0, len(probe), 1.0))
                continue
            if not np.array_equal(source, cached_source):
                cached_source = source
                order = _stable_argsort(source)
            for match_start, end, *source_match in verify_probe(
                probe, source, order, settings
            ):
                matches.append((row, start + match_start, start + end, *source_match))
    *int_columns, similarity = np.array(matches, float).reshape(-1, 6).T
    rows, start, end, source_start, source_end = (
        column.astype(np.int64) for column in int_columns
    )
    return {
        **{name: pairs[name].take(rows) for name in ("block", "place", "source_id")},
        **{"start": start, "end": end + extra_words, "similarity": similarity},
        **{"source_start": source_start, "source_end": source_end + extra_words},
    }


def _distinct_tokens(tokens: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Return each row's distinct tokens as signed integers, for use as Spark join keys."""
    tokens, rows = distinct_pairs(tokens, rows)
    by_row = tokens[np.argsort(rows, kind="stable")].view(np.int64)
    return lists(by_row, np.bincount(rows, minlength=n_rows))


def _shingle_rows(
    rows: pa.Table, settings: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(
        split_words(to_text_buffer(rows["text"])), settings.shingle_words
    )


def _filter_uncovered_spans(stretches: pa.Table) -> dict:
    """Return the spans that still have uncovered words, with their ``remains`` mask."""
    n_words = stretches["n_words"].to_numpy()
    offsets = stretches["offset"].to_pylist()
    bounds = lengths_to_offsets(n_words)
    uncovered = np.ones(n_words.sum(), bool)
    for row, (offset, covered) in enumerate(
        zip(offsets, stretches["covered"].to_pylist())
    ):
        row_mask = uncovered[bounds[row] : bounds[row + 1]]
        for start, end in covered or ():
            row_mask[max(start - offset, 0) : max(end - offset, 0)] = False
    stretches = stretches.append_column("remains", to_binary_array(uncovered, n_words))
    uncovered_spans = stretches.filter(np.logical_or.reduceat(uncovered, bounds[:-1]))
    return dict(zip(uncovered_spans.column_names, uncovered_spans.columns))


def _partition_by_token(
    payload: np.ndarray, batch_ids: np.ndarray, shards: int
) -> dict:
    shard_ids = (address(payload["token"], shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    order = np.lexsort((batch_ids, shard_ids))
    return pack_records(shard_ids[order], batch_ids[order], payload.take(order))


def _pack_postings(sources: pa.Table, settings: PassageConfig, shards: int) -> dict:
    tokens, counts = _shingle_rows(sources, settings)
    tokens, rows = distinct_pairs(tokens, segment_ids(counts))
    id_columns = {
        name: sources[name].to_numpy()[rows] for name in ("source", "source_id")
    }
    return _partition_by_token(
        records(POSTING_DTYPE, token=tokens, **id_columns),
        np.full(len(rows), POSTINGS_BATCH_ID),
        shards,
    )


def _pack_token_requests(
    suspects: pa.Table, settings: PassageConfig, shards: int
) -> dict:
    """Pack a request for each token that can begin or end a passage with an uncovered word."""
    tokens, counts = _shingle_rows(suspects, settings)
    uncovered, n_words = from_binary_array(suspects["remains"], bool)
    bounds = lengths_to_offsets(n_words)
    radius = settings.longest + settings.shingle_words
    rows, positions, cum_uncovered = (
        segment_ids(counts),
        concat_ranges(bounds[:-1], counts),
        lengths_to_offsets(uncovered),
    )
    low = np.maximum(positions - radius, bounds[rows])
    high = np.minimum(positions + radius, bounds[rows + 1])
    near_uncovered = cum_uncovered[high] > cum_uncovered[low]
    tokens, rows = distinct_pairs(tokens[near_uncovered], rows[near_uncovered])
    doc_ids, batch_ids = (suspects[name].to_numpy()[rows] for name in ("doc", "batch"))
    return _partition_by_token(
        records(TOKEN_REQUEST_DTYPE, token=tokens, doc=doc_ids), batch_ids, shards
    )


def _count_token_sources(questions: pa.Table, holdings: pa.Table) -> dict:
    """Return token statistics for requests with an earlier source, plus the relevant postings.

    Only postings that precede a token's last requesting document are counted and kept.
    """
    requests = unpack(questions, TOKEN_REQUEST_DTYPE)
    postings = unpack(holdings, POSTING_DTYPE)
    tokens, token_idx = np.unique(requests.records["token"], return_inverse=True)
    last_ids = np.full(len(tokens) + 1, np.iinfo(np.int64).min)
    np.maximum.at(last_ids, token_idx, requests.records["doc"])
    posting_token_idx = index_in(postings.records["token"], tokens)
    first_ids = np.full(len(tokens), NULL_ID_SENTINEL)
    relevant = np.flatnonzero(
        postings.records["source_id"] < last_ids[posting_token_idx]
    )
    np.minimum.at(
        first_ids, posting_token_idx[relevant], postings.records["source_id"][relevant]
    )
    n_sources = np.bincount(posting_token_idx[relevant], minlength=len(tokens))
    stats = records(
        TOKEN_STATS_DTYPE, token=tokens, first_id=first_ids, n_holders=n_sources
    )

    has_earlier = first_ids[token_idx] < requests.records["doc"]
    parts = (
        pack_records(
            requests.shards[has_earlier],
            requests.blocks[has_earlier],
            stats.take(token_idx[has_earlier]),
        ),
        pack_records(
            postings.shards[relevant],
            postings.blocks[relevant],
            postings.records.take(relevant),
        ),
    )
    packets = pa.concat_tables(map(pa.table, parts))
    return dict(zip(packets.column_names, packets.columns))


def select_rare_end_tokens(
    n_holders: np.ndarray, remains: np.ndarray, settings: PassageConfig
) -> np.ndarray:
    """Return a mask selecting the rarer end token of each shortest plausible passage.

    A source must contain a selected token for ``verify_probe`` to match an uncovered word.
    ``n_holders`` is the source count per token, which is 0 if no earlier text has the token.
    """
    width = settings.width
    selected = np.zeros(len(n_holders), bool)
    cum_shared = lengths_to_offsets(n_holders > 0)
    cum_uncovered = lengths_to_offsets(remains)
    firsts = np.flatnonzero(n_holders[: max(len(n_holders) - width + 1, 0)])
    for length in range(width, settings.longest + 1):
        firsts = firsts[firsts + length <= len(n_holders)]
        firsts = firsts[
            cum_shared[firsts + width - 1] - cum_shared[firsts] + 1
            >= settings.threshold * length
        ]
        if not len(firsts):
            break
        lasts = firsts + length - 1
        eligible = (n_holders[lasts] > 0) & (
            cum_uncovered[lasts + settings.shingle_words] > cum_uncovered[firsts]
        )
        selected[
            np.where(n_holders[lasts] < n_holders[firsts], lasts, firsts)[eligible]
        ] = True
    return selected


def _build_candidate_rows(
    suspects: pa.Table,
    tokens: np.ndarray,
    n_holders: np.ndarray,
    remains: np.ndarray,
    tried: int,
    settings: PassageConfig,
) -> dict:
    """Build ``CANDIDATES_SCHEMA`` rows that request rare end tokens with over ``tried`` sources."""
    n_words = from_binary_array(suspects["remains"], bool)[1]
    counts = n_words - settings.shingle_words + 1

    # Process all candidates in one call, padded so that no passage can span two of them.
    bounds = lengths_to_offsets(n_words + settings.longest)
    padded_counts = np.zeros(bounds[-1], n_holders.dtype)
    padded_mask = np.zeros(bounds[-1], bool)
    positions = concat_ranges(bounds[:-1], counts)
    padded_counts[positions], padded_mask[concat_ranges(bounds[:-1], n_words)] = (
        n_holders,
        remains,
    )
    padded_mask = np.append(padded_mask, np.zeros(settings.shingle_words, bool))
    needs_lookup = select_rare_end_tokens(padded_counts, padded_mask, settings)[
        positions
    ] & (n_holders > tried)
    return {
        **{name: suspects[name] for name in (*CANDIDATE_KEY, "doc", "text")},
        "remains": to_binary_array(remains, n_words),
        "n_holders": to_binary_array(n_holders, counts),
        "sought": to_binary_array(n_holders * needs_lookup, counts),
        "wanted": _distinct_tokens(
            tokens[needs_lookup], segment_ids(counts)[needs_lookup], len(counts)
        ),
    }


def _apply_source_counts(
    suspects: pa.Table, answers: pa.Table, settings: PassageConfig
) -> dict:
    """Add per-token source counts to a candidate batch, using 0 if there is no earlier source."""
    (tokens, counts), stats = (
        _shingle_rows(suspects, settings),
        unpack(answers, TOKEN_STATS_DTYPE).records,
    )
    stats = np.append(stats, np.zeros(1, TOKEN_STATS_DTYPE)).take(
        index_in(tokens, stats["token"])
    )
    has_earlier = stats["first_id"] < np.repeat(suspects["doc"].to_numpy(), counts)
    uncovered = from_binary_array(suspects["remains"], bool)[0]
    return _build_candidate_rows(
        suspects, tokens, stats["n_holders"] * has_earlier, uncovered, 0, settings
    )


def _advance_candidates(
    suspects: pa.Table, tried: int, settings: PassageConfig
) -> dict:
    """Accept passages that cover new words, then request tokens with over ``tried`` sources."""
    uncovered, n_words = from_binary_array(suspects["remains"], bool)
    uncovered = uncovered.copy()
    bounds = lengths_to_offsets(n_words)
    accepted = [[] for _ in n_words]
    offsets = suspects["offset"].to_pylist()
    for row, (offset, matches) in enumerate(
        zip(offsets, suspects["found"].to_pylist())
    ):
        row_mask = uncovered[bounds[row] : bounds[row + 1]]
        for passage in matches or ():
            passage_mask = row_mask[passage["start"] - offset : passage["end"] - offset]
            if passage_mask.any():
                passage_mask[:] = False
                accepted[row].append(passage)
    tokens = _shingle_rows(suspects, settings)[0]
    n_sources = from_binary_array(suspects["n_holders"], np.uint32)[0]
    return {
        **_build_candidate_rows(
            suspects, tokens, n_sources, uncovered, tried, settings
        ),
        "found": pa.array(accepted, suspects["found"].type),
    }


class _Tile:
    """A group of sources with a positional inverted index of their tokens."""

    def __init__(self, sources: pa.Table, settings: PassageConfig):
        self.ids, self.lots = (
            sources[name].to_numpy() for name in ("source_id", "lot")
        )
        self.tokens, counts = _shingle_rows(sources, settings)
        self.bounds, self.order = lengths_to_offsets(counts), np.argsort(self.tokens)
        self.ranked, self.rows = (
            self.tokens[self.order],
            segment_ids(counts)[self.order],
        )
        self.settings, self.located = settings, {}

    def due(
        self, tokens: np.ndarray, n_holders: np.ndarray, doc: int, turns: range
    ) -> np.ndarray:
        """Return the sources before ``doc`` whose sampling rank for any token is in ``turns``."""
        low, high = (
            self.ranked.searchsorted(tokens, side) for side in ("left", "right")
        )
        rows = self.rows[concat_ranges(low, high - low)]
        ranks = self.lots[rows] * n_holders.repeat(high - low)
        in_round = np.zeros(len(self.ids), bool)
        in_round[rows[(ranks >= turns.start) & (ranks < turns.stop)]] = True
        return np.flatnonzero(in_round & (self.ids < doc))

    def _places(self, token: np.uint64) -> np.ndarray:
        """Return the token's 1-based position in each source: 0 if absent, -1 if repeated."""
        if token not in self.located:
            span = slice(
                *(self.ranked.searchsorted(token, side) for side in ("left", "right"))
            )
            rows = self.rows[span]
            positions = np.zeros(len(self.ids), np.int32)
            occurrences = self.order[span] - self.bounds[rows] + 1
            positions[rows] = occurrences
            positions[rows[positions[rows] != occurrences]] = -1
            if len(self.located) > 8 * SCREENED_TOKENS:
                self.located.clear()
            self.located[token] = positions
        return self.located[token]

    def screen(
        self, probe: np.ndarray, remains: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Prefilter ``rows`` to sources where ``verify_probe`` would find a plausible passage."""
        settings = self.settings
        cum_uncovered = lengths_to_offsets(remains)
        passed = np.zeros(len(rows), bool)
        width = settings.width
        shingle_words = settings.shingle_words
        for offset in range(0, len(probe) - width + 1, SCREENED_TOKENS):
            chunk = probe[offset : offset + SCREENED_TOKENS + settings.longest]
            if (
                cum_uncovered[offset + len(chunk) + shingle_words - 1]
                == cum_uncovered[offset]
            ):
                continue
            positions = np.array([self._places(token) for token in chunk]).T[rows]

            # Hits are numbered by source. A passage ends at the first hit that spans ``width``.
            hits = np.flatnonzero(positions != 0)
            cum_hits = np.cumsum(positions != 0, dtype=np.int32).reshape(
                positions.shape
            )
            end_hits = cum_hits[:, width - 1 :] - (positions[:, width - 1 :] != 0)
            n_shared = end_hits - cum_hits[:, : end_hits.shape[1]] + 2
            can_start = (positions[:, : end_hits.shape[1]] != 0) & (
                end_hits < cum_hits[:, -1:]
            )
            max_ends = np.minimum(
                offset + np.arange(end_hits.shape[1]) + settings.longest, len(probe) - 1
            )
            can_start &= (
                cum_uncovered[max_ends + shingle_words]
                > cum_uncovered[offset : offset + end_hits.shape[1]]
            )
            selected = np.flatnonzero(
                can_start & (n_shared >= settings.threshold * width)
            )
            sources, firsts = np.divmod(selected, end_hits.shape[1])
            lasts = hits[end_hits.ravel()[selected]] - sources * len(chunk)

            probe_lengths = lasts - firsts + 1
            starts = positions[sources, firsts]
            ends = positions[sources, lasts]
            source_lengths = np.where(
                (starts > 0) & (ends > 0), ends - starts + 1, probe_lengths
            )
            plausible = _can_meet_threshold(
                probe_lengths, source_lengths, n_shared.ravel()[selected], settings
            )
            passed[
                sources[
                    plausible
                    & (
                        cum_uncovered[offset + lasts + shingle_words]
                        > cum_uncovered[offset + firsts]
                    )
                ]
            ] = True
        return rows[passed]


def _find_covering_passages(
    suspects: pa.Table, sources: pa.Table, turns: range, settings: PassageConfig
) -> dict:
    """Find passages covering new candidate words among a tile's sources for this round."""
    tile, (tokens, counts) = _Tile(sources, settings), _shingle_rows(suspects, settings)
    uncovered, n_words = from_binary_array(suspects["remains"], bool)
    source_counts = from_binary_array(suspects["sought"], np.uint32)[0]
    token_bounds = lengths_to_offsets(counts)
    word_bounds = lengths_to_offsets(n_words)
    matches = []
    extra_words = settings.shingle_words - 1
    mask_padding = np.zeros(settings.longest, bool)
    token_padding = np.zeros(extra_words + len(mask_padding), np.uint64)
    padded = {}
    candidates_by_source = defaultdict(list)
    for row, doc in enumerate(suspects["doc"].to_pylist()):
        span = slice(*token_bounds[row : row + 2])
        probe = tokens[span]
        mask = uncovered[word_bounds[row] : word_bounds[row + 1]]
        lookup_idx = np.flatnonzero(source_counts[span])
        round_sources = tile.due(
            probe[lookup_idx], source_counts[span][lookup_idx], doc, turns
        )
        if len(round_sources) >= SCREENED_SOURCES:
            round_sources = tile.screen(probe, mask, round_sources)
        padded[row] = np.append(probe, token_padding), np.append(mask, mask_padding)
        for source_row in round_sources.tolist():
            candidates_by_source[source_row].append(row)

    # Verify all of a source's candidates in one call, padded so that no passage can span two.
    for source_row, rows in candidates_by_source.items():
        source = tile.tokens[tile.bounds[source_row] : tile.bounds[source_row + 1]]
        probe, mask = map(np.concatenate, zip(*(padded[row] for row in rows)))
        order = _stable_argsort(source)
        bounds = lengths_to_offsets(n_words[rows] + len(mask_padding))
        for start, end, *source_match in verify_probe(
            probe, source, order, settings, mask
        ):
            idx = np.searchsorted(bounds, start, "right") - 1
            matches.append(
                (
                    rows[idx],
                    source_row,
                    start - bounds[idx],
                    end - bounds[idx],
                    *source_match,
                )
            )
    *int_columns, similarity = np.array(matches, float).reshape(-1, 7).T
    rows, source_rows, start, end, source_start, source_end = (
        column.astype(np.int64) for column in int_columns
    )
    offsets = suspects["offset"].to_numpy()[rows]
    source_offsets = sources["source_offset"].to_numpy()[source_rows]
    return {
        **{name: suspects[name].take(rows) for name in CANDIDATE_KEY},
        **{
            "start": offsets + start,
            "end": offsets + end + extra_words,
            "similarity": similarity,
        },
        **{
            "source_start": source_offsets + source_start,
            "source_end": source_offsets + source_end + extra_words,
        },
        "source_id": tile.ids[source_rows],
    }


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[..., dict],
    schema: str,
) -> DataFrame:
    build_table = make_arrow_table_builder(schema)
    groups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return groups.applyInArrow(
        lambda left_group, right_group: build_table(func(left_group, right_group)),
        schema,
    )


def _select_spans(probes: DataFrame, kind: int) -> DataFrame:
    span_columns = F.col("starts")[0].alias("offset"), F.col("lengths")[0].alias(
        "n_words"
    )
    spans = probes.filter(F.col("source_block") == kind)
    return spans.select(
        "block", "place", *span_columns, "doc", F.col("probe").alias("text")
    )


def _find_uncovered_candidates(
    probes: DataFrame, passages: DataFrame, size: int
) -> DataFrame:
    """Return the colliding spans that the first-pass passages do not fully cover."""
    covered_spans = F.collect_set(F.array("start", "end")).alias("covered")
    coverage = passages.groupBy("block", "place").agg(covered_spans)
    spans = attach(_select_spans(probes, SUSPECT), coverage, ["block", "place"], "left")
    return stored(
        assign_batch_ids(
            map_text_batches(spans, _filter_uncovered_spans, SPANS_SCHEMA),
            "batch",
            size,
        )
    )


def _build_source_spans(probes: DataFrame) -> DataFrame:
    """Deduplicate shared spans by text, keeping the first occurrence and adding a surrogate key."""
    first = F.min(
        F.struct(
            F.col("doc").alias("source_id"), F.col("offset").alias("source_offset")
        )
    )
    distinct = _select_spans(probes, SHARED).groupBy("text").agg(first.alias("first"))
    surrogate_key = F.monotonically_increasing_id().alias("source")
    return stored(distinct.select(surrogate_key, "first.*", "text"))


def _look_up_candidates(
    suspects: DataFrame, sources: DataFrame, settings: PassageConfig, shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates a source could cover further, and their tokens' packed postings."""
    requests, postings = (
        map_text_batches(
            df, partial(pack, settings=settings, shards=shards), PACKET_SCHEMA
        )
        for df, pack in ((suspects, _pack_token_requests), (sources, _pack_postings))
    )
    packets = stored(
        _apply_cogrouped(
            requests, postings, ["shard"], _count_token_sources, PACKET_SCHEMA
        )
    )
    responses = packets.filter(F.col("block") != POSTINGS_BATCH_ID).withColumn(
        "batch", F.col("block")
    )
    apply_counts = partial(_apply_source_counts, settings=settings)
    suspects = _apply_cogrouped(
        suspects, responses, ["batch"], apply_counts, CANDIDATES_SCHEMA
    )
    return stored(suspects.filter(F.size("wanted") > 0)), packets.filter(
        F.col("block") == POSTINGS_BATCH_ID
    )


def _find_token_sources(
    suspects: DataFrame, holdings: DataFrame, shards: int
) -> DataFrame:
    """Return one row per ``wanted`` token and source, with the source count in ``n_holders``."""

    def build_requests(batch: pa.Table) -> dict:
        tokens = np.unique(batch["wanted"].combine_chunks().flatten().to_numpy()).view(
            np.uint64
        )
        payload = records(TOKEN_REQUEST_DTYPE, token=tokens, doc=NULL_ID_SENTINEL)
        return _partition_by_token(payload, np.zeros(len(tokens), np.int64), shards)

    def filter_postings(questions: pa.Table, packets: pa.Table) -> dict:
        postings, requested = (
            unpack(packets, POSTING_DTYPE).records,
            unpack(questions, TOKEN_REQUEST_DTYPE).records["token"],
        )
        token_idx = index_in(postings["token"], requested)
        postings, token_idx = postings[token_idx >= 0], token_idx[token_idx >= 0]
        columns = {
            name: postings[name].astype(np.int64) for name in POSTING_DTYPE.names
        }
        return {**columns, "n_holders": np.bincount(token_idx)[token_idx]}

    schema = "token bigint, source bigint, source_id bigint, n_holders bigint"
    requests = map_text_batches(
        suspects.select("text", "wanted"), build_requests, PACKET_SCHEMA
    )
    return stored(
        _apply_cogrouped(requests, holdings, ["shard"], filter_postings, schema)
    )


def _sampling_fraction() -> Column:
    """Hash ``source_id`` to [0, 1) to spread a token's sources evenly over ranks without a sort."""
    return F.pmod(F.xxhash64("source_id"), 1 << 30) / (1 << 30)


def _text_weight() -> Column:
    return F.octet_length("text").alias("weight")


def _build_source_tiles(
    sources: DataFrame, postings: DataFrame, size: int
) -> DataFrame:
    """Partition sources into tiles of about ``size`` bytes by their most common token (``home``).

    Small groups share tiles. A skewed group is split into dedicated tiles by sampling fraction.
    The table is bucketed by ``source``, so only the texts needed in a round are shuffled.
    """
    top_token = F.max(F.struct("n_holders", "token"))["token"].alias("home")
    assignments = sources.select(
        "source", _text_weight(), _sampling_fraction().alias("lot")
    )
    assignments = stored(
        assignments.join(postings.groupBy("source").agg(top_token), "source")
    )
    n_shared_tiles = math.ceil(
        (assignments.agg(F.sum("weight")).first()[0] or 1) / size
    )
    loads = assignments.groupBy("home").agg((F.sum("weight") / size).alias("load"))
    dedicated_tile = F.xxhash64("home", F.floor(F.col("lot") * F.ceil("load")))
    tile = F.when(F.col("load") > HEAVY_LOAD_THRESHOLD, dedicated_tile).otherwise(
        F.pmod("home", n_shared_tiles)
    )
    assignments = attach(assignments, loads, ["home"]).select(
        "source", "lot", tile.alias("tile")
    )
    return materialize_bucketed(
        spread(sources, "source").join(assignments, "source"), "source"
    )


def _select_round_sources(
    suspects: DataFrame, postings: DataFrame, tiles: DataFrame, turns: range
) -> DataFrame:
    """Return postings of ``wanted`` tokens with a sampling rank in ``turns``, adding ``tile``."""
    round_sources = postings.filter(
        F.floor(_sampling_fraction() * F.col("n_holders")).between(
            turns.start, turns.stop - 1
        )
    )
    if turns.start:
        requested = suspects.select(F.explode("wanted").alias("token")).distinct()
        round_sources = attach(round_sources, requested, ["token"], "left_semi")
    return stored(
        round_sources.drop("n_holders").join(tiles.select("source", "tile"), "source")
    )


def _assign_candidates_to_tiles(
    suspects: DataFrame, round_sources: DataFrame
) -> DataFrame:
    """Pair each candidate and its ``weight`` with every tile holding one of its round's sources."""
    token_tiles = round_sources.groupBy("token", "tile").agg(
        F.min("source_id").alias("first_id")
    )
    token = F.explode("wanted").alias("token")
    requests = suspects.select("*", _text_weight()).select(
        *CANDIDATE_KEY, "doc", "weight", token
    )
    assignments = attach(requests, token_tiles, ["token"]).filter("first_id < doc")
    return stored(assignments.select(*CANDIDATE_KEY, "weight", "tile").distinct())


def _match_candidates(
    suspects: DataFrame,
    round_sources: DataFrame,
    tiles: DataFrame,
    compare: Callable[[pa.Table, pa.Table], dict],
    corpus: BlockedCorpus,
) -> DataFrame:
    """Return the candidates with a ``found`` column of passages matched in this round's sources.

    Each tile's candidates are salted into groups of bounded size. Groups are processed in waves,
    so only one wave is on disk at a time, regardless of the number of groups.
    """
    assignments, source_tiles = (
        _assign_candidates_to_tiles(suspects, round_sources),
        round_sources.select("source", "tile").distinct(),
    )
    n_salts = F.ceil(F.sum("weight") / corpus.block_bytes).alias("parts")
    salt_counts = stored(assignments.groupBy("tile").agg(n_salts))
    n_bytes = 2 * corpus.block_bytes * (salt_counts.agg(F.sum("parts")).first()[0] or 1)
    n_waves = math.ceil(n_bytes / max(corpus.n_bytes / 2, WAVE_BYTES))

    salt = F.pmod(F.xxhash64(*CANDIDATE_KEY), "parts").alias("party")
    assignments = attach(assignments, salt_counts, ["tile"]).select(
        *CANDIDATE_KEY, "tile", salt
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("party")
    salted_tiles = salt_counts.select("tile", all_salts)
    keys = ["tile", "party"]
    payloads = suspects.select(*CANDIDATE_KEY, "doc", "text", "remains", "sought")
    schema = f"block bigint, place int, offset bigint, {PASSAGE_SCHEMA}"

    def run_wave(wave_id: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64(*keys), n_waves) == wave_id
        candidates = spread(
            attach(assignments.filter(in_wave), payloads, CANDIDATE_KEY), *keys
        )
        sources = source_tiles.join(salted_tiles.filter(in_wave), "tile").join(
            tiles.drop("tile"), "source"
        )
        return stored(
            _apply_cogrouped(candidates, spread(sources, *keys), keys, compare, schema)
        )

    matches = reduce(DataFrame.union, map(run_wave, range(n_waves)))
    found = F.sort_array(F.collect_list(F.struct(*PASSAGE_FIELDS))).alias("found")
    return suspects.drop("found").join(
        matches.groupBy(*CANDIDATE_KEY).agg(found), CANDIDATE_KEY, "left"
    )


def _find_remaining_passages(
    corpus: BlockedCorpus,
    probes: DataFrame,
    passages: DataFrame,
    settings: PassageConfig,
) -> Iterator[DataFrame]:
    """Yield the passages missed by the first pass, trying more sources in each round.

    A candidate is dropped once no untried source can cover more of it. A passage in a million
    documents thus costs a few comparisons each, but one just below the threshold is compared with
    all of them.
    """
    candidates = _find_uncovered_candidates(probes, passages, corpus.block_bytes)
    shards = corpus.shards(2)
    if candidates.isEmpty():
        return
    sources = _build_source_spans(probes)
    candidates, posting_packets = _look_up_candidates(
        candidates, sources, settings, shards
    )
    postings = _find_token_sources(candidates, posting_packets, shards)
    tiles = _build_source_tiles(sources, postings, corpus.block_bytes)

    ranks = range(FIRST_HOLDERS)
    schema = f"{CANDIDATES_SCHEMA}, found array<struct<{PASSAGE_SCHEMA}>>"
    while not (pending := candidates.filter(F.size("wanted") > 0)).isEmpty():
        round_sources = _select_round_sources(pending, postings, tiles, ranks)
        compare = partial(_find_covering_passages, turns=ranks, settings=settings)
        compared = _match_candidates(
            pending, round_sources, tiles, compare, corpus
        ).drop("sought", "wanted")
        candidates = map_text_batches(
            compared,
            partial(_advance_candidates, tried=ranks.stop, settings=settings),
            schema,
        )
        candidates = stored(candidates.filter(F.size("wanted") + F.size("found") > 0))
        yield candidates.select("block", "place", F.inline("found"))
        ranks = range(ranks.stop, ranks.stop * HOLDER_GROWTH)


def _cut(block: Block, passages: pa.Table) -> dict:
    """Remove the passages from a block's texts and return the output columns."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("place", *PASSAGE_FIELDS)]
    )
    texts = block.texts
    words = split_words(block.texts)
    passage_rows = passages["place"].to_numpy()
    first_words = lengths_to_offsets(words.counts)[passage_rows]
    starts, ends = merge_spans(
        words.starts[first_words + passages["start"].to_numpy()],
        words.ends[first_words + passages["end"].to_numpy() - 1],
    )
    rows = np.searchsorted(texts.starts, starts, "right") - 1
    n_rows = len(words.counts)
    n_removed = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    output_lengths = (
        texts.ends
        - texts.starts
        - np.bincount(rows, ends - starts, n_rows).astype(np.int64)
    )
    keep_mask = uncovered_mask(starts, ends, texts.ends[-1] + 1)
    keep_mask[texts.ends] = False
    fields = [passages[name].combine_chunks() for name in PASSAGE_FIELDS]
    return {
        "doc_id": block.doc_id,
        "n_words": words.counts,
        "n_removed": np.bincount(rows, n_removed, n_rows).astype(np.int64),
        "passages": lists(
            pa.StructArray.from_arrays(fields, list(PASSAGE_FIELDS)),
            np.bincount(passage_rows, minlength=n_rows),
        ),
        "text": to_binary_array(
            texts.data[: len(keep_mask)][keep_mask], output_lengths
        ).view(pa.string()),
    }


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 16,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` with a near-duplicate in a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` (words), ``passages`` and the remaining ``text``
    for each row. A passage has ``start`` and exclusive ``end`` word offsets, the same for its
    source, and the Jaccard ``similarity`` of their shingles, which is at least ``threshold``.
    Passages can overlap. Every passage is verified and no exact duplicate is missed, but a
    borderline match can be missed if too few of its MinHashes collide.

    Words are split on ASCII whitespace, and only A-Z is case-folded. Duplicates within a document,
    or between rows with the same id, are kept. A null id sorts after all other ids.
    """
    if not 1 <= shingle_words <= min_words or not 0 < threshold <= 1 or n_hashes < 1:
        raise ValueError(
            "a passage must hold a shingle, with a threshold above 0 and at most 1"
        )
    settings = PassageConfig(min_words, shingle_words, threshold, n_hashes)
    corpus = store_blocks(docs, block_bytes)
    shards = corpus.shards(2)

    def build_requests(block: Block) -> dict:
        return _pack_key_requests(block, _build_block_index(block, settings, shards))

    def build_block_probes(block: Block, packets: pa.Table) -> dict:
        return _build_probes(
            block,
            _build_block_index(block, settings, shards),
            unpack(packets, SOURCE_LOCATION_DTYPE),
            settings,
        )

    # Materialize the responses to free the requests (larger than the corpus) before shuffling again.
    locations = stored(
        process_shard_requests(
            corpus.map(build_requests, PACKET_SCHEMA),
            KEY_REQUEST_DTYPE,
            _resolve_first_sources,
        )
    )
    probes = stored(corpus.map_with(locations, build_block_probes, PROBES_SCHEMA))
    source_probes = probes.filter(~F.col("source_block").isin(SUSPECT, SHARED)).drop(
        "doc"
    )
    sources = corpus.map_with(
        source_probes.select(
            F.col("source_block").alias("block"), "source_place"
        ).distinct(),
        _fetch_source_texts,
        "source_block bigint, source_place int, source_id bigint, source string",
    )
    pairs = attach(source_probes, sources, ["source_block", "source_place"])
    pairs = pairs.withColumn("text", F.concat("probe", "source")).drop(
        "probe", "source"
    )
    schema = f"block bigint, place int, {PASSAGE_SCHEMA}"
    passages = stored(
        map_text_batches(pairs, lambda batch: _verify_pairs(batch, settings), schema)
    )
    remaining_passages = _find_remaining_passages(corpus, probes, passages, settings)
    return corpus.map_with(
        reduce(DataFrame.unionByName, remaining_passages, passages),
        _cut,
        f"doc_id bigint, n_words bigint, n_removed bigint, passages array<struct<{PASSAGE_SCHEMA}>>,"
        " text string",
    )
