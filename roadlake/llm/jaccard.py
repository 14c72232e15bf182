"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

Shingles are ordered by document frequency. Rare ones are indexed individually, more frequent ones
in pairs and the most frequent in triples, since a combination is far more selective than its parts.
A set's prefix is extended until breaking all of its signatures would take more deletions than the
threshold allows, so two similar sets always share a signature (Wang, Xiao et al., SIGMOD 2016).

Most documents are pruned because their prefix contains only shingles unique to them. The remaining
sets are deduplicated, bucketed by min-hash (``home``) and split into *tiles* of bounded size.
Candidate pairs are never materialized as rows: a task verifies one tile against a bounded batch of
probe sets (``party``) and returns a spanning forest. Pairs within a tile are verified first. After
that, a set probes another tile only for a signature whose sets are not all connected yet.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct_pairs,
    lists,
    mix64,
    segment_ids,
    segment_sums,
    concat_ranges,
    find_runs,
    from_binary_array,
)
from roadlake.llm.blocks import (
    Block,
    count_doc_frequencies,
    lookup_doc_frequencies,
    store_blocks,
)
from roadlake.llm.tables import get_shuffle_partitions, stored, materialize_bucketed
from roadlake.llm.texts import (
    BATCH_BYTES,
    make_arrow_table_builder,
    hash_shingles,
    split_words,
)
from roadlake.operators.components import connected_components, label_local_components
from roadlake.operators.joins import attach

# Shingles with a document frequency above these limits are indexed in pairs and triples respectively.
FREQUENCY_CLASS_LIMITS = (16, 512)

# A set's weight is its shared shingle count plus SET_WEIGHT, which also bounds the sets per tile.
TILE_WEIGHT = 1 << 19
SET_WEIGHT = 512

# Maximum total number of cells in a task's incidence matrices.
MATRIX_CELLS = 1 << 22

PREFIXES_SCHEMA = (
    "doc_id bigint, size bigint, fingerprint binary, home bigint, n_shared bigint, tokens binary,"
    " signatures array<bigint>"
)
FOREST_SCHEMA = "row bigint, left bigint, right bigint, n_links bigint"


def _min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _combination_signatures(
    tokens: np.ndarray,
    rows: np.ndarray,
    doc_freqs: np.ndarray,
    needed: np.ndarray,
    n_groups: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return signatures and their rows for prefixes that tolerate ``needed - 1`` deletions.

    Each high-frequency class is hashed into ``n_groups``, and tokens combine only within a group.
    """
    arity = np.where(
        n_groups[rows] > 0, 1 + np.searchsorted(FREQUENCY_CLASS_LIMITS, doc_freqs), 1
    )
    group_ids = (tokens >> 1).astype(np.int64) % np.maximum(n_groups[rows], 1)
    keys = rows << 40 | arity << 36 | np.where(arity == 1, doc_freqs, group_ids)
    order = np.argsort(keys, kind="stable")
    tokens, arity = tokens[order], arity[order]

    # A token requires one more deletion if it completes a combination with earlier ones in its group.
    rank_in_group = concat_ranges(0, find_runs(keys[order])[1])
    positions = np.flatnonzero(rank_in_group >= arity - 1)
    positions = positions[
        concat_ranges(0, find_runs(rows[positions])[1]) < needed[rows[positions]]
    ]

    results, signatures = [], tokens[positions]
    for size in range(1, len(FREQUENCY_CLASS_LIMITS) + 2):
        is_complete = arity[positions] == size
        results.append((signatures[is_complete], rows[positions[is_complete]]))
        n_choices = np.where(is_complete, 0, rank_in_group[positions])
        positions = concat_ranges(positions - n_choices, n_choices)
        signatures = mix64(np.repeat(signatures, n_choices)) + tokens[positions]
    return results


def prefix_signatures(
    tokens: np.ndarray,
    rows: np.ndarray,
    doc_freqs: np.ndarray,
    sizes: np.ndarray,
    ratio: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's distinct prefix signatures and their rows, sorted by row.

    ``tokens`` are the shingles found in multiple documents, sorted by row and hash. The other
    shingles counted in ``sizes`` come first in each prefix and need no signature. Two sets are
    matched using the grouping for the smaller set's size rounded down to a power of two, so a set
    is indexed once for each power of two that a smaller match could have.
    """
    min_overlap = _min_overlap(np.maximum(sizes, 1), ratio)
    needed = np.bincount(rows, minlength=len(sizes)) - min_overlap + 1
    size_class = 1 << np.log2(np.maximum(sizes, 1)).astype(np.int64)
    results = [(tokens[:0], rows[:0])]
    while (mask := ((needed > 0) & (2 * size_class > min_overlap))[rows]).any():
        # Limit the number of groups so that the full set is always a sufficient prefix.
        n_groups = np.minimum(
            size_class // 4, (_min_overlap(size_class, ratio) - 1) // 3
        )
        results += _combination_signatures(
            tokens[mask], rows[mask], doc_freqs[mask], needed, n_groups
        )
        size_class //= 2
    return _sort_by_row(*distinct_pairs(*map(np.concatenate, zip(*results))))


def _sort_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.sort(rows << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    return values[order], rows[order]


def _build_prefix_rows(
    block: Block,
    tokens: np.ndarray,
    rows: np.ndarray,
    doc_freqs: np.ndarray,
    ratio: Fraction,
) -> dict:
    """Build a ``PREFIXES_SCHEMA`` row per document. Only match candidates get a fingerprint."""
    n_rows = len(block.ids)
    sizes = np.bincount(rows, minlength=n_rows)
    fingerprints = np.column_stack(
        [segment_sums(h, lengths_to_offsets(sizes)) for h in (tokens, mix64(tokens))]
    )
    n_shared = np.bincount(rows[doc_freqs > 1], minlength=n_rows)
    is_candidate = (n_shared >= _min_overlap(sizes, ratio)) & (sizes > 0)
    is_candidate &= block.doc_id.is_valid().to_numpy()

    # Store tokens only for the first occurrence of each distinct set in the block.
    is_first = np.zeros(n_rows, bool)
    is_first[np.unique(fingerprints, axis=0, return_index=True)[1]] = True
    keep_mask = (is_first & is_candidate)[rows] & (doc_freqs > 1)
    tokens, rows, doc_freqs = tokens[keep_mask], rows[keep_mask], doc_freqs[keep_mask]
    signatures, signature_rows = prefix_signatures(
        tokens, rows, doc_freqs, sizes, ratio
    )

    # The min-hash ignores tokens that are unusually rare for the set, e.g. from a one-off edit.
    log_freqs = np.log2(doc_freqs)
    is_typical = log_freqs >= np.bincount(rows, log_freqs)[rows] / n_shared[rows] - 2
    min_hashes = np.full(n_rows, np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, rows[is_typical], tokens[is_typical].view(np.int64))
    token_counts = np.bincount(rows, minlength=n_rows)
    return {
        "doc_id": block.doc_id,
        "size": sizes,
        "fingerprint": to_binary_array(
            fingerprints[is_candidate].ravel(), 2 * is_candidate
        ),
        "home": min_hashes,
        "n_shared": token_counts,
        "tokens": to_binary_array(tokens, token_counts),
        "signatures": lists(
            signatures.view(np.int64), np.bincount(signature_rows, minlength=n_rows)
        ),
    }


def _build_prefix_table(
    docs: DataFrame, shingle_words: int, ratio: Fraction, block_bytes: int
) -> DataFrame:
    """Count shingle document frequencies, then materialize ``PREFIXES_SCHEMA`` plus a ``row`` id.

    The table is bucketed by ``row``, so later joins can look up sets without shuffling it.
    """
    corpus = store_blocks(docs, block_bytes)
    shards = corpus.shards(2)

    def extract_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = hash_shingles(split_words(block.texts), shingle_words)
        return hashes, segment_ids(counts)

    def build_block_prefixes(block: Block, counts: pa.Table) -> dict:
        tokens, rows = _sort_by_row(*distinct_pairs(*extract_shingles(block)))
        return _build_prefix_rows(
            block, tokens, rows, lookup_doc_frequencies(tokens, counts, shards), ratio
        )

    counts = stored(count_doc_frequencies(corpus, extract_shingles, shards))
    prefixes = corpus.map_with(counts, build_block_prefixes, PREFIXES_SCHEMA)
    with_row_ids = prefixes.withColumn("row", F.monotonically_increasing_id())
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    return materialize_bucketed(with_row_ids.repartition(n_buckets, "row"), "row")


def _count_overlaps(
    values: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the values shared by each pair of a ``left`` row and a ``right`` row."""
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    height = max(left.max(initial=0), right.max(initial=0), rows.max(initial=0)) + 1
    width = max(1, min(MATRIX_CELLS // height, is_shared.sum()))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((height, width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _build_spanning_forest(assignments: pa.Table, ratio: Fraction) -> dict:
    """Verify probe/build pairs that share a signature, and link each set to its component root."""
    is_probe, is_build, sizes, nodes, copies = (
        assignments[name].to_numpy()
        for name in ("visits", "hosts", "size", "node", "copies")
    )
    left = np.flatnonzero(is_probe)
    right = np.flatnonzero(is_build)
    signatures = assignments["signatures"].combine_chunks()
    signature_rows = segment_ids(signatures.value_lengths().to_numpy())
    is_candidate = (
        _count_overlaps(signatures.flatten().to_numpy(), signature_rows, left, right)
        > 0
    )
    is_candidate &= left[:, None] != right

    tokens, lengths = from_binary_array(assignments["tokens"], np.uint64)
    indices = np.ix_(is_candidate.any(axis=1), is_candidate.any(axis=0))
    left = left[indices[0].ravel()]
    right = right[indices[1].ravel()]
    is_candidate = is_candidate[indices]
    overlaps = (
        _count_overlaps(tokens, segment_ids(lengths), left, right)
        if is_candidate.size
        else 0
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    matches = np.nonzero(
        is_candidate & (overlaps * ratio.denominator >= union_sizes * ratio.numerator)
    )
    left, right = left[matches[0]], right[matches[1]]

    n_links = np.bincount(left, copies[right], len(nodes))
    n_links += np.bincount(right, copies[left], len(nodes)) * ~is_probe
    linked = np.flatnonzero(np.bincount(np.append(left, right), minlength=len(nodes)))
    return {
        "row": assignments["row"].to_numpy()[linked],
        "left": nodes[linked],
        "right": nodes[label_local_components(len(nodes), left, right)[linked]],
        "n_links": n_links[linked].astype(np.int64),
    }


def _verify_candidates(
    assignments: DataFrame, prefixes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Verify candidates and return a spanning forest per ``tile`` and probe batch (``party``).

    Each assigned set is on the build side (``hosts``), the probe side (``visits``) or both.
    """
    to_table = make_arrow_table_builder(FOREST_SCHEMA)
    payloads = prefixes.filter("n_shared > 0").select(
        "row", "size", "tokens", "signatures"
    )
    assignments = assignments.select(
        "tile", "party", "hosts", "visits", "row", "node", "copies"
    )
    groups = assignments.join(payloads, "row").groupBy("tile", "party")
    return stored(
        groups.applyInArrow(
            lambda group: to_table(_build_spanning_forest(group, ratio)), FOREST_SCHEMA
        )
    )


def _num_splits(tile_weight: int) -> Column:
    return F.ceil(F.sum("weight") / tile_weight).alias("parts")


def _part() -> Column:
    return F.pmod(F.xxhash64("row"), "parts")


def _tile_id(part: Column) -> Column:
    """Compute a tile id that is higher for much heavier buckets. Sets probe higher-id tiles."""
    weight_bits = F.shiftleft(F.floor(F.log2("home_weight")), 56)
    return weight_bits + F.shiftrightunsigned(F.xxhash64("home", part), 8)


def _deduplicate_sets(prefixes: DataFrame, tile_weight: int) -> DataFrame:
    """Return each distinct candidate set with its minimum id (``node``), ``copies`` and ``tile``."""
    sets = (
        prefixes.filter(F.length("fingerprint") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.min(F.when(F.col("n_shared") > 0, F.col("row"))).alias("row"),
            F.min("home").alias("home"),
            (F.max("n_shared") + SET_WEIGHT).alias("weight"),
            (F.max("size") - F.max("n_shared")).alias("n_own"),
        )
    )
    bucket_stats = sets.groupBy("home").agg(
        _num_splits(tile_weight),
        F.sum("weight").alias("home_weight"),
        F.min(F.struct("n_own", "row"))["row"].alias("anchor"),
    )
    return stored(
        attach(sets, bucket_stats, ["home"]).withColumn("tile", _tile_id(_part()))
    )


def _assign_intra_tile(sets: DataFrame, anchored: bool) -> DataFrame:
    """Pair each tile with itself and, if ``anchored``, with its bucket's most representative set."""
    assignments = sets.filter("home_weight > weight").withColumn("hosts", F.lit(True))
    if anchored:
        anchors = (
            sets.filter("row = anchor AND parts > 1")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .filter(F.col("part") != _part())
            .withColumns({"tile": _tile_id(F.col("part")), "hosts": F.lit(False)})
        )
        assignments = assignments.unionByName(anchors.drop("part"))
    return assignments.withColumns({"party": F.lit(0), "visits": F.lit(True)})


def _find_cross_tile_probes(
    sets: DataFrame, prefixes: DataFrame, skip_connected: bool
) -> DataFrame:
    """Find the other tiles each ``row`` must probe. Sets with the same ``label`` are connected."""
    postings = (
        sets.select("row", "tile", "label")
        .join(prefixes.filter("n_shared > 0").select("row", "signatures"), "row")
        .select("row", "tile", "label", F.explode("signatures").alias("signature"))
    )
    tile_postings = postings.groupBy("signature", "tile").agg(
        F.count("*").alias("n"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.collect_list(F.struct("row", "label")).alias("sets"),
    )
    # Sets in a signature's main component do not probe, since the other sets probe their tiles.
    # Signatures with the same tiles and main component need the same probes, so group them under
    # one ``audience`` key.
    main_label = (
        F.max(F.struct("n", "low"))["low"]
        if skip_connected
        else F.lit(None).cast("long")
    )
    unresolved_signatures = (
        tile_postings.groupBy("signature")
        .agg(
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("open"),
            main_label.alias("main"),
            F.xxhash64(F.bit_xor(F.xxhash64("tile")), main_label).alias("audience"),
        )
        .filter("open")
    )
    # Keep a signature's postings in one array per tile; the tile size bounds its length.
    probe_rows = F.filter(
        "sets", lambda posting: ~posting["label"].eqNullSafe(F.col("main"))
    )["row"]
    probe_groups = stored(
        attach(tile_postings, unresolved_signatures, ["signature"])
        .withColumn("leaving", F.sort_array(probe_rows))
        .groupBy("audience", "tile")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("leaving"))).alias("rows"),
            F.max(F.size("leaving") < F.col("n")).alias("has_main"),
        )
    )
    probe_side = probe_groups.filter(F.size("rows") > 0).drop("has_main")
    build_side = probe_groups.select(
        "audience", F.col("tile").alias("host"), "has_main"
    )
    return (
        attach(probe_side, build_side, ["audience"])
        .filter("host > tile OR (has_main AND host < tile)")
        .select(F.explode("rows").alias("row"), F.col("host").alias("tile"))
        .distinct()
    )


def _assign_cross_tile(
    sets: DataFrame, visits: DataFrame, tile_weight: int
) -> DataFrame:
    """Split the probes in ``visits`` into bounded batches and pair each with its target tile."""
    probe_sets = stored(
        visits.join(sets.select("row", "node", "copies", "weight"), "row")
    )
    batch_counts = probe_sets.groupBy("tile").agg(_num_splits(tile_weight))
    all_batch_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    sides = [
        attach(rows.select(probe_sets.columns), batch_counts, ["tile"])
        .withColumn("party", batch_id)
        .withColumns({"hosts": F.lit(is_build), "visits": F.lit(not is_build)})
        for rows, batch_id, is_build in (
            (probe_sets, _part(), False),
            (sets, all_batch_ids, True),
        )
    ]
    return sides[0].unionByName(sides[1])


def _add_component_ids(
    rows: DataFrame, node: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with the smallest id in the connected component of each ``node``."""
    components = connected_components(edges).toDF(node, name)
    return attach(rows, components, [node], "left").withColumn(
        name, F.coalesce(name, node)
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    tile_weight: int = TILE_WEIGHT,
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns, per row, ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. ``count_links`` adds ``n_links``, the number of other rows linked directly.
    This requires verifying every candidate pair, which is quadratic in a near-duplicate cluster.

    Words are split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared by
    64-bit hash. A text shorter than a shingle counts as one shingle. Texts without words and rows
    with a null id are never linked; the latter get a null component. Rows with the same id share a
    component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    prefixes = _build_prefix_table(docs, shingle_words, ratio, block_bytes)
    sets = _deduplicate_sets(prefixes, tile_weight)

    forest = _verify_candidates(
        _assign_intra_tile(sets, anchored=not count_links), prefixes, ratio
    )
    if count_links:
        labelled_sets = sets.withColumn("label", F.col("row"))
    else:
        labelled_sets = _add_component_ids(sets, "node", forest, "label")
    probes = _find_cross_tile_probes(
        labelled_sets, prefixes, skip_connected=not count_links
    )
    forest = forest.union(
        _verify_candidates(
            _assign_cross_tile(sets, probes, tile_weight), prefixes, ratio
        )
    )

    rows = prefixes.select("doc_id", F.col("size").alias("n_shingles"), "fingerprint")
    doc_to_set = attach(rows.filter(F.length("fingerprint") > 0), sets, ["fingerprint"])
    edges = forest.select("left", "right").union(doc_to_set.select("doc_id", "node"))
    result = _add_component_ids(rows, "doc_id", edges, "component_id")
    if count_links:
        degrees = (
            sets.join(forest.select("row", "n_links"), "row", "left")
            .groupBy("fingerprint")
            .agg(
                (F.max("copies") - 1 + F.zeroifnull(F.sum("n_links"))).alias("n_links")
            )
        )
        result = attach(result, degrees, ["fingerprint"], "left").fillna(0, ["n_links"])
    return result.drop("fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If that id has multiple rows, one is kept per distinct text. Rows with a null id are all kept.
    """
    duplicate_flags = stored(
        jaccard_join(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            F.max(F.col("component_id") < F.col("doc_id")).alias("goes"),
            F.count("*").alias("n"),
        )
        .filter("goes OR n > 1")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")
    )
    flagged_docs = attach(
        keyed_docs, duplicate_flags, ["doc_id"], "left", duplicate_flags.count()
    )
    duplicate_groups = flagged_docs.filter("NOT goes").groupBy("doc_id", "row.text")
    deduplicated = duplicate_groups.agg(F.min_by("row", F.to_json("row")).alias("row"))
    return (
        flagged_docs.filter("goes IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
