"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line's feature vector includes the features of the previous and next lines. A document's
score is the length-weighted mean of its lines' forward-backward marginals: the expected fraction
of its characters that are in good lines. Scores depend only on the text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lists,
    mix64,
    segment_ids,
    segment_sums,
    concat_ranges,
    from_binary_array,
)
from roadlake.llm.chain_field import LinearChainCRF, fit_crf
from roadlake.llm.tables import select_id_and_text, text_or_empty
from roadlake.llm.texts import (
    TextBuffer,
    map_text_batches,
    hash_shingles,
    rebatch_by_size,
    split_lines,
    split_words,
    to_text_buffer,
)

# Character classes whose frequencies are line features. Non-ASCII counts as lowercase letters.
CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~" + "".join(map(chr, range(9))),
)
SENTENCE_ENDS = list(b".!?\"'")
SHORT_WORD_BYTES = 3

# Ratios are noisy in lines shorter than about this length, so their features are down-weighted.
LINE_CHARS_CAP = 80

N_LINE_FEATURES = len(CHARACTER_KINDS) + 7
N_FEATURES = 1 + 3 * N_LINE_FEATURES

# Prior log odds that a line is good. Without labels, no document is rejected.
PRIOR_ODDS = 2.0

# Small enough that the feature matrix fits in memory even for a batch of very short lines.
SCORING_BATCH_BYTES = 1 << 18


def _repetition_ratios(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return, for each hash, the fraction of its occurrences in its group that are duplicates."""
    keys = hashes ^ mix64(group_ids.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 - 1 / counts[inverse]


def line_features(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's features and length, and the number of such lines per text."""
    lines, line_counts = split_lines(texts)
    words = split_words(lines)
    doc_indices = segment_ids(line_counts)
    non_blank = np.flatnonzero(words.counts)
    doc_indices = doc_indices[non_blank]
    starts = lines.starts[non_blank]
    ends = lines.ends[non_blank]
    words = words._replace(counts=words.counts[non_blank])
    offsets = lengths_to_offsets(words.counts)
    raw = texts.data.tobytes()

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        table = np.bincount(list(byte_values), minlength=256).astype(np.uint8).tobytes()
        positions = np.flatnonzero(np.frombuffer(raw.translate(table), bool))
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def average_by_line(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1]) / lengths

    n_chars = np.maximum(ends - starts - count_bytes(range(0x80, 0xC0)), 1)
    trigrams, n_trigrams = hash_shingles(words, 3)
    word_lengths = words.ends - words.starts
    features = np.column_stack(
        [
            *(
                np.sqrt(count_bytes(chars.encode()) / n_chars)
                for chars in CHARACTER_KINDS
            ),
            np.ones(len(doc_indices)),
            np.log1p(n_chars) / 5,
            np.log(segment_sums(word_lengths, offsets) / words.counts) / 2,
            segment_sums(word_lengths <= SHORT_WORD_BYTES, offsets) / words.counts,
            average_by_line(
                _repetition_ratios(words.hashes, segment_ids(words.counts)),
                words.counts,
            ),
            average_by_line(
                _repetition_ratios(trigrams, np.repeat(doc_indices, n_trigrams)),
                n_trigrams,
            ),
            np.isin(texts.data[words.ends[offsets[1:] - 1] - 1], SENTENCE_ENDS),
        ]
    )
    features *= (n_chars / (n_chars + LINE_CHARS_CAP))[:, None]
    return features, n_chars, np.bincount(doc_indices, minlength=len(line_counts))


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Add a bias term and the features of the previous and next lines in the same sequence."""
    same_chain = (np.diff(segment_ids(lengths)) == 0)[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * same_chain,
        features[1:] * same_chain,
    )
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


def _build_training_chains(docs: pa.Table, max_chain_lines: int) -> dict:
    """Split labelled documents into bounded line sequences, each with a sampling hash (``lot``)."""
    features, _, line_counts = line_features(to_text_buffer(docs["text"]))
    n_chains = -(-line_counts // max_chain_lines)
    doc_indices = segment_ids(n_chains)
    chain_indices = concat_ranges(0, n_chains)
    lengths = np.minimum(
        line_counts[doc_indices] - chain_indices * max_chain_lines, max_chain_lines
    )
    return {
        "lot": mix64(
            (docs["lot"].to_numpy()[doc_indices] ^ chain_indices).view(np.uint64)
        ).view(np.int64),
        "label": docs["label"].take(doc_indices),
        "features": to_binary_array(
            features.astype(np.float32).ravel(), lengths * N_LINE_FEATURES
        ),
    }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_chains: int = 6000,
    max_chain_lines: int = 48,
    l2_penalty: float = 0.03,
) -> LinearChainCRF:
    """Train the quality model on ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    Training uses a hash-based sample of at most ``max_chains`` sequences of at most
    ``max_chain_lines`` lines, which bounds the data that is broadcast and collected. Lines inherit
    their document's label. Sequences are concatenated in pairs so that the CRF also learns
    transitions between good and bad text.

    Labels that are neither 0 nor 1, conflict with each other or match no document are ignored.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_chains)
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    chains = map_text_batches(
        labelled_docs.select(
            "text", "label", F.xxhash64("doc_id", "text").alias("lot")
        ),
        lambda batch: _build_training_chains(batch, max_chain_lines),
        "lot bigint, label int, features binary",
        SCORING_BATCH_BYTES,
    )
    chains = chains.distinct().orderBy("lot").limit(max_chains).toArrow().sort_by("lot")

    features, sizes = from_binary_array(chains["features"], np.float32)
    lengths = sizes // N_LINE_FEATURES
    pair_lengths = np.add.reduceat(lengths, np.arange(0, len(lengths), 2))
    return fit_crf(
        add_neighbour_features(features.reshape(-1, N_LINE_FEATURES), pair_lengths),
        pair_lengths,
        np.repeat(chains["label"].to_numpy(), lengths),
        LinearChainCRF(PRIOR_ODDS * np.eye(N_FEATURES)[0], np.zeros((2, 2))),
        l2_penalty,
    )


def rate(text: Column, model: LinearChainCRF) -> Column:
    """Return a struct of the text's ``score`` and each line's probability of being good (``lines``).

    Blank lines are skipped, and a text with no words scores 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        results = []
        for batch in rebatch_by_size(
            [pa.record_batch({"text": texts})], SCORING_BATCH_BYTES
        ):
            features, n_chars, line_counts = line_features(
                to_text_buffer(batch["text"])
            )
            good_probs = model.marginals(
                add_neighbour_features(features, line_counts), line_counts
            )
            doc_indices = segment_ids(line_counts)
            good_chars = np.bincount(
                doc_indices, good_probs * n_chars, len(line_counts)
            )
            total_chars = np.bincount(doc_indices, n_chars, len(line_counts))
            fields = [
                good_chars / np.maximum(total_chars, 1),
                lists(good_probs, line_counts),
            ]
            results.append(pa.StructArray.from_arrays(fields, ["score", "lines"]))
        return pa.concat_arrays(results)

    return F.arrow_udf(score_batch, "score double, lines array<double>")(text)


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id`` with ``score`` and ``lines`` from ``rate``, without a shuffle."""
    scored = select_id_and_text(docs).select(
        "doc_id", rate(F.col("text"), model).alias("rating")
    )
    return scored.select("doc_id", "rating.*")


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = 0.7
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving all columns."""
    return docs.filter(rate(text_or_empty(), model)["score"] >= threshold)


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for testing."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
