"""Token counting with a unigram model, using a trie to share Viterbi state across prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes each node's forward score once, and reads each
pre-token's count from its terminal node. The counts are then summed per document, with no shuffle.
"""

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.arrays import segment_ids
from roadlake.llm.encoding import read_tokenizer, dictionary_encode_batches
from roadlake.llm.tables import select_id_and_text
from roadlake.llm.texts import make_arrow_table_builder

# The pre-tokenization regex used by byte-level tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Log-probability penalty for an out-of-vocabulary byte, relative to the rarest token.
UNKNOWN_TOKEN_PENALTY = 10.0

ROWS_PER_CHUNK = 20_000


def byte_alphabet() -> dict[str, int]:
    """Map the printable characters used by byte-level vocabularies to their byte values."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def load_unigram_scores(tokenizer_file: str | None = None) -> dict[bytes, float]:
    """Load the log probability of each non-special token from a byte-level ``tokenizers`` file.

    Unigram files store these directly. BPE files assign token IDs by descending frequency, so their
    probabilities are estimated with Zipf's law; the resulting counts only approximate that
    tokenizer's.
    """
    config = json.loads(read_tokenizer(tokenizer_file))
    if (config["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError("token counts need a byte-level vocabulary")
    vocabulary = config["model"]["vocab"]
    if isinstance(vocabulary, dict):
        normalizer = sum(1 / (rank + 1) for rank in vocabulary.values())
        vocabulary = [
            (token, -math.log((rank + 1) * normalizer))
            for token, rank in vocabulary.items()
        ]
    special_tokens = {token["content"] for token in config["added_tokens"]}
    alphabet = byte_alphabet()
    return {
        bytes(map(alphabet.get, token)): score
        for token, score in vocabulary
        if token not in special_tokens
    }


def build_suffix_scores(scores: dict[bytes, float]) -> dict[bytes, float]:
    """Extend ``scores`` with a fallback for unknown bytes and ``-inf`` for other token suffixes."""
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_TOKEN_PENALTY
    suffix_scores = {
        token[start:]: -math.inf for token in scores for start in range(1, len(token))
    }
    return (
        suffix_scores | {bytes([byte]): unknown_score for byte in range(256)} | scores
    )


class ForwardTrie:
    """A trie whose nodes store the score and token count of their prefix's best segmentation.

    Only the path to the last inserted pre-token is kept. Insert in sorted order for the most reuse,
    since a discarded branch is then never needed again.
    """

    def __init__(self, suffix_scores: dict[bytes, float]) -> None:
        self.endings, self.n_nodes = suffix_scores, 0
        self.path = b""
        self.scores = [0.0]
        self.counts = [0]

    def insert(self, pre_token: bytes) -> tuple[int, float]:
        """Insert ``pre_token``, reusing common prefix nodes, and return its token count and score."""
        scores = self.scores
        counts = self.counts
        get_score = self.endings.get
        prefix_len = 0
        for new_byte, path_byte in zip(pre_token, self.path):
            if new_byte != path_byte:
                break
            prefix_len += 1
        del scores[prefix_len + 1 :], counts[prefix_len + 1 :]

        for end in range(prefix_len + 1, len(pre_token) + 1):
            best_score, start = -math.inf, end - 1
            while start >= 0 and (score := get_score(pre_token[start:end])) is not None:
                if scores[start] + score >= best_score:
                    best_score = scores[start] + score
                    best_start = start
                start -= 1
            scores.append(best_score)
            counts.append(counts[best_start] + 1)
        self.path, self.n_nodes = pre_token, self.n_nodes + len(pre_token) - prefix_len
        return counts[-1], scores[-1]


def _iter_chunks(column: pa.Array) -> Iterator[list]:
    for offset in range(0, len(column), ROWS_PER_CHUNK):
        yield column.slice(offset, ROWS_PER_CHUNK).to_pylist()


def _segment_sums(
    columns: list[np.ndarray], indices: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Gather each column at ``indices`` and sum over consecutive segments of the given lengths."""
    segments = segment_ids(lengths)
    return [np.bincount(segments, column[indices], len(lengths)) for column in columns]


def _compute_piece_totals(
    pieces: pa.Array, suffix_scores: dict[bytes, float]
) -> list[np.ndarray]:
    """Return the pre-token count, token count and log probability of each piece of text."""
    pre_tokenize = regex.compile(PRE_TOKEN_PATTERN).findall
    list_type = pa.list_(pa.binary())
    pre_token_lists = [
        pa.array(list(map(pre_tokenize, chunk)), list_type)
        for chunk in _iter_chunks(pieces)
    ]
    pre_token_lists = pa.chunked_array(pre_token_lists, list_type).combine_chunks()
    encoded = pre_token_lists.flatten().dictionary_encode()

    trie = ForwardTrie(suffix_scores)
    order = pc.sort_indices(encoded.dictionary)
    pre_tokens = (
        pre_token
        for chunk in _iter_chunks(encoded.dictionary.take(order))
        for pre_token in chunk
    )
    counts_and_scores = np.empty((len(order), 2))
    counts_and_scores[order.to_numpy()] = np.fromiter(
        map(trie.insert, pre_tokens), (float, 2), len(order)
    )
    columns = [np.ones(len(order)), *counts_and_scores.T]
    return _segment_sums(
        columns, encoded.indices.to_numpy(), pre_token_lists.value_lengths().to_numpy()
    )


def count_tokens(
    docs: DataFrame, scores: dict[bytes, float] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` per row.

    The last two describe the most likely segmentation under ``scores``, which defaults to
    ``load_unigram_scores()``. An out-of-vocabulary byte is one token, and an empty text has none.
    """
    suffix_scores = build_suffix_scores(
        load_unigram_scores() if scores is None else scores
    )
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(suffix_scores)
    schema = (
        "doc_id bigint, n_bytes bigint, n_pre_tokens bigint, n_tokens bigint,"
        " log_probability double"
    )
    build_table = make_arrow_table_builder(schema)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dictionary, encoded_batches in dictionary_encode_batches(batches):
            totals = _compute_piece_totals(dictionary, broadcast_scores.value)
            for batch, indices, offsets in encoded_batches:
                names = "n_pre_tokens", "n_tokens", "log_probability"
                token_columns = dict(
                    zip(names, _segment_sums(totals, indices, np.diff(offsets)))
                )
                doc_columns = {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]),
                }
                yield from build_table(doc_columns | token_columns).to_batches()

    return (
        select_id_and_text(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(count_partition_tokens, schema)
    )
