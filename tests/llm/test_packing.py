"""Tests that encoding matches the reference tokenizer and that all pieces are packed efficiently."""

import json
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlake.llm.encoding import encode_texts, read_tokenizer
from roadlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from roadlake.llm.packing_plan import best_fit_decreasing, linear_groups, plan_sequences
from tests.llm.corpus import documents, generate_text, tokenizer_file
from tests.support import collect_dicts

FRAGMENTS = [
    *"aZ9 \n\t\r.,'|<é漢😀\0\x1c\x85\xa0  　",
    *["'s", "'ll", "  ", "\n\n", "word", " the", "<|endoftext|>", "endoftext"],
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def assert_gapless(pieces: list[dict], capacity: int) -> int:
    """Assert that sequences are contiguous from 0 and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_sequences(layouts) -> int:
    return sum(layout.count for layout in layouts)


@pytest.mark.parametrize("variant", ["plain", "special_as_text", "lower_case"])
def test_token_ids_match_reference_tokenizer(variant):
    config = json.loads(read_tokenizer())
    config["normalizer"] = {"type": "Lowercase"} if variant == "lower_case" else None
    definition = json.dumps(config)
    texts = ["", *make_edge_case_texts(3000), ""]
    reference = Tokenizer.from_str(definition)
    reference.encode_special_tokens = variant == "special_as_text"
    batches = pa.table({"text": texts}).to_batches(700)
    ((_, ids, counts),) = encode_texts(
        batches, definition, reference.encode_special_tokens
    )
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]


def test_linear_groups_have_equal_counts_and_round_sizes_up():
    sizes, demands = linear_groups(np.bincount([9, 8, 8, 7, 5, 5, 4, 3, 3]), 3)
    assert (sizes.tolist(), demands.tolist()) == ([4, 7, 9], [3, 3, 3])


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.sampled_from([1, 2, 7, 500, 10**11])),
    st.integers(1, 20),
)
def test_plan_preserves_length_histogram(histogram, n_groups):
    layouts = plan_sequences(histogram, 60, n_groups)
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.filled <= 60 and layout.count > 0
        for length, copies in layout.content:
            packed_counts[length] += copies * layout.count
    assert packed_counts == Counter(histogram)


def test_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    counts = np.bincount(list(histogram), list(histogram.values()), 1001).astype(
        np.int64
    )
    assert count_sequences(best_fit_decreasing([], counts, 1000)) == 11000
    assert count_sequences(plan_sequences(histogram, 1000, n_groups=5)) <= 9001


def test_large_corpus_padding_is_below_a_tenth_of_a_percent():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1.0, 300_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    layouts = plan_sequences(histogram, 2048)
    assert count_sequences(layouts) < 1.001 * lengths.sum() * 10**5 / 2048
    assert len(layouts) < 4 * 2048


def test_packed_sequences_round_trip_with_skewed_lengths(spark, as_if_large):
    docs = (
        [(n, generate_text(n, n * 3)) for n in range(40)]
        + [(7, "the same")] * 30
        + [(None, None)]
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, docs), 64, keep_ids=True), 64
    )
    pieces = collect_dicts(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert sorted(sequences) == list(range(assert_gapless(pieces, 64)))
    for piece in pieces:
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )

    doc_pieces = sorted(
        (piece["piece"], piece["ids"]) for piece in pieces if piece["doc_id"] == 39
    )
    assert [len(ids) for _, ids in doc_pieces[1:]] == [4 * 64] * (len(doc_pieces) - 1)
    token_ids = np.frombuffer(b"".join(ids for _, ids in doc_pieces), "<u4").tolist()
    assert token_ids[-1] == 0 and tokenizer().decode(token_ids[:-1]) == docs[39][1]
