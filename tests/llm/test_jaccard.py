"""Tests that the prefix filter has no false negatives and the join matches brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm import jaccard
from roadlake.llm.arrays import mix64
from roadlake.llm.jaccard import drop_near_duplicates, jaccard_join, prefix_signatures
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.work import track_step_metrics
from tests.support import assert_same_rows, collect_sorted_tuples


def signature_sets(
    sets: list[set[int]], frequency: dict[int, int], threshold: Fraction
) -> list[set]:
    hashes = mix64(np.arange(1, max(frequency) + 2, dtype=np.uint64)).tolist()
    entries = sorted(
        (row, hashes[token], frequency[token])
        for row, tokens in enumerate(sets)
        for token in tokens
        if frequency[token] > 1
    )
    rows, tokens, counts = (
        np.array([entry[i] for entry in entries], dtype)
        for i, dtype in enumerate(("i8", "u8", "i8"))
    )
    signatures, row_ids = prefix_signatures(
        tokens, rows, counts, np.array([*map(len, sets)]), threshold
    )
    return [set(signatures[row_ids == row].tolist()) for row in range(len(sets))]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(),
    st.integers(1, 140),
    st.sampled_from(["1/5", "1/2", "4/5", "17/20", "1"]),
)
def test_similar_sets_share_signature_for_any_token_frequencies(seed, size, threshold):
    rng, threshold = random.Random(seed), Fraction(threshold)
    sets = [
        {t for t in range(size) if rng.random() < threshold**0.5} | {size}
        for _ in range(12)
    ]
    token_counts = Counter(token for tokens in sets for token in tokens)
    frequency_classes = rng.choice([[2, 9, 100, 5000], [100], [5000]])
    frequency = {
        t: 1 if n == 1 else rng.choice(frequency_classes)
        for t, n in token_counts.items()
    }
    signatures = signature_sets(sets, frequency, threshold)
    for i, j in combinations(range(len(sets)), 2):
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
            assert signatures[i] & signatures[j]


def test_combining_frequent_tokens_yields_fewer_candidates_than_single_tokens():
    rng = random.Random(0)
    sets = [set(rng.sample(range(600), 60)) for _ in range(100)]

    def count_candidates(frequency):
        signatures = signature_sets(
            sets, dict.fromkeys(range(600), frequency), Fraction(4, 5)
        )
        return sum(bool(left & right) for left, right in combinations(signatures, 2))

    assert count_candidates(5000) < count_candidates(100) < count_candidates(2) / 2


@pytest.mark.parametrize("count_links", [False, True])
def test_tiled_join_handles_skew_chains_and_edge_cases(spark, as_if_large, count_links):
    docs = [row for row in make_edge_case_documents() if row[0] not in (17, 18)]
    docs += [
        (1000 - n, apply_random_edits(generate_text("hot", 120), n, n % 5))
        for n in range(90)
    ]
    text = generate_text("chain", 200)
    docs += [
        (3000 + n * 7 % 20, text := apply_random_edits(text, n, 3)) for n in range(20)
    ]
    result_df = jaccard_join(
        documents(spark, docs),
        count_links=count_links,
        tile_weight=5000,
        block_bytes=8000,
    )
    expected = brute_force.jaccard_components(docs, 5, 80, count_links)
    hot_components = {
        row["component_id"] for row in expected if row["doc_id"] in range(900, 1001)
    }
    assert 1 < len(hot_components) < 60
    assert_same_rows(result_df, expected)


def test_below_threshold_candidates_are_not_joined_once_per_signature(
    spark, monkeypatch
):
    docs = [
        (n, apply_random_edits(generate_text("hot", 200), n % 20, 3))
        for n in range(400)
    ]
    docs = [(n, apply_random_edits(text, 20 + n // 20, 3)) for n, text in docs]
    step_metrics = track_step_metrics(monkeypatch, jaccard)
    result_df = jaccard_join(documents(spark, docs), tile_weight=100_000)
    assert_same_rows(
        result_df, brute_force.jaccard_components(docs, 5, 80, count_links=False)
    )
    assert max(step["joined_rows"] for step in step_metrics) < 20 * len(docs)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = [f"w{n}" for n in range(25)]
    texts = {1: words[:20], 2: words[:25], 3: words[5:24], 4: ["alone"], 5: []}
    rows = [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    docs_df = documents(spark, [*rows, rows[0], rows[3], (6, None), (None, "alone")])
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.8)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
