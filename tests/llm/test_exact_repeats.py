"""Tests for prefix-free parsing, suffix ranking, and exact repeat removal against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.llm.exact_repeats import (
    PhraseParams,
    parse_phrases,
    rank_strings,
    remove_exact_repeats,
)
from roadlake.llm.texts import to_text_buffer
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_tuples

SHORT_BYTE_STRINGS = st.lists(st.sampled_from(b"\0\nab\xff"), max_size=90).map(bytes)


@given(
    st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=5), st.sampled_from([8, 13, 50])
)
def test_phrases_cover_each_substring_once_and_suffixes_are_prefix_free(values, length):
    texts = to_text_buffer(pa.array(values, pa.binary()))
    params = PhraseParams(length)
    phrases = parse_phrases(texts, params)
    covered = [
        i
        for a, b in zip(phrases.starts, phrases.ends)
        for i in range(a, b - length + 1)
    ]
    expected = [
        i for a, b in zip(texts.starts, texts.ends) for i in range(a, b - length + 1)
    ]
    assert covered == expected

    suffixes = sorted(
        {
            texts.data[pos : trigger + params.trigger].tobytes()
            for start, trigger in zip(phrases.starts, phrases.triggers)
            for pos in range(start, trigger)
        }
    )
    assert all(len(suffix) <= length for suffix in suffixes)
    assert not any(
        current.startswith(prev) for prev, current in zip(suffixes, suffixes[1:])
    )


@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=8))
def test_suffix_ranks_match_python_sort_order(values):
    texts = to_text_buffer(pa.array(values * 2, pa.binary()))
    spans = [
        (pos, b) for a, b in zip(texts.starts, texts.ends) for pos in range(a, b + 1)
    ]
    suffixes = [texts.data[start:end].tobytes() for start, end in spans]
    expected = list(map(sorted(suffixes).index, suffixes))
    assert rank_strings(texts.data, *np.array(spans).T).tolist() == expected


@pytest.mark.parametrize("repeat", [8, 50, 150])
def test_matches_brute_force_on_repetitive_texts_across_blocks(
    spark, as_if_large, repeat
):
    rng = random.Random(repeat)
    texts = ["".join(rng.choices("abé\0", k=400)), "ab" * 200, "c" * 300]
    for _ in range(60):
        suffixes = [rng.choice(texts)[rng.randrange(200) :] for _ in range(3)]
        substrings = [suffix[: rng.randrange(220)] for suffix in suffixes]
        texts.append(rng.choice("xyz").join(substrings))
    docs = [(rng.randrange(50), text) for text in texts]
    result_df = remove_exact_repeats(
        documents(spark, docs), repeat, block_bytes=1500
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    assert_same_rows(result_df, brute_force.exact_repeats(docs, repeat))


def test_removes_50_byte_repeat_and_keeps_49_byte_repeat(spark):
    text = generate_text("first", 60).encode("ascii", "ignore").decode()
    docs = [
        (1, text),
        (2, f"<{text[7:57]}>"),
        (3, f"<{text[80:129]}>"),
        (0, text[200:230]),
    ]
    assert collect_sorted_tuples(
        remove_exact_repeats(documents(spark, docs)), "doc_id", "spans", "kept"
    )[2:] == [
        (2, [{"start": 1, "end": 51}], b"<>"),
        (3, [], docs[2][1].encode()),
    ]
