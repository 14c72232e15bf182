"""Tests that fingerprints are additive and depend only on the multiset of paragraphs."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlake.llm.fingerprints import (
    LANES,
    add,
    to_hex,
    fingerprint,
    fingerprint_documents,
    fingerprint_groups,
    hash_texts,
    estimate_similarity,
    subtract,
)
from roadlake.llm.texts import to_text_buffer
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import evaluate, make_df, collect_sorted_tuples

PARAGRAPHS = st.lists(
    st.sampled_from(["a", "A", "a ", " ", "é b c d e", "\0", ""]), max_size=5
)


@given(PARAGRAPHS, PARAGRAPHS)
def test_fingerprints_are_additive_and_equal_for_equal_multisets(left, right):
    texts = ["\n".join(paragraphs) for paragraphs in (left, right, right + left)]
    left_hash, right_hash, combined_hash = hash_texts(to_text_buffer(pa.array(texts)))
    assert (left_hash == right_hash).all() == (
        Counter(filter(None, left)) == Counter(filter(None, right))
    )
    assert (left_hash + right_hash == combined_hash).all()


def test_incremental_update_matches_full_recompute(spark):
    def matches_recompute(before, deleted, inserted, after):
        updated = add(
            subtract(fingerprint(before), fingerprint(deleted)), fingerprint(inserted)
        )
        return to_hex(updated) == to_hex(fingerprint(after))

    repeated_text = "again\n" * 40_000
    edits = [
        ("a\nb\nb\nc", "b\na", "d", "d\nc\nb"),
        (None, "", "x", "x"),
        (repeated_text, None, repeated_text, repeated_text * 2),
        ("a\nb\nb", "b", None, "a"),
    ]
    schema = "a string, b string, c string, d string"
    assert evaluate(spark, matches_recompute, schema, edits) == [
        True,
        True,
        True,
        False,
    ]


def test_similarity_estimates_overlap_within_single_paragraph(spark):
    text = generate_text("whole", 300)
    cases = [
        (text, text),
        (None, ""),
        (text, None),
        (text, generate_text("other", 300)),
    ]
    cases += [(text, f"{generate_text('whole', 200)} {generate_text('other', 100)}")]
    similarities = evaluate(
        spark,
        lambda *cols: estimate_similarity(*map(fingerprint, cols)),
        "a string, b string",
        cases,
    )
    assert similarities[:3] == [1, 1, 0]
    assert similarities[3:] == pytest.approx([0, 2 / 3], abs=0.15)


def test_fingerprints_every_edge_case_row(spark):
    rows = make_edge_case_documents()
    actual = collect_sorted_tuples(fingerprint_documents(documents(spark, rows)))
    expected = [
        (n, hash_texts(to_text_buffer(pa.array([text or ""])))[0].tolist())
        for n, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert dict(actual)[0] == [0] * LANES
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_group_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [
        ("x", "a\nb"),
        ("x", "c"),
        (None, "c\nb"),
        (None, "a"),
        (None, None),
        ("z", "a\nb"),
    ]
    groups_df = fingerprint_groups(
        make_df(spark, "copy string, text string", rows), "copy"
    )
    actual = dict(
        collect_sorted_tuples(groups_df.select("copy", to_hex(F.col("fingerprint"))))
    )
    assert actual["x"] == actual[None] != actual["z"]
