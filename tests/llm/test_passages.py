"""Tests for compact window invariants and for passage deduplication against exhaustive search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm import passages
from roadlake.llm.arrays import mix64
from roadlake.llm.passages import (
    PassageConfig,
    compact_windows,
    has_min_overlap,
    select_rare_end_tokens,
    remove_repeated_passages,
    verify_probe,
)
from tests.llm.brute_force import rank, shingle_set, tokenize_on_whitespace
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.llm.work import track_step_metrics
from tests.support import collect_dicts


def removed_word_positions(row: dict) -> set[int]:
    return {
        pos
        for passage in row["passages"]
        for pos in range(passage["start"], passage["end"])
    }


def assert_sound_and_complete(actual: list[dict], docs: list[tuple]) -> None:
    """Assert that reported similarities are correct and every exact 50-word repeat is removed."""
    tokenized = [(doc_id, tokenize_on_whitespace(text)) for doc_id, text in docs]
    tokenized.sort(key=lambda doc: rank(doc[0]))
    first_seen = {}
    for doc_id, words in tokenized:
        for pos in range(len(words) - 49):
            first_seen.setdefault(words[pos : pos + 50], rank(doc_id))

    assert len(actual) == len(docs)
    for row in actual:
        removed = removed_word_positions(row)
        words = next(
            words
            for doc_id, words in tokenized
            if (doc_id, len(words)) == (row["doc_id"], row["n_words"])
            and tokenize_on_whitespace(row["text"])
            == tuple(w for i, w in enumerate(words) if i not in removed)
        )
        assert row["n_removed"] == len(removed)
        for pos in range(len(words) - 49):
            if first_seen[words[pos : pos + 50]] < rank(row["doc_id"]):
                assert removed >= set(range(pos, pos + 50)), (row["doc_id"], pos)
        for match in row["passages"]:
            assert match["end"] - match["start"] >= 50 and match["source_id"] < rank(
                row["doc_id"]
            )
            shingles = shingle_set(words[match["start"] : match["end"]], 5)
            span = slice(match["source_start"], match["source_end"])
            source_sets = [
                shingle_set(w[span], 5) for n, w in tokenized if n == match["source_id"]
            ]
            assert match["similarity"] >= 0.8
            assert match["similarity"] in [
                len(shingles & s) / len(shingles | s) for s in source_sets
            ]


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_span_of_at_least_min_width_maps_to_one_window_with_its_min_hash(
    texts, width
):
    tokens = mix64(np.array(sum(texts, []), np.uint64) + 1)
    counts = np.array([len(text) for text in texts], np.int64)
    windows = compact_windows(tokens, counts, width, n_hashes=1)
    hashes = tokens * (mix64(np.ones(1, np.uint64)) | 1) >> 32
    for row, end in enumerate(np.cumsum(counts)):
        for i in range(end - counts[row], end):
            for j in range(i + width, end + 1):
                is_candidate = (
                    (windows.left <= i) & (i <= windows.centre) & (windows.centre < j)
                )
                (window_index,) = np.flatnonzero(is_candidate & (j <= windows.right))
                assert windows.rows[window_index] == row
                assert hashes[windows.centre[window_index]] == hashes[i:j].min()


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6)), min_size=1),
    st.integers(1, 4),
)
def test_interval_join_finds_all_overlaps_meeting_min_depth(intervals, min_depth):
    spans = [range(start, start + extent + 1) for start, extent in intervals]
    expected = [
        any(sum(pos in other for other in spans) >= min_depth for pos in span)
        for span in spans
    ]
    starts, inclusive_ends = np.array([(span[0], span[-1]) for span in spans]).T
    assert has_min_overlap(starts, inclusive_ends, min_depth).tolist() == expected


@settings(deadline=None)
@given(
    st.data(), st.lists(st.lists(st.integers(1, 9), min_size=5), min_size=2, max_size=4)
)
def test_every_source_covering_a_remaining_word_contains_a_rare_end_token(data, texts):
    config = PassageConfig(min_words=6, shingle_words=2, threshold=0.7, n_hashes=1)
    probe, *sources = (np.array(text, np.uint64) for text in texts)
    remaining_mask = np.arange(len(probe) + 1) == data.draw(st.integers(0, len(probe)))
    doc_frequencies = sum(np.isin(probe, source) for source in sources)
    rare_tokens = probe[select_rare_end_tokens(doc_frequencies, remaining_mask, config)]
    for source in sources:
        for start, end, *_ in verify_probe(
            probe, source, np.argsort(source, kind="stable"), config
        ):
            assert (
                np.isin(rare_tokens, source).any()
                or not remaining_mask[start : end + 1].any()
            )


def test_removes_near_duplicates_precisely_and_keeps_short_or_dissimilar_spans(
    spark, as_if_large
):
    def replace_words(words, step):
        return [
            f"other{i}" if i % step == step // 2 else word
            for i, word in enumerate(words)
        ]

    source = generate_text("source", 400).split()
    excerpts = {
        1: source[100:150],
        2: source[100:149],
        3: replace_words(source[:360], 90),
        4: replace_words(source, 12),
        5: [word.upper() if word.isascii() else word for word in source[200:300]],
    }
    docs = [(0, " ".join(source))]
    docs += [
        (n, f"{generate_text(n, 30)} {' '.join(w)}\n{generate_text(-n, 30)}")
        for n, w in excerpts.items()
    ]
    docs += [(6, f"{generate_text('own', 90)} {generate_text('own', 90)}")]
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=4000)
    )
    assert_sound_and_complete(actual, docs)
    assert {
        row["doc_id"]: removed_word_positions(row) for row in actual if row["passages"]
    } == {
        1: set(range(30, 80)),
        3: set(range(30, 390)),
        5: set(range(30, 130)),
    }
    assert all(
        row["text"] == docs[row["doc_id"]][1] for row in actual if not row["passages"]
    )


def test_frequent_passage_has_same_source_regardless_of_partitioning(spark):
    docs = [row for row in make_edge_case_documents() if row[0] not in (17, 18)]
    shared_text = generate_text("common", 55)
    docs += [
        (200 + n, f"{generate_text(n + 50, 9)} {shared_text} {generate_text(-n, 9)}")
        for n in range(25)
    ]
    results = [
        collect_dicts(
            remove_repeated_passages(
                documents(spark, docs, n_partitions), block_bytes=size
            )
        )
        for n_partitions, size in ((1, 1 << 20), (4, 2000))
    ]
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))
    duplicates = [row for row in results[1] if row["doc_id"] in range(201, 225)]
    # Doc 204 also shares the word before the passage with 203; 205 shares the next word with 201.
    expected = {
        **dict.fromkeys(range(201, 225), [200]),
        204: [203, 200],
        205: [200, 201],
    }
    sources = {
        row["doc_id"]: [match["source_id"] for match in row["passages"]]
        for row in duplicates
    }
    assert sources == expected
    assert_sound_and_complete(results[1], docs)


def test_duplicates_of_edited_copy_are_fully_removed(spark):
    docs = []
    for n in range(0, 48, 4):
        words = generate_text(n, 160).split()
        edited = " ".join([f"first{n}", *words[1:-1], f"last{n}"])
        texts = (
            " ".join(words),
            edited,
            edited,
            f"{edited.rpartition(' ')[0]} {generate_text(-n - 1, 60)}",
        )
        docs += enumerate(texts, n)
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=8000)
    )
    assert_sound_and_complete(actual, docs)
    assert {row["text"] for row in actual if row["doc_id"] % 4 == 2} == {""}


def make_fragment_docs(words: list[str]) -> list[tuple]:
    """Build low-ID documents whose 20-word fragments together cover every shingle of a text."""
    fragments = [
        " ".join(words[pos : pos + 20]) for pos in range(0, len(words) - 10, 10)
    ]
    return [
        (n, f"{generate_text(n, 60)} {fragment} {generate_text(-n - 1, 60)}")
        for n, fragment in enumerate(fragments * 4)
    ]


def test_fragment_docs_do_not_mask_exact_duplicates(spark, as_if_large):
    passage = generate_text("quoted", 60)
    docs = make_fragment_docs(passage.split())
    docs += [
        (n, f"{generate_text(n, 70)} {passage} {generate_text(-n, 70)}")
        for n in range(100, 240)
    ]
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=20_000)
    )
    assert_sound_and_complete(actual, docs)
    assert {row["doc_id"] for row in actual if row["passages"]} == set(range(101, 240))


def test_fragment_docs_do_not_mask_near_duplicates(spark):
    words = generate_text("quoted", 80).split()
    docs = make_fragment_docs(words)
    for n in range(100, 112):
        passage = " ".join([*words[:40], f"edit{n}", *words[41:]])
        docs.append(
            (
                n,
                f"{generate_text(n, 69)} open{n} {passage} close{n} {generate_text(-n, 70)}",
            )
        )
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=8000)
    )
    assert_sound_and_complete(actual, docs)
    removed = {
        row["doc_id"]: removed_word_positions(row) for row in actual if row["passages"]
    }
    assert removed == dict.fromkeys(range(101, 112), set(range(70, 150)))


def test_removes_shared_words_adjacent_to_passage_from_earlier_source(spark):
    passage = generate_text("quoted", 120)
    docs = [
        (
            n,
            f"{generate_text(n, 70)} {passage} pair{n // 2} {generate_text(-n - 1, 70)}",
        )
        for n in range(30)
    ]
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=8000)
    )
    assert_sound_and_complete(actual, docs)


def make_below_threshold_docs(n_docs: int) -> list[tuple]:
    """Build documents that differ in two middle words, with similarity just below the threshold."""
    return [
        (n, f"{generate_text('head', 30)} own{n} word{n} {generate_text('tail', 30)}")
        for n in range(n_docs)
    ]


def test_shuffle_size_per_step_is_bounded_for_similar_docs(
    spark, as_if_large, monkeypatch
):
    docs = make_below_threshold_docs(1000)
    step_metrics = track_step_metrics(monkeypatch, passages)
    actual = collect_dicts(remove_repeated_passages(documents(spark, docs)))
    assert sorted((row["doc_id"], row["text"]) for row in actual) == docs
    assert max(step["shuffled_bytes"] for step in step_metrics) < 10 * sum(
        len(text) for _, text in docs
    )


def test_tile_filters_below_threshold_sources_and_keeps_near_duplicate():
    config = PassageConfig(50, 5, 0.8, 16)
    texts = [text for _, text in make_below_threshold_docs(41)]
    texts[7] = texts[7].replace("word7", "word40")
    sources = pa.table({"text": texts[:40], "source_id": range(40), "lot": [0.0] * 40})
    probe, _ = passages._shingle_rows(pa.table({"text": texts[40:]}), config)
    tile = passages._Tile(sources, config)
    rows = np.arange(40)
    assert tile.screen(probe, np.ones(62, bool), rows).tolist() == [7]
    assert tile.screen(probe, np.zeros(62, bool), rows).tolist() == []


def test_token_requests_are_packed_into_one_row_per_batch_and_shard():
    texts = [generate_text(n, 80) for n in range(2)]
    remaining_masks = [b"\1" * 80] * 2
    candidates = pa.table(
        {"text": texts, "remains": remaining_masks, "doc": [1, 2], "batch": [5, 6]}
    )
    requests = passages._pack_token_requests(
        candidates, PassageConfig(50, 5, 0.8, 16), shards=2
    )
    assert list(zip(requests["shard"], requests["block"])) == [
        (0, 5),
        (0, 6),
        (1, 5),
        (1, 6),
    ]


def test_multiple_waves_of_small_tiles_match_single_tile_result(spark, monkeypatch):
    passage = generate_text("quoted", 60)
    docs = make_fragment_docs(passage.split())
    docs += [
        (n, f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}")
        for n in range(100, 160)
    ]
    expected = collect_dicts(remove_repeated_passages(documents(spark, docs)))
    monkeypatch.setattr(passages, "WAVE_BYTES", 1)
    actual = collect_dicts(
        remove_repeated_passages(documents(spark, docs), block_bytes=8000)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert {row["doc_id"] for row in actual if row["passages"]} == set(range(101, 160))


def test_rejects_min_words_below_shingle_size(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_words=3)
