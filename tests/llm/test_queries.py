"""Compare each query with its brute-force reference on sample, edge-case and empty tables."""

import zlib

from tokenizers import Tokenizer

from roadlake.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import pairs, tokenizer_file
from tests.llm.test_packing import assert_gapless
from tests.llm.test_passages import assert_sound_and_complete
from tests.llm.test_token_counts import unigram_counts
from tests.support import assert_same_rows, collect_dicts


def test_repeated_passages(spark, corpus_dir):
    actual = collect_dicts(queries.repeated_passages(spark, corpus_dir))
    assert_sound_and_complete(actual, pairs(corpus_dir))


def test_secret_spans(spark, corpus_dir):
    actual_df = queries.secret_spans(spark, corpus_dir).drop("spans", "verdicts")
    assert_same_rows(actual_df, brute_force.secret_spans(pairs(corpus_dir)))


def test_exact_repeats(spark, corpus_dir):
    actual_df = queries.exact_repeats(spark, corpus_dir)
    assert_same_rows(actual_df, brute_force.exact_repeats(pairs(corpus_dir)))


def test_packed_pieces(spark, corpus_dir):
    actual = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    expected = brute_force.pieces(
        pairs(corpus_dir), Tokenizer.from_file(tokenizer_file()), 2048
    )
    n_sequences = assert_gapless(actual, 2048)
    assert n_sequences <= 1.02 * sum(row["length"] for row in actual) / 2048 + 1
    position_columns = "sequence_id", "offset"
    assert_same_rows(
        [{k: v for k, v in row.items() if k not in position_columns} for row in actual],
        expected,
    )


def test_benchmark_overlap(spark, corpus_dir):
    actual_df = queries.benchmark_overlap(spark, corpus_dir).drop("n_near_items")
    expected = brute_force.benchmark_overlap(
        pairs(corpus_dir), pairs(corpus_dir, "benchmark")
    )
    assert_same_rows(actual_df, expected)


def test_near_duplicate_groups(spark, corpus_dir):
    expected = brute_force.jaccard_components(
        pairs(corpus_dir), 4, 85, count_links=False
    )
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_token_counts(spark, corpus_dir):
    actual_df = queries.token_counts(spark, corpus_dir)
    assert_same_rows(actual_df, unigram_counts(pairs(corpus_dir)))


def test_quality_scores(spark, corpus_dir):
    actual = collect_dicts(queries.quality_scores(spark, corpus_dir))
    expected_ids = [doc_id for doc_id, _ in pairs(corpus_dir)]
    assert sorted((row["doc_id"] for row in actual), key=str) == sorted(
        expected_ids, key=str
    )
    for row in actual:
        is_held_out = (
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
        )
        assert row["held_out"] == is_held_out
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
