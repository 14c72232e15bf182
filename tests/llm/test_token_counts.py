"""Compare trie-based token counts with a ``tokenizers`` unigram model using the same scores."""

from functools import cache

from tokenizers import Tokenizer, models, pre_tokenizers

from roadlake.llm.token_counts import (
    ForwardTrie,
    byte_alphabet,
    count_tokens,
    build_suffix_scores,
    load_unigram_scores,
)
from tests.llm.corpus import documents
from tests.llm.test_packing import make_edge_case_texts
from tests.support import assert_same_rows, collect_sorted_tuples


@cache
def unigram_model() -> tuple[Tokenizer, list[float]]:
    byte_to_char = {byte: char for char, byte in byte_alphabet().items()}
    scores = load_unigram_scores()
    vocab = [
        ("".join(map(byte_to_char.get, token)), score)
        for token, score in scores.items()
    ]
    tokenizer = Tokenizer(models.Unigram(vocab))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer, list(scores.values())


def unigram_counts(docs: list[tuple]) -> list[dict]:
    tokenizer, scores = unigram_model()
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_pre_tokens": len(tokenizer.pre_tokenizer.pre_tokenize_str(text)),
            "n_tokens": len(token_ids := tokenizer.encode(text).ids),
            "log_probability": float(sum(scores[token_id] for token_id in token_ids)),
        }
        for doc_id, text in ((doc_id, text or "") for doc_id, text in docs)
    ]


def test_trie_reuses_prefixes_and_prefers_most_likely_split_over_longest_match():
    scores = {
        b"a": -3.0,
        b"b": -3.0,
        b"c": -9.0,
        b"ab": -2.0,
        b"bc": -1.0,
        b"abcb": -20.0,
    }
    trie = ForwardTrie(build_suffix_scores(scores))
    actual = [trie.insert(word) for word in (b"ab", b"abc", b"abcb", b"abz", b"b")]
    assert actual == [(1, -2.0), (2, -4.0), (3, -7.0), (2, -32.0), (1, -3.0)]
    assert trie.n_nodes == 6


def test_counts_match_reference_for_whitespace_contractions_and_long_word(spark):
    docs = list(enumerate([*make_edge_case_texts(500), "qz" * 50_000]))
    assert_same_rows(count_tokens(documents(spark, docs, 2)), unigram_counts(docs))


def test_uses_scores_from_unigram_tokenizer_file(spark, tmp_path):
    tokenizer = Tokenizer(models.Unigram([("a", -1.0), ("Ġa", -0.5), ("aa", -3.0)]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "unigram.json"))
    scores = load_unigram_scores(str(tmp_path / "unigram.json"))
    docs_df = documents(spark, [(1, "aa a"), (2, None), (3, "")])
    actual = collect_sorted_tuples(
        count_tokens(docs_df, scores), "n_tokens", "log_probability"
    )
    assert actual == [(0, 0), (0, 0), (3, -2.5)]
