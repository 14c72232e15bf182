"""Test the CRF against brute-force enumeration and the quality classifier on held-out labels."""

from itertools import product

import numpy as np
import pytest

from roadlake.llm import queries
from roadlake.llm.chain_field import LinearChainCRF, log_loss
from roadlake.llm.quality import fit_quality, held_out, filter_by_quality, score_quality
from roadlake.llm.tables import read_corpus
from tests.llm.corpus import SCHEMAS, documents, generate_text
from tests.support import make_df, sample_tables, collect_sorted_tuples

RNG = np.random.default_rng(0)
LENGTHS = np.array([3, 0, 1, 4])
FEATURES = RNG.normal(size=(8, 3))
LABELS = RNG.integers(0, 2, 8)
FIELD = LinearChainCRF(RNG.normal(size=3), RNG.normal(size=(2, 2)))


def weight(labels) -> float:
    chains = np.split(np.array(labels), np.cumsum(LENGTHS)[:-1])
    transition_score = sum(
        FIELD.transitions[a, b] for chain in chains for a, b in zip(chain, chain[1:])
    )
    return np.exp(FEATURES @ FIELD.weights @ labels + transition_score)


def generate_noisy_text(seed: int, n_words: int) -> str:
    """Generate lines of text deliberately corrupted with symbols."""
    return generate_text(seed, n_words, 20).replace(" ", "### ")


def test_marginals_and_likelihood_match_brute_force():
    label_sequences = np.array(list(product([0, 1], repeat=8)))
    weights = np.array([weight(labels) for labels in label_sequences])
    assert FIELD.marginals(FEATURES, LENGTHS) == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    loss, _ = log_loss(FIELD, FEATURES, LENGTHS, LABELS)
    assert loss == pytest.approx(-np.log(weight(LABELS) / weights.sum()))


def test_gradient_matches_finite_differences():
    loss, gradient = log_loss(FIELD, FEATURES, LENGTHS, LABELS)
    for step, derivative in zip(1e-6 * np.eye(7), np.append(*gradient)):
        perturbed = LinearChainCRF(
            FIELD.weights + step[:3], FIELD.transitions + step[3:].reshape(2, 2)
        )
        assert (
            log_loss(perturbed, FEATURES, LENGTHS, LABELS)[0] - loss
        ) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_per_class_recall_on_held_out_labels(spark):
    data_dir = sample_tables("sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).filter(held_out())
    labelled_df = scores_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    label_pairs = collect_sorted_tuples(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [y_pred == label for y_true, y_pred in label_pairs if y_true == label]
            )
            >= 0.9
        )


def test_score_is_fraction_of_high_quality_text(spark):
    rows = [
        (n, generate_text(n, 40 + n, 20) if n % 3 else generate_noisy_text(n, 40 + n))
        for n in range(150)
    ]
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(n, min(n % 3, 1), 0) for n in range(150)]
    )
    model = fit_quality(documents(spark, rows), labels_df, max_chains=120)
    refit_model = fit_quality(
        documents(spark, rows[::-1], 1), labels_df, max_chains=120
    )
    assert np.append(*model) == pytest.approx(np.append(*refit_model))

    clean = generate_text("new", 100, 20)
    noisy = generate_noisy_text(-1, 100)
    docs_df = documents(
        spark,
        [(1, clean), (2, noisy), (3, f"{clean}\n\n{noisy}"), (4, None), (5, " \n")],
    )
    scored_rows = collect_sorted_tuples(score_quality(docs_df, model))
    expected_scores = [1, 0, len(clean) / len(clean + noisy), 0, 0]
    assert [score for _, score, _ in scored_rows] == pytest.approx(
        expected_scores, abs=0.05
    )
    assert [line_score > 0.5 for line_score in scored_rows[2][2]] == [True] * 5 + [
        False
    ] * 5
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(1,)]


def test_keeps_all_non_empty_documents_when_no_labels_are_usable(spark):
    docs_df = documents(spark, [(1, generate_noisy_text(1, 50)), (2, "x"), (3, "")])
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(1, 0, 0), (1, 1, 0), (2, None, 0), (9, 0, 0)]
    )
    assert collect_sorted_tuples(
        filter_by_quality(docs_df, fit_quality(docs_df, labels_df)), "doc_id"
    ) == [(1,), (2,)]
