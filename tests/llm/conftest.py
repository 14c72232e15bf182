"""Fixtures that provide corpus table directories for the query tests."""

import pytest

from tests.llm.corpus import make_edge_case_documents, generate_text, write_corpus
from tests.support import sample_tables


@pytest.fixture(scope="session")
def sample_corpus():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    passage = generate_text("passage", 80).split()
    benchmark = [
        (10, " ".join(passage[5:30]).upper()),
        (9, ", ".join(passage[20:45])),
        (9, ", ".join(passage[20:45])),
        (2, "two words"),
        (3, "ab " * 12),
        (4, "a" * 5000),
        (5, None),
        (6, "?!"),
        (None, "one"),
        (7, generate_text("unseen", 30)),
    ]
    labels = [
        (8, 1, 0),
        (8, 1, 0),
        (9, 1, None),
        (17, 1, 0),
        (10, 0, 0),
        (12, 0, 1),
        (3, None, 0),
    ]
    labels += [(None, 1, 0), (13, 0, 0), (13, 1, 0), (0, 0, 0), (5555, 1, 0)]
    labels += [(100 + n, 1, 0) for n in range(14)]
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        data_dir, make_edge_case_documents(), benchmark=benchmark, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_corpus")
