"""End-to-end tests for the corpus pipeline stages. All texts and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadlake.llm.tables import DOCUMENT_COLUMNS, read_corpus, stored
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    pairs,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import generate_noisy_text
from tests.support import collect_dicts, collect_sorted_tuples


def test_each_stage_filters_or_redacts_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 25)
    docs = [
        (n, generate_text(n, 200, 20) if n % 3 else generate_noisy_text(n, 200))
        for n in range(60)
    ]
    docs += [
        (101, docs[1][1]),
        (102, apply_random_edits(docs[2][1], 0, 2)),
        (103, f"{generate_text(103, 100, 20)}\n{benchmark_text.capitalize()}."),
        (104, f"{generate_text(104, 200, 20)} password: made-up-12345"),
        docs[4],
    ]
    labels = [(n, min(n % 3, 1), 0) for n in range(60)]
    data_dir = write_corpus(
        tmp_path, docs, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = read_corpus(spark, data_dir).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == list(DOCUMENT_COLUMNS.items())
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]

    clean_ids = [n for n in range(60) if n % 3]
    assert doc_ids_by_stage == {
        "quality": sorted([*clean_ids, 4, 101, 102, 103, 104]),
        "near_duplicates": [*clean_ids, 103, 104],
        "decontamination": [*clean_ids, 104],
        "secrets": [*clean_ids, 104],
    }
    redacted_text = f"{generate_text(104, 200, 20)} password: [SECRET]"
    expected = [*(docs[n] for n in clean_ids), (104, redacted_text)]
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected
    ]


@pytest.mark.parametrize("corpus_dir", ["odd", "empty"], indirect=True)
def test_pipeline_packs_edge_case_and_empty_tables(spark, corpus_dir):
    pieces = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert_gapless(pieces, 2048)
    packed_ids = {piece["doc_id"] for piece in pieces}
    assert packed_ids & {0, 1, 2, 8, 17, 18} == {17} & {
        doc_id for doc_id, _ in pairs(corpus_dir)
    }
