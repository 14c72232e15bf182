"""Tests for phrase and proximity matching with the positional index."""

import random
import re

from roadlake.llm import decontamination, queries
from roadlake.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, documents, write_corpus
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)

BENCHMARK_ITEM = "zero one two three four five six seven eight nine"


def test_overlap_matches_brute_force_on_small_vocabulary(spark, as_if_large, tmp_path):
    def make_text(n_words):
        return "".join(rng.choice("abAÉé") + rng.choice(" _\n") for _ in range(n_words))

    rng = random.Random(0)
    items = [(n * 7, make_text(n)) for n in (3, 4, 5, 9, 10, 11, 30)]
    docs = [
        (n, make_text(n) + rng.choice(items)[1][2 * (n % 3) :] + make_text(n))
        for n in range(60)
    ]
    result_df = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, docs, benchmark=items)
    )
    assert_same_rows(
        result_df.drop("n_near_items"), brute_force.benchmark_overlap(docs, items)
    )


def test_proximity_matches_inserted_or_swapped_word_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_stored = decontamination.stored

    def record_plan_and_store(df, *args):
        plans.append(get_physical_plan(df))
        return original_stored(df, *args)

    monkeypatch.setattr(decontamination, "stored", record_plan_and_store)
    texts = [
        f"Before, {BENCHMARK_ITEM.upper()}; after.",
        BENCHMARK_ITEM.replace("five", "five and"),
        BENCHMARK_ITEM.replace("six seven", "seven six"),
        BENCHMARK_ITEM.replace("five", "five and then"),
        BENCHMARK_ITEM.replace("five ", ""),
    ]
    benchmark_df = make_df(
        spark, "item_id string, text string", [("quiz", BENCHMARK_ITEM)]
    )
    result_df = measure_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df, slop=1
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 12, 10, ["quiz"], []),
        (1, 11, 0, [], ["quiz"]),
        (2, 10, 0, [], ["quiz"]),
        (3, 12, 0, [], []),
        (4, 9, 0, [], []),
    ]
    plans.append(get_physical_plan(result_df))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_drops_only_contaminated_rows_when_ids_are_duplicate_or_null(spark):
    partials = BENCHMARK_ITEM.replace("zero", "x"), BENCHMARK_ITEM.replace("nine", "x")
    clean_rows = [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (3, partials[0]),
        (3, partials[1]),
    ]
    docs_df = documents(
        spark, [(1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), *clean_rows]
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == clean_rows


def test_lowercases_only_ascii_letters_even_in_non_ascii_words(spark):
    texts = ["CAFé NOIR", "CAFÉ NOIR", "café_noir", "\u212aelvin", "Kelvin"]
    benchmark_df = make_df(
        spark, SCHEMAS["benchmark"], [(1, "Café noir"), (2, "kelvin")]
    )
    result_df = measure_contamination(
        documents(spark, list(enumerate(texts))), benchmark_df
    )
    assert collect_sorted_tuples(result_df, "doc_id", "item_ids") == [
        (0, [1]),
        (1, []),
        (2, [1]),
        (3, []),
        (4, [2]),
    ]


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    docs_df = spark.range(20_000).selectExpr(
        "7 AS doc_id", f"'{BENCHMARK_ITEM} ten' AS text"
    )
    result_df = measure_contamination(
        docs_df, make_df(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)])
    )
    assert collect_sorted_tuples(result_df.groupBy(result_df.columns).count()) == [
        (7, 11, 10, [1], [], 20_000)
    ]
