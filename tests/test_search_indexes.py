"""Tests for search index document contents and the number of scans needed to build them.

All accidents, prices and documents are synthetic.
"""

import json
import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter

from roadlake.plans.lake import stages
from roadlake.sinks import search
from roadlake.sources.database import ExternalTable, parquet_table
from roadlake.sources.tables import read_tables
from tests.awkward import NOON
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_boundaries import accident, vehicle

PRICES = (
    '<pdv_liste><pdv id="1" cp="75001"><prix nom="E10" valeur="1.5"/></pdv></pdv_liste>'
)
SPECIAL_CHARS_CODE = 'é"\n\N{RACING MOTORCYCLE}'
ACCIDENTS = [accident(1), accident(1), accident(5), accident(6)] + [
    accident(num_acc, dep=code)
    for num_acc, code in [(2, None), (3, ""), (4, SPECIAL_CHARS_CODE)]
]


@pytest.fixture
def tables(spark, tmp_path):
    def make_user(user_id: int, vehicle_id: int | None, severity: int | None) -> tuple:
        return (user_id, 1, vehicle_id, 1, severity, 1, 1990, 1)

    vehicles = [vehicle(11, 1)] * 3 + [
        vehicle(12, 1, None),
        vehicle(51, 5, "7"),
        vehicle(91, 9),
    ]
    return write_tables(
        tmp_path / "tables",
        accidents=ACCIDENTS,
        vehicles=vehicles + [vehicle(10 * num_acc, num_acc) for num_acc in (2, 3, 4)],
        road_users=[
            make_user(1, 11, 2),
            make_user(1, 11, 2),
            make_user(2, 11, None),
            make_user(3, None, 2),
        ],
        road_places=[(1, 1, road, 1, 1, 50) for road in ("D1", " d1", "", None)],
        fuel_files=[(1, "2024-01-08", NOON, PRICES)],
    )


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows of ``df`` unchanged, adding their count to ``counter`` on each evaluation."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_both_indexes_share_a_single_accidents_scan(spark, tables, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def read_tables_with_counter(*args) -> list[DataFrame]:
        accidents_df, *other_dfs = read_tables(*args)
        return [with_row_counter(accidents_df, rows_read), *other_dfs]

    monkeypatch.setattr(stages, "read_tables", read_tables_with_counter)
    assert stages.deliver_search_indexes(spark, tables).count() == 5
    assert rows_read.value == len(ACCIDENTS)


def test_duplicates_count_in_department_totals_but_not_in_accident_documents(
    spark, tables
):
    result_df = stages.deliver_search_indexes(spark, tables)
    assert collect_sorted_tuples(
        result_df, "index_name", "document_id", "department"
    ) == [
        ("accidents", "1", "75"),
        ("accidents", "2", None),
        ("accidents", "3", ""),
        ("accidents", "4", SPECIAL_CHARS_CODE),
        ("departments", "75", "75"),
    ]
    documents = {
        doc_id: json.loads(doc_json)
        for doc_id, doc_json in collect_sorted_tuples(
            result_df, "document_id", "document"
        )
    }
    assert documents["75"]["total_accidents"] == 2 * 3
    assert documents["1"]["vehicles"] == [
        {"id_vehicule": 11, "category": 2, "users": 2},
        {"id_vehicule": 12, "category": None, "users": 0},
    ]
    assert (documents["1"]["roads"], documents["1"]["killed"]) == (["D1"], 2)
    assert (documents["2"]["roads"], documents["2"]["killed"]) == ([], 0)


def test_report_parses_each_document_once(spark, tables):
    plan = get_physical_plan(stages.deliver_search_indexes(spark, tables))
    assert (
        len(re.findall(r"(from_json|json_tuple)\(", plan))
        == plan.count("ReadSchema")
        == 2
    )


@pytest.mark.parametrize("rows", [[], [(1, [{"size": None}]), (1, []), (2, None)]])
def test_external_write_does_not_recompute_or_rescan_documents(
    spark, tmp_path, monkeypatch, rows
):
    rows_computed = spark.sparkContext.accumulator(0)
    plans = []
    original_replace = ExternalTable.replace

    def replace_spy(table: ExternalTable, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(ExternalTable, "replace", replace_spy)
    documents_df = make_df(spark, "id int, parts array<struct<size: float>>", rows)
    target_table = parquet_table(f"{tmp_path}/server")
    indexed_df = search.replace_index(
        with_row_counter(documents_df, rows_computed),
        "id",
        f"{tmp_path}/index",
        target_table,
    )
    assert_same_rows(indexed_df, documents_df)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/server"), documents_df)
    assert rows_computed.value == len(rows)
    assert "Scan text" not in plans[0]


def test_large_documents_need_one_extra_write_pass_without_excess_small_files(
    spark, tmp_path, monkeypatch
):
    write_paths = []
    original_write_text = DataFrameWriter.text

    def write_text_spy(writer: DataFrameWriter, path: str) -> None:
        write_paths.append(path)
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", write_text_spy)
    sizes = [0, *[90] * 800, *[120] * 200, 600, 900, 3000, 20_000]
    bodies = [None, *["é" * size for size in sizes]]
    documents_df = make_df(spark, "id int, body string", enumerate(bodies)).coalesce(1)
    indexed_df = search.replace_index(
        documents_df, "id", f"{tmp_path}/index", bulk_bytes=10_000
    )
    assert_same_rows(indexed_df, documents_df)
    file_contents = [
        file.read_bytes() for file in (tmp_path / "index" / "bulk").glob("part-*")
    ]
    assert all(
        len(content) <= 10_000 or content.count(b"\n") == 2 for content in file_contents
    )
    assert len(file_contents) < 2 * sum(map(len, file_contents)) / 10_000
    assert len(write_paths) == 2
