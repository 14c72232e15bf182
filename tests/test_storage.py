"""Tests that tables, files and indexes remain consistent when a write is interrupted."""

import io
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadlake import session, storage
from roadlake.errors import LakeError, MissingInputError
from roadlake.sinks import search
from roadlake.sinks.tables import (
    read_current_version,
    replace_table_and_quarantine,
    replace_table,
)
from roadlake.streaming.tables import AppendTable, LiveTable, merge_latest_by_key
from tests.support import (
    read_files,
    make_df,
    read_json_lines,
    stopping_after,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_replace_table_can_overwrite_its_own_source(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    original_df = replace_table(spark.range(3), table_path)
    assert collect_sorted_tuples(
        replace_table(original_df.filter("id > 0"), table_path)
    ) == [(1,), (2,)]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    replace_table(spark.range(2), table_path)
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 5, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing_df, table_path)
    assert collect_sorted_tuples(
        read_current_version(spark, table_path, "id bigint")
    ) == [(0,), (1,)]


@pytest.mark.parametrize(("renames", "rows"), [(0, 1), (1, 1), (2, 2)])
def test_crash_between_renames_leaves_table_consistent(spark, tmp_path, renames, rows):
    table_path = str(tmp_path / "numbers")
    replace_table(spark.range(1), table_path)
    with stopping_after(renames):
        replace_table(spark.range(2), table_path)
    assert read_current_version(spark, table_path, "id bigint").count() == rows
    assert replace_table(spark.range(3), table_path).count() == 3


def test_table_and_quarantine_are_overwritten_even_with_empty_output(spark, tmp_path):
    target_paths = str(tmp_path / "kept"), str(tmp_path / "set_aside")
    output_dfs = replace_table_and_quarantine(
        spark.range(3), F.nullif("id", F.lit(1)) > 0, *target_paths
    )
    assert [collect_sorted_tuples(df) for df in output_dfs] == [[(2,)], [(0,), (1,)]]
    replace_table_and_quarantine(spark.range(1), F.lit(True), *target_paths)
    assert [
        collect_sorted_tuples(spark.read.parquet(path)) for path in target_paths
    ] == [[(0,)], []]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_current_version(spark, str(tmp_path / "absent"), "id bigint")


def test_truncated_stream_does_not_overwrite_file(spark, tmp_path):
    store = storage.get_file_store(spark, str(tmp_path))
    store.put("a/b", io.BytesIO(b"earlier"))
    with pytest.raises(OSError, match="3 of 9 bytes"):
        store.put("a/b", io.BytesIO(b"cut"), size_bytes=9)
    assert read_files(tmp_path) == {"a/b": b"earlier"}


@pytest.mark.parametrize("key", ["../outside", "a/../../outside", "/outside"])
def test_file_store_rejects_path_traversal(spark, tmp_path, key):
    with pytest.raises(ValueError, match="leads out"):
        storage.get_file_store(spark, str(tmp_path / "store")).put(
            key, io.BytesIO(b"x")
        )
    assert not read_files(tmp_path)


def test_replace_index_writes_mapping_and_overwrites_documents(spark, tmp_path):
    index_dir = tmp_path / "index"
    schema = "name string, parts array<struct<size: float>>"
    search.replace_index(make_df(spark, schema, [("gone", [])]), "name", str(index_dir))
    search.replace_index(
        make_df(spark, schema, [("é\n", [{"size": None}])]), "name", str(index_dir)
    )

    assert read_json_lines(index_dir / "bulk") == [
        {"index": {"_id": "é\n"}},
        {"name": "é\n", "parts": [{"size": None}]},
    ]
    assert json.loads((index_dir / "mapping.json").read_text())["mappings"][
        "properties"
    ] == {
        "name": {"type": "keyword"},
        "parts": {"type": "nested", "properties": {"size": {"type": "float"}}},
    }


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 0), ("a", 1)]
    assert spark.read.parquet(str(tmp_path / "table")).count() == 2


def test_upserts_survive_compaction_and_batch_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadlake.streaming.tables.MERGE_AT", 2)
    table = LiveTable(
        spark,
        str(tmp_path / "table"),
        KEY_VALUE_SCHEMA,
        merge=merge_latest_by_key("key"),
    )
    expected = {}
    for batch_id, key in enumerate(["a", None, "b", None, "a"]):
        for _ in range(2):
            added_df = table.add(
                make_df(spark, KEY_VALUE_SCHEMA, [(key, batch_id)]), batch_id
            )
            assert collect_sorted_tuples(added_df) == [(key, batch_id)]
        assert dict(collect_sorted_tuples(table.read(before=batch_id))) == expected
        expected[key] = batch_id
    assert collect_sorted_tuples(table.read()) == [(None, 3), ("a", 4), ("b", 2)]


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_compaction_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch, renames
):
    monkeypatch.setattr("roadlake.streaming.tables.MERGE_AT", 2)
    table = LiveTable(spark, str(tmp_path / "table"), "id bigint")
    for batch_id in (0, 1):
        table.add(spark.range(batch_id, batch_id + 1), batch_id)
    with stopping_after(renames):
        table.add(spark.range(2, 3), 2)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.add(spark.range(2, 3), 2)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_run_concurrently_runs_all_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]


def fake_cluster_session(**settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = fake_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(fake_cluster_session())
