"""Tests for jobs that control their own file layout: alert history compaction and search indexing.

All alerts and documents are synthetic.
"""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from roadlake.errors import TransferError
from roadlake.jobs.alert_history import compact_history, read_history
from roadlake.sinks import search
from roadlake.sources.database import ExternalTable
from roadlake.sources.tables import stream_table
from roadlake.streaming.topic import ingest_alerts
from tests.support import (
    read_files,
    make_df,
    read_json_lines,
    stopping_after,
    collect_sorted_tuples,
)
from tests.test_streaming import MINUTES_PER_DAY, write_alerts_file, delete_last_commits


def ingest(spark, root: Path, file_number: int, days: list[int]):
    write_alerts_file(
        root, file_number, [(0, day * MINUTES_PER_DAY, 0) for day in days]
    )
    messages_df = stream_table(spark, str(root), "alert_messages")
    return ingest_alerts(messages_df, str(root / "job")).finish()


def test_compaction_limits_file_size_and_rewrites_only_partitions_with_new_alerts(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    ingest(spark, tmp_path, 0, [0] * 25 + [1, 2])
    ingest(spark, tmp_path, 1, [1, 0])
    assert compact_history(spark, job_dir, alerts_per_file=10).days_rewritten == 3
    rows_per_file = Counter(
        collect_sorted_tuples(read_history(spark, job_dir), "alert_day", "data_file")
    )
    assert sum(rows_per_file.values()) == 29 and max(rows_per_file.values()) <= 10
    assert 3 <= Counter(day for day, _ in rows_per_file)[date(1970, 1, 1)] <= 6

    # The stream replays an already compacted batch, then ingests one late alert.
    first_day_files = read_files(tmp_path / "job/alerts_by_day/alert_day=1970-01-01")
    delete_last_commits(tmp_path / "job")
    assert ingest(spark, tmp_path, 2, [1]).count() == 30
    stats = compact_history(spark, job_dir, alerts_per_file=10)
    assert (stats.files_after, stats.days_rewritten) == (len(rows_per_file), 1)
    assert (
        read_files(tmp_path / "job/alerts_by_day/alert_day=1970-01-01")
        == first_day_files
    )
    assert compact_history(spark, job_dir) == (
        len(rows_per_file),
        len(rows_per_file),
        0,
    )


def test_compaction_interrupted_at_any_rename_does_not_lose_or_duplicate_alerts(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    ingest(spark, tmp_path, 0, [0, 1])
    compact_history(spark, job_dir)
    expected = collect_sorted_tuples(ingest(spark, tmp_path, 1, [0, 1]), "message_id")
    for renames in (0, 1, 1, 1, 2):
        with stopping_after(renames):
            compact_history(spark, job_dir)
        assert (
            collect_sorted_tuples(read_history(spark, job_dir), "message_id")
            == expected
        )
    assert compact_history(spark, job_dir).files_after == 2


def test_replace_index_limits_bulk_file_size_and_overwrites_destination(
    spark, tmp_path
):
    def index_documents(body_lengths, destination):
        rows = [(doc_id, "é" * length) for doc_id, length in enumerate(body_lengths)]
        docs_df = make_df(spark, "id int, body string", rows).coalesce(2)
        search.replace_index(
            docs_df, "id", str(tmp_path / "notes"), destination, bulk_bytes=1000
        )

    server = ExternalTable("json", {"path": f"{tmp_path}/server/{{index}}-by-{{id}}"})
    index_documents([1] * 99, server)
    index_documents([*range(60), 300, 300, 600, 5000], server)
    bulk_contents = [
        file.read_bytes() for file in (tmp_path / "notes" / "bulk").glob("part-*")
    ]
    assert all(
        len(content) <= 1000 or content.count(b"\n") == 2 for content in bulk_contents
    )
    bulk_docs = read_json_lines(tmp_path / "notes" / "bulk")[1::2]
    assert len(bulk_docs) == 64
    assert sorted(bulk_docs, key=str) == sorted(
        read_json_lines(tmp_path / "server/notes-by-id"), key=str
    )

    with pytest.raises(TransferError, match="notes did not reach"):
        index_documents([1], ExternalTable("no-such-connector", {}))
