"""Tests that streaming jobs match single-batch results across micro-batches and restarts."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadlake import storage
from roadlake.plans.definitions import get_duckdb_sql, discover_queries
from roadlake.sources.alerts import decode_trusted_messages
from roadlake.sources.tables import read_table, stream_table
from roadlake.streaming import cities, closing, departments, sequences, topic
from tests import brute_force
from tests.awkward import NOON
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_files,
    run_sql,
    collect_sorted_tuples,
)

ALERTS = ["alert_messages"]

# Streaming query name -> (job function, input tables).
JOBS = {
    "publish_alerts": (topic.publish_alerts, ["alert_outbox"]),
    "alert_ingest_stream": (topic.ingest_alerts, ALERTS),
    "alert_dedup_stream": (topic.deduplicate_alerts, ALERTS),
    "alert_city_windows": (cities.hourly_counts, ALERTS),
    "alert_surges": (cities.surges, ALERTS),
    "alert_city_state": (cities.city_state, ALERTS),
    "alert_closed_windows": (closing.closed_windows, ALERTS),
    "alert_incident_sessions": (cities.incidents, ALERTS),
    "alert_department_context": (cities.department_days, [*ALERTS, "fuel_stations"]),
    "alert_escalations": (sequences.escalations, ALERTS),
    "alert_follow_ups": (sequences.follow_ups, ALERTS),
    "fuel_snapshot_stream": (departments.snapshot_means, ["fuel_files"]),
    "live_risk_categories": (departments.risk_categories, ["accidents", "vehicles"]),
}
BATCHES = 3
MINUTES_PER_DAY = 24 * 60


def deliver(rows, input_dir: Path, table: str, file_index: int) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{file_index}.parquet")


def at_minute(minute: int) -> datetime:
    return datetime.fromtimestamp(60 * minute, UTC)


def write_alerts_file(
    input_dir: Path, file_index: int, alerts: list[tuple[int, int, int]]
) -> None:
    """Write synthetic alerts from (topic partition, event minute, delay in minutes) tuples."""
    rows = [
        (1000 * file_index + index, partition, at_minute(minute + delay))
        + (json.dumps({"timestamp": 60 * minute, "city": "Brie", "severity": 5}),)
        for index, (partition, minute, delay) in enumerate(alerts)
    ]
    deliver(
        make_arrow_table("alert_messages", rows),
        input_dir,
        "alert_messages",
        file_index,
    )


def delete_last_commits(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch writes its output."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_batches(spark, name: str, data_dir: str, root: Path):
    start_job, tables = JOBS[name]
    input_dir, job_dir = root / "inbox", root / "job"
    streaming_tables = [table for table in tables if table != "fuel_stations"]
    for batch_index in range(BATCHES):
        for table in streaming_tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
            batch_size = len(rows) // BATCHES + 1
            deliver(
                rows.slice(batch_index * batch_size, batch_size),
                input_dir,
                table,
                batch_index,
            )
        stream_dfs = [
            stream_table(spark, str(input_dir), table) for table in streaming_tables
        ]
        lookup_dfs = [
            read_table(spark, data_dir, table)
            for table in tables
            if table not in streaming_tables
        ]
        delete_last_commits(job_dir)
        job = start_job(*stream_dfs, *lookup_dfs, str(job_dir))
        for query in job.queries:
            query.awaitTermination()
    return job.finish(), job_dir


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Map each job name to a future of its final result and output directory."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        # Lower the threshold so the third batch compacts the first two.
        patch.setattr("roadlake.streaming.tables.MERGE_AT", 2)
        run_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
        yield {
            name: pool.submit(run_in_batches, spark, name, awkward_dir, run_dir)
            for name, run_dir in run_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_input_is_processed_exactly_once(runs, name, awkward_dir):
    result_df, _ = runs[name].result()
    reference_sql = get_duckdb_sql(discover_queries()[name])
    expected = run_sql(reference_sql, awkward_dir) if reference_sql else None
    expected = expected or brute_force.QUERIES[name](awkward_dir)
    if name == "publish_alerts":
        result_df = decode_trusted_messages(result_df)
    # Deduplication may keep any copy of a resent alert, so message_id is not compared.
    ignored_column = "message_id" if name == "alert_dedup_stream" else None
    columns = [column for column in expected[0] if column != ignored_column]
    assert_same_rows(
        result_df.select(columns), [{c: row[c] for c in columns} for row in expected]
    )


def test_rejected_input_is_quarantined_exactly_once(spark, runs, awkward_dir):
    def read_quarantine(name, table):
        return spark.read.parquet(f"{runs[name].result()[1]}/{table}")

    published_df, _ = runs["publish_alerts"].result()
    report_count = read_table(spark, awkward_dir, "alert_outbox").count()
    assert (
        read_quarantine("publish_alerts", "invalid_reports").count()
        == report_count - published_df.count()
    )

    untimely_df = read_quarantine("alert_closed_windows", "untimely_alerts")
    ingested_df, _ = runs["alert_ingest_stream"].result()
    alerts = collect_sorted_tuples(
        ingested_df.filter("status = 'ok'"), "message_id", "event_time", "received_at"
    )
    assert collect_sorted_tuples(untimely_df, "message_id") == [
        (message_id,)
        for message_id, event_time, received_at in alerts
        if not event_time <= received_at <= event_time + timedelta(0, 600)
    ]

    assert collect_sorted_tuples(
        read_quarantine("fuel_snapshot_stream", "quarantine"), "file_id", "reason"
    ) == [
        (file["file_id"], file["status"])
        for file in brute_force.QUERIES["fuel_file_audit"](awkward_dir)
        if file["status"] != "ok" and brute_force.DATE_PATTERN.fullmatch(file["folder"])
    ]


def test_late_alerts_retract_and_restore_escalations(spark, tmp_path):
    def process_batch(file_index, *alerts):
        template = '{{"timestamp": {}, "city": "Brie", "severity": {}}}'
        payloads = [
            template.format(60 * minute, severity) for minute, severity in alerts
        ]
        rows = [
            (10 * file_index + index, 0, NOON, payload)
            for index, payload in enumerate(payloads)
        ]
        deliver(
            make_arrow_table("alert_messages", rows),
            tmp_path,
            "alert_messages",
            file_index,
        )
        messages_df = stream_table(spark, str(tmp_path), "alert_messages")
        escalations_df = sequences.escalations(
            messages_df, str(tmp_path / "job")
        ).finish()
        return collect_sorted_tuples(escalations_df, "from_severity", "to_severity")

    # The three alerts in the escalation span a 15-minute bucket boundary.
    assert process_batch(0, (10, 1), (14, 3), (25, 5)) == [(1, 5)]
    assert process_batch(1, (16, 2)) == []
    assert process_batch(2, (16, 4)) == [(1, 4), (3, 5)]
    assert process_batch(3, (99, 0)) == [(1, 4), (3, 5)]


def test_backlog_is_fully_ingested_across_batches(spark, awkward_dir, tmp_path):
    rows = pq.read_table(f"{awkward_dir}/alert_messages.parquet")
    for file_index, chunk in enumerate((rows[:200], rows[200:])):
        deliver(chunk, tmp_path, "alert_messages", file_index)
    # Give the second file a much older mtime than the first, as after a backup restore.
    os.utime(tmp_path / "alert_messages.parquet" / "1.parquet", (1e9, 1e9))

    def ingest():
        messages_df = stream_table(
            spark, str(tmp_path), "alert_messages", batch_bytes=1
        )
        return topic.ingest_alerts(messages_df, str(tmp_path / "job")).finish().count()

    assert ingest() == len(rows)
    assert len(list(tmp_path.glob("job/alerts/batch=*"))) == 2
    deliver(rows[:5], tmp_path, "alert_messages", 2)
    os.utime(tmp_path / "alert_messages.parquet" / "2.parquet", (1e9, 1e9))
    assert ingest() == len(rows) + 5


def test_output_is_readable_while_query_is_active(spark, awkward_dir, tmp_path):
    messages_df = stream_table(spark, awkward_dir, "alert_messages")
    job = cities.city_state(messages_df, str(tmp_path), every="1 second")
    try:
        (query,) = job.queries
        query.processAllAvailable()
        assert query.isActive and not job.read().isEmpty()
    finally:
        job.stop()


def test_backlog_split_by_topic_partition_closes_same_windows(
    spark, sample_dir, tmp_path
):
    rows = pq.read_table(f"{sample_dir}/alert_messages.parquet")
    for file_index in range(3):
        chunk = rows.filter(rows["topic_partition"].to_numpy() % 3 == file_index)
        deliver(chunk, tmp_path, "alert_messages", file_index)
    messages_df = stream_table(spark, str(tmp_path), "alert_messages", batch_bytes=1)
    windows_df = closing.closed_windows(messages_df, str(tmp_path / "job")).finish()
    assert len(list(tmp_path.glob("job/untimely_alerts/batch=*"))) == 3
    reference_sql = get_duckdb_sql(discover_queries()["alert_closed_windows"])
    assert_same_rows(windows_df, run_sql(reference_sql, sample_dir))


def test_live_windows_wait_for_all_partitions_and_quarantine_untimely_alerts(
    spark, tmp_path
):
    def process_batch(file_index, alerts):
        write_alerts_file(tmp_path, file_index, alerts)
        job.queries[0].processAllAvailable()
        return collect_sorted_tuples(job.read(), "window_start", "alerts")

    write_alerts_file(tmp_path, 0, [])
    messages_df = stream_table(spark, str(tmp_path), "alert_messages")
    job = closing.closed_windows(
        messages_df, str(tmp_path / "job"), "0 seconds", topic_partitions=2
    )
    try:
        assert (
            process_batch(
                1, [(0, MINUTES_PER_DAY - 3, 1), (0, MINUTES_PER_DAY + 60, 0)]
            )
            == []
        )
        first_windows = [(at_minute(MINUTES_PER_DAY - 15), 2)]
        assert (
            process_batch(
                2, [(1, MINUTES_PER_DAY - 2, 10), (1, MINUTES_PER_DAY + 60, -50)]
            )
            == first_windows
        )
        later_windows = [
            (at_minute(MINUTES_PER_DAY - 10), 3),
            (at_minute(MINUTES_PER_DAY - 5), 3),
        ]
        assert (
            process_batch(
                3, [(1, MINUTES_PER_DAY - 1, 0), (1, MINUTES_PER_DAY + 60, 0)]
            )
            == first_windows + later_windows
        )
    finally:
        job.stop()
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "untimely_alerts"))
    assert collect_sorted_tuples(quarantined_df, "message_id", "reason") == [
        (2001, "early"),
        (3000, "window_closed"),
    ]


@pytest.mark.parametrize(
    "name", ["alert_city_windows", "alert_dedup_stream", "alert_follow_ups"]
)
def test_late_batch_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch, name
):
    def run_job():
        messages_df = stream_table(
            spark, str(tmp_path), "alert_messages", batch_bytes=1
        )
        job = JOBS[name][0](messages_df, str(tmp_path / "job"))
        job.queries[0].awaitTermination()
        return job

    def extract_partitions(paths):
        return {
            segment
            for path in paths
            for segment in path.split("/")
            if segment.startswith("part=")
        }

    for file_index in range(3):
        write_alerts_file(
            tmp_path,
            file_index,
            [(0, day * MINUTES_PER_DAY + 600, 0) for day in range(file_index, 30)],
        )
    run_job()
    files_before = read_files(tmp_path / "job")
    listed_paths = []
    list_dir = storage.child_names
    minutes = (
        2 * MINUTES_PER_DAY + 605,
        29 * MINUTES_PER_DAY + 600,
        29 * MINUTES_PER_DAY + 601,
    )
    write_alerts_file(tmp_path, 9, [(0, minute, 0) for minute in minutes])
    with monkeypatch.context() as patch:
        patch.setattr(
            storage,
            "child_names",
            lambda *args: listed_paths.append(args[1]) or list_dir(*args),
        )
        job = run_job()
    changed_files = dict(read_files(tmp_path / "job").items() ^ files_before.items())
    listed_job_paths = [path for path in listed_paths if path.startswith(str(tmp_path))]
    assert (
        extract_partitions(listed_job_paths)
        == extract_partitions(changed_files)
        == {"part=2", "part=29"}
    )
    result_df = job.finish()
    expected = run_sql(get_duckdb_sql(discover_queries()[name]), str(tmp_path))
    assert_same_rows(result_df, expected)
