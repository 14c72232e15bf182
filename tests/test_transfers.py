"""Tests for ingestion, load and export jobs: reruns, merges and partial failures.

All test files are synthetic, and the corrupt ones are intentionally corrupt.
"""

import json
from datetime import date, timedelta
from xml.etree import ElementTree

import pytest

from roadlake.errors import MissingInputError, TransferError
from roadlake.jobs import (
    accident_tables,
    downloads,
    landing,
    price_tables,
    sensors,
    upload,
)
from roadlake.jobs.road_users import format_road_users
from roadlake.layout import Lake
from roadlake.sources.database import ExternalTable, parquet_table
from roadlake.sources.deliveries import RawFolder
from roadlake.sources.price_feed import parse_files, price_records
from roadlake.sources.raw_zone import LandedFiles
from roadlake.sources.tables import read_table, table_path
from roadlake.storage import get_file_store
from tests.awkward import NOON, make_price_file, make_zip
from tests.support import (
    assert_same_rows,
    read_files,
    make_df,
    stopping_after,
    collect_sorted_tuples,
    write_files,
)


def make_raw_files_df(spark, contents_by_path, modified_at=NOON):
    return make_df(
        spark,
        "raw_files",
        [(path, modified_at, data) for path, data in contents_by_path.items()],
    )


def test_reports_invalid_responses_and_missing_files(spark, tmp_path, caplog):
    body = json.dumps({"resources": [{"url": f"{n}/carac-2023.csv"} for n in range(4)]})
    next_day = NOON + timedelta(1)
    responses = [
        (1, "d", NOON, 200, body),
        (2, "d", next_day, 200, "{"),
        (3, "e", next_day, 500, body),
    ]
    responses = make_df(spark, "catalogue_answers", responses)
    manifest = collect_sorted_tuples(
        landing.plan_accident_landing(responses, str(tmp_path)), "matches", "url"
    )
    assert manifest == [(0, None)] * 3 + [(4, "3/carac-2023.csv")]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "catalogue_answers")
    )
    assert collect_sorted_tuples(quarantine_df, "answer_id", "problem") == [
        (2, "malformed"),
        (3, "http_error"),
    ]
    assert "1 datasets have fewer than four files" in caplog.text


def test_builds_accident_manifest_from_landed_response_without_downloading(
    spark, tmp_path
):
    lake = Lake(str(tmp_path))
    url = (tmp_path / "carac-2023.csv").as_uri()
    with pytest.raises(MissingInputError):
        downloads.land_accident_year(spark, lake)
    response = json.dumps({"resources": [{"url": url}]})
    write_files(
        tmp_path, {"carac-2023.csv": "a", "raw/catalogue/gouv_accidents.json": response}
    )
    manifest_df = downloads.land_accident_year(spark, lake).filter("url is not null")
    expected = [(url, "gouv_accidents/2023/caracteristiques.csv")]
    assert collect_sorted_tuples(manifest_df, "url", "landing_path") == expected
    assert list(read_files(tmp_path / "raw")) == ["catalogue/gouv_accidents.json"]


def test_feed_error_page_raises_and_preserves_valid_archive(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    feed_dir = str(tmp_path / "feed")
    write_files(tmp_path, {"feed/data.zip": make_zip(("a.xml", b"<a/>"))})
    downloads.land_price_snapshot(spark, lake, feed_dir, date(2024, 1, 2))
    original_files = read_files(tmp_path / "lake" / "raw")
    write_files(tmp_path, {"feed/data.zip": "<html>503</html>"})
    with pytest.raises(TransferError, match="not a sound zip"):
        downloads.land_price_snapshot(spark, lake, feed_dir, date(2024, 1, 2))
    assert (
        len(original_files) == 2
        and read_files(tmp_path / "lake" / "raw") == original_files
    )


def test_unpacking_overwrites_members_and_rejects_unsafe_paths(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    landing_dir = tmp_path / "landing"
    write_files(raw_dir, {"gouv_fuel/d/a.xml": "earlier"})
    rejected_members = dict.fromkeys(
        ["a.xml/below", "sub", "long" * 99, "data.zip"], "failed"
    )
    rejected_members["../up"] = "unsafe"
    archive = make_zip(
        ("a.xml", b"\xe9"), ("sub/", b""), ("sub/empty", b""), *rejected_members.items()
    )
    files_df = make_raw_files_df(
        spark, {"gouv_fuel/d/data.zip": archive, "gouv_fuel/e/data.zip": archive[:-9]}
    )
    with pytest.raises(TransferError, match="could not be written"):
        landing.unpack_fuel_archives(
            files_df, str(raw_dir), str(landing_dir), in_place=True
        )
    members_df = spark.read.parquet(str(landing_dir / "manifests" / "archive_members"))
    assert dict(collect_sorted_tuples(members_df, "member", "status")) == {
        "": "corrupt",
        **rejected_members,
        "a.xml": "extracted",
        "sub/empty": "extracted",
    }
    assert read_files(raw_dir) == {
        "gouv_fuel/d/a.xml": b"\xe9",
        "gouv_fuel/d/sub/empty": b"",
    }
    assert read_files(landing_dir / "quarantine" / "archives") == {
        "gouv_fuel/e/data.zip": archive[:-9]
    }


def test_new_archive_replaces_all_previous_members(spark, tmp_path):
    def unpack_and_read(**archives):
        files_df = make_raw_files_df(
            spark, {f"gouv_fuel/{day}/data.zip": data for day, data in archives.items()}
        )
        landing.unpack_fuel_archives(
            files_df, str(tmp_path / "raw"), str(tmp_path / "landing")
        )
        return read_files(tmp_path / "raw" / "gouv_fuel")

    unpack_and_read(d=make_zip(("a.xml", b"1")), e=make_zip(("a.xml", b"3")))
    assert unpack_and_read(d=b"<html>503</html>") == {"d/a.xml": b"1", "e/a.xml": b"3"}
    assert unpack_and_read(d=make_zip(("b.xml", b"2"))) == {
        "d/b.xml": b"2",
        "e/a.xml": b"3",
    }
    assert list(read_files(tmp_path / "landing" / "replaced_members").values()) == [
        b"1"
    ]


def test_interrupted_landing_keeps_all_days_readable_without_stale_raw_versions(
    spark, tmp_path
):
    def land_snapshot(day, price):
        row = (1, date(2023, 1, day), "75", *[None] * 5, [{"valeur": price}])
        landing.land_snapshots(make_df(spark, "fuel_stations", [row]), raw_dir)

    raw_dir = str(tmp_path / "raw")
    for day, price in ((1, "1"), (2, "2"), (2, "3")):
        land_snapshot(day, price)
    assert (
        len([name for name in read_files(tmp_path / "raw") if name.endswith(".xml")])
        == 2
    )
    with stopping_after(1):
        land_snapshot(2, "4")
    latest_df = price_records(
        parse_files(LandedFiles(spark, raw_dir, 2023).price_files())
    )
    assert collect_sorted_tuples(latest_df, "price") == [(3.0,)]
    folders = collect_sorted_tuples(
        landing.read_landed_stations(spark, raw_dir), "folder"
    )
    assert folders == [("gouv_fuel/2023-01-01",), ("gouv_fuel/2023-01-02",)]


def test_extract_is_idempotent_and_limits_rows_per_file(spark, awkward_dir, tmp_path):
    source = parquet_table(table_path(awkward_dir, "sensors"))
    for _ in range(3):
        extracted_df = sensors.extract(
            spark, source, str(tmp_path / "raw"), rows_per_file=20
        )
    files = [name for name in read_files(tmp_path / "raw") if name.endswith(".csv")]
    assert len(files) == -(-extracted_df.count() // 20) > 1


def test_reloading_a_year_of_road_users_replaces_only_that_year(spark, tmp_path):
    def load_road_users(year, **lines_by_year):
        for year_key, lines in lines_by_year.items():
            path = f"raw/gouv_accidents/{year_key[1:]}/usagers.csv"
            write_files(tmp_path, {path: f"id_usager;Num_Acc;grav\n{lines}"})
        road_users_df = format_road_users(
            RawFolder(spark, str(tmp_path / "raw")), str(tmp_path), year
        )
        return collect_sorted_tuples(
            road_users_df, "folder_year", "id_usager", "injury"
        )

    initial_rows = load_road_users(None, y2022="1;1;2\nx;1;1", y2023="1;1;3\n1;1;4\n2")
    assert initial_rows == [("2022", 1, 2), ("2023", 1, 4)]
    assert load_road_users(2023, y2022="", y2023="5;1;") == [
        ("2022", 1, 2),
        ("2023", 5, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "road_users"))
    assert collect_sorted_tuples(quarantine_df, "text", "status") == [
        ("x;1;1", "bad_key")
    ]


def test_landing_a_day_again_replaces_only_that_day(spark, tmp_path):
    def land_stations(*stations):
        prices = [{"nom": None, "maj": None, "valeur": ' <"1,8">\n'}, None]
        rows = [
            (station_id, date(2023, 1, day), "01 é&", *[None] * 5, prices)
            for station_id, day in stations
        ]
        landing.land_snapshots(make_df(spark, "fuel_stations", rows), str(tmp_path), 2)

    def read_stations(day):
        files = (tmp_path / "gouv_fuel" / f"2023-01-0{day}").glob("*.xml")
        return [
            station for file in files for station in ElementTree.parse(file).getroot()
        ]

    land_stations((1, 1), (2, 1), (3, 1), (4, 2))
    land_stations((5, 2))
    assert sorted(station.get("id") for station in read_stations(1)) == ["1", "2", "3"]
    (station,) = read_stations(2)
    assert station.attrib == {"id": "5", "cp": "01 é&"}
    assert [price.attrib for price in station] == [{"valeur": ' <"1,8">\n'}]


def test_upload_reports_failures_and_copies_remaining_files(spark, tmp_path):
    # A file at a destination directory's path makes one copy fail.
    write_files(tmp_path / "bucket", {"raw/a/b": "older", "raw/blocked": ""})
    files_df = make_raw_files_df(
        spark, {"a\\b": b"newer", ".keep": b"", "blocked/c": b"c"}
    )
    bucket = get_file_store(spark, str(tmp_path / "bucket"))
    report_path = str(tmp_path / "report")
    with pytest.raises(TransferError, match="1 files"):
        upload.upload_files(files_df, bucket, report_path)
    objects = read_files(tmp_path / "bucket")
    assert objects == {"raw/a/b": b"newer", "raw/.keep": b"", "raw/blocked": b""}
    failures_df = spark.read.parquet(report_path).dropna(subset="error")
    assert collect_sorted_tuples(failures_df, "source_path") == [("blocked/c",)]


def test_incremental_upload_skips_unchanged_files(spark, tmp_path):
    def write_and_upload(files):
        write_files(tmp_path / "raw", files)
        stores = [
            get_file_store(spark, str(tmp_path / name)) for name in ("raw", "bucket")
        ]
        report_df = upload.upload_tree(
            spark, *stores, str(tmp_path / "report"), changed_only=True
        )
        return [key for (key,) in collect_sorted_tuples(report_df, "object_key")]

    assert write_and_upload({"kept": "1", "changed": "1"}) == [
        "raw/changed",
        "raw/kept",
    ]
    assert write_and_upload({"changed": "2", "new": ""}) == ["raw/changed", "raw/new"]
    assert read_files(tmp_path / "bucket" / "raw") == read_files(tmp_path / "raw")


def test_reloading_a_folder_replaces_only_its_price_records(spark, tmp_path):
    records_path = str(tmp_path / "records")
    special_char_folder = "é/=" * 99

    def load_prices(prices_by_folder):
        rows = [
            (1, folder, NOON, make_price_file(("75", price)))
            for folder, price in prices_by_folder.items()
        ]
        files_df = make_df(spark, "fuel_files", rows)
        price_tables.load_price_records(files_df, records_path, str(tmp_path / "log"))
        return dict(
            collect_sorted_tuples(
                price_tables.read_price_records(spark, records_path), "folder", "price"
            )
        )

    assert load_prices({"2024-01-02": "1", special_char_folder: "2", "": "3"}) == {
        "2024-01-02": 1,
        special_char_folder: 2,
        "": 3,
    }
    assert load_prices({special_char_folder: "4", "": "abc"}) == {
        "2024-01-02": 1,
        special_char_folder: 4,
    }
    assert (tmp_path / "records" / "snapshot=2024-01-02").is_dir()
    for rename_count, expected_price in ((0, 1), (1, 1), (1, 5)):
        with stopping_after(rename_count):
            load_prices({"2024-01-02": "5"})
        prices = collect_sorted_tuples(
            price_tables.read_price_records(spark, records_path), "price"
        )
        assert prices == sorted([(expected_price,), (4,)])


def test_upsert_keeps_latest_price_with_replayed_and_out_of_order_snapshots(
    spark, tmp_path
):
    def make_snapshot_df(day, offset_hours, price):
        prices = [
            {"nom": "E10", "maj": NOON + timedelta(hours=offset_hours), "valeur": price}
        ]
        return make_df(
            spark, "fuel_stations", [(1, date(2024, 1, day), *[None] * 6, prices)]
        )

    first_df = make_snapshot_df(1, 0, "1.5")
    latest_df = make_snapshot_df(2, 9, "1.9")
    replay_df = make_snapshot_df(3, 0, "1.5")
    for stations_df in (latest_df, replay_df, first_df, replay_df):
        current_df = price_tables.upsert_current_prices(
            stations_df, str(tmp_path / "prices")
        )
    assert collect_sorted_tuples(current_df) == [
        (1, "E10", 1.9, NOON + timedelta(hours=9), date(2024, 1, 1), date(2024, 1, 3))
    ]


def test_latest_batch_takes_precedence_regardless_of_merge_order(spark, tmp_path):
    def make_batch_df(batch_number, lines):
        path = f"gouv_accidents/2023/lot-{batch_number}/caracteristiques.csv"
        return make_raw_files_df(
            spark,
            {path: f"Num_Acc;dep\n{lines}".encode()},
            NOON + timedelta(batch_number),
        )

    accidents_path = str(tmp_path / "accidents")
    quarantine_path = str(tmp_path / "set_aside")
    schema = "num_acc bigint, dep string, mois int, lum int, atm int"
    initial_df = make_df(
        spark,
        schema,
        [(accident_id, "75", None, None, None) for accident_id in (1, 1, 2, 3)],
    )
    accident_tables.init_corrected_table(initial_df, accidents_path)
    older_df = make_batch_df(1, "1;13\n2;13\n4;13\nx;13")
    newer_df = make_batch_df(2, "1;33\n1;01\n2;75")
    for files_df in (older_df, newer_df, older_df):
        accident_tables.merge_corrections(files_df, accidents_path, quarantine_path)
    assert collect_sorted_tuples(
        accident_tables.read_corrected(spark, accidents_path), "department", "outcome"
    ) == [
        ("01", "updated"),
        ("13", "inserted"),
        ("75", "unchanged"),
        ("75", "unchanged"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "text", "status"
    ) == [("x;13", "bad_key")]


def test_every_accident_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    accidents_df = read_table(spark, awkward_dir, "accidents")
    result_dfs = accident_tables.validate(accidents_df, str(tmp_path))
    valid_ids, quarantined_ids = (
        collect_sorted_tuples(df, "num_acc") for df in result_dfs
    )
    assert valid_ids and quarantined_ids
    assert sorted(valid_ids + quarantined_ids) == sorted(
        set(collect_sorted_tuples(accidents_df, "num_acc"))
    )


def test_sensor_files_load_into_database_and_extract_to_raw_zone(spark, tmp_path):
    # Derby ships with Spark and runs in-process, so no server is needed.
    options = {"url": "jdbc:derby:memory:source;create=true", "dbtable": "sensors"}
    jdbc_table = ExternalTable("jdbc", options)
    quarantine_path = str(tmp_path / "set_aside")
    for lines in ('1,"a,\n""b""",42\nx,bad,1', "1,,10\r\n900, é ,\r\n"):
        content = f"id,location,value\n{lines}".encode()
        files_df = make_raw_files_df(spark, {"sensors/lot/sensor_data.csv": content})
        sensors.append_files(files_df, jdbc_table, quarantine_path)
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path), "text") == [
        ("x,bad,1",)
    ]

    assert sensors.read_source(spark, jdbc_table).rdd.getNumPartitions() == 8
    for _ in range(2):
        extracted_df = sensors.extract(spark, jdbc_table, str(tmp_path))
        assert collect_sorted_tuples(extracted_df) == [
            (1, None, 10),
            (1, 'a,\n"b"', 42),
            (900, " é ", None),
        ]
    files = (tmp_path / "sensor_data").glob("*.csv")
    assert {file.read_text("utf-8").splitlines()[0] for file in files} == {
        "id,location,value"
    }


def test_replica_sync_matches_source_and_is_idempotent(spark, awkward_dir, tmp_path):
    source = parquet_table(table_path(awkward_dir, "sensors"))
    replica_path = str(tmp_path / "copy")
    sensors.write_replica(read_table(spark, awkward_dir, "raw_files"), replica_path)
    changes_df = sensors.sync_replica(spark, source, replica_path)
    assert set(collect_sorted_tuples(changes_df, "action")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_same_rows(
        spark.read.parquet(replica_path), sensors.read_source(spark, source)
    )
    assert sensors.sync_replica(spark, source, replica_path).isEmpty()
