"""Tests for the outputs and failure handling of the format, combine, index and refresh jobs.

All input files are synthetic, and some are intentionally malformed.
"""

import json
import logging

import pytest

from roadlake.errors import MissingInputError
from roadlake.jobs import combining, formatting, indexing, refresh
from roadlake.layout import ACCIDENTS_CLEAN, FUEL_CLEAN, PRICE_FILE, SCHEMAS, Lake
from roadlake.sinks.tables import replace_table
from tests.awkward import NOON, make_price_file, make_zip
from tests.support import make_df, read_json_lines, collect_sorted_tuples, write_files

CHARACTERISTICS = (
    "Num_Acc;dep;mois;lum;atm\n1;01;5;1;-1\n2;75;6;3;2\n3;75;6;1;\n4;2A;1;1;1\n"
)
VEHICLES = "Num_Acc;catv\n1;02\n1;33\n2;2\n3;7\n4;30\n9;31\n"
PRICES = make_price_file(
    ("01000", "1.9"), ("75001", "1.7"), ("75002", "1.8"), ("20000", "2")
)


@pytest.fixture
def lake(tmp_path):
    write_files(
        tmp_path / "raw",
        {
            "gouv_accidents/2023/caracteristiques.csv": CHARACTERISTICS,
            "gouv_accidents/2023/vehicules.csv": VEHICLES,
            f"gouv_fuel/2024-01-01/{PRICE_FILE}": make_price_file(("75001", "1.1")),
            f"gouv_fuel/2024-01-02/{PRICE_FILE}": PRICES,
            "gouv_fuel/2024-01-02/cut.xml": make_price_file(("75001", "9"))[:-4],
            f"gouv_fuel/old_copy/{PRICE_FILE}": make_price_file(("75001", "9")),
        },
    )
    return Lake(str(tmp_path))


def stored(spark, zone_path, table_name, *columns):
    return collect_sorted_tuples(
        spark.read.parquet(f"{zone_path}/{table_name}"), *columns
    )


def test_formatting_writes_clean_tables_and_quarantine(spark, lake):
    assert formatting.format_raw_zone(spark, lake.raw, lake.formatted) == [
        formatting.FormatResult(ACCIDENTS_CLEAN, source_records=5, rows_written=4),
        formatting.FormatResult(
            FUEL_CLEAN, source_records=4, rows_written=3, rejected_files=1
        ),
    ]
    assert stored(spark, lake.formatted, ACCIDENTS_CLEAN) == [
        (1, "01", 5, 1, -1),
        (1, "01", 5, 1, -1),
        (2, "75", 6, 3, 2),
        (4, "2A", 1, 1, 1),
    ]
    assert stored(spark, lake.formatted, FUEL_CLEAN) == [
        ("01", 1.9),
        ("20", 2.0),
        ("75", 1.75),
    ]
    assert stored(
        spark, lake.formatted, "quarantine/fuel_files", "file_path", "reason"
    ) == [("2024-01-02/cut.xml", "malformed")]


def test_table_failure_is_isolated_and_preserves_previous_version(
    spark, lake, tmp_path
):
    def get_failed_run_statuses(snapshot=None):
        with pytest.raises(formatting.FormatError) as exc_info:
            formatting.format_raw_zone(
                spark, lake.raw, lake.formatted, snapshot=snapshot
            )
        return [outcome.status for outcome in exc_info.value.outcomes]

    vehicles_path = "raw/gouv_accidents/2023/vehicules.csv"
    write_files(tmp_path, {vehicles_path: "Num_Acc;choc\n1;1\n"})
    assert get_failed_run_statuses(snapshot="2024-01-01") == ["failed", "written"]
    assert stored(spark, lake.formatted, FUEL_CLEAN) == [("75", 1.1)]

    write_files(
        tmp_path,
        {vehicles_path: VEHICLES, "raw/gouv_fuel/2024-01-03/cut.xml": PRICES[:-9]},
    )
    assert get_failed_run_statuses() == ["written", "failed"]
    assert stored(spark, lake.formatted, FUEL_CLEAN) == [("75", 1.1)]
    assert len(stored(spark, lake.formatted, ACCIDENTS_CLEAN)) == 4


def test_downstream_stages_raise_on_missing_input(spark, lake):
    with pytest.raises(MissingInputError, match=ACCIDENTS_CLEAN):
        combining.combine_departments(spark, lake.formatted, lake.usage)
    with pytest.raises(MissingInputError, match="final_output_json"):
        indexing.index_risk_documents(spark, lake.usage, lake.risk_index)


def test_usage_json_is_single_file_sorted_by_unrounded_price(
    spark, lake, tmp_path, caplog
):
    prices = [("13", 1.8001), ("75", 1.8004), ("01", 1.8001), ("33", 2.0), ("20", 3.0)]
    accidents = [
        (1, department, 1, 1, 2) for department in ("01", "13", "33", "75", "2A", None)
    ]
    for name, rows in ((FUEL_CLEAN, prices), (ACCIDENTS_CLEAN, accidents)):
        replace_table(make_df(spark, SCHEMAS[name], rows), f"{lake.formatted}/{name}")

    with caplog.at_level(logging.INFO, "roadlake"):
        combining.combine_departments(spark, lake.formatted, lake.usage)
        indexing.index_risk_documents(spark, lake.usage, lake.risk_index)
    output_dir = tmp_path / "usage" / "final_output_json"
    assert len(list(output_dir.glob("part-*"))) == 1
    actual = [
        (row["department"], row["avg_fuel_price"])
        for row in read_json_lines(output_dir)
    ]
    assert actual == [("33", 2.0), ("75", 1.8), ("01", 1.8), ("13", 1.8)]
    assert "dearest  1: {'department': '33'" in caplog.text
    assert "holds 4 documents" in caplog.text

    mapping = json.loads(
        (tmp_path / "search" / "department_risk" / "mapping.json").read_text()
    )
    field_types = [
        field["type"] for field in mapping["mappings"]["properties"].values()
    ]
    assert field_types == ["keyword", "integer", "float", "keyword"]


def test_bulk_changes_update_index_idempotently(spark, tmp_path):
    schema = (
        "department string, total_accidents bigint, old_price double, new_price double"
    )
    rows = [
        ("01", 5, 1.5, 1.5),
        ("13", 700, 1.5, 1.75),
        ("33", 5, None, 2.0),
        ("75", 5, 1.0, None),
    ]
    indexing.write_index_changes(make_df(spark, schema, rows), str(tmp_path / "bulk"))

    index = {department: old_price for department, _, old_price, _ in rows if old_price}
    for _ in range(2):
        lines = iter(read_json_lines(tmp_path / "bulk"))
        for action in lines:
            if "delete" in action:
                index.pop(action["delete"]["_id"], None)
            else:
                index[action["index"]["_id"]] = next(lines)["avg_fuel_price"]
        assert index == {"01": 1.5, "13": 1.75, "33": 2.0}
    assert len(read_json_lines(tmp_path / "bulk")) == 5


def test_refresh_aborts_and_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def make_raw_files(prices_xml):
        contents = {
            "gouv_accidents/2023/a/caracteristiques.csv": f"{CHARACTERISTICS}5;short\n".encode(),
            "gouv_accidents/2023/b/vehicules.csv": VEHICLES.encode(),
            "gouv_fuel/2024-01-02/a/data.zip": make_zip(
                (PRICE_FILE, prices_xml.encode())
            ),
            "gouv_fuel/2024-01-02/b/data.zip": b"<html>503</html>",
        }
        return make_df(
            spark, "raw_files", [(path, NOON, data) for path, data in contents.items()]
        )

    def fail_stage(*_):
        raise OSError("stopped")

    lake = Lake(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(refresh, "combine_departments", fail_stage)
        refresh.refresh_lake(spark, lake.root, files=make_raw_files(PRICES))
    assert not (tmp_path / "search").exists()
    assert stored(spark, lake.formatted, "quarantine/accident_lines", "text") == [
        ("5;short",)
    ]
    assert stored(spark, lake.formatted, "quarantine/fuel_archives", "problem") == [
        ("corrupt",)
    ]

    with monkeypatch.context() as patch:
        for completed_stage in ("read_xml_member", "format_accidents", "format_fuel"):
            patch.setattr(refresh, completed_stage, fail_stage)
        assert collect_sorted_tuples(
            refresh.refresh_lake(spark, lake.root, files=make_raw_files(PRICES))
        ) == [
            ("01", 2, -1.0, 1.9, "Green Zone (Safe)"),
            ("75", 1, 2.0, 1.75, "Green Zone (Safe)"),
        ]

    refreshed_df = refresh.refresh_lake(
        spark, lake.root, files=make_raw_files(make_price_file(("75", "3")))
    )
    assert collect_sorted_tuples(refreshed_df, "department", "avg_fuel_price") == [
        ("75", 3.0)
    ]


def test_run_log_resets_when_input_files_change(spark, tmp_path):
    refresh.RunLog(spark, str(tmp_path), "monday").mark("unpack")
    assert refresh.RunLog(spark, str(tmp_path), "monday").is_finished("unpack")
    assert not refresh.RunLog(spark, str(tmp_path), "tuesday").is_finished("unpack")
    assert not refresh.RunLog(spark, str(tmp_path), "monday").is_finished("unpack")
