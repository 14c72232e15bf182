"""End-to-end CLI tests, from source files to the search index and bucket. All data is synthetic."""

import json

import pytest

from roadlake.cli import main
from roadlake.layout import PRICE_FILE
from roadlake.plans.definitions import discover_queries
from roadlake.sources.tables import table_path
from tests.awkward import NOON, make_price_file, make_zip
from tests.support import (
    read_files,
    read_json_lines,
    collect_sorted_tuples,
    write_files,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

CHARACTERISTICS = "Num_Acc;dep;mois;lum;atm\n1;01;5;1;2\n2;2A;5;1;2\n"
VEHICLES = "Num_Acc;catv\n2;33\n" + "1;02\n" * 601
DECLARATION = '<?xml version="1.0" encoding="ISO-8859-1"?><!-- é -->'
ARCHIVE = make_zip(
    (PRICE_FILE, (DECLARATION + make_price_file(("01000", "1.8495"))).encode("latin-1"))
)
DOCUMENT = {
    "department": "01",
    "total_accidents": 601,
    "avg_fuel_price": 1.85,
    "risk_category": "Orange Zone",
}


def run(*args):
    return main([str(arg) for arg in args])


def test_pipeline_runs_from_ingestion_to_index_and_bucket(spark, tmp_path, awkward_dir):
    source_dir = tmp_path / "site"
    lake_dir = tmp_path / "lake"
    source_files = {
        "Carac": CHARACTERISTICS,
        "Lieux": "",
        "Veh": VEHICLES,
        "Usagers": "",
    }
    resources = [
        {
            "title": f"{title} 2023",
            "url": (source_dir / title).as_uri(),
            "format": "csv",
        }
        for title in source_files
    ]
    source_config = {"format": "parquet", "path": table_path(awkward_dir, "sensors")}
    write_files(source_dir, {"data.zip": ARCHIVE})
    write_files(
        lake_dir,
        {"raw/catalogue/gouv_accidents.json": json.dumps({"resources": resources})},
    )
    write_files(tmp_path, {"source.json": json.dumps(source_config)})

    assert run("land-accidents", lake_dir) == 0
    for row in spark.read.parquet(
        str(lake_dir / "landing" / "manifests" / "2023")
    ).collect():
        write_files(
            lake_dir / "raw",
            {row["landing_path"]: source_files[row["url"].rpartition("/")[2]]},
        )
    assert run("land-prices", lake_dir, source_dir, "--day", "2024-01-02") == 0
    assert read_files(source_dir) == {"data.zip": ARCHIVE}
    assert run("extract-sensors", lake_dir, tmp_path / "source.json") == 0
    for stage in ("format-tables", "combine", "index"):
        assert run(stage, lake_dir) == 0
    assert read_json_lines(lake_dir / "search" / "department_risk" / "bulk")[1:] == [
        DOCUMENT
    ]

    server_config = {"format": "json", "path": f"{tmp_path}/server/{{index}}"}
    write_files(tmp_path, {"server.json": json.dumps(server_config)})
    assert run("deliver", lake_dir, awkward_dir, tmp_path / "server.json") == 0
    assert read_json_lines(tmp_path / "server" / "departments") == [DOCUMENT]

    assert run("upload", lake_dir, tmp_path / "bucket") == 0
    objects = read_files(tmp_path / "bucket" / "raw")
    assert objects == read_files(lake_dir / "raw")
    assert {"gouv_accidents/2023/usagers.csv", "gouv_fuel/2024-01-02/data.zip"} <= set(
        objects
    )


def test_refresh_and_unpack_process_raw_deliveries(spark, tmp_path):
    raw_files = {
        "gouv_accidents/2023/lot-1/caracteristiques.csv": CHARACTERISTICS,
        "gouv_accidents/2023/vehicules.csv": VEHICLES,
        "gouv_fuel/2024-01-02/lot-1/data.zip": ARCHIVE,
    }
    write_files(tmp_path / "raw", raw_files)
    assert run("refresh", tmp_path) == 0
    assert read_json_lines(tmp_path / "search" / "department_risk" / "bulk")[1:] == [
        DOCUMENT
    ]
    assert run("refresh", tmp_path, "--year", 2019) == 1
    assert (
        spark.read.parquet(str(tmp_path / "formatted" / "accidents_clean")).count()
        == 602
    )
    assert run("unpack", tmp_path) == 0
    assert f"gouv_fuel/2024-01-02/lot-1/{PRICE_FILE}" in read_files(tmp_path / "raw")


@pytest.mark.parametrize("command", ["format-tables", "refresh"])
def test_format_tables_and_refresh_quarantine_same_lines(spark, tmp_path, command):
    invalid_lines = [
        ("3;1;9;1;75;1", "bad_shape"),
        ("4;75", "bad_shape"),
        ("x;75;1;1;1", "bad_key"),
    ]
    files = {
        "gouv_accidents/2023/caracteristiques.csv": CHARACTERISTICS
        + "\n".join(dict(invalid_lines)),
        "gouv_accidents/2023/vehicules.csv": "Num_Acc;catv\n2;2\n3;2\n4;2\n",
        "gouv_fuel/2024-01-02/data.zip": ARCHIVE,
        f"gouv_fuel/2024-01-02/{PRICE_FILE}": make_price_file(("01000", "2")),
    }
    write_files(tmp_path / "raw", files)
    assert run(command, tmp_path) == 0
    formatted_dir = tmp_path / "formatted"
    assert collect_sorted_tuples(
        spark.read.parquet(str(formatted_dir / "accidents_clean"))
    ) == [(2, "2A", 5, 1, 2)]
    quarantine_df = spark.read.parquet(
        str(formatted_dir / "quarantine" / "accident_lines")
    )
    assert collect_sorted_tuples(quarantine_df, "text", "status") == invalid_lines


def test_query_without_prices_fails_and_preserves_existing_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", fuel_files=[(1, "2024-01-02", NOON, "<pdv_liste>")]
    )
    spark.range(15).write.parquet(str(tmp_path / "output"))
    assert run("query", "format_fuel", data_dir, "--output", tmp_path / "output") == 1
    assert spark.read.parquet(str(tmp_path / "output")).count() == 15


def test_commands_update_auxiliary_tables(spark, tmp_path, awkward_dir):
    lake_dir = tmp_path / "lake"
    db_config_path = tmp_path / "database.json"
    files = {
        "database.json": json.dumps(
            {"format": "parquet", "path": str(tmp_path / "readings")}
        ),
        "lake/raw/sensors/lot/sensor_data.csv": "id,location,value\n1,a,42\n2,b,10",
        "lake/raw/gouv_accidents/2023/lot/caracteristiques.csv": "Num_Acc;dep\n1;13\n9999;75",
    }
    write_files(tmp_path, files)
    for command in ("load-sensors", "sync-sensors"):
        assert run(command, lake_dir, db_config_path) == 0
    for command in (
        "merge-corrections",
        "validate-accidents",
        "index-accidents",
        "merge-prices",
    ):
        assert run(command, lake_dir, awkward_dir) == 0

    def count_rows(table):
        return spark.read.parquet(str(lake_dir / "formatted" / table)).count()

    assert count_rows("sensors") == 2
    n_accidents = count_rows("accidents_valid") + count_rows("quarantine/accidents")
    assert count_rows("accidents_corrected") == n_accidents + 1
    assert count_rows("current_prices") and read_json_lines(
        lake_dir / "search" / "accidents" / "bulk"
    )


def test_failed_job_returns_nonzero_exit_code(tmp_path, caplog):
    assert run("format-tables", tmp_path) == 1
    assert run("combine", tmp_path) == 1
    assert run("refresh", tmp_path) == 1
    assert run("stream", "surges", tmp_path) == 1
    assert run("publish", tmp_path, tmp_path) == 1
    assert run("query", "unheard_of", tmp_path) == 1
    assert "there is no table at" in caplog.text


def test_queries_and_streams_run_on_table_directory(
    spark, tmp_path, awkward_dir, capsys
):
    output_dir = tmp_path / "hours"
    assert (
        run("query", "accident_weekly_hours", awkward_dir, "--output", output_dir) == 0
    )
    assert spark.read.parquet(str(output_dir)).count() == 7 * 24
    assert (
        run("stream", "department-days", tmp_path / "live", "--tables", awkward_dir)
        == 0
    )
    assert "alert_day" in capsys.readouterr().out
    assert run("publish", awkward_dir, tmp_path / "topic") == 0
    messages = read_json_lines(tmp_path / "topic" / "live_accidents")
    assert {tuple(message) for message in messages} == {
        ("timestamp", "city", "alert", "severity")
    }


def test_lists_every_query_with_description(capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())
