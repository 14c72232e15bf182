"""Tests for source readers and parsers, using synthetic and intentionally malformed inputs."""

import json

import pytest

from roadlake.errors import MissingInputError
from roadlake.sources import alerts, archives, catalogue, delimited, price_feed
from roadlake.sources.database import ExternalTable
from roadlake.sources.deliveries import RawFolder, characteristics_lines
from roadlake.sources.file_tree import read_tree
from roadlake.sources.raw_zone import read_accident_csv
from roadlake.storage import get_file_store
from tests.awkward import NOON, make_price_file, make_zip
from tests.support import make_df, get_physical_plan, collect_sorted_tuples, write_files

VALID_PRICE_FILE = make_price_file(("01000", "1.8"))
STATION = '<pdv cp="75"><prix valeur="2"/></pdv>'
ENTITY_BOMB = "<!ENTITY e0 'x'>"
ENTITY_BOMB += "".join(f"<!ENTITY e{n + 1} '{f'&e{n};' * 9}'>" for n in range(12))

# XML text -> expected status and counts of stations, skipped stations, blank/valid/invalid prices.
PRICE_FILES = {
    VALID_PRICE_FILE: ("ok", 1, 0, 0, 1, 0),
    f"<?xml version='1.0'?><!-- a -->{VALID_PRICE_FILE}\n<!-- </b> -->\n": (
        "ok",
        1,
        0,
        0,
        1,
        0,
    ),
    make_price_file(("75", "0"), ("75", ""), ("7", "abc")): ("ok", 3, 1, 1, 1, 0),
    make_price_file(("75", "1.8"), ("75", "1,849")): ("bad_price", 2, 0, 0, 1, 1),
    "<r><pdv cp='&#55;5'><prix valeur='2'>text</prix></pdv><pdv/></r>": (
        "ok",
        2,
        1,
        0,
        1,
        0,
    ),
    "<r><g><pdv cp='75'/></g><pdv cp='75'><g><prix valeur='x'/></g></pdv></r>": (
        ("ok", 1, 0, 0, 0, 0)
    ),
    "<r><pdv cp='75'><pdv cp='13'><prix valeur='x'/></pdv><prix valeur='2'/></pdv></r>": (
        ("ok", 1, 0, 0, 1, 0)
    ),
    "<r><pdv cp='75'><prix valeur='2'><prix valeur='x'/></prix><prix valeur='3'/></pdv></r>": (
        ("ok", 1, 0, 0, 2, 0)
    ),
    f"<pdv_liste>{STATION}<!-- {STATION * 3} --><![CDATA[{STATION}]]>{STATION}</pdv_liste>": (
        ("ok", 2, 0, 0, 2, 0)
    ),
    f"<pdv_liste>{STATION}<g>{STATION * 3}</g></pdv_liste>": ("ok", 1, 0, 0, 1, 0),
    f"<pdv_liste>{STATION}</pdv_liste><pdv_liste>{STATION}</pdv_liste>": (
        "malformed",
        *[None] * 5,
    ),
    f"{VALID_PRICE_FILE}\0{VALID_PRICE_FILE}": ("malformed", *[None] * 5),
    "<pdv_liste/>": ("ok", 0, 0, 0, 0, 0),
    "<!DOCTYPE pdv_liste><pdv_liste/>": ("ok", 0, 0, 0, 0, 0),
    "<r><PDV cp='75'/><pDv cp='75'/><pdv CP='75'/><pdv><_cp>75</_cp></pdv></r>": (
        ("ok", 2, 2, 0, 0, 0)
    ),
    "<R><pdv cp='75' Cp='1'><PRIX valeur='abc'/><prix VALEUR='1'/><prix valeur='2'/></pdv></R>": (
        ("ok", 1, 0, 1, 1, 0)
    ),
    "<r><Pdv></pdv></r>": ("malformed", *[None] * 5),
    f"<!DOCTYPE r [<!ENTITY s '{STATION}'><!ENTITY two '&s;&s;'><!ENTITY C '13'>]>"
    "<r>&two;<pdv cp='&C;'/></r>": ("ok", 3, 0, 0, 2, 0),
    f"<!DOCTYPE r [{ENTITY_BOMB}]><r>&e12;</r>": ("malformed", *[None] * 5),
    VALID_PRICE_FILE.removesuffix("</pdv_liste>"): ("malformed", *[None] * 5),
    VALID_PRICE_FILE + VALID_PRICE_FILE: ("malformed", *[None] * 5),
    VALID_PRICE_FILE + "x": ("malformed", *[None] * 5),
    "<r><pdv cp='1' cp='2'/></r>": ("malformed", *[None] * 5),
    "<r><pdv><ville>&nbsp;</ville></pdv></r>": ("malformed", *[None] * 5),
    "": ("empty", *[None] * 5),
    None: ("empty", *[None] * 5),
}


@pytest.mark.parametrize("piece_chars", [1, 30, price_feed.CHUNK_CHARS])
def test_price_files_are_validated_at_file_level(spark, piece_chars):
    files_df = make_df(spark, "xml_text string", [(text,) for text in PRICE_FILES])
    audit_df = price_feed.audit_files(files_df, piece_chars)
    assert {
        text: tuple(result) for text, *result in collect_sorted_tuples(audit_df)
    } == PRICE_FILES


def test_price_parser_does_not_resolve_external_entities(spark, tmp_path):
    write_files(tmp_path, {"private": '<pdv cp="75"><prix valeur="1"/></pdv>'})
    text = f'<!DOCTYPE r [<!ENTITY e SYSTEM "{(tmp_path / "private").as_uri()}">]><r>&e;</r>'
    parsed_df = price_feed.parse_files(make_df(spark, "xml_text string", [(text,)]))
    assert price_feed.price_records(parsed_df).isEmpty()


def test_find_latest_folder_ignores_non_date_names(spark):
    names = ["2024-01-05", "2024-01-08", "2024-01-08", "2024-01-09.bak", "old_copy"]
    files_df = make_df(spark, "folder string", [(name,) for name in names])
    assert price_feed.find_latest_folder(files_df) == "2024-01-08"
    assert price_feed.find_latest_folder(files_df, before="2024-01-08") == "2024-01-05"
    assert price_feed.find_latest_folder(files_df, before="2024-01-05") is None


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8", "UTF-16"])
def test_decode_xml_uses_declared_encoding(encoding):
    text = f'<?xml version="1.0" encoding="{encoding}"?><ville>Élan</ville>'
    assert archives.decode_xml(text.encode(encoding)) == text


def test_read_xml_member_reports_errors_per_archive(spark):
    valid_zip = make_zip(("a.xml", b"<old/>"), ("a.xml", b"<new/>"))
    contents = {
        "sound": valid_zip,
        "cut": valid_zip[:-5],
        "flipped": valid_zip.replace(b"<old/>", b"<OLD/>"),
        "other": make_zip(("b.xml", b"<b/>")),
        "undeclared": make_zip(("a.xml", "<é/>".encode("latin-1"))),
    }
    files_df = make_df(spark, "file_path string, file_bytes binary", contents.items())
    assert collect_sorted_tuples(archives.read_xml_member(files_df, "a.xml")) == [
        ("cut", "corrupt", None),
        ("flipped", "corrupt", None),
        ("other", "no_member", None),
        ("sound", None, "<new/>"),
        ("undeclared", "bad_encoding", None),
    ]


def test_columns_are_resolved_from_each_file_header(spark):
    contents = {
        "1": '\ufeff"A";"b"\r\n"x;""y""";\r\n\r\nshort\r\n',
        "2": "c;B;old_a\n1; 2 ;3",
        "3": "c\n4\n",
    }
    rows = [(path, text.encode()) for path, text in contents.items()]
    files_df = make_df(spark, "file_path string, file_bytes binary", rows)
    records_df = delimited.parse_named_records(
        files_df, ";", {"a": ["a", "old_a"], "b": ["b"]}
    )
    assert collect_sorted_tuples(
        records_df, "file_path", "position", "fits_header", "a", "b"
    ) == [
        ("1", 1, True, 'x;"y"', None),
        ("1", 3, False, "short", None),
        ("2", 1, True, "3", " 2 "),
        ("3", 1, True, None, None),
    ]


def test_parses_long_multiline_quoted_fields(spark):
    long_field = 'say "x",\r\n' * 20_000
    escaped = long_field.replace('"', '""')
    files_df = make_df(
        spark, "file_bytes binary", [(f'a,b\n1,"{escaped}"\n2,y'.encode(),)]
    )
    records_df = delimited.parse_named_records(
        files_df, ",", {"a": ["a"], "b": ["b"]}, multiline=True
    )
    assert collect_sorted_tuples(records_df, "a", "b") == [
        ("1", long_field),
        ("2", "y"),
    ]


def test_accident_csv_keeps_codes_as_strings_and_checks_required_columns(
    spark, tmp_path
):
    lines = (
        '\ufeff"atm";"jour";"DEP";"Num_Acc";"mois";"lum"\n" -1";"7";"01";"12";"3";""\n'
    )
    write_files(
        tmp_path,
        {"caracteristiques.csv": lines, "vehicules.csv": "catv;Num_Acc\n02;12"},
    )
    accidents_df, vehicles_df = read_accident_csv(spark, str(tmp_path))
    assert collect_sorted_tuples(accidents_df) == [(12, "01", 3, None, -1)]
    assert collect_sorted_tuples(vehicles_df) == [(12, "02")]

    write_files(tmp_path, {"vehicules.csv": "Num_Acc;choc\n12;1"})
    with pytest.raises(MissingInputError, match="catv"):
        read_accident_csv(spark, str(tmp_path))


def test_partitioned_scan_matches_whole_file_parse(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    edge_cases = [
        "",
        "1;short",
        "3;1;9;1;75;1",
        "x;75;1;1;1",
        '4;"a;""b""";;n/c;1',
        "#5;é\\;1;1;1",
    ]
    valid_lines = [f"{accident_id};75;1;2;3" for accident_id in range(4000)]
    lines = ['\ufeff"Num_Acc";DEP;mois;lum;atm', *edge_cases, *valid_lines, *edge_cases]
    content = "\r\n".join(lines).encode()
    path = "gouv_accidents/2023/lot é%1/caracteristiques.csv"
    write_files(tmp_path / "raw [1]", {path: content})

    scanned_df = characteristics_lines(
        RawFolder(spark, str(tmp_path / "raw [1]")), 2023
    )
    assert scanned_df.rdd.getNumPartitions() > 4 and "Python" not in get_physical_plan(
        scanned_df
    )
    whole_file_df = characteristics_lines(
        make_df(spark, "raw_files", [(path, NOON, content)]), 2023
    )
    sorted_dfs = [
        df.orderBy("position").drop("position", "modified_at")
        for df in (scanned_df, whole_file_df)
    ]
    assert sorted_dfs[0].collect() == sorted_dfs[1].collect()


def test_read_tree_includes_empty_and_hidden_files(spark, tmp_path):
    files = {"_SUCCESS": b"", "a/.keep": b"", "a/b c/é%20\\[1].gz": b"\x00\xff"}
    files["_incoming/note.txt"] = b"note"
    write_files(tmp_path, files)
    tree_df = read_tree(spark, get_file_store(spark, str(tmp_path)))
    assert dict(collect_sorted_tuples(tree_df, "file_path", "file_bytes")) == files


def test_resources_are_classified_by_first_matching_keyword(spark, tmp_path):
    resources = [
        {"title": "VEH et CARAC 2023", "format": "CSV"},
        "not a resource",
        {"title": "véhicules", "url": "u/usagers-2023.csv"},
        {"title": "lieux 2022", "url": "u/VEH.CSV", "format": None},
    ]
    body = json.dumps({"resources": resources}, indent=1)
    write_files(
        tmp_path, {"roads.json": body.replace('"CSV"', '"CSV", "format": "CSV"')}
    )
    responses_df = catalogue.read_response_files(spark, str(tmp_path))
    (response,) = catalogue.parse_responses(responses_df, 2023).collect()
    assert (response.dataset, response.problem) == ("roads", None)
    assert [
        (resource.is_year, resource.is_csv, resource.target)
        for resource in response.resources
    ] == [
        (True, True, "caracteristiques.csv"),
        (False, False, None),
        (True, True, "usagers.csv"),
        (False, False, "lieux.csv"),
    ]


def test_message_status_reports_first_validation_error(spark):
    statuses = {
        '{"timestamp": 1.5, "city": "7", "severity": 5, "more": {}}': "ok",
        '{"timestamp": 1.5, "city": "A", "severity": 5} x': "malformed",
        '{"timestamp": 1e400, "city": "", "severity": 0}': "bad_timestamp",
        '{"timestamp": "1.5", "city": "A", "severity": 5}': "bad_timestamp",
        '{"timestamp": {"a": 1}, "city": "A", "severity": 5}': "bad_timestamp",
        '{"timestamp": 0, "city": 7, "severity": 0}': "bad_city",
        '{"timestamp": 4e9, "city": "A", "severity": 2.5}': "bad_severity",
        '{"severity": [1, 2], "timestamp": 1, "city": "A"}': "bad_severity",
    }
    messages_df = make_df(spark, "payload string", [(payload,) for payload in statuses])
    assert (
        dict(
            collect_sorted_tuples(
                alerts.decode_messages(messages_df), "payload", "status"
            )
        )
        == statuses
    )
    assert collect_sorted_tuples(
        alerts.decode_valid_alerts(messages_df), "city", "alert", "severity"
    ) == [("7", None, 5)]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    rows = [
        (partition, offset, NOON, "é".encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    messages = collect_sorted_tuples(
        alerts.kafka_records_to_messages(make_df(spark, schema, rows)),
        "message_id",
        "payload",
    )
    assert len(dict(messages)) == 4
    assert set(dict(messages).values()) == {"é"}


def test_external_table_repr_hides_credentials():
    # Dummy password, not a real credential.
    assert "hunter2" not in repr(ExternalTable("jdbc", {"password": "hunter2"}))
