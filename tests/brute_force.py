"""Reference implementations of the XML, CSV and zip queries, using standard library parsers."""

import csv
import hashlib
import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from fractions import Fraction
from pathlib import PurePosixPath
from xml.etree import ElementTree

import numpy as np

from tests.support import read_table_rows

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE_PATTERN = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")
QUERIES = {}


def query(columns: str):
    """Register a function producing row tuples as the reference for the query of the same name."""

    def register(function):
        QUERIES[function.__name__] = lambda data: [
            dict(zip(columns.split(), row, strict=True)) for row in function(data)
        ]
        return function

    return register


def number(text, bits=32):
    limit = 2 ** (bits - 1)
    is_valid = re.fullmatch("-?[0-9]+", text or "") and -limit <= int(text) < limit
    return int(text) if is_valid else None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def mean(values):
    values = [Fraction(value) for value in values if value is not None]
    return float(sum(values) / len(values)) if values else None


def mean_half_up(prices):
    return (
        math.floor(sum(prices) / len(prices) * 1000 + Fraction(1, 2)) / 1000
        if prices
        else None
    )


def classify_risk(count):
    if count > 1000:
        return "Red Zone (Dangerous)"
    return "Orange Zone" if count > 600 else "Green Zone (Safe)"


def is_two_wheeler(catv):
    return number((catv or "").strip(" ")) in (2, 30, 31, 32, 33, 34)


def parse_xml(text):
    """Return (all stations, valid stations, their prices), or None if the XML is malformed."""
    try:
        stations = [
            child for child in ElementTree.fromstring(text or "") if child.tag == "pdv"
        ]
    except ElementTree.ParseError:
        return None
    valid = [station for station in stations if len(station.get("cp", "")) >= 2]
    return (
        stations,
        valid,
        [(s, child) for s in valid for child in s if child.tag == "prix"],
    )


def records_in(text):
    """Return (station, postal code, fuel, price) records, or None if the file is rejected."""
    parsed = parse_xml(text)
    if parsed is None:
        return None
    non_empty = [
        (station, price) for station, price in parsed[2] if price.get("valeur")
    ]
    if not all(DECIMAL.fullmatch(price.get("valeur")) for _, price in non_empty):
        return None
    return [
        (s.get("id"), s.get("cp"), p.get("nom"), Fraction(p.get("valeur")))
        for s, p in non_empty
    ]


def snapshot(data, offset=0):
    """Return each file's records for the snapshot ``offset`` dated folders before the latest."""
    files = read_table_rows(data, "fuel_files")
    folders = sorted(
        {f["folder"] for f in files if DATE_PATTERN.fullmatch(f["folder"])},
        reverse=True,
    )
    return [
        records_in(f["xml_text"])
        for f in files
        if f["folder"] in folders[offset : offset + 1]
    ]


def accepted(files):
    return [record for records in files for record in records or []]


def prices_by_department(files):
    return group_by_key((cp[:2], price) for _, cp, _, price in accepted(files))


def weather_by_department(data):
    """Group weather codes by department, one per joined (accident, two-wheeler) row pair."""
    accidents = read_table_rows(data, "accidents")
    vehicles = read_table_rows(data, "vehicles")
    counts = Counter(v["num_acc"] for v in vehicles if is_two_wheeler(v["catv"]))
    return group_by_key(
        (a["dep"], a["atm"]) for a in accidents for _ in range(counts[a["num_acc"]])
    )


def combine(weather, prices):
    means = {d: sum(prices[d]) / len(prices[d]) for d in weather.keys() & prices.keys()}
    departments = sorted(means, key=lambda d: (-means[d], d))
    return [
        (d, len(weather[d]), mean(weather[d]), mean_half_up(prices[d]))
        for d in departments
    ]


@query("department avg_fuel_price")
def format_fuel(data):
    return [(department, price) for department, _, price in fuel_by_department(data)]


@query("department price_records avg_fuel_price")
def fuel_by_department(data):
    return [
        (d, len(p), mean(p)) for d, p in prices_by_department(snapshot(data)).items()
    ]


@query("dataset status source_records rows_written rejected_files")
def format_raw_zone(data):
    files = snapshot(data)
    row_count = len(format_fuel(data))
    vehicle_count = sum(
        is_two_wheeler(v["catv"]) for v in read_table_rows(data, "vehicles")
    )
    pair_count = sum(map(len, weather_by_department(data).values()))
    fuel_status = "written" if row_count else "failed"
    return [
        ("accidents_clean", "written", vehicle_count, pair_count, 0),
        ("fuel_clean", fuel_status, len(accepted(files)), row_count, files.count(None)),
    ]


@query("department total_accidents avg_weather_score avg_fuel_price")
def combine_departments(data):
    return combine(weather_by_department(data), prices_by_department(snapshot(data)))


@query("price_rank department total_accidents avg_weather_score avg_fuel_price")
def dearest_departments(data):
    return [
        (rank, *row) for rank, row in enumerate(combine_departments(data)[:10], start=1)
    ]


@query("department total_accidents avg_fuel_price risk_category")
def index_risk_documents(data):
    for department, count, _, price in combine_departments(data):
        yield department, count, float(np.float32(price)), classify_risk(count)


@query("department action old_price new_price total_accidents risk_category")
def risk_index_delta(data):
    before, after = (prices_by_department(snapshot(data, offset)) for offset in (1, 0))
    for department, weather in weather_by_department(data).items():
        old = mean_half_up(before.get(department))
        new = mean_half_up(after.get(department))
        if old != new:
            action = "create" if old is None else "delete" if new is None else "update"
            yield department, action, old, new, len(weather), classify_risk(
                len(weather)
            )


@query(
    "quartile departments min_price max_price total_accidents mean_accidents red_departments"
)
def price_quartile_accidents(data):
    rows = sorted(combine_departments(data), key=lambda row: (-row[3], row[0]))
    for quartile, indices in enumerate(np.array_split(range(len(rows)), 4), start=1):
        if len(indices):
            _, counts, _, prices = zip(*[rows[index] for index in indices])
            red_count = sum(count > 1000 for count in counts)
            yield quartile, len(indices), min(prices), max(prices), sum(counts), mean(
                counts
            ), red_count


@query("side department lost_records lost_share")
def unmatched_departments(data):
    accidents = weather_by_department(data)
    fuel = prices_by_department(snapshot(data))
    for side, left, right in (
        ("accidents", accidents, fuel),
        ("fuel", fuel, accidents),
    ):
        for department in left.keys() - right.keys():
            unmatched_count = len(left[department])
            yield side, department, unmatched_count, unmatched_count / sum(
                map(len, left.values())
            )


@query("zone_code total_accidents price_records avg_fuel_price")
def combine_aligned_departments(data):
    accidents = Counter()
    for department, weather in weather_by_department(data).items():
        if code := (department or "").strip(" ").upper():
            code = (
                code.zfill(2)
                if code.isdigit()
                else {"2A": "20", "2B": "20"}.get(code, code)
            )
            accidents[code] += len(weather)
    padded = [
        ("0" * (len(cp) == 4) + cp, price)
        for _, cp, _, price in accepted(snapshot(data))
    ]
    prices = group_by_key(
        (cp[: 3 if cp.startswith("97") else 2], price) for cp, price in padded
    )
    for zone in accidents.keys() | prices.keys():
        yield zone, accidents[zone], len(prices.get(zone, [])), mean(
            prices.get(zone, [])
        )


@query("department total_accidents gazole sp95 sp98 e10 e85 gplc other_records")
def combine_by_fuel_type(data):
    fuels = ["gazole", "sp95", "sp98", "e10", "e85", "gplc"]
    records = accepted(snapshot(data))
    for department, count, *_ in combine_departments(data):
        prices = [
            ((fuel or "").lower(), p)
            for _, cp, fuel, p in records
            if cp[:2] == department
        ]
        means = [mean(group_by_key(prices).get(fuel, [])) for fuel in fuels]
        yield department, count, *means, sum(fuel not in fuels for fuel, _ in prices)


@query("department total_accidents avg_weather_score risk_category")
def live_risk_categories(data):
    return [
        (d, len(w), mean(w), classify_risk(len(w)))
        for d, w in weather_by_department(data).items()
    ]


@query("file_id folder station department fuel price")
def fuel_price_records(data):
    for file in read_table_rows(data, "fuel_files"):
        for station, cp, fuel, price in records_in(file["xml_text"]) or []:
            yield file["file_id"], file["folder"], station, cp[:2], fuel, float(price)


@query("folder department price_records avg_fuel_price")
def fuel_snapshot_stream(data):
    prices = group_by_key(
        ((row[1], row[3]), row[5]) for row in fuel_price_records(data)
    )
    return [
        (*key, len(p), mean(p))
        for key, p in prices.items()
        if DATE_PATTERN.fullmatch(key[0])
    ]


def audit_price_file(text):
    parsed = parse_xml(text)
    if parsed is None:
        return ("malformed" if text else "empty", *[None] * 5)
    stations, valid_stations, prices = parsed
    values = [price.get("valeur", "") for _, price in prices]
    blank = values.count("")
    good = sum(bool(DECIMAL.fullmatch(value)) for value in values)
    bad = len(values) - blank - good
    status = "bad_price" if bad else "ok"
    return status, len(stations), len(stations) - len(valid_stations), blank, good, bad


@query(
    "file_id folder status stations skipped_stations blank_prices good_prices bad_prices"
)
def fuel_file_audit(data):
    for file in read_table_rows(data, "fuel_files"):
        yield file["file_id"], file["folder"], *audit_price_file(file["xml_text"])


@query("folder days_late files price_records share_landed")
def fuel_landing_delays(data):
    snapshots = defaultdict(list)
    for file in read_table_rows(data, "fuel_files"):
        if DATE_PATTERN.fullmatch(file["folder"]):
            with suppress(ValueError):
                delay = file["landed_at"].date() - date.fromisoformat(file["folder"])
                record_count = len(records_in(file["xml_text"]) or [])
                snapshots[file["folder"]].append((delay.days, record_count))
    for folder, files in snapshots.items():
        total = sum(record_count for _, record_count in files)
        for days, counts in group_by_key(files).items():
            running_total = sum(
                record_count for delay, record_count in files if delay <= days
            )
            yield folder, days, len(counts), sum(counts), (
                running_total / total if total else None
            )


def get_landed_files(data, pattern):
    """Return (path, bytes) for each matching file, ordered by modification time, then path."""
    files = sorted(
        read_table_rows(data, "raw_files"),
        key=lambda f: (f["modified_at"], f["file_path"]),
    )
    matching = [f for f in files if re.fullmatch(pattern, f["file_path"])]
    return [(f["file_path"], f["file_bytes"]) for f in matching]


def read_csv(content, separator):
    """Return the header and records as dicts, with None for records with the wrong field count."""
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    header, *records = [
        row for row in csv.reader(text, delimiter=separator) if row
    ] or [[]]
    header = [name.lower() for name in header]
    return header, [
        dict(zip(header, row)) if len(row) == len(header) else None for row in records
    ]


@query("file_path folder_year status num_acc dep mois lum atm")
def accident_csv_scan(data):
    for path, content in get_landed_files(
        data, r"gouv_accidents/[^/]+/[^/]+/caracteristiques\.csv"
    ):
        for row in read_csv(content, ";")[1]:
            cells = row or {}
            key = number(cells.get("num_acc", cells.get("accident_id")), 64)
            codes = [cells.get(name) for name in ("mois", "lum", "atm")]
            if key is not None and all(
                not code or number(code) is not None for code in codes
            ):
                result = "ok", key, cells.get("dep") or None, *map(number, codes)
            else:
                status = (
                    "bad_shape"
                    if row is None
                    else "bad_key" if key is None else "bad_cell"
                )
                result = status, *[None] * 5
            yield path, path.split("/")[1], *result


@query("num_acc department month lighting weather outcome")
def accident_corrections_merge(data):
    accidents = read_table_rows(data, "accidents")
    existing = {
        a["num_acc"]: (a["dep"], a["mois"], a["lum"], a["atm"]) for a in accidents
    }
    updates = {
        row[3]: row[4:] for row in accident_csv_scan(data) if row[1:3] == ("2023", "ok")
    }
    for key, values in (existing | updates).items():
        outcome = "unchanged" if values == existing.get(key) else "updated"
        yield key, *values, outcome if key in existing else "inserted"


@query("file_name column_name files_with files_without merged_type files_narrower")
def csv_type_inference(data):
    checks = {
        "empty": lambda cell: False,
        "int": lambda cell: number(cell) is not None,
        "bigint": lambda cell: number(cell, 64) is not None,
        "double": DECIMAL.fullmatch,
        "string": lambda cell: True,
    }
    file_counts, types = Counter(), defaultdict(list)
    for path, content in get_landed_files(data, r"gouv_accidents/.*\.csv"):
        name, (header, rows) = PurePosixPath(path).name, read_csv(content, ";")
        file_counts[name] += 1
        for column in header:
            cells = [row[column] for row in rows if row and row[column]]
            types[name, column].append(
                next(dtype for dtype in checks if all(map(checks[dtype], cells)))
            )
    for (name, column), inferred in types.items():
        widest = max(inferred, key=list(checks).index)
        narrower_count = len(inferred) - inferred.count(widest)
        yield name, column, len(inferred), file_counts[name] - len(
            inferred
        ), widest, narrower_count


@query("id location value")
def sensor_append_load(data):
    for _, content in get_landed_files(data, r"sensors/[^/]+/sensor_data\.csv"):
        for row in filter(None, read_csv(content, ",")[1]):
            key = number(row["id"], 64)
            value = number(row["value"])
            if key is not None and (value is not None or not row["value"]):
                yield key, row["location"] or None, value


@query("id action location value")
def sensor_incremental_sync(data):
    target = {key: tuple(values) for key, *values in sensor_append_load(data)}
    source = {
        s["id"]: (s["location"] or None, s["value"])
        for s in read_table_rows(data, "sensors")
    }
    yield from ((key, "delete", None, None) for key in target.keys() - source.keys())
    for key, values in source.items():
        if target.get(key) != values:
            yield key, "update" if key in target else "insert", *values


def unzip(content):
    """Return member contents keyed by name, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {entry.filename: archive.read(entry) for entry in archive.infolist()}
    except Exception:
        return None


@query("archive_path member status landed_path size_bytes sha256")
def land_fuel_archives(data):
    for path, content in get_landed_files(data, r"gouv_fuel/.*\.zip"):
        members = unzip(content)
        if members is None:
            yield path, "", "corrupt", None, None, None
        for name, unpacked in (members or {}).items():
            unsafe = re.search(r"^/|(^|/)\.\.(/|$)", name)
            landed_path = f"{path.rpartition('/')[0]}/{name}"
            result = ("unsafe", None) if unsafe else ("extracted", landed_path)
            if not name.endswith("/"):
                yield path, name, *result, len(unpacked), hashlib.sha256(
                    unpacked
                ).hexdigest()


@query("department total_accidents avg_weather_score avg_fuel_price risk_category")
def lake_full_refresh(data):
    def read_keyed_rows(name):
        files = get_landed_files(data, rf"gouv_accidents/2023/[^/]+/{name}\.csv")
        valid_rows = [
            row for _, content in files for row in read_csv(content, ";")[1] if row
        ]
        keyed_rows = [(number(row.get("num_acc"), 64), row) for row in valid_rows]
        return [(key, row) for key, row in keyed_rows if key is not None]

    vehicles = Counter(
        key
        for key, row in read_keyed_rows("vehicules")
        if is_two_wheeler(row.get("catv"))
    )
    weather = group_by_key(
        (row.get("dep") or None, number(row.get("atm")))
        for key, row in read_keyed_rows("caracteristiques")
        for _ in range(vehicles[key])
    )
    archives = get_landed_files(
        data, rf"gouv_fuel/{DATE_PATTERN.pattern}/[^/]+/data\.zip"
    )
    by_day = group_by_key(
        (path.split("/")[1], unzip(content) or {}) for path, content in archives
    )
    latest = by_day[max(by_day)] if by_day else []
    texts = [members.get("PrixCarburants_instantane.xml") for members in latest]
    prices = prices_by_department(map(records_in, texts))
    return [(*row, classify_risk(row[1])) for row in combine(weather, prices)]


@query(
    "folder_year id_usager num_acc user_role injury category department month speed_limit"
)
def format_road_users(data):
    def read_keyed_rows(name, key_column):
        for path, content in get_landed_files(
            data, rf"gouv_accidents/[^/]+/[^/]+/{name}\.csv"
        ):
            for row in filter(None, read_csv(content, ";")[1]):
                row.setdefault("num_acc", row.get("accident_id"))
                accident_id = number(row["num_acc"], 64)
                row_id = number(row.get(key_column), 64)
                if None not in (accident_id, row_id):
                    yield (path.split("/")[1], row_id), {**row, "num_acc": accident_id}

    vehicles = dict(read_keyed_rows("vehicules", "id_vehicule"))
    accidents = dict(read_keyed_rows("caracteristiques", "num_acc"))
    places = group_by_key(read_keyed_rows("lieux", "num_acc"))
    for (year, user_id), row in dict(read_keyed_rows("usagers", "id_usager")).items():
        join_key = year, row["num_acc"]
        vehicle = vehicles.get((year, number(row.get("id_vehicule"), 64)), {})
        category = (
            vehicle.get("catv", "") if vehicle.get("num_acc") == join_key[1] else ""
        )
        accident = accidents.get(join_key, {})
        speed_limits = {
            number(place.get("vma")) for place in places.get(join_key, [])
        } - {None}
        yield (
            *(
                year,
                user_id,
                join_key[1],
                number(row.get("catu")),
                number(row.get("grav")),
            ),
            number(category.strip(" ")),
            *(accident.get("dep") or None, number(accident.get("mois"))),
            max(speed_limits, default=None),
        )


@query(
    "station_id first_folder last_folder postal_code address town latitude longitude services"
)
def station_directory(data):
    files = [
        file
        for file in read_table_rows(data, "fuel_files")
        if DATE_PATTERN.fullmatch(file["folder"])
    ]
    history_by_station = group_by_key(
        (number(station.get("id"), 64), (file["folder"], station))
        for file in sorted(
            files, key=lambda f: (f["folder"], f["landed_at"], f["file_id"])
        )
        for station in (parse_xml(file["xml_text"]) or [[]])[0]
    )
    history_by_station.pop(None, None)
    for station_id, history in history_by_station.items():
        last_folder, latest = history[-1]
        texts = [
            latest.findtext(name, "").strip(" ") or None
            for name in ("adresse", "ville")
        ]
        cells = [latest.get(name, "") for name in ("latitude", "longitude")]
        lat, lon = (
            float(cell) / 1e5 if DECIMAL.fullmatch(cell) else math.inf for cell in cells
        )
        has_valid_coords = abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon)
        coords = (lat, lon) if has_valid_coords else (None, None)
        services = {
            (node.text or "").strip(" ") for node in latest.findall("services/service")
        }
        folders = history[0][0], last_folder
        yield station_id, *folders, latest.get("cp"), *texts, *coords, sorted(
            services - {""}
        )
