"""Small raw tables of edge cases: nulls, duplicates, ties, skewed keys and boundary values.

All data is synthetic, and the malformed files and messages are intentional.
"""

import csv
import io
import json
import warnings
import zipfile
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from random import Random
from xml.sax.saxutils import quoteattr

from roadlake.layout import PRICE_FILE

NOON = datetime(2023, 12, 20, 12, tzinfo=UTC)
TOWNS = ["Élan", "ÉLAN ", "Brie", " brie", "Cour", "Dour"]
POSTAL_CODES = ["75001"] * 4 + [
    "01000",
    "1000",
    "13005",
    "20000",
    "97100",
    "33",
    "7",
    "",
    None,
]
CATEGORIES = ["02", "2", " 33", "30", "034", "31", "32 "]
CATEGORIES += ["07", "7", "-1", "x", "+2", "2.0", "", None]
FUELS = ["Gazole", "Gazole", "E10", "E10", "SP98", "e10", "", None]
VALID_PRICES = [
    "1.849",
    "1.85",
    "1.850",
    "1.7",
    "2",
    "2.1",
    "1.6",
    "18.49",
    "0.5",
    "4",
    "0",
    "-1.5",
]
INVALID_PRICES = ["abc", "1,849", "NaN", " 1.8", "1e0", "1.", ".5", "+1", "1.8\n"]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = Random(seed)
    return {
        **_accident_tables(rng),
        "fuel_files": _fuel_files(rng) + _station_detail_files(Random(seed)),
        "fuel_stations": _fuel_stations(rng),
        "catalogue_answers": _catalogue_responses(rng),
        "sensors": _sensors(rng),
        "alert_messages": _alert_messages(rng),
        "alert_outbox": _alert_outbox(rng),
        "raw_files": _raw_files(rng) + _person_raw_files(rng),
        "district_counts": _district_counts(rng),
        "postal_rounds": _postal_directory(rng),
    }


def make_zip(*members: tuple[str, bytes]) -> bytes:
    """Build an uncompressed zip archive, allowing duplicate member names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def make_price_file(*stations: tuple[str, str]) -> str:
    """Build feed XML with one station per (postal code, price) pair."""
    body = "".join(
        f'<pdv cp="{cp}"><prix valeur="{price}"/></pdv>' for cp, price in stations
    )
    return f"<pdv_liste>{body}</pdv_liste>"


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _accident_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def make_coordinates() -> tuple:
        if rng.random() < 0.75:
            return (
                f"4,{rng.randrange(340, 365)}",
                f"{rng.randrange(-12, 12) / 1000:.3f}",
            )
        edge_cases = [
            " 4.35 ",
            "0",
            "0,0",
            "90",
            "-90,0",
            "90,1",
            "N/C",
            "435",
            "4 ,3",
            "",
            None,
        ]
        return pick(edge_cases), pick(
            ["0", "-0,0", "180", "-180", "179,999", "180,1", "0,001", None]
        )

    accidents = [
        (
            accident_id,
            *pick(
                [(20, 12, 2023)] * 2
                + [(30, 2, 2023), (None, 1, 2023), (1, 13, 2023), (3, 1, 0)]
                + [(rng.randint(1, 28), rng.randint(1, 4), 2023)] * 5
                + [(31, 12, 2022), (5, None, None)]
            ),
            pick(
                [
                    "12:00",
                    "12:30",
                    "11:30",
                    "12:07",
                    "0745",
                    "23:59",
                    "24:00",
                    "7:45",
                    "",
                    None,
                ]
            ),
            pick([1, 1, 1, 2, 3, 5, -1, 99, None]),
            pick(
                ["75"] * 5
                + ["01", "01", "13", "33", "1", "2A", "2a ", "971", "", 'a;"\n', None]
            ),
            pick(["a", "b", "c", "d", "e", "f", "g", "", None]),
            pick([1, 2, 2, None]),
            pick([1, 1, 1, 2, 9, -1, 99, None]),
            pick([1, 3, -1, None]),
            pick(["Rue É", " rue é ", "rue  é", 'a"\\', " ", "", None]),
            *make_coordinates(),
        )
        for accident_id in range(1, 241)
    ]
    vehicles = [(1, 1, "A01", "33", 1, 1)] + [
        (
            vehicle_id,
            pick([2, *rng.choices(range(1, 250), k=9)]),
            "A01",
            pick(CATEGORIES),
        )
        + (pick([1, 2, -1, None]), pick([1, 10, 2, None]))
        for vehicle_id in range(2, 420)
    ]
    users = [
        (
            user_id,
            *pick(
                [vehicle[1::-1]] * 6
                + [(vehicle[1], None), (999, vehicle[0]), (3, 9999)]
            ),
        )
        + (pick([1, 1, 2, 3, None]), pick([1, 2, 3, 4, -1, None]), pick([1, 2, None]))
        + (pick([2024, 2023, 2006, 2005, 1998, 1978, 1958, 1913, 1900, None]),)
        + (pick([0, 1, 2, 2, -1, None]),)
        for user_id, vehicle in enumerate(rng.choices(vehicles, k=450))
    ]
    places = [
        (
            rng.randint(1, 250),
            pick([1, 3, -1, None]),
            pick(["D1", " d1", "n2", " ", "", None]),
        )
        + (
            pick([0, 1, 2, 3, 5, 8, -1, 2**31 - 1, None]),
            pick([1, None]),
            pick([50, 500, None]),
        )
        for _ in range(330)
    ]
    by_table = dict(
        accidents=accidents, vehicles=vehicles, road_users=users, road_places=places
    )
    return {name: _with_duplicates(rng, rows) for name, rows in by_table.items()}


def _feed_xml(rng: Random, encoding: str = "UTF-8") -> str:
    pick = rng.choice

    def make_element(name: str, body: str = "", **attributes: str | None) -> str:
        attr_text = "".join(
            f" {k}={quoteattr(v)}" for k, v in attributes.items() if v is not None
        )
        return (
            f"<{name}{attr_text}>{body}</{name}>" if body else f"<{name}{attr_text}/>"
        )

    def make_price() -> str:
        value = pick(
            INVALID_PRICES if rng.random() < 0.01 else [*VALID_PRICES, "", None]
        )
        element = make_element("prix", nom=pick(FUELS), valeur=value)
        commented_out = f"<!-- {make_element('prix', valeur='9')} -->"
        return pick([element] * 8 + [make_element("services", element), commented_out])

    def make_station() -> str:
        body = pick(["", "<ville>É &amp; <![CDATA[<b>]]></ville>", "\n  "])
        body += "".join(make_price() for _ in range(rng.randrange(4)))
        station_id = pick(["007", "8", None])
        cp = pick([*POSTAL_CODES, " 5", "é1"])
        element = make_element("pdv", body, id=station_id, cp=cp)
        return pick([element] * 9 + [make_element("groupe", element)])

    stations = "".join(make_station() for _ in range(rng.randrange(12)))
    text = f'<?xml version="1.0" encoding="{encoding}"?>\n{make_element("pdv_liste", stations)}'
    malformed = [
        text[: rng.randrange(len(text))],
        text.removesuffix("</pdv_liste>"),
        text + pick(["x", "<pdv_liste/>", "</pdv_liste>", "<!-- open", text]),
        text.replace("&amp;", "&"),
    ]
    return pick([text, text + "\n<!-- </end> -->\n"] * 6 + malformed)


def _fuel_files(rng: Random) -> list[tuple]:
    folders = ["2024-01-08"] * 4 + ["2024-01-05"] * 2
    folders += ["2023-99-99", "2024-01-09.bak", "a/b=%", ""]
    texts = [_feed_xml(rng) for _ in range(45)] + [
        None,
        "",
        " ",
        "<pdv_liste/>",
        "<a></a>",
    ]
    return [
        (file_id, rng.choice(folders), NOON + timedelta(days=rng.randrange(9)), text)
        for file_id, text in enumerate(texts)
    ]


def _fuel_stations(rng: Random) -> list[tuple]:
    pick = rng.choice
    days = [
        date(2023, 1, 2) + timedelta(offset)
        for offset in (0, 1, 8, 27, 28, 45, 60, 61, 75, 90, 99)
    ]

    def make_prices(day: date) -> list | None:
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        ages = [timedelta(0), timedelta(-1), timedelta(7), timedelta(7, microseconds=1)]
        entries = [
            {
                "nom": pick(FUELS),
                "maj": pick(
                    [midnight - age for age in ages] + [NOON - timedelta(400), None]
                ),
                "valeur": pick(
                    VALID_PRICES[:3] * 9
                    + VALID_PRICES * 2
                    + INVALID_PRICES
                    + ["", None]
                ),
            }
            for _ in range(rng.randrange(6))
        ]
        return pick([entries] * 9 + [entries + [None], None])

    rows = []
    for station_id in range(1, 46):
        nearby = (4.3 + rng.randrange(40) / 400, rng.randrange(-30, 30) / 500)
        edge_cases = [(0.0, 0.0), (None, 1.0), (float("nan"), 1.0)]
        edge_cases += [(90.0, 5.0), (4.35, -179.99), (91.0, 0.0)]
        coordinates = pick([nearby] * 10 + [(4.35, 0.0), (4.35, -0.0)] * 2 + edge_cases)
        address = pick([f"{station_id} rue É"] * 4 + [" RUE É", "rue é", " ", None])
        cp = pick(POSTAL_CODES)
        rows += [
            (
                station_id,
                day,
                pick([cp] * 9 + ["13005"]),
                "R",
                address,
                pick([*TOWNS[:5], "", None]),
            )
            + (*coordinates, make_prices(day))
            for day in days
            if rng.random() < 0.85
        ]
    return _with_duplicates(rng, rows) + [(99, date(2023, 2, 20), *[None] * 7)]


def _catalogue_responses(rng: Random) -> list[tuple]:
    pick = rng.choice
    titles = [
        "CARAC 2023",
        "Lieux-2023",
        "véhicules 2023",
        "veh carac",
        "usagers 2023",
        "x",
        None,
    ]
    urls = [
        "u/veh-2023.csv",
        "u/VEH-2023.CSV",
        "u/usager",
        "u/2023.csv",
        "u/2022",
        None,
    ]

    def make_resource() -> dict | None:
        fields = {
            "title": pick(titles),
            "url": pick(urls),
            "format": pick(["CSV", "zip", None]),
        }
        return pick([fields] * 9 + [{"title": fields["title"], "size": [1]}, None])

    def make_body() -> str | None:
        resources = [make_resource() for _ in range(rng.randrange(25))]
        text = json.dumps({"id": "d", "resources": resources})
        invalid = [
            text[:-1],
            text + "}",
            text + ",1",
            f"[{text}]",
            "{'id': 1}",
            "null",
            "",
            None,
        ]
        return pick([text] * 12 + [f" {text}\n", "{}", '{"resources": null}'] + invalid)

    return [
        (
            response_id,
            pick("abcdefgh"),
            NOON + timedelta(pick([0, 1])),
            pick([200] * 6 + [500]),
            make_body(),
        )
        for response_id in range(60)
    ]


LOCATIONS = [
    "a,b",
    'say "x"',
    " pad ",
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "é\\",
    '"',
    "#",
    "",
    None,
]


def _sensors(rng: Random) -> list[tuple]:
    values = [10] * 30 + [30, 31, 9, 0, 500, -999, None]
    rows = [
        (i * 3, rng.choice(["hot"] * 9 + [""] * 3 + LOCATIONS), rng.choice(values))
        for i in range(-3, 500)
    ]
    int_max = 2**31 - 1
    return rows + [
        (2**40, "hot", int_max),
        (1, "max", int_max),
        (4, "max", int_max),
        (2, "-", None),
    ]


def _alert_messages(rng: Random) -> list[tuple]:
    pick = rng.choice
    rows = []
    for message_id in range(500):
        # Jitter whole minutes by a microsecond so alerts fall on both sides of every boundary.
        minutes = pick(
            [rng.randrange(-60, 90, 5), rng.randrange(40), rng.randrange(3000)]
        )
        event_time = NOON + timedelta(
            minutes=minutes, microseconds=pick([0, 0, 0, 1, -1])
        )
        seconds = event_time.timestamp()
        edge_case_times = [int(seconds), seconds * 1000, 0, 4e9, -1, "5", True]
        fields = {
            "timestamp": pick([seconds] * 40 + edge_case_times),
            "city": pick(TOWNS * 3 + ["Élan"] * 20 + [" ", "", 7, ["Élan"], None]),
            "alert": pick(["Accident Reported"] * 5 + ["", None]),
            "severity": pick(
                [1, 2, 3, 4, 5] * 9 + [0, 9, 2.5, 3.0, "3", True, 2**40, None]
            ),
            "extra": {"city": "elsewhere"},
        }
        fields.pop(pick([*fields, *["extra"] * 40]))
        text = json.dumps(fields, ensure_ascii=pick([True, False]))
        invalid = [
            text[:-1],
            text + "}",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            "7",
            "",
            None,
        ]
        payload = pick([text] * 70 + [f" {text}\n", text.replace('"', "'")] + invalid)
        delay = pick([timedelta(minutes=m) for m in (0, 0, 1, 10, 11, -1, 3000)])
        rows.append((message_id, pick([0, 0, 1, 2]), event_time + delay, payload))
    duplicates = [
        (1000 + index, *row[1:]) for index, row in enumerate(rng.choices(rows, k=60))
    ]
    return (
        duplicates
        + rows
        + [(-1, 0, NOON, '{"timestamp":1.7030736e9,"city":"Cour","severity":5}')]
    )


def _alert_outbox(rng: Random) -> list[tuple]:
    times = [
        NOON,
        NOON + timedelta(microseconds=1),
        NOON - timedelta(30000, microseconds=7),
        None,
    ]
    times += [datetime(1970, 1, 1, tzinfo=UTC)]
    times += [datetime(2400, 1, 1, microsecond=999999, tzinfo=UTC)]
    return [
        (
            alert_id,
            *map(rng.choice, (times, LOCATIONS + ["\t"], [1, 5, 3, 0, 99, None])),
        )
        for alert_id in range(120)
    ]


def _csv_file(
    rng: Random, header: list[str], rows: list[list], separator: str
) -> bytes:
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    rows = [rng.choice([row] * 15 + [row[:-1], row + ["x"], []]) for row in rows]
    csv.writer(
        buffer, delimiter=separator, lineterminator=line_ending, quoting=quoting
    ).writerows([header, *rows])
    return buffer.getvalue().removesuffix(rng.choice([line_ending, ""])).encode()


def _accident_csv_file(
    rng: Random,
    year: int | str,
    cells: dict[str, list],
    accidents: range = range(232, 252),
) -> bytes:
    keys = [str(accident_id) for accident_id in accidents] + ["", "x", " 5", "9" * 20]
    key_column = rng.choice(
        ["Num_Acc", "NUM_ACC"] + ["Accident_Id"] * 2 * (year == 2022)
    )
    cells = {key_column: keys, **cells}
    header = [name for name in cells if name != "lum" or rng.random() < 0.7]
    rng.shuffle(header)
    rows = [
        [rng.choice(cells[name]) for name in header] for _ in range(rng.randrange(30))
    ]
    return rng.choice([b"", b"\xef\xbb\xbf"]) + _csv_file(rng, header, rows, ";")


def _raw_files(rng: Random) -> list[tuple]:
    pick = rng.choice
    characteristics = {
        "dep": ["75", "75", "01", "13", "2A", ""],
        "mois": ["1", "12", "-1", ""] * 3 + ["3000000000"],
        "lum": ["1", "05"],
        "ATM": ["1", "2", ""] * 3 + ["n/c", " 1"],
        "adr": ['a;"b"', '"', " é ", ""],
        "lat": ["1.5", "2", ""],
        "void": [""],
    }
    vehicles = {"catv": ["02", " 33", "7", ""]}
    sensor_cells = (
        [*range(0, 60, 2), "", "x"],
        ["hot"] * 9 + LOCATIONS,
        [10, 10, "", 2**31],
    )
    files = {}
    for batch in range(6):
        for year in (2022, 2023):
            folder = f"gouv_accidents/{year}/lot-{batch}"
            files[f"{folder}/caracteristiques.csv"] = _accident_csv_file(
                rng, year, characteristics
            )
            files[f"{folder}/vehicules.csv"] = _accident_csv_file(rng, year, vehicles)
        for day in ("2024-01-10", "2024-01-11", "old_copy"):
            member = PRICE_FILE, _feed_xml(rng, "ISO-8859-1").encode("latin-1")
            files[f"gouv_fuel/{day}/lot-{batch}/data.zip"] = make_zip(
                (PRICE_FILE, b"older"), member
            )
        readings = [[pick(choices) for choices in sensor_cells] for _ in range(25)]
        files[f"sensors/lot-{batch}/sensor_data.csv"] = _csv_file(
            rng, ["id", "location", "value"], readings, ","
        )
    valid_zip = make_zip(
        (PRICE_FILE, make_price_file(("75", "9")).encode()),
        ("note.txt", b"checksummed"),
    )
    names = ["../up", "/root", "a/../b", "dir/", "dir/é ..x", "empty"]
    edge_case_members = [(name, name[5:].encode()) for name in names]
    files |= {
        "gouv_accidents/2023/empty/caracteristiques.csv": b"",
        "gouv_accidents/2023/bare/caracteristiques.csv": b"Num_Acc;only_here",
        "gouv_accidents/2023/too/deep/caracteristiques.csv": b"Num_Acc;dep\n240;99\n",
        "gouv_fuel/2024-01-11/cut/data.zip": valid_zip[:-9],
        "gouv_fuel/2024-01-11/flipped/data.zip": valid_zip.replace(
            b"checksummed", b"CHECKSUMMED"
        ),
        "gouv_fuel/2024-01-11/page/data.zip": b"<html>503</html>",
        "gouv_fuel/2024-01-11/odd/data.zip": make_zip(*edge_case_members),
        "gouv_fuel/none.zip": make_zip(),
        "notes/_SUCCESS": b"",
        "notes/.keep": b"",
        "notes/a/b é%20.gz": b"\x00\xff",
        "notes/a\\b é%20.gz": b"same",
        "notes\\a\\b é%20.gz": b"same",
        "top": b"same",
    }
    return [
        (path, NOON + timedelta(rng.randrange(3)), data) for path, data in files.items()
    ]


def _station_detail_files(rng: Random) -> list[tuple]:
    """Generate feed files with station addresses, coordinates and services, but no prices."""
    pick = rng.choice
    texts = [
        "Rue É",
        " b &amp; <![CDATA[<c>]]> ",
        "007",
        "x<!-- y -->z",
        " ",
        "",
        'CP="1"',
    ]
    coordinates = ["4885000", "-235000.5", "0", "9000001", "18000000", "4,8", "", None]

    def make_elements(name: str, make_content: Callable[[], str]) -> str:
        start_tags = [name, name, f"{name} a='1'"]
        count = rng.randrange(3)
        return "".join(
            f"<{pick(start_tags)}>{make_content()}</{name}>" for _ in range(count)
        )

    def make_station() -> str:
        attributes = {
            "id": pick([*map(str, range(40)), "007", "-3", "x", "9" * 20, "", None]),
            "cp": pick(["7", "", None]),
            "latitude": pick(coordinates),
            "longitude": pick(coordinates),
        }
        attr_text = "".join(
            f' {k}="{v}"' for k, v in attributes.items() if v is not None
        )
        body = make_elements("ville", lambda: pick(texts)) + make_elements(
            "adresse", lambda: pick(texts)
        )
        body += make_elements(
            "services",
            lambda: make_elements("service", lambda: pick(texts)) + pick(" \n"),
        )
        return f"<pdv{attr_text}>{pick(['', '<Ville>no</Ville><service>no</service>'])}{body}</pdv>"

    return [
        (
            100 + i,
            pick(["2023-01-01", "2023-01-02", "old"]),
            NOON + timedelta(pick([0, 1])),
        )
        + (f"<pdv_liste>{''.join(make_station() for _ in range(15))}</pdv_liste>",)
        for i in range(8)
    ]


def _person_raw_files(rng: Random) -> list[tuple]:
    vehicle_ids = [*map(str, range(6)), "x", ""]
    cells = {
        "usagers": {
            "id_usager": [*map(str, range(60)), "01", "x", ""],
            "id_vehicule": vehicle_ids,
            "catu": ["1", "3", ""],
            "GRAV": ["2", "-1", "n/c"],
        },
        "vehicules": {"id_vehicule": vehicle_ids, "catv": ["02", " 33", "x", ""]},
        "caracteristiques": {"dep": ["75", " 1", ""], "mois": ["1", "x"]},
        "lieux": {"vma": ["50", "110", "-1", "x", ""]},
    }
    return [
        (
            f"gouv_accidents/{year}/lot-{batch}/{name}.csv",
            NOON + timedelta(rng.randrange(2)),
        )
        + (_accident_csv_file(rng, year, columns, accidents=range(232, 235)),)
        for year in (2020, 2021, "Next=Year")
        for batch in range(3)
        for name, columns in cells.items()
    ]


def _district_counts(rng: Random) -> list[tuple]:
    pick = rng.choice
    departments = ["75", "75", "1", "01", " 2a", "48", "971", " ", "", None]
    counts = [0, 0, -1, None, 700, 2**31 - 1]
    rows = [
        (
            district,
            year,
            pick(departments),
            pick(["a", None]),
            pick(counts),
            pick(counts),
        )
        for district in range(18)
        for year in (2022, 2023)
    ]
    return _with_duplicates(rng, rows)


def _postal_directory(rng: Random) -> list[tuple]:
    communes = ["a", "a", "b", "c", "unvisited", "", None]
    return [
        (n, rng.choice(POSTAL_CODES), rng.choice(communes), None) for n in range(60)
    ]
