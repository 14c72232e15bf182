"""Boundary tests for queries, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from roadlake.plans.definitions import discover_queries
from tests.awkward import NOON
from tests.support import collect_sorted_tuples, write_tables

DAY = NOON.date()


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        return collect_sorted_tuples(
            discover_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def accident(
    accident_id: int, day: date = DAY, dep: str = "75", com: str | None = None
) -> tuple:
    return (
        accident_id,
        day.day,
        day.month,
        day.year,
        "12:00",
        1,
        dep,
        com,
        1,
        1,
        1,
        None,
        None,
        None,
    )


def accident_at(accident_id: int, lat: str, lon: str) -> tuple:
    return (*accident(accident_id)[:-2], lat, lon)


def vehicle(vehicle_id: int, accident_id: int, catv: str = "02") -> tuple:
    return (vehicle_id, accident_id, "A01", catv, 1, 1)


def station(
    station_id: int, day: date, *prices: str, cp: str = "75001", maj=NOON
) -> tuple:
    entries = [{"nom": "E10", "maj": maj, "valeur": price} for price in prices]
    return (station_id, day, cp, "R", None, "Brie", None, None, entries)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def alert(message_id: int, seconds: float, severity: int, delay: float = 0) -> tuple:
    payload = {
        "timestamp": NOON.timestamp() + seconds,
        "city": "Brie",
        "severity": severity,
    }
    return (message_id, 0, seconds_after_noon(seconds + delay), json.dumps(payload))


def test_price_is_valid_for_fourteen_days_and_not_retroactively(answer):
    days = [DAY + timedelta(offset) for offset in (-1, 0, 14, 15)]
    assert answer(
        "price_at_accident",
        "num_acc",
        "avg_fuel_price",
        accidents=[accident(i, day) for i, day in enumerate(days)],
        vehicles=[vehicle(i, i) for i in range(4)],
        fuel_stations=[station(1, DAY, "1.5", "1.9"), station(2, DAY, "2.5")],
    ) == [(0, None), (1, 2.0), (2, 2.0), (3, None)]


def test_price_becomes_stale_on_eighth_day(answer):
    ages = [timedelta(7, hours=12), timedelta(7, hours=12, microseconds=1)]
    stations = [
        station(i, DAY, str(i + 1), maj=NOON - age) for i, age in enumerate(ages)
    ]
    stations.append(station(2, DAY, "6", maj=None))
    assert answer("stale_fuel_prices", fuel_stations=stations) == [
        (DAY, "75", 1, 1, 1, 3.0, 1.0)
    ]


def test_outlier_must_strictly_exceed_both_thresholds(answer):
    prices = ["1.80"] * 5 + ["2.05", "2.051", "1.55", "1.549"]
    stations = [station(i, DAY, price) for i, price in enumerate(prices)]
    actual = answer("fuel_price_outliers", "price", "direction", fuel_stations=stations)
    assert actual == [(1.549, "low"), (2.051, "high")]


def test_missing_day_does_not_count_toward_or_end_outage(answer):
    days = [DAY + timedelta(offset) for offset in range(7)]
    prices_by_day = {0: [], 1: ["1.7"], 2: ["0"], 4: [], 5: ["1.8"], 6: []}
    stations = [
        station(1, days[offset], *prices) for offset, prices in prices_by_day.items()
    ]
    assert answer(
        "fuel_outage_spells", fuel_stations=[*stations, station(2, days[3], "2")]
    ) == [
        (1, "E10", days[2], days[4], 2, 1.7, days[5]),
        (1, "E10", days[6], days[6], 1, 1.8, None),
    ]


def test_spike_requires_twenty_readings_and_value_above_three_times_mean(answer):
    series = {
        "equal": [10] * 20 + [30],
        "above": [10] * 20 + [-999, 31],
        "new": [10] * 19 + [99],
    }
    readings = [
        (location, value) for location, values in series.items() for value in values
    ]
    sensors = [(i, *reading) for i, reading in enumerate(readings)]
    actual = answer("sensor_spikes", "location", "value", "baseline", sensors=sensors)
    assert actual == [("above", 31, 10.0)]


def test_motorcycle_pairs_are_symmetric_and_exclude_single_vehicle_accidents(answer):
    vehicles = [
        vehicle(1, 1),
        vehicle(2, 1, "2"),
        vehicle(3, 1, "x"),
        vehicle(4, 2),
        vehicle(1, 1),
    ]
    road_users = [(1, 1, 1, 1, 3, 1, 2000, 2), (2, 1, 2, 3, 2, 1, 2000, 0)]
    actual = answer("collision_partners", vehicles=vehicles, road_users=road_users)
    assert actual == [(2, -1, 2, 1, 1), (2, 2, 2, 1, 1)]


def test_follow_up_is_strictly_later_and_within_ten_minutes(answer):
    alerts = [alert(1, 0, 5), alert(2, 0, 1), alert(3, 600, 1), alert(4, 600.001, 5)]
    actual = answer(
        "alert_follow_ups", "message_id", "follow_ups", alert_messages=alerts
    )
    assert actual == [(1, 1), (4, 0)]


def test_window_closes_exactly_ten_minutes_after_end_time(answer):
    alerts = [alert(1, 0, 2), alert(2, 299, 5), alert(3, 300, 1), alert(4, 900, 1)]
    actual = answer("alert_closed_windows", alert_messages=alerts)
    assert actual == [("Brie", NOON - timedelta(minutes=10), 2, 3.5, 5)]


def test_rates_use_only_known_counts_from_same_year(answer):
    districts = [(1, 2023, "01", None, 50_000, -1), (2, 2023, " 1", None, None, 400)]
    districts += [districts[0], (3, 2022, "75", None, 0, 9)]
    assert answer(
        "accident_rates_per_fleet",
        accidents=[accident(1, dep="1"), accident(2)],
        vehicles=[vehicle(1, 1), vehicle(2, 1), vehicle(3, 2)],
        district_counts=districts,
    ) == [
        ("01", 2023, 1, 400, 50_000, 2.5, 2.0),
        ("75", 2022, 0, 9, 0, 0.0, None),
        ("75", 2023, 1, None, None, None, None),
    ]


def test_station_with_changed_postal_code_counts_once_per_commune(answer):
    stations = [
        station(1, DAY, "1", cp="1000"),
        station(1, DAY + timedelta(1), "2", cp="01001"),
    ]
    postal_commune_pairs = [
        ("01000", "a"),
        ("1000", "a"),
        ("01001", "a"),
        ("01001", "b"),
    ]
    assert answer(
        "commune_price_panel",
        *("commune", "accidents", "stations", "avg_fuel_price"),
        accidents=[accident(1, com="c")],
        vehicles=[vehicle(1, 1)],
        fuel_stations=[*stations, station(2, DAY, "6", cp="01001")],
        postal_rounds=[(i, *pair, None) for i, pair in enumerate(postal_commune_pairs)],
    ) == [("a", 0, 2, 3.0), ("b", 0, 2, 4.0), ("c", 1, 0, None)]


def test_period_ends_on_price_change_but_not_on_gap_or_format_change(answer):
    days = [DAY + timedelta(offset) for offset in range(5)]
    prices_by_day = [["1.5"], [], ["1.50", "1.9"], ["1.6"], ["1.5"]]
    stations = [station(1, day, *prices) for day, prices in zip(days, prices_by_day)]
    assert answer("station_price_periods", fuel_stations=stations) == [
        (1, "E10", days[0], days[3], 1.5, 2, False),
        (1, "E10", days[3], days[4], 1.6, 1, False),
        (1, "E10", days[4], None, 1.5, 1, True),
    ]


def test_mean_price_change_includes_only_changed_prices(answer):
    next_snapshot_day = DAY + timedelta(9)
    price_pairs = [
        ("1.5", "1.50"),
        ("1.5", "2"),
        ("1.5", "1.25"),
        ("1.5", "0"),
        ("abc", "1.5"),
    ]
    stations = [
        station(i, day, price)
        for i, prices in enumerate(price_pairs)
        for day, price in zip((DAY, next_snapshot_day), prices)
    ]
    actual = answer("fuel_snapshot_changes", fuel_stations=stations)
    assert actual == [(next_snapshot_day, "E10", DAY, 1, 1, 1, 1, 1, 0.375)]


def test_upsert_of_older_price_only_updates_last_seen(answer):
    days = [DAY + timedelta(offset) for offset in range(3)]
    stations = [
        station(1, days[0], "1.2"),
        station(1, days[1], "1.8", "1.7"),
        station(1, days[2], "1.1", maj=seconds_after_noon(-1e-6)),
    ]
    actual = answer("station_price_upsert", fuel_stations=stations)
    assert actual == [(1, "E10", 1.7, NOON, days[0], days[2])]


def test_cheapest_stations_breaks_ties_by_lowest_id_and_averages_all_stations(answer):
    prices_by_station = {10: ["2"], 9: ["2.0"], 3: ["1", "1.5"], 4: ["1.5"], 5: ["6"]}
    stations = [
        station(station_id, DAY, *prices)
        for station_id, prices in prices_by_station.items()
    ]
    columns = "price_rank", "station_id", "department_avg_price"
    actual = answer("cheapest_stations", *columns, fuel_stations=stations)
    assert actual == [(1, 3, 2.5), (2, 4, 2.5), (3, 9, 2.5)]


def test_lineage_links_by_position_and_address_but_not_zero_coordinates_or_stripped_accents(
    answer,
):
    locations = [("a", 48.0), (" Allée", 48.0), ("ALLÉE ", 0.0), ("allee", 0.0)]
    stations = [
        (i, DAY + timedelta(i), "75001", "R", address, "Brie", degrees, degrees, [])
        for i, (address, degrees) in enumerate(locations)
    ]
    shared_site = (0, 3, DAY, DAY + timedelta(2))
    unmatched_row = (3, 3, 1, DAY + timedelta(3), DAY + timedelta(3))
    actual = answer("station_lineage", fuel_stations=stations)
    assert actual == [
        (0, *shared_site),
        (1, *shared_site),
        (2, *shared_site),
        unmatched_row,
    ]


def test_surge_must_exceed_three_times_mean_of_previous_24_hours(answer):
    counts_by_hour = {-24: 40, 0: 5, 1: 5, 2: 4}
    hours = [hour for hour, count in counts_by_hour.items() for _ in range(count)]
    alerts = [alert(i, 3600 * hour, 1) for i, hour in enumerate(hours)]
    assert answer("alert_surges", alert_messages=alerts) == [
        ("Brie", seconds_after_noon(-24 * 3600), 40, 0.0),
        ("Brie", seconds_after_noon(3600), 5, 5 / 24),
    ]


def test_late_alert_merges_sessions_across_gaps_of_exactly_ten_minutes(answer):
    alerts = [
        alert(1, 0, 1),
        alert(2, 1200, 2),
        alert(3, 1800.001, 5),
        alert(4, 600, 3, delay=9e4),
    ]
    assert answer("alert_incident_sessions", alert_messages=alerts) == [
        ("Brie", NOON, seconds_after_noon(1200), 3, 3),
        ("Brie", seconds_after_noon(1800.001), seconds_after_noon(1800.001), 1, 5),
    ]


def test_escalation_spans_at_most_fifteen_minutes_and_uses_max_severity_per_timestamp(
    answer,
):
    events = [(0, 1), (0, 2), (100, 3), (900, 4), (1000.001, 5)]
    alerts = [alert(i, *event) for i, event in enumerate(events)]
    actual = answer("alert_escalations", alert_messages=alerts)
    assert actual == [("Brie", NOON, seconds_after_noon(900), 2, 4)]


def test_lateness_is_measured_from_max_event_time_of_earlier_arrivals(answer):
    alerts = [
        alert(1, 700, 1, delay=-1),
        alert(2, 100, 1, delay=600),
        alert(3, 99, 1, delay=602),
    ]
    actual = answer(
        "alert_lateness_audit", alert_messages=[*alerts, alert(4, 700, 1, delay=2)]
    )
    assert actual == [(0, DAY, 4, 2, 1, 1, 601_000_000)]


def test_percentiles_are_exact_and_null_location_is_distinct_from_empty_string(answer):
    int_max = 2**31 - 1
    readings = [
        *(("a", value) for value in range(20, 0, -1)),
        ("a", None),
        (None, None),
    ]
    readings += [("", int_max), ("", int_max - 1)]
    sensors = [(i, *reading) for i, reading in enumerate(readings)]
    assert answer("sensor_location_stats", sensors=sensors) == [
        (None, 1, 1, None, None, None, None, None, None),
        (
            "",
            2,
            0,
            int_max - 1,
            int_max,
            int_max - 0.5,
            int_max - 0.5,
            int_max,
            int_max - 1,
        ),
        ("a", 21, 1, 1, 20, 10.5, 10.5, 19, 1),
    ]


def test_department_share_denominator_includes_communes_outside_top_five(answer):
    actual = answer(
        "top_accident_communes",
        *("commune_rank", "commune", "department_share"),
        accidents=[accident(i, com=com) for i, com in enumerate([*"ggfedcba", None])],
        vehicles=[vehicle(i, i) for i in range(9)],
    )
    assert actual == [
        (1, "g", 0.25),
        *((rank, com, 0.125) for rank, com in enumerate("abcd", 2)),
    ]


def test_unusual_flag_requires_four_weeks_of_history(answer):
    days = [date(2023, 1, 1), *[date(2023, 1, 28)] * 6, *[date(2023, 1, 29)] * 3]
    actual = answer(
        "accident_daily_trend",
        *("accident_day", "avg_7d", "avg_previous_28d", "unusual"),
        accidents=[accident(i, day) for i, day in enumerate(days)],
        vehicles=[vehicle(i, i) for i in range(len(days))],
    )
    assert len(actual) == 365 and actual[1] == (date(2023, 1, 2), 0.5, None, False)
    assert actual[27:29] == [
        (days[1], 6 / 7, None, False),
        (days[-1], 9 / 7, 0.25, True),
    ]
