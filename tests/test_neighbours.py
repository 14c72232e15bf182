"""Tests for the station nearest-neighbour search: results, join size and shuffle volume.

All station data is synthetic.
"""

from random import Random

import pytest

from roadlake.operators import joins
from roadlake.plans.definitions import get_duckdb_sql
from roadlake.plans.fuel.stations import station_neighbour_prices
from tests.awkward import NOON
from tests.llm.work import measure_query_metrics
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(autouse=True)
def nothing_is_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def station(
    station_id: int, lat: float | None, lon: float | None, price="1.8", fuel="E10"
) -> tuple:
    prices = [{"nom": fuel, "maj": NOON, "valeur": price}]
    return (station_id, NOON.date(), "75001", "R", None, "Brie", lat, lon, prices)


def generate_positions(*areas: tuple[int, float, float, float]) -> list[tuple]:
    """Generate random (id, lat, lon) tuples.

    Each area is (point count, centre latitude, centre longitude, maximum offset in degrees).
    """
    uniform = Random(11).uniform
    positions = [
        (
            lat + uniform(-spread, spread),
            (lon + uniform(-spread, spread) + 180) % 360 - 180,
        )
        for count, lat, lon, spread in areas
        for _ in range(count)
    ]
    return [(station_id, *position) for station_id, position in enumerate(positions)]


def write_stations(output_dir, positions: list[tuple]) -> str:
    rows = [
        station(station_id, lat, lon, f"1.{station_id:04}")
        for station_id, lat, lon in positions
    ]
    return write_tables(output_dir, fuel_stations=rows)


def test_neighbour_join_produces_few_candidates_per_quote(spark, tmp_path):
    data_dir = write_stations(tmp_path, generate_positions((1200, 47, 3, 0.25)))
    result_df = station_neighbour_prices(spark, data_dir)
    assert measure_query_metrics(result_df)["joined_rows"] < 15 * 1200
    assert_same_rows(
        result_df, run_sql(get_duckdb_sql(station_neighbour_prices), data_dir)
    )


def test_dense_area_does_not_inflate_shuffle_for_other_stations(spark, tmp_path):
    def measure_shuffle_bytes(name: str, *areas: tuple) -> int:
        data_dir = write_stations(tmp_path / name, generate_positions(*areas))
        result_df = station_neighbour_prices(spark, data_dir)
        metrics = measure_query_metrics(result_df)
        assert_same_rows(
            result_df, run_sql(get_duckdb_sql(station_neighbour_prices), data_dir)
        )
        return metrics["shuffled_bytes"]

    sparse_area = (1200, 47, 3, 0.25)
    dense_area = (600, 48.85, 2.35, 0.002)
    baseline_bytes = measure_shuffle_bytes(
        "country", sparse_area
    ) + measure_shuffle_bytes("spot", dense_area)
    assert measure_shuffle_bytes("both", sparse_area, dense_area) < 1.2 * baseline_bytes


def test_duplicates_other_fuels_and_invalid_rows_do_not_end_search_early(
    spark, tmp_path
):
    rows = [station(1, 47, 3, "2")] * 7 + [
        station(2, 47.08, 3, "1"),
        station(3, 48, 3, "3"),
    ]
    rows += [station(i, 47, 3, str(i), "SP98") for i in range(10, 18)]
    rows += [
        station(20, 47, 3, None),
        station(21, 47, 3, ""),
        station(22, 47, 3, fuel=None),
    ]
    rows += [station(23, None, 3), station(24, 0, 0), station(25, float("nan"), 3)]
    assert collect_sorted_tuples(
        station_neighbour_prices(spark, write_tables(tmp_path, fuel_stations=rows))
    ) == [
        (1, "E10", 2, 1, 1, 1),
        (2, "E10", 1, 1, 0, 2),
        (3, "E10", 3, 0, 0, None),
        *[(i, "SP98", i, 5, i - 10, (75 - i) / 5) for i in range(10, 16)],
        *[(i, "SP98", i, 5, 5, 12) for i in (16, 17)],
    ]
