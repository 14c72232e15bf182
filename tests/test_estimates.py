"""Check sketch, sampling, model and file layout queries against exact reference results."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from roadlake.plans.accidents import summaries
from roadlake.plans.definitions import (
    get_duckdb_sql,
    discover_queries,
    prepend_shared_ctes,
)
from roadlake.plans.models import forecast
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_table_rows,
    write_tables,
)

CHECKS = {}

PLAUSIBLE_QUOTES_SQL = """
SELECT *, lag(price) OVER (PARTITION BY station_id, fuel ORDER BY snapshot_day) AS last_price,
       avg(price) OVER (PARTITION BY snapshot_day, fuel) AS market_price
FROM station_quotes WHERE price BETWEEN 0.5 AND 4
"""


def check(function):
    """Register a function as the check for the query with the same name."""
    CHECKS[function.__name__] = function
    return function


def exact(sql, data_dir):
    return run_sql(prepend_shared_ctes(sql), data_dir)


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_counts_within_tolerance(rows, expected, estimate_col):
    """Assert that at least 95% of estimates are within max(2, 5%) and all within max(3, 15%)."""
    assert_same_rows(
        drop_columns(rows, estimate_col), drop_columns(expected, estimate_col)
    )
    exact_counts = {tuple(row.values())[:-1]: row[estimate_col] for row in expected}
    pairs = [
        (row[estimate_col], exact_counts[tuple(row.values())[:-1]]) for row in rows
    ]
    assert all(
        abs(estimate - count) <= max(3, 0.15 * count) for estimate, count in pairs
    )
    num_close = sum(
        abs(estimate - count) <= max(2, 0.05 * count) for estimate, count in pairs
    )
    assert num_close >= 0.95 * len(pairs)


def compute_cluster_metrics(points, labels, max_clusters):
    """Validate the cluster labels and return the centroids and an array of quality metrics.

    The metrics are the number of points assigned to their nearest centroid, the within-cluster
    sum of squares and the total sum of squares.
    """
    k = min(max_clusters, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(1, k + 1))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, k + 1)]
    )
    assert (np.diff(centroids[:, 0]) >= -1e-9).all()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(points)), labels - 1]
    num_stable = (sq_errors <= sq_distances.min(axis=1) + 1e-12).sum()
    return centroids, np.array(
        [num_stable, sq_errors.sum(), ((points - points.mean(axis=0)) ** 2).sum()]
    )


@check
def compact_alert_history(rows, data_dir, realistic):
    ingested = run_sql(
        get_duckdb_sql(discover_queries()["alert_ingest_stream"]), data_dir
    )
    valid_alerts = drop_columns(
        [row for row in ingested if row["status"] == "ok"], "status"
    )
    assert_same_rows(drop_columns(rows, "alert_day", "data_file"), valid_alerts)
    assert all(row["alert_day"] == row["event_time"].date() for row in rows)
    file_days = {(row["data_file"], row["alert_day"]) for row in rows}
    assert len(file_days) == len(dict(file_days)) == len({day for _, day in file_days})


@check
def deliver_search_indexes(rows, data_dir, realistic):
    accidents = run_sql(
        get_duckdb_sql(discover_queries()["accident_search_documents"]), data_dir
    )
    indexes = {
        "departments": (
            "department",
            brute_force.QUERIES["index_risk_documents"](data_dir),
        ),
        "accidents": ("num_acc", accidents),
    }
    for index_name, (id_field, expected) in indexes.items():
        index_rows = [row for row in rows if row["index_name"] == index_name]
        parsed_rows = [(row, json.loads(row["document"])) for row in index_rows]
        for row, document in parsed_rows:
            assert row["document_id"] == str(document[id_field])
            assert row["department"] == document["department"]
            if "avg_fuel_price" in document:
                document["avg_fuel_price"] = float(
                    np.float32(document["avg_fuel_price"])
                )
        assert_same_rows([document for _, document in parsed_rows], expected)


@check
def approx_distinct_accidents(rows, data_dir, realistic):
    sql = """
        SELECT ['month', 'department', '', 'all'][grouping(dep, mois) + 1] AS grain,
               dep AS department, mois AS month, count(*) AS total_accidents,
               count(DISTINCT num_acc) AS approx_accidents
        FROM accident_pairs GROUP BY ROLLUP (dep, mois) HAVING count(*) > 0"""
    assert_counts_within_tolerance(rows, exact(sql, data_dir), "approx_accidents")


@check
def approx_active_stations(rows, data_dir, realistic):
    sql = """
        SELECT DISTINCT department, snapshot_day,
               count(*) OVER (PARTITION BY department, snapshot_day) AS stations_today,
               count(DISTINCT station_id) OVER (
                   PARTITION BY department ORDER BY snapshot_day RANGE INTERVAL 27 DAYS PRECEDING
               ) AS approx_stations_28d
        FROM (SELECT DISTINCT department, snapshot_day, station_id FROM price_entries)
        WHERE department IS NOT NULL"""
    assert_counts_within_tolerance(rows, exact(sql, data_dir), "approx_stations_28d")


@check
def approx_price_quantiles(rows, data_dir, realistic):
    sql = """
        SELECT fuel, date_trunc('month', snapshot_day)::DATE AS month_start, count(*) AS quotes,
               list(price ORDER BY price) AS prices
        FROM station_quotes GROUP BY ALL"""
    expected = exact(sql, data_dir)
    assert_same_rows(
        drop_columns(rows, "p05", "p50", "p95"), drop_columns(expected, "prices")
    )
    sorted_prices = {
        (row["fuel"], row["month_start"]): np.array(row["prices"]) for row in expected
    }
    for row in rows:
        prices = sorted_prices[row["fuel"], row["month_start"]]
        assert row["p05"] <= row["p50"] <= row["p95"]
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            ranks = np.flatnonzero(prices == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(prices)).min() <= 0.005 * len(prices) + 1
            )


@check
def frequent_accident_addresses(rows, data_dir, realistic):
    sql = """
        SELECT com, trim(adr, ' ') AS address FROM accident_facts
        WHERE com IS NOT NULL AND address <> ''"""
    counts = Counter(
        (row["com"], row["address"].lower()) for row in exact(sql, data_dir)
    )
    estimates = {
        (row["commune"], row["address"]): row["approx_accidents"] for row in rows
    }
    error_bound = counts.total() / 4000
    assert len(estimates) == len(rows)
    assert {
        address for address, count in counts.items() if count > 2 * error_bound
    } <= set(estimates)
    for address, estimate in estimates.items():
        assert counts[address] >= error_bound >= abs(estimate - counts[address])


@check
def stratified_accident_sample(rows, data_dir, realistic):
    sql = """
        SELECT num_acc, dep AS department, mois AS month, atm AS weather FROM accident_facts"""
    accidents = {row["num_acc"]: row for row in exact(sql, data_dir)}
    stratum_sizes = Counter(row["department"] for row in accidents.values())
    sample_sizes = Counter(row["department"] for row in rows)
    assert sample_sizes == {
        department: math.ceil(size / 10) for department, size in stratum_sizes.items()
    }
    assert_same_rows(
        drop_columns(rows, "weight"),
        map(accidents.get, {row["num_acc"] for row in rows}),
    )
    for row in rows:
        assert row["weight"] == pytest.approx(
            stratum_sizes[row["department"]] / sample_sizes[row["department"]]
        )
    for column in ("month", "weather"):
        for value, count in Counter(row[column] for row in accidents.values()).items():
            weighted_count = sum(row["weight"] for row in rows if row[column] == value)
            assert abs(weighted_count - count) / len(accidents) <= 2.5 / math.sqrt(
                len(rows)
            )


@check
def fuel_price_index(rows, data_dir, realistic):
    columns = ["station_id", "fuel", "snapshot_day", "price"]
    quotes = pd.DataFrame(exact(PLAUSIBLE_QUOTES_SQL, data_dir), columns=columns)
    expected = []
    for fuel, fuel_quotes in quotes.groupby("fuel"):
        day_dummies, station_dummies = (
            pd.get_dummies(fuel_quotes[name]) for name in ("snapshot_day", "station_id")
        )
        coefficients = np.linalg.lstsq(
            np.hstack([day_dummies, station_dummies]) * 1.0,
            fuel_quotes["price"],
            rcond=1e-10,
        )[0]
        station_effects = (
            station_dummies.to_numpy() @ coefficients[day_dummies.shape[1] :]
        )
        quote_counts = day_dummies.T.to_numpy(float) @ station_dummies.to_numpy(float)
        reachability = np.linalg.matrix_power(
            quote_counts @ quote_counts.T > 0, day_dummies.shape[1]
        )
        for day, day_effect, connected_days in zip(
            day_dummies, coefficients, reachability
        ):
            prices = fuel_quotes["price"][day_dummies[day]]
            expected.append(
                {
                    "fuel": fuel,
                    "snapshot_day": day,
                    "stations": len(prices),
                    "raw_mean": prices.mean(),
                    "adjusted_level": day_effect
                    + station_effects[day_dummies.to_numpy() @ connected_days].mean(),
                }
            )
    assert_same_rows(rows, expected)


@check
def fuel_price_effect_model(rows, data_dir, realistic):
    sql = f"""
        SELECT 1 AS intercept, price, atm > 1 AS bad_weather, lum > 2 AS night, agg = 2 AS in_town,
               has_two_wheeler
        FROM accident_facts JOIN (
            SELECT department AS dep, year(snapshot_day) AS an, month(snapshot_day) AS mois,
                   avg(price) AS price
            FROM ({PLAUSIBLE_QUOTES_SQL}) GROUP BY ALL
        ) USING (dep, an, mois)
        WHERE atm BETWEEN 1 AND 9 AND lum BETWEEN 1 AND 5 AND agg IN (1, 2)"""
    accidents = pd.DataFrame(exact(sql, data_dir), dtype=float)
    terms = [row["term"] for row in rows]
    assert sorted(terms) == ["bad_weather", "in_town", "intercept", "night", "price"]
    assert {row["observations"] for row in rows} == {len(accidents)}
    if accidents.empty:
        assert {(row["odds_ratio"], row["std_error"]) for row in rows} == {(None, None)}
        return
    # At the maximum likelihood estimate, the residuals are orthogonal to every feature.
    features = accidents[terms].to_numpy()
    probabilities = 1 / (
        1 + np.exp(-features @ np.log([row["odds_ratio"] for row in rows]))
    )
    assert features.T @ (accidents["has_two_wheeler"] - probabilities) == pytest.approx(
        0, abs=1e-6
    )
    covariance = np.linalg.inv(
        features.T * (probabilities * (1 - probabilities)) @ features
    )
    assert [row["std_error"] for row in rows] == pytest.approx(
        np.sqrt(np.diag(covariance))
    )


@check
def fuel_price_forecast(rows, data_dir, realistic):
    sql = f"""
        SELECT station_id, fuel, snapshot_day, price AS actual_price, last_price
        FROM ({PLAUSIBLE_QUOTES_SQL})
        WHERE last_price IS NOT NULL AND snapshot_day IN (
            SELECT DISTINCT snapshot_day FROM fuel_stations ORDER BY 1 DESC LIMIT 8
        )"""
    assert_same_rows(drop_columns(rows, "predicted_price"), exact(sql, data_dir))
    assert all(math.isfinite(row["predicted_price"]) for row in rows)
    if realistic:
        model_error, baseline_error = (
            sum(abs(row[column] - row["actual_price"]) for row in rows)
            for column in ("predicted_price", "last_price")
        )
        assert model_error <= 0.9 * baseline_error


@check
def rider_injury_model(rows, data_dir, realistic):
    sql = """
        SELECT DISTINCT id_usager, num_acc, grav IN (2, 3) AS serious
        FROM road_users JOIN accidents USING (num_acc)
        WHERE catu IN (1, 2) AND grav BETWEEN 1 AND 4 AND mois BETWEEN 10 AND 12
          AND id_vehicule IN (SELECT id_vehicule FROM typed_vehicles WHERE is_two_wheeler)"""
    assert_same_rows(drop_columns(rows, "probability"), exact(sql, data_dir))
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if realistic:
        probabilities = np.array([row["probability"] for row in rows])
        is_serious = np.array([row["serious"] for row in rows])
        assert (
            probabilities[is_serious, None] > probabilities[~is_serious]
        ).mean() >= 0.72
        assert abs(probabilities.mean() - is_serious.mean()) <= 0.06


@check
def station_price_segments(rows, data_dir, realistic):
    sql = f"""
        SELECT station_id, avg(price / market_price) AS relative_price,
               avg((price <> last_price)::INTEGER) AS change_rate
        FROM ({PLAUSIBLE_QUOTES_SQL}) GROUP BY station_id HAVING change_rate IS NOT NULL"""
    assert_same_rows(drop_columns(rows, "segment"), exact(sql, data_dir))
    if rows:
        stations = pd.DataFrame(rows)
        points = stations[["relative_price", "change_rate"]].to_numpy()
        _, (num_stable, within_ss, total_ss) = compute_cluster_metrics(
            points / points.std(axis=0), stations["segment"].to_numpy(), 4
        )
        assert num_stable >= 0.98 * len(rows)
        assert within_ss <= 0.3 * total_ss or not realistic


@check
def department_accident_centres(rows, data_dir, realistic):
    sql = """
        SELECT num_acc, dep AS department, y::DOUBLE AS lat, x::DOUBLE AS lon
        FROM accident_facts WHERE is_placed AND dep IS NOT NULL"""
    expected = exact(sql, data_dir)
    actual = drop_columns(rows, "centre", "centre_lat", "centre_lon")
    assert_same_rows(actual, drop_columns(expected, "lat", "lon"))
    if rows:
        metric_totals = np.zeros(3)
        for _, accidents in (
            pd.DataFrame(rows).merge(pd.DataFrame(expected)).groupby("department")
        ):
            labels = accidents["centre"].to_numpy()
            centroids, metrics = compute_cluster_metrics(
                accidents[["lat", "lon"]].to_numpy(), labels, 5
            )
            assert np.allclose(
                accidents[["centre_lat", "centre_lon"]], centroids[labels - 1]
            )
            metric_totals += metrics
        num_stable, within_ss, total_ss = metric_totals
        assert num_stable >= 0.98 * len(rows)
        assert within_ss <= 0.2 * total_ss or not realistic


@pytest.mark.parametrize("name", CHECKS)
def test_query_passes_registered_check(answers, name, data_dir, sample_dir):
    CHECKS[name](
        answers[name, data_dir].result(), data_dir, realistic=data_dir == sample_dir
    )


def test_finds_frequent_addresses_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, as_if_large
):
    addresses = [f"rare {i}" for i in range(280_000)]
    addresses += [f"street {count}" for count in range(60, 260) for _ in range(count)]
    nulls = [None] * 6
    accidents = [
        (accident_id, *nulls, "75056", *nulls[:3], address, None, None)
        for accident_id, address in enumerate(addresses)
    ]
    data_dir = write_tables(tmp_path, accidents=accidents)
    actual = collect_dicts(summaries.frequent_accident_addresses(spark, data_dir))
    frequent_accident_addresses(actual, data_dir, realistic=False)


def test_forecast_does_not_leak_same_day_or_future_prices(spark, awkward_dir, tmp_path):
    stations = read_table_rows(awkward_dir, "fuel_stations")
    cutoff_day = sorted({row["snapshot_day"] for row in stations})[-4]
    for row in stations:
        for entry in filter(None, row["prix"] or []):
            if row["snapshot_day"] >= cutoff_day and entry["valeur"] == "1.85":
                entry["valeur"] = "1.95"
    modified_dir = write_tables(
        tmp_path, fuel_stations=[tuple(row.values()) for row in stations]
    )

    def collect_forecasts_to_cutoff(data_dir):
        rows = collect_dicts(forecast.fuel_price_forecast(spark, data_dir))
        return [row for row in rows if row["snapshot_day"] <= cutoff_day]

    before = collect_forecasts_to_cutoff(awkward_dir)
    after = collect_forecasts_to_cutoff(modified_dir)
    assert {row["actual_price"] for row in before} != {
        row["actual_price"] for row in after
    }
    assert_same_rows(
        drop_columns(after, "actual_price"), drop_columns(before, "actual_price")
    )
