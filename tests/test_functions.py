"""Boundary-value tests for the column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from roadlake.functions import cells, codes, dates, json_text, means
from tests.support import evaluate, make_df


def is_two_wheeler_code(catv):
    return codes.is_two_wheeler(codes.parse_vehicle_category(catv))


def is_json_object(text):
    return json_text.is_object(text, json_text.parse_object(text, "a int"))


def has_json_string(text):
    return json_text.is_string(text, json_text.parse_object(text, "a string"), "a")


def test_risk_thresholds_are_exclusive(spark):
    actual = evaluate(spark, codes.risk_category, "count int", [600, 601, 1000, 1001])
    assert actual == [
        "Green Zone (Safe)",
        "Orange Zone",
        "Orange Zone",
        "Red Zone (Dangerous)",
    ]


def test_invalid_dates_return_null_without_raising(spark):
    parts = [
        (2024, 2, 29),
        (2023, 2, 29),
        (2023, 13, 1),
        (0, 1, 1),
        (2023, 1, 0),
        (2023, None, 1),
    ]
    actual = evaluate(spark, dates.calendar_date, "y int, m int, d int", parts)
    assert actual == [date(2024, 2, 29), None, None, None, None, None]


def test_epoch_seconds_round_to_the_nearest_microsecond(spark):
    actual = evaluate(
        spark, dates.from_epoch_seconds, "s double", [1702857770.030489, 0.9999996]
    )
    assert actual == [
        datetime(2023, 12, 18, 0, 2, 50, 30489, tzinfo=UTC),
        datetime(1970, 1, 1, 0, 0, 1, tzinfo=UTC),
    ]


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2023, 5, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    actual = evaluate(spark, dates.utc_date, "at timestamp", timestamps)
    assert actual == [date(2023, 5, 1), date(1969, 12, 31)]


def test_mean_price_rounds_half_up(spark):
    prices_df = make_df(spark, "valeur string", [("1.753",), ("1.754",)])
    assert (1.753 + 1.754) / 2 < 1.7535
    assert (
        prices_df.agg(means.round_price(means.exact_mean(F.col("valeur")))).first()[0]
        == 1.754
    )


def test_exact_mean_includes_prices_that_overflow_decimal(spark):
    prices_df = make_df(spark, "valeur string", [("1" + "0" * 30,), ("0",)])
    assert prices_df.agg(means.exact_mean(F.col("valeur"))).first()[0] == 5e29


def test_mean_from_total_equals_exact_mean(spark):
    price = (
        F.round(F.rand(1) * F.pow(10, F.col("id") % 7), 3)
        .cast("decimal(20,3)")
        .cast("string")
    )
    prices_df = spark.range(20_000).select(
        F.floor(F.sqrt("id")).alias("group"), price.alias("price")
    )
    total = F.sum(means.exact_total(F.col("price")))
    means_match = means.mean_from_total(total, F.count("*")) == means.exact_mean(
        F.col("price")
    )
    assert {
        row[1] for row in prices_df.groupBy("group").agg(means_match).collect()
    } == {True}
