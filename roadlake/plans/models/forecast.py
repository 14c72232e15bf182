"""Forecast each station's next fuel price with a linear model.

The features capture the fuel's market movement and mean reversion to the station's usual spread,
scaled by how often the station changes its prices. Weights are fitted on the days before the test
period. Features only use data from earlier days to avoid leakage.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.operators.joins import attach
from roadlake.session import cached, materialize
from roadlake.sources.tables import read_table
from roadlake.views.prices import (
    is_plausible_price,
    get_latest_days,
    quote_history_window,
    quotes,
)

log = logging.getLogger(__name__)

BASELINE_QUOTES = 8
FEATURES = ("catch_up", "trend", "reversion")

# Larger changes between consecutive quotes are treated as data errors and clipped for training.
MAX_PRICE_CHANGE = 0.15


def fuel_price_forecast(
    spark: SparkSession, data_dir: str, test_days: int = 8
) -> DataFrame:
    """Return predicted and actual prices for each quote in the last ``test_days`` snapshot days.

    Logs the mean absolute error of the forecast and of a naive last-price baseline.
    """
    stations = read_table(spark, data_dir, "fuel_stations")
    is_test = F.col("snapshot_day").isin(get_latest_days(stations, test_days))
    with cached(_with_price_changes(stations)) as changes_df, cached(
        _with_features(changes_df)
    ) as features_df:
        weights = _fit_least_squares(features_df.filter(~is_test))
        predicted_change = sum(
            F.col(name) * weight for name, weight in zip(FEATURES, weights)
        )
        forecasts = materialize(
            features_df.filter(is_test).select(
                "station_id",
                "fuel",
                "snapshot_day",
                F.col("price").alias("actual_price"),
                "last_price",
                (F.col("last_price") + predicted_change).alias("predicted_price"),
            )
        )
    errors = [
        F.col(name) - F.col("actual_price")
        for name in ("predicted_price", "last_price")
    ]
    mae_values = forecasts.agg(*[F.avg(F.abs(error)) for error in errors]).first()
    log.info(
        "mean absolute error: %s for the forecast, %s for the last price", *mae_values
    )
    return forecasts


def _with_price_changes(stations: DataFrame) -> DataFrame:
    """Return plausible quotes with the previous price and day, and the clipped change, ``move``."""
    lag_cols = {"last_price": "price", "last_day": "snapshot_day"}
    return (
        quotes(stations)
        .filter(is_plausible_price())
        .withColumns(
            {
                name: F.lag(source).over(quote_history_window())
                for name, source in lag_cols.items()
            }
        )
        .withColumn("move", _clip_price_change(F.col("price") - F.col("last_price")))
    )


def _with_features(changes_df: DataFrame) -> DataFrame:
    """Add the model features, keeping only quotes that have a previous price."""
    day = F.col("snapshot_day")
    price = F.col("price")
    history_window = quote_history_window()
    market_index = materialize(_build_market_index(changes_df))

    # `level` includes same-day prices, so only use its earlier values to avoid target leakage.
    level = F.col("level")
    baseline_window = history_window.rowsBetween(-BASELINE_QUOTES, -1)
    spread = price - level
    change_rate = F.coalesce(
        F.avg((F.col("move") != 0).cast("int")).over(baseline_window), F.lit(1.0)
    )
    feature_exprs = {
        "catch_up": F.col("last_level") - F.lag(level).over(history_window),
        "trend": F.col("expected_step"),
        "reversion": _clip_price_change(
            F.avg(spread).over(baseline_window) - F.lag(spread).over(history_window)
        ),
    }
    return (
        attach(
            changes_df,
            market_index,
            ["fuel", "snapshot_day"],
            lookup_rows=market_index.count(),
        )
        .withColumns({name: feature_exprs[name] * change_rate for name in FEATURES})
        .filter(F.col("last_price").isNotNull())
        .select("station_id", "fuel", day, price, "last_price", "move", *FEATURES)
    )


def _build_market_index(changes_df: DataFrame) -> DataFrame:
    """Build a chained price index per fuel and day, with its lagged level and expected change."""
    day = F.col("snapshot_day")
    fuel_window = Window.partitionBy("fuel").orderBy(day)
    gap_days = F.datediff(day, F.lag(day).over(fuel_window))
    return (
        changes_df.groupBy("fuel", day)
        .agg(F.avg(F.col("move") / F.datediff(day, "last_day")).alias("rate"))
        .withColumn("step", F.zeroifnull(F.col("rate") * gap_days))
        .withColumn(
            "expected_step",
            F.zeroifnull(
                _clip_price_change(F.lag("rate").over(fuel_window) * gap_days)
            ),
        )
        .withColumn("level", F.sum("step").over(fuel_window))
        .withColumn("last_level", F.lag("level").over(fuel_window))
        .drop("rate", "step")
    )


def _clip_price_change(change: Column) -> Column:
    return F.when(
        F.abs(change) > MAX_PRICE_CHANGE, F.signum(change) * MAX_PRICE_CHANGE
    ).otherwise(change)


def _fit_least_squares(train_df: DataFrame) -> list[float]:
    """Fit feature weights to price changes by least squares; return zeros if there is no data."""
    cross_products = [
        F.array(
            *[
                F.zeroifnull(F.sum(F.col(row) * F.col(column)))
                for column in (*FEATURES, "move")
            ]
        )
        for row in FEATURES
    ]
    normal_equations = np.array(train_df.agg(*cross_products).first())
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-6
    )[0].tolist()
