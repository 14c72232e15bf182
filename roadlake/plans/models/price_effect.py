"""Estimate the association between fuel prices and two-wheeler involvement in accidents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codes import is_known_lighting, is_known_weather, is_night
from roadlake.operators.logistic import fit_logistic
from roadlake.session import materialize
from roadlake.sources.tables import read_table, read_tables
from roadlake.views.accidents import flag_two_wheeler_accidents
from roadlake.views.prices import get_department_quotes, is_plausible_price

FEATURES = ("price", "bad_weather", "night", "in_town")


def fuel_price_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return odds ratios of two-wheeler involvement for fuel price, weather, night and urban area.

    Accidents with identical features are pre-aggregated. The fit matches one on individual
    accidents, but each iteration scans at most eight rows per department and month.
    """
    monthly_prices_df = (
        get_department_quotes(read_table(spark, data_dir, "fuel_stations"))
        .filter(is_plausible_price())
        .groupBy(
            F.col("department").alias("dep"),
            F.year("snapshot_day").alias("an"),
            F.month("snapshot_day").alias("mois"),
        )
        .agg(F.avg("price").alias("price"))
    )
    weather = F.col("atm")
    lighting = F.col("lum")
    area_type = F.col("agg")
    counts_df = materialize(
        flag_two_wheeler_accidents(
            *read_tables(spark, data_dir, "accidents", "vehicles")
        )
        .filter(
            is_known_weather(weather)
            & is_known_lighting(lighting)
            & area_type.isin(1, 2)
        )
        .groupBy(
            "dep",
            "an",
            "mois",
            (weather > 1).alias("bad_weather"),
            is_night(lighting).alias("night"),
            (area_type == 2).alias("in_town"),
        )
        .agg(
            F.count("*").alias("accidents"),
            F.count_if("has_two_wheeler").alias("two_wheelers"),
        )
        .join(monthly_prices_df, ["dep", "an", "mois"])
    )

    terms = {"intercept": F.lit(1), **{name: F.col(name) for name in FEATURES}}
    fit = fit_logistic(
        counts_df, list(terms.values()), F.col("accidents"), F.col("two_wheelers")
    )
    observation_count = counts_df.agg(F.zeroifnull(F.sum("accidents"))).first()[0]
    null_estimates = pa.nulls(len(terms), pa.float64())
    report = {
        "term": list(terms),
        "observations": [observation_count] * len(terms),
        "odds_ratio": np.exp(fit.coefficients) if fit else null_estimates,
        "std_error": fit.std_errors if fit else null_estimates,
    }
    return spark.createDataFrame(pa.table(report))
