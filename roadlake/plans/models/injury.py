"""Model the probability that a rider is killed or hospitalised."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codes import DEFAULT_YEAR, is_serious
from roadlake.operators.joins import attach
from roadlake.session import materialize
from roadlake.sources.tables import read_tables
from roadlake.views.accidents import distinct_accidents, riders

log = logging.getLogger(__name__)

HELD_OUT_MONTHS = (10, 11, 12)
CATEGORICAL_FEATURES = ("category", "secu1", "catu", "agg", "lum", "col", "catr")
NUMERIC_FEATURES = ("age", "speed_limit")

# L2 penalty, divided by the training row count: it stabilises small samples and fades in large ones.
PRIOR_WEIGHT = 3.0


def rider_injury_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fourth-quarter riders with a logistic regression trained on the remaining riders.

    Features cover vehicle category, safety equipment, rider age and role, collision type, lighting
    and road attributes. Evaluation metrics for the held-out set are logged.
    """
    features_df = materialize(_build_rider_features(spark, data_dir))
    scored_df = score_riders(
        features_df.filter(~F.col("held_out")), features_df.filter("held_out")
    )
    scored_df = materialize(
        scored_df.select("id_usager", "num_acc", "serious", "probability")
    )
    log.info("held-out riders: %s", quality(scored_df))
    return scored_df


def score_riders(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and add the predicted serious-injury ``probability`` to ``test_df``."""
    row_count, serious_count = train_df.agg(F.count("*"), F.count_if("serious")).first()
    if serious_count in (0, row_count):
        return test_df.withColumn(
            "probability", F.lit((serious_count + 1) / (row_count + 2))
        )

    # Feature hashing needs no pass over the data and handles categories unseen in training.
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=1 << 13,
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_WEIGHT / row_count,
        standardization=False,
        tol=1e-4,
    )
    # Collapse identical rows into one weighted row, so feature cardinality bounds iteration cost.
    weighted_df = (
        _with_label(train_df)
        .groupBy("label", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
        .count()
    )
    model = estimator.fit(hasher.transform(materialize(weighted_df)))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(hasher.transform(test_df)).select(
        *test_df.columns, probability
    )


def quality(scored_df: DataFrame) -> dict:
    """Return the row count, observed serious-injury rate, mean prediction and ROC AUC."""
    labelled_df = _with_label(scored_df)
    metrics = labelled_df.agg(
        F.count("*").alias("riders"),
        F.avg("label").alias("serious_share"),
        F.avg("probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        None
        if metrics.serious_share in (None, 0, 1)
        else evaluator.evaluate(labelled_df)
    )
    return {**metrics.asDict(), "area_under_roc": auc}


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("serious").cast("double"))


def _build_rider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents_df, vehicles_df, users_df, places_df = read_tables(
        spark, data_dir, "accidents", "vehicles", "road_users", "road_places"
    )
    # At a junction, use the most major road category and the highest speed limit.
    speed_limit = F.col("vma")
    roads_df = places_df.groupBy("num_acc").agg(
        F.min(F.when(F.col("catr") > 0, F.col("catr"))).alias("catr"),
        F.max(F.when(speed_limit.between(5, 130), speed_limit)).alias("vma"),
    )
    accident_roads_df = distinct_accidents(accidents_df).join(
        roads_df, "num_acc", "left"
    )
    age = DEFAULT_YEAR - F.col("an_nais").cast("bigint")
    return attach(riders(vehicles_df, users_df), accident_roads_df, ["num_acc"]).select(
        "id_usager",
        "num_acc",
        is_serious(F.col("grav")).alias("serious"),
        F.col("mois").isin(*HELD_OUT_MONTHS).eqNullSafe(True).alias("held_out"),
        *CATEGORICAL_FEATURES,
        _impute_and_scale(F.when(age.between(0, 110), age), typical=35, step=15).alias(
            "age"
        ),
        _impute_and_scale(speed_limit, typical=60, step=20).alias("speed_limit"),
    )


def _impute_and_scale(value: Column, typical: int, step: int) -> Column:
    """Centre on ``typical`` and divide by ``step``, imputing nulls as ``typical``."""
    return F.zeroifnull((value - typical) / step)
