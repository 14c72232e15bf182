"""Queries on the resources listed in the open-data catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codes import DEFAULT_YEAR
from roadlake.jobs.landing import plan_accident_landing
from roadlake.operators.ordered import with_trailing_window
from roadlake.session import materialize, new_scratch_path
from roadlake.sources.catalogue import (
    TARGET_FILES_BY_KEYWORD,
    select_resource_per_target,
    parse_responses,
    filter_target_resources,
)
from roadlake.sources.tables import read_for_parsing


def land_accident_files(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the landing manifest: source and destination of each dataset's four accident files.

    The catalogue does not map resources to files, so they are matched by keywords in the title or
    URL. Unmatched files are included with a null ``url``.
    """
    responses = read_for_parsing(spark, data_dir, "catalogue_answers")
    return plan_accident_landing(responses, new_scratch_path(spark, "landing"), year)


def catalogue_resources(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Classify the resources in all valid responses by year, format and target file.

    Shows why the manifest selected or skipped a resource. Title matching is case-insensitive but
    accent-sensitive, and URLs are matched without normalization.
    """
    responses = parse_responses(
        read_for_parsing(spark, data_dir, "catalogue_answers"), year
    )
    resources = responses.select(
        "answer_id", F.posexplode("resources").alias("list_index", "resource")
    )
    return resources.select("answer_id", "list_index", "resource.*")


def catalogue_completeness(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Check each response for all four accident files and list any that are missing.

    An incomplete response is ``masked`` if duplicates would let it pass a simple count check.
    """
    responses = parse_responses(
        read_for_parsing(spark, data_dir, "catalogue_answers"), year
    )
    match_count = F.size("found")
    target_count = F.size(F.array_distinct("found"))
    status = (
        F.when(target_count == len(TARGET_FILES_BY_KEYWORD), "complete")
        .when(match_count >= len(TARGET_FILES_BY_KEYWORD), "masked")
        .otherwise("incomplete")
    )
    missing = [
        F.when(~F.array_contains("found", name), keyword)
        for keyword, name in TARGET_FILES_BY_KEYWORD.items()
    ]
    return responses.withColumn(
        "found", filter_target_resources(F.col("resources"))["target"]
    ).select(
        "answer_id",
        F.coalesce("problem", status).alias("status"),
        match_count.cast("bigint").alias("hits"),
        target_count.cast("bigint").alias("targets"),
        F.concat_ws(",", *missing).alias("missing"),
    )


def catalogue_url_changes(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Detect accident files added, moved or withdrawn since a dataset's previous response.

    Publishers release corrections under a new URL, so these changes identify files to re-ingest.
    Failed and malformed responses are skipped.
    """
    keys = ["dataset", "target"]
    url = F.col("url")
    previous = F.col("previous")
    selected_resources = materialize(
        parse_responses(read_for_parsing(spark, data_dir, "catalogue_answers"), year)
        .filter(F.col("problem").isNull())
        .withColumn("resources", filter_target_resources(F.col("resources")))
        .select(
            "dataset",
            "answer_id",
            "fetched_at",
            select_resource_per_target(F.col("resources")),
        )
    )
    with_previous = with_trailing_window(
        selected_resources,
        keys,
        ["fetched_at", "answer_id"],
        reach=1,
        previous=lambda window: F.lag(F.struct(url)).over(window),
    )
    change_type = F.when(previous["url"].isNull(), "added").when(
        url.isNull(), "withdrawn"
    )
    return with_previous.filter(
        previous.isNotNull() & ~url.eqNullSafe(previous["url"])
    ).select(
        *keys,
        "answer_id",
        "fetched_at",
        change_type.otherwise("moved").alias("change"),
        previous["url"].alias("previous_url"),
        url,
    )
