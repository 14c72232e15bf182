"""Parse open-data catalogue API responses, which list a dataset's downloadable resources."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.evaluation import with_computed
from roadlake.functions.json_text import is_object, parse_object
from roadlake.layout import CHARACTERISTICS_FILE, PLACES_FILE, USERS_FILE, VEHICLES_FILE

# Keywords that identify the four annual accident files, in order of precedence.
TARGET_FILES_BY_KEYWORD = {
    "carac": CHARACTERISTICS_FILE,
    "lieu": PLACES_FILE,
    "veh": VEHICLES_FILE,
    "usager": USERS_FILE,
}

RESOURCE_SCHEMA = "title string, url string, format string"
HTTP_OK = 200


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses saved as ``<dataset>.json`` files into the ``catalogue_answers`` schema."""
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        F.xxhash64("_metadata.file_path").alias("answer_id"),
        F.regexp_replace("_metadata.file_name", r"\.json\z", "").alias("dataset"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def parse_responses(responses_df: DataFrame, year: int) -> DataFrame:
    """Add ``problem`` (``http_error``, ``malformed`` or null) and ``resources`` to each response.

    Resources keep their order and are classified for ``year``. Invalid responses get an empty array.
    """
    body, parsed = F.col("body"), F.col("parsed")
    error_code = F.when(F.col("http_status") != HTTP_OK, "http_error").when(
        ~is_object(body, parsed), "malformed"
    )
    # Parse elements individually so that a malformed one does not invalidate the rest.
    raw_resources = F.coalesce(
        F.when(F.col("problem").isNull(), parsed["resources"]), F.array()
    )
    resources = F.transform(
        raw_resources, lambda element: F.from_json(element, RESOURCE_SCHEMA)
    )
    normalised = F.transform(resources, _normalise_resource)
    return (
        with_computed(
            responses_df, parsed=parse_object(body, "resources array<string>")
        )
        .withColumn("problem", error_code)
        .transform(
            with_computed,
            resources=F.transform(normalised, partial(_classify_resource, year)),
        )
        .drop("parsed")
    )


def filter_target_resources(resources: Column) -> Column:
    """Keep the resources that match one of the year's four target CSV files."""
    return F.filter(
        resources,
        lambda item: item["is_year"] & item["is_csv"] & item["target"].isNotNull(),
    )


def select_resource_per_target(candidates: Column) -> Column:
    """Return one row per ``target``, with its number of ``matches`` and the last match's ``url``."""

    def summarise_matches(target: Column) -> Column:
        urls = F.filter(candidates, lambda resource: resource["target"] == target)[
            "url"
        ]
        return F.struct(
            target.alias("target"),
            F.size(urls).cast("bigint").alias("matches"),
            F.try_element_at(urls, F.lit(-1)).alias("url"),
        )

    return F.inline(
        F.transform(F.lit(list(TARGET_FILES_BY_KEYWORD.values())), summarise_matches)
    )


def _normalise_resource(resource: Column) -> Column:
    title, url, file_format = (
        F.coalesce(resource[name], F.lit("")) for name in ("title", "url", "format")
    )
    return F.struct(
        F.lower(title).alias("title"),
        url.alias("url"),
        F.lower(file_format).alias("file_format"),
    )


def _classify_resource(year: int, resource: Column) -> Column:
    def has_keyword(keyword: str) -> Column:
        return resource["title"].contains(keyword) | resource["url"].contains(keyword)

    is_csv = resource["file_format"].contains("csv") | resource["url"].endswith(".csv")
    target = F.coalesce(
        *[
            F.when(has_keyword(keyword), name)
            for keyword, name in TARGET_FILES_BY_KEYWORD.items()
        ]
    )
    return (
        resource.withField("is_year", has_keyword(str(year)))
        .withField("is_csv", is_csv)
        .withField("target", target)
    )
