"""Formatted zone to usage zone: join accident totals with the mean fuel price per department."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadlake.layout import (
    ACCIDENTS_CLEAN,
    FINAL_OUTPUT,
    FINAL_OUTPUT_JSON,
    FUEL_CLEAN,
    SCHEMAS,
)
from roadlake.session import materialize, run_concurrently
from roadlake.sinks.tables import read_current_version, replacing
from roadlake.views.departments import (
    accident_totals,
    join_totals_with_prices,
    price_descending_order,
    with_rounded_price,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def combine_departments(
    spark: SparkSession, formatted_zone: str, usage_zone: str
) -> DataFrame:
    """Replace both usage outputs, log the most expensive departments and return the Parquet table.

    The JSON output is a single file sorted by descending price. Neither output is replaced until
    both are written. Raises ``MissingInputError`` if a formatted table is missing.
    """
    accidents, fuel = (
        read_current_version(spark, f"{formatted_zone}/{name}", SCHEMAS[name])
        for name in (ACCIDENTS_CLEAN, FUEL_CLEAN)
    )
    # Only about 100 rows: sort once in a single partition and reuse for both outputs and the preview.
    departments = join_totals_with_prices(accident_totals(accidents), fuel).coalesce(1)
    sorted_df = materialize(
        with_rounded_price(departments.sortWithinPartitions(*price_descending_order()))
    )

    table_path = f"{usage_zone}/{FINAL_OUTPUT}"
    with (
        replacing(spark, table_path) as parquet_folder,
        replacing(spark, f"{usage_zone}/{FINAL_OUTPUT_JSON}") as json_folder,
    ):
        *_, preview = run_concurrently(
            spark,
            lambda: sorted_df.write.parquet(parquet_folder),
            lambda: sorted_df.write.json(json_folder),
            lambda: sorted_df.take(PREVIEW_ROWS),
        )
    for rank, row in enumerate(preview, start=1):
        log.info("dearest %2d: %s", rank, row.asDict())
    return read_current_version(spark, table_path, SCHEMAS[FINAL_OUTPUT])
