"""Load, validate and correct accident records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.codes import DEFAULT_YEAR, is_known_lighting, is_known_weather
from roadlake.functions.dates import parse_minute_of_day
from roadlake.functions.evaluation import with_computed
from roadlake.functions.geo import degrees, is_placed
from roadlake.layout import COLUMN_RENAMES, quarantine
from roadlake.operators.ranking import last_per_key
from roadlake.session import cached
from roadlake.sinks.tables import (
    read_current_version,
    replace_table_and_quarantine,
    replace_table,
    replace_tables,
    resolve_current_path,
)
from roadlake.sources.deliveries import (
    DELIVERY_ORDER,
    get_rejected_lines,
    characteristics_lines,
    good_lines,
    is_valid_line,
)
from roadlake.views.accidents import accident_day

_VALUE_FIELDS = "department string, month int, lighting int, weather int"
_DELIVERY_TYPE = "struct<modified_at timestamp, file_path string, position int>"

# Each row stores its current values, its original values and the source line that last updated it.
CORRECTED_SCHEMA = f"num_acc bigint, {_VALUE_FIELDS}, original struct<{_VALUE_FIELDS}>, delivery {_DELIVERY_TYPE}"


def load_characteristics(files: DataFrame, zone: str) -> list[DataFrame]:
    """Load the characteristics files for all years; return the typed and the rejected rows."""
    table_paths = f"{zone}/accident_lines", quarantine(zone, "accident_lines")
    typed_df, rejected_df = replace_table_and_quarantine(
        characteristics_lines(files), is_valid_line(), *table_paths
    )
    return [typed_df, get_rejected_lines(rejected_df)]


def build_validation_rules(year: int) -> dict[str, Column]:
    """Return the predicates an accident record for ``year`` must satisfy, keyed by rule name."""
    return {
        "date": F.year(accident_day()) == year,
        "time": parse_minute_of_day(F.col("hrmn")).isNotNull(),
        "department": F.col("dep").rlike(r"\A([0-9]{2}|2A|2B|97[0-9])\z"),
        "lighting": is_known_lighting(F.col("lum")),
        "weather": is_known_weather(F.col("atm")),
        "position": is_placed(degrees(F.col("lat")), degrees(F.col("lon"))),
    }


def validate(
    accidents: DataFrame, zone: str, year: int = DEFAULT_YEAR
) -> list[DataFrame]:
    """Deduplicate accidents, write them to the valid and quarantine tables, and return both.

    Quarantined rows list their violations in ``broken_rules``. A null input to a rule fails it.
    """
    violations = [
        F.when(~rule.eqNullSafe(True), name)
        for name, rule in build_validation_rules(year).items()
    ]
    rule_results_df = with_computed(
        accidents.distinct(), broken_rules=F.array(*violations)
    )
    validated_df = rule_results_df.withColumn(
        "broken_rules", F.array_compact("broken_rules")
    )
    is_valid = F.size("broken_rules") == 0
    return replace_table_and_quarantine(
        validated_df, is_valid, f"{zone}/accidents_valid", quarantine(zone, "accidents")
    )


def init_corrected_table(accidents: DataFrame, table_path: str) -> None:
    """Write the accidents as the baseline table for ``merge_corrections``."""
    baseline_df = (
        accidents.select("num_acc", *COLUMN_RENAMES)
        .distinct()
        .withColumns(
            {"original": _values_struct(), "delivery": F.lit(None).cast(_DELIVERY_TYPE)}
        )
    )
    replace_table(baseline_df.withColumnsRenamed(COLUMN_RENAMES), table_path)


def merge_corrections(
    files: DataFrame, table_path: str, quarantine_path: str, year: int = DEFAULT_YEAR
) -> None:
    """Upsert delivered lines into the target table and add invalid ones to ``quarantine_path``.

    A line overwrites a row only if it was delivered after the line that last updated that row, so
    the merge is idempotent and deliveries can be applied in any order.
    """
    spark = files.sparkSession
    target_df = read_current_version(spark, table_path, CORRECTED_SCHEMA)
    with cached(characteristics_lines(files, year), fill=True) as lines:
        updates_df = last_per_key(
            good_lines(lines), ["num_acc"], DELIVERY_ORDER
        ).select(
            "num_acc",
            _values_struct().alias("offered"),
            F.struct(*DELIVERY_ORDER).alias("offered_in"),
        )
        latest_delivery = F.greatest("delivery", "offered_in")
        current_values = F.when(
            latest_delivery == F.col("offered_in"), F.col("offered")
        ).otherwise(F.struct(*COLUMN_RENAMES.values()))
        merged_df = (
            target_df.join(updates_df, "num_acc", "full")
            .withColumn("current", current_values)
            .select(
                "num_acc", "current.*", "original", latest_delivery.alias("delivery")
            )
        )
        rejected_df = get_rejected_lines(lines)
        if resolve_current_path(spark, quarantine_path):
            rejected_df = rejected_df.union(
                read_current_version(spark, quarantine_path, rejected_df.schema)
            )
        replace_tables(
            (merged_df, table_path), (rejected_df.distinct(), quarantine_path)
        )


def read_corrected(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the corrected accidents, with each row's ``outcome`` relative to the baseline."""
    value_cols = list(COLUMN_RENAMES.values())
    outcome = (
        F.when(F.col("original").isNull(), "inserted")
        .when(F.col("original") != F.struct(*value_cols), "updated")
        .otherwise("unchanged")
    )
    corrected_df = read_current_version(spark, table_path, CORRECTED_SCHEMA)
    return corrected_df.select("num_acc", *value_cols, outcome.alias("outcome"))


def _values_struct() -> Column:
    return F.struct(
        *[
            F.col(raw_name).alias(clean_name)
            for raw_name, clean_name in COLUMN_RENAMES.items()
        ]
    )
