"""Read and write external tables using caller-supplied connection options."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlake.errors import MissingInputError

# Without a fetch size, some JDBC drivers load the entire result set into memory.
JDBC_FETCH_SIZE = 10_000

# Databases that quote identifiers with backticks instead of ANSI double quotes.
_BACKTICK_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")


@dataclass(frozen=True)
class ExternalTable:
    """A Spark data source and its options: ``url``, ``dbtable`` and credentials, or a ``path``.

    The options are excluded from ``repr`` because they may contain a password.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(
        self, spark: SparkSession, schema: str, key: str, num_partitions: int = 8
    ) -> DataFrame:
        """Read the full table, selecting and casting columns to match ``schema``.

        JDBC reads are range-partitioned on the numeric ``key``, with one connection per partition,
        unless overridden by the options.
        """
        options = dict(self.options)
        if self.format == "jdbc":
            options.setdefault("fetchsize", JDBC_FETCH_SIZE)
            if "dbtable" in options and "partitionColumn" not in options:
                options = {**self._key_ranges(spark, key, num_partitions), **options}
        df = spark.read.format(self.format).options(**options).load()
        target_schema = StructType.fromDDL(schema)
        return df.select(
            *[F.col(column.name).cast(column.dataType) for column in target_schema]
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df.write.format(self.format).options(**self.options).mode("overwrite").save()

    def filled_in(self, **substitutions: str) -> "ExternalTable":
        """Return a copy with each ``{name}`` placeholder in the options substituted."""
        options = {key: str(value) for key, value in self.options.items()}
        for name, text in substitutions.items():
            options = {
                key: value.replace(f"{{{name}}}", text)
                for key, value in options.items()
            }
        return ExternalTable(self.format, options)

    def _key_ranges(self, spark: SparkSession, key: str, num_partitions: int) -> dict:
        """Build JDBC partitioning options. The bounds query is pushed down to use the key index."""
        options = dict(self.options)
        column_names = spark.read.format("jdbc").options(**options).load().columns
        key_name = next(
            (name for name in column_names if name.lower() == key.lower()), None
        )
        if key_name is None:
            raise MissingInputError(f"{options['dbtable']} lacks the column {key}")
        quoted_key = (
            f"`{key_name}`"
            if options["url"].startswith(_BACKTICK_URL_PREFIXES)
            else f'"{key_name}"'
        )
        query = f"SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {options.pop('dbtable')}"
        lower_bound, upper_bound = (
            spark.read.format("jdbc").options(**options, query=query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": num_partitions,
        }


def parquet_table(path: str) -> ExternalTable:
    """Return a Parquet-backed ``ExternalTable`` to use in place of a database table."""
    return ExternalTable("parquet", {"path": path})
