"""Helpers for reading corpus tables and materializing intermediate results."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.joins import attach
from roadlake.session import new_scratch_path
from roadlake.sources.tables import repartition_for_parsing, table_path

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_BUCKETS = 100_000

# Small row groups limit writer memory for wide rows and let a file be split across tasks.
SCRATCH_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table.

    The ``documents`` table is repartitioned if it is too small to give every core a task.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_for_parsing(df, df, path) if name == "documents" else df


def to_document_schema(docs: DataFrame) -> DataFrame:
    """Conform ``docs`` to the ``documents`` schema, filling missing columns with nulls."""
    columns = [
        (F.col(name) if name in docs.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in DOCUMENT_COLUMNS.items()
    ]
    return docs.select(*columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document even if ``doc_id`` is null or not unique."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(doc_id, text_or_empty()).alias("version")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at the maximum number of buckets."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame, options: Mapping[str, str] = SCRATCH_OPTIONS) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "corpus")
    with short_lived_shuffles(spark):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so a partition should span few buckets.
    """
    spark = rows.sparkSession
    table_name = f"corpus_{uuid.uuid4().hex}"
    with short_lived_shuffles(spark):
        writer = rows.write.bucketBy(get_shuffle_partitions(spark), key)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "corpus"),
            **SCRATCH_OPTIONS,
        )
    # Bucketing requires a catalog table. The DataFrame stays bucketed after the table is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def exclude_documents(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` on ``key`` with the single-column ``excluded_keys``, keeping all columns."""
    excluded_keys = stored(excluded_keys.toDF("key"))
    keyed_docs = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return attach(
        keyed_docs, excluded_keys, ["key"], "left_anti", excluded_keys.count()
    ).select("row.*")
