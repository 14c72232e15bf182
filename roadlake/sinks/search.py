"""Search indexes stored as directories of Elasticsearch/OpenSearch bulk files.

An index directory contains ``mapping.json`` and, under ``bulk/``, NDJSON files of alternating
action and document lines. Every document has an id, so loading a file is idempotent. The
documents can also be written to any Spark data source, such as a search connector.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from roadlake import storage
from roadlake.errors import MissingInputError, TransferError
from roadlake.session import cached
from roadlake.sinks.tables import replacing, resolve_current_path
from roadlake.sources.database import ExternalTable

log = logging.getLogger(__name__)

MAPPING_FILE, BULK_FOLDER = "mapping.json", "bulk"

# Size limit per bulk file: each is sent as one request, which the search server holds in memory.
BULK_BYTES = 10_000_000

# Search field types by Spark type.
FIELD_TYPES = {
    "string": "keyword",
    "boolean": "boolean",
    "int": "integer",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "date": "date",
    "timestamp": "date",
}


def field_mapping(data_type: DataType) -> dict:
    """Convert a Spark type to an index mapping. Arrays of structs become nested documents."""
    if isinstance(data_type, StructType):
        return {
            "properties": {
                field.name: field_mapping(field.dataType) for field in data_type
            }
        }
    if isinstance(data_type, ArrayType):
        return {"type": "nested", **field_mapping(data_type.elementType)}
    return {"type": FIELD_TYPES[data_type.simpleString()]}


def bulk_index_entry(document_id: Column, document: Column) -> Column:
    """Build the bulk action and source lines that upsert a document by id."""
    body = F.to_json(document, {"ignoreNullFields": "false"})
    return F.concat_ws("\n", _bulk_action_line("index", document_id), body)


def bulk_delete_entry(document_id: Column) -> Column:
    """Build the bulk action line that deletes a document."""
    return _bulk_action_line("delete", document_id)


@contextmanager
def sized_entries(
    rows: DataFrame, entry: Column, keep_rows: bool = False
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with each row's ``_entry`` and byte ``_size`` for ``write_bulk``.

    With ``keep_rows``, the original columns are retained and cached instead of the serialized
    entries, so the data is not cached in both forms.
    """
    if not keep_rows:
        rows = rows.select(entry.alias("_entry"))
        entry = F.col("_entry")
    with cached(rows.withColumn("_size", F.octet_length(entry) + 1)) as sized_df:
        yield sized_df.withColumn("_entry", entry)


def write_bulk(entries_df: DataFrame, folder: str, bulk_bytes: int = BULK_BYTES) -> int:
    """Write ``sized_entries`` to files of at most ``bulk_bytes`` and return the entry count.

    Each size range is written separately, with ``maxRecordsPerFile`` derived from its largest
    entry. This avoids a shuffle, and an oversized entry gets its own file.
    """
    size = F.col("_size")
    size_buckets = (
        entries_df.groupBy(F.floor(F.log2(size)))
        .agg(F.max(size).alias("largest"), F.count("*").alias("entries"))
        .collect()
    )
    storage.make_folder(entries_df.sparkSession, folder)
    for lower, upper in pairwise(
        [0, *_size_range_upper_bounds(size_buckets, bulk_bytes)]
    ):
        writer = (
            entries_df.filter((size > lower) & (size <= upper)).select("_entry").write
        )
        records_per_file = max(1, bulk_bytes // upper)
        writer.mode("append").option("maxRecordsPerFile", records_per_file).text(folder)
    return sum(bucket.entries for bucket in size_buckets)


def replace_index(
    documents: DataFrame,
    id_column: str,
    folder: str,
    destination: ExternalTable | None = None,
    bulk_bytes: int = BULK_BYTES,
) -> DataFrame:
    """Replace an index with ``documents`` and their mapping, and return its new contents.

    If given, ``destination`` is then overwritten too; a failure raises ``TransferError``. In its
    options, ``{index}`` expands to the directory name and ``{id}`` to the id column name.
    """
    spark = documents.sparkSession
    index_name = folder.rpartition("/")[2]
    mapping = {"mappings": field_mapping(documents.schema)}
    entry = bulk_index_entry(F.col(id_column), F.struct(*documents.columns))
    with sized_entries(
        documents, entry, keep_rows=destination is not None
    ) as entries_df:
        with replacing(spark, folder) as staging_path:
            document_count = write_bulk(
                entries_df, f"{staging_path}/{BULK_FOLDER}", bulk_bytes
            )
            storage.write_text(
                spark, f"{staging_path}/{MAPPING_FILE}", json.dumps(mapping, indent=2)
            )
        log.info("%s holds %d documents", folder, document_count)

        if destination:
            sink = destination.filled_in(index=index_name, id=id_column)
            try:
                sink.replace(entries_df.select(*documents.columns))
            except (PySparkException, Py4JJavaError) as error:
                raise TransferError(
                    f"the index {index_name} did not reach {sink.format}"
                ) from error
    return read_index(spark, folder, documents.schema)


def resolve_index_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current index version, or raise ``MissingInputError``."""
    path = resolve_current_path(spark, folder)
    if path is None:
        raise MissingInputError(f"there is no index at {folder}")
    return path


def read_index(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the documents of an index with the given schema."""
    parsed = F.from_json("document", schema, {"mode": "FAILFAST"})
    return read_bulk_lines(spark, folder).select(F.inline(F.array(parsed)))


def read_bulk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``document`` of an index as raw JSON, along with its source ``bulk_file``."""
    lines_df = spark.read.text(f"{resolve_index_path(spark, folder)}/{BULK_FOLDER}")
    return lines_df.filter(~F.col("value").startswith('{"index":{"_id":')).select(
        F.col("_metadata.file_path").alias("bulk_file"),
        F.col("value").alias("document"),
    )


def _size_range_upper_bounds(size_buckets: list[Row], bulk_bytes: int) -> list[int]:
    """Merge size buckets into a few ranges and return their upper bounds in ascending order.

    Each range costs a full scan of the entries, so a bucket is merged with larger ones unless
    the extra files would outnumber the total needed with no merging.
    """

    def estimate_file_count(bucket: Row, max_entry_bytes: int) -> float:
        return bucket.entries / max(1, bulk_bytes // max_entry_bytes)

    max_extra_files = max(
        1, sum(estimate_file_count(b, b.largest) for b in size_buckets)
    )
    bounds = []
    for b in sorted(size_buckets, key=lambda b: -b.largest):
        if (
            not bounds
            or estimate_file_count(b, bounds[-1]) - estimate_file_count(b, b.largest)
            > max_extra_files
        ):
            bounds.append(b.largest)
    return bounds[::-1]


def _bulk_action_line(action: str, document_id: Column) -> Column:
    return F.to_json(
        F.struct(F.struct(document_id.cast("string").alias("_id")).alias(action))
    )
