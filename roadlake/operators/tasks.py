"""Per-row operations with no built-in Spark function, such as unzipping or copying a file."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    schema: str,
    batch_rows: int = 1000,
) -> DataFrame:
    """Flat-map ``func`` over each partition, passing each row's columns as keyword arguments.

    ``func`` yields dictionaries keyed by the columns in ``schema``; omitted columns are null. At
    most ``batch_rows`` results are buffered in memory at a time.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(**row)
        )
        while chunk := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)
