"""Exact stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.joins import attach
from roadlake.session import materialize

# Each stratum is split into 2**12 buckets by the leading bits of the key hash.
BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sampling_interval: int,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Sample exactly ``ceil(size / sampling_interval)`` rows per stratum and add their ``weight``.

    Rows are selected in hash order of their unique key, so the sample is deterministic regardless
    of input order or partitioning. To avoid sorting whole strata, row counts determine each
    bucket's quota, and only buckets with a positive quota are ranked, each independently.
    """
    key_hash = F.xxhash64(key)
    bucket_keys = ["_stratum", "_bucket"]
    bucket_cols = {
        "_stratum": F.struct(*strata),
        "_bucket": F.shiftright(key_hash, 64 - bucket_bits),
    }
    bucketed = materialize(df).withColumns(bucket_cols)

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / sampling_interval)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quotas = materialize(
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "_quota": sample_size - preceding_count,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_quota") > 0)
        .drop("count")
    )
    return (
        attach(bucketed, quotas, bucket_keys, lookup_rows=quotas.count())
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(*bucket_keys).orderBy(key_hash, key)
            ),
        )
        .filter(F.col("_place") <= F.col("_quota"))
        .select(*df.columns, "weight")
    )
