"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14


def build_hll_sketch(id_col: str) -> Column:
    """Aggregate ids into a HyperLogLog sketch."""
    return F.hll_sketch_agg(id_col, REGISTER_BITS)


def estimate_distinct_count(
    sketch_col: str, window: WindowSpec | None = None
) -> Column:
    """Merge the sketches in a group or window and estimate the number of distinct ids."""
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(merged if window is None else merged.over(window))
