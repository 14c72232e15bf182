"""An optimization barrier that avoids evaluating expensive expressions repeatedly per row.

Catalyst inlines an expression into every filter it pushes down past it. A generator blocks that
predicate pushdown, so a parse wrapped in one runs once, however many filters use its result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each column once for later filters and projections."""
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(computed_struct)))
