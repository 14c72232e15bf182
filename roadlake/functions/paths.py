"""Column expressions for relative file paths in the raw zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(path: Column, pattern: str) -> Column:
    """Check whether a path matches a glob pattern in which each ``*`` matches one segment.

    The literal prefix is tested separately so it can be pushed down to the Parquet scan.
    """
    parts = pattern.split("*")
    regex = "[^/]+".join(re.escape(part) for part in parts)
    return path.startswith(parts[0]) & path.rlike(rf"\A{regex}\z")


def segment(path: Column, index: int) -> Column:
    """Return the path segment at a 1-based index; negative indexes count from the end."""
    return F.split_part(path, F.lit("/"), F.lit(index))


def object_key(path: Column, prefix: str) -> Column:
    """Build a file's object store key, normalizing path separators to forward slashes."""
    return F.concat(F.lit(prefix), F.replace(path, F.lit("\\"), F.lit("/")))
