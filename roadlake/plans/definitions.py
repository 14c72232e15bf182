"""Discovery of named queries and their reference SQL.

Where a query can be expressed in SQL, a DuckDB statement is stored next to its module as
``<query>.sql``. It is a simple reference implementation that is not meant to scale, and the tests
compare the two. Statements may reference the shared views in ``views/*.sql`` by file name.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from roadlake import plans, views

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``spark, data_dir``."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return a query's DuckDB SQL with the shared CTEs it uses, or None if it has no SQL file."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return (
        prepend_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend a CTE for each shared view that a DuckDB statement references."""
    ctes = []
    for name in dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)):
        sql_file = resources.files(views) / f"{name}.sql"
        if sql_file.is_file():
            ctes.append(
                f"{name} AS (\n{prepend_shared_ctes(sql_file.read_text('utf-8'))})"
            )
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})\n"
