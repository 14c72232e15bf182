"""Shared test helpers."""

import datetime
import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlake import storage
from roadlake.sources.tables import SCHEMAS


def sample_tables(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def stopping_after(renames: int) -> Iterator[None]:
    """Make ``storage.move`` fail after ``renames`` calls and assert the block raises that error."""
    allowed_calls = iter(range(renames))
    original_move = storage.move

    def move_or_fail(*args):
        if next(allowed_calls, None) is None:
            raise OSError("stopped")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move", move_or_fail)
        yield


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or a raw table name. Needs an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def evaluate(
    spark: SparkSession, column_fn: Callable, schema: str, inputs: Iterable
) -> list:
    """Evaluate a column function on each input. Pass tuples if it takes multiple columns."""
    df = make_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return [
        plain(row[0]) for row in df.select(column_fn(*map(F.col, df.columns))).collect()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.select(*(columns or ["*"])))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_json_lines(folder: Path) -> list[dict]:
    """Read JSON Lines records from a directory's Spark part files, in filename order."""
    texts = [file.read_text("utf-8") for file in sorted(folder.glob("part-*"))]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def write_files(folder: Path, files: Mapping[str, bytes | str]) -> None:
    """Write files under ``folder`` from a mapping of relative paths to contents."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def plain(value: object) -> object:
    """Normalize a Spark, Arrow or DuckDB value for comparison."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, Mapping):
        return {name: plain(item) for name, item in value.items()}
    if isinstance(value, list):
        return [plain(item) for item in value]
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC)
    return value


def collect_dicts(result: DataFrame | Iterable) -> list[dict]:
    """Collect a DataFrame or an iterable of rows as a list of dictionaries."""
    return [
        plain(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        sorted(collect_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        values_match = all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        )
        assert values_match, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> tuple:
    floats = [value for value in row.values() if isinstance(value, float)]
    return [
        repr(value) for value in row.values() if not isinstance(value, float)
    ], floats


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected
