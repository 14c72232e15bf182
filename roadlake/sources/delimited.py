"""CSV readers that resolve columns by header name, never by position.

Column order can vary between delivered files, and validation needs each record's field count,
which Spark's CSV reader does not expose. ``scan_records`` reads files from storage in parallel
splits; ``split_records`` parses files stored in a binary column. Both produce the same fields.
``read_csv`` is for exports, whose files share one header and have no malformed records.
"""

import io
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import storage
from roadlake.errors import MissingInputError
from roadlake.functions.cells import null_if_empty
from roadlake.functions.evaluation import with_computed
from roadlake.operators.joins import attach
from roadlake.operators.ordered import POSITION_MASK
from roadlake.operators.tasks import flat_map_rows
from roadlake.session import materialize

# Standard CSV for Spark's reader and writer: escape quotes by doubling and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches the text between a field's opening and closing quotes.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str = ",",
    **options: str,
) -> DataFrame:
    """Read the given CSV columns as strings, matching header names case-insensitively.

    Raises ``MissingInputError`` if a column is missing. The read fails if file headers differ.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, **options, sep=separator, enforceSchema=False
    )
    df = reader.csv(path)
    header = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in header]:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(*[F.col(name).alias(name) for name in columns])


def scan_records(
    spark: SparkSession,
    root: str,
    patterns: Sequence[str],
    separator: str,
    needed: Sequence[str] = (),
) -> DataFrame:
    """Read data records from matching files under ``root``, in the ``split_records`` format.

    Only headers are read in a separate pass. ``position`` increases within a file but has gaps,
    since a task cannot know how many lines precede its split. Raises ``MissingInputError`` if a
    column in ``needed`` is missing from every file.
    """
    root = storage.qualify_path(spark, root)
    store = storage.get_file_store(spark, root)
    globs = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", root) + f"/{pattern}"
        for pattern in patterns
    ]
    globs = [glob for glob in globs if storage.glob_exists(spark, glob)]

    def read_header(uri: str, file_path: str) -> Iterator[dict]:
        with io.TextIOWrapper(store.open(file_path), "utf-8-sig", "replace") as stream:
            line = next((line.rstrip("\n") for line in stream if line.strip()), "")
        yield {"uri": uri, "file_path": file_path, "line": line}

    uri = F.col("_metadata.file_path").alias("uri")
    files = spark.read.format("binaryFile").load(globs)
    files = files.select(uri, F.substr("path", F.lit(len(root) + 2)).alias("file_path"))
    headers = flat_map_rows(
        files, read_header, "uri string, file_path string, line string"
    )
    headers = materialize(
        headers.withColumn("header", _parse_header(F.col("line"), separator))
    )
    presence_checks = [F.bool_or(F.array_contains("header", name)) for name in needed]
    num_files, *presence_flags = headers.agg(F.count("*"), *presence_checks).first()
    if missing := [
        name for name, present in zip(needed, presence_flags) if not present
    ]:
        raise MissingInputError(
            f"no file {root}/{patterns[0]} has the columns {', '.join(missing)}"
        )

    # Disable quoting and use a Unicode noncharacter separator to read each data line as one field.
    lines = spark.read.csv(globs, "text string", header=True, sep="\uffff", quote="")
    split_offset = F.shiftleft(
        F.shiftright("_metadata.file_block_start", 10), POSITION_MASK.bit_length()
    )
    lines = lines.select(
        uri,
        F.col("_metadata.file_modification_time").alias("modified_at"),
        (
            split_offset + F.monotonically_increasing_id().bitwiseAND(POSITION_MASK) + 1
        ).alias("position"),
        "text",
    )
    return (
        attach(lines, headers.drop("line"), ["uri"], lookup_rows=num_files)
        .drop("uri")
        .transform(with_computed, cells=_split_fields(F.col("text"), separator))
    )


def split_records(
    files: DataFrame, separator: str, multiline: bool = False
) -> DataFrame:
    """Split each UTF-8 file in ``file_bytes`` into one row per non-empty record.

    Keeps the other input columns and adds ``header`` (the file's lowercased column names),
    ``position`` (0 for the header record), ``text`` and ``cells`` (see ``unquote_field``).
    With ``multiline``, quoted fields may contain line breaks.
    """
    content = F.regexp_replace(
        F.col("file_bytes").cast("string"), r"\A\x{FEFF}?[\r\n]*", ""
    )
    if multiline:
        field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^{separator}\r\n]*+'
        record_pattern = (
            rf"({field_pattern}(?:{separator}{field_pattern})*+)(?:\r\n|\r|\n|\z)"
        )
        records = F.regexp_extract_all(content, F.lit(record_pattern))
    else:
        records = F.split(content, r"\r?\n")
    return (
        with_computed(files, records=records)
        .transform(with_computed, header=_parse_header(F.get("records", 0), separator))
        .select("*", F.posexplode("records").alias("position", "text"))
        .drop("file_bytes", "records")
        .filter(F.col("text") != "")
        .transform(with_computed, cells=_split_fields(F.col("text"), separator))
    )


def parse_named_records(
    files: DataFrame,
    separator: str,
    columns: Mapping[str, Sequence[str]],
    multiline: bool = False,
) -> DataFrame:
    """Split the files in ``file_bytes`` into records and apply ``extract_named_fields``."""
    return extract_named_fields(split_records(files, separator, multiline), columns)


def extract_named_fields(
    records: DataFrame, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the data records with the requested fields and a ``fits_header`` flag.

    ``columns`` maps each output column to its lowercase header aliases, in priority order.
    A field is null if it is empty or the column is missing from the file.
    """
    field_exprs = {
        column: _get_field_by_name(aliases) for column, aliases in columns.items()
    }
    return (
        records.filter(F.col("position") > 0)
        .withColumns({"fits_header": fits_header(), **field_exprs})
        .drop("header", "cells")
        .transform(
            with_computed,
            **{name: null_if_empty(unquote_field(F.col(name))) for name in columns},
        )
    )


def fits_header() -> Column:
    """Check whether a record's field count matches its file's header."""
    return F.size("cells") == F.size("header")


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    stripped = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_header(header: Column, separator: str) -> Column:
    return F.transform(
        _split_fields(header, separator), lambda name: F.lower(unquote_field(name))
    )


def _get_field_by_name(aliases: Sequence[str]) -> Column:
    index = F.coalesce(
        *[F.nullifzero(F.array_position("header", alias)) for alias in aliases]
    )
    return F.try_element_at("cells", index.cast("int"))


def _split_fields(record: Column, separator: str) -> Column:
    field_pattern = f'((?:"{_QUOTED_TEXT_PATTERN}")?+[^{separator}]*+){separator}'
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, separator)
    )
