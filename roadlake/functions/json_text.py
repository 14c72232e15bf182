"""Strict JSON validation on top of ``from_json``, which is lenient in two ways.

It stops after the first value, so it accepts trailing content. It also coerces any value in a
string field to a string, so ``7`` is indistinguishable from ``"7"``. Detecting either case requires
a second parse, which runs only on the few ambiguous inputs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_faulty",
}

# Matches the start of a non-string JSON value.
_NON_STRING_PATTERN = r"\A(?:[-0-9{\[]|true|false)"


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object with ``schema``. A numeric field with a mismatched type becomes null.

    The result is reliable only where ``is_object`` is true, and a string field only where
    ``is_string`` is true.
    """
    return F.from_json(text, f"{schema}, _faulty string", _STRICT_JSON_OPTIONS)


def is_object(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object; false for null."""
    ends_at_first_closing_brace = text.endswith("}") & (
        F.substring_index(text, "}", 2) == text
    )
    passes_fast_check = parsed["_faulty"].isNull() & ends_at_first_closing_brace
    return F.coalesce(passes_fast_check | _is_single_object(text), F.lit(False))


def is_string(text: Column, parsed: Column, field: str) -> Column:
    """Check whether a field was encoded as a JSON string; false if it is missing or null."""
    json_type = F.schema_of_variant(F.from_json(text, f"{field} variant")[field])
    return F.coalesce(
        ~parsed[field].rlike(_NON_STRING_PATTERN) | (json_type == "STRING"),
        F.lit(False),
    )


def _is_single_object(text: Column) -> Column:
    """Check that ``text`` is one JSON object with no trailing content.

    The text is wrapped in an array with a checksum sentinel, which must parse as the second element.
    """
    checksum = F.crc32(text)
    array_json = F.concat(F.lit("["), text, F.lit(',{"_crc":'), checksum, F.lit("}]"))
    elements = F.from_json(
        array_json, "array<struct<_crc bigint>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*\{") & (F.get(elements, 1)["_crc"] == checksum)
