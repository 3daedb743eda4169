"""Strict decoding, parsing and serialization of JSON text.

Spark's built-in parsers are lenient: they skip whitespace in base64, continue past a truncated string, ignore
trailing content after the first JSON value and do not distinguish ``0`` from ``"0"``. These expressions
handle those cases strictly and never raise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    to_json,
    try_to_binary,
    try_validate_utf8,
    when,
    xxhash64,
)

from shoplake.functions.columns import ColumnOrName

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_UTC_MICROS_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FALSY_JSON_LITERALS = ("false", "0", "-0", "0.0", "-0.0", "[]", "{}")
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)


def with_decoded_text(df: DataFrame, output_col: str, encoded: Column) -> DataFrame:
    """Add a column with the decoded text, or null if ``encoded`` is not padded standard base64 of valid UTF-8."""
    decoded = col(output_col)
    padding = (
        when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
    )
    # The 4:3 ratio of characters to bytes holds only if no whitespace was skipped and no padding is missing.
    has_valid_length = (
        octet_length(encoded) / 4 == (octet_length(decoded) + padding) / 3
    )
    return df.withColumn(output_col, try_to_binary(encoded, lit("base64"))).withColumn(
        output_col, when(has_valid_length, try_validate_utf8(decoded.cast("string")))
    )


def encode_base64(content: Column) -> Column:
    """Encode bytes or UTF-8 text as padded standard base64 without line breaks."""
    return replace(base64(content.cast("binary")), lit("\r\n"))


def with_object_fields(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a struct of some top-level ``fields``; null unless the whole ``text`` is exactly one JSON object.

    Non-strings come as their JSON text. Names are case-sensitive and the last of repeated names counts.

    The text is parsed inside an array, between two seals that hold its hash. The seals come out first and
    third only if the text was a single value with nothing after it.
    """
    parsed = col(output_col)
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_seal":"'), text_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    item_schema = ", ".join(f"{field}: string" for field in (*fields, "_seal"))
    schema = f"items array<struct<{item_schema}>>, whole_if_broken string"
    leading, value, trailing = (get(parsed["items"], index) for index in range(3))
    is_valid = (
        parsed["whole_if_broken"].isNull()
        & (leading["_seal"] == text_hash)
        & (trailing["_seal"] == text_hash)
    )
    return df.withColumn(
        output_col,
        from_json(
            wrapped_json,
            schema,
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "whole_if_broken"},
        ),
    ).withColumn(output_col, when(is_valid, value))


def blank_string_values(text: Column) -> Column:
    """Replace every JSON string value with an empty string, so a field parses as '' only if it is a string."""
    return regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3")


def is_empty_field(text: Column, field: str, value: Column) -> Column:
    """Check whether a field is missing, null, false, 0 or an empty string, array or object.

    ``value`` is the field parsed as a string. The text is reparsed only for ambiguous values, such as
    ``0`` versus ``"0"``.
    """
    is_string = (
        from_json(blank_string_values(text), f"{field} string", STRICT_JSON_OPTIONS)[
            field
        ]
        == ""
    )
    return (
        value.isNull()
        | (value == "")
        | (value.isin(*_FALSY_JSON_LITERALS) & ~is_string)
    )


def extract_field_json(text: Column, field: str) -> Column:
    """Extract a top-level field as JSON, preserving string quotes. Duplicate keys use the last value."""
    return to_json(from_json(text, f"{field} variant", STRICT_JSON_OPTIONS)[field])


def parse_top_level_fields(text: Column) -> Column:
    """Parse all top-level fields into an array of ``(key, value)``, preserving order and duplicate keys."""
    return map_entries(from_json(text, "map<string, string>", STRICT_JSON_OPTIONS))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed by :func:`parse_top_level_fields` after :func:`blank_string_values`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialize the non-null columns as single-line JSON, with ISO 8601 UTC timestamps at microsecond precision."""
    return to_json(struct(*columns), _UTC_MICROS_OPTIONS)


def append_json_fields(text: Column, extra_json: Column) -> Column:
    """Append the fields of ``extra_json`` to a non-empty JSON object and return it as a single line.

    Nothing is reserialized, so unknown fields and number formatting are preserved. Strict JSON allows
    raw line breaks only between tokens, so they can safely be replaced with spaces.
    """
    after_closing_brace = substring_index(text, "}", -1)
    prefix = left(text, length(text) - length(after_closing_brace) - 1)
    for line_break in "\n\r":
        prefix = replace(prefix, lit(line_break), lit(" "))
    return concat(prefix, lit(","), substr(extra_json, lit(2)))
