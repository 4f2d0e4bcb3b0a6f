"""Strict JSON parsing and value-preserving JSON encoding.

Field values are passed around as raw JSON text. Unlike a struct of strings, this distinguishes `t`
from `T`, a missing key from a null and the string "7" from the number 7. It also reduces encoding
to string concatenation.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    split,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column, bind

ABSENT = ""

# Options that make `from_json` reject non-standard JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a string without escapes, an integer, a boolean or null. Covers nearly all feed values.
_SIMPLE_VALUE_PATTERN = r'"[^"\\\x00-\x1f]*+"|-?[1-9][0-9]{0,17}+|0|true|false|null'

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Captures the text before the next unquoted number, then the number, unless it is used as a key.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*:)'
)

# Numbers with a larger absolute exponent are displayed in their original notation.
_MAX_EXPANDED_EXPONENT = 10_000

_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(data).cast("string"))


def parse_document(text: ColumnOrName) -> Column:
    """Parse `text` as a variant; null unless it is a single JSON document with no duplicate keys."""

    def unwrap_document(array: Column) -> Column:
        is_complete = try_variant_get(array, "$[1].end_of_text", "string") == md5(text)
        return when(is_complete, try_variant_get(array, "$[0]", "variant"))

    return bind(try_parse_json(_with_end_marker(text)), unwrap_document)


def _with_end_marker(text: ColumnOrName) -> Column:
    """Wrap `text` in a JSON array with an end marker to detect trailing content.

    Spark's parsers stop after the first value and ignore the rest. The marker is the second
    element only if `text` is exactly one value. It contains a hash of the text, so the input
    cannot forge it.
    """
    return concat(lit("["), text, lit(',{"end_of_text":"'), md5(text), lit('"}]'))


def quote_numbers(text: ColumnOrName, prefix: Column | None = None) -> Column:
    """Quote every number in JSON `text` verbatim, with an optional `prefix` inside the quotes.

    Parsers round numbers but preserve strings. Invalid JSON stays invalid.
    """
    replacement = concat(lit('$1"'), lit("") if prefix is None else prefix, lit('$2"'))
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def object_at(document: ColumnOrName, path: str) -> Column:
    """Return the object at `path` in a variant as a map, or null if there is no such object."""
    return try_variant_get(document, path, "map<string,variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    lookup = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return try_element_at(lookup, substring(schema_of_variant(value), 1, 3))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one JSON object. Duplicate keys are allowed."""
    parsed = from_json(
        _with_end_marker(text), "array<struct<end_of_text: string>>", STRICT_JSON
    )
    is_complete = get(parsed, 1)["end_of_text"] == md5(text)
    return (as_column(text).rlike(r"\A\s*\{") & is_complete).eqNullSafe(True)


def extract_json_fields(
    data: ColumnOrName, parent_keys: Sequence[str], keys: Sequence[str]
) -> Column:
    """Return an array with the JSON text of each of `keys` in the object under `parent_keys`.

    Missing keys yield `ABSENT`. The array is null if `data` (string or binary) is not valid UTF-8
    JSON. A document with duplicate keys may be treated as invalid.
    """

    def extract_fields(text: Column) -> Column:
        return coalesce(
            _extract_fields_with_regex(text, parent_keys, keys),
            _extract_fields_with_variant(text, parent_keys, keys),
        )

    return bind(decode_utf8(data), extract_fields)


def _extract_fields_with_variant(
    text: Column, parent_keys: Sequence[str], keys: Sequence[str]
) -> Column:
    """Fallback for `extract_json_fields` that handles any input using Spark's variant parser."""
    number_prefix = md5(text)
    quoted_number_pattern = concat(lit('"'), number_prefix, lit('([^"]*+)"'))

    def to_json_text(value: Column) -> Column:
        restored = regexp_replace(to_json(value), quoted_number_pattern, lit("$1"))
        return coalesce(restored, lit(ABSENT))

    def select_fields(field_map: Column) -> Column:
        return transform(lit(list(keys)), lambda key: to_json_text(field_map[key]))

    def extract_from_document(document: Column) -> Column:
        payload = object_at(document, ".".join(["$", *parent_keys]))
        return when(document.isNotNull(), bind(payload, select_fields))

    return bind(
        bind(quote_numbers(text, number_prefix), parse_document), extract_from_document
    )


def _extract_fields_with_regex(
    text: Column, parent_keys: Sequence[str], keys: Sequence[str]
) -> Column:
    """Fast path for `extract_json_fields` on documents with only simple values, in any key order.

    Returns null for any other input. A single regex validates the document and extracts its
    values, which is several times faster than building a variant and re-serializing its fields.
    """
    capture_pattern = "".join(
        f'{re.escape(key)}": ?({_SIMPLE_VALUE_PATTERN})|' for key in keys
    )
    other_field_pattern = rf'\w++": ?(?:{_SIMPLE_VALUE_PATTERN})'
    pattern = (
        rf'\{{(?:"(?:{capture_pattern}{other_field_pattern})(?:, ?(?=")|(?=\}})))*+\}}'
    )
    for parent in map(re.escape, reversed(parent_keys)):
        sibling = f'"(?!{parent}"){other_field_pattern}'
        pattern = rf'\{{(?:{sibling}, ?)*+"{parent}": ?{pattern}(?:, ?{sibling})*+\}}'
    replacement = "\t".join(f"${group}" for group in range(1, len(keys) + 1))
    # `regexp_replace` returns non-matching input unchanged, which `nullif` turns into null.
    return split(
        nullif(regexp_replace(text, rf"\A{pattern}\z", replacement), text), "\t"
    )


def json_skeleton(text: ColumnOrName) -> Column:
    """Replace simple strings with "" and integers with 1 so documents of the same shape are equal.

    Keys, JSON types and JSON validity are preserved.
    """
    masked_text = regexp_replace(text, r': ?"[\w.@-]++"', ':""')
    return regexp_replace(masked_text, r':(?<=\w":) ?[1-9][0-9]*+', ":1")


def encode_record(values: Mapping[str, ColumnOrName]) -> Column:
    """Encode a mapping of field names to raw JSON values as a flat UTF-8 JSON object."""
    parts: list[ColumnOrName] = []
    for name, value in values.items():
        delimiter = "," if parts else "{"
        parts += [lit(f'{delimiter}"{name}":'), value]
    return concat(*parts, lit("}")).cast("binary")


def string_content(json_text: ColumnOrName) -> Column:
    """Unquote and unescape a JSON string, returning null for any other JSON type."""
    text = as_column(json_text)
    unescaped = try_parse_json(text).cast("string")
    unquoted = replace(text, lit('"'))
    return when(
        text.startswith('"'), when(text.contains("\\"), unescaped).otherwise(unquoted)
    )


def display_texts(json_texts: ColumnOrName) -> Column:
    """Format an array of raw JSON values for display.

    Strings are unquoted, JSON nulls become SQL nulls and numbers use plain decimal notation. The
    expression is large, so it takes all of a row's values together to appear only once in the plan.
    """
    return transform(json_texts, _display_text)


def _display_text(text: Column) -> Column:
    tokens = regexp_extract_all(text, lit(f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|."), 0)
    return (
        when(text.startswith('"'), string_content(text))
        .when(
            text.rlike(r"\d[.eE]|-0"),
            array_join(transform(tokens, _normalize_number), ""),
        )
        .when(~text.isin(ABSENT, "null"), text)
    )


def _normalize_number(piece: Column) -> Column:
    """Expand a number's exponent, strip redundant zeros and drop the sign of negative zero.

    Non-numeric tokens are returned unchanged.
    """
    exponent_text = regexp_extract(piece, r"[eE](.*)", 1)
    exponent = when(exponent_text == "", 0).otherwise(
        exponent_text.try_cast("short").cast("int")
    )
    zeros = repeat(lit("0"), F.abs(exponent))
    digits = concat(zeros, regexp_replace(piece, r"[eE].*|\D", ""), zeros)
    integer_length = (
        F.abs(exponent) + exponent + length(regexp_extract(piece, r"\d+", 0))
    )
    decimal_text = overlay(digits, lit("."), integer_length + 1, 0)
    magnitude = regexp_replace(decimal_text, r"\A0+(?=\d)|\.0*+\z|(?<!0)0++\z", "")
    sign = when(piece.rlike(r"\A-[0.]*+[1-9]"), "-").otherwise("")
    can_normalize = piece.rlike(r"\A-?\d") & (F.abs(exponent) <= _MAX_EXPANDED_EXPONENT)
    return when(can_normalize, concat(sign, magnitude)).otherwise(piece)
