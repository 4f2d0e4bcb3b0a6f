"""Repair dead letters whose values are all present but in a format that consumers reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    lower,
    map_filter,
    map_values,
    regexp_extract,
    replace,
    size,
    struct,
    to_json,
    unix_micros,
    when,
)

from tickloom.feeds import Feed, Field, FieldKind
from tickloom.functions.casts import from_epoch_ms
from tickloom.functions.columns import all_of, floor_div, once
from tickloom.functions.documents import object_at, parse_document, decode_utf8
from tickloom.functions.times import DAY, micros
from tickloom.ingest.messages import table_value
from tickloom.sources.topics import POSITION_COLUMNS

_INTEGER_PATTERN = r"\A\s*(-?\d+)(?:\.0*)?\s*\z"
# Require a decimal point; without one, a comma could be a decimal separator.
_THOUSANDS_SEPARATED_PATTERN = r"\A\s*-?\d{1,3}(?:,\d{3})++\.\d+\s*\z"


def repair(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    """Return the repairable dead letters, each with a corrected `message` to republish.

    Fixes field name casing, quoted integers, booleans sent as strings or 0/1, thousands
    separators and microsecond timestamps. Values are never imputed: records with a missing or
    still unparseable value are dropped.
    """
    field_names = [field.name for field in feed.fields]
    field_map = object_at(parse_document(decode_utf8("value")), "$")
    repaired_fields = struct(
        *(_repair_field(field).alias(field.name) for field in feed.fields)
    )
    return (
        dead_letters.filter(
            (col("feed") == feed.name) & (col("reason") == "bad_fields")
        )
        .withColumn("_members", once(field_map))
        .withColumns({name: _get_field_text(name) for name in field_names})
        .select(*POSITION_COLUMNS, "null_columns", inline(array(repaired_fields)))
        .filter(all_of(table_value(field).isNotNull() for field in feed.fields))
        .select(
            *POSITION_COLUMNS,
            col("null_columns").alias("repaired_columns"),
            to_json(struct(*field_names)).alias("message"),
        )
    )


def _get_field_text(name: str) -> Column:
    """Return field `name` as a string, falling back to a unique case-insensitive match."""
    field_map = col("_members")
    matches = map_values(
        map_filter(field_map, lambda key, _: lower(key) == name.lower())
    )
    return coalesce(field_map[name], when(size(matches) == 1, matches[0])).try_cast(
        "string"
    )


def _repair_field(field: Field) -> Column:
    text = col(field.name)
    if field.kind is FieldKind.TEXT:
        return text
    if field.kind is FieldKind.AMOUNT:
        return when(
            text.rlike(_THOUSANDS_SEPARATED_PATTERN), replace(text, lit(","))
        ).otherwise(text)
    if field.kind is FieldKind.FLAG:
        return when(
            lower(text).isin("true", "false", "1", "0"), text.try_cast("boolean")
        )
    number = regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")
    if field.kind is FieldKind.INTEGER:
        return number
    publish_micros = unix_micros("timestamp")
    is_near_publish_time = number.between(
        publish_micros - micros(DAY), publish_micros + micros(DAY)
    )
    is_micros = is_near_publish_time & from_epoch_ms(number).isNull()
    return when(is_micros, floor_div(number, 1000)).otherwise(number)
