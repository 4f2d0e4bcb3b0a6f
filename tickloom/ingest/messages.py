"""Consumer transforms: decode topic records with the feed's schema and cast to table types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    length,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickloom.feeds import Feed, Field, FieldKind
from tickloom.functions.casts import from_epoch_ms, to_decimal, to_float
from tickloom.functions.columns import any_of, all_not_null, once
from tickloom.functions.documents import (
    STRICT_JSON,
    display_texts,
    is_json_object,
    extract_json_fields,
    quote_numbers,
    decode_utf8,
)
from tickloom.sources.topics import RECORD_SCHEMA

DEAD_LETTER_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        *RECORD_SCHEMA,
        StructField("reason", StringType()),
        StructField("null_columns", StringType()),
        StructField("value_bytes", LongType()),
    ]
)

_CORRUPT_RECORD_COLUMN = "_damaged"
_JSON_PARSE_OPTIONS = {
    **STRICT_JSON,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def decode(
    records: DataFrame, feed: Feed, keep: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Decode each record into a row with the `keep` columns followed by the message fields.

    If the value is not a UTF-8 JSON object, all fields are null; otherwise only missing or
    mistyped fields are. With `exact`, amounts sent as unquoted numbers keep digits beyond double
    precision.
    """
    schema = feed.message_schema().add(_CORRUPT_RECORD_COLUMN, "string")
    texts = records.select(*keep, decode_utf8("value").alias("_text"))
    parsed = texts.withColumn(
        "_parsed", from_json("_text", schema, _JSON_PARSE_OPTIONS)
    )

    # `from_json` partially parses malformed documents and ignores trailing text. Nearly all
    # messages parse cleanly and end at their first closing brace; only the rest are revalidated.
    raw_bytes = col("_text").cast("binary")
    without_last_byte = raw_bytes.substr(lit(1), length(raw_bytes) - 1).cast("string")
    parsed_cleanly = col("_parsed")[
        _CORRUPT_RECORD_COLUMN
    ].isNull() & ~without_last_byte.contains("}")
    message = when(parsed_cleanly | is_json_object("_text"), col("_parsed"))

    # `from_json` reads unquoted numbers as doubles. Reparse where rounding or overflow matters.
    amount_fields = [field.name for field in feed.fields_of(FieldKind.AMOUNT)]
    if exact:
        needs_reparse = col("_text").rlike(r":\s*-?\d++[.eE]")
    else:
        needs_reparse = any_of(
            col("_message")[name].endswith('Infinity"') for name in amount_fields
        )
    lossless_message = from_json(quote_numbers("_text"), schema, _JSON_PARSE_OPTIONS)
    amounts = when(
        all_not_null("_message") & needs_reparse, lossless_message
    ).otherwise(col("_message"))

    field_paths = (
        f"{'_amounts' if f.name in amount_fields else '_message'}.{f.name}"
        for f in feed.fields
    )
    validated = parsed.withColumn("_message", message).withColumn("_amounts", amounts)
    return validated.select(*keep, *field_paths)


def normalize(
    messages: DataFrame, feed: Feed, keep: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Rename and cast decoded fields to the table schema. Nothing is filtered or corrected."""
    row = struct(
        *(table_value(field, exact).alias(field.column) for field in feed.table_fields)
    )
    return messages.select(*keep, once(row).alias("_row")).select(*keep, "_row.*")


def to_rows(
    records: DataFrame, feed: Feed, keep: Sequence[str] = (), exact: bool = False
) -> DataFrame:
    """Convert each topic record to a typed table row."""
    return normalize(decode(records, feed, keep, exact), feed, keep, exact)


def table_value(field: Field, exact: bool = False) -> Column:
    """Cast a decoded field to its table column type."""
    if field.kind is FieldKind.AMOUNT:
        return to_decimal(field.name) if exact else to_float(field.name)
    if field.kind is FieldKind.EPOCH_MS:
        return from_epoch_ms(field.name)
    return col(field.name)


def to_dead_letters(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the original records that would produce a null column, with the failure reason."""
    invalid_rows = to_rows(records, feed, keep=RECORD_SCHEMA.names).filter(
        ~all_not_null(*feed.columns)
    )
    value_size = coalesce(octet_length("value"), lit(0)).cast("long")
    reason = (
        when(value_size == 0, "empty")
        .when(is_json_object(decode_utf8("value")), "bad_fields")
        .otherwise("malformed")
    )
    null_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in feed.columns)
    )
    return (
        invalid_rows.withColumns(
            {"feed": lit(feed.name), "reason": reason, "value_bytes": value_size}
        )
        .withColumn("null_columns", when(col("reason") == "bad_fields", null_columns))
        .select(*DEAD_LETTER_SCHEMA.names)
    )


def preview_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return each record's topic and message fields as strings, regardless of JSON type."""
    field_names = [field.name for field in feed.fields]
    display_values = col("_shown")
    parsed = records.withColumn(
        "_shown", once(display_texts(extract_json_fields("value", (), field_names)))
    )
    return parsed.select(
        "topic", *(display_values[i].alias(name) for i, name in enumerate(field_names))
    )
