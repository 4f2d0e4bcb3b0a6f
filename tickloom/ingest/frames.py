"""Producer transforms: validate raw frames, filter by subscription and flatten to messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.feeds import KLINE, Feed, Field, FieldKind
from tickloom.functions.columns import once
from tickloom.functions.documents import (
    ABSENT,
    display_texts,
    encode_record,
    extract_json_fields,
    string_content,
)
from tickloom.functions.market import stream_name
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.landing import FRAME_SCHEMA

REJECT_SCHEMA = StructType(
    [
        StructField("feed", StringType()),
        *FRAME_SCHEMA,
        StructField("reason", StringType()),
        StructField("missing_keys", StringType()),
    ]
)

# Field kinds that are not encoded as JSON strings in a message.
_UNQUOTED_KINDS = (FieldKind.FLAG, FieldKind.INTEGER, FieldKind.EPOCH_MS)


def parse_frames(frames: DataFrame, feed: Feed) -> DataFrame:
    """Parse each frame once and add the columns needed downstream.

    Adds the JSON text of every message field, `stream` (null if the frame does not identify one)
    and, for rejected frames, `reason` and `missing_keys`. A key with a null or mistyped value
    counts as present, since validating values is left to the consumer.
    """
    keys = [field.key for field in feed.fields]
    json_values = col("_members")
    has_missing_key = array_contains(json_values, ABSENT)
    missing_keys = (when(json_values[i] == ABSENT, key) for i, key in enumerate(keys))
    return (
        frames.withColumn(
            "_members", once(extract_json_fields("value", feed.payload, keys))
        )
        .select(
            *frames.columns,
            *(json_values[i].alias(field.name) for i, field in enumerate(feed.fields)),
            when(json_values.isNull(), "malformed")
            .when(has_missing_key, "missing_key")
            .alias("reason"),
            when(has_missing_key, concat_ws(",", *missing_keys)).alias("missing_keys"),
        )
        .withColumn(
            "stream", stream_name(lower(string_content("symbol")), _channel(feed))
        )
    )


def with_stream(frames: DataFrame, feed: Feed) -> DataFrame:
    """Add only the `stream` column, which requires just the symbol and interval keys."""
    return parse_frames(frames, feed.only("symbol", "interval")).select(
        *frames.columns, "stream"
    )


def filter_accepted(parsed_frames: DataFrame) -> DataFrame:
    return parsed_frames.filter(col("reason").isNull())


def filter_rejected(parsed_frames: DataFrame, feed: Feed) -> DataFrame:
    """Return frames with malformed JSON or missing keys, including their raw text."""
    rejected = parsed_frames.filter(col("reason").isNotNull())
    return rejected.withColumn("feed", lit(feed.name)).select(*REJECT_SCHEMA.names)


def subscribed_streams(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct subscribed stream names, without normalizing them."""
    return subscriptions.select(
        stream_name("symbol", "channel").alias("stream")
    ).distinct()


def subscribed_feed_streams(subscriptions: DataFrame, feed: Feed) -> DataFrame:
    """Return the subscribed streams on the feed's channel."""
    return subscribed_streams(subscriptions.filter(col("channel") == feed.channel))


def filter_subscribed(
    parsed_frames: DataFrame, subscriptions: DataFrame, feed: Feed
) -> DataFrame:
    """Keep frames whose symbol is subscribed on the feed's channel.

    The subscriptions table grows with every reconnect but has few distinct streams, so they can
    usually be broadcast to avoid shuffling the frames.
    """
    streams = broadcast_if_small(subscribed_feed_streams(subscriptions, feed))
    return parsed_frames.join(streams, "stream", "left_semi")


def message_value(feed: Feed) -> Column:
    """Serialize a parsed frame as a flat JSON message, preserving each value's JSON type."""
    return encode_record({field.name: field.name for field in feed.fields})


def message_key(by_symbol: bool = False) -> Column:
    """Return the message key: the symbol if `by_symbol` is set, otherwise null.

    A null key spreads a high-volume symbol across all partitions; a symbol key routes it to one.
    """
    return (string_content("symbol") if by_symbol else lit(None)).cast("binary")


def to_messages(frames: DataFrame, subscriptions: DataFrame, feed: Feed) -> DataFrame:
    """Build the `key` and `value` to publish for each valid frame of a subscribed symbol."""
    subscribed = filter_subscribed(
        filter_accepted(parse_frames(frames, feed)), subscriptions, feed
    )
    return subscribed.select(
        message_key().alias("key"), message_value(feed).alias("value")
    )


def to_fields(frames: DataFrame, subscriptions: DataFrame, feed: Feed) -> DataFrame:
    """Return the fields a consumer would decode from `to_messages`, skipping serialization."""
    subscribed = filter_subscribed(
        filter_accepted(parse_frames(frames, feed)), subscriptions, feed
    )
    formatted = with_display_text(
        subscribed,
        [field.name for field in feed.fields if field.kind not in _UNQUOTED_KINDS],
    )
    return formatted.select(
        *(_decode_field(field).alias(field.name) for field in feed.fields)
    )


def with_display_text(
    parsed_frames: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Replace the raw JSON in the `field_names` columns with human-readable text."""
    formatted = parsed_frames.withColumn(
        "_shown", once(display_texts(array(*field_names)))
    )
    display_columns = {name: col("_shown")[i] for i, name in enumerate(field_names)}
    return formatted.withColumns(display_columns).drop("_shown")


def _channel(feed: Feed) -> Column:
    if feed.name == KLINE.name:
        return concat(lit("kline_"), string_content("interval"))
    return lit(feed.channel)


def _decode_field(field: Field) -> Column:
    text = col(field.name)
    if field.kind is FieldKind.FLAG:
        return when(text.isin("true", "false"), text == "true")
    if field.kind in (FieldKind.INTEGER, FieldKind.EPOCH_MS):
        return text.try_cast("long")
    return text
