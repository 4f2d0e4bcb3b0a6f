"""Individual ingestion stages from raw frame to table row, run in batch for inspection or backfills."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.candles import current_candles
from tickloom.feeds import BOOK, KLINE, Feed, FieldKind
from tickloom.functions.casts import from_epoch_ms, to_decimal, to_float
from tickloom.ingest import frames, messages
from tickloom.ingest.repair import repair
from tickloom.plans.common import union_feeds
from tickloom.sources.landing import FRAME_SCHEMA, land_as_text, scan_landed_text
from tickloom.sources.layout import partition_by_day, compact_partitions
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path, materialize
from tickloom.sources.tables import ParquetTable, new_batch_name
from tickloom.sources.topics import POSITION_COLUMNS, RECORD_SCHEMA
from tickloom.streaming.deployment import Deployment

_ARRIVAL_COLUMNS = ("connection_id", "received_at")


def subscribed_candles(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Build one-minute candles for each subscribed symbol directly from the landed frames."""
    recording = Recording(spark, source)
    fields_df = frames.to_fields(
        recording.frames(KLINE), recording.subscriptions(), KLINE
    )
    return current_candles(messages.normalize(fields_df, KLINE))


def frame_scan(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Write the frames of both feeds as text in hourly partitions, and read the lines back."""
    path = f"{work_dir or new_temp_path(spark, 'landing')}/frames"
    land_as_text(union_feeds(Recording(spark, source).frames), path)
    return scan_landed_text(spark, path)


def frame_reject(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Quarantine frames with invalid JSON or a missing key, and return the quarantine table."""
    recording = Recording(spark, source)
    rejected_df = union_feeds(
        lambda feed: frames.filter_rejected(
            frames.parse_frames(recording.frames(feed), feed), feed
        )
    )
    path = f"{work_dir or new_temp_path(spark, 'rejects')}/quarantine/frames"
    return compact_partitions(rejected_df, path, partition_by_day("received_at"))


def stream_name(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Derive each frame's stream name, such as `abcxyz@kline_1m`, or null if it has none."""
    recording = Recording(spark, source)

    def extract_stream_names(feed: Feed) -> DataFrame:
        return frames.with_stream(recording.frames(feed), feed).select(
            *_ARRIVAL_COLUMNS, "stream"
        )

    return union_feeds(extract_stream_names)


def subscription_filter(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return the frames whose stream is subscribed on their own feed's channel."""
    recording = Recording(spark, source)

    def filter_feed(feed: Feed) -> DataFrame:
        frames_df = frames.with_stream(recording.frames(feed), feed)
        subscribed_df = frames.filter_subscribed(
            frames_df, recording.subscriptions(), feed
        )
        return subscribed_df.select("stream", *FRAME_SCHEMA.names)

    return union_feeds(filter_feed)


def kline_extract(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Extract the eleven message fields of each valid candle frame as text."""
    return _extract_fields_as_text(Recording(spark, source), KLINE)


def book_extract(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Extract the eight message fields of each valid quote frame as text."""
    return _extract_fields_as_text(Recording(spark, source), BOOK)


def json_encode(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Encode each valid frame as a flat JSON message."""
    recording = Recording(spark, source)

    def encode_feed(feed: Feed) -> DataFrame:
        valid_df = frames.filter_accepted(
            frames.parse_frames(recording.frames(feed), feed)
        )
        return valid_df.select(
            *_ARRIVAL_COLUMNS,
            frames.message_value(feed).cast("string").alias("message"),
        )

    return union_feeds(encode_feed)


def topic_publish(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Publish each feed's landed frames as one batch, and return all records in its topic."""
    recording = Recording(spark, source)
    deployment = Deployment(work_dir or new_temp_path(spark, "publish"))

    def publish_feed(feed: Feed) -> DataFrame:
        topic = deployment.topic(feed)
        frames_df = recording.frames(feed)
        topic.publish(
            frames.to_messages(frames_df, recording.subscriptions(), feed),
            new_batch_name(),
        )
        return topic.read(spark).selectExpr("topic", "string(key)", "string(value)")

    return union_feeds(publish_feed)


def topic_scan(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Stream each topic from its earliest offset into an archive, and return the raw records."""
    recording = Recording(spark, source)
    root = work_dir or new_temp_path(spark, "topic-archive")

    def archive_topic(feed: Feed) -> DataFrame:
        archive_path = f"{root}/archive/{feed.topic}"
        writer = (
            recording.topic(feed).stream(spark).writeStream.trigger(availableNow=True)
        )
        checkpoint_path = f"{root}/checkpoints/{feed.name}-archive"
        writer.start(
            archive_path, "parquet", checkpointLocation=checkpoint_path
        ).awaitTermination()
        return spark.read.schema(RECORD_SCHEMA).parquet(archive_path)

    return union_feeds(archive_topic)


def kline_decode(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Decode candle records with the declared schema, keeping their partition and offset."""
    return messages.decode(
        Recording(spark, source).records(KLINE), KLINE, keep=POSITION_COLUMNS
    )


def book_decode(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Decode quote records with the declared schema, keeping their partition and offset."""
    return messages.decode(
        Recording(spark, source).records(BOOK), BOOK, keep=POSITION_COLUMNS
    )


def kline_normalize(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Convert each candle record to a typed table row."""
    return messages.to_rows(Recording(spark, source).records(KLINE), KLINE)


def book_normalize(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Convert each quote record to a typed table row."""
    return messages.to_rows(Recording(spark, source).records(BOOK), BOOK)


def numeric_cast(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return each raw price and quantity in the topics with its 32-bit float and decimal casts."""
    amounts_df = _extract_message_values(Recording(spark, source), FieldKind.AMOUNT)
    return amounts_df.withColumns(
        {"as_float": to_float("sent"), "as_decimal": to_decimal("sent")}
    )


def epoch_ms_timestamp(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return each time value in the topics as raw epoch milliseconds and as a timestamp."""
    times_df = _extract_message_values(Recording(spark, source), FieldKind.EPOCH_MS)
    return times_df.withColumn("as_timestamp", from_epoch_ms("sent"))


def message_dead_letters(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Copy records that decode with a null field to a dead-letter table, and list the failure reasons."""
    recording = Recording(spark, source)
    dead_letters_df = union_feeds(
        lambda feed: messages.to_dead_letters(recording.records(feed), feed)
    )
    path = f"{work_dir or new_temp_path(spark, 'dead-letters')}/quarantine/messages"
    stored_df = compact_partitions(dead_letters_df, path, partition_by_day("timestamp"))
    return stored_df.select(
        "feed", *POSITION_COLUMNS, "reason", "null_columns", "value_bytes"
    )


def dead_letter_repair(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return repaired messages for dead letters whose values have only formatting errors."""
    recording = Recording(spark, source)
    dead_letters_df = materialize(
        union_feeds(
            lambda feed: messages.to_dead_letters(recording.records(feed), feed)
        )
    )
    return union_feeds(lambda feed: repair(dead_letters_df, feed))


def kline_table_append(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Append the retained candle topic to the candle table as one batch, and read the table."""
    return _load_topic_into_table(Recording(spark, source), KLINE, work_dir)


def book_table_append(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Append the retained quote topic to the quote table as one batch, and read the table."""
    return _load_topic_into_table(Recording(spark, source), BOOK, work_dir)


def table_scan(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Append the recorded quotes to the quote table, creating it if needed, and read it back in full."""
    table = ParquetTable.for_feed(work_dir or new_temp_path(spark, "table"), BOOK)
    table.append_bulk(Recording(spark, source).table(BOOK), new_batch_name())
    return table.read(spark)


def _extract_fields_as_text(data: Recording, feed: Feed) -> DataFrame:
    valid_df = frames.filter_accepted(frames.parse_frames(data.frames(feed), feed))
    field_names = [field.name for field in feed.fields]
    return frames.with_display_text(valid_df, field_names).select(*field_names)


def _extract_message_values(data: Recording, kind: FieldKind) -> DataFrame:
    def unpivot_fields(feed: Feed) -> DataFrame:
        field_names = [field.name for field in feed.fields_of(kind)]
        decoded_df = messages.decode(data.records(feed), feed, keep=POSITION_COLUMNS)
        return decoded_df.unpivot(list(POSITION_COLUMNS), field_names, "field", "sent")

    return union_feeds(unpivot_fields)


def _load_topic_into_table(
    data: Recording, feed: Feed, work_dir: str | None
) -> DataFrame:
    table = ParquetTable.for_feed(work_dir or new_temp_path(data.spark, "table"), feed)
    table.append_bulk(messages.to_rows(data.records(feed), feed), new_batch_name())
    return table.read(data.spark)
