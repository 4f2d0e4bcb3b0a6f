"""Feed health monitoring and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK, KLINE, Feed
from tickloom.ingest.frames import to_fields
from tickloom.ingest.messages import normalize, to_rows
from tickloom.monitoring import audits, connections, consistency, topics
from tickloom.plans.common import load_candles, load_quotes, union_feeds
from tickloom.sources.layout import partition_by_day, compact_partitions
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path


def stream_traffic(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report the frame count, byte count and subscription status of each stream."""
    recording = Recording(spark, source)
    subscriptions = recording.subscriptions()
    return union_feeds(
        lambda feed: connections.stream_traffic(
            recording.frames(feed), subscriptions, feed
        )
    )


def frame_schema_drift(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report the keys and JSON types observed in exchange frames, and when each was first seen."""
    return connections.schema_drift(union_feeds(Recording(spark, source).frames))


def feed_outages(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find periods in which a feed received no frames for longer than a reconnect takes."""
    return connections.outages(union_feeds(Recording(spark, source).frames))


def connection_summary(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Summarize each socket connection's subscriptions, deliveries and longest stall."""
    recording = Recording(spark, source)
    return connections.connection_summary(
        union_feeds(recording.frames), recording.subscriptions()
    )


def subscription_freshness(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report whether each subscribed stream is live, stale or missing from its table."""
    recording = Recording(spark, source)
    return connections.subscription_freshness(
        recording.subscriptions(), recording.table(KLINE), recording.table(BOOK)
    )


def topic_partition_health(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report each topic partition's load, offset gaps and timestamp regressions."""
    return topics.partition_health(union_feeds(Recording(spark, source).records))


def out_of_order_quotes(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Measure how often and by how much each symbol's quote messages arrive out of order."""
    return topics.quote_disorder(Recording(spark, source).records(BOOK))


def feed_latency(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute exact hourly percentiles of the latency from the exchange to the quote topic."""
    return topics.quote_latency(Recording(spark, source).records(BOOK))


def float_precision_loss(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Measure the precision lost by storing each symbol's amounts as 32-bit floats."""
    recording = Recording(spark, source)
    return union_feeds(
        lambda feed: topics.precision_loss(recording.records(feed), feed)
    )


def frame_topic_reconcile(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Reconcile valid, subscribed frames with their topic to find missing or duplicate records."""
    recording = Recording(spark, source)

    def reconcile_feed(feed: Feed) -> DataFrame:
        expected_df = normalize(
            to_fields(recording.frames(feed), recording.subscriptions(), feed), feed
        )
        return topics.reconcile(
            expected_df, to_rows(recording.records(feed), feed), feed
        )

    return union_feeds(reconcile_feed).withColumnsRenamed(
        {"sent": "frame_rows", "held": "topic_rows"}
    )


def topic_table_reconcile(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Reconcile each topic with its table to find missing or duplicate rows."""
    recording = Recording(spark, source)

    def reconcile_feed(feed: Feed) -> DataFrame:
        return topics.reconcile(
            to_rows(recording.records(feed), feed), recording.table(feed), feed
        )

    return union_feeds(reconcile_feed).withColumnsRenamed(
        {"sent": "topic_rows", "held": "table_rows"}
    )


def consumer_lag(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report each table's consumer lag per topic partition, and the offset to resume from."""
    recording = Recording(spark, source)

    def compute_lag(feed: Feed) -> DataFrame:
        return topics.consumer_lag(
            recording.records(feed), recording.table(feed, keep_position=True), feed
        )

    return union_feeds(compute_lag)


def candle_quality_audit(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Quarantine candle revisions that fail a data quality rule, and count violations per rule."""
    candles_df = Recording(spark, source).table(KLINE)
    path = f"{work_dir or new_temp_path(spark, 'audit')}/quarantine/candles"
    quarantine_df = compact_partitions(
        audits.failing_candles(candles_df), path, partition_by_day("starttime")
    )
    return audits.breach_report(quarantine_df, list(audits.candle_rules()), candles_df)


def quote_quality_audit(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Quarantine quotes that fail a data quality rule, and count violations per rule."""
    quotes_df = Recording(spark, source).table(BOOK)
    path = f"{work_dir or new_temp_path(spark, 'audit')}/quarantine/quotes"
    quarantine_df = compact_partitions(
        audits.failing_quotes(quotes_df), path, partition_by_day("transactiontime")
    )
    return audits.breach_report(quarantine_df, list(audits.quote_rules()), quotes_df)


def candle_revision_conflicts(
    spark: SparkSession, source: RecordingSource
) -> DataFrame:
    """Find candles with conflicting stored revisions."""
    return consistency.revision_conflicts(Recording(spark, source).table(KLINE))


def candle_gaps(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find ranges of minutes without a closed candle, so that they can be backfilled."""
    return consistency.candle_gaps(Recording(spark, source).table(KLINE))


def crossed_quote_episodes(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find periods in which a symbol's book was locked or crossed (bid >= ask)."""
    return consistency.crossed_episodes(Recording(spark, source).table(BOOK))


def cross_feed_check(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find minutes covered by only one feed, and quotes outside their candle's price range."""
    return consistency.feed_agreement(
        load_candles(spark, source), load_quotes(spark, source)
    )
