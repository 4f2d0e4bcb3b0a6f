"""Jobs that run producers and consumers as streaming queries until they catch up with a recording."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK, FEEDS, KLINE, Feed
from tickloom.ingest.messages import preview_records
from tickloom.plans.common import union_feeds
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path
from tickloom.streaming.deployment import Deployment
from tickloom.streaming.producer import Producer
from tickloom.streaming.supervisor import Supervisor


def kline_frames_to_topic(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run the candle producer, and return the fields of every message it published."""
    return _run_producer(
        Recording(spark, source), _create_deployment(spark, work_dir), KLINE
    )


def book_frames_to_topic(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run the quote producer, and return the fields of every message it published."""
    return _run_producer(
        Recording(spark, source), _create_deployment(spark, work_dir), BOOK
    )


def kline_stream_ingest(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run the candle consumer over the recorded topic, and return its output table."""
    consumer = _create_deployment(spark, work_dir).consumer(
        KLINE, Recording(spark, source).topic(KLINE)
    )
    consumer.catch_up(spark)
    return consumer.table.read(spark)


def book_stream_ingest(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run the quote consumer over the recorded topic, and return its output table."""
    consumer = _create_deployment(spark, work_dir).consumer(
        BOOK, Recording(spark, source).topic(BOOK)
    )
    consumer.catch_up(spark)
    return consumer.table.read(spark)


def kline_decimal_ingest(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run the candle consumer with exact decimal amounts to avoid 32-bit float precision loss."""
    topic = Recording(spark, source).topic(KLINE)
    consumer = _create_deployment(spark, work_dir).consumer(
        KLINE, topic, exact=True, keep_position=True
    )
    consumer.catch_up(spark)
    return consumer.table.read(spark)


def kline_end_to_end(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Stream candle frames through producer, topic and consumer, and return the table."""
    return _run_feed_pipeline(
        Recording(spark, source), _create_deployment(spark, work_dir), KLINE
    )


def book_end_to_end(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Stream quote frames through producer, topic and consumer, and return the table."""
    return _run_feed_pipeline(
        Recording(spark, source), _create_deployment(spark, work_dir), BOOK
    )


def all_feeds_run(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Run both producers and both consumers concurrently, and reconcile output with the input frames."""
    recording = Recording(spark, source)
    deployment = _create_deployment(spark, work_dir)
    producers = [_producer(recording, deployment, feed) for feed in FEEDS]
    with Supervisor(spark) as supervisor:
        supervisor.start([*producers, *map(deployment.consumer, FEEDS)])
        supervisor.drain()
    return union_feeds(lambda feed: deployment.account(feed, recording.frames(feed)))


def replay_topic(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Replay all retained candle topic records into a table seeded with the recorded history."""
    recording = Recording(spark, source)
    consumer = _create_deployment(spark, work_dir).consumer(
        KLINE, recording.topic(KLINE)
    )
    consumer.table.append(recording.table(KLINE), "history")
    consumer.replaying().catch_up(spark)
    return consumer.table.read(spark)


def _create_deployment(spark: SparkSession, work_dir: str | None) -> Deployment:
    return Deployment(work_dir or new_temp_path(spark, "services"))


def _producer(data: Recording, site: Deployment, feed: Feed) -> Producer:
    return site.producer(feed, data.frame_source(feed), data.subscription_source())


def _run_producer(data: Recording, site: Deployment, feed: Feed) -> DataFrame:
    _producer(data, site, feed).catch_up(data.spark)
    return preview_records(site.topic(feed).read(data.spark), feed)


def _run_feed_pipeline(data: Recording, site: Deployment, feed: Feed) -> DataFrame:
    _producer(data, site, feed).catch_up(data.spark)
    site.consumer(feed).catch_up(data.spark)
    return site.table(feed).read(data.spark)
