"""Producer service that validates landed frames, publishes messages and stores rejects."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.feeds import Feed
from tickloom.ingest import frames
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.landing import FrameSource
from tickloom.sources.subscriptions import Subscriptions
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.service import Service, cached, run_writes_concurrently

UNSUBSCRIBED_SCHEMA = StructType(
    [
        StructField("stream", StringType()),
        StructField("frames", LongType()),
        StructField("counted_at", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Producer(Service):
    """Publishes valid frames for subscribed symbols and writes all invalid frames to `rejects`.

    Valid frames with no subscription are counted per stream and batch in `unsubscribed`.
    Subscriptions are reloaded for every batch, so adding one needs no restart. A batch is
    committed only after delivery, so the service can stop at any time without data loss.
    """

    feed: Feed
    landed: FrameSource
    subscriptions: Subscriptions
    topic: Topic
    rejects: Table
    unsubscribed: Table
    checkpoint: str
    key_by_symbol: bool = False

    @property
    def name(self) -> str:
        return f"{self.feed.name}-producer"

    def source(self, spark: SparkSession) -> DataFrame:
        is_valid = col("reason").isNull()
        return frames.parse_frames(self.landed.stream(spark), self.feed).select(
            "connection_id",
            "received_at",
            "stream",
            "reason",
            "missing_keys",
            when(~is_valid, col("value")).alias("value"),
            frames.message_key(self.key_by_symbol).alias("key"),
            when(is_valid, frames.message_value(self.feed)).alias("message"),
        )

    def process(self, df: DataFrame, batch: str) -> None:
        streams_df = frames.subscribed_feed_streams(
            self.subscriptions.read(df.sparkSession), self.feed
        )
        with cached(df), cached(streams_df):
            valid_df = frames.filter_accepted(df)
            lookup_df = broadcast_if_small(streams_df)
            subscribed_df = valid_df.join(lookup_df, "stream", "left_semi")
            messages_df = subscribed_df.select("key", col("message").alias("value"))
            unsubscribed_counts_df = (
                valid_df.join(lookup_df, "stream", "left_anti")
                .groupBy("stream")
                .agg(
                    count("*").alias("frames"), current_timestamp().alias("counted_at")
                )
            )
            # Publish first to populate the cache, or concurrent writes would re-parse the frames.
            self.topic.publish(messages_df, batch)
            run_writes_concurrently(
                df.sparkSession,
                lambda: self.rejects.append(
                    frames.filter_rejected(df, self.feed), batch
                ),
                lambda: self.unsubscribed.append(unsubscribed_counts_df, batch),
            )
