"""Connection monitoring: traffic, outages, schema drift and stale subscriptions.

Functions that take `frames` expect the landed frames of all feeds, with a `feed` column.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    struct,
    when,
)

from tickloom.feeds import BOOK, KLINE, Feed
from tickloom.functions.columns import all_not_null, once
from tickloom.functions.documents import (
    json_type,
    object_at,
    json_skeleton,
    parse_document,
)
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from tickloom.ingest.frames import subscribed_streams, with_stream
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.series import Series, previous, running_sum
from tickloom.sources.storage import materialize

RECONNECT_DELAY = 5 * SECOND
FRAME_OBJECT_PATHS = ("$", "$.data", "$.data.k")

_ARRIVAL_BLOCK = 10 * MINUTE


def stream_traffic(
    frames: DataFrame, subscriptions: DataFrame, feed: Feed
) -> DataFrame:
    """Return the frame count, byte count and subscription status for each stream of a feed."""
    traffic = (
        with_stream(frames, feed)
        .groupBy("stream")
        .agg(
            count("*").alias("frames"),
            F.sum(octet_length("value")).alias("bytes"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .filter(all_not_null("stream"))
    )
    subscribed = subscribed_streams(subscriptions).withColumn("subscribed", lit(True))
    return traffic.join(subscribed, "stream", "left").fillna({"subscribed": False})


def schema_drift(frames: DataFrame) -> DataFrame:
    """Return each observed JSON key and type with its frame count and first and last seen times.

    Frames are grouped by JSON skeleton first, so each distinct skeleton is parsed only once.
    """
    skeletons = frames.groupBy("feed", json_skeleton("value").alias("outline")).agg(
        count("*").alias("frames"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    objects = (
        struct(lit(path).alias("parent"), object_at("document", path).alias("members"))
        for path in FRAME_OBJECT_PATHS
    )
    return (
        skeletons.withColumn("document", once(parse_document("outline")))
        .select("*", inline(array(*objects)))
        .select("*", explode("members").alias("name", "member"))
        .groupBy("feed", "parent", "name", json_type("member").alias("json_type"))
        .agg(
            F.sum("frames").alias("frames"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def outages(frames: DataFrame, gap_threshold: timedelta = RECONNECT_DELAY) -> DataFrame:
    """Find feed-wide outages and count the frames that other feeds received during each one.

    An outage cannot fit inside a time bucket as wide as the threshold, so frames are pre-aggregated
    by bucket. The frame count is a difference of running totals, which need per-timestamp counts
    only in the few buckets where an outage starts or ends.
    """
    bucket = time_bucket("received_at", gap_threshold).alias("slot")
    arrivals = frames.select("feed", "received_at", bucket)
    buckets = materialize(
        arrivals.groupBy("feed", "slot").agg(
            F.min("received_at").alias("received_at"),
            F.max("received_at").alias("last"),
            count("*").alias("count"),
        )
    )
    timeline = Series((), ("received_at",), time_bucket("received_at", HOUR))
    lagged = replace(timeline, keys=("feed",)).scan(
        buckets, silent_from=previous("last")
    )
    outage_boundaries = materialize(
        lagged.filter(
            micros_between("silent_from", "received_at") > micros(gap_threshold)
        ).select(
            "feed",
            "silent_from",
            col("received_at").alias("silent_until"),
            explode(array("silent_from", "received_at")).alias("received_at"),
        )
    )

    boundary_buckets = broadcast_if_small(outage_boundaries.select(bucket))
    timestamp_counts = (
        arrivals.join(boundary_buckets, "slot", "left_semi")
        .groupBy("received_at")
        .count()
    )
    bucket_counts = buckets.join(boundary_buckets, "slot", "left_anti").select(
        *timestamp_counts.columns
    )
    running_totals = timeline.scan(
        timestamp_counts.union(bucket_counts), through=running_sum("count")
    )
    other_feed_frames = F.max(col("through") - col("count")) - F.min("through")
    return (
        outage_boundaries.join(running_totals, "received_at")
        .groupBy("feed", "silent_from", "silent_until")
        .agg(
            seconds_between("silent_from", "silent_until").alias("seconds"),
            other_feed_frames.alias("other_feed_frames"),
        )
    )


def connection_summary(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Summarise subscriptions, traffic and the longest gap for each connection that has frames."""
    connection_keys = ("feed", "connection_id")
    timestamp_counts = frames.groupBy(
        *connection_keys, col("received_at").alias("first_frame")
    ).agg(count("*").alias("frames"), lit(0.0).alias("longest_silence"))
    series = Series(
        connection_keys, ("first_frame",), time_bucket("first_frame", _ARRIVAL_BLOCK)
    )
    intervals = series.with_block(
        timestamp_counts.withColumn("last_frame", col("first_frame"))
    )
    blocks = _merge_frame_intervals(intervals, series.block_keys, series.inside_block)
    frame_stats = _merge_frame_intervals(blocks, series.keys, series.across_blocks)
    subscription_stats = subscriptions.groupBy("connection_id").agg(
        F.min("connected_at").alias("connected_at"),
        count_distinct("symbol", "channel").alias("streams"),
    )
    return frame_stats.join(subscription_stats, "connection_id", "left").select(
        *connection_keys,
        "connected_at",
        coalesce("streams", lit(0)).alias("streams"),
        "frames",
        "first_frame",
        "last_frame",
        "longest_silence",
    )


def _merge_frame_intervals(
    intervals: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Merge each key's frame intervals into one, tracking the longest gap in or between them."""
    gap_seconds = seconds_between(F.lag("last_frame").over(window), "first_frame")
    return (
        intervals.withColumn(
            "longest_silence", greatest("longest_silence", gap_seconds)
        )
        .groupBy(*keys)
        .agg(
            F.sum("frames").alias("frames"),
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            F.max("longest_silence").alias("longest_silence"),
        )
    )


def subscription_freshness(
    subscriptions: DataFrame,
    revisions: DataFrame,
    stored_quotes: DataFrame,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Classify subscribed streams as live, stale or silent.

    Lag is measured against the latest row in the stream's channel.
    """

    def get_latest_times(df: DataFrame, feed: Feed) -> DataFrame:
        per_symbol = df.groupBy("symbol").agg(
            F.max(feed.time_column).alias("last_time")
        )
        return per_symbol.withColumn("channel", lit(feed.channel))

    latest_times = get_latest_times(
        revisions.filter(col("interval") == "1m"), KLINE
    ).unionByName(get_latest_times(stored_quotes, BOOK))
    streams = materialize(
        latest_times.groupBy(lower("symbol").alias("symbol"), "channel").agg(
            F.max("last_time").alias("last_time")
        )
    )
    channels = streams.groupBy("channel").agg(F.max("last_time").alias("channel_time"))
    lag = seconds_between("last_time", "channel_time")
    status = (
        when(lag.isNull(), "silent")
        .when(lag > stale_after.total_seconds(), "stale")
        .otherwise("live")
    )
    return (
        subscriptions.filter(col("channel").isin(KLINE.channel, BOOK.channel))
        .select("symbol", "channel")
        .distinct()
        .join(streams.join(channels, "channel"), ["symbol", "channel"], "left")
        .select(
            "symbol",
            "channel",
            "last_time",
            lag.alias("lag_seconds"),
            status.alias("status"),
        )
    )
