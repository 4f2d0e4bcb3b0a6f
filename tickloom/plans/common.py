"""Helpers shared by the jobs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.analytics.candles import deduplicate_minute_candles
from tickloom.analytics.quotes import clean_quotes
from tickloom.feeds import BOOK, FEEDS, KLINE, Feed
from tickloom.sources.recording import RecordingSource, Recording


def load_candles(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Load cleaned one-minute candles from a recording."""
    return deduplicate_minute_candles(Recording(spark, source).table(KLINE))


def load_quotes(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Load valid, deduplicated quotes from a recording."""
    return clean_quotes(Recording(spark, source).table(BOOK))


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of `build_df` for all feeds, with the feed name as the first column."""

    def build_labelled_df(feed: Feed) -> DataFrame:
        return build_df(feed).drop("feed").select(lit(feed.name).alias("feed"), "*")

    return reduce(DataFrame.unionByName, map(build_labelled_df, FEEDS))
