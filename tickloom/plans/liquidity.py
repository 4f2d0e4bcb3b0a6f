"""Jobs for the quote dashboards: prices, spreads, order flow and compact summaries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import microstructure, quotes, summaries
from tickloom.feeds import BOOK
from tickloom.plans.common import load_quotes
from tickloom.sources.layout import partition_by_day, compact_partitions
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path


def latest_quote(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return the latest best bid and ask for each symbol."""
    return quotes.latest_quotes(Recording(spark, source).table(BOOK))


def quote_bars(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Aggregate quotes into one-minute bars of mid price, spread and book imbalance."""
    return quotes.minute_bars(load_quotes(spark, source))


def quote_snapshots(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Resample quotes at ten-second intervals, so that symbols can be compared."""
    return quotes.build_snapshots(Recording(spark, source).table(BOOK))


def quote_price_history(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Build each symbol's bid and ask history with validity intervals (SCD Type 2)."""
    return quotes.price_history(load_quotes(spark, source))


def time_weighted_spread(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute hourly spread and depth, weighted by quote duration."""
    return microstructure.time_weighted_liquidity(Recording(spark, source).table(BOOK))


def order_flow_imbalance(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute order flow imbalance (net buying pressure) per minute."""
    return microstructure.order_flow(load_quotes(spark, source))


def quote_markouts(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute mid price markouts 1, 10 and 60 seconds after a quote, by book imbalance direction."""
    return microstructure.markouts(load_quotes(spark, source))


def flash_moves(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find minutes with quotes that deviate by more than 1% from a price in the preceding minute."""
    return microstructure.flash_moves(Recording(spark, source).table(BOOK))


def approx_spread_quantiles(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Estimate median and tail spreads per symbol, by day and overall."""
    return summaries.spread_quantiles(load_quotes(spark, source))


def approx_distinct_updates(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Store hourly sketches of update ids, and estimate distinct updates per period from them."""
    sketches_df = summaries.hourly_update_sketches(Recording(spark, source).table(BOOK))
    path = f"{work_dir or new_temp_path(spark, 'sketches')}/tables/update_sketches"
    return summaries.distinct_updates(
        compact_partitions(sketches_df, path, partition_by_day("hour_start"))
    )


def heavy_price_levels(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find the most frequently quoted price bands for each symbol."""
    return summaries.frequent_price_bands(load_quotes(spark, source))


def quote_stratified_sample(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return a reproducible, weighted random sample of up to 200 quotes per symbol."""
    return summaries.stratified_sample(load_quotes(spark, source))
