"""Jobs for the candle dashboards: series, indicators and market overviews."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import candles, indicators, overview, swings
from tickloom.feeds import BOOK, KLINE
from tickloom.plans.common import load_candles, load_quotes
from tickloom.sources.recording import RecordingSource, Recording


def candle_series(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Deduplicate candle revisions to the current one per symbol, interval and start time."""
    return candles.current_candles(Recording(spark, source).table(KLINE))


def candle_gap_fill(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Build continuous minute series by forward-filling the close across gaps of up to an hour."""
    return candles.fill_gaps(load_candles(spark, source))


def candle_rollups(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Roll up minute candles to 5-minute, 15-minute, hourly and daily candles."""
    return candles.build_rollups(load_candles(spark, source))


def rolling_24h_ticker(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute the trailing 24-hour open, high, low, volume and change for each minute."""
    return candles.rolling_ticker(load_candles(spark, source))


def daily_running_vwap(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute the running intraday volume-weighted average price for each minute."""
    return candles.running_vwap(load_candles(spark, source))


def bollinger_bands(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute the 20-candle moving average with bands at two standard deviations."""
    return indicators.bollinger_bands(load_candles(spark, source))


def ema_macd(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute EMAs, MACD and the MACD signal line over each symbol's full history."""
    return indicators.ema_macd(load_candles(spark, source))


def rsi_atr(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute the 14-candle relative strength index and average true range."""
    return indicators.rsi_atr(load_candles(spark, source))


def realized_volatility(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute hourly volatility from minute returns and from high-low ranges."""
    return indicators.realized_volatility(load_candles(spark, source))


def max_drawdown(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find each symbol's largest peak-to-trough decline and when it recovered."""
    return indicators.max_drawdown(load_candles(spark, source))


def volume_spikes(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find minutes with more than five times the median volume of the preceding hour."""
    return indicators.volume_spikes(load_candles(spark, source))


def swing_points(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find alternating swing highs and lows, each confirmed by a 1% reversal."""
    return swings.swing_points(load_candles(spark, source))


def top_movers(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Return the top five gainers and losers for each hour."""
    return overview.top_movers(load_candles(spark, source))


def market_index(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute an equal-weight index of all symbols, with advance and decline counts."""
    return overview.market_index(load_candles(spark, source))


def quote_at_candle_close(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Join each candle to the best bid and ask as of the end of its minute."""
    stored_quotes = Recording(spark, source).table(BOOK)
    return overview.with_quote_at_close(load_candles(spark, source), stored_quotes)


def daily_symbol_report(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Report each symbol's daily close, volume, market share, quote count and median spread."""
    return overview.daily_report(
        load_candles(spark, source), load_quotes(spark, source)
    )
