"""Jobs that run live views as streaming queries until they catch up with a recording's topics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK, KLINE
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path
from tickloom.sources.topics import Topic
from tickloom.streaming.candle_views import (
    CandleRollup,
    CandleTable,
    LiveCandles,
    PriceAlerts,
)
from tickloom.streaming.quote_views import (
    CandlesWithQuotes,
    DistinctQuotes,
    PriceBoard,
    QuoteSessions,
    SpreadWindows,
)
from tickloom.streaming.views import LiveView


def live_candle_series(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest candle per symbol and minute, updated as on-time revisions arrive."""
    return _run_live_view(
        spark, LiveCandles, work_dir, Recording(spark, source).topic(KLINE)
    )


def candle_table_upsert(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Upsert the candle topic into a copy of the stored history, keeping the latest candle per key."""
    recording = Recording(spark, source)
    view = CandleTable(_folder(spark, CandleTable, work_dir), recording.topic(KLINE))
    view.seed(recording.table(KLINE))
    view.catch_up(spark)
    return view.read(spark)


def stream_candle_rollup(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the stream of closed one-minute candles into five-minute candles."""
    return _run_live_view(
        spark, CandleRollup, work_dir, Recording(spark, source).topic(KLINE)
    )


def stream_price_alerts(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a close differs from the previous minute's close by more than 0.5%."""
    return _run_live_view(
        spark, PriceAlerts, work_dir, Recording(spark, source).topic(KLINE)
    )


def live_latest_quote(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live view of the latest best bid and ask for each symbol."""
    return _run_live_view(
        spark, PriceBoard, work_dir, Recording(spark, source).topic(BOOK)
    )


def stream_quote_dedup(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the quote topic, so that redelivered quotes are stored only once."""
    return _run_live_view(
        spark, DistinctQuotes, work_dir, Recording(spark, source).topic(BOOK)
    )


def stream_spread_windows(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Compute quote count, spread and price range per symbol over sliding five-minute windows."""
    return _run_live_view(
        spark, SpreadWindows, work_dir, Recording(spark, source).topic(BOOK)
    )


def stream_quote_sessions(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Group each symbol's quotes into session windows, split by gaps of more than 30 seconds."""
    return _run_live_view(
        spark, QuoteSessions, work_dir, Recording(spark, source).topic(BOOK)
    )


def stream_candle_quote_join(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Enrich each closed candle message with the quote count, best bid and best ask for its minute."""
    recording = Recording(spark, source)
    return _run_live_view(
        spark,
        CandlesWithQuotes,
        work_dir,
        recording.topic(BOOK),
        recording.topic(KLINE),
    )


def _folder(spark: SparkSession, kind: type[LiveView], work_dir: str | None) -> str:
    return f"{work_dir or new_temp_path(spark, 'live')}/views/{kind.name}"


def _run_live_view(
    spark: SparkSession, kind: type[LiveView], work_dir: str | None, *topics: Topic
) -> DataFrame:
    view = kind(_folder(spark, kind, work_dir), *topics)
    view.catch_up(spark)
    return view.read(spark)
