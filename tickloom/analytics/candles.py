"""Deduplicate candle revisions into clean one-minute series and derive chart data from them.

The candle table stores every intermediate revision of a candle, so it must be deduplicated to
one revision per minute before it is aggregated or charted.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    try_sum,
    unix_micros,
    when,
)

from tickloom.feeds import KLINE
from tickloom.functions.columns import (
    all_of,
    double,
    is_finite,
    is_positive,
    all_not_null,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    is_whole_minute,
    micros,
    shift_time,
    time_bucket,
)
from tickloom.operators.latest import max_row_per_key
from tickloom.operators.nearby import with_bounded_windows, with_trailing_aggregates
from tickloom.operators.series import Series

CANDLE_KEY = ("starttime", "symbol", "interval")
PRICES = ("open", "high", "low", "close")

# Prefer closed revisions, then higher trade counts. The remaining columns are tie-breakers.
REVISION_ORDER = (
    "isKlineClosed",
    "num_trades",
    "close",
    "high",
    "low",
    "open",
    "volume",
)
FULL_REVISION_ORDER = (*REVISION_ORDER, "closetime")

ROLLUP_PERIODS = {"5m": 5 * MINUTE, "15m": 15 * MINUTE, "1h": HOUR, "1d": DAY}
MINUTES_PER_DAY = DAY // MINUTE


def current_candles(revisions: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each candle's top-ranked row, unvalidated, with `aggregates` over all its revisions."""
    keyed_df = revisions.filter(all_not_null(*CANDLE_KEY))
    current_df = max_row_per_key(keyed_df, CANDLE_KEY, FULL_REVISION_ORDER, *aggregates)
    return current_df.select(
        *KLINE.columns, *(c for c in current_df.columns if c not in KLINE.columns)
    )


def is_minute_revision() -> Column:
    """Check that a row is a minute-aligned, one-minute candle revision with a non-null symbol."""
    has_key = all_not_null("symbol", "starttime")
    return has_key & (col("interval") == "1m") & is_whole_minute("starttime")


def has_valid_values() -> Column:
    return all_of(map(is_positive, PRICES)) & (col("volume") >= 0) & is_finite("volume")


def deduplicate_minute_candles(revisions: DataFrame) -> DataFrame:
    """Return the top-ranked valid revision for each symbol and minute."""
    valid_df = revisions.filter(is_minute_revision() & has_valid_values())
    return max_row_per_key(valid_df, ("starttime", "symbol"), REVISION_ORDER)


def candle_history() -> Series:
    """Define the per-symbol candle time series, split into daily blocks of at most 1,440 rows."""
    return Series(("symbol",), ("starttime",), time_bucket("starttime", DAY))


def with_previous_close(candles: DataFrame) -> DataFrame:
    """Add `previous_close`, null unless the symbol has a candle exactly one minute earlier."""

    def get_previous_close(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy("starttime")
        is_consecutive = lag("starttime").over(ordered_window) == shift_time(
            "starttime", -MINUTE
        )
        return {
            "previous_close": when(is_consecutive, lag("close").over(ordered_window))
        }

    minute = time_bucket("starttime", MINUTE)
    return with_bounded_windows(
        candles, ["symbol"], minute, get_previous_close, block=MINUTES_PER_DAY, back=1
    )


def log_return() -> Column:
    """Compute a candle's log return. Requires the column added by `with_previous_close`."""
    return log(double("close") / double("previous_close"))


def minute_returns(candles: DataFrame) -> DataFrame:
    """Return `symbol`, epoch `minute` and log return `value` for candles with a previous close."""
    return (
        with_previous_close(candles)
        .filter(all_not_null("previous_close"))
        .select(
            "symbol",
            time_bucket("starttime", MINUTE).alias("minute"),
            log_return().alias("value"),
        )
    )


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll candles up into a longer OHLCV bar."""
    return [
        min_by("open", "starttime").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "starttime").alias("close"),
        F.sum(double("volume")).alias("volume"),
        try_sum(coalesce("num_trades", lit(0))).alias("num_trades"),
        count("*").alias("minutes"),
    ]


def resample_candles(candles: DataFrame, interval: timedelta) -> DataFrame:
    """Resample candles to `interval`, returning one row per symbol and `bucket_start`."""
    bucket = floor_time("starttime", interval).alias("bucket_start")
    return candles.groupBy("symbol", bucket).agg(*bar_aggregates())


def build_rollups(
    candles: DataFrame, periods: Mapping[str, timedelta] = ROLLUP_PERIODS
) -> DataFrame:
    """Roll candles up to all `periods`. Each must divide a day evenly so they share one shuffle."""
    if any(DAY % interval for interval in periods.values()):
        raise ValueError("Every period must divide a day.")
    buckets = (
        struct(
            lit(name).alias("period"),
            floor_time("starttime", interval).alias("bucket_start"),
        )
        for name, interval in periods.items()
    )
    return (
        candles.withColumn("day", time_bucket("starttime", DAY))
        .repartition("symbol", "day")
        .select("*", inline(array(*buckets)))
        .groupBy("symbol", "day", "period", "bucket_start")
        .agg(*bar_aggregates())
        .drop("day")
    )


def fill_gaps(candles: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Forward-fill gaps of up to `max_gap` with flat one-minute candles flagged as `filled`."""
    lookahead_minutes = max_gap // MINUTE + 1
    minute = time_bucket("starttime", MINUTE)
    windowed_df = with_bounded_windows(
        candles,
        ["symbol"],
        minute,
        lambda window: {
            "to_next": lead(minute).over(window.orderBy("starttime")) - minute
        },
        block=MINUTES_PER_DAY,
        ahead=lookahead_minutes,
    )
    minutes_to_fill = when(
        col("to_next") <= lookahead_minutes, col("to_next") - 1
    ).otherwise(0)
    step = col("step")
    is_filled = step > 0
    return windowed_df.withColumn(
        "step", explode(sequence(lit(0), minutes_to_fill))
    ).select(
        "symbol",
        timestamp_micros(unix_micros("starttime") + step * micros(MINUTE)).alias(
            "starttime"
        ),
        *(
            when(is_filled, col("close")).otherwise(col(name)).alias(name)
            for name in PRICES
        ),
        when(is_filled, lit(0).cast("float")).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )


def rolling_ticker(candles: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour open, high, low, volume and percent change for each candle."""
    aggregates = {
        "minutes": (count, "starttime"),
        "earliest": (F.min, struct("starttime", "open")),
        "high_24h": (F.max, "high"),
        "low_24h": (F.min, "low"),
        "volume_24h": (F.sum, double("volume")),
    }
    open_24h = double("earliest.open")
    return with_trailing_aggregates(
        candles, ["symbol"], "starttime", DAY, aggregates
    ).select(
        "symbol",
        "starttime",
        "close",
        "minutes",
        col("earliest.open").alias("open_24h"),
        "high_24h",
        "low_24h",
        "volume_24h",
        (100 * (double("close") - open_24h) / open_24h).alias("change_pct"),
    )


def running_vwap(candles: DataFrame) -> DataFrame:
    """Compute turnover and volume-weighted average price since midnight UTC for each candle.

    `volume` is turnover, so the traded quantity is estimated with the candle's typical price.
    """
    typical_price = (double("high") + double("low") + double("close")) / 3
    cumulative_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("starttime")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turnover = F.sum(double("volume")).over(cumulative_window)
    quantity = F.sum(double("volume") / typical_price).over(cumulative_window)
    return candles.withColumn("day", time_bucket("starttime", DAY)).select(
        "symbol",
        "starttime",
        turnover.alias("day_volume"),
        try_divide(turnover, quantity).alias("vwap"),
    )
