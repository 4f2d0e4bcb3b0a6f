"""Technical indicators over clean one-minute candles."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.analytics.candles import (
    MINUTES_PER_DAY,
    candle_history,
    log_return,
    with_previous_close,
)
from tickloom.functions.columns import double, floor_div, once
from tickloom.functions.times import HOUR, MINUTE, floor_time, time_bucket
from tickloom.operators.latest import max_row_per_key
from tickloom.operators.nearby import with_bounded_windows
from tickloom.operators.series import previous, row_number, running_max
from tickloom.operators.smoothing import with_exponential_averages


def bollinger_bands(
    candles: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the SMA of the last `period` closes, with population standard deviation bands."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.orderBy("position").rowsBetween(1 - period, 0)
        close = double("close")
        return {
            "sma": avg(close).over(rolling_window),
            "deviation": stddev_pop(close).over(rolling_window),
        }

    closes_df = candles.select("symbol", "starttime", "close")
    numbered_df = candle_history().scan(closes_df, position=row_number())
    position = col("position")
    windowed_df = with_bounded_windows(
        numbered_df,
        ["symbol"],
        position,
        compute_rolling_stats,
        block=100 * period,
        back=period - 1,
    )
    band_offset = num_stddevs * col("deviation")
    return windowed_df.filter(position >= period).select(
        "symbol",
        "starttime",
        "close",
        "sma",
        (col("sma") + band_offset).alias("upper_band"),
        (col("sma") - band_offset).alias("lower_band"),
    )


def ema_macd(candles: DataFrame) -> DataFrame:
    """Compute the 12- and 26-period EMAs, their difference (MACD) and its 9-period signal line.

    An EMA of an EMA is a fixed linear combination of the two individual EMAs (by partial
    fractions), so the signal line needs no second pass over the history.
    """
    alphas = {period: 2 / (period + 1) for period in (9, 12, 26)}

    def compute_signal_term(period: int) -> Column:
        inner_alpha = alphas[period]
        outer_alpha = alphas[9]
        numerator = outer_alpha * (1 - inner_alpha) * col(
            f"ema{period}"
        ) - inner_alpha * (1 - outer_alpha) * col("ema9")
        return numerator / (outer_alpha - inner_alpha)

    ema_specs = {f"ema{period}": (double("close"), alphas[period]) for period in alphas}
    return with_exponential_averages(candles, candle_history(), ema_specs).select(
        "symbol",
        "starttime",
        "ema12",
        "ema26",
        (col("ema12") - col("ema26")).alias("macd"),
        (compute_signal_term(12) - compute_signal_term(26)).alias("signal"),
    )


def rsi_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range after a warm-up of `period` price changes."""
    history = candle_history()
    lagged_df = history.scan(
        candles.select("symbol", "starttime", "high", "low", "close"),
        position=row_number(),
        before=previous("close"),
    )
    high, low, close, prev_close = map(double, ("high", "low", "close", "before"))
    moves_df = lagged_df.filter(col("position") > 1).withColumn(
        "move", col("position") - 1
    )
    inputs = {
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
        "atr": greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    }
    # Scale the first `period` inputs to cancel their decay, seeding the EMA with their simple mean.
    move_number, alpha = col("move"), 1 / period
    decay_correction = F.pow(1 - alpha, least(move_number - period, lit(0)))
    seed_factor = decay_correction * when(move_number == 1, alpha).otherwise(1)
    smoothed_df = with_exponential_averages(
        moves_df,
        history,
        {name: (seed_factor * x, alpha) for name, x in inputs.items()},
    )
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return smoothed_df.filter(move_number >= period).select(
        "symbol", "starttime", coalesce(rsi, lit(50.0)).alias("rsi"), "atr"
    )


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute hourly volatility from squared minute returns and Parkinson's high-low estimator."""
    log_range = log(double("high") / double("low"))
    return (
        with_previous_close(candles)
        .groupBy("symbol", floor_time("starttime", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("candles"),
            count("previous_close").alias("returns"),
            sqrt(F.sum(log_return() ** 2)).alias("realized_vol"),
            sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_vol"),
        )
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery times.

    A drawdown period starts after a close at the running peak and ends with the next close at or
    above that peak.
    """
    # Negate timestamps so that max() breaks ties in favor of the earliest peak or trough.
    negated_time = (-unix_micros("starttime")).alias("earliness")
    running_peaks_df = candle_history().scan(
        candles,
        peak=running_max(struct("close", negated_time), include_own=False),
        last_touch=running_max(struct("close", "starttime"), include_own=False),
    )
    drawdown = (1 - double("close") / double("peak.close")).alias("depth")
    peak_time = timestamp_micros(-col("peak.earliness")).alias("peak_time")
    drawdowns_df = running_peaks_df.groupBy(
        "last_touch.starttime", "symbol", peak_time
    ).agg(
        F.max(when(drawdown > 0, struct(drawdown, negated_time))).alias("trough"),
        F.max(when(drawdown <= 0, col("starttime"))).alias("recovery_time"),
    )
    has_drawdown = col("trough").isNotNull()
    return max_row_per_key(
        drawdowns_df, ["symbol"], ["trough", "peak_time", "recovery_time"]
    ).select(
        "symbol",
        coalesce("trough.depth", lit(0.0)).alias("max_drawdown"),
        when(has_drawdown, col("peak_time")).alias("peak_time"),
        timestamp_micros(-col("trough.earliness")).alias("trough_time"),
        when(has_drawdown, col("recovery_time")).alias("recovery_time"),
    )


def volume_spikes(
    candles: DataFrame,
    factor: float = 5.0,
    lookback_minutes: int = 60,
    min_candles: int = 10,
) -> DataFrame:
    """Return candles whose volume exceeds `factor` times the median over the preceding minutes."""

    def collect_recent_volumes(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.orderBy("minute").rangeBetween(-lookback_minutes, -1)
        return {"recent": collect_list("volume").over(lookback_window)}

    windowed_df = with_bounded_windows(
        candles.withColumn("minute", time_bucket("starttime", MINUTE)),
        ["symbol"],
        col("minute"),
        collect_recent_volumes,
        block=MINUTES_PER_DAY,
        back=lookback_minutes,
    )
    volume = double("volume")
    num_candles = size("recent")
    # A spike must also exceed `factor` times the minimum, so prefilter before the costlier sort.
    candidates_df = windowed_df.filter(
        (num_candles >= min_candles) & (volume > factor * array_min("recent"))
    )
    sorted_volumes_df = candidates_df.withColumn("ordered", once(sort_array("recent")))
    median_low, median_high = (
        get("ordered", floor_div(n, 2).cast("int"))
        for n in (num_candles - 1, num_candles)
    )
    baseline = col("baseline")
    return (
        sorted_volumes_df.withColumn(
            "baseline", (double(median_low) + double(median_high)) / 2
        )
        .filter((baseline > 0) & (volume > factor * baseline))
        .select(
            "symbol",
            "starttime",
            "volume",
            "baseline",
            (volume / baseline).alias("ratio"),
        )
    )
