"""Liquidity and short-term price pressure metrics computed from clean quotes."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.analytics.quotes import (
    AMOUNT_COLUMNS,
    QUOTE_BLOCK,
    QUOTE_ORDER,
    clean_quotes,
    is_valid_quote,
    quote_history,
    quote_minute,
    last_quotes_per_timestamp,
)
from tickloom.functions.columns import double
from tickloom.functions.market import mid_price, quoted_depth, spread_bps
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    seconds_between,
    time_bucket,
)
from tickloom.operators.joins import broadcast_if_small, semi_join
from tickloom.operators.nearby import with_bounded_windows, with_trailing_aggregates
from tickloom.operators.series import previous
from tickloom.sources.storage import materialize

# Quote sort order, with the time as epoch microseconds so that it can bound a range frame.
_ORDER = ("instant", *QUOTE_ORDER[1:])


def time_weighted_liquidity(
    raw_quotes: DataFrame, max_quote_age: timedelta = MINUTE
) -> DataFrame:
    """Compute hourly spread and depth, weighted by how long each quote was active.

    A quote is active until the next one, capped at `max_quote_age` so outages carry no weight.
    """
    if max_quote_age > HOUR:
        raise ValueError("A quote may stand for an hour at most.")
    max_age_us = micros(max_quote_age)
    hour_us = micros(HOUR)
    start, end = col("instant"), col("end")

    def build_end_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "end": least(lead(start).over(window.orderBy(start)), start + max_age_us)
        }

    quotes = _with_epoch_micros(last_quotes_per_timestamp(raw_quotes))
    block_us = micros(QUOTE_BLOCK)
    intervals = with_bounded_windows(
        quotes, ["symbol"], start, build_end_column, block=block_us, ahead=max_age_us
    )
    hour_starts = sequence(start - pmod(start, hour_us), end - 1, lit(hour_us))
    weight = least(end, col("hour") + hour_us) - greatest(start, col("hour"))
    return (
        intervals.filter(end > start)
        .withColumn("hour", explode(hour_starts))
        .groupBy("symbol", timestamp_micros("hour").alias("hour_start"))
        .agg(
            (F.sum(weight) / micros(SECOND)).alias("covered_seconds"),
            (F.sum(weight * spread_bps()) / F.sum(weight)).alias("spread_bps"),
            (F.sum(weight * quoted_depth()) / F.sum(weight)).alias("depth"),
        )
    )


def order_flow(quotes: DataFrame) -> DataFrame:
    """Compute order flow imbalance per minute, following Cont, Kukanov and Stoikov (2014)."""

    def quantity_if(qty_col: str, condition: Column) -> Column:
        return when(condition, double(qty_col)).otherwise(0.0)

    bid_change = double("bestbidprice") - double("before.bestbidprice")
    ask_change = double("bestaskprice") - double("before.bestaskprice")
    buy_flow = quantity_if("bestbidqty", bid_change >= 0) + quantity_if(
        "before.bestaskqty", ask_change >= 0
    )
    sell_flow = quantity_if("before.bestbidqty", bid_change <= 0) + quantity_if(
        "bestaskqty", ask_change <= 0
    )
    return (
        quote_history()
        .scan(quotes, before=previous(struct(*AMOUNT_COLUMNS)))
        .filter(col("before").isNotNull())
        .groupBy("symbol", quote_minute())
        .agg(
            count("*").alias("updates"),
            F.sum(buy_flow).alias("buy_flow"),
            F.sum(sell_flow).alias("sell_flow"),
        )
        .withColumn("imbalance", col("buy_flow") - col("sell_flow"))
    )


def markouts(
    quotes: DataFrame, horizon_seconds: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Aggregate forward mid price moves by symbol, horizon and the side with the larger quantity.

    A quote is excluded from any horizon that extends past its symbol's last quote.
    """
    # Quotes with the same timestamp share forward mids. Computing them once bounds the block size.
    last_quotes = materialize(last_quotes_per_timestamp(quotes))
    join_keys = ["transactiontime", "symbol"]
    end_times = materialize(
        last_quotes.groupBy("symbol").agg(F.max("transactiontime").alias("final"))
    )
    forward_mids = _with_forward_mids(last_quotes, horizon_seconds).join(
        broadcast_if_small(end_times), "symbol"
    )

    bid_qty = col("bestbidqty")
    ask_qty = col("bestaskqty")
    heavier_side = (
        when(bid_qty > ask_qty, "bid").when(bid_qty < ask_qty, "ask").otherwise("even")
    )
    mid, forward_mid = mid_price(), col("later_mid")
    return (
        quotes.join(forward_mids.select(*join_keys, "marks", "final"), join_keys)
        .select("*", inline("marks"))
        .filter(seconds_between("transactiontime", "final") >= col("horizon_seconds"))
        .groupBy("symbol", heavier_side.alias("heavier_side"), "horizon_seconds")
        .agg(
            count("*").alias("quotes"),
            count_if(forward_mid > mid).alias("up"),
            count_if(forward_mid < mid).alias("down"),
            avg(10_000 * F.abs(forward_mid - mid) / mid).alias("mean_abs_move_bps"),
        )
    )


def _with_forward_mids(quotes: DataFrame, horizon_seconds: Sequence[int]) -> DataFrame:
    """Add `marks`: per horizon, the mid of the last quote at or before the horizon's end."""
    offsets_us = {seconds: micros(seconds * SECOND) for seconds in horizon_seconds}
    epoch_us = col("instant")

    def build_marks_column(window: WindowSpec) -> dict[str, Column]:
        last_mid = max_by(mid_price(), row_number().over(window.orderBy(*_ORDER)))
        frame_until = partial(
            window.orderBy(epoch_us).rangeBetween, Window.unboundedPreceding
        )
        mark_structs = (
            struct(
                lit(seconds).alias("horizon_seconds"),
                last_mid.over(frame_until(offset_us)).alias("later_mid"),
            )
            for seconds, offset_us in offsets_us.items()
        )
        return {"marks": array(*mark_structs)}

    block_us = micros(QUOTE_BLOCK)
    lookahead_us = max(offsets_us.values())
    return with_bounded_windows(
        _with_epoch_micros(quotes),
        ["symbol"],
        epoch_us,
        build_marks_column,
        block=block_us,
        ahead=lookahead_us,
    )


def flash_moves(
    raw_quotes: DataFrame, threshold: float = 0.01, lookback: timedelta = MINUTE
) -> DataFrame:
    """Find minutes where a mid moved more than `threshold` from any in the preceding `lookback`."""
    quotes = clean_quotes(_filter_volatile_buckets(raw_quotes, threshold, lookback))
    mids = quotes.select("symbol", "transactiontime", mid_price().alias("mid"))
    keys = ["transactiontime", "symbol"]
    mid_ranges = mids.groupBy(*keys).agg(
        F.min("mid").alias("least"), F.max("mid").alias("greatest")
    )
    aggregates = {"low": (F.min, "least"), "high": (F.max, "greatest")}
    trailing_ranges = with_trailing_aggregates(
        mid_ranges,
        ["symbol"],
        "transactiontime",
        lookback,
        aggregates,
        include_now=False,
    )

    def relative_move(mid_col: str) -> Column:
        return greatest(*(F.abs(col(mid_col) / col(name) - 1) for name in aggregates))

    jumps = trailing_ranges.filter(
        greatest(relative_move("least"), relative_move("greatest")) > threshold
    )
    return (
        mids.join(jumps, keys)
        .filter(relative_move("mid") > threshold)
        .groupBy("symbol", quote_minute())
        .agg(
            count("*").alias("flagged"),
            F.min("transactiontime").alias("first_time"),
            F.max(relative_move("mid")).alias("max_move"),
        )
    )


def _filter_volatile_buckets(
    raw_quotes: DataFrame, threshold: float, bucket_width: timedelta
) -> DataFrame:
    """Keep valid quotes in pairs of adjacent time buckets whose mid range exceeds `threshold`.

    Both ends of a move fall within such a pair, so all other quotes can skip the shuffles and sorts.
    """
    bucket, pair_id = col("slot"), col("pair")
    valid_quotes = raw_quotes.filter(is_valid_quote()).withColumn(
        "slot", time_bucket("transactiontime", bucket_width)
    )
    volatile_buckets = (
        valid_quotes.groupBy("symbol", "slot")
        .agg(F.min(mid_price()).alias("low"), F.max(mid_price()).alias("high"))
        .withColumn("pair", explode(array(bucket, bucket + 1)))
        .groupBy("symbol", "pair")
        .agg((F.max("high") / F.min("low") - 1).alias("span"))
        .filter(col("span") > threshold)
        .select("symbol", explode(array(pair_id - 1, pair_id)).alias("slot"))
    )
    return semi_join(valid_quotes, volatile_buckets)


def _with_epoch_micros(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("instant", unix_micros("transactiontime"))
