"""Build clean quote series, bars, snapshots and price history from best bid and ask updates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    least,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickloom.feeds import BOOK
from tickloom.functions.columns import all_of, floor_div, is_positive, all_not_null
from tickloom.functions.market import bid_share, mid_price, spread_bps
from tickloom.functions.times import MINUTE, SECOND, floor_time, micros, time_bucket
from tickloom.operators.latest import max_row_per_key
from tickloom.operators.nearby import with_bounded_windows
from tickloom.operators.runs import runs
from tickloom.operators.series import BLOCK_ROWS, Series

AMOUNT_COLUMNS = ("bestbidprice", "bestbidqty", "bestaskprice", "bestaskqty")

# Sort order of book updates. The columns after the update id are only tie-breakers.
QUOTE_ORDER = ("transactiontime", "update_id", *AMOUNT_COLUMNS, "eventtime")

# Time range of one symbol's quotes that a single task sorts.
QUOTE_BLOCK = 10 * MINUTE


def latest_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the latest row per symbol, without validation. Supports batch and streaming input."""
    quotes_with_symbol = raw_quotes.filter(all_not_null("symbol"))
    return max_row_per_key(quotes_with_symbol, ["symbol"], QUOTE_ORDER).select(
        *BOOK.columns
    )


def is_complete_quote() -> Column:
    """True if no column is null and all prices and quantities are finite and positive."""
    return all_not_null(*BOOK.columns) & all_of(map(is_positive, AMOUNT_COLUMNS))


def is_valid_quote() -> Column:
    """True if the quote is complete and not crossed (its bid does not exceed its ask)."""
    return is_complete_quote() & (col("bestbidprice") <= col("bestaskprice"))


def clean_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Keep valid quotes and drop the duplicates left by replays and retries."""
    return raw_quotes.filter(is_valid_quote()).select(*BOOK.columns).distinct()


def quote_history() -> Series:
    """Return a `Series` of quotes partitioned by symbol and sorted by `QUOTE_ORDER`."""
    return Series(
        ("symbol",),
        QUOTE_ORDER,
        time_bucket("transactiontime", QUOTE_BLOCK),
        BLOCK_ROWS,
    )


def quote_minute() -> Column:
    return floor_time("transactiontime", MINUTE).alias("minute_start")


def closing_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the last valid quote per symbol and `minute_start`. Input may contain duplicates."""
    return max_row_per_key(
        raw_quotes.filter(is_valid_quote()), [quote_minute(), "symbol"], QUOTE_ORDER
    )


def last_quotes_per_timestamp(raw_quotes: DataFrame) -> DataFrame:
    """Return the last valid quote per symbol and timestamp, reducing bursts to one a millisecond."""
    return max_row_per_key(
        raw_quotes.filter(is_valid_quote()), [QUOTE_ORDER[0], "symbol"], QUOTE_ORDER[1:]
    )


def minute_bars(quotes: DataFrame) -> DataFrame:
    """Build one-minute OHLC bars of the mid price, with the mean spread and bid share."""
    # Quotes that tie up to the ask price have the same mid, so later columns need not be compared.
    sort_key = struct(*QUOTE_ORDER[: QUOTE_ORDER.index("bestaskprice") + 1])
    bars = quotes.groupBy(quote_minute(), "symbol").agg(
        mid_price(F.min(sort_key)).alias("open_mid"),
        F.max(mid_price()).alias("high_mid"),
        F.min(mid_price()).alias("low_mid"),
        mid_price(F.max(sort_key)).alias("close_mid"),
        count("*").alias("quotes"),
        avg(spread_bps()).alias("mean_spread_bps"),
        avg(bid_share()).alias("bid_share"),
    )
    return bars.select("symbol", *bars.drop("symbol").columns)


def build_snapshots(
    raw_quotes: DataFrame, step: timedelta = 10 * SECOND, max_steps: int = 6
) -> DataFrame:
    """Sample the latest valid quote at each multiple of `step`, if it is under `max_steps` old.

    Only the last quote before each grid time can appear in the output, so all others are dropped
    before the shuffle. Each remaining quote is then forward-filled up to the next one.
    """
    step_us = micros(step)
    first_tick = floor_div(
        unix_micros("transactiontime") + (step_us - 1), step_us
    ).alias("tick")
    last_per_tick = max_row_per_key(
        raw_quotes.filter(is_valid_quote()), [first_tick, "symbol"], QUOTE_ORDER
    )
    tick = col("tick")
    intervals = with_bounded_windows(
        last_per_tick,
        ["symbol"],
        tick,
        lambda window: {"next_tick": lead(tick).over(window.orderBy(tick))},
        block=200 * max_steps,
        ahead=max_steps,
    )
    covered_ticks = sequence(tick, least("next_tick", tick + max_steps) - 1)
    return intervals.withColumn("covered", explode(covered_ticks)).select(
        "symbol",
        timestamp_micros(col("covered") * step_us).alias("snapshot_time"),
        "update_id",
        *AMOUNT_COLUMNS,
        col("transactiontime").alias("quote_time"),
    )


def price_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's bid and ask, ignoring quantity-only changes."""
    price_cols = ("bestbidprice", "bestaskprice")
    return runs(quotes, quote_history(), price_cols).select(
        "symbol",
        col("run").alias("version"),
        *price_cols,
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        col("rows").alias("quotes"),
    )
