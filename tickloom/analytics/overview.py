"""Cross-symbol analytics and joins between the candle and quote tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    max_by,
    row_number,
    try_divide,
    when,
)

from tickloom.analytics.candles import resample_candles, with_previous_close
from tickloom.analytics.quotes import closing_quotes, quote_minute
from tickloom.functions.columns import double, all_not_null
from tickloom.functions.market import spread_bps
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    is_whole_minute,
    shift_time,
    time_bucket,
    utc_date,
)
from tickloom.operators.asof import as_of_join
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.nearby import with_trailing_aggregates
from tickloom.operators.quantiles import median
from tickloom.operators.series import Series, running_sum
from tickloom.sources.storage import materialize


def top_movers(candles: DataFrame, places: int = 5) -> DataFrame:
    """Rank the top gainers and losers of each hour, breaking ties by symbol."""
    change_pct = 100 * (double("close") / double("open") - 1)
    movers = resample_candles(candles, HOUR).select(
        col("bucket_start").alias("hour_start"),
        when(change_pct > 0, "gainer").when(change_pct < 0, "loser").alias("side"),
        "symbol",
        change_pct.alias("change_pct"),
    )
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        movers.filter(all_not_null("side"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("hour_start", "side", "place", "symbol", "change_pct")
    )


def market_index(candles: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute an equal-weight index chain-linked by minute, with advancer and decliner counts."""
    gross_return = double("close") / double("previous_close")
    minute_stats = (
        with_previous_close(candles)
        .filter(all_not_null("previous_close"))
        .groupBy("starttime")
        .agg(
            count("*").alias("members"),
            count_if(gross_return > 1).alias("advancers"),
            count_if(gross_return < 1).alias("decliners"),
            avg(gross_return).alias("mean_ratio"),
        )
    )
    series = Series((), ("starttime",), time_bucket("starttime", DAY))
    log_index = series.scan(
        materialize(minute_stats), index_level=running_sum(log("mean_ratio"))
    )
    return log_index.withColumn("index_level", base * exp("index_level"))


def with_quote_at_close(candles: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """As-of join each candle to the latest valid quote at its close, with no staleness limit."""
    matched = as_of_join(
        probes=candles.select("symbol", "starttime", "close"),
        probe_time=shift_time("starttime", MINUTE),
        events=closing_quotes(raw_quotes),
        event_order=("transactiontime", "update_id", "bestbidprice", "bestaskprice"),
        keys=["symbol"],
        block=DAY,
    )
    bid = col("latest.bestbidprice")
    ask = col("latest.bestaskprice")
    return matched.select(
        "symbol",
        "starttime",
        "close",
        "latest.update_id",
        bid,
        ask,
        col("latest.transactiontime").alias("quote_time"),
        col("close").between(bid, ask).alias("close_inside"),
    )


def with_minute_quotes(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the quote count, best bid and best ask for the minute beginning at each `starttime`.

    Start times need not be minute-aligned. Each distinct one is unioned into the quote timeline as
    a probe row that reads a trailing window, which avoids a range join. Quotes are pre-aggregated
    to one row per clock minute, unless a candle starts or ends inside that minute.
    """
    join_keys = ["starttime", "symbol"]
    probes = (
        candles.select(*join_keys)
        .distinct()
        .withColumn("time", shift_time("starttime", MINUTE))
    )
    boundary_minutes = array(
        floor_time("starttime", MINUTE), floor_time("time", MINUTE)
    )
    split_minutes = (
        probes.filter(~is_whole_minute("starttime"))
        .select(
            "symbol",
            explode(boundary_minutes).alias("minute_start"),
            lit(True).alias("is_cut"),
        )
        .distinct()
    )
    group_time = when(col("is_cut"), col("transactiontime")).otherwise(
        col("minute_start")
    )
    timeline = (
        quotes.select("*", quote_minute())
        .join(broadcast_if_small(split_minutes), ["symbol", "minute_start"], "left")
        .groupBy("symbol", group_time.alias("time"))
        .agg(
            count("*").alias("count"),
            F.max("bestbidprice").alias("bid"),
            F.min("bestaskprice").alias("ask"),
        )
        .unionByName(probes, allowMissingColumns=True)
    )
    aggregates = {
        "quotes": (F.sum, "count"),
        "max_bid": (F.max, "bid"),
        "min_ask": (F.min, "ask"),
    }
    trailing_stats = with_trailing_aggregates(
        timeline, ["symbol"], "time", MINUTE, aggregates, include_now=False
    )
    quote_stats = trailing_stats.filter(all_not_null("starttime")).select(
        *join_keys, *aggregates
    )
    return candles.join(quote_stats.fillna({"quotes": 0}), join_keys)


def daily_report(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Report close, volume, volume share, quote count and median spread per symbol and UTC day."""
    daily_stats = candles.groupBy("symbol", utc_date("starttime").alias("day")).agg(
        max_by("close", "starttime").alias("close"),
        F.sum(double("volume")).alias("volume"),
    )
    daily_stats = materialize(daily_stats)
    daily_totals = daily_stats.groupBy("day").agg(F.sum("volume").alias("day_total"))
    spreads = quotes.select(
        "symbol", utc_date("transactiontime").alias("day"), spread_bps().alias("spread")
    )
    return (
        daily_stats.join(daily_totals, "day")
        .join(median(spreads, ["symbol", "day"], "spread"), ["symbol", "day"], "full")
        .select(
            "symbol",
            "day",
            "close",
            "volume",
            try_divide("volume", "day_total").alias("volume_share"),
            coalesce("n", lit(0)).alias("quotes"),
            col("median").alias("median_spread_bps"),
        )
    )
