"""Cross-row consistency checks: revision conflicts, gaps, crossed books and feed mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    rank,
    row_number,
    when,
)

from tickloom.analytics.candles import (
    CANDLE_KEY,
    PRICES,
    candle_history,
    is_minute_revision,
)
from tickloom.analytics.quotes import (
    QUOTE_BLOCK,
    is_complete_quote,
    quote_history,
    quote_minute,
)
from tickloom.feeds import BOOK, KLINE
from tickloom.functions.columns import (
    all_of,
    double,
    floor_div,
    is_finite,
    all_not_null,
)
from tickloom.functions.times import HOUR, MINUTE, floor_time, shift_time, time_bucket
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.runs import runs
from tickloom.operators.series import running_max
from tickloom.operators.skew import has_crowded_key
from tickloom.sources.storage import materialize

_TRADES_PER_BLOCK = 1 << 14

# Columns that must not decrease as trades are added; `depth` is the negated low.
_MONOTONIC_COLUMNS = ("volume", "high", "depth")


def revision_conflicts(revisions: DataFrame) -> DataFrame:
    """Return candles whose distinct revisions conflict, with a flag for each type of conflict.

    Revisions are shuffled once, by candle key. Only skewed keys, with too many revisions or
    duplicates for one task, are aggregated in multiple stages.
    """
    keyed = revisions.filter(all_not_null(*CANDLE_KEY))
    valid = keyed.filter(
        all_not_null(*KLINE.columns) & all_of(map(is_finite, (*PRICES, "volume")))
    )
    is_skewed = has_crowded_key(keyed, CANDLE_KEY)
    candles = _merge_single_pass(valid.filter(~is_skewed)).union(
        _merge_by_blocks(valid.filter(is_skewed))
    )
    traded_after_close = col("max_open_trades") > col("min_closed_trades")
    return candles.select(
        "symbol",
        "interval",
        "starttime",
        "revisions",
        (col("closings") > 1).alias("closed_twice"),
        coalesce(traded_after_close, lit(False)).alias("traded_after_close"),
        (col("min_open") < col("max_open")).alias("open_changed"),
        "went_backwards",
    ).filter("closed_twice OR traded_after_close OR open_changed OR went_backwards")


def _merge_single_pass(revisions: DataFrame) -> DataFrame:
    """Summarise each candle, using a single sort to both deduplicate and compare revisions."""
    # The window frame ends at `step - 1`, which would overflow for the minimum long value.
    step = col("num_trades").cast("decimal(19, 0)")
    partitioned = revisions.repartition(*CANDLE_KEY).withColumn("step", step)
    value_columns = [name for name in revisions.columns if name not in CANDLE_KEY]
    window = Window.partitionBy(*CANDLE_KEY).orderBy("step", *value_columns)
    is_first = rank().over(window) == row_number().over(window)
    deduplicated = partitioned.withColumn("is_first", is_first).filter("is_first")
    return _merge_revisions(_as_summaries(deduplicated, "step"), CANDLE_KEY, "step")


def _merge_by_blocks(revisions: DataFrame) -> DataFrame:
    """Summarise each candle without sending all of its rows to a single task.

    Duplicates are dropped map-side before the first shuffle. Revisions are then compared within
    blocks of trade counts, and finally across blocks.
    """
    partitioned = (
        revisions.distinct()
        .withColumn("block", floor_div("num_trades", _TRADES_PER_BLOCK))
        .repartition(*CANDLE_KEY, "block")
        .withColumn("step", pmod("num_trades", _TRADES_PER_BLOCK))
    )
    revision_summaries = _as_summaries(partitioned, "block", "step")
    block_summaries = _merge_revisions(
        revision_summaries, [*CANDLE_KEY, "block"], "step"
    )
    return _merge_revisions(block_summaries, CANDLE_KEY, "block")


def _as_summaries(revisions: DataFrame, *kept: str) -> DataFrame:
    """Convert each revision to a summary row, retaining the candle key and the `kept` columns."""
    is_closed = col("isKlineClosed")
    num_trades = col("num_trades")
    min_max_columns = ("open", *_MONOTONIC_COLUMNS)
    return revisions.withColumn("depth", -col("low")).select(
        *CANDLE_KEY,
        *kept,
        lit(1).alias("revisions"),
        is_closed.cast("int").alias("closings"),
        when(is_closed, num_trades).alias("min_closed_trades"),
        when(~is_closed, num_trades).alias("max_open_trades"),
        *(
            col(name).alias(f"{agg}_{name}")
            for name in min_max_columns
            for agg in ("min", "max")
        ),
        lit(False).alias("went_backwards"),
    )


def _merge_revisions(
    summaries: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge revision summaries, flagging any decrease in a monotonic column along `order_by`."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    has_decreased = col("went_backwards")
    for name in _MONOTONIC_COLUMNS:
        has_decreased |= col(f"min_{name}") < F.max(f"max_{name}").over(preceding)
    return (
        summaries.withColumn("went_backwards", coalesce(has_decreased, lit(False)))
        .groupBy(*keys)
        .agg(
            F.sum("revisions").alias("revisions"),
            F.sum("closings").alias("closings"),
            *(
                F.min(name).alias(name)
                for name in summaries.columns
                if name.startswith("min_")
            ),
            *(
                F.max(name).alias(name)
                for name in summaries.columns
                if name.startswith("max_")
            ),
            bool_or("went_backwards").alias("went_backwards"),
        )
    )


def candle_gaps(revisions: DataFrame) -> DataFrame:
    """Find the gaps between each symbol's closed one-minute candles.

    Missing minutes are never generated as rows, so the cost is independent of gap length.
    """
    minutes = (
        revisions.filter(is_minute_revision())
        .groupBy("symbol", "starttime")
        .agg(F.max(when(col("isKlineClosed"), col("starttime"))).alias("closed"))
    )
    with_last_closed = candle_history().scan(
        minutes, anchor=running_max("closed", include_own=False)
    )
    is_contiguous = col("closed").eqNullSafe(shift_time("anchor", MINUTE))
    return (
        with_last_closed.filter(all_not_null("anchor") & ~is_contiguous)
        .groupBy("symbol", "anchor")
        .agg(
            F.max("closed").alias("resumed"),
            count_if(isnull("closed")).alias("partial"),
        )
        .filter(all_not_null("resumed"))
        .select(
            "symbol",
            shift_time("anchor", MINUTE).alias("gap_start"),
            shift_time("resumed", -MINUTE).alias("gap_end"),
            (time_bucket("resumed", MINUTE) - time_bucket("anchor", MINUTE) - 1).alias(
                "minutes"
            ),
            col("partial").alias("partial_minutes"),
        )
    )


def crossed_episodes(stored_quotes: DataFrame) -> DataFrame:
    """Find the periods in which a symbol's bid was at or above its ask.

    A time bucket with no crossed quotes can only end an episode, so it is reduced to its first
    timestamp. Only quotes in the remaining buckets are deduplicated and sorted.
    """
    bucket_keys = ["slot", "symbol"]
    cross_amount = double("bestbidprice") - double("bestaskprice")
    quotes = stored_quotes.filter(is_complete_quote()).select(
        *BOOK.columns, time_bucket("transactiontime", QUOTE_BLOCK).alias("slot")
    )
    buckets = materialize(
        quotes.groupBy(*bucket_keys).agg(
            F.min("transactiontime").alias("transactiontime"),
            bool_or(cross_amount >= 0).alias("crossed"),
        )
    )
    flagged = (
        quotes.join(
            broadcast_if_small(buckets.filter("crossed").select(*bucket_keys)),
            bucket_keys,
            "left_semi",
        )
        .distinct()
        .withColumns({"max_cross": cross_amount, "crossed": cross_amount >= 0})
        .unionByName(buckets.filter(~col("crossed")), allowMissingColumns=True)
    )
    quote_runs = runs(flagged, quote_history(), ["crossed"], maxima=["max_cross"])
    # Crossed and uncrossed runs alternate, so every second run is an episode.
    return quote_runs.filter("crossed").select(
        "symbol",
        floor_div(col("run") + 1, 2).alias("episode"),
        "started_at",
        "ended_at",
        col("rows").alias("quotes"),
        "max_cross",
    )


def feed_agreement(candles: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile the candle and quote feeds per symbol and hour.

    Counts the minutes covered by one or both feeds, and the quotes outside their candle's range.
    Each feed's minute coverage within an hour is encoded as a bitmask. This avoids a full outer
    join, in which Spark could not split the skewed partition of a busy minute.
    """
    ranges = candles.select(
        "symbol", col("starttime").alias("minute_start"), "high", "low"
    )
    prices = quotes.select("symbol", quote_minute(), "bestbidprice", "bestaskprice")
    has_candle = all_not_null("high")
    is_quote = all_not_null("bestbidprice")
    out_of_range = (col("bestbidprice") > col("high")) | (
        col("bestaskprice") < col("low")
    )
    minute_of_hour = pmod(time_bucket("minute_start", MINUTE), HOUR // MINUTE).cast(
        "int"
    )
    minute_bit = call_function("shiftleft", lit(1).cast("long"), minute_of_hour)
    candle_bit, quote_bit = (
        when(is_covered, minute_bit).otherwise(0)
        for is_covered in (has_candle, is_quote)
    )
    covered_minutes = bit_count(bit_or(minute_bit)).cast("long")
    quote_only, candle_only = (
        covered_minutes - bit_count(bit_or(bit)) for bit in (candle_bit, quote_bit)
    )
    return (
        prices.join(ranges, ["minute_start", "symbol"], "left")
        .unionByName(ranges, allowMissingColumns=True)
        .groupBy("symbol", floor_time("minute_start", HOUR).alias("hour_start"))
        .agg(
            (covered_minutes - candle_only - quote_only).alias("both_minutes"),
            candle_only.alias("candle_only_minutes"),
            quote_only.alias("quote_only_minutes"),
            count_if(is_quote & has_candle).alias("matched_quotes"),
            count_if(out_of_range).alias("outside_quotes"),
        )
    )
