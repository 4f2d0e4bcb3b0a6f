"""Maintenance of the append-only tables: backfill, deduplication, compaction and retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    try_sum,
    unix_micros,
)

from tickloom.analytics.candles import current_candles
from tickloom.analytics.quotes import QUOTE_ORDER, quote_minute
from tickloom.feeds import BOOK, Feed
from tickloom.functions.columns import any_of, all_not_null
from tickloom.functions.times import DAY, floor_time, utc_date
from tickloom.ingest.messages import to_rows
from tickloom.operators.joins import null_safe_join_condition
from tickloom.operators.latest import max_row_per_key
from tickloom.sources.topics import ARRIVAL_ORDER


def find_missing_rows(records: DataFrame, target: DataFrame, feed: Feed) -> DataFrame:
    """Return the first delivery of each update on the topic that is missing from `target`."""
    keys = list(feed.update_key)
    value_columns = [name for name in feed.columns if name not in keys]
    first_deliveries = (
        to_rows(records, feed, keep=ARRIVAL_ORDER)
        .filter(all_not_null(*feed.required))
        .groupBy(*keys)
        .agg(F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first"))
    )
    existing = target.filter(all_not_null(*feed.required)).select(*keys).distinct()
    missing = first_deliveries.join(
        existing,
        null_safe_join_condition(first_deliveries, existing, keys),
        "left_anti",
    )
    return missing.select(*keys, "first.*").select(*feed.columns)


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop all-null rows and deduplicate the rest, counting each row's occurrences in `copies`."""
    has_any_value = any_of(col(name).isNotNull() for name in BOOK.columns)
    return (
        quotes.filter(has_any_value)
        .groupBy(*BOOK.columns)
        .agg(count("*").alias("copies"))
    )


def compact_candles(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each candle, with the number of `revisions` compacted."""
    return current_candles(revisions, count("*").alias("revisions"))


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Summarise an archive of compacted candles by UTC day, symbol and interval."""
    return archive.groupBy(
        utc_date("starttime").alias("day"), "symbol", "interval"
    ).agg(
        count("*").alias("candles"),
        count_if("isKlineClosed").alias("closed_candles"),
        F.sum("revisions").alias("revisions"),
        try_sum(coalesce("num_trades", lit(0))).alias("trades"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )


def apply_quote_retention(quotes: DataFrame) -> DataFrame:
    """Keep the latest UTC day in full; downsample older days to the last quote per symbol-minute."""
    valid_quotes = quotes.filter(all_not_null("symbol", "transactiontime"))
    (cutoff,) = valid_quotes.agg(
        unix_micros(floor_time(F.max("transactiontime"), DAY))
    ).first()
    is_recent = col("transactiontime") >= timestamp_micros(lit(cutoff or 0))

    raw = valid_quotes.filter(is_recent).withColumns(
        {"tier": lit("raw"), "stands_for": lit(1)}
    )
    downsampled = max_row_per_key(
        valid_quotes.filter(~is_recent),
        [quote_minute(), "symbol"],
        QUOTE_ORDER,
        lit("minute").alias("tier"),
        count("*").alias("stands_for"),
    )
    return raw.unionByName(downsampled.drop("minute_start"))
