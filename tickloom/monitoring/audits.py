"""Row-level validation of the stored tables, which ingestion writes without filtering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, struct, when

from tickloom.analytics.candles import PRICES
from tickloom.analytics.quotes import AMOUNT_COLUMNS
from tickloom.feeds import BOOK, KLINE
from tickloom.functions.columns import any_of, is_finite, names_where, all_not_null
from tickloom.functions.times import (
    MILLISECOND,
    MINUTE,
    is_whole_minute,
    micros,
    micros_between,
)
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize


def candle_rules() -> dict[str, Column]:
    """Return the failure conditions for candle revisions, keyed by rule name."""
    high = _finite_or_null("high")
    low = _finite_or_null("low")
    spans_minute = micros_between("starttime", "closetime") == micros(
        MINUTE - MILLISECOND
    )
    return {
        "null_value": ~all_not_null(*KLINE.columns),
        "not_finite": any_of(~is_finite(name) for name in (*PRICES, "volume")),
        "bad_sign": any_of(_finite_or_null(name) <= 0 for name in PRICES)
        | (_finite_or_null("volume") < 0)
        | (col("num_trades") < 0),
        "high_below_low": high < low,
        "outside_range": any_of(
            (_finite_or_null(name) > high) | (_finite_or_null(name) < low)
            for name in ("open", "close")
        ),
        "wrong_interval": col("interval") != "1m",
        "bad_times": (col("interval") == "1m")
        & ~(is_whole_minute("starttime") & spans_minute),
    }


def quote_rules() -> dict[str, Column]:
    """Return the failure conditions for quotes, keyed by rule name.

    The rules require the column added by `with_id_conflicts`.
    """
    bid = _finite_or_null("bestbidprice")
    ask = _finite_or_null("bestaskprice")
    return {
        "null_value": ~all_not_null(*BOOK.columns),
        "not_finite": any_of(~is_finite(name) for name in AMOUNT_COLUMNS),
        "id_conflict": col("id_conflict"),
        "bad_sign": any_of(_finite_or_null(name) <= 0 for name in AMOUNT_COLUMNS),
        "crossed": bid > ask,
        "locked": bid == ask,
        "sent_early": col("eventtime") < col("transactiontime"),
    }


def failing_candles(revisions: DataFrame) -> DataFrame:
    """Return the revisions that fail any rule, listing the failed rules in `broken_rules`."""
    return _filter_failing_rows(revisions, candle_rules(), KLINE.columns)


def failing_quotes(stored_quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail any rule, listing the failed rules in `broken_rules`."""
    return _filter_failing_rows(
        with_id_conflicts(stored_quotes), quote_rules(), BOOK.columns
    )


def with_id_conflicts(stored_quotes: DataFrame) -> DataFrame:
    """Add `id_conflict`, true where different quotes share a symbol and update id, else null.

    Conflicts are rare, so they are usually broadcast.
    """
    join_keys = list(BOOK.update_key)
    payload = struct(*(name for name in BOOK.columns if name not in join_keys))
    conflicts = (
        stored_quotes.filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg((F.min(payload) != F.max(payload)).alias("id_conflict"))
        .filter("id_conflict")
    )
    return stored_quotes.join(
        broadcast_if_small(materialize(conflicts)), join_keys, "left"
    )


def breach_report(
    failing_rows: DataFrame, rules: Sequence[str], checked_rows: DataFrame
) -> DataFrame:
    """Count failing rows, affected symbols and total checked rows per rule.

    Rules with no failures are included.
    """
    failure_counts = (
        failing_rows.select(explode("broken_rules").alias("rule"), "symbol")
        .groupBy("rule")
        .agg(count("*").alias("failed"), count_distinct("symbol").alias("symbols"))
    )
    rule_totals = checked_rows.agg(count("*").alias("total")).withColumn(
        "rule", explode(lit(list(rules)))
    )
    report = rule_totals.join(failure_counts, "rule", "left").fillna(0)
    return report.select("rule", "failed", "symbols", "total")


def _filter_failing_rows(
    df: DataFrame, rules: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    return df.filter(any_of(rules.values())).select(
        *columns, names_where(rules).alias("broken_rules")
    )


def _finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null so that comparisons with them are never true."""
    return when(is_finite(name), col(name))
