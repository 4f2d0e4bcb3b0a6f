"""Live views over the quote topic, including a join with the candle topic."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, make_interval
from pyspark.sql.types import StructType

from tickloom.analytics.overview import with_minute_quotes
from tickloom.analytics.quotes import is_valid_quote, latest_quotes, quote_minute
from tickloom.feeds import BOOK, KLINE
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import mid_price, spread_bps
from tickloom.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    micros,
    micros_between,
    shift_time,
    time_bucket,
)
from tickloom.ingest.messages import to_rows
from tickloom.sources.layout import partition_by_hash, partition_by_hour
from tickloom.sources.segments import BatchScope, SegmentLog, UpsertTable
from tickloom.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS, Topic
from tickloom.streaming.service import cached
from tickloom.streaming.views import (
    LiveView,
    append_deduplicated,
    create_distinct_quote_table,
)


@dataclass(frozen=True)
class PriceBoard(LiveView):
    """The latest quote for each symbol.

    The state is small (one row per symbol) and never expires, so it is kept in Spark's state
    store, which emits only the symbols present in each batch.
    """

    name = "price-board"
    buckets: int = 4

    @property
    def result(self) -> UpsertTable:
        layout = partition_by_hash("symbol", self.buckets)
        return UpsertTable(
            f"{self.path}/board", BOOK.table_schema(), layout, ["symbol"]
        )

    def source(self, spark: SparkSession) -> DataFrame:
        return latest_quotes(to_rows(self.topic.stream(spark), BOOK))

    def process(self, rows: DataFrame, batch_id: str) -> None:
        self.result.put(rows, BatchScope(list(map(str, range(self.buckets)))), batch_id)


class DistinctQuotes(LiveView):
    """A quote table that stays deduplicated however often or late a quote is redelivered."""

    name = "distinct-quotes"

    @property
    def result(self) -> SegmentLog:
        return create_distinct_quote_table(f"{self.path}/quotes")

    def source(self, spark: SparkSession) -> DataFrame:
        return to_rows(self.topic.stream(spark), BOOK).filter(
            all_not_null("symbol", "update_id")
        )

    def process(self, rows: DataFrame, batch_id: str) -> None:
        with cached(rows):
            append_deduplicated(self.result, rows, batch_id)


class CleanQuoteView(LiveView):
    """Base class for views that apply each distinct, valid quote exactly once.

    Quotes outside the clock skew tolerance are quarantined.
    """

    @property
    def seen(self) -> SegmentLog:
        return create_distinct_quote_table(f"{self.path}/seen")

    def source(self, spark: SparkSession) -> DataFrame:
        return to_rows(self.topic.stream(spark), BOOK, keep=ARRIVAL_ORDER)

    def process(self, rows: DataFrame, batch_id: str) -> None:
        with cached(rows):
            self.update(self.fresh_quotes(rows, batch_id), rows, batch_id)

    def fresh_quotes(self, rows: DataFrame, batch_id: str) -> DataFrame:
        timely_quotes = self.keep_timely(rows, BOOK, batch_id)
        return append_deduplicated(
            self.seen, timely_quotes.filter(is_valid_quote()), batch_id
        )

    @abstractmethod
    def update(self, new_quotes: DataFrame, rows: DataFrame, batch_id: str) -> None:
        """Apply `new_quotes` to the result table. `rows` is the full, unfiltered batch."""


@dataclass(frozen=True)
class SpreadWindows(CleanQuoteView):
    """Quote count, spread and mid-price range per symbol over windows with a one-minute slide."""

    name = "spread-windows"
    window_minutes: int = 5

    @property
    def result(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "symbol string, window_start timestamp, quotes bigint, mean_spread_bps double, "
            "max_spread_bps double, low_mid double, high_mid double"
        )
        return UpsertTable(
            f"{self.path}/windows",
            schema,
            partition_by_hour("window_start"),
            ["window_start", "symbol"],
        )

    def update(self, new_quotes: DataFrame, rows: DataFrame, batch_id: str) -> None:
        # Pre-aggregate by minute to avoid replicating every quote into each overlapping window.
        minute_stats = new_quotes.groupBy("symbol", quote_minute()).agg(
            count("*").alias("quotes"),
            avg(spread_bps()).alias("mean_spread_bps"),
            F.max(spread_bps()).alias("max_spread_bps"),
            F.min(mid_price()).alias("low_mid"),
            F.max(mid_price()).alias("high_mid"),
        )
        window = F.window("minute_start", f"{self.window_minutes} minutes", "1 minute")
        with cached(minute_stats):
            partial_aggs = minute_stats.withColumn(
                "window_start", window["start"]
            ).drop("minute_start")
            self.result.merge(partial_aggs, self._add_up, batch_id)

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        spread_total = F.sum(col("mean_spread_bps") * col("quotes"))
        return partial_aggs.groupBy("symbol", "window_start").agg(
            F.sum("quotes").alias("quotes"),
            (spread_total / F.sum("quotes")).alias("mean_spread_bps"),
            F.max("max_spread_bps").alias("max_spread_bps"),
            F.min("low_mid").alias("low_mid"),
            F.max("high_mid").alias("high_mid"),
        )


@dataclass(frozen=True)
class QuoteSessions(CleanQuoteView):
    """Quote sessions split on inactivity longer than `gap`. A late quote can merge two sessions.

    Sessions are partitioned by end hour. A quote cannot affect sessions that end more than `gap`
    before it, so a batch skips earlier partitions and rewrites only the sessions within `gap` of
    the time range of a symbol's new quotes.
    """

    name = "quote-sessions"
    gap: timedelta = 30 * SECOND

    @property
    def result(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "symbol string, session_start timestamp, session_end timestamp, quotes bigint, "
            "low_bid float, high_ask float"
        )
        keys = ["session_end", "session_start", "symbol"]
        return UpsertTable(
            f"{self.path}/sessions", schema, partition_by_hour("session_end"), keys
        )

    def update(self, new_quotes: DataFrame, rows: DataFrame, batch_id: str) -> None:
        spark = new_quotes.sparkSession
        single_quote_sessions = new_quotes.select(
            "symbol",
            col("transactiontime").alias("session_start"),
            col("transactiontime").alias("session_end"),
            lit(1).alias("quotes"),
            col("bestbidprice").alias("low_bid"),
            col("bestaskprice").alias("high_ask"),
        )
        lookback_bounds = array(
            shift_time("transactiontime", -self.gap), "transactiontime"
        )
        hours, since = self.result.scope(
            new_quotes.select(explode(lookback_bounds).alias("session_end"))
        )
        if not hours:
            return
        later_hours = (
            hour for hour in self.result.partitions(spark) if hour > hours[0]
        )
        scope = BatchScope(sorted({*hours, *later_hours}), since)

        affected_ranges = new_quotes.groupBy(col("symbol").alias("quoted")).agg(
            shift_time(F.min("transactiontime"), -self.gap).alias("earliest"),
            shift_time(F.max("transactiontime"), self.gap).alias("latest"),
        )
        overlaps_range = (
            (col("symbol") == col("quoted"))
            & (col("session_end") >= col("earliest"))
            & (col("session_start") <= col("latest"))
        )
        affected_sessions = self.result.read(spark, scope, batch_id).join(
            affected_ranges, overlaps_range, "left_semi"
        )

        # Quotes in the same gap-sized time bucket always share a session. Pre-aggregating them
        # leaves at most one row per symbol and bucket, regardless of quote volume.
        bucket_sessions = self._merged(
            single_quote_sessions.groupBy(
                "symbol", time_bucket("session_end", self.gap)
            )
        )
        partial_sessions = affected_sessions.unionByName(bucket_sessions)
        timeout_micros = micros_between("session_start", "session_end") + micros(
            self.gap
        )
        timeout_seconds = timeout_micros.cast("decimal(18,0)") / micros(SECOND)
        session_window = F.session_window(
            "session_start", make_interval(secs=timeout_seconds)
        )
        sessions = self._merged(partial_sessions.groupBy("symbol", session_window))
        self.result.put(sessions, scope, batch_id, withdrawn=affected_sessions)

    def _merged(self, grouped_sessions: GroupedData) -> DataFrame:
        return grouped_sessions.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("quotes").alias("quotes"),
            F.min("low_bid").alias("low_bid"),
            F.max("high_ask").alias("high_ask"),
        ).select(*self.result.schema.names)


@dataclass(frozen=True)
class CandlesWithQuotes(CleanQuoteView):
    """Every closed candle message on `candle_topic`, enriched with quote statistics for its minute.

    Either side may arrive first: a candle is written immediately and updated as its quotes arrive.
    """

    name = "candles-with-quotes"
    candle_topic: Topic

    @property
    def result(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "partition int, offset bigint, symbol string, starttime timestamp, close float, "
            "quotes bigint, max_bid float, min_ask float"
        )
        keys = ["starttime", "symbol", *POSITION_COLUMNS]
        return UpsertTable(
            f"{self.path}/candles", schema, partition_by_hour("starttime"), keys
        )

    def source(self, spark: SparkSession) -> DataFrame:
        is_closed_candle = (
            col("isKlineClosed") & (col("interval") == "1m") & all_not_null("symbol")
        )
        candles = to_rows(
            self.candle_topic.stream(spark), KLINE, keep=ARRIVAL_ORDER
        ).filter(is_closed_candle)
        return super().source(spark).unionByName(candles, allowMissingColumns=True)

    def update(self, new_quotes: DataFrame, rows: DataFrame, batch_id: str) -> None:
        spark = rows.sparkSession
        candle_columns = [*POSITION_COLUMNS, "symbol", "starttime", "close"]
        new_candles = self.keep_timely(rows, KLINE, batch_id).select(*candle_columns)

        # A quote matches candles that start up to one minute before it.
        minute_start = floor_time("transactiontime", MINUTE)
        candidate_minute = explode(
            array(minute_start, shift_time(minute_start, -MINUTE))
        )
        affected_keys = new_quotes.select(
            "symbol", candidate_minute.alias("minute_start")
        ).distinct()
        start_times = new_candles.select("starttime").union(
            new_quotes.select(candidate_minute)
        )
        time_bounds = array("starttime", shift_time("starttime", 2 * MINUTE))
        scope = self.result.scope(
            start_times.select(explode(time_bounds).alias("starttime"))
        )

        stored_candles = self.result.read(spark, scope, batch_id)
        keyed_candles = stored_candles.withColumn(
            "minute_start", floor_time("starttime", MINUTE)
        )
        affected_candles = keyed_candles.join(
            affected_keys, affected_keys.columns, "left_semi"
        ).select(*candle_columns)
        with cached(affected_candles.unionByName(new_candles)) as candles:
            enriched_candles = with_minute_quotes(candles, self.seen.read(spark, scope))
            self.result.put(enriched_candles, scope, batch_id)
