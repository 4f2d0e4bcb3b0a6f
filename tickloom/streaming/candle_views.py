"""Live views of the candle topic."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.types import StructType

from tickloom.analytics.candles import (
    CANDLE_KEY,
    FULL_REVISION_ORDER,
    resample_candles,
    current_candles,
    has_valid_values,
    is_minute_revision,
    with_previous_close,
)
from tickloom.feeds import KLINE
from tickloom.functions.columns import double, all_not_null
from tickloom.functions.times import HOUR, MINUTE, floor_time, shift_time
from tickloom.ingest.messages import to_rows
from tickloom.operators.latest import max_row_per_key
from tickloom.sources.layout import partition_by_hour
from tickloom.sources.segments import UpsertTable
from tickloom.sources.storage import exists, touch
from tickloom.sources.topics import ARRIVAL_ORDER
from tickloom.streaming.service import cached
from tickloom.streaming.views import LiveView

_MINUTE_KEY = ["starttime", "symbol"]

# Batch name used to seed a table. It sorts before every streaming batch name.
_SEED_BATCH = "0"


def _create_candle_table(path: str, schema: StructType) -> UpsertTable:
    return UpsertTable(path, schema, partition_by_hour("starttime"), CANDLE_KEY)


class LiveCandles(LiveView):
    """Maintains the highest-ranked revision of each candle, excluding late messages."""

    name = "live-candles"

    @property
    def result(self) -> UpsertTable:
        return _create_candle_table(f"{self.path}/candles", KLINE.table_schema())

    def source(self, spark: SparkSession) -> DataFrame:
        df = to_rows(self.topic.stream(spark), KLINE, keep=ARRIVAL_ORDER)
        return df.filter(all_not_null(*CANDLE_KEY))

    def process(self, df: DataFrame, batch: str) -> None:
        with cached(df):
            on_time_df = self.keep_timely(df, KLINE, batch)
            self.result.merge(on_time_df.select(*KLINE.columns), current_candles, batch)


class CandleTable(LiveView):
    """Maintains one current candle per key by upserting topic records, however late, into history.

    `origin` indicates whether a candle was `kept` from history, `updated` or `inserted`.
    """

    name = "candle-table"

    @property
    def result(self) -> UpsertTable:
        return _create_candle_table(
            f"{self.path}/candles", KLINE.table_schema().add("origin", "string")
        )

    def seed(self, revisions_df: DataFrame) -> None:
        """Initialize the table from stored revisions. This is a no-op if it is already seeded."""
        spark = revisions_df.sparkSession
        marker_path = f"{self.path}/_seeded"
        if not exists(spark, marker_path):
            seed_df = current_candles(revisions_df).withColumn("origin", lit("kept"))
            self.result.put(seed_df, self.result.scope(revisions_df), _SEED_BATCH)
            touch(spark, marker_path)

    def source(self, spark: SparkSession) -> DataFrame:
        return to_rows(self.topic.stream(spark), KLINE).filter(
            all_not_null(*CANDLE_KEY)
        )

    def process(self, df: DataFrame, batch: str) -> None:
        with cached(df):
            incoming_df = df.withColumn("origin", lit(None).cast("string"))
            self.result.merge(incoming_df, self._keep_better, batch)

    @staticmethod
    def _keep_better(revisions_df: DataFrame) -> DataFrame:
        # Only the existing row has an origin. Nulls rank lowest, so ties keep the existing row.
        order_cols = (*FULL_REVISION_ORDER, "origin")
        current_df = max_row_per_key(
            revisions_df, CANDLE_KEY, order_cols, F.max("origin").alias("held")
        )
        new_origin = when(col("held") != "inserted", "updated").otherwise("inserted")
        return current_df.withColumn("origin", coalesce("origin", new_origin))


class ClosedCandleView(LiveView):
    """Base class for views derived from the highest-ranked closed revision of each minute candle.

    Minute candles are stored in a separate table and only the affected results are recomputed, so
    duplicate and corrected revisions are never double-counted.
    """

    @property
    def minutes(self) -> UpsertTable:
        return _create_candle_table(f"{self.path}/minutes", KLINE.table_schema())

    def source(self, spark: SparkSession) -> DataFrame:
        is_valid = (
            all_not_null(*KLINE.columns) & is_minute_revision() & has_valid_values()
        )
        return to_rows(self.topic.stream(spark), KLINE).filter(
            col("isKlineClosed") & is_valid
        )

    def process(self, df: DataFrame, batch: str) -> None:
        with cached(df):
            changed_df = self.minutes.merge(df, current_candles, batch)
        self.refresh(changed_df.select(_MINUTE_KEY), batch)

    @abstractmethod
    def refresh(self, changed_keys_df: DataFrame, batch: str) -> None:
        """Recompute the result for the (`starttime`, `symbol`) keys in `changed_keys_df`."""


@dataclass(frozen=True)
class CandleRollup(ClosedCandleView):
    """Resamples minute candles to `width`, which must divide an hour evenly."""

    name = "candle-rollup"
    width: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if HOUR % self.width:
            raise ValueError("The width must divide an hour.")

    @property
    def result(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "symbol string, bucket_start timestamp, open float, high float, low float, "
            "close float, volume double, num_trades bigint, minutes bigint"
        )
        return UpsertTable(
            f"{self.path}/rollup",
            schema,
            partition_by_hour("bucket_start"),
            ["bucket_start", "symbol"],
        )

    def refresh(self, changed_keys_df: DataFrame, batch: str) -> None:
        bucket = floor_time("starttime", self.width).alias("bucket_start")
        affected_keys_df = changed_keys_df.select(bucket, "symbol")
        scope = self.result.scope(affected_keys_df)
        minutes_df = self.minutes.read(changed_keys_df.sparkSession, scope).select(
            "*", bucket
        )
        input_df = minutes_df.join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        ).drop("bucket_start")
        self.result.put(resample_candles(input_df, self.width), scope, batch)


@dataclass(frozen=True)
class PriceAlerts(ClosedCandleView):
    """Flags minutes whose close moved more than `threshold_pct`. Corrections can retract alerts."""

    name = "price-alerts"
    threshold_pct: float = 0.5

    @property
    def result(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "symbol string, starttime timestamp, previous_close float, close float, "
            "change_pct double"
        )
        return UpsertTable(
            f"{self.path}/alerts", schema, partition_by_hour("starttime"), _MINUTE_KEY
        )

    def refresh(self, changed_keys_df: DataFrame, batch: str) -> None:
        def expand_keys(*minute_offsets: int) -> DataFrame:
            times = array(
                *(shift_time("starttime", offset * MINUTE) for offset in minute_offsets)
            )
            return changed_keys_df.select(explode(times).alias("starttime"), "symbol")

        # Each alert depends on the previous close, so a change also affects the next minute.
        spark = changed_keys_df.sparkSession
        affected_keys_df = expand_keys(0, 1)
        input_keys_df = expand_keys(-1, 0, 1)
        scope = self.minutes.scope(input_keys_df)
        minutes_df = self.minutes.read(spark, scope).join(
            input_keys_df, _MINUTE_KEY, "left_semi"
        )
        close = double("close")
        previous_close = double("previous_close")
        alerts_df = (
            with_previous_close(minutes_df)
            .withColumn("change_pct", 100 * (close - previous_close) / previous_close)
            .filter(F.abs("change_pct") > self.threshold_pct)
            .join(affected_keys_df, _MINUTE_KEY, "left_semi")
        )
        stale_alerts_df = self.result.read(spark, scope, batch).join(
            affected_keys_df, _MINUTE_KEY, "left_semi"
        )
        self.result.put(alerts_df, scope, batch, withdrawn=stale_alerts_df)
