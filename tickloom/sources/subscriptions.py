"""Stream subscriptions, from a table written by socket clients or a fixed list of symbols."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tickloom.feeds import FEEDS

SUBSCRIPTION_SCHEMA = (
    "connection_id bigint, connected_at timestamp, symbol string, channel string"
)

# Trading pairs subscribed to on both channels by default.
DEFAULT_SYMBOLS = (
    "btcusdt",
    "ethusdt",
    "bnbusdt",
    "xrpusdt",
    "solusdt",
    "adausdt",
    "dogeusdt",
    "maticusdt",
    "dotusdt",
    "avaxusdt",
)


class Subscriptions(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return rows with a lowercase `symbol` and a `channel`. Duplicates are allowed."""


@dataclass(frozen=True)
class SubscriptionTable:
    """A Parquet table with one row per stream that a connection subscribed to when it opened."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SUBSCRIPTION_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class SymbolList:
    """A fixed list of symbols, subscribed to on every feed's channel."""

    symbols: Sequence[str] = DEFAULT_SYMBOLS

    def read(self, spark: SparkSession) -> DataFrame:
        symbols = lit([symbol.lower() for symbol in self.symbols]).cast("array<string>")
        channels = lit([feed.channel for feed in FEEDS])
        symbols_df = spark.range(1, numPartitions=1).select(
            explode(symbols).alias("symbol")
        )
        return symbols_df.withColumn("channel", explode(channels))
