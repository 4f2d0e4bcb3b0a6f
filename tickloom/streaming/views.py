"""Live views: result tables maintained incrementally by a streaming query.

Messages arrive seconds to days late, and partitions catch up at different rates after downtime,
so any watermark would silently drop some. The views therefore keep their state in tables
partitioned by event hour. A batch reads only the affected time range and writes only changed rows.
Old partitions cost only storage, and no result depends on arrival order or batch boundaries.
"""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.feeds import BOOK, Feed
from tickloom.functions.times import MINUTE, micros, micros_between
from tickloom.sources.layout import partition_by_day, partition_by_hour
from tickloom.sources.segments import SegmentLog
from tickloom.sources.tables import ParquetTable
from tickloom.sources.topics import ARRIVAL_ORDER, RECORD_SCHEMA, Topic
from tickloom.streaming.service import Service

CLOCK_SKEW_TOLERANCE = 10 * MINUTE


@dataclass(frozen=True)
class LiveView(Service):
    """A view of `topic` whose result, state and checkpoint are stored under `path`."""

    path: str
    topic: Topic

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    @property
    @abstractmethod
    def result(self) -> SegmentLog:
        """The output table that readers query."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark)

    def untimely(self, feed: Feed) -> ParquetTable:
        """Return the quarantine table for messages whose event time is too far from publish time."""
        schema = StructType(
            [*(RECORD_SCHEMA[c] for c in ARRIVAL_ORDER), *feed.table_schema()]
        )
        return ParquetTable(
            f"{self.path}/untimely/{feed.name}", schema, partition_by_day("timestamp")
        )

    def keep_timely(
        self,
        rows: DataFrame,
        feed: Feed,
        batch_id: str,
        tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
    ) -> DataFrame:
        """Return rows published within `tolerance` of their event time; quarantine those beyond it."""
        within_tolerance = F.abs(
            micros_between(feed.time_column, "timestamp")
        ) <= micros(tolerance)
        self.untimely(feed).append(rows.filter(~within_tolerance), batch_id)
        return rows.filter(within_tolerance)


def create_distinct_quote_table(path: str) -> SegmentLog:
    return SegmentLog(path, BOOK.table_schema(), partition_by_hour("transactiontime"))


def append_deduplicated(table: SegmentLog, rows: DataFrame, batch_id: str) -> DataFrame:
    """Append the distinct rows not stored by an earlier batch, and return the written rows.

    Duplicates share an event time, so only the batch's time range is scanned. Finding the
    duplicates first lets Spark broadcast a small batch instead of shuffling the stored rows.
    """
    scope = table.scope(rows)
    incoming_rows = rows.select(*table.schema.names).distinct()
    duplicates = table.read(rows.sparkSession, scope, batch_id).intersect(incoming_rows)
    return table.append(incoming_rows.subtract(duplicates), scope, batch_id)
