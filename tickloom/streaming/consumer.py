"""Consumer service that decodes topic records and appends them to a table as typed rows."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.feeds import Feed
from tickloom.ingest.messages import to_rows
from tickloom.sources.tables import Table, new_batch_name
from tickloom.sources.topics import POSITION_COLUMNS, Topic
from tickloom.streaming.service import Service

log = logging.getLogger(__name__)

SKIPPED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("first_offset", LongType()),
        StructField("last_offset", LongType()),
        StructField("records", LongType()),
        StructField("error", StringType()),
        StructField("skipped_at", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Consumer(Service):
    """Appends one typed row per topic record to `table`, including duplicate and late records.

    `exact` stores amounts as decimals and `keep_position` adds each record's partition and
    offset. A failed write stops the service unless a `skipped` table is given. In that case, the
    service logs the error, records the batch's offset ranges there for backfill, and continues.
    """

    feed: Feed
    topic: Topic
    table: Table
    checkpoint: str
    exact: bool = False
    keep_position: bool = False
    skipped: Table | None = None

    @property
    def name(self) -> str:
        return f"{self.feed.name}-consumer"

    def replaying(self) -> "Consumer":
        """Return a copy with a new checkpoint, which will append all retained records again."""
        return replace(self, checkpoint=f"{self.checkpoint}-replay-{new_batch_name()}")

    def source(self, spark: SparkSession) -> DataFrame:
        return to_rows(
            self.topic.stream(spark), self.feed, keep=POSITION_COLUMNS, exact=self.exact
        )

    def process(self, df: DataFrame, batch: str) -> None:
        try:
            self.table.append(
                df if self.keep_position else df.drop(*POSITION_COLUMNS), batch
            )
        except Exception as error:
            if self.skipped is None:
                raise
            log.exception("%s skips batch %s after a failed write", self.name, batch)
            self.skipped.append(self._offset_ranges(df, error), batch)

    def _offset_ranges(self, df: DataFrame, error: Exception) -> DataFrame:
        return df.groupBy(lit(self.feed.topic).alias("topic"), "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count("*").alias("records"),
            lit(f"{type(error).__name__}: {error}").alias("error"),
            current_timestamp().alias("skipped_at"),
        )
