"""Topics backed by Kafka, or by Parquet files with the same schema as Spark's Kafka source."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.sources.layout import overwrite_partitions
from tickloom.sources.storage import (
    FILES_PER_BATCH,
    create_empty_df,
    exists,
    stream_parquet,
)
from tickloom.sources.tables import BATCH_COLUMN

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
POSITION_COLUMNS = ("partition", "offset")
ARRIVAL_ORDER = ("timestamp", *POSITION_COLUMNS)

RECORDS_PER_BATCH = 50_000_000

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def prepend_position_fields(schema: StructType) -> StructType:
    """Return `schema` with the partition and offset fields prepended."""
    return StructType([*(RECORD_SCHEMA[name] for name in POSITION_COLUMNS), *schema])


class Topic(Protocol):
    """A log of messages between a producer and its consumers."""

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        """Publish the `key` and `value` of every row synchronously, raising on failure."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained records."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset, unless resuming from a checkpoint."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Delivery is at-least-once because a retried batch is sent again.

    `options` are passed through to Spark's Kafka connector, so they can also set `minPartitions`
    or `kafka.group.id`. `records_per_batch` caps the micro-batch size when there is a backlog.
    """

    name: str
    options: Mapping[str, str] = field(repr=False)
    records_per_batch: int = RECORDS_PER_BATCH

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        writer = messages_df.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self.writer_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self.reader_options()).load()

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.reader_options()).load()

    def writer_options(self) -> dict[str, str]:
        return {"topic": self.name, "kafka.acks": "all", **self.options}

    def reader_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            **self.options,
        }


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic for replays and for running without a broker.

    Each batch is committed atomically as an immutable directory, so consumers see each message
    exactly once. Each publishing task is a partition; offsets increase but are not contiguous.
    """

    name: str
    path: str
    files_per_batch: int = FILES_PER_BATCH

    def publish(self, messages_df: DataFrame, batch: str) -> None:
        spark = messages_df.sparkSession
        if exists(spark, f"{self.path}/{BATCH_COLUMN}={batch}"):
            return
        # Tasks write less than one row per nanosecond, so this exceeds all earlier offsets.
        first_offset = time.time_ns()
        records_df = messages_df.select(
            "key",
            "value",
            lit(self.name).alias("topic"),
            spark_partition_id().alias("partition"),
            (monotonically_increasing_id() % _ROWS_PER_TASK + first_offset).alias(
                "offset"
            ),
            current_timestamp().alias("timestamp"),
            lit(0).alias("timestampType"),
            lit(batch).alias(BATCH_COLUMN),
        )
        overwrite_partitions(records_df, self.path, BATCH_COLUMN)

    def read(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.path):
            return create_empty_df(spark, RECORD_SCHEMA)
        return spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, RECORD_SCHEMA, self.files_per_batch)
