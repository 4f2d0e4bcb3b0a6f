"""Partition layouts for Parquet tables, so that jobs access only the partitions they need."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from tickloom.feeds import Feed
from tickloom.functions.times import MINUTE, day_label, hour_label, time_bucket
from tickloom.sources.storage import create_empty_df, exists

UNKNOWN_PARTITION = "unknown"


@dataclass(frozen=True)
class Partitioning:
    """Hive-style partitioning into `name=<label>` directories, with the label derived from `column`.

    `part` computes the rebalance key, which groups the rows of a partition that are best kept in one file.
    """

    name: str
    column: str
    label: Callable[[Column], Column]
    part: Callable[[Column], Column]

    def of_row(self) -> Column:
        """Return the partition value of each row."""
        return coalesce(self.label(col(self.column)), lit(UNKNOWN_PARTITION))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance `df` to write a few files per partition in parallel.

        Adaptive query execution coalesces small shuffle partitions and splits large ones.
        """
        columns = {self.name: self.of_row(), "_part": self.part(col(self.column))}
        return df.withColumns(columns).hint("rebalance", "_part").drop("_part")


def partition_by_day(column: str) -> Partitioning:
    return Partitioning(
        "day", column, day_label, lambda timestamp: time_bucket(timestamp, 30 * MINUTE)
    )


def partition_by_hour(column: str) -> Partitioning:
    return Partitioning(
        "hour", column, hour_label, lambda timestamp: time_bucket(timestamp, 5 * MINUTE)
    )


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    def compute_bucket(value: Column) -> Column:
        return pmod(xxhash64(value), num_buckets).cast("string")

    return Partitioning("bucket", column, compute_bucket, compute_bucket)


def get_table_path(root: str, feed: Feed) -> str:
    """Return the feed's table path in a deployment without a database."""
    return f"{root}/tables/{feed.table}"


def get_topic_path(root: str, feed: Feed) -> str:
    """Return the feed's topic path in a deployment without a broker."""
    return f"{root}/topics/{feed.topic}"


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    The new files are committed only after every task has succeeded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def read_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, partition_columns: list[str]
) -> DataFrame:
    """Read a table with its partition columns, or return an empty DataFrame if it does not exist."""
    schema = StructType(
        [*schema, *(StructField(name, StringType()) for name in partition_columns)]
    )
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def compact_partitions(
    df: DataFrame, path: str, partitioning: Partitioning
) -> DataFrame:
    """Overwrite the partitions present in `df` with well-sized files, and read the table back."""
    partition_column = partitioning.name
    overwrite_partitions(partitioning.arrange(df), path, partition_column)
    return read_partitioned_table(
        df.sparkSession, path, df.schema, [partition_column]
    ).drop(partition_column)
