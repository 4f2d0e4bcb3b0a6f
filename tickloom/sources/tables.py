"""Append-only tables backed by a database or Parquet files."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom.feeds import Feed
from tickloom.sources.layout import (
    Partitioning,
    partition_by_day,
    read_partitioned_table,
    overwrite_partitions,
    get_table_path,
)

BATCH_COLUMN = "batch"


class Table(Protocol):
    """Storage interface for typed rows."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append `df`, creating the table if needed. A retry passes the same `batch`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored rows."""


def new_batch_name() -> str:
    """Generate a unique batch name for a one-off append."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table partitioned by time and then by batch.

    A retried batch overwrites its own partitions, so every batch is stored exactly once.
    """

    path: str
    schema: StructType
    partitioning: Partitioning

    @classmethod
    def for_feed(
        cls, root: str, feed: Feed, schema: StructType | None = None
    ) -> "ParquetTable":
        """Return the feed's table under `root`, partitioned by day."""
        schema = schema or feed.table_schema()
        return cls(
            get_table_path(root, feed), schema, partition_by_day(feed.time_column)
        )

    def append(self, df: DataFrame, batch: str) -> None:
        partition_col = self.partitioning.of_row().alias(self.partitioning.name)
        output_df = df.select(
            *self.schema.names, partition_col, lit(batch).alias(BATCH_COLUMN)
        )
        overwrite_partitions(output_df, self.path, self.partitioning.name, BATCH_COLUMN)

    def append_bulk(self, df: DataFrame, batch: str) -> None:
        """Like `append`, but shuffle first to avoid every task writing to every partition."""
        self.append(self.partitioning.arrange(df), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._with_folders(spark).select(*self.schema.names)

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        return (
            self._with_folders(spark)
            .filter(col(BATCH_COLUMN) == batch)
            .select(*self.schema.names)
        )

    def _with_folders(self, spark: SparkSession) -> DataFrame:
        return read_partitioned_table(
            spark, self.path, self.schema, [self.partitioning.name, BATCH_COLUMN]
        )


@dataclass(frozen=True)
class JdbcTable:
    """A database table, read and written over at most `connections` concurrent connections.

    Each task commits independently, so a retried batch may write duplicates. Reads are partitioned
    by ranges of `time_column`. `options` must include `url` and are passed to Spark's JDBC source.
    """

    name: str
    time_column: str
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    rows_per_request: int = 10_000

    def append(self, df: DataFrame, batch: str) -> None:
        # Repartition, as Spark's implicit coalesce would also limit read and decode parallelism.
        writer = df.repartition(self.connections).write
        writer.jdbc(self.options["url"], self.name, "append", self._properties())

    def read(
        self,
        spark: SparkSession,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read all rows. Pass `since` and `until` to balance partitions for a later time filter."""
        time_col = f'"{self.time_column}"'
        bounds = self._even_cuts(spark, since, until)
        if not bounds:
            return self._load(spark, self.name)
        predicates = [
            f"{time_col} IS NULL OR {time_col} < '{bounds[0]}'",
            *(
                f"{time_col} >= '{start}' AND {time_col} < '{end}'"
                for start, end in pairwise(bounds)
            ),
            f"{time_col} >= '{bounds[-1]}'",
        ]
        return self._load(spark, self.name, predicates)

    def _even_cuts(
        self, spark: SparkSession, since: datetime | None, until: datetime | None
    ) -> list[str]:
        """Compute hour-aligned bounds for roughly equal partitions, based on daily row counts.

        Equal-width ranges between the minimum and maximum timestamps are prone to skew: a single
        outlier in 1970 would put all other rows in the last partition.
        """
        start = f"{since:%Y-%m-%d %H}:00:00" if since else "0001-01-01 00:00:00"
        end = f"{until:%Y-%m-%d %H:%M:%S}" if until else "9999-12-31 23:59:59"
        day_expr = f'CAST("{self.time_column}" AS DATE)'
        filtered_table = (
            f"{self.name} WHERE \"{self.time_column}\" BETWEEN '{start}' AND '{end}'"
        )
        count_query = f"(SELECT {day_expr} AS d, COUNT(*) AS n FROM {filtered_table} GROUP BY {day_expr}) counts"
        daily_counts = self._load(spark, count_query).collect()
        weights = {
            f"{day} {hour:02d}:00:00": count
            for day, count in daily_counts
            for hour in range(24)
        }
        hours = sorted(hour for hour in weights if start <= hour <= end)
        cumulative = np.cumsum([weights[hour] for hour in hours])
        quantiles = np.arange(1, self.connections) / self.connections
        bound_indices = (
            np.searchsorted(cumulative, quantiles * cumulative[-1], side="right")
            if hours
            else ()
        )
        return sorted({hours[index] for index in bound_indices})

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        url = self.options["url"]
        return spark.read.jdbc(
            url, table, predicates=predicates, properties=self._properties()
        )

    def _properties(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_request),
            "fetchsize": str(self.rows_per_request),
            **self.options,
        }
