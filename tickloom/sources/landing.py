"""Landing zone for raw socket frames, stored as Parquet or as text with one frame per line."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickloom.functions.times import hour_from_label
from tickloom.sources.layout import partition_by_hour
from tickloom.sources.storage import (
    FILES_PER_BATCH,
    to_glob_pattern,
    create_empty_df,
    create_file_stream_reader,
    glob_paths,
    stream_parquet,
)

FRAME_SCHEMA = StructType(
    [
        StructField("connection_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

_BYTE_ORDER_MARK = "\ufeff"


class FrameSource(Protocol):
    """Source of one feed's landed frames, with the columns of `FRAME_SCHEMA`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the existing frames as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and newly landed frames as a streaming DataFrame."""


@dataclass(frozen=True)
class ParquetFrames:
    """Frames stored as Parquet with their connection ID and arrival time."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FRAME_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, FRAME_SCHEMA, self.files_per_batch)


@dataclass(frozen=True)
class TextFrames:
    """Frames stored as text lines. `connection_id` is null; `received_at` is the file modification time."""

    path: str
    files_per_batch: int = FILES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_frames(spark.read.text(self.path, recursiveFileLookup=True))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = create_file_stream_reader(spark, self.files_per_batch)
        return self._as_frames(
            reader.text(to_glob_pattern(self.path), recursiveFileLookup=True)
        )

    @staticmethod
    def _as_frames(lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            lit(None).cast("long").alias("connection_id"),
            col("_metadata.file_modification_time").alias("received_at"),
            "value",
        )


def land_as_text(frames_df: DataFrame, path: str) -> None:
    """Append frames, which must have a `feed` column, as text partitioned by feed and UTC hour.

    Line breaks inside a frame are replaced with spaces, so each frame is exactly one line. Leading
    byte order marks are escaped by doubling, because readers strip one from a file's first line.
    """
    single_line = regexp_replace("value", r"[\r\n]", " ")
    escaped_line = _replace_if_leading_bom(
        single_line, rf"\A{_BYTE_ORDER_MARK}+", "$0$0"
    ).alias("value")
    lines_df = (
        partition_by_hour("received_at")
        .arrange(frames_df)
        .select("feed", "hour", escaped_line)
    )
    lines_df.write.mode("append").partitionBy("feed", "hour").text(path)


def scan_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by `land_as_text`. Filters on `feed` and `hour_start` prune partitions."""
    schema = StructType.fromDDL("value string, feed string, hour string")
    partition_paths = glob_paths(spark, f"{path}/feed=*")
    lines_df = (
        spark.read.schema(schema).text(path)
        if partition_paths
        else create_empty_df(spark, schema)
    )
    value = _replace_if_leading_bom(
        col("value"), rf"\G{_BYTE_ORDER_MARK}{{1,2}}", _BYTE_ORDER_MARK
    )
    return lines_df.select(
        "feed", hour_from_label("hour").alias("hour_start"), value.alias("value")
    )


def _replace_if_leading_bom(line: Column, pattern: str, replacement: str) -> Column:
    replaced = regexp_replace(line, pattern, replacement)
    return when(line.startswith(_BYTE_ORDER_MARK), replaced).otherwise(line)
