"""Streaming tables whose write cost scales with the batch size rather than the table size.

Each batch adds one directory (a segment) to every partition it touches, without rewriting existing
data. Retries are idempotent: a retry overwrites its own segments and reads only those of earlier
batches. Segments that accumulate at one level are compacted into a larger one, so each partition
has few segments to read and a row is rewritten only a logarithmic number of times.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tickloom.sources.layout import Partitioning, overwrite_partitions
from tickloom.sources.storage import (
    delete_owned_dirs,
    create_empty_df,
    glob_paths,
    register_owned_dirs,
)

# Number of segments at one level that triggers compaction into a single segment at the next.
MERGE_WIDTH = 8

_SEGMENT = "segment"
_BATCH = "_batch"
_ALIVE = "_alive"


class BatchScope(NamedTuple):
    """The partitions a batch can affect, with an optional start time in epoch microseconds."""

    partitions: Sequence[str]
    since: int | None = None


class _Segment(NamedTuple):
    """A directory holding the rows that batches `first` through `last` wrote to a partition."""

    partition: str
    first: str
    last: str
    level: int

    @property
    def name(self) -> str:
        return f"{self.first}_{self.last}_{self.level}"


@dataclass(frozen=True)
class SegmentLog:
    """A single-writer, append-only table. Batch names must sort in write order."""

    path: str
    schema: StructType
    partitioning: Partitioning

    def scope(self, df: DataFrame) -> BatchScope:
        """Return the partitions that `df` covers and its earliest timestamp."""
        min_time = unix_micros(F.min(self.partitioning.column))
        min_by_partition = dict(
            df.groupBy(self.partitioning.of_row()).agg(min_time).collect()
        )
        times = min_by_partition.values()
        return BatchScope(
            sorted(min_by_partition),
            None if None in times else min(times, default=None),
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        paths = glob_paths(spark, f"{self.path}/{self.partitioning.name}=*")
        return sorted(path.rpartition("=")[2] for path in paths)

    def read(
        self,
        spark: SparkSession,
        scope: BatchScope | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to `scope` and to batches earlier than `before`."""
        segments = _get_active_segments(self._segments(spark, scope))
        stored_df = self._load(
            spark, (seg for seg in segments if before is None or seg.last < before)
        )
        if scope and scope.since is not None:
            since = timestamp_micros(lit(scope.since))
            stored_df = stored_df.filter(col(self.partitioning.column) >= since)
        return self._visible(stored_df).select(*self.schema.names)

    def append(self, df: DataFrame, scope: BatchScope, batch: str) -> DataFrame:
        """Append `df`, which must fall within `scope`, and return the written rows."""
        spark = df.sparkSession
        partition_col = self.partitioning.name
        if not scope.partitions:
            return create_empty_df(spark, self._stored_schema())
        self._merge_segments(spark, scope, batch)
        partitioned_df = self.partitioning.arrange(
            df.select(*self._stored_schema().names)
        )
        segment = _Segment("", batch, batch, 0)
        overwrite_partitions(
            partitioned_df.withColumn(_SEGMENT, lit(segment.name)),
            self.path,
            partition_col,
            _SEGMENT,
        )
        written_segments = self._segments(spark, scope, segment.name)
        register_owned_dirs(map(self._folder, written_segments))
        return self._load(spark, written_segments)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _compacted(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _merge_segments(
        self, spark: SparkSession, scope: BatchScope, batch: str
    ) -> None:
        """Compact segments. Inputs stay until the partition's next merge so readers can finish."""
        existing = [seg for seg in self._segments(spark, scope) if seg.last < batch]
        active = _get_active_segments(existing)
        groups = (
            list(group)
            for _, group in groupby(active, attrgetter("partition", "level"))
        )
        to_merge = {
            group[0].partition: group for group in groups if len(group) >= MERGE_WIDTH
        }
        if not to_merge:
            return
        merged = [
            group[0]._replace(last=group[-1].last, level=group[0].level + 1)
            for group in to_merge.values()
        ]
        compacted_df = self._compacted(
            self._load(spark, (seg for group in to_merge.values() for seg in group))
        )
        segment_names = map_from_arrays(
            lit(list(to_merge)), lit([seg.name for seg in merged])
        )
        partition_col = self.partitioning.name
        output_df = self.partitioning.arrange(compacted_df).withColumn(
            _SEGMENT, segment_names[col(partition_col)]
        )
        overwrite_partitions(output_df, self.path, partition_col, _SEGMENT)
        register_owned_dirs(map(self._folder, merged))
        stale = (
            seg for seg in set(existing) - set(active) if seg.partition in to_merge
        )
        delete_owned_dirs(spark, map(self._folder, stale))

    def _segments(
        self, spark: SparkSession, scope: BatchScope | None, name: str = "*"
    ) -> list[_Segment]:
        partition_glob = "{" + ",".join(scope.partitions) + "}" if scope else "*"
        pattern = (
            f"{self.path}/{self.partitioning.name}={partition_glob}/{_SEGMENT}={name}"
        )
        return [_parse_segment(path) for path in glob_paths(spark, pattern)]

    def _folder(self, segment: _Segment) -> str:
        return f"{self.path}/{self.partitioning.name}={segment.partition}/{_SEGMENT}={segment.name}"

    def _load(self, spark: SparkSession, segments: Iterable[_Segment]) -> DataFrame:
        paths = list(map(self._folder, segments))
        schema = self._stored_schema()
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class UpsertTable(SegmentLog):
    """A table unique on `keys`, which must be non-null and include the partitioning column.

    Each batch writes only upserts and tombstones. Reads resolve the latest version of each key.
    """

    keys: Sequence[str]

    def put(
        self,
        df: DataFrame,
        scope: BatchScope,
        batch: str,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the rows in `withdrawn`, then upsert `df` and return the upserted rows."""
        changes_df = df.select(*self.schema.names, lit(True).alias(_ALIVE))
        if withdrawn is not None:
            changes_df = changes_df.union(
                withdrawn.select(*self.schema.names, lit(False))
            )
        written_df = self.append(
            changes_df.withColumn(_BATCH, lit(batch)), scope, batch
        )
        return written_df.filter(_ALIVE).select(*self.schema.names)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str,
    ) -> DataFrame:
        """Merge `changes_df` into the table and return the current rows for the affected keys.

        `combine` receives the union of the changes and the existing rows with matching keys, and
        must reduce it to one row per key.
        """
        scope = self.scope(changes_df)
        keys = list(self.keys)
        existing_df = self.read(changes_df.sparkSession, scope, batch).join(
            changes_df, keys, "left_semi"
        )
        return self.put(combine(existing_df.unionByName(changes_df)), scope, batch)

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(_BATCH, "string").add(_ALIVE, "boolean")
        )

    def _compacted(self, stored_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest = F.max(struct(_BATCH, _ALIVE, *value_cols)).alias("_latest")
        return stored_df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return self._compacted(stored_df).filter(_ALIVE)


def _parse_segment(path: str) -> _Segment:
    partition, name = (part.partition("=")[2] for part in path.split("/")[-2:])
    first, last, level = name.split("_")
    return _Segment(partition, first, last, int(level))


def _get_active_segments(segments: Iterable[_Segment]) -> list[_Segment]:
    """Return the segments not superseded by compaction, sorted by partition, then oldest first."""
    active = []
    for segment in sorted(
        segments, key=lambda seg: (seg.partition, seg.first, -seg.level)
    ):
        if (
            not active
            or active[-1].partition != segment.partition
            or active[-1].last < segment.last
        ):
            active.append(segment)
    return active
