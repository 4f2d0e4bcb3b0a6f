"""Window functions over a key's full history, without shuffling that history to a single task.

`Window.partitionBy("symbol")` sorts all rows for a symbol in one task. This module splits the
history into blocks and windows each independently. Each block is also aggregated to one summary
row. A window over those summaries computes each block's carry-in from the other blocks, which is
then joined back on the block key. The result is the same as with a single window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickloom.functions.columns import ColumnOrName
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize

BLOCK = "_block"

# Target rows per block, small enough for one task to sort comfortably.
BLOCK_ROWS = 500_000

_SAMPLES_PER_BLOCK = 100


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so it can be computed block by block.

    `inside` computes its value within a block, and `summary` aggregates a block given the sort key.
    `inherited` derives the carry-in from other blocks' summaries, and `combine` merges that with
    the result of `inside`.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, with `block` non-decreasing in that order.

    Set `block_rows` when `block` alone does not bound the row count, e.g. when a burst or a stuck
    clock gives many rows the same timestamp. Blocks that exceed both `block_rows` and the average
    rows per task are then split into ranges of about `block_rows` rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: Column
    block_rows: int | None = None

    @property
    def block_keys(self) -> list[str]:
        return [BLOCK, *self.keys]

    @property
    def inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Ordered window over a key's blocks. Use only on block summaries, never on all rows."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK)

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the `BLOCK` column, a block ID that sorts in block order."""
        blocked = self._with_uncut_block(df)
        skewed_row_count = self.crowded_rows(df)
        if not skewed_row_count:
            return blocked

        skewed = broadcast_if_small(materialize(self._crowded_blocks(df)))
        ranges = blocked.join(skewed, self.block_keys, "left_semi").repartitionByRange(
            skewed_row_count // self.block_rows + 1, *self.block_keys, *self.order
        )
        # Range boundaries are sampled, so materialize to keep them the same for every consumer.
        split = materialize(ranges.withColumn("_range", spark_partition_id()))
        unsplit = blocked.join(skewed, self.block_keys, "left_anti").withColumn(
            "_range", lit(0)
        )
        return (
            unsplit.unionByName(split)
            .withColumn(BLOCK, struct(BLOCK, "_range"))
            .drop("_range")
        )

    def crowded_rows(self, df: DataFrame) -> int:
        """Estimate the number of rows in skewed blocks that need splitting."""
        if self.block_rows is None:
            return 0
        (total,) = self._crowded_blocks(df).agg(F.sum("_size")).first()
        return total or 0

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan. Keys and order columns must not be null."""
        blocked = self._shuffled_once(self.with_block(df))
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        summaries = blocked.groupBy(*self.block_keys).agg(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        window = self.across_blocks
        fields = (
            scan.inherited(col(name), window).alias(name)
            for name, scan in scans.items()
        )
        carry_in = summaries.select(
            *self.block_keys, struct(*fields).alias("_inherited")
        )

        local_cols = {
            name: scan.inside(self.inside_block) for name, scan in scans.items()
        }
        combined_cols = {
            name: scan.combine(col(name), col("_inherited")[name])
            for name, scan in scans.items()
        }
        joined = blocked.withColumns(local_cols).join(carry_in, self.block_keys)
        return joined.withColumns(combined_cols).select(*df.columns, *scans)

    def _shuffled_once(self, blocked: DataFrame) -> DataFrame:
        # Plan branches reuse a scan and shuffle only if they read the same columns. Passing the
        # whole row through a generator prevents column pruning in either branch.
        non_key_cols = [name for name in blocked.columns if name not in self.block_keys]
        whole_row = inline(array(struct(*non_key_cols)))
        return blocked.repartition(*self.block_keys).select(*self.block_keys, whole_row)

    def _with_uncut_block(self, df: DataFrame) -> DataFrame:
        # A non-nullable block column keeps joins from pushing null filters into only one branch
        # of the plan, which would stop the branches from reusing their scan and first shuffle.
        return df.withColumn(BLOCK, coalesce(self.block, lit(0)))

    def _crowded_blocks(self, df: DataFrame) -> DataFrame:
        # Estimate block sizes from a hash-based sample. Spark pushes this filter below an upstream
        # `distinct`, so the estimate costs a scan but only a negligible shuffle.
        stride = max(1, self.block_rows // _SAMPLES_PER_BLOCK)
        sample = self._with_uncut_block(df.filter(xxhash64(*self.order) % stride == 0))
        sizes = sample.groupBy(*self.block_keys).agg(
            (count("*") * stride).alias("_size")
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        avg_partition_rows = sizes.agg(F.sum("_size") / num_partitions).scalar()
        return sizes.filter(
            col("_size") > greatest(avg_partition_rows, lit(self.block_rows))
        )


def previous(value: ColumnOrName) -> Scan:
    """Lag `value` by one row, with unbounded lookback. Wrap nullable values in a struct."""
    return Scan(
        inside=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        inherited=lambda last_value, window: lag(last_value).over(window),
        combine=coalesce,
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum of a non-null `value`, including the current row."""
    return Scan(
        inside=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=lambda _: F.sum(value),
        inherited=lambda block_sum, window: F.sum(block_sum).over(
            _cumulative_window(window, -1)
        ),
        combine=lambda local_sum, carry_in: local_sum + coalesce(carry_in, lit(0)),
    )


def row_number() -> Scan:
    """Compute the 1-based row number within the series."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName, include_own: bool = True) -> Scan:
    """Compute the running maximum of non-null values, with the current row if `include_own`."""
    return Scan(
        inside=lambda window: F.max(value).over(
            _cumulative_window(window, 0 if include_own else -1)
        ),
        summary=lambda _: F.max(value),
        inherited=lambda block_max, window: F.max(block_max).over(
            _cumulative_window(window, -1)
        ),
        combine=greatest,
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
