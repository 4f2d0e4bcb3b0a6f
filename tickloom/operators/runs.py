"""Group a series into runs of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, max_by, struct, when

from tickloom.operators.series import BLOCK, Series
from tickloom.sources.storage import materialize


def runs(
    df: DataFrame, series: Series, state_cols: Sequence[str], maxima: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal `state_cols`.

    `run` is the 1-based run number within a key and `rows` is the run's row count. `started_at` is
    the series' first order column at the run's first row. `ended_at` is the next run's start, or
    null for the last run. Each column in `maxima` is aggregated to its maximum over the run.

    Runs are first computed within blocks. Only the first and last segment of a block can belong to
    a longer run, so only those two are merged across blocks.
    """
    segments = materialize(_runs_per_block(df, series, state_cols, maxima))
    segment_id = col("_piece")
    is_boundary = (segment_id == 1) | col("ended_at").isNull()

    key_window = Window.partitionBy(*series.keys).orderBy(BLOCK, segment_id)
    run_increment = when(
        segment_id == 1, _change_flag(state_cols, key_window)
    ).otherwise(segment_id - lag(segment_id).over(key_window))
    boundary_segments = segments.filter(is_boundary).withColumns(
        {
            "run": F.sum(run_increment).over(key_window),
            "ended_at": coalesce("ended_at", lead("started_at").over(key_window)),
        }
    )
    merged_runs = boundary_segments.groupBy(*series.keys, "run", *state_cols).agg(
        F.min("started_at").alias("started_at"),
        max_by("ended_at", BLOCK).alias("ended_at"),
        F.sum("rows").alias("rows"),
        *(F.max(name).alias(name) for name in maxima),
    )

    first_runs = boundary_segments.filter(segment_id == 1).select(
        *series.block_keys, "run"
    )
    interior_runs = segments.filter(~is_boundary).join(first_runs, series.block_keys)
    interior_runs = interior_runs.withColumn("run", col("run") + segment_id - 1)
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _runs_per_block(
    df: DataFrame, series: Series, state_cols: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    running_window = series.inside_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segment_id = F.sum(_change_flag(state_cols, series.inside_block)).over(
        running_window
    )
    segments = (
        series.with_block(df)
        .withColumn("_piece", segment_id)
        .groupBy(*series.block_keys, "_piece", *state_cols)
        .agg(
            F.min(series.order[0]).alias("started_at"),
            count("*").alias("rows"),
            *(F.max(name).alias(name) for name in maxima),
        )
    )
    block_window = Window.partitionBy(*series.block_keys).orderBy("_piece")
    return segments.withColumn("ended_at", lead("started_at").over(block_window))


def _change_flag(state_cols: Sequence[str], window: WindowSpec) -> Column:
    """Return 1 for the first row and wherever the state differs from the previous row, else 0."""
    state = struct(*state_cols)
    return (~state.eqNullSafe(lag(state).over(window))).cast("long")
