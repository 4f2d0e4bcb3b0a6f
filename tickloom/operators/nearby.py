"""Window functions with bounded lookback or lookahead, computed in blocks."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column, floor_div
from tickloom.functions.times import micros
from tickloom.operators.series import BLOCK

_MERGE_FUNCTIONS: dict[Callable, Callable[[Column, Column], Column]] = {
    count: lambda left, right: left + right,
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_bounded_windows(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    block: int,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most `back` and `ahead` units along an integer `position`.

    Each key's rows are split into blocks of `block` units. Rows near a boundary are replicated to
    the adjacent block, so one shuffle is enough. `build_columns` receives the partitioned window
    and must add the ordering.
    """
    block_ids = sequence(
        floor_div(position - ahead, block), floor_div(position + back, block)
    )
    replicated = df.withColumn(BLOCK, explode(block_ids))
    windowed = replicated.withColumns(
        dict(build_columns(Window.partitionBy(BLOCK, *keys)))
    )
    return windowed.filter(col(BLOCK) == floor_div(position, block)).drop(BLOCK)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], ColumnOrName]],
    include_now: bool = True,
) -> DataFrame:
    """Add `F.count`, `F.sum`, `F.min` or `F.max` aggregates over a trailing time window.

    The window is (t - duration, t], or [t - duration, t) if `include_now` is false.

    Spark recomputes a sliding frame for every row, which is quadratic in a burst. With blocks of
    length `duration`, each window is a prefix of the row's own block plus a suffix of the previous
    block. Both are running aggregates, so the cost is linear and no sum is ever subtracted.
    """
    width = micros(duration)
    time_us = unix_micros(time_col)
    is_replica = col("_lent")
    replicated = df.withColumn(
        "_lent", explode(array(lit(False), lit(True)))
    ).withColumns(
        {
            BLOCK: floor_div(time_us, width) + is_replica.cast("int"),
            "_phase": pmod(time_us, width),
        }
    )
    window = Window.partitionBy(BLOCK, *keys)
    prefix_end, suffix_end = (0, -1) if include_now else (-1, 0)
    prefix = window.orderBy("_phase").rangeBetween(
        Window.unboundedPreceding, prefix_end
    )
    suffix = window.orderBy(desc("_phase")).rangeBetween(
        Window.unboundedPreceding, suffix_end
    )
    columns = {
        name: _MERGE_FUNCTIONS[aggregate](
            aggregate(when(~is_replica, as_column(value))).over(prefix),
            aggregate(when(is_replica, as_column(value))).over(suffix),
        )
        for name, (aggregate, value) in aggregates.items()
    }
    return (
        replicated.withColumns(columns)
        .filter(~is_replica)
        .drop(BLOCK, "_lent", "_phase")
    )
