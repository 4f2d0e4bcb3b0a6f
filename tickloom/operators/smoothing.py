"""Exponential smoothing over full histories, using window sums instead of a row-by-row loop."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    min_by,
    row_number,
    struct,
)

from tickloom.operators.series import Series

# The natural logarithm of the smallest positive double.
_LOG_UNDERFLOW = -745.2


def with_exponential_averages(
    df: DataFrame, series: Series, averages: Mapping[str, tuple[Column, float]]
) -> DataFrame:
    """Add exponential moving averages (EMAs), each given as (value, smoothing factor alpha).

    Each EMA is seeded with the first value of its series and never resets.

    With decay d = 1 - alpha, the EMA at row i of a block is
    d^i * (carry_in + alpha * sum of x_j / d^j). Blocks must be short enough that d^-length does not
    overflow a double: one day of minute rows allows an alpha of up to 1/3.
    """
    step = col("_step")
    alphas = {name: alpha for name, (_, alpha) in averages.items()}
    decays = {name: F.pow(1 - alpha, step) for name, alpha in alphas.items()}
    scaled = {name: alpha * col(name) / decays[name] for name, alpha in alphas.items()}
    inputs = (
        series.with_block(df)
        .withColumn("_step", row_number().over(series.inside_block))
        .withColumns({name: value for name, (value, _) in averages.items()})
    )

    summaries = inputs.groupBy(*series.block_keys).agg(
        F.max(step).alias("_length"),
        struct(*(min_by(name, step).alias(name) for name in averages)).alias(
            "_opening"
        ),
        *((F.sum(scaled[name]) * F.min(decays[name])).alias(name) for name in averages),
    )
    window = series.across_blocks
    seeded = summaries.withColumns(
        {
            "_through": F.sum("_length").over(window),
            "_seed": first("_opening").over(window),
        }
    )
    fields = (
        _carry_in_average(window, name, 1 - alpha).alias(name)
        for name, alpha in alphas.items()
    )
    carry_in = seeded.select(*series.block_keys, struct(*fields).alias("_inherited"))

    running_window = series.inside_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = inputs.withColumns(
        {name: F.sum(scaled[name]).over(running_window) for name in averages}
    )
    ema_cols = {
        name: decays[name] * (col("_inherited")[name] + col(name)) for name in averages
    }
    joined = sums.join(carry_in, series.block_keys)
    return joined.withColumns(ema_cols).select(*df.columns, *averages)


def _carry_in_average(window: WindowSpec, name: str, decay: float) -> Column:
    """Compute the EMA at the start of a block from the decayed seed and earlier blocks.

    Every block has at least one row, so the decay underflows to zero beyond `lookback` blocks.
    """
    lookback = math.ceil(_LOG_UNDERFLOW / math.log(decay)) + 1
    rows_before = col("_through") - col("_length")
    return aggregate(
        collect_list(struct(name, "_through")).over(window.rowsBetween(-lookback, -1)),
        col("_seed")[name] * F.pow(decay, rows_before),
        lambda acc, block: acc
        + block[name] * F.pow(decay, rows_before - block["_through"]),
    )
