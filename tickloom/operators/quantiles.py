"""Exact order statistics, computed without collecting a group's values in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, signum, when

from tickloom.functions.columns import any_of, floor_div

Rank = Callable[[Column], Column]

_BUCKETS_PER_E_FOLD = 16


def percentile_rank(percent: int) -> Rank:
    """Return the nearest-rank function for a percentile: ceil(percent * n / 100)."""
    return lambda n: floor_div(percent * n + 99, 100)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's size `n` and the values of `column` at the given ranks.

    Ranks are ascending, 1-based functions of `n`. Equal values are counted before the shuffle.
    A histogram of at most a few thousand logarithmic buckets locates each rank, and only buckets
    containing a requested rank are sorted. Keys and values must not be null.
    """
    bucket = floor(signum(column) * log1p(F.abs(column)) * _BUCKETS_PER_E_FOLD)
    counts = (
        df.groupBy(*keys, column)
        .count()
        .withColumn("_bucket", coalesce(bucket, lit(0)))
    )

    window = Window.partitionBy(*keys)
    running_size = F.sum("_size").over(window.orderBy("_bucket"))
    histogram = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {"n": F.sum("_size").over(window), "_below": running_size - col("_size")}
        )
    )
    local_ranks = {name: rank(col("n")) - col("_below") for name, rank in ranks.items()}
    target_buckets = histogram.filter(
        any_of(rank.between(1, col("_size")) for rank in local_ranks.values())
    )

    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(column)
    )
    ranked = counts.join(target_buckets, [*keys, "_bucket"]).withColumn(
        "_reached", running_count
    )
    return ranked.groupBy(*keys, "n").agg(
        *(
            F.min(when(col("_reached") >= rank, col(column))).alias(name)
            for name, rank in local_ranks.items()
        )
    )


def median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's size `n` and exact `median`, averaging the middle two for even `n`."""
    middle_ranks = {
        "lower": lambda n: floor_div(n + 1, 2),
        "upper": lambda n: floor_div(n + 2, 2),
    }
    values = values_at_ranks(df, keys, column, middle_ranks)
    return values.select(
        *keys, "n", ((col("lower") + col("upper")) / 2).alias("median")
    )
