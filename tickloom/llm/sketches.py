"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in buckets of geometrically growing width (DDSketch; Masson, Rim and Lee,
2019). Merging sums the counts, so it is exact and order-independent, and sketches of separate
crawls can be stored and combined later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, ln, when

RELATIVE_ERROR = 0.005

# Smaller values, including zero, are clamped to this one.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of `value_col` per `keys` group, as rows of `bucket` and `count`."""
    bucket = ceil(
        ln(greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per `keys` group by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value `count` and one named column per entry in `quantiles`, grouped by `keys`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(when(col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
