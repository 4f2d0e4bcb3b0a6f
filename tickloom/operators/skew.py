"""Detect skewed keys that would overload a single task in a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

_BUCKETS_PER_PARTITION = 4


def has_crowded_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching keys with more rows than half an average shuffle partition.

    Keys are counted in hash buckets, which costs an extra scan of the key columns. The predicate
    therefore also matches other keys in a skewed bucket, and its size is independent of key
    cardinality. If no bucket is skewed, the optimizer prunes any branch filtered by it.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), num_partitions * _BUCKETS_PER_PARTITION)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / num_partitions / 2
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
