"""Grouping and join helpers that keep partitions balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize

# Number of salt buckets, which caps how many tasks the rows of one key are spread across.
NUM_SALTS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_later_duplicates(
    df: DataFrame, key: str, id_col: str, min_distinct_ids: int = 2
) -> DataFrame:
    """Return rows whose key has at least `min_distinct_ids` ids, except those with its minimum id.

    The minimum id is added as `first_holder`. Rows with a null `id_col` are ignored. Counts are
    partially aggregated before the shuffle, then joined back to the rows with a salted join.
    """
    salted_df = _with_salt(df.filter(col(id_col).isNotNull()), [id_col])
    duplicate_keys = (
        salted_df.select(key, id_col, "salt")
        .distinct()
        .groupBy(key)
        .agg(
            count("*").alias("holders"),
            F.min(id_col).alias("first_holder"),
            collect_set("salt").alias("salts"),
        )
        .filter(col("holders") >= min_distinct_ids)
        .select(key, "first_holder", explode("salts").alias("salt"))
    )
    duplicates = salted_df.join(duplicate_keys, [key, "salt"]).filter(
        col(id_col) != col("first_holder")
    )
    return duplicates.drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join on `key`, salting `df` by a hash of `salt_cols` to spread hot keys across tasks.

    Each `lookup_df` row is replicated only for the salts that its key has in `df`. `df` is read
    twice, so it should be cheap to compute.
    """
    salted_df = _with_salt(df, salt_cols)
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def split_groups(
    df: DataFrame, keys: Sequence[str], hash_col: str, weight_col: str, capacity: int
) -> DataFrame:
    """Split each group into `n_parts` buckets, each with total weight up to roughly `capacity`.

    Rows are assigned a zero-based `part` by hashing `hash_col`. `df` is read twice, so it should
    be cheap to compute.
    """
    n_parts = greatest(ceil(F.sum(weight_col) / capacity), lit(1))
    part_counts = materialize(df.groupBy(*keys).agg(n_parts.alias("n_parts")))
    joined_df = df.join(broadcast_if_small(part_counts), list(keys))
    return joined_df.withColumn("part", pmod(xxhash64(hash_col), col("n_parts")))


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(*salt_cols), lit(NUM_SALTS)))
