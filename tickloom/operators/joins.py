"""Join helpers that avoid shuffling the large side when the other is small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from tickloom.functions.columns import all_of
from tickloom.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Size of one value in a join's hash table, excluding string contents.
_BYTES_PER_VALUE = 24


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the flat `df` fits in `max_bytes`, otherwise a sort-merge join.

    Spark estimates size from the input files, which is far too high after an aggregation and far
    too low for well-compressed keys. The size is therefore measured, at the cost of evaluating `df`
    one extra time. In a sort-merge join, AQE splits the partitions of hot keys.
    """
    lengths = (
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    fixed_bytes = lit(_BYTES_PER_VALUE * len(df.columns))
    (size,) = df.agg(
        F.sum(sum((coalesce(n, lit(0)) for n in lengths), fixed_bytes))
    ).first()
    return df.hint("broadcast" if (size or 0) <= max_bytes else "merge")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `df` to `keys` on all columns of `keys`, evaluating `keys` only once."""
    return df.join(broadcast_if_small(materialize(keys)), keys.columns, "left_semi")


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Column:
    """Build an equi-join condition on `columns` where null equals null and NaN equals NaN."""
    return all_of(left[name].eqNullSafe(right[name]) for name in columns)
