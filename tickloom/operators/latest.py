"""Deduplicate versioned records to one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickloom.functions.columns import ColumnOrName


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the highest-sorting row per key, plus any `aggregates`.

    Nulls sort lowest and NaN highest. Unlike a ranking window, this aggregation supports streaming,
    and each task shuffles at most one row per key. Put the highest-cardinality key first: rows are
    sorted by the keys, which is fastest when the first key resolves the comparison.
    """
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_best"), *aggregates
    )
    return max_rows.select("*", "_best.*").drop("_best")
