"""Pack bounded chunks of a series into arrays for NumPy, one Spark row per chunk."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import ColumnOrName


def pack(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Collect each of `columns` into an array per key, all sorted by the first column.

    The keys must bound the group size, e.g. symbol and day for minute candles.
    """
    items = sort_array(collect_list(struct(*columns))).alias("_items")
    packed = df.groupBy(*keys).agg(items, *aggregates)
    return packed.withColumns({name: col("_items")[name] for name in columns}).drop(
        "_items"
    )


def map_packed(
    df: DataFrame,
    func: Callable[[Iterator[SimpleNamespace]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Stream each partition through `func`, which yields tuples that match `schema`.

    Input rows expose columns as attributes, with array columns as NumPy views of the Arrow batch.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in _unpack_rows(batch)))
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, spark_schema)


def _unpack_rows(batch: pa.RecordBatch) -> Iterator[SimpleNamespace]:
    names = batch.schema.names
    for values in zip(*map(_column_values, batch.columns)):
        yield SimpleNamespace(**dict(zip(names, values)))


def _column_values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values: np.ndarray = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
