"""Run SQL over a recording with DuckDB, and compare results regardless of row order."""

import math
import os
from collections import defaultdict
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.recordings import SCHEMAS
from tickloom.plans.catalog import expand_sql

Result = DataFrame | pa.Table


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the recording table `table_name`."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_pattern).to_view(table_name)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, shared_sql_name: str, query: str) -> pa.Table:
    """Run `query` with the shared SQL file `shared_sql_name` included."""
    return run_sql(data_dir, expand_sql(f"-- uses: shared/{shared_sql_name}\n{query}"))


def to_comparable_table(result: Result) -> pa.Table:
    """Convert to Arrow, casting timestamps to epoch microseconds to avoid time zone mismatches."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_rows(result: Result) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in to_comparable_table(result).columns))
    )


def to_pandas_df(result: Result) -> pd.DataFrame:
    return to_comparable_table(result).to_pandas()


def group_by_first_column(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Group rows by their first column, keeping the remaining columns as the values."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def assert_results_equal(actual: Result, expected: Result) -> None:
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, collect_rows(expected))


def assert_rows_equal(actual: Result, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, with a small float tolerance and NaN equal to NaN."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row)
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (True, 0) if v != v else (False, v) for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
