"""Small general-purpose column helpers."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    lit,
    pmod,
    transform,
    when,
)

ColumnOrName = Column | str

INFINITY = float("inf")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def double(column: ColumnOrName) -> Column:
    """Cast to double, so that arithmetic on stored floats is not done in 32 bits."""
    return as_column(column).cast("double")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """True if no named column is null. Unlike `dropna`, it keeps NaN and allows predicate pushdown."""
    return all_of(col(name).isNotNull() for name in names)


def is_finite(column: ColumnOrName) -> Column:
    """False for infinite values and for NaN, which Spark orders above infinity."""
    value = as_column(column)
    return (value > -INFINITY) & (value < INFINITY)


def is_positive(column: ColumnOrName) -> Column:
    """True for finite values above zero."""
    value = as_column(column)
    return (value > 0) & (value < INFINITY)


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, avoiding the precision loss of a double."""
    value = as_column(column)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return transform(array(value), func)[0]


def once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row.

    The optimizer inlines an expression into every downstream filter on its result, which would
    parse a JSON string once per predicate. Filters are not pushed down through a generator, so
    this wraps the expression in one.
    """
    return explode(array(expression))
