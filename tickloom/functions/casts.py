"""Casts from message types to table types. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis, when

from tickloom.feeds import EXACT_AMOUNT
from tickloom.functions.columns import ColumnOrName, as_column

# A plain cast would also parse Java literals such as 1d, 2f and 0x1p3 as numbers.
_NUMERIC_TEXT = (
    r"\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))\s*\z"
)

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_float(column: ColumnOrName) -> Column:
    """Cast a string to the nearest 32-bit float, accepting whitespace, exponents, NaN and Infinity."""
    text = as_column(column)
    return when(text.rlike(_NUMERIC_TEXT), text.try_cast("float"))


def is_plain_decimal(column: ColumnOrName) -> Column:
    """True for up to 20 digits, optionally followed by a decimal point and up to 20 more."""
    return as_column(column).rlike(r"\A\d{1,20}+(?:\.\d{1,20}+)?\z")


def to_decimal(column: ColumnOrName) -> Column:
    """Cast a string to a decimal of scale 8 with HALF_UP rounding; null if non-finite or too large."""
    # The magnitude is checked because an extreme exponent makes even `try_cast` throw.
    text = as_column(column)
    magnitude = F.abs(to_float(column))
    return (
        when(is_plain_decimal(text) | magnitude.between(1e-12, 1e24), text)
        .when(magnitude < 1, "0")
        .try_cast(EXACT_AMOUNT)
    )


def from_epoch_ms(column: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    millis = as_column(column)
    return timestamp_millis(when(millis.between(*_EPOCH_MS_RANGE), millis))
