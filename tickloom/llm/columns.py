"""Column expressions for splitting and normalising text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from tickloom.functions.columns import bind

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split `text` on line feeds. An empty string yields one empty line."""
    return split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(ASCII_WHITESPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of an integer array, using recursive doubling to scale to long arrays."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        last_level = floor(log2(size(values) + 0.5))
        return aggregate(
            sequence(lit(0), greatest(last_level, lit(0))), values, add_shifted
        )

    return bind(numbers.cast("array<int>"), scan)
