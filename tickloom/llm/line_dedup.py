"""Deduplicate lines that recur across documents, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    transform,
    unhex,
)

from tickloom.functions.columns import bind
from tickloom.llm.columns import (
    ascii_lower,
    split_lines,
    strip_whitespace,
    text_or_empty,
)
from tickloom.llm.documents import (
    DOCUMENT_KEY,
    join_findings,
    select_texts,
    unique_column_name,
)
from tickloom.llm.groups import find_later_duplicates
from tickloom.sources.storage import materialize, release_materialized


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the original count) and `n_dropped`.

    Lines are trimmed of ASCII whitespace, ASCII-lowercased and compared by 128-bit hash. A line of
    at least `min_length` characters that appears in at least `min_documents` documents is kept only
    in the one with the smallest `doc_id`, which retains all its occurrences.

    A null or empty text counts as one empty line and is returned as an empty string. Rows that
    share a `doc_id` count as one document; rows with a null `doc_id` are excluded from
    deduplication. Existing `n_lines` and `n_dropped` columns are overwritten; others pass through.
    """
    line_hashes = materialize(_hash_lines(docs, min_length))
    duplicates = materialize(
        find_later_duplicates(line_hashes, "line_hash", "doc_id", min_documents)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("position").alias("positions"))
    )
    release_materialized(line_hashes)

    temp_column = unique_column_name(docs, "dropped")
    dropped_positions = coalesce(
        col(temp_column)["positions"], array().cast("array<int>")
    )
    output_columns = {
        "text": bind(
            split_lines(text_or_empty()),
            lambda lines: _join_remaining_lines(lines, dropped_positions),
        ),
        "n_lines": size(split_lines(text_or_empty())).cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
    }
    return (
        join_findings(docs, duplicates, temp_column)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    exploded = select_texts(docs).select(
        *DOCUMENT_KEY, posexplode(split_lines(col("text"))).alias("position", "line")
    )
    stripped = strip_whitespace(col("line"))
    return exploded.filter(length(stripped) >= min_length).select(
        *DOCUMENT_KEY, "position", unhex(md5(ascii_lower(stripped))).alias("line_hash")
    )


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
