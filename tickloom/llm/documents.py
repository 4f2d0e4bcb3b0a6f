"""Document keys, and helpers for joining per-document results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tickloom.functions.columns import all_of
from tickloom.llm.columns import text_or_empty
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize

# Composite document key in intermediate tables. The hash only disambiguates texts that share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`, followed by `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        _text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join `findings` to `docs` as the struct column `output_col`.

    `findings` must have at most one row per `doc_id` and `text_hash`.
    """
    finding = col(output_col)
    join_condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        _text_hash() == finding["text_hash"]
    )
    return docs.join(
        findings.select(struct("*").alias(output_col)), join_condition, "left"
    )


def only(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the `docs` matching `doc_keys` on `text_hash` and all its other columns (semi join)."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop the `docs` matching `doc_keys` (anti join). This is the complement of `only`."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Run a null-safe join, broadcasting `doc_keys` if it is small to avoid shuffling the texts."""
    doc_keys = broadcast_if_small(materialize(doc_keys))
    join_condition = all_of(
        doc_keys[name].eqNullSafe(_text_hash() if name == "text_hash" else docs[name])
        for name in doc_keys.columns
    )
    return docs.join(doc_keys, join_condition, how)


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
