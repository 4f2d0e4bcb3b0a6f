"""A unigram model used as the baseline for language model scores."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from tickloom.llm.arrays import lengths_to_offsets, byte_strings, word_hashes
from tickloom.llm.documents import DOCUMENT_KEY
from tickloom.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_values
from tickloom.sources.storage import materialize, release_materialized

SMOOTHING = 0.5

_END_OF_TEXT = np.zeros(1, np.uint64)


def unigram_scores(
    docs: DataFrame, train_filter: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `train_tokens` and log10 probability `base_score` per document.

    Text is split on ASCII whitespace, with A to Z lowercased, and tokens are compared by 64-bit
    hash. An end-of-text token is appended, so a null or empty text has exactly one token. With N
    training tokens and vocabulary size V, a token seen c times has probability
    (c + 1/2) / (N + (V + 1) / 2). Training counts every row matching `train_filter`, including
    duplicates.
    """
    counts = materialize(count_keys(docs, _hash_tokens, train_filter))
    count = col("count")
    n_tokens, vocab_size = counts.agg(
        coalesce(F.sum(count), lit(0)), count_if(count > 0)
    ).first()
    token_stats = counts.withColumns(
        {"log_count": log10(count + SMOOTHING), "known": (count > 0).cast("double")}
    )
    doc_totals = sum_values(
        docs, _hash_tokens, token_stats, ["log_count", "known"], max_broadcast_keys
    )
    release_materialized(counts)

    log_total = math.log10(n_tokens + SMOOTHING * (vocab_size + 1))
    return doc_totals.select(
        *DOCUMENT_KEY,
        col("n_keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (col("log_count") - col("n_keys") * log_total).alias("base_score"),
    )


def _hash_tokens(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens_by_doc = [
        np.append(word_hashes(text), _END_OF_TEXT) for text in byte_strings(block)
    ]
    keys = np.concatenate([np.empty(0, np.uint64), *tokens_by_doc]).view(np.int64)
    return keys, lengths_to_offsets([len(tokens) for tokens in tokens_by_doc])
