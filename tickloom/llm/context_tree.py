"""Text scoring with byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions, each with a context tree over the preceding bytes.
A node computes a Krichevsky-Trofimov (KT) estimate from its training counts and mixes it with its
child's prediction, weighted by the likelihood of those counts under each. The result is an average
over all tree structures.

The weights depend only on counts, not on input order, so training is an aggregation. Subtrees
rooted at two bytes of context are weighted in parallel. The two levels above them have at most
257 * 255 nodes for any corpus.

An n-gram packs a byte and its context into one integer, in reading order. A node uses the same
encoding, with the byte replaced by a leading 1 followed by the bits decided so far.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright

from tickloom.llm.arrays import sliding_64bit_ints, flatten_bytes
from tickloom.llm.documents import DOCUMENT_KEY
from tickloom.llm.groups import get_shuffle_partitions
from tickloom.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_values
from tickloom.sources.storage import materialize, release_materialized

# Sentinel byte that pads the context before a text and marks its end. It never occurs in UTF-8.
BOUNDARY = 0xFF

SUBTREE_DEPTH, MAX_DEPTH = 2, 6

# Target number of n-grams per shard when computing subtree weights.
_SHARD_GRAMS = 50_000


class NodeStats(NamedTuple):
    """Per-node training counts and, if known, natural-log weighted probability. Nodes may repeat."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


class TreeLevel(NamedTuple):
    """Sorted nodes at one depth, each with its estimated P(bit = 1) and its mixture weight."""

    depth: int
    nodes: np.ndarray
    estimates: np.ndarray
    weights: np.ndarray


def code_lengths(
    docs: DataFrame,
    train_filter: Column,
    depth: int = MAX_DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Compute `score` and `bits_per_byte` for each document.

    `score` is the log10 probability of the document's bytes and end marker. The model uses `depth`
    bytes of context. It is trained on every row matching `train_filter`, including duplicates, and
    is not updated during scoring. Null or empty text is scored as just the end marker. With no
    training rows, every byte costs eight bits. Each task holds entire subtrees in memory, each
    with at most 256 ** (depth - 1) n-grams.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}.")
    extract_ngrams = partial(_extract_ngrams, depth=depth)
    counts = materialize(count_keys(docs, extract_ngrams, train_filter))
    ngram_scores = materialize(_score_ngrams(counts, depth))
    doc_scores = sum_values(
        docs, extract_ngrams, ngram_scores, ["score"], max_broadcast_keys
    )
    release_materialized(counts, ngram_scores)
    bits = -F.col("score") * math.log2(10)
    return doc_scores.select(
        *DOCUMENT_KEY, "score", (bits / F.col("n_keys")).alias("bits_per_byte")
    )


def _score_ngrams(counts: DataFrame, depth: int) -> DataFrame:
    """Return `key`, `occurrences` and `score` (log10 probability of the last byte) per n-gram."""
    n_shards = max(4 * get_shuffle_partitions(counts), counts.count() // _SHARD_GRAMS)
    subtree = shiftright(F.col("key").bitwiseAND(_context_mask(SUBTREE_DEPTH)), 8)
    shards = counts.withColumn("shard", pmod(F.hash(subtree), lit(n_shards))).groupBy(
        "shard"
    )

    def fit_shard(ngrams: pa.Table) -> tuple[list[TreeLevel], NodeStats]:
        stats = _count_node_bits(ngrams["key"].to_numpy(), ngrams["count"].to_numpy())
        return _compute_weighted_levels(stats, range(depth, SUBTREE_DEPTH - 1, -1))

    def compute_root_stats(ngrams: pa.Table) -> pa.Table:
        return pa.table(fit_shard(ngrams)[1]._asdict())

    roots = shards.applyInArrow(
        compute_root_stats, "nodes long, zeros double, ones double, log_weighted double"
    )
    parents = roots.groupBy(F.col("nodes").bitwiseAND(_context_mask(SUBTREE_DEPTH - 1)))
    parent_stats = parents.sum("zeros", "ones", "log_weighted").toArrow()
    top_levels, _ = _compute_weighted_levels(
        NodeStats(*(col.to_numpy() for col in parent_stats)),
        range(SUBTREE_DEPTH - 1, -1, -1),
    )

    def score_shard(ngrams: pa.Table) -> pa.Table:
        ngrams = ngrams.sort_by("key")
        scores = _log_probabilities(
            ngrams["key"].to_numpy(), [*fit_shard(ngrams)[0], *top_levels]
        )
        return ngrams.select(["key", "occurrences"]).append_column("score", [scores])

    return shards.applyInArrow(score_shard, "key long, occurrences long, score double")


def _extract_ngrams(block: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end marker, and the offsets of each text's n-grams."""
    data, offsets = flatten_bytes(block)
    padded = np.insert(data, np.append([0] * 8, offsets[1:]), BOUNDARY)
    ngrams = sliding_64bit_ints(padded, ">")[1:].view(np.int64)
    offsets = offsets + np.arange(len(offsets))
    for position in range(depth):
        # Pad the context of the leading bytes so it does not include the previous text.
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= ~_context_mask(position)
    ngrams &= _context_mask(depth)
    return ngrams, offsets


def _context_mask(depth: int) -> int:
    """Return a bitmask that truncates an n-gram or node to `depth` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def _get_node_and_bit(
    ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deepest node and bit value at `bit_index` (0 = MSB) of each n-gram's last byte."""
    byte = ngrams & 0xFF
    return (
        ngrams - byte + ((byte + 0x100) >> (8 - bit_index)),
        byte >> (7 - bit_index) & 1,
    )


def _count_node_bits(ngrams: np.ndarray, counts: np.ndarray) -> NodeStats:
    nodes, bits = map(
        np.concatenate, zip(*(_get_node_and_bit(ngrams, i) for i in range(8)))
    )
    counts = np.tile(counts, 8)
    return NodeStats(nodes, counts * (1 - bits), counts * bits, None)


def _compute_weighted_levels(
    stats: NodeStats, depths: Sequence[int]
) -> tuple[list[TreeLevel], NodeStats]:
    """Return the levels at `depths`, deepest first, and the last level's stats to propagate up."""
    levels = []
    for depth in depths:
        nodes, parents = np.unique(
            stats.nodes & _context_mask(depth), return_inverse=True
        )
        zeros = np.bincount(parents, stats.zeros)
        ones = np.bincount(parents, stats.ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= 2 * math.lgamma(0.5)
        log_weighted = log_kt
        weights = np.ones(len(nodes))
        if stats.log_weighted is not None:
            log_total = np.logaddexp(log_kt, np.bincount(parents, stats.log_weighted))
            log_weighted = log_total - math.log(2)
            weights = np.exp(log_kt - log_total)
        levels.append(
            TreeLevel(depth, nodes, (ones + 0.5) / (zeros + ones + 1), weights)
        )
        stats = NodeStats(nodes, zeros, ones, log_weighted)
    return levels, stats


def _log_probabilities(ngrams: np.ndarray, levels: Sequence[TreeLevel]) -> np.ndarray:
    """Return the log10 probability of each n-gram's last byte given its context.

    Every n-gram has nodes at all levels; nodes unseen in training have zero counts.
    """
    log_probs = np.zeros(len(ngrams))
    for bit_index in range(8):
        nodes, bits = _get_node_and_bit(ngrams, bit_index)
        prob_one = 0.5
        for level in levels:
            idx = np.searchsorted(level.nodes, nodes & _context_mask(level.depth))
            prob_one = prob_one + level.weights[idx] * (level.estimates[idx] - prob_one)
        log_probs += np.log10(np.where(bits, prob_one, 1 - prob_one))
    return log_probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques.tolist()])[codes]
