"""Count integer keys extracted from a corpus, and sum lookup table values for each text.

A language model is a table mapping keys, such as words or bytes in context, to log probabilities.
The table grows with the corpus, so it is never broadcast in full. A bounded number of the most
frequent keys are broadcast, and only occurrences of the remaining keys go through a join. Those
keys are rare by construction, so the join has no hot keys.

There can be a key for every byte, so keys are shuffled as one array per hash bucket rather than
one row per key.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
)

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    list_array,
    run_offsets,
    segment_sums,
    rebatch_by_text_size,
)
from tickloom.llm.documents import DOCUMENT_KEY, select_texts
from tickloom.llm.groups import get_shuffle_partitions
from tickloom.sources.storage import materialize, release_materialized

# Maps texts to a flat array of their 64-bit keys and the offsets of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1_000_000

# A task flushes its partial counts once it holds more than this many keys.
_HELD_KEYS = 2_500_000

_COUNT_BUCKETS, _BUCKETS_PER_BATCH = 8192, 512

# Approximate limits on rare key occurrences and distinct keys per join bucket.
_JOINED_OCCURRENCES = 2_000_000
_JOINED_KEYS = 500_000

# Large blocks pre-aggregate better and give longer arrays to join. Small ones fit the CPU cache.
_COUNT_BLOCK_BYTES = 8 << 20
_JOIN_BLOCK_BYTES = 2 << 20
_LOOKUP_BLOCK_BYTES = 256 << 10

_COUNT_COLUMNS = ["key", "occurrences", "count"]


class _KeyCounts:
    """Sorted keys with their occurrences in all texts and their counts in the training texts."""

    def __init__(self) -> None:
        self.keys, self.occurrences, self.counts = np.empty((3, 0), np.int64)

    def add(self, keys: np.ndarray, is_training: bool) -> None:
        keys = np.sort(keys)
        runs = run_offsets(keys)
        keys, run_lengths = keys[runs[:-1]], np.diff(runs)
        positions = np.searchsorted(self.keys, keys)
        is_new = positions == len(self.keys)
        is_new[~is_new] = self.keys[positions[~is_new]] != keys[~is_new]
        positions += np.cumsum(is_new) - is_new
        is_existing = np.ones(len(self.keys) + np.count_nonzero(is_new), bool)
        is_existing[positions[is_new]] = False
        self.keys = _spread(self.keys, is_existing)
        self.occurrences = _spread(self.occurrences, is_existing)
        self.counts = _spread(self.counts, is_existing)
        self.keys[positions] = keys
        self.occurrences[positions] += run_lengths
        if is_training:
            self.counts[positions] += run_lengths

    def buckets(self, n_buckets: int) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per bucket, holding arrays of keys, occurrences and counts."""
        buckets, order, bucket_offsets = _deal(self.keys, n_buckets)
        for start in range(0, len(bucket_offsets) - 1, _BUCKETS_PER_BATCH):
            offsets = bucket_offsets[start : start + _BUCKETS_PER_BATCH + 1]
            indices, offsets = order[offsets[0] : offsets[-1]], offsets - offsets[0]
            columns = self.keys, self.occurrences, self.counts
            lists = [list_array(column[indices], offsets) for column in columns]
            names = ["bucket", *_COUNT_COLUMNS]
            yield pa.record_batch(
                [buckets[start : start + _BUCKETS_PER_BATCH], *lists], names
            )


class _KeyIndex:
    """Hash index from distinct keys to positions. Keys should be in descending frequency order.

    The first key in each hash slot is found with vectorized operations, which serves most lookups.
    The rest fall back to a general hash table, whose serial probes are bound by memory latency.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 1
        slots = _hash_bits(keys, self._bits)
        positions = np.arange(len(keys), dtype=np.int32)
        self._firsts = np.full(1 << self._bits, len(keys), np.int32)
        np.minimum.at(self._firsts, slots, positions)
        collisions = positions[self._firsts[slots] != positions]
        self._other_keys = pd.Index(keys[collisions])
        self._keys = np.append(keys, 0)
        self._others = np.append(collisions, len(keys))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or one past the last position for a missing key."""
        positions = self._firsts.take(_hash_bits(keys, self._bits)).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(positions) != keys)
        positions[misses] = self._others[self._other_keys.get_indexer(keys[misses])]
        return positions


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, train_filter: Column
) -> DataFrame:
    """Return each key's `occurrences` in all texts and `count` in rows matching `train_filter`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _KeyCounts()
        for block in rebatch_by_text_size(batches, _COUNT_BLOCK_BYTES):
            for is_training in (True, False):
                texts = block["text"].filter(pc.equal(block["learned"], is_training))
                counts.add(extract_keys(texts)[0], is_training)
            if len(counts.keys) > _HELD_KEYS:
                yield from counts.buckets(n_buckets)
                counts = _KeyCounts()
        yield from counts.buckets(n_buckets)

    n_buckets = max(_COUNT_BUCKETS, 4 * get_shuffle_partitions(docs))
    rows = select_texts(docs, train_filter.eqNullSafe(True).alias("learned")).select(
        "text", "learned"
    )
    array_fields = ", ".join(f"{name} array<long>" for name in _COUNT_COLUMNS)
    return (
        rows.mapInArrow(count_partition, f"bucket long, {array_fields}")
        .repartition(get_shuffle_partitions(docs), "bucket")
        # Aggregating one bucket at a time keeps its keys in the CPU cache.
        .sortWithinPartitions("bucket")
        .select("bucket", inline(arrays_zip(*_COUNT_COLUMNS)))
        .groupBy("bucket", "key")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:]))
        .drop("bucket")
    )


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    values: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_keys` and the sum of each `values` column per document.

    `table` must have one row for each `key` in the texts, with its `occurrences` and the `values`
    as doubles. It is scanned three times. All occurrences of a rare key go to one task: fewer than
    2 * N / `max_broadcast_keys`, where N is the total number of key occurrences in the corpus.
    """
    min_occurrences, n_buckets = _split_by_frequency(table, max_broadcast_keys)
    is_frequent = col("occurrences") >= min_occurrences
    frequent = table.where(is_frequent).select("key", "occurrences", *values).toArrow()
    frequent = frequent.sort_by([("occurrences", "descending")]).drop_columns(
        "occurrences"
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent]
    )

    def sum_frequent_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per block, with partial sums for each `doc` and the bucketed `rare` keys."""
        index = _KeyIndex(broadcast.value[0])
        # Missing keys map to one past the last position, so append a zero for them.
        columns = [np.append(column, 0.0) for column in broadcast.value[1:]]
        for block in rebatch_by_text_size(batches, _JOIN_BLOCK_BYTES):
            results = []
            for chunk in rebatch_by_text_size([block], _LOOKUP_BLOCK_BYTES):
                keys, offsets = extract_keys(chunk["text"])
                positions = index.find(keys)
                missing = np.flatnonzero(positions == len(broadcast.value[0]))
                n_missing = np.diff(np.searchsorted(missing, offsets))
                sums = (
                    segment_sums(column.take(positions), offsets) for column in columns
                )
                results.append((keys[missing], n_missing, np.diff(offsets), *sums))
            rare_keys, n_rare, *totals = map(np.concatenate, zip(*results))
            doc_columns = [
                np.arange(len(block), dtype=np.int32),
                *block.select(DOCUMENT_KEY).columns,
                *totals,
            ]
            structs = {
                "doc": pa.StructArray.from_arrays(
                    doc_columns, ["place", *DOCUMENT_KEY, "n_keys", *values]
                ),
                "rare": _bucket_keys(rare_keys, n_rare, n_buckets),
            }
            lists = {
                name: list_array(items, [0, len(items)])
                for name, items in structs.items()
            }
            yield pa.record_batch({"block": block["row"][:1], **lists})

    double_fields = ", ".join(f"{name} double" for name in values)
    schema = (
        "block long, "
        f"doc array<struct<place int, doc_id long, text_hash long, n_keys long, {double_fields}>>, "
        "rare array<struct<bucket long, keys binary, places array<int>, lengths array<int>>>"
    )
    blocks = select_texts(docs, monotonically_increasing_id().alias("row")).mapInArrow(
        sum_frequent_keys, schema
    )
    # A block is too large to store as a single row. `arrays_zip` pads the shorter array with nulls.
    exploded = materialize(blocks.select("block", inline(arrays_zip("doc", "rare"))))
    broadcast.destroy()

    partial_sums, bucketed_keys = (
        exploded.select("block", f"{name}.*").where(col(field).isNotNull())
        for name, field in [("doc", "place"), ("rare", "bucket")]
    )
    rare_sums = _join_rare_keys(
        bucketed_keys, table.where(~is_frequent), values, n_buckets
    )
    joined = partial_sums.join(rare_sums, ["block", "place"], "left")
    totals = ((col(v) + coalesce(col("rest")[v], lit(0.0))).alias(v) for v in values)
    sums = materialize(joined.select(*DOCUMENT_KEY, "n_keys", *totals))
    release_materialized(exploded)
    return sums


def _bucket_keys(
    keys: np.ndarray, n_keys: np.ndarray, n_buckets: int
) -> pa.StructArray:
    """Group keys by hash bucket, with each text's index (`places`) and key count (`lengths`)."""
    buckets, order, offsets = _deal(keys, n_buckets)
    text_indices = np.repeat(np.arange(len(n_keys), dtype=np.int32), n_keys)[order]
    runs = np.union1d(run_offsets(text_indices), offsets)
    list_offsets = np.searchsorted(runs, offsets)
    columns = {
        "bucket": buckets,
        "keys": binary_array(keys[order], offsets * keys.itemsize),
        "places": list_array(text_indices[runs[:-1]], list_offsets),
        "lengths": list_array(np.diff(runs).astype(np.int32), list_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _join_rare_keys(
    bucketed_keys: DataFrame, table: DataFrame, values: Sequence[str], n_buckets: int
) -> DataFrame:
    """Join rare keys to `table` and sum their `values` into `rest` per text (`block`, `place`)."""

    def add_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = _bucket_ids(batch["key"].to_numpy(), n_buckets)
            yield batch.append_column("bucket", pa.array(buckets))

    def sum_in_bucket(probes: pa.Table, lookup_table: pa.Table) -> pa.Table:
        keys = flatten_bytes(probes["keys"].combine_chunks())[0].view(np.int64)
        positions = pd.Index(lookup_table["key"].to_numpy()).get_indexer(keys)
        lengths, list_offsets = flatten_lists(probes["lengths"])
        columns = {"block": probes["block"], "places": probes["places"]}
        for name in values:
            key_values = np.append(lookup_table[name].to_numpy(), 0.0)[positions]
            columns[name] = list_array(
                segment_sums(key_values, lengths_to_offsets(lengths)), list_offsets
            )
        return pa.table(columns)

    def sum_over_buckets(sums: pa.Table) -> pa.Table:
        text_indices = flatten_lists(sums["places"])[0]
        totals = {
            name: np.bincount(text_indices, flatten_lists(sums[name])[0])
            for name in values
        }
        rare_sums = pa.record_batch(totals).to_struct_array()
        block_ids = pa.repeat(sums["block"][0], len(rare_sums))
        positions = np.arange(len(rare_sums), dtype=np.int32)
        return pa.table({"block": block_ids, "place": positions, "rest": rare_sums})

    double_fields = ", ".join(f"{name} double" for name in values)
    array_fields = ", ".join(f"{name} array<double>" for name in values)
    table = table.select("key", *values)
    table = table.mapInArrow(add_bucket, f"key long, {double_fields}, bucket long")
    return (
        bucketed_keys.groupBy("bucket")
        .cogroup(table.groupBy("bucket"))
        .applyInArrow(sum_in_bucket, f"block long, places array<int>, {array_fields}")
        .groupBy("block")
        .applyInArrow(
            sum_over_buckets, f"block long, place int, rest struct<{double_fields}>"
        )
    )


def _deal(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash-partition `keys`, returning non-empty bucket IDs, stable sort order and bucket offsets."""
    # NumPy sorts narrow integers in linear time.
    buckets = _bucket_ids(keys, n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    return buckets[order[offsets[:-1]]].astype(np.int64), order, offsets


def _bucket_ids(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return _hash_bits(keys, 32) * n_buckets >> 32


def _hash_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
    hashes >>= 64 - bits
    return hashes.view(np.int64)


def _spread(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Scatter `values` into a zero-filled array wherever the boolean mask `places` is true."""
    result = np.zeros(len(places), values.dtype)
    result[places] = values
    return result


def _split_by_frequency(table: DataFrame, max_keys: int) -> tuple[int, int]:
    """Return the frequency threshold for broadcasting and the bucket count for the rarer keys.

    The threshold is the smallest power of two that at most `max_keys` keys reach in occurrences.
    """
    by_bit_length = table.groupBy(length(F.bin("occurrences")))
    histogram = sorted(by_bit_length.agg(count("*"), F.sum("occurrences")).collect())
    while histogram and histogram[-1][1] <= max_keys:
        max_keys -= histogram.pop()[1]
    if not histogram:
        return 1, 1
    bit_lengths, n_keys, occurrences = zip(*histogram)
    min_buckets = max(
        sum(n_keys) / _JOINED_KEYS, sum(occurrences) / _JOINED_OCCURRENCES
    )
    return 1 << bit_lengths[-1], max(
        get_shuffle_partitions(table), math.ceil(min_buckets)
    )
