"""Exact substring deduplication against earlier documents, using a distributed suffix sort.

The sort follows Bingmann, Sanders and Schimek (2020), on the sparse suffixes from `anchors`:

1. Identical texts are deduplicated by digest.
2. Seed fingerprints are shuffled. A suffix whose seed occurs in no other document cannot be part
   of a match, so its bytes are never sent.
3. Each task sorts the remaining suffixes, truncated where their windows end, and emits them as
   front-coded runs, one per seed bucket, with the few bytes that precede each suffix.
4. Each bucket merges its runs with a loser tree. The merged LCP array identifies equal windows,
   so hashes only select candidates and never determine a match.

Tasks resolve duplicates among their own texts before the shuffle. To handle skew, the windows of a
seed too frequent for one bucket are emitted as separate suffixes, partitioned by all their bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import suffix_exchange as exchange
from tickloom.llm.anchors import MAX_WINDOW, MIN_WINDOW
from tickloom.llm.arrays import rebatch_by_text_size
from tickloom.llm.documents import DOCUMENT_KEY, select_texts, exclude_documents
from tickloom.llm.groups import find_later_duplicates, get_shuffle_partitions
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize, release_materialized


@dataclass(frozen=True)
class SizingConfig:
    """Controls how much data a task holds in memory at once. Does not affect results.

    Every map task writes a run for every bucket, so runs get shorter as the corpus grows. The
    defaults suit small executors and up to about 100 GB of text. Beyond that, scale both with the
    square root of the corpus size to keep runs long enough for front coding to be effective.
    """

    # Bytes of text whose seeds are sorted together in a map task or a bucket.
    text_bytes: int = 8 << 20
    # Number of suffixes sorted together in a map task or merged in a bucket.
    suffixes: int = 150_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and `kept` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a substring of `window` bytes that also occurs
    in a document with a smaller `doc_id`. Matches never cross document boundaries and are computed
    on the original input. Spans are maximal and may end inside a character, so `kept` is binary.

    A null text is treated as empty, and a text shorter than `window` is unchanged. Rows that share
    a `doc_id` are not deduplicated against each other. Rows without one are excluded from matching.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"The window must be between {MIN_WINDOW} and {MAX_WINDOW} bytes."
        )
    eligible = docs.where(col("doc_id").isNotNull() & (octet_length("text") >= window))
    size = octet_length("text").alias("n_bytes")
    digest = unhex(sha2("text", 256))
    digests = materialize(
        select_texts(eligible).select(*DOCUMENT_KEY, size, digest.alias("digest"))
    )
    total_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
    duplicates = materialize(
        find_later_duplicates(digests, "digest", "doc_id").distinct()
    )
    deduplicated = select_texts(
        exclude_documents(eligible, duplicates.select(DOCUMENT_KEY))
    )

    shared_sites = materialize(
        _find_shared_sites(deduplicated, total_bytes, window, sizing)
    )
    full_text_spans = duplicates.select(*DOCUMENT_KEY, col("n_bytes").cast("long"))
    spans = _find_repeated_spans(deduplicated, shared_sites, window, sizing).union(
        full_text_spans
    )
    spans_by_doc = materialize(_collect_per_document(spans, "span"))
    release_materialized(digests, duplicates, shared_sites)

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(exchange.cut_spans, rebatch_by_text_size(batches, sizing.text_bytes))

    docs_with_spans = select_texts(docs).join(spans_by_doc, DOCUMENT_KEY, "left")
    return docs_with_spans.mapInArrow(
        remove_spans, from_arrow_schema(exchange.RESULT_SCHEMA)
    )


def _find_shared_sites(
    docs: DataFrame, total_bytes: int, window: int, sizing: SizingConfig
) -> DataFrame:
    """Return each `site` whose `seed` occurs in at least two documents."""
    n_buckets = _bucket_count(docs, total_bytes / sizing.text_bytes)

    def emit_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, sizing.text_bytes):
            yield exchange.partition_seeds(batch, window, n_buckets)

    def reduce_bucket(table: pa.Table) -> pa.Table:
        return exchange.find_shared_seeds(table, crowd=sizing.suffixes)

    return _map_buckets(
        docs.mapInArrow(emit_seeds, exchange.SEEDS_SCHEMA),
        reduce_bucket,
        exchange.SHARED_SITES_SCHEMA,
    )


def _find_repeated_spans(
    docs: DataFrame, shared_sites: DataFrame, window: int, sizing: SizingConfig
) -> DataFrame:
    """Return the spans to remove, which may overlap."""
    n_buckets = _bucket_count(shared_sites, shared_sites.count() / sizing.suffixes)
    hot_seeds = materialize(
        shared_sites.where("heads_crowd").select("seed", lit(-1).alias("sign"))
    )
    signed_site = col("site") * coalesce("sign", lit(1))
    sites = shared_sites.join(broadcast_if_small(hot_seeds), "seed", "left").withColumn(
        "site", signed_site
    )

    def emit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, sizing.text_bytes):
            yield from exchange.RunWriter(batch, window, n_buckets).runs(
                sizing.suffixes
            )

    def reduce_bucket(table: pa.Table) -> pa.Table:
        return exchange.merge_bucket(table, window)

    runs = docs.join(_collect_per_document(sites, "site"), DOCUMENT_KEY).mapInArrow(
        emit_runs, exchange.RUNS_SCHEMA
    )
    return _map_buckets(runs, reduce_bucket, exchange.SPANS_SCHEMA)


def _bucket_count(df: DataFrame, min_buckets: float) -> int:
    """Round `min_buckets` up to a positive multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(df)
    return n_partitions * max(math.ceil(min_buckets / n_partitions), 1)


def _map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each bucket, assigning buckets to partitions round-robin.

    There are too few buckets for hash partitioning to distribute them evenly.
    """
    partitioned = df.repartitionById(get_shuffle_partitions(df), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(func, schema)


def _collect_per_document(df: DataFrame, value_col: str) -> DataFrame:
    """Collect the distinct values of `value_col` per document.

    A document's rows come from all buckets, so partial aggregation before the shuffle won't help.
    """
    return (
        df.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(value_col).alias(value_col))
    )
