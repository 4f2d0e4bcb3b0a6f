"""Detect benchmark contamination in a corpus, even when numbers, units and names differ.

Documents and benchmark items are normalised to templates, whose sliding windows are joined by hash.
A Bloom filter of the item windows drops nearly all corpus windows before the shuffle. Matches at an
alignment count only if their slot substitutions are consistent: a name that replaces "Tom" once
must replace it throughout. Numeric sequences and items shorter than a window are compared verbatim.

Documents that match the same windows with the same relative positions and slot values share a
fingerprint (the `footprint` column), which is evaluated once. This avoids a many-to-many join
explosion when many items and many documents share a phrase.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    exists,
    flatten,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.arrays import list_array, rebatch_by_text_size
from tickloom.llm.bloom import build_bloom_filter
from tickloom.llm.documents import DOCUMENT_KEY, select_texts, exclude_documents
from tickloom.llm.groups import salted_join
from tickloom.llm.templates import Canonicaliser
from tickloom.operators.joins import null_safe_join_condition
from tickloom.sources.storage import materialize, release_materialized

_BLOCK_BYTES = 256 << 10
_WINDOW_SCHEMA = "doc_id long, text_hash long, window long, position long, n_words long, slots array<long>"


@dataclass(frozen=True)
class OverlapCriteria:
    """Thresholds for deciding that a document contains a benchmark item."""

    # Window size in words. Shorter items must match in full and verbatim.
    width: int = 8
    # Minimum number of item words covered by matching windows. Shorter items need full coverage.
    min_words: int = 13
    # Minimum fraction of an alignment's slot substitutions that must be one-to-one.
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    Output columns are `doc_id`, `text_hash`, `item_id`, `coverage` (fraction of the item's words
    matched) and `reparameterised` (whether any slot value differs). Null and empty texts never
    match. Duplicate rows on either side count once, and null ids are reported like any other id.
    """
    doc_footprints, leaks = _find_footprint_leaks(docs, benchmark, criteria)
    doc_leaks = salted_join(doc_footprints, leaks, "footprint", DOCUMENT_KEY)
    return doc_leaks.select(*DOCUMENT_KEY, "item_id", "coverage", "reparameterised")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Return `contaminated`, `item_ids`, maximum `coverage` and `reparameterised` per document.

    Aggregates each document's `find_leaks` rows, with the same null, empty and duplicate handling.
    """
    doc_footprints, leaks = _find_footprint_leaks(docs, benchmark, criteria)
    leak_summary = leaks.groupBy("footprint").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    doc_leaks = salted_join(doc_footprints, leak_summary, "footprint", DOCUMENT_KEY)
    doc_keys = select_texts(docs).select(DOCUMENT_KEY)
    return doc_keys.join(
        doc_leaks, null_safe_join_condition(doc_keys, doc_leaks, DOCUMENT_KEY), "left"
    ).select(
        doc_keys["doc_id"],
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop the documents reported by `find_leaks`, leaving the remaining rows unchanged."""
    doc_footprints, leaks = _find_footprint_leaks(docs, benchmark, criteria)
    contaminated_docs = salted_join(
        doc_footprints, leaks.select("footprint").distinct(), "footprint", DOCUMENT_KEY
    )
    clean_docs = exclude_documents(docs, contaminated_docs.select(DOCUMENT_KEY))
    release_materialized(doc_footprints, leaks)
    return clean_docs


def _find_footprint_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each matching document's `footprint`, and the leaks per footprint."""
    canonicaliser = Canonicaliser(criteria.width)
    benchmark_docs = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    item_windows = materialize(
        _extract_windows(benchmark_docs, canonicaliser).toDF(
            "item_id",
            "item_hash",
            "window",
            "item_position",
            "item_words",
            "item_slots",
        )
    )
    short_widths_df = (
        item_windows.select("item_words")
        .filter(col("item_words") < criteria.width)
        .distinct()
    )
    short_widths = {width for (width,) in short_widths_df.collect()}
    doc_windows = _extract_windows(
        docs, canonicaliser, build_bloom_filter(item_windows, "window"), short_widths
    )
    # A short window covers a whole item, so its position would only split equivalent footprints.
    position = when(size("slots") == criteria.width, col("position"))
    candidates = materialize(
        doc_windows.withColumn("position", position).drop("n_words")
    )
    matched_windows = salted_join(
        candidates, item_windows.select("window").distinct(), "window", DOCUMENT_KEY
    )
    matches = materialize(_with_footprints(matched_windows))

    doc_footprints = materialize(matches.select(*DOCUMENT_KEY, "footprint").distinct())
    leaks = materialize(
        _filter_by_coverage(
            matches.drop(*DOCUMENT_KEY).distinct().join(item_windows, "window"),
            criteria,
        )
    )
    release_materialized(item_windows, candidates, matches)
    return doc_footprints, leaks


def _with_footprints(matches: DataFrame) -> DataFrame:
    """Deduplicate `matches` and add `footprint`, a hash of all the matches in each document.

    Positions are made relative to the document's first match before hashing.
    """
    window_spec = Window.partitionBy(*DOCUMENT_KEY)
    return (
        matches.distinct()
        .withColumn("position", col("position") - F.min("position").over(window_spec))
        .withColumn(
            "footprint",
            bit_xor(xxhash64("window", "position", "slots")).over(window_spec),
        )
    )


def _filter_by_coverage(matches: DataFrame, criteria: OverlapCriteria) -> DataFrame:
    """Return the footprint-item pairs whose consistent alignments meet the coverage threshold."""
    group_cols = ["footprint", "item_id", "item_hash", "item_words"]
    starts = array_distinct(flatten(collect_set("starts")))
    width = least("item_words", lit(criteria.width))
    word_positions = flatten(
        transform(starts, lambda pos: sequence(pos, pos + width - 1))
    )
    return (
        _compute_alignments(matches, group_cols)
        .filter(col("consistency") >= criteria.min_consistency)
        .groupBy(*group_cols)
        .agg(
            size(array_distinct(word_positions)).alias("covered"),
            F.max("changed").alias("changed"),
        )
        .filter(col("covered") >= least("item_words", lit(criteria.min_words)))
        .select(
            "footprint",
            "item_id",
            (col("covered") / col("item_words")).alias("coverage"),
            col("changed").alias("reparameterised"),
        )
    )


def _extract_windows(
    docs: DataFrame,
    canonicaliser: Canonicaliser,
    bloom_filter=None,
    short_widths: Collection[int] = (),
) -> DataFrame:
    def extract_partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            for windows in canonicaliser.windows(
                block["text"].to_pylist(), bloom_filter, short_widths
            ):
                slot_offsets = np.arange(len(windows.rows) + 1) * windows.slots.shape[1]
                columns = {
                    **{name: block[name].take(windows.rows) for name in DOCUMENT_KEY},
                    "window": windows.hashes.view(np.int64),
                    "position": windows.positions,
                    "n_words": windows.n_words,
                    "slots": list_array(
                        windows.slots.ravel().view(np.int64), slot_offsets
                    ),
                }
                yield pa.record_batch(columns)

    return (
        select_texts(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(extract_partition_windows, _WINDOW_SCHEMA)
    )


def _compute_alignments(matches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate `matches` by `group_cols` and the position offset between document and item.

    Each alignment has its matched `starts`, its slot `consistency` and whether any slot `changed`.
    """
    slot_pairs = F.filter(
        arrays_zip("item_slots", "slots"), lambda slot: slot["item_slots"] != 0
    )
    alignments = matches.groupBy(
        *group_cols, col("position") - col("item_position")
    ).agg(
        collect_set("item_position").alias("starts"),
        array_distinct(flatten(collect_set(slot_pairs))).alias("swaps"),
    )
    substitutions = col("swaps")
    n_one_to_one = least(
        *(
            size(array_distinct(substitutions[field]))
            for field in ("item_slots", "slots")
        )
    )
    return alignments.withColumns(
        {
            "consistency": coalesce(
                try_divide(n_one_to_one, size(substitutions)), lit(1.0)
            ),
            "changed": exists(
                substitutions, lambda pair: pair["item_slots"] != pair["slots"]
            ),
        }
    )
