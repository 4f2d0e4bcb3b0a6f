"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Shingles are hashed into segments, with more segments in the size bands of larger sets. Two similar
sets differ in fewer than `need` shingles. By the pigeonhole principle, if `need` probe steps are
allocated across the segments, some segment differs in fewer shingles than it has steps (Deng, Li,
Wen and Feng, 2015). The first step on a segment looks up identical subsets, and the second looks
up subsets that are one deletion away.

1. Deduplicate identical sets, linking each duplicate to its first occurrence.
2. Prune sets with `need` unique segments, as they cannot have a match. This removes most sets.
3. Index the subsets and one-deletion neighbourhoods of the rest, and select the cheapest probes.
4. Compare each set with one likely match, its hub. This resolves a large cluster of near
   duplicates in linear time.
5. Send each set to the size-bounded blocks that hold its remaining candidates and verify it there.
   Candidate pairs are never materialized as rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import byte_strings, rebatch_by_text_size
from tickloom.llm.documents import DOCUMENT_KEY, only, select_texts, exclude_documents
from tickloom.llm.groups import find_later_duplicates, split_groups
from tickloom.llm.shingles import VerificationBlock, ShingleSimilarity
from tickloom.operators.components import connected_components
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize, release_materialized

# Approximate number of shingles per task, on each of the index and probe sides.
BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each set's shingle count, to bound the row count of a block of tiny sets.
_SET_WEIGHT = 100
_TEXT_BLOCK_BYTES = 1 << 20
_LONG_LIST_TYPE = pa.list_(pa.int64())
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "needs": _LONG_LIST_TYPE,
        "keys": pa.list_(_LONG_LIST_TYPE),
    }
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles` and `component_id` for each document.

    `component_id` is the smallest `doc_id` in the document's connected component. Words are split
    on ASCII whitespace and ASCII-lowercased; shingles are compared by 64-bit hash. A text without
    words has an empty set and matches nothing. Rows that share a `doc_id` share a component. A row
    with a null `doc_id` matches nothing and has a null component.
    """
    profiles = materialize(_build_profiles(docs, similarity))
    sizes = materialize(profiles.select(*DOCUMENT_KEY, "n_shingles"))
    edges = _find_similarity_edges(
        docs, profiles, similarity, block_shingles, spanning=True
    )
    components = connected_components(edges).select(
        col("node").alias("doc_id"), "component"
    )
    return sizes.join(components, "doc_id", "left").select(
        *sizes.columns, coalesce("component", "doc_id").alias("component_id")
    )


def similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets, as document IDs with `src` < `dst`.

    Each set is represented by its first document, and later duplicates are paired with that one
    only. Edge cases are handled as in `near_duplicate_groups`, which is far cheaper when large
    clusters of near duplicates are expected.
    """
    profiles = materialize(_build_profiles(docs, similarity))
    edges = _find_similarity_edges(
        docs, profiles, similarity, block_shingles, spanning=False
    )
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one unchanged row with the smallest `doc_id` per group of `near_duplicate_groups`.

    Texts without words and rows with a null `doc_id` belong to no group and are kept.
    """
    groups = near_duplicate_groups(docs, similarity).where(col("doc_id").isNotNull())
    row_counts = materialize(groups.groupBy(*DOCUMENT_KEY, "component_id").count())
    is_canonical = col("doc_id") == col("component_id")
    is_repeated = col("count") > 1
    unique_docs = exclude_documents(
        docs, row_counts.where(~is_canonical | is_repeated).select(DOCUMENT_KEY)
    )
    repeated_docs = only(
        docs, row_counts.where(is_canonical & is_repeated).select(DOCUMENT_KEY)
    )
    release_materialized(row_counts)
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _find_similarity_edges(
    docs: DataFrame,
    profiles: DataFrame,
    similarity: ShingleSimilarity,
    capacity: int,
    spanning: bool,
) -> DataFrame:
    """Return the similarity edges as `src` and `dst`, and release `profiles`.

    If `spanning` is true, return only enough edges to connect each component.
    """
    valid_profiles = profiles.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    duplicates = materialize(
        find_later_duplicates(
            valid_profiles.select("row", "doc_id", "digest"), "digest", "doc_id"
        )
    )
    distinct_profiles = valid_profiles.join(
        broadcast_if_small(duplicates.select("row")), "row", "left_anti"
    )
    candidate_docs = only(docs, _docs_with_few_unique_segments(distinct_profiles))
    release_materialized(profiles)

    sets = materialize(_build_shingle_sets(candidate_docs, similarity))
    searches = _plan_searches(sets, similarity)
    members = materialize(
        _assign_stars_and_blocks(searches, sets, similarity, capacity, spanning)
    )
    release_materialized(sets, searches)

    duplicate_edges = duplicates.select("doc_id", "first_holder")
    hub_edges = members.where(col("star") != col("node")).select("doc_id", "hub_doc_id")
    block_edges = _verify_in_blocks(members, similarity, capacity, spanning)
    edges = materialize(block_edges.union(hub_edges).union(duplicate_edges))
    release_materialized(duplicates, members)
    return edges


def _build_profiles(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each row's shingle count and `digest`, plus its `needs` and segment `keys` by band."""

    def profile_text(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        bands = list(similarity.divisions(shingles))
        needs = [band.need for band in bands]
        keys = [band.keys.view(np.int64) for band in bands]
        return len(shingles), xxh3_128_digest(shingles), needs, keys

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _TEXT_BLOCK_BYTES):
            profile_columns = zip(*map(profile_text, byte_strings(block["text"])))
            yield pa.record_batch(
                [*block.select(DOCUMENT_KEY).columns, *profile_columns],
                schema=_PROFILE_SCHEMA,
            )

    profiles = select_texts(docs).mapInArrow(
        profile_batches, from_arrow_schema(_PROFILE_SCHEMA)
    )
    return profiles.withColumn("row", monotonically_increasing_id())


def _docs_with_few_unique_segments(profiles: DataFrame) -> DataFrame:
    """Return the keys of documents with too few unique segments in some band to be pruned."""

    def explode_bands(column_name: str) -> DataFrame:
        bands = profiles.select(
            "row", *DOCUMENT_KEY, posexplode(column_name).alias("band", column_name)
        )
        return bands.withColumn("slot", 2 * col("row") + col("band"))

    # For a key that occurs once, min(slot) is its only slot, so no join back is needed.
    unique_counts = (
        explode_bands("keys")
        .select("slot", explode("keys").alias("key"))
        .groupBy("key")
        .agg(count("*").alias("holders"), F.min("slot").alias("slot"))
        .where(col("holders") == 1)
        .groupBy("slot")
        .count()
    )
    band_counts = explode_bands("needs").join(unique_counts, "slot", "left")
    return (
        band_counts.where(coalesce("count", lit(0)) < col("needs"))
        .select(DOCUMENT_KEY)
        .distinct()
    )


def _build_shingle_sets(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = (
            similarity.shingles(text).view(np.int64) for text in byte_strings(texts)
        )
        return pa.array(sets, _LONG_LIST_TYPE)

    sets = (
        select_texts(docs)
        .distinct()
        .select("doc_id", compute_shingles("text").alias("shingles"))
    )
    weight = size("shingles").cast("long") + _SET_WEIGHT
    return sets.withColumns({"node": monotonically_increasing_id(), "weight": weight})


def _build_index_entries(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Build inverted index entries for every segment in every band of each set.

    A segment has one `key` for its full subset and one for each variant with a shingle `deleted`.
    `slack` is the number of probe steps the set may skip in that band, out of two per segment.
    """
    schema = "node long, band int, slack int, segment int, key long, deleted boolean"

    def index_set(node: int, shingles: np.ndarray) -> Iterator[pa.RecordBatch]:
        for band, (keys, segments, required_steps) in enumerate(
            similarity.divisions(shingles)
        ):
            n_entries = len(keys) + len(shingles)
            columns = {
                "node": np.full(n_entries, node, np.int64),
                "band": np.full(n_entries, band, np.int32),
                "slack": np.full(n_entries, 2 * len(keys) - required_steps, np.int32),
                "segment": np.append(np.arange(len(keys), dtype=np.int32), segments),
                "key": np.append(keys, keys[segments] - shingles).view(np.int64),
                "deleted": np.arange(n_entries) >= len(keys),
            }
            yield pa.record_batch(columns)

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_arrays = (
                cell.values.to_numpy().view(np.uint64) for cell in batch["shingles"]
            )
            entries_per_set = map(index_set, batch["node"].to_pylist(), shingle_arrays)
            yield pa.concat_batches(
                [entries for bands in entries_per_set for entries in bands]
            )

    return sets.select("node", "shingles").mapInArrow(index_batches, schema)


def _plan_searches(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Materialize `node`, `probes`, `postings` and `hub` for each set that has candidates."""
    entries = _build_index_entries(sets, similarity)
    subsets_by_key = entries.where(~col("deleted")).groupBy("key")
    subset_counts = materialize(
        subsets_by_key.agg(count("*").alias("n_whole"), F.min("node").alias("head"))
    )
    matched_entries = materialize(entries.join(subset_counts, "key"))
    deletion_counts = materialize(
        matched_entries.where("deleted")
        .groupBy("key")
        .agg(count("*").alias("n_deleted"))
    )

    with_counts = matched_entries.join(deletion_counts, "key", "left").fillna(
        {"n_deleted": 0}
    )
    searches = materialize(
        _select_cheapest_probes(with_counts).join(_select_hubs(matched_entries), "node")
    )
    release_materialized(subset_counts, matched_entries, deletion_counts)
    return searches


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Return each node's `probes` under a minimum-cost allocation, along with its `postings`.

    Each key has two posting lists: the sets that have it as a full subset, and those that have it
    as a one-deletion variant. The cost of probing a list is its length.
    """
    deleted = col("deleted")
    n_whole = col("n_whole")
    n_deleted = col("n_deleted")
    whole_list = col("key")
    deleted_list = bitwise_not("key")

    def build_lookup(step: int, list_id: Column, cost: Column) -> Column:
        return struct(
            lit(step).alias("step"), list_id.alias("list"), cost.alias("cost")
        )

    entry_lookups = when(
        deleted, array(build_lookup(2, whole_list, n_whole))
    ).otherwise(
        array(
            build_lookup(1, whole_list, n_whole - 1),
            build_lookup(2, deleted_list, n_deleted),
        )
    )
    posting = when(deleted, deleted_list).otherwise(whole_list).alias("posting")
    lookups = entries.where(n_whole + n_deleted > 1).select(
        "node", "band", "slack", "segment", posting, inline(entry_lookups)
    )

    # The cost of step 2 includes that of step 1, so step 2 is always skipped first.
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "band", "segment").orderBy("step")
    )
    by_cost_desc = Window.partitionBy("node", "band").orderBy(
        desc("price"), "segment", desc("step")
    )
    is_selected = (col("rank") > col("slack")) & (col("cost") > 0)
    return (
        lookups.repartition("node")
        .withColumn("price", cumulative_cost)
        .withColumn("rank", dense_rank().over(by_cost_desc))
        .groupBy("node")
        .agg(
            collect_set(when(is_selected, col("list"))).alias("probes"),
            collect_set("posting").alias("postings"),
        )
        .where(size("probes") > 0)
    )


def _select_hubs(entries: DataFrame) -> DataFrame:
    """Select each node's hub: the set heading most of its posting lists, weighted by log length."""
    votes = entries.groupBy("node", "head").agg(
        F.sum(floor(log2("n_whole"))).alias("votes")
    )
    hub = min_by("head", struct(-col("votes"), "head"))
    return votes.groupBy("node").agg(hub.alias("hub"))


def _assign_stars_and_blocks(
    searches: DataFrame,
    sets: DataFrame,
    similarity: ShingleSimilarity,
    capacity: int,
    spanning: bool,
) -> DataFrame:
    """Join `searches` to their shingle sets and assign each a `star` and a `block`.

    `star` is the hub if `spanning` is true and the set matches it, or else the set's own node. Each
    hub's sets are split into parts that fit in a block, and the hub is replicated to every part.
    """
    weighted = searches.join(sets.select("node", "weight"), "node")
    partitioned = split_groups(weighted, ["hub"], "node", "weight", capacity)
    hubs = sets.select("node", "doc_id", "shingles").toDF(
        "hub", "hub_doc_id", "hub_shingles"
    )
    hub_replicas = partitioned.select("hub", "part").distinct().join(hubs, "hub")
    joined = partitioned.join(sets.drop("weight"), "node").join(
        hub_replicas, ["hub", "part"]
    )

    intersection = array_intersect("shingles", "hub_shingles")
    sizes = [
        size(column).cast("long")
        for column in (intersection, "shingles", "hub_shingles")
    ]
    star = when(lit(spanning) & similarity.links(*sizes), col("hub")).otherwise(
        col("node")
    )
    return (
        joined.withColumn("star", star)
        .withColumn("block", xxhash64("hub", "part", col("star") == col("hub")))
        .drop("hub_shingles", "part", "n_parts")
    )


def _find_candidate_blocks(members: DataFrame) -> DataFrame:
    """Pair each `node` with every `block` holding a candidate not yet known to be connected to it.

    Posting lists are joined at the star and block level first, so a large cluster that forms a
    single star costs one row.
    """
    probes = members.select("node", "star", "weight", explode("probes").alias("list"))
    common_star = when(col("star") == col("hub"), col("star")).alias("common_star")
    postings = (
        members.select("node", "block", common_star, explode("postings").alias("list"))
        .groupBy("list", "block", "common_star")
        .agg(F.min("node").alias("first"))
    )
    unresolved = (
        probes.groupBy("list", "star")
        .agg(F.max("node").alias("last"))
        .join(postings, "list")
        .where(
            ~col("star").eqNullSafe(col("common_star")) & (col("first") < col("last"))
        )
    )
    return (
        probes.join(unresolved, ["list", "star"])
        .select("node", "weight", "block")
        .distinct()
    )


def _verify_in_blocks(
    members: DataFrame, similarity: ShingleSimilarity, capacity: int, spanning: bool
) -> DataFrame:
    """Verify probing sets against each block's indexed sets and return the matching edges.

    A heavily probed block is replicated across several tasks.
    """
    block_probes = split_groups(
        materialize(_find_candidate_blocks(members)),
        ["block"],
        "node",
        "weight",
        capacity,
    )

    def select_side(df: DataFrame, lists_column: str, is_probe: bool) -> DataFrame:
        side_columns = col(lists_column).alias("lists"), lit(is_probe).alias(
            "is_visitor"
        )
        return df.select(
            "block", "part", "node", "doc_id", "star", "shingles", *side_columns
        )

    def verify_block(rows: pa.Table) -> pa.Table:
        block = VerificationBlock(rows, similarity)
        pairs = np.fromiter(
            block.spanning_links() if spanning else block.all_links(), (np.int64, 2)
        )
        ids = rows["doc_id"].to_numpy()
        return pa.table({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})

    index_side = members.join(block_probes.select("block", "part").distinct(), "block")
    probe_side = members.drop("block").join(block_probes, "node")
    combined = select_side(index_side, "postings", False).union(
        select_side(probe_side, "probes", True)
    )
    return combined.groupBy("block", "part").applyInArrow(
        verify_block, "src long, dst long"
    )
