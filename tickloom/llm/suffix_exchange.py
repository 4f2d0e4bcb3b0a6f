"""Map- and reduce-side steps and row schemas for the two shuffles of the suffix sort.

Each row holds one mapper's output for one bucket, as parallel lists. Negative buckets hold sites
that were resolved on the map side; they only pass them through.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickloom.llm.anchors import Sites, find_anchors, fingerprints, seed_length
from tickloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    list_array,
    concat_ranges,
    run_offsets,
)
from tickloom.llm.documents import DOCUMENT_KEY
from tickloom.llm.sorted_runs import (
    compute_lcp_array,
    extract_padded_strings,
    merge_runs,
    sort_order,
    length_mask,
)

_LOCATION_FIELDS = "doc_id array<long>, text_hash array<long>, site array<long>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})

SEEDS_SCHEMA = f"bucket int, {_LOCATION_FIELDS}, seed array<long>, weight array<int>"
SHARED_SITES_SCHEMA = (
    "doc_id long, text_hash long, site long, seed long, heads_crowd boolean"
)
RUNS_SCHEMA = (
    f"bucket int, {_LOCATION_FIELDS}, lcps binary, tails binary, contexts binary"
)
# A span is packed as start << 32 | end.
SPANS_SCHEMA = "doc_id long, text_hash long, span long"
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def partition_seeds(
    block: pa.RecordBatch, window: int, n_buckets: int
) -> pa.RecordBatch:
    """Partition the anchor sites of a batch of texts by seed, as `SEEDS_SCHEMA` rows.

    One site per seed carries the seed's count for the batch in `weight`. Apart from that site,
    only those with the seed's minimum or maximum `doc_id` go to its bucket, which is enough for
    the reducer to detect that the seed is shared.
    """
    data, offsets = flatten_bytes(block["text"])
    sites = find_anchors(data, offsets, window)
    seeds = fingerprints(data, sites.position, seed_length(window))
    rows = np.searchsorted(offsets, sites.position, "right") - 1
    locations = _location_columns(block, rows, sites.moved(-offsets[rows]))

    order = np.argsort(seeds)
    group_offsets = run_offsets(seeds[order])
    ids = locations["doc_id"][order]
    is_resolved = np.zeros(len(seeds), bool)
    weights = np.zeros(len(seeds), np.int32)
    min_ids = _reduce_over_groups(np.minimum, ids, group_offsets)
    max_ids = _reduce_over_groups(np.maximum, ids, group_offsets)
    is_resolved[order] = (min_ids < ids) & (ids < max_ids)
    weights[order[group_offsets[:-1]]] = np.diff(group_offsets)
    is_resolved &= weights == 0

    buckets = np.where(
        is_resolved, ~(locations["text_hash"] % n_buckets), seeds % n_buckets
    )
    columns = {**locations, "seed": seeds, "weight": weights}
    return pa.record_batch(
        _group_by_bucket(buckets, columns, np.argsort(buckets, kind="stable"))
    )


def find_shared_seeds(rows: pa.Table, crowd: int) -> pa.Table:
    """Return the sites whose seed occurs in at least two documents.

    A seed with more than `crowd` occurrences is hot, and one of its sites has `heads_crowd` set.
    """
    locations = {name: flatten_lists(rows[name])[0] for name in (*DOCUMENT_KEY, "site")}
    seeds = flatten_lists(rows["seed"])[0]
    weights = flatten_lists(rows["weight"])[0]
    is_shared = np.ones(len(seeds), bool)
    is_hot = np.zeros(len(seeds), bool)
    if rows["bucket"][0].as_py() >= 0:
        order = np.argsort(seeds)
        group_offsets = run_offsets(seeds[order])
        ids = locations["doc_id"][order]
        is_shared[order] = _reduce_over_groups(
            np.minimum, ids, group_offsets
        ) < _reduce_over_groups(np.maximum, ids, group_offsets)
        totals = np.add.reduceat(weights[order], group_offsets[:-1], dtype=np.int64)
        is_hot[order[group_offsets[:-1]]] = totals > crowd
    return pa.table({**locations, "seed": seeds, "heads_crowd": is_hot}).filter(
        is_shared
    )


class RunWriter:
    """Builds sorted runs (`RUNS_SCHEMA` rows) from texts and their `site` lists.

    Sites with a hot seed are negated in the input.
    """

    def __init__(self, block: pa.RecordBatch, window: int, n_buckets: int):
        self.block = block
        self.window = window
        self.n_buckets = n_buckets
        data, self.bounds = flatten_bytes(block["text"])
        self.forwards = np.pad(data, (0, window))
        self.backwards = np.pad(data[::-1], (0, window))

    def runs(self, chunk_size: int) -> Iterator[pa.RecordBatch]:
        packed, site_offsets = flatten_lists(pa.chunked_array([self.block["site"]]))
        text_starts = np.repeat(self.bounds[:-1], np.diff(site_offsets))
        sites, buckets = self._deal(
            Sites.unpack(np.abs(packed)).moved(text_starts), packed < 0
        )
        for start in range(0, len(buckets), chunk_size):
            chunk = slice(start, start + chunk_size)
            yield from self._sorted(sites.take(chunk), buckets[chunk])

    def _deal(self, sites: Sites, is_hot: np.ndarray) -> tuple[Sites, np.ndarray]:
        """Expand sites with hot seeds into one site per window, then assign each site a bucket."""
        seeds = fingerprints(self.forwards, sites.position, seed_length(self.window))
        position, before, after = sites.take(is_hot)
        starts = concat_ranges(position - before, before + after - self.window + 1)
        windows = Sites(
            starts, np.zeros_like(starts), np.full_like(starts, self.window)
        )
        hashes = np.append(
            seeds[~is_hot], fingerprints(self.forwards, starts, self.window)
        )
        return (
            Sites(*map(np.append, sites.take(~is_hot), windows)),
            hashes % self.n_buckets,
        )

    def _sorted(self, sites: Sites, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the front-coded sorted runs, then the resolved sites in negative buckets.

        A site is resolved if it exactly duplicates one in this chunk with a smaller `doc_id`.
        """
        rows = np.searchsorted(self.bounds, sites.position, "right") - 1
        context_width = max(int(sites.before.max()), 1)
        suffixes = extract_padded_strings(
            self.forwards, sites.position, sites.after, self.window
        )
        contexts = extract_padded_strings(
            self.backwards,
            self.bounds[-1] - sites.position,
            sites.before,
            context_width,
        )
        lengths = (
            sites.after.astype(np.uint8)[:, None],
            sites.before.astype(np.uint8)[:, None],
        )
        sort_keys = np.hstack([suffixes, lengths[0], contexts, lengths[1]])

        order = sort_order(buckets.astype(">u4"), sort_keys)
        group_offsets = run_offsets(
            sort_keys.view(f"S{sort_keys.shape[1]}").ravel()[order]
        )
        locations = _location_columns(self.block, rows, sites.moved(-self.bounds[rows]))
        ids = locations["doc_id"][order]
        is_resolved = _reduce_over_groups(np.minimum, ids, group_offsets) < ids

        unresolved = order[~is_resolved]
        before = sites.before[unresolved]
        after = sites.after[unresolved]
        runs = run_offsets(buckets[unresolved])
        lcps = compute_lcp_array(suffixes[unresolved], after)
        lcps[runs[:-1]] = 0
        tails = suffixes[unresolved][
            length_mask(after, self.window) & ~length_mask(lcps, self.window)
        ]
        encoded_columns = {
            "lcps": binary_array(lcps.astype(np.uint8), runs),
            "tails": binary_array(tails, lengths_to_offsets(after - lcps)[runs]),
            "contexts": binary_array(
                contexts[unresolved][length_mask(before, context_width)],
                lengths_to_offsets(before)[runs],
            ),
        }
        yield pa.record_batch(
            {**_group_by_bucket(buckets, locations, unresolved), **encoded_columns}
        )

        passthrough_buckets = ~(locations["text_hash"] % self.n_buckets)
        resolved = order[is_resolved]
        resolved_columns = _group_by_bucket(
            passthrough_buckets,
            locations,
            resolved[np.argsort(passthrough_buckets[resolved], kind="stable")],
        )
        nulls = pa.nulls(len(resolved_columns["bucket"]), pa.binary())
        yield pa.record_batch(
            {**resolved_columns, **dict.fromkeys(encoded_columns, nulls)}
        )


def merge_bucket(rows: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's sorted runs and return the duplicate span of each site that has one.

    The span covers the site's windows that also occur in a document with a smaller `doc_id`.
    """
    (ids, runs), hashes = (
        flatten_lists(rows["doc_id"]),
        flatten_lists(rows["text_hash"])[0],
    )
    sites = Sites.unpack(flatten_lists(rows["site"])[0])
    if rows["bucket"][0].as_py() >= 0:
        lcps, tails, context_bytes = (
            flatten_bytes(rows[name].combine_chunks())[0]
            for name in ("lcps", "tails", "contexts")
        )
        tail_offsets = lengths_to_offsets(sites.after - lcps).tolist()
        order, lcps = merge_runs(
            lcps.tobytes(), tails.tobytes(), tail_offsets, runs.tolist()
        )
        contexts = np.zeros((len(ids), max(sites.before.max(), 1)), np.uint8)
        contexts[length_mask(sites.before, contexts.shape[1])] = context_bytes
        ids, hashes = ids[order], hashes[order]
        sites = _trim_to_repeated_windows(
            sites.take(order), ids, lcps, contexts[order], window
        )
    spans = (sites.position - sites.before) << 32 | (sites.position + sites.after)
    return pa.table({"doc_id": ids, "text_hash": hashes, "span": spans}).filter(
        sites.after > 0
    )


def _trim_to_repeated_windows(
    sites: Sites, ids: np.ndarray, lcps: np.ndarray, contexts: np.ndarray, window: int
) -> Sites:
    """Trim each site to the windows that also occur under a smaller id, or to zero length.

    `sites` must be in suffix order. Two windows that start `prefix_len` bytes before their anchors
    are equal if the suffixes share `window - prefix_len` bytes and the reversed contexts share
    `prefix_len`. In either sort order, strings with a common prefix are contiguous up to the next
    smaller longest common prefix (LCP).
    """
    context_order = sort_order(contexts, sites.before.astype(np.uint8))
    context_lcps = compute_lcp_array(
        contexts[context_order], sites.before[context_order]
    )
    context_rank = np.argsort(context_order)

    before = np.zeros_like(sites.before)
    after = np.zeros_like(sites.after)
    for prefix_len in range(contexts.shape[1] + 1):
        active = np.flatnonzero(
            (sites.before >= prefix_len) & (sites.after >= window - prefix_len)
        )
        suffix_class = np.cumsum(lcps < window - prefix_len)[active]
        classes = (
            suffix_class << 32
            | np.cumsum(context_lcps < prefix_len)[context_rank[active]]
        )
        order = np.argsort(classes, kind="stable")
        active = active[order]
        duplicates = active[
            _reduce_over_groups(np.minimum, ids[active], run_offsets(classes[order]))
            < ids[active]
        ]
        before[duplicates], after[duplicates] = prefix_len, np.maximum(
            after[duplicates], window - prefix_len
        )
    return Sites(sites.position, before, after)


def cut_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the overlapping intervals in each text's `span` list and remove those byte ranges."""
    data, offsets = flatten_bytes(block["text"])
    packed, span_offsets = flatten_lists(
        pa.chunked_array([block["span"].fill_null([])])
    )
    # Leave a one-byte gap between texts so that spans from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    text_starts = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    starts = np.sort(text_starts + (packed >> 32))
    ends = np.sort(text_starts + (packed & 0xFFFFFFFF))
    is_gap = np.ones(len(packed) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]

    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = np.repeat(np.arange(block.num_rows), np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], type=_SPAN_TYPE
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts - rows, ends - rows]).ravel(), offsets[-1:]]
    )
    kept_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    columns = (
        np.diff(offsets),
        list_array(spans, span_offsets),
        binary_array(kept_bytes, kept_offsets),
    )
    return pa.record_batch([block["doc_id"], *columns], schema=RESULT_SCHEMA)


def _location_columns(
    block: pa.RecordBatch, rows: np.ndarray, sites: Sites
) -> dict[str, np.ndarray]:
    return {
        **{name: block[name].to_numpy()[rows] for name in DOCUMENT_KEY},
        "site": sites.pack(),
    }


def _group_by_bucket(
    buckets: np.ndarray, columns: dict[str, np.ndarray], order: np.ndarray
) -> dict:
    """Collect the entries indexed by `order` into one row of lists per bucket.

    Each bucket's entries must be contiguous in `order`.
    """
    runs = run_offsets(buckets[order])
    list_columns = {
        name: list_array(values[order], runs) for name, values in columns.items()
    }
    return {"bucket": buckets[order[runs[:-1]]].astype(np.int32), **list_columns}


def _reduce_over_groups(
    reduction: np.ufunc, values: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Reduce each group and repeat the result for every element of the group."""
    return np.repeat(
        reduction.reduceat(values, group_offsets[:-1]), np.diff(group_offsets)
    )
