import random
import re
from collections import Counter
from itertools import accumulate, chain
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
    sha256,
)
from tickloom.llm import jobs
from tickloom.llm.sorted_runs import merge_runs
from tickloom.llm.suffix_dedup import SizingConfig, remove_repeated_passages


def brute_force(rows, window):
    """Yield the document ID, byte length, removed spans and retained bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + window]] < doc_id
            ):
                removal_mask[offset : offset + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def generate_overlapping_texts(seed, window):
    """Generate texts sharing substrings of roughly `window` length, plus some low-entropy texts."""
    rng = random.Random(seed)
    source = generate_prose(seed, 400)

    def generate_fragment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.randint(window - 12, 2 * window)]
        return rng.choice(
            [
                excerpt,
                source[:90],
                generate_prose(rng.randrange(10**6), 5),
                "ab" * rng.randrange(40),
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choices("\0a", [9, 1], k=rng.randrange(200))) for _ in range(30)
    ]
    texts += [source[200 : 200 + size] for size in range(window - 12, window + 2)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_passage_dedup_matches_brute_force(spark, tmp_path):
    rows = (
        generate_overlapping_texts(1, 50)
        + edge_case_rows()
        + [(9500, generate_prose(901, 40_000)[20_000:90_000])]
    )
    expected = Counter(
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force(rows, 50)
    )
    assert (
        collect_multiset(
            jobs.passage_dedup(
                spark, corpora.write(tmp_path, documents=corpora.table(rows))
            )
        )
        == expected
    )


@pytest.mark.parametrize("window", [8, 21, 50, 130])
def test_matches_brute_force_with_small_runs_and_skewed_seeds(spark, window):
    rows = generate_overlapping_texts(window, window)
    result_rows = remove_repeated_passages(
        create_docs_df(spark, rows), window, SizingConfig(3_000, 60)
    ).collect()
    actual = Counter(
        (doc_id, size, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in result_rows
    )
    assert actual == Counter(brute_force(rows, window))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6), min_size=1, max_size=9),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(unsorted_runs):
    def compute_lcps(strings):
        return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]

    runs = [sorted(text.encode() for text in run) for run in unsorted_runs]
    strings = list(chain(*runs))
    lcps = list(chain(*map(compute_lcps, runs)))
    suffixes = [string[lcp:] for string, lcp in zip(strings, lcps)]
    offsets = (
        list(accumulate(map(len, parts), initial=0)) for parts in (suffixes, runs)
    )
    order, merged_lcps = merge_runs(lcps, b"".join(suffixes), *offsets)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_lcps.tolist() == compute_lcps(sorted(strings))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, "short")],
        [(1, generate_prose(1, 50)), (2, generate_prose(2, 50))],
    ],
)
def test_documents_without_duplicate_passages_are_unchanged(spark, rows):
    result_df = remove_repeated_passages(create_docs_df(spark, rows)).select(
        "doc_id", "kept"
    )
    assert collect_multiset(result_df) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
