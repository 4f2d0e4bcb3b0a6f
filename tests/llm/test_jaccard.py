import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tickloom.llm import jobs
from tickloom.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tickloom.llm.shingles import ShingleSimilarity


def shingles(text, width):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_pairs(rows, width, threshold):
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if (overlap := len(left_set & right_set))
        and overlap >= threshold * (len(left_set) + len(right_set) - overlap)
    ]


def brute_force_components(rows, width, threshold):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for pair in brute_force_pairs(rows, width, threshold):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles(text, width)), labels[doc_id]) for doc_id, text in rows
    )


def generate_near_duplicates(seed):
    """Generate clusters and chains of lightly edited copies, with many pairs near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, n_copies in enumerate([120, 40, *[4] * 40]):
        variants = [
            split_words(
                generate_prose(
                    cluster_id, 110 if cluster_id < 2 else rng.randint(1, 300)
                )
            )
        ]
        for _ in range(n_copies):
            words = list(variants[-1 if cluster_id % 2 else 0])
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randint(0, 3)] = rng.choices(
                    ["x", "y", "z"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(variant) for variant in variants]
    unique_words = [f"w{n}" for n in range(90)]
    texts += [
        " ".join(unique_words[:n])
        for n in (11, 12, 20, 22, 24, 29, 32, 36, 40, 47, 52, 59, 74, 82)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_job_matches_brute_force(spark, tmp_path):
    rows = generate_near_duplicates(1) + edge_case_rows()
    actual_df = jobs.near_copies(
        spark, corpora.write(tmp_path, documents=corpora.table(rows))
    )
    assert collect_multiset(actual_df) == brute_force_components(
        rows, 3, Fraction(9, 10)
    )


def test_small_block_size_does_not_change_groups(spark):
    rows = generate_near_duplicates(2)
    actual_df = near_duplicate_groups(create_docs_df(spark, rows), block_shingles=2_000)
    assert collect_multiset(actual_df.drop("text_hash")) == brute_force_components(
        rows, 5, Fraction(4, 5)
    )


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_near_duplicates(3)
    canonical_ids = {}
    id_pairs = [
        (canonical_ids.setdefault(shingles(text, 2), n), n) for n, text in rows if text
    ]
    expected = brute_force_pairs(
        [rows[n] for n in canonical_ids.values()], 2, Fraction(17, 20)
    )
    expected += [
        (canonical_id, doc_id)
        for canonical_id, doc_id in id_pairs
        if canonical_id != doc_id
    ]
    actual_df = similar_pairs(
        create_docs_df(spark, rows), ShingleSimilarity(2, 0.85), block_shingles=5_000
    )
    assert collect_multiset(actual_df) == Counter(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 3_000), st.integers(30, 100), st.floats(0, 1), st.integers(0, 99))
def test_sets_at_threshold_share_a_band(overlap, threshold_pct, split_ratio, seed):
    similarity = ShingleSimilarity(threshold=Fraction(threshold_pct, 100))
    distance = overlap * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + distance, dtype=np.uint64
    )
    split_index = round(split_ratio * distance)
    left_partitionings, right_partitionings = (
        list(similarity.divisions(np.sort(s)))
        for s in (hashes[split_index:], hashes[: split_index + overlap])
    )
    assert any(
        len(left.keys) == len(right.keys)
        and np.count_nonzero(left.keys != right.keys)
        <= distance
        < min(left.need, right.need)
        for left in left_partitionings
        for right in right_partitionings
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        ShingleSimilarity(threshold=0)


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
