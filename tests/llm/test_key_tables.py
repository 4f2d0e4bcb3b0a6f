import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import collect_multiset, create_docs_df
from tickloom.llm import key_tables
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.sources.storage import materialize


@pytest.fixture
def numbers():
    """Return a key extractor that parses each text as whitespace-separated integers."""

    def extract_keys(texts):
        keys_per_doc = [
            [int(word) for word in text.split()] for text in texts.to_pylist()
        ]
        flat_keys = np.array(
            [key for doc_keys in keys_per_doc for key in doc_keys], np.int64
        )
        return flat_keys, lengths_to_offsets(
            [len(doc_keys) for doc_keys in keys_per_doc]
        )

    return extract_keys


@pytest.fixture
def no_broadcast_joins(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_value)


def create_key_docs_df(spark, rows):
    return create_docs_df(
        spark, [(doc_id, " ".join(map(str, keys))) for doc_id, keys in rows]
    )


def expected_key_counts(rows):
    total_counts = Counter(key for _, keys in rows for key in keys)
    train_counts = Counter(key for doc_id, keys in rows if doc_id for key in keys)
    return Counter((key, n, train_counts[key]) for key, n in total_counts.items())


def expected_doc_sums(rows):
    train_counts = {key: count for key, _, count in expected_key_counts(rows)}
    return Counter(
        (doc_id, len(keys), sum(map(train_counts.get, keys))) for doc_id, keys in rows
    )


def compute_doc_sums(docs, extract_keys, max_broadcast_keys):
    counts_df = materialize(
        key_tables.count_keys(docs, extract_keys, col("doc_id") > 0)
    )
    lookup_df = counts_df.withColumn("value", col("count").cast("double"))
    sums_df = key_tables.sum_values(
        docs, extract_keys, lookup_df, ["value"], max_broadcast_keys
    )
    return collect_multiset(sums_df.select("doc_id", "n_keys", "value"))


def count_shuffled_rows(df):
    def sum_shuffle_records(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_count_keys_shuffles_far_fewer_rows_than_keys(spark, numbers):
    rows = [(n, range(n * 5_000, n * 5_000 + 10_000)) for n in range(19)]
    actual_df = key_tables.count_keys(
        create_key_docs_df(spark, rows), numbers, col("doc_id") > 0
    )
    assert collect_multiset(actual_df) == expected_key_counts(rows)
    assert 0 < count_shuffled_rows(actual_df) < 100_000 / 4


@pytest.mark.usefixtures("no_broadcast_joins")
def test_join_shuffles_far_fewer_rows_than_key_occurrences(spark, numbers, monkeypatch):
    def measure_and_materialize(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    shuffled_row_counts = []
    monkeypatch.setattr(key_tables, "materialize", measure_and_materialize)
    rows = [(n, range(n, n + 1_000)) for n in range(100)]
    assert compute_doc_sums(
        create_key_docs_df(spark, rows), numbers, 0
    ) == expected_doc_sums(rows)
    assert 0 < sum(shuffled_row_counts) < 100_000 / 10


def test_sums_are_exact_across_blocks_and_buckets(spark, numbers, monkeypatch):
    limit_overrides = {
        "_HELD_KEYS": 300,
        "_JOINED_OCCURRENCES": 10,
        "_COUNT_BLOCK_BYTES": 2_000,
        "_JOIN_BLOCK_BYTES": 5_000,
        "_LOOKUP_BLOCK_BYTES": 1_000,
    }
    for name, value in limit_overrides.items():
        monkeypatch.setattr(key_tables, name, value)
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(3_000))]
    weights = [1 / (rank + 1) for rank in range(len(keys))]
    rows = [(n % 7, rng.choices(keys, weights, k=n)) for n in range(200)]
    rows += [(None, [0, -1]), (None, []), (3, [0]), *rows[-5:]]
    assert compute_doc_sums(
        create_key_docs_df(spark, rows), numbers, 400
    ) == expected_doc_sums(rows)
