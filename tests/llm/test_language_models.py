import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import corpora
from tests.llm.corpora import (
    create_docs_df,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tickloom.llm import jobs
from tickloom.llm.context_tree import code_lengths
from tickloom.llm.unigrams import unigram_scores


def bit_contexts(text, depth):
    """Yield (preceding bytes, bit prefix of the current byte, bit value) for each bit."""
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    for pos in range(depth, len(padded)):
        bits = f"{padded[pos]:08b}"
        yield from (
            (padded[pos - depth : pos], bits[:i], int(bits[i])) for i in range(8)
        )


class ReferenceContextTree:
    """Reference implementation of context tree weighting (CTW).

    A bit's probability is the ratio of the tree's weighted probabilities with and without it.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.log_estimates = defaultdict(float)
        for context, prefix, bit in (
            entry for text in texts for entry in bit_contexts(text, depth)
        ):
            for start in range(depth + 1):
                node = context[start:], prefix
                self.log_estimates[node] += self._log_next(node, bit)
                self.counts[node][bit] += 1
                if start:
                    self.children[node].add((context[start - 1 :], prefix))
        self._log_below = cache(
            lambda node: sum(map(self._log_weighted, self.children[node]))
        )

    def score(self, text):
        return sum(
            self._log_ratio(*entry) for entry in bit_contexts(text, self.depth)
        ) / math.log(10)

    def _log_next(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def _log_weighted(self, node, node_delta=0.0, child_delta=0.0):
        log_estimate = self.log_estimates[node] + node_delta
        if len(node[0]) == self.depth:
            return log_estimate
        low, high = sorted([log_estimate, self._log_below(node) + child_delta])
        return high + math.log((1 + math.exp(low - high)) / 2)

    def _log_ratio(self, context, prefix, bit):
        log_ratio = 0.0
        for start in range(self.depth + 1):
            node = context[start:], prefix
            log_ratio = self._log_weighted(
                node, self._log_next(node, bit), log_ratio
            ) - self._log_weighted(node)
        return log_ratio


def expected_word_scores(rows, is_train):
    tokens_per_doc = [[*split_words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokens_per_doc)
        if is_train(row[0])
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokens_per_doc)
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1]))


WORD_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.mark.parametrize("depth, max_broadcast_keys", [(2, 10**6), (4, 100), (6, 0)])
def test_context_tree_matches_reference_implementation(
    spark, depth, max_broadcast_keys
):
    texts = [
        None,
        "",
        "a",
        "ab",
        "\0\0",
        "😀 unseen",
        *(generate_prose(n, 4 * n) for n in range(15)),
    ]
    tree = ReferenceContextTree(
        [text for n, text in enumerate(texts) if n % 4 != 1], depth
    )
    actual_df = code_lengths(
        create_docs_df(spark, enumerate(texts)),
        col("doc_id") % 4 != 1,
        depth,
        max_broadcast_keys,
    )
    scores = [row["score"] for row in actual_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx([tree.score(text) for text in texts])


def test_job_trains_with_six_byte_context(spark, tmp_path):
    # A word's last letter can only be predicted from the byte six positions earlier.
    texts = ["a-----x b-----y " * (n + 1) for n in range(10)]
    train_texts = [
        text for n, text in enumerate(texts) if zlib.crc32(str(n).encode()) % 5 != 1
    ]
    tree = ReferenceContextTree(train_texts, 6)
    corpus = corpora.write(tmp_path, documents=corpora.table(enumerate(texts)))
    actual_rows = jobs.language_model_scores(spark, corpus).orderBy("doc_id").collect()
    assert [row["score"] for row in actual_rows] == pytest.approx(
        [tree.score(text) for text in texts]
    )


def test_job_matches_reference_unigram_scores_on_edge_cases(spark, tmp_path):
    def is_train(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1

    rows = edge_case_rows() + [(n, generate_prose(n, 60)) for n in range(40)]
    actual_df = jobs.language_model_scores(
        spark, corpora.write(tmp_path, documents=corpora.table(rows))
    )
    assert sort_rows(actual_df.select(WORD_COLUMNS).collect()) == sort_rows(
        expected_word_scores(rows, is_train)
    )
    for row in actual_df.collect():
        assert (
            row["held_out"] != is_train(row["doc_id"]) and -math.inf < row["score"] < 0
        )


def test_join_fallback_preserves_rare_word_scores(spark):
    rows = [(n // 2, generate_prose(n // 2, 80)) for n in range(40)]
    actual_df = unigram_scores(
        create_docs_df(spark, rows), col("doc_id") < 15, max_broadcast_keys=20
    )
    expected = expected_word_scores(rows, lambda doc_id: doc_id < 15)
    assert sort_rows(actual_df.select(WORD_COLUMNS).collect()) == sort_rows(expected)


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    held_out_text = generate_prose(1_000, 200)
    rows = [
        (-2, held_out_text),
        (-1, held_out_text[::-1]),
        *((n, generate_prose(n, 200)) for n in range(50)),
    ]
    actual_rows = (
        code_lengths(create_docs_df(spark, rows), col("doc_id") >= 0)
        .orderBy("doc_id")
        .take(2)
    )
    assert 2 * actual_rows[0]["bits_per_byte"] < actual_rows[1]["bits_per_byte"]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual_df = code_lengths(
        create_docs_df(spark, [(1, "some text")]), lit(None).cast("boolean")
    )
    assert actual_df.first()["bits_per_byte"] == pytest.approx(8)


def test_empty_input_returns_empty_output(spark, tmp_path):
    corpus = corpora.write(tmp_path, documents=corpora.table([]))
    assert jobs.language_model_scores(spark, corpus).isEmpty()
