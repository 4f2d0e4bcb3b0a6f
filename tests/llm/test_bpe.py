import base64
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import collect_multiset, create_docs_df, edge_case_rows, sha256
from tickloom.llm import bpe, jobs


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE), "rb"
    ) as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return jobs.load_vocabulary()


def test_round_trip_report_matches_tiktoken_and_source_text(
    spark, tmp_path, expected_ids
):
    def build_expected_row(doc_id, text):
        token_ids = np.array(expected_ids(text), "<u4")
        return doc_id, len(token_ids), sha256(token_ids.tobytes()), sha256(text or "")

    rows = edge_case_rows() + [
        (1, "<|endoftext|> I'll've  'S don't\t\t42nd ==========="),
        (2, "ab" * 5_000),
    ]
    corpus = corpora.write(tmp_path, documents=corpora.table(rows))
    assert collect_multiset(jobs.token_round_trip(spark, corpus)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_unicode_splitting_matches_tiktoken(spark, vocabulary, expected_ids):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    rows = [
        (n, "".join(f"a{chr(cp)}'s " for cp in code_points[n::16])) for n in range(16)
    ]
    encoded_df = bpe.encode(
        create_docs_df(spark, rows), vocabulary, block_bytes=150_000
    )
    actual_ids = dict(
        encoded_df.select("doc_id", bpe.unpack_token_ids(col("token_ids"))).collect()
    )
    assert [
        doc_id for doc_id, text in rows if actual_ids[doc_id] != expected_ids(text)
    ] == []


def test_each_vocabulary_token_merges_to_its_own_id(ranks, vocabulary):
    token_ids, _ = bpe.apply_merges(list(ranks), vocabulary)
    assert token_ids.tolist() == list(ranks.values())


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("aabenst", min_size=1, max_size=30), max_size=8))
def test_apply_merges_handles_runs_and_overlaps(vocabulary, expected_ids, words):
    token_ids, offsets = bpe.apply_merges([word.encode() for word in words], vocabulary)
    actual_ids = [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual_ids == [expected_ids(word) for word in words]


def test_encode_and_decode_matches_separate_steps(spark, vocabulary):
    docs = create_docs_df(
        spark,
        edge_case_rows() + [(n, corpora.generate_prose(n, 30_000)) for n in range(4)],
    ).coalesce(1)
    decoded_col = bpe.decode(col("token_ids"), vocabulary)
    expected_df = bpe.encode(docs, vocabulary, block_bytes=1).withColumn(
        "decoded", decoded_col
    )
    assert collect_multiset(
        bpe.encode_and_decode(docs, vocabulary)
    ) == collect_multiset(expected_df)


def test_decode_and_unpack_preserve_nulls(spark, vocabulary):
    ids_df = spark.createDataFrame([(None,), (b"",)], "ids binary").coalesce(1)
    decoded_df = ids_df.select(
        bpe.decode(ids_df.ids, vocabulary), bpe.unpack_token_ids(ids_df.ids)
    )
    assert list(map(tuple, decoded_df.collect())) == [(None, None), (b"", [])]


def test_rejects_unknown_ids_and_incomplete_vocabularies(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.spell(np.array([60_000]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert bpe.encode(create_docs_df(spark, []), vocabulary).isEmpty()
