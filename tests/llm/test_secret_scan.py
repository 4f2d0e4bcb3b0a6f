"""All credentials in these tests are synthetic."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
    sha256,
)
from tickloom.llm import jobs
from tickloom.llm.randomness import RandomnessModel, generate_training_samples
from tickloom.llm.secret_scan import find_secrets

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    " = ",
    ":",
    "'",
    "AKIA",
    "TEST00000",
    "0123abcdef",
    "😀",
    " ",
]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (_, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    serialized_spans = ",".join(
        f"{SECRET_RULES[rule_index][0]}:{start}:{end}"
        for start, rule_index, end in spans
    )
    return doc_id, counts[0], counts[1], counts[2], sha256(serialized_spans)


@pytest.fixture(scope="module")
def model(spark, sample) -> RandomnessModel:
    return RandomnessModel.train(
        generate_training_samples(jobs.read_table(spark, sample, "documents"), 100)
    )


def test_known_patterns_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n))) for n in range(250)
    ]
    rows.append((500, "é token=0123456789abcdef0 " * 3_000))
    report_df = jobs.secret_spans(
        spark, corpora.write(tmp_path, documents=corpora.table(rows))
    )
    report_rows = report_df.collect()
    assert Counter(tuple(row[:-1]) for row in report_rows) == Counter(
        brute_force(*row) for row in rows
    )
    for row in report_rows:
        rule_spans = (
            span for span in row["spans"].split(",") if not span.startswith("random")
        )
        assert sha256(",".join(rule_spans)) == row["base_sha256"]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        '😀 token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "Api_Key': 'twelve.chars' passwd=eleven.char": "assign:0:23",
        "0123456789abcdefapikey: twelve.chars": "hex:0:17,assign:16:36",
    }
    corpus = corpora.write(tmp_path, documents=corpora.table(enumerate(expected)))
    result_df = jobs.secret_spans(spark, corpus).select(
        "doc_id", "spans", "base_sha256"
    )
    assert collect_multiset(result_df) == Counter(
        (n, s, sha256(s)) for n, s in enumerate(expected.values())
    )


@pytest.mark.parametrize(("options", "start"), [({}, 10), ({"whole_matches": True}, 2)])
def test_random_key_in_assignment_is_detected_once(spark, model, options, start):
    docs_df = create_docs_df(spark, [(1, "😀 token: 'q8ZrT2xK9mWv4LpB7nYc'")])
    scanned_df = find_secrets(docs_df, model, **options)
    assert list(map(tuple, scanned_df.first()["secrets"])) == [("assign", start, 30)]


def test_model_detects_unknown_key_formats_without_duplicates(spark, model, capsys):
    text = (
        "😀 q8ZrT2xK9mWv4LpB7nYc, get_user_account_settings, 9f86d081884c7d659a2feaa0"
    )
    scanned_df = find_secrets(create_docs_df(spark, [(1, text)]), model)
    assert list(map(tuple, scanned_df.first()["secrets"])) == [
        ("random", 2, 22),
        ("hex", 51, 75),
    ]
    scanned_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(4)
    words = "get set user account read write table index session handler request value name".split()
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = ["".join(rng.choices(alphabets[n % 2], k=24)) for n in range(200)]
    identifiers = ["_".join(rng.sample(words, 4)) for _ in range(100)]
    identifiers += ["".join(map(str.title, rng.sample(words, 4))) for _ in range(100)]
    tokens_df = spark.createDataFrame(
        [(t, t in keys) for t in keys + identifiers], ["token", "is_key"]
    )
    is_correct = (model.score(col("token")) > 0.5) == col("is_key")
    assert tokens_df.filter(is_correct).count() >= 0.97 * len(keys + identifiers)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = create_docs_df(spark, [(n, generate_prose(n, 3)[:4]) for n in range(300)])
    samples = collect_multiset(generate_training_samples(docs_df, max_documents=10))
    assert 0 < samples.total() <= 20
    assert samples == collect_multiset(
        generate_training_samples(docs_df.repartition(5), max_documents=10)
    )


def test_samples_with_nulls_are_ignored(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("abc", None)], "sample string, is_random boolean"
    )
    assert set(RandomnessModel.train(samples_df).log_ratios.values()) == {0}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert jobs.secret_spans(
        spark, corpora.write(tmp_path, documents=corpora.table([]))
    ).isEmpty()
