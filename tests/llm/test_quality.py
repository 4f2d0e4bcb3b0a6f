import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tickloom.llm import jobs, sketches
from tickloom.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbols, n_dup_lines = re.findall("[#*$%&|<>]", text or ""), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (
            n,
            "".join(
                rng.choices(["a ", "A ", "b\n", "#é|", " \n"], [9, 2, 3, 1, 1], k=n)
            ),
        )
        for n in range(80)
    ]
    rows.append((99, "a b c d e " * 2 + " ".join(map(str, range(40)))))
    quality_df = evaluate_quality(create_docs_df(spark, rows))
    assert collect_multiset(quality_df.select(BASE_COLUMNS)) == Counter(
        brute_force(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_depend_on_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_prose(seed, 150).replace(" ", " | ")

    valid_rows = [(n, generate_prose(n, 20 + 3 * n), "en", "news") for n in range(400)]
    valid_rows += [
        (1000 + n, generate_tabular_text(n), "en", "tables") for n in range(300)
    ]
    valid_rows += [(2000 + n, generate_prose(n, 100), None, None) for n in range(5)]
    # Deliberately corrupted rows. The first would pass if its source were "tables".
    low_quality_rows = [
        (3000, generate_tabular_text(1), "en", "news"),
        (3001, generate_prose(1, 150).upper(), "en", "news"),
        (
            3002,
            " ".join(
                f"{word} {word} {word}" for word in split_words(generate_prose(2, 50))
            ),
            "en",
            "news",
        ),
        (3003, generate_tabular_text(2), "en", "source of one page"),
        (None, generate_prose(3, 150).replace(" ", "*** "), None, None),
        (1000, generate_tabular_text(0), "en", "news"),
    ]
    docs = create_docs_df(spark, valid_rows + low_quality_rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(
        filtered_df.select("doc_id", "text", "lang", "source")
    ) == Counter(valid_rows)


def test_quality_flags_match_sample_labels(spark, sample):
    labeled_df = jobs.quality_verdicts(spark, sample).join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.95
    assert labeled_df.filter("quality = 1 AND NOT kept AND NOT base_failed").isEmpty()


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.random.default_rng(2).lognormal(size=2_000)
    df = spark.createDataFrame(
        [("all", n % 7, float(v)) for n, v in enumerate(values)], ["k", "part", "v"]
    )
    merged_df = sketches.merge(sketches.build_sketches(df, ["k", "part"], "v"), ["k"])
    assert collect_multiset(merged_df) == collect_multiset(
        sketches.build_sketches(df, ["k"], "v")
    )
    estimates = sketches.estimate_quantiles(
        merged_df, ["k"], {"low": 0.1, "high": 0.9}
    ).first()
    exact_quantiles = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert [estimates["low"], estimates["high"]] == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ERROR
    )


def test_text_metrics_plan_has_no_shuffles_or_python_udfs(spark, capsys):
    compute_text_metrics(create_docs_df(spark, edge_case_rows()[:3])).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_empty_input_returns_empty_output(spark):
    assert drop_low_quality(create_docs_df(spark, [])).isEmpty()
