"""Decontamination tests. The benchmark questions defined here are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, format_string, translate

from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
)
from tickloom.llm import jobs
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

TEMPLATE = (
    "{0} walks {5} {8} to the market and {1} walks {6} {8} more than {2} does. "
    "If {3} then rests for {7}, how far has {4} walked in all?"
)
QUESTION = TEMPLATE.format(
    "Tom", "Ann", "Tom", "Tom", "Ann", 3, 2, "10 minutes", "miles"
)
SHORT_ITEM = "which of the nine old bridges was opened first of all"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (None, SHORT_ITEM),
    (3, None),
    (4, "too short"),
    (5, "1 2 " * 20),
]

# Case name -> (embedded text, expected `contaminated`, expected `reparameterised`).
CASES = {
    "verbatim": (QUESTION, True, False),
    "upper case, other spacing": (
        QUESTION.upper().replace(" ", " \n").replace("?", ""),
        True,
        False,
    ),
    "other parameters": (
        TEMPLATE.format(
            "Zoë", "Omar", "Zoë", "Zoë", "Omar", "1,250.5", "six", "2 hours", "km"
        ),
        True,
        True,
    ),
    "long excerpt": (" ".join(QUESTION.split()[4:19]), True, False),
    "all of a short item": (SHORT_ITEM, True, False),
    "inconsistent names": (
        TEMPLATE.format("Ida", "Max", "Lea", "Ben", "Eva", 3, 2, "10 minutes", "miles"),
        False,
        False,
    ),
    "short excerpt": (" ".join(QUESTION.split()[4:13]), False, False),
    "figures only": ("7 8 9 " * 20, False, False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        [(*item, 0) for item in ITEMS], "item_id long, text string, doc_id int"
    )


@pytest.fixture(scope="module")
def flags(spark, benchmark):
    rows = [
        (n, f"{generate_prose(n, 40)} {case[0]} {generate_prose(-n - 1, 40)}")
        for n, case in enumerate(CASES.values())
    ]
    return {
        row["doc_id"]: row
        for row in flag_contaminated(create_docs_df(spark, rows), benchmark).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_sets_expected_contamination_flags(flags, case):
    row = flags[list(CASES).index(case)]
    assert (row["contaminated"], row["reparameterised"]) == CASES[case][1:]


def test_reports_matched_item_ids_and_coverage(flags):
    assert (flags[0]["item_ids"], flags[0]["coverage"]) == ([1], 1.0)
    assert 0.5 <= flags[3]["coverage"] < 0.6


def test_numeric_and_short_items_require_exact_word_match(spark):
    items_and_near_misses = [
        (
            "Compute the mean of 12, 15, 18, 21, 24, 27, 30, 33",
            "Compute the mean of 12, 15, 18",
        ),
        (
            "2 3 5 7 11 13 17 19 23 29 31 37 41 43",
            "1 4 6 8 9 10 12 14 15 16 18 20 21 22",
        ),
        ("Who built the 3 bridges of Ruritania?", "Who built the 4 bridges of Zenda?"),
        ("Define entropy", "Define enthalpy"),
        ("Xyzzy", "Xyzzyx"),
    ]
    items, near_misses = zip(*items_and_near_misses)
    contaminated_texts = [
        *items,
        *(
            f"{generate_prose(1, 20)} {item.upper()} {generate_prose(2, 20)} {item}"
            for item in items
        ),
    ]
    docs = create_docs_df(
        spark, enumerate([*contaminated_texts, *near_misses, "Define", "entropy"])
    )
    leaks_df = find_leaks(
        docs, spark.createDataFrame(enumerate(items), "item_id long, text string")
    )
    assert collect_multiset(leaks_df.drop("text_hash")) == {
        (n, n % len(items), 1.0, False): 1 for n in range(len(contaminated_texts))
    }


def test_drops_only_contaminated_rows_without_matching_across_documents(
    spark, benchmark
):
    split_item_rows = [(20, SHORT_ITEM[:28]), (21, SHORT_ITEM[28:])]
    contaminated_rows = [
        (None, QUESTION),
        (9011, QUESTION),
        (7, QUESTION),
        (7, QUESTION),
    ]
    docs = create_docs_df(spark, edge_case_rows() + split_item_rows + contaminated_rows)
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        create_docs_df(spark, edge_case_rows() + split_item_rows)
    )
    flag_counts = collect_multiset(
        flag_contaminated(docs, benchmark).select("contaminated")
    )
    assert flag_counts == {
        (True,): len(contaminated_rows),
        (False,): len(edge_case_rows() + split_item_rows),
    }


def test_distinguishes_documents_with_same_ngrams_by_parameter_values(spark, benchmark):
    variants = [
        CASES[case][0]
        for case in ("verbatim", "other parameters", "inconsistent names")
    ]
    rows = [(n, f"{generate_prose(n, 5 + n)} {variants[n % 3]}") for n in range(9)]
    leaks_df = find_leaks(create_docs_df(spark, rows + rows[:1]), benchmark)
    assert collect_multiset(
        leaks_df.select("doc_id", "item_id", "reparameterised")
    ) == {(n, 1, n % 3 == 1): 1 for n in range(9) if n % 3 < 2}


def test_common_phrase_does_not_cause_join_explosion(spark):
    def create_questions_df(n_rows, topic_id):
        topic_word = translate(topic_id.cast("string"), "0123456789", "bcdfghjkpq")
        text = format_string(
            "which of the following claims is not true of x%s y%s z%s w%s",
            *[topic_word] * 4,
        )
        return spark.range(n_rows).select("id", text.alias("text"))

    # Joining on the common phrase would yield four billion rows. Only documents 0-2 match a topic.
    items = create_questions_df(20_000, col("id")).toDF("item_id", "text")
    docs = create_questions_df(100_000, col("id") + 19_997).toDF("doc_id", "text")
    assert collect_multiset(find_leaks(docs, items).select("doc_id", "item_id")) == {
        (n, 19_997 + n): 1 for n in range(3)
    }


def test_sample_matches_brute_force_13_gram_search(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    docs, items = (
        jobs.read_table(spark, sample, name).collect()
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    expected = {
        doc["doc_id"] for doc in docs if extract_ngrams(doc["text"]) & benchmark_ngrams
    }
    actual_rows = jobs.benchmark_leaks(spark, sample).filter("contaminated").collect()
    assert expected and {row["doc_id"] for row in actual_rows} == expected


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    assert flag_contaminated(create_docs_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            create_docs_df(spark, [(1, QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
