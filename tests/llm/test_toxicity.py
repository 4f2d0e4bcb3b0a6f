"""The insults and their obfuscated variants in these tests are synthetic."""

import random
import zlib
from itertools import islice, product

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.llm import corpora
from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
)
from tickloom.llm import jobs, toxicity
from tickloom.llm.lexicon import Lexicon, Matcher, fold
from tickloom.llm.toxicity import ToxicityModel

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 0.8, "clown": 0.5, "go away": 0.3, "ass": 0.6},
    ["clown fish"],
)


def labels_table(rows) -> pa.Table:
    column_types = {"doc_id": pa.int64(), "toxic": pa.int32(), "text": pa.string()}
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def generate_unseen_words(n_words) -> list[str]:
    """Return distinct words that `generate_prose` never emits and `fold` leaves unchanged."""
    return [
        "".join(letters) for letters in islice(product("bfjqwxyz", repeat=4), n_words)
    ]


def train(spark, toxic, clean, **options) -> ToxicityModel:
    labels = labels_table((n, int(n < len(toxic))) for n in range(len(toxic + clean)))
    docs_df = create_docs_df(spark, enumerate(toxic + clean))
    return ToxicityModel.train(docs_df, spark.createDataFrame(labels), **options)


@pytest.mark.parametrize(
    "text, hits",
    [
        ("You IDIOTS, go\n away!", {1: 1.0, 2: 0.3}),
        ("1d10t 1o$er id!ot a$$ loser$$$", {0: 1.0, 1: 0.8, 2: 1.0, 3: 0.6, 4: 0.8}),
        ("іdіоt ｌｏｓｅｒ clo​wn", {0: 1.0, 1: 0.8, 2: 0.5}),
        ("a clown fish and a clown", {5: 0.5}),
        ("closer to class 455, go far away", {}),
        ("", {}),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings(text, hits):
    assert Matcher(LEXICON).hits(fold(text)) == hits


def test_same_insults_score_lower_in_longer_text(spark):
    texts = [
        None,
        "",
        *(f"idiot loser {generate_prose(1, n)}" for n in (5_000, 500, 5)),
    ]
    scored_df = create_docs_df(spark, enumerate(texts)).select(
        "doc_id", ToxicityModel(LEXICON).score(col("text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert 0 < scores[0] == scores[1] < scores[2] < scores[3] < 0.3 < scores[4] < 1


def test_terms_and_exceptions_are_learned(spark):
    phrases = ["you gork, you gork"] * 30 + ["fresh gork salad"] * 4 + [""] * 150
    docs_df = create_docs_df(
        spark,
        [
            (n, f"{generate_prose(n, 30)} {phrase} {generate_prose(-n, 9)}")
            for n, phrase in enumerate(phrases)
        ],
    )
    labels_df = spark.createDataFrame(
        labels_table((n, int(n < 30)) for n in range(len(phrases)))
    )
    model = ToxicityModel.train(docs_df, labels_df)
    assert "gork" in model.lexicon.terms and "gork saiad" in model.lexicon.exceptions
    unseen_df = spark.createDataFrame(
        [("Y0U G0RK, you gоrk",), ("one gork salad",)], ["text"]
    )
    assert [
        score >= 0.3
        for (score,) in unseen_df.select(model.score(unseen_df.text)).collect()
    ] == [True, False]


def test_large_lexicon_retains_all_terms_and_exceptions(spark):
    insults = generate_unseen_words(2_100)
    permutations = [random.Random(n).sample(insults, len(insults)) for n in range(13)]
    toxic = [" ".join(words) for words in permutations[:10]]
    clean = [
        " soup ".join([*words, generate_prose(-n, 2_000)])
        for n, words in enumerate(permutations[10:])
    ]
    lexicon = train(
        spark, toxic, clean + [generate_prose(n, 20) for n in range(3, 150)]
    ).lexicon
    assert set(insults) <= set(lexicon.terms)
    assert {f"{insult} soup" for insult in insults} <= set(lexicon.exceptions)


def test_near_duplicate_cluster_counts_each_distinct_word_once(spark):
    cluster_words = generate_unseen_words(1_500)
    near_duplicates = [
        " ".join(cluster_words[:n] + cluster_words[n + 1 :] + ["gork"] * (n == 77))
        for n in range(150)
    ]
    toxic = [f"{generate_prose(n, 30)} gork" for n in range(30)]
    terms = train(
        spark, toxic + near_duplicates, [generate_prose(n, 30) for n in range(30, 400)]
    ).lexicon.terms
    assert terms.keys().isdisjoint(cluster_words)
    assert terms["gork"] == pytest.approx(31 / 33)


def test_deduplication_does_not_shuffle_by_text(spark, monkeypatch, capsys):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    train(spark, ["you gork"] * 2, [generate_prose(n % 5, 30) for n in range(8)])
    plans = capsys.readouterr().out
    assert "hashpartitioning(" in plans and "hashpartitioning(text#" not in plans


def test_duplicates_count_once_and_toxic_label_takes_precedence(spark):
    toxic = ["", *(f"{generate_prose(n, 30)} gork" for n in range(20))]
    clean = [" ", toxic[1].upper(), *(generate_prose(n, 30) for n in range(20, 120))]
    texts = [*clean, *toxic[:5], *clean[:9], None, *toxic, toxic[7]]
    first_toxic_id = len(texts) - len(toxic) - 1
    docs_df = create_docs_df(
        spark, [*enumerate(texts), (3, clean[3]), (3, clean[4]), (None, "no gork")]
    )
    labels = labels_table(
        [*((n, int(n >= first_toxic_id)) for n in range(len(texts))), (None, 0)]
    )
    model = ToxicityModel.train(docs_df, spark.createDataFrame(labels))
    assert "gork" in model.lexicon.terms and model == train(spark, toxic, clean)


def test_clean_duplicates_of_toxic_texts_do_not_form_negative_class(spark):
    assert train(spark, ["you gork", ""], ["you gork", None]) == ToxicityModel(
        Lexicon({})
    )


def test_stem_counts_sum_word_counts_capped_at_four_per_text(spark, monkeypatch):
    stem_variants = " ".join(f"sn𐐨rf{letter}" for letter in "abcdef")
    labeled_texts = [(f"gorks gorky gorks {stem_variants}", True)] * 10 + [
        ("gork sn𐐨rk", False),
        ("", False),
    ]
    rows = [(*example, None) for example in labeled_texts] + [
        ("gorkish", True, 1),
        ("gorkier gorkos", True, 1),
    ]
    examples_df = spark.createDataFrame(rows, "text string, toxic boolean, crowd long")
    count_dfs = []
    map_in_arrow = type(examples_df).mapInArrow

    def capture_map_in_arrow(*args):
        count_dfs.append(map_in_arrow(*args))
        return count_dfs[-1]

    monkeypatch.setattr(type(examples_df), "mapInArrow", capture_map_in_arrow)
    terms = dict(toxicity._learn_terms(examples_df, base_rate=0.25).collect())
    expected_counts = {
        "gorks": (10, 0),
        "gork*": (22, 1),
        "sn𐐨r*": (40, 1),
        "sn𐐨rfa*": (10, 0),
    }
    for term, (n_toxic, n_clean) in expected_counts.items():
        assert terms[term] == pytest.approx(
            (n_toxic - n_clean / 3) / (n_toxic + n_clean + 2)
        )

    emitted_phrases = {
        row["phrase"]
        for count_df in count_dfs
        for row in count_df.filter("crowd IS NULL").collect()
    }
    assert {phrase for phrase in emitted_phrases if phrase.endswith("*")} == {
        "sn𐐨r*",
        "sn𐐨rf*",
    }


def test_join_fallback_for_oversized_lexicon_matches_automaton_scores(spark):
    toxic = [
        f"{generate_prose(n, 30)} you gork, snärf{suffix}"
        for n, suffix in enumerate(generate_unseen_words(30))
    ]
    clean = [
        generate_prose(n, 30) + " fresh gork salad" * (n < 34) for n in range(30, 180)
    ]
    unseen = [
        "G0RK",
        "gork salad",
        "fresh gork",
        "you gorkish snärfer, you gork salad gork",
    ]
    docs_df = create_docs_df(
        spark, [*edge_case_rows(), *enumerate(toxic + unseen), *[(None, toxic[0])] * 2]
    )
    automaton_model = train(spark, toxic, clean)
    join_model = train(spark, toxic, clean, max_automaton_bytes=0)
    assert "gork saiad" in automaton_model.lexicon.exceptions and not isinstance(
        join_model.lexicon, Lexicon
    )

    def collect_scores(model):
        return [
            row["score"]
            for row in model.with_scores(docs_df).orderBy("doc_id", "text").collect()
        ]

    assert collect_scores(join_model) == pytest.approx(collect_scores(automaton_model))


def test_held_out_f1_score_meets_threshold(spark, sample):
    scored_df = jobs.toxicity_scores(spark, sample).filter("held_out")
    confusion = collect_multiset(
        scored_df.join(jobs.read_table(spark, sample, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows = edge_case_rows() + [
        (n, generate_prose(n, 30) + " gork" * (n % 3 == 0)) for n in range(90)
    ]

    def collect_scores(flip_labels):
        held_out_mask = (zlib.crc32(str(n).encode()) % 4 == 2 for n in range(90))
        labels = [
            (n, int((n % 3 == 0) != (flip_labels and is_held_out)))
            for n, is_held_out in enumerate(held_out_mask)
        ]
        labels += [
            (None, 1),
            (9001, 0),
            (9002, None),
            (9010, 0),
            (9010, 0),
            (77_777, 1),
        ]
        tables = {"documents": corpora.table(rows), "labels": labels_table(labels)}
        return collect_multiset(
            jobs.toxicity_scores(
                spark, corpora.write(tmp_path_factory.mktemp("corpus"), **tables)
            )
        )

    scores = collect_scores(flip_labels=False)
    assert scores.total() == len(rows) and scores == collect_scores(flip_labels=True)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no texts", "texts"]
)
def test_predicts_non_toxic_without_labels(spark, tmp_path, rows):
    corpus = corpora.write(
        tmp_path, documents=corpora.table(rows), labels=labels_table([])
    )
    assert [
        row["predicted"] for row in jobs.toxicity_scores(spark, corpus).collect()
    ] == [0] * len(rows)
