import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    collect_multiset,
    create_docs_df,
    edge_case_rows,
    generate_prose,
    sha256,
)

# Synthetic test data.
QUESTION = "If {} buys {} apples at the market and eats {} of them, how many apples are left over?"
FOOTER = "Printed on recycled paper."


def generate_line(seed: int) -> str:
    return generate_prose(seed, 200).replace("\n", " ")


def write_corpus(output_dir, rows) -> str:
    benchmark = pa.table({"item_id": [1], "text": [QUESTION.format("Tom", 5, 2)]})
    return corpora.write(output_dir, documents=corpora.table(rows), benchmark=benchmark)


def test_drops_low_quality_duplicate_and_contaminated_documents(spark, tmp_path):
    clean_rows = [(n, generate_line(n)) for n in range(30)]
    rows_to_drop = [
        (100, generate_line(100).replace(" ", "### ")),
        (101, generate_line(1)),
        (102, generate_line(2) + " With a new ending."),
        (103, f"{generate_line(103)} {QUESTION.format('Ida', 12, 'three')}"),
    ]
    rows = (
        [(n, f"{text}\n{FOOTER}") for n, text in clean_rows]
        + rows_to_drop
        + edge_case_rows()
    )
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))

    retained_rows = [
        (0, rows[0][1]),
        *clean_rows[1:],
        (9007, generate_prose(901, 40_000)),
        (9011, generate_prose(902, 40)),
    ]
    retained_rows += [
        (9010, generate_prose(900, 60)),
        (None, generate_prose(900, 60)),
        (-5, generate_prose(903, 30)),
    ]
    expected = {(doc_id, sha256(text)): 1 for doc_id, text in retained_rows}
    assert collect_multiset(tokens_df.select("doc_id", "decoded_sha256")) == expected


def test_dedup_lines_preserves_schema_and_updates_n_chars(spark):
    docs = create_docs_df(
        spark, [(1, FOOTER, "en", "a"), (2, f"héllo\n{FOOTER}", "fr", None)]
    )
    deduped_df = corpus_pipeline.dedup_lines(
        spark, docs.withColumnRenamed("key", "n_dropped"), ""
    )
    assert deduped_df.dtypes == docs.withColumnRenamed("key", "n_dropped").dtypes
    assert collect_multiset(
        deduped_df.select("text", "lang", "n_chars", "n_dropped")
    ) == {
        (FOOTER, "en", len(FOOTER), "extra"): 1,
        ("héllo", "fr", 5, "extra"): 1,
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, tmp_path, name, stage):
    docs = create_docs_df(spark, [])
    actual_df = stage(spark, docs, write_corpus(tmp_path, []))
    assert actual_df.isEmpty()
    assert name == "byte_bpe" or actual_df.dtypes == docs.dtypes
