from tests.llm import corpora
from tests.llm.corpora import collect_multiset, create_docs_df, edge_case_rows
from tickloom.llm import jobs, reference_sql
from tickloom.llm.line_dedup import drop_repeated_lines

FOOTER = "All rights reserved"


def run_line_dedup(spark, rows, **options):
    deduped_df = drop_repeated_lines(create_docs_df(spark, rows), **options)
    return sorted(
        map(
            tuple, deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
        )
    )


def test_sample_matches_reference_sql(spark, sample):
    expected = corpora.run_sql(sample, "documents", reference_sql.LINE_DEDUP)
    assert collect_multiset(jobs.line_dedup(spark, sample)) == expected


def test_edge_cases_and_hot_key_match_reference_sql(spark, tmp_path):
    rows = edge_case_rows() + [
        (n, f"own line number {n}\n{FOOTER}") for n in range(300)
    ]
    corpus = corpora.write(tmp_path, documents=corpora.table(rows))
    expected = corpora.run_sql(corpus, "documents", reference_sql.LINE_DEDUP)
    assert collect_multiset(jobs.line_dedup(spark, corpus)) == expected


def test_normalizes_only_ascii_case_and_surrounding_whitespace(spark):
    first_text = f"{FOOTER}\n{FOOTER}\nnine char\nécole élève"
    second_text = (
        f"\t{FOOTER.upper()} \r\nnine char\nÉCOLE ÉLÈVE\nAll  rights reserved\n"
    )
    assert run_line_dedup(spark, [(1, first_text), (2, second_text), (3, FOOTER)]) == [
        (1, first_text, 4, 0),
        (2, "nine char\nÉCOLE ÉLÈVE\nAll  rights reserved\n", 5, 1),
        (3, "", 1, 1),
    ]


def test_threshold_counts_documents_not_lines(spark):
    rows = [
        (1, f"{FOOTER}\nin two documents"),
        (2, "in two documents\n" * 3 + FOOTER),
        (3, FOOTER),
    ]
    assert [row[3] for row in run_line_dedup(spark, rows, min_documents=3)] == [0, 1, 1]


def test_other_columns_pass_through(spark):
    docs = create_docs_df(spark, [(1, FOOTER), (2, FOOTER)])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {row["dropped"] for row in deduped_df.collect()} == {"extra"}


def test_empty_input_returns_empty_output(spark):
    assert run_line_dedup(spark, []) == []
