import pyarrow.parquet as pq

from tests.llm import corpora
from tickloom.llm.__main__ import main


def test_runs_job_by_name_and_writes_output(spark, tmp_path):
    rows = [(1, "a line of some length"), (2, "a line of some length\nand another")]
    corpus = corpora.write(tmp_path, documents=corpora.table(rows))
    main(["line_dedup", "--corpus", corpus, "--output", f"{corpus}/report"])
    assert pq.read_table(f"{corpus}/report").sort_by("doc_id")[
        "n_dropped"
    ].to_pylist() == [0, 1]
