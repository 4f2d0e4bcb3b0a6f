"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "text_hash line position key salt row group words count dropped site score a.b".split()

_SYLLABLES = "ta re mo ni ka lu se do vi pa gé chü ño".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences, a few per line. Different seeds share no passages."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not parts or parts[-1] != " "
        parts += [
            word.title() if starts_sentence else word,
            *rng.choices([" ", ". ", ".\n"], [27, 2, 1]),
        ]
    return "".join(parts).strip()


def edge_case_rows() -> list[Row]:
    """Return null, empty, blank, short, Unicode and long texts; duplicate rows/IDs; null IDs."""
    duplicate_text = generate_prose(900, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "one"),
        (9005, "ONE\n"),
        (
            9006,
            "nul\0byte ÉCOLE\xa0İ 😀😀 漢字かな\x1c\x85 é   it's 1,234.5  \n\n  end ",
        ),
        (9007, generate_prose(901, 40_000)),
        (9008, "a" * 3_000),
        (9009, "a" * 70 + "\0" * 70),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, duplicate_text),
        (9011, generate_prose(902, 40)),
        (None, duplicate_text),
        (None, None),
        (-5, generate_prose(903, 30)),
        (2**62, generate_prose(903, 30)),
    ]


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from (doc_id, text[, lang, source]), adding conflicting columns."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    docs = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    docs = docs.append_column("n_chars", pa.array([0] * len(docs), pa.int64()))
    for column_name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(
            column_name, pa.array(["extra"] * len(docs), pa.string())
        )
    return docs


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(3)


def write(output_dir: Path, **tables: pa.Table) -> str:
    for table_name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def run_sql(corpus: str, table_name: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/{table_name}.parquet").create_view(
            table_name
        )
        return Counter(connection.sql(query).fetchall())


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
