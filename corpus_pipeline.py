"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes (spark, docs, corpus), where `corpus` is the directory containing the tables, and
processes the full output of the previous stage. All but the last preserve the input columns. See
each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, struct

from tickloom.llm import bpe
from tickloom.llm.columns import strip_whitespace
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.jobs import load_vocabulary, read_table, use_small_batches
from tickloom.llm.line_dedup import drop_repeated_lines
from tickloom.llm.quality import drop_low_quality
from tickloom.sources.storage import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that fail the quality thresholds for their language and source."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Remove lines seen in an earlier document, and drop documents left blank as a result."""
    input_struct = struct("*").withField("text", lit("")).alias("given")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", input_struct))
    is_emptied = (col("n_dropped") > 0) & (strip_whitespace(col("text")) == "")
    output_struct = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        output_struct = output_struct.withField("n_chars", length("text").cast("long"))
    return (
        deduped_df.filter(~is_emptied)
        .select(output_struct.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, corpus, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """BPE-encode each text. `decoded_sha256` lets consumers verify tokens against the source."""
    use_small_batches(spark)
    tokens_df = bpe.encode_and_decode(docs, load_vocabulary())
    return tokens_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Clean and tokenize the corpus, materializing each stage as Parquet on shared storage."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_table(spark, corpus, "documents"), corpus)
    )
    for _, stage in remaining_stages:
        previous_df = docs
        docs = materialize(stage(spark, docs, corpus))
        release_materialized(previous_df)
    return docs
