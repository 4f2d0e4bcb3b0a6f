"""Predefined jobs that apply one operator to a whole corpus and report on every row.

A corpus is a folder with `documents`, `pages`, `benchmark` and `labels` tables, each stored as
`<name>.parquet`. Reports contain digests instead of texts, so that two runs or two copies of a
corpus can be compared cheaply. Call the operators directly to get the texts.
"""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tickloom.llm import bpe, web_archives
from tickloom.llm.context_tree import code_lengths
from tickloom.llm.decontamination import flag_contaminated
from tickloom.llm.documents import DOCUMENT_KEY
from tickloom.llm.jaccard import near_duplicate_groups
from tickloom.llm.line_dedup import drop_repeated_lines
from tickloom.llm.quality import evaluate_quality
from tickloom.llm.randomness import RandomnessModel, generate_training_samples
from tickloom.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from tickloom.llm.shingles import ShingleSimilarity
from tickloom.llm.suffix_dedup import remove_repeated_passages
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.unigrams import unigram_scores
from tickloom.operators.joins import null_safe_join_condition
from tickloom.sources.storage import new_temp_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# The executor and its Python workers hold several copies of each batch, which is 64 MB by default.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size suitable for long texts, unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table, first setting the session's Arrow batch size if it is unset."""
    use_small_batches(spark)
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def load_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the public 50k byte-level vocabulary from `folder`, defaulting to `$TOKENIZER_DIR`."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(os.path.join(folder, VOCABULARY_FILE))


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate lines across documents, reporting line counts and a digest of what remains."""
    deduplicated = drop_repeated_lines(read_table(spark, corpus, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archive_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to web archives, then read them back and report on each record."""
    folder = new_temp_path(spark, "archives")
    web_archives.write_archives(read_table(spark, corpus, "pages"), folder)
    locations = web_archives.locate_records(web_archives.list_archives(spark, folder))
    return web_archives.read_records(locations).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality metrics and which are outliers for its language and source."""
    return evaluate_quality(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def token_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's token count and digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, corpus, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Report secrets per document as `kind:start:end`, with counts and a digest for known patterns.

    A span covers the whole match, so for an assignment it runs from the name to the value's end.
    """
    docs = read_table(spark, corpus, "documents")
    model = RandomnessModel.train(generate_training_samples(docs))
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's near-duplicate group, at 0.9 Jaccard similarity on word trigrams."""
    similarity = ShingleSimilarity(width=3, threshold=Fraction(9, 10))
    groups = near_duplicate_groups(read_table(spark, corpus, "documents"), similarity)
    return groups.select("doc_id", "n_shingles", "component_id")


def passage_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document.

    Report how much was removed from each document and a digest of what remains.
    """
    return remove_repeated_passages(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Per document, whether it contains benchmark items, as they are or with other parameters."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        "coverage",
        "reparameterised",
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's log10 probability under unigram and context tree models.

    Both are trained on 80% of the documents, so scores for the held-out rest are out of sample.
    """
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(1, of=5)
    word_scores = unigram_scores(docs, ~held_out)
    tree_scores = code_lengths(docs, ~held_out).dropDuplicates(DOCUMENT_KEY)
    scored = word_scores.join(
        tree_scores, null_safe_join_condition(word_scores, tree_scores, DOCUMENT_KEY)
    ).drop(tree_scores["doc_id"])
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 75% of the labels."""
    docs = read_table(spark, corpus, "documents")
    held_out = _in_fold(2, of=4)
    model = ToxicityModel.train(
        docs, read_table(spark, corpus, "labels").filter(~held_out)
    )
    scored = model.with_scores(docs).select(
        "doc_id", held_out.alias("held_out"), "score"
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically, by the CRC32 of `doc_id`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
