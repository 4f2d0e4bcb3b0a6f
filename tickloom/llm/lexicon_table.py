"""Join-based matching for a trained lexicon that is too large for a single automaton.

The lexicon table has a `phrase` and a `weight` per entry. A term is a normalized word or its stem.
An exception has a null weight, and is a single word or a bigram. A Bloom filter of the terms drops
nearly all non-matching words before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, make_valid_utf8, octet_length, xxhash64
from xxhash import xxh64_intdigest

from tickloom.llm.arrays import rebatch_by_text_size
from tickloom.llm.bloom import build_bloom_filter
from tickloom.llm.documents import DOCUMENT_KEY, select_texts
from tickloom.llm.groups import salted_join
from tickloom.llm.lexicon import WILDCARD, Lexicon, fold
from tickloom.sources.storage import materialize, release_materialized

# Word prefixes of these lengths can be terms, in addition to whole words.
STEM_LENGTHS = range(4, 9)

# The seed of Spark's `xxhash64`.
_SEED = 42
_BLOCK_BYTES = 256 << 10
_LOOKUP_SCHEMA = (
    "doc_id long, text_hash long, n_words long, position long, phrase string"
)


def stems(words: Iterable[str]) -> list[str]:
    return [
        word[:n] + WILDCARD for word in words for n in STEM_LENGTHS if len(word) >= n
    ]


def context_phrases(words: list[str], index: int) -> set[str]:
    """Return the possible exception phrases for the word at `index`: the word and its bigrams."""
    return {
        words[index],
        " ".join(words[max(index - 1, 0) : index + 1]),
        " ".join(words[index : index + 2]),
    }


def collect_if_small(entries: DataFrame, max_bytes: int) -> Lexicon | None:
    """Collect `entries` into a `Lexicon`, or return None if the phrases total over `max_bytes`."""
    if (entries.agg(F.sum(octet_length("phrase"))).first()[0] or 0) > max_bytes:
        return None
    rows = entries.collect()
    return Lexicon(
        {phrase: weight for phrase, weight in rows if weight is not None},
        sorted(phrase for phrase, weight in rows if weight is None),
    )


def build_term_filter(
    entries: DataFrame,
) -> Callable[[list[str]], dict[int, list[str]]]:
    """Build a function that maps normalized words to candidate terms, keyed by word index.

    It uses a Bloom filter, so there can be false positives but no false negatives.
    """
    terms = entries.filter(col("weight").isNotNull())
    might_contain = build_bloom_filter(
        terms.select(xxhash64("phrase").alias("key")), "key"
    )

    def find_candidates(words: list[str]) -> dict[int, list[str]]:
        pairs = [(word, term) for word in set(words) for term in (word, *stems([word]))]
        keys = np.fromiter(
            (xxh64_intdigest(term.encode(), _SEED) for _, term in pairs), np.uint64
        )
        candidates = {}
        for word, term in (
            pairs[index] for index in np.flatnonzero(might_contain(keys))
        ):
            candidates.setdefault(word, []).append(term)
        return {
            index: candidates[word]
            for index, word in enumerate(words)
            if word in candidates
        }

    return find_candidates


def sum_term_weights(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Materialize `n_words` and total `weight` per matching document, with `Matcher` semantics."""
    find_candidates = build_term_filter(entries)

    def generate_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            candidates = [
                (row, len(words), position, phrase)
                for row, words in enumerate(map(fold, block["text"].to_pylist()))
                for position, terms in find_candidates(words).items()
                for phrase in context_phrases(words, position).union(terms)
            ]
            if candidates:
                row_indices, *columns = map(pa.array, zip(*candidates))
                names = [*DOCUMENT_KEY, "n_words", "position", "phrase"]
                yield pa.record_batch(
                    [*block.select(DOCUMENT_KEY).take(row_indices).columns, *columns],
                    names,
                )

    sanitized_docs = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    lookups = materialize(sanitized_docs.mapInArrow(generate_lookups, _LOOKUP_SCHEMA))
    weight = col("weight")
    totals = materialize(
        salted_join(lookups, entries, "phrase", DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "n_words", "position")
        .agg(F.max(weight).alias("weight"), bool_or(weight.isNull()).alias("excused"))
        .filter(~col("excused"))
        .groupBy(*DOCUMENT_KEY, "n_words")
        # Sum as decimals so that the result does not depend on row order.
        .agg(F.sum(weight.cast("decimal(20, 18)")).cast("double").alias("weight"))
    )
    release_materialized(lookups)
    return totals
