"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from tickloom.functions.columns import bind
from tickloom.llm.documents import select_texts

# Character classes used in keys and identifiers.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(CHAR_CLASSES)

# Interpolation weight of the class-level model in each transition probability. It prevents words
# in languages missing from the training samples from scoring as random.
CLASS_SHARE = 0.3

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHAR_CLASSES for char in char_class
}
_ASCII_SIZE = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Bigram log ratios: ln P(second | first, random) - ln P(second | first, ordinary)."""

    log_ratios: Mapping[str, float]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit both Markov chains to rows of `sample` (string) and `is_random` (boolean).

        Rows containing nulls and characters outside the alphabet are ignored. Only the transition
        counts are collected to the driver, and their number is bounded by the alphabet.
        """
        bigrams = regexp_extract_all("sample", lit(f"(?=([{ALPHABET}]{{2}}))"), 1)
        labelled = samples.filter(col("is_random").isNotNull())
        transitions = labelled.select("is_random", explode(bigrams).alias("pair"))
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            transitions.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        p_random = _transition_probabilities(counts[True])
        p_ordinary = _transition_probabilities(counts[False])
        return cls(
            {
                bigram: math.log(p_random[bigram] / p_ordinary[bigram])
                for bigram in p_random
            }
        )

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition of `token`; positive means random."""
        ratios = [
            self.log_ratios.get(chr(first) + chr(second), 0)
            for first in range(_ASCII_SIZE)
            for second in range(_ASCII_SIZE)
        ]
        lookup_table = from_json(lit(json.dumps(ratios)), "array<double>")
        char_codes = transform(
            split(token, ""), lambda c: least(F.ascii(c), lit(_ASCII_SIZE - 1))
        )

        def mean_log_ratio(codes: Column) -> Column:
            bigram_ids = transform(
                codes, lambda code, i: get(codes, i - 1) * _ASCII_SIZE + code
            )
            total = aggregate(
                array_compact(bigram_ids),
                lit(0.0),
                lambda acc, i: acc + lookup_table[i],
            )
            return total / greatest(size(codes) - 1, lit(1))

        return bind(char_codes, mean_log_ratio)


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate labelled samples from at most `max_documents` texts of an unlabelled corpus.

    Each group of three consecutive words yields one identifier in a common naming style and, from
    its digest, one random string in a common key encoding. Texts are sampled by hash, so the result
    does not depend on partitioning.
    """
    fraction = 2 * max_documents / max(docs.count(), 1)
    sample_key = pmod(xxhash64("doc_id", "text_hash"), lit(1 << 52)) / (1 << 52)
    sampled = (
        select_texts(docs)
        .filter(sample_key < fraction)
        .orderBy(sample_key)
        .limit(max_documents)
    )
    triples = regexp_extract_all(
        "text", lit("[A-Za-z]+(?:[^A-Za-z]+[A-Za-z]+){0,2}"), 0
    )
    phrases = sampled.select(explode(triples).alias("phrase")).select(
        regexp_replace(lower("phrase"), "[^a-z]+", " ").alias("phrase")
    )
    phrase = col("phrase")
    sample_structs = (
        struct(
            array(*variants)[pmod(F.hash(phrase), lit(len(variants)))].alias("sample"),
            lit(is_random).alias("is_random"),
        )
        for variants, is_random in (
            (_identifier_variants(phrase), False),
            (_keys(phrase), True),
        )
    )
    return phrases.distinct().select(inline(array(*sample_structs)))


def _identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    numeric_suffix = pmod(xxhash64(phrase), lit(100)).cast("string")
    return [
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        join_words(concat_ws(" ", phrase, numeric_suffix), "_"),
    ]


def _keys(phrase: Column) -> list[Column]:
    hexadecimal = md5(phrase)
    base64 = F.base64(substring(unhex(sha2(phrase, 256)), 1, 30))
    alphanumeric = translate(base64, "+/", "")
    return [
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]


def _transition_probabilities(bigram_counts: Counter) -> dict[str, float]:
    """Return P(second | first) for every bigram over the alphabet, with add-one smoothing."""
    smoothed = {a + b: bigram_counts[a + b] + 1 for a in ALPHABET for b in ALPHABET}
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (first, second), count in smoothed.items():
        char_totals[first] += count
        class_totals[_CHAR_TO_CLASS[first]] += count
        class_pair_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count

    def probability(first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        p_class = class_pair_counts[source, target] / class_totals[source] / len(target)
        p_char = smoothed[first + second] / char_totals[first]
        return CLASS_SHARE * p_class + (1 - CLASS_SHARE) * p_char

    return {bigram: probability(*bigram) for bigram in smoothed}
