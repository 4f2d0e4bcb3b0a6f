"""Score toxicity with a weighted lexicon, and train that lexicon on labelled texts.

A text's density is its total term weight per hundred words, which a logistic function maps to a
probability. Training aggregates counts over all labelled rows and keeps every term and exception
with enough support. A lexicon that fits in one automaton is shipped to the tasks, so scoring needs
no shuffle. A larger one stays a DataFrame and is matched with a join, with the same result.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    ln,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from tickloom.llm.arrays import rebatch_by_text_size
from tickloom.llm.columns import text_or_empty
from tickloom.llm.documents import join_findings, unique_column_name
from tickloom.llm.jaccard import near_duplicate_groups
from tickloom.llm.lexicon import WILDCARD, Lexicon, Matcher, fold
from tickloom.llm.lexicon_table import (
    STEM_LENGTHS,
    collect_if_small,
    stems,
    context_phrases,
    build_term_filter,
    sum_term_weights,
)
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize, release_materialized

# Added to every text's word count so that one term cannot dominate a very short text's score.
LENGTH_PRIOR = 100

# A lexicon whose phrases take more bytes than this is matched with a join.
MAX_AUTOMATON_BYTES = 1 << 20

# A text contributes one vote to a stem per distinct word starting with it, up to this cap.
MAX_STEM_VOTES = 4

# A term's minimum likelihood-ratio statistic (G-test against the base rate) and minimum weight.
MIN_EVIDENCE, MIN_WEIGHT = 16.0, 0.4

# A term's context phrase becomes an exception once this many clean texts and no toxic ones have it.
MIN_EXCEPTION_TEXTS = 3

_BLOCK_BYTES = 8 << 20
_DENSITY_DIGITS = 2
_VOTE_COLUMNS = ("n_toxic", "n_clean")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on term density, with an in-memory or DataFrame lexicon."""

    lexicon: Lexicon | DataFrame
    intercept: float = -4.0
    slope: float = 6.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
    ) -> "ToxicityModel":
        """Train on `labels` (`doc_id`, `toxic`), keeping all well-supported terms and exceptions.

        Label rows containing a null are ignored, and conflicting labels resolve to toxic. Exact
        duplicates count once, as do near-duplicates with the same label. Unless both classes are
        present, the lexicon is empty and no text is scored as toxic.
        """
        labelled = materialize(_labelled_texts(docs, labels))
        deduplicated = materialize(_deduplicate_texts(labelled))
        if deduplicated.select("toxic").distinct().count() < 2:
            release_materialized(labelled, deduplicated)
            return cls(Lexicon({}))

        clusters = _cluster_near_duplicates(labelled, deduplicated)
        examples = _build_training_examples(labelled, deduplicated, clusters)
        release_materialized(labelled, deduplicated, clusters)
        sample_key = coalesce("crowd", "doc_id").alias("voter"), "toxic"
        samples = examples.select(*sample_key).distinct()
        base_rate = samples.agg(avg(col("toxic").cast("int"))).first()[0]
        lexicon = _learn_lexicon(examples, base_rate, max_automaton_bytes)

        avg_density = F.round(avg("density"), _DENSITY_DIGITS).alias("density")
        densities = (
            _with_density(examples, lexicon, "density")
            .groupBy(*sample_key)
            .agg(avg_density)
        )
        histogram = densities.groupBy("density", "toxic")
        coefs = _fit_logistic(
            np.array(sorted(histogram.count().collect()), float).reshape(-1, 3)
        )
        release_materialized(examples)
        return cls(lexicon, *coefs)

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability to `docs` as `score`. Supports lexicons of any size."""
        docs_with_density = _with_density(docs, self.lexicon, "score")
        return docs_with_density.withColumn("score", self._probability(col("score")))

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. Null or empty text matches no terms."""
        if not isinstance(self.lexicon, Lexicon):
            raise ValueError(
                "This lexicon is a table and needs a join: use with_scores."
            )
        return self._probability(term_density(text, self.lexicon))

    def _probability(self, densities: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * densities))


def term_density(text: Column, lexicon: Lexicon) -> Column:
    """Return the total term weight per hundred words of `text`, or zero if it is null or empty."""

    @arrow_udf("double")
    def compute_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for batch in batches:
            tokenised = (fold(value.as_py() or "") for value in batch)
            ratios = (
                sum(matcher.hits(words).values()) / (len(words) + LENGTH_PRIOR)
                for words in tokenised
            )
            yield pa.array([100 * ratio for ratio in ratios], pa.float64())

    return compute_density(make_valid_utf8(text))


def _with_density(
    docs: DataFrame, lexicon: Lexicon | DataFrame, output_col: str
) -> DataFrame:
    if isinstance(lexicon, Lexicon):
        return docs.withColumn(output_col, term_density(col("text"), lexicon))
    totals_col = unique_column_name(docs, "found")
    ratio = col(totals_col)["weight"] / (col(totals_col)["n_words"] + LENGTH_PRIOR)
    joined = join_findings(docs, sum_term_weights(docs, lexicon), totals_col)
    return joined.withColumn(output_col, coalesce(100 * ratio, lit(0.0))).drop(
        totals_col
    )


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled `text` with its `toxic` label, `digest` and a new unique `doc_id`."""
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    doc_labels = materialize(
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.join(broadcast_if_small(doc_labels), "doc_id").withColumns(
        {"doc_id": monotonically_increasing_id(), "digest": unhex(sha2("text", 256))}
    )


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return each `digest` with its lowest `doc_id`, `copies` count and whether any is `toxic`."""
    return labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("toxic").alias("toxic"),
    )


def _cluster_near_duplicates(labelled: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each deduplicated `doc_id` that has near-duplicates to its cluster ID, `crowd`."""
    components = materialize(
        near_duplicate_groups(labelled)
        .join(deduplicated, "doc_id", "left_semi")
        .select("doc_id", col("component_id").alias("crowd"))
    )
    near_duplicates = components.filter(col("doc_id") != col("crowd"))
    representatives = near_duplicates.select(
        col("crowd").alias("doc_id"), "crowd"
    ).distinct()
    clusters = materialize(near_duplicates.union(representatives))
    release_materialized(components)
    return clusters


def _build_training_examples(
    labelled: DataFrame, deduplicated: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each distinct `text` with `doc_id`, `toxic` and its cluster ID (`crowd`), if any.

    The lookup table only covers texts with exact or near-duplicates. If its measured size is small
    enough to broadcast, no text is shuffled; otherwise each text is shuffled once, however often
    training reads it.
    """
    duplicate_lookup = materialize(
        deduplicated.join(clusters, "doc_id", "left")
        .filter((col("copies") > 1) | col("crowd").isNotNull())
        .select("digest", "doc_id", "toxic", "crowd")
        .toDF("digest", "original", "any_toxic", "crowd")
    )
    examples = materialize(
        labelled.join(broadcast_if_small(duplicate_lookup), "digest", "left")
        .filter(col("doc_id") == coalesce("original", "doc_id"))
        .select(
            "doc_id", "text", coalesce("any_toxic", "toxic").alias("toxic"), "crowd"
        )
    )
    release_materialized(duplicate_lookup)
    return examples


def _count_votes(
    examples: DataFrame,
    extract_phrases: Callable[[list[str]], Iterable[str]],
    count_unclustered: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Count the votes for each `phrase` by class, as `n_toxic` and `n_clean`.

    Within a class, a near-duplicate cluster contributes the maximum count over its texts.
    `count_unclustered` optionally computes the same counts more cheaply for unclustered texts.
    """
    unclustered = examples.filter("crowd IS NULL")
    clustered = examples.filter("crowd IS NOT NULL")
    unclustered_votes = (
        count_unclustered(unclustered)
        if count_unclustered
        else _count_block_votes(unclustered, extract_phrases)
    )
    max_votes = (F.max(name).alias(name) for name in _VOTE_COLUMNS)
    cluster_votes = (
        _count_block_votes(clustered, extract_phrases)
        .groupBy("crowd", "phrase")
        .agg(*max_votes)
    )
    return _add_up(
        unclustered_votes.select("phrase", *_VOTE_COLUMNS).union(
            cluster_votes.drop("crowd")
        )
    )


def _add_up(votes: DataFrame) -> DataFrame:
    return votes.groupBy("phrase").agg(
        *(F.sum(name).alias(name) for name in _VOTE_COLUMNS)
    )


def _count_block_votes(
    examples: DataFrame,
    extract_phrases: Callable[[list[str]], Iterable[str] | Mapping[str, int]],
) -> DataFrame:
    """Pre-aggregate votes by cluster (`crowd`) and `phrase` within each batch of texts.

    `extract_phrases` returns either a text's phrases or a mapping from phrase to vote count.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
            counts_by_group = defaultdict(Counter)
            group_keys = zip(block["crowd"].to_pylist(), block["toxic"].to_pylist())
            for text, (cluster_id, toxic) in zip(block["text"], group_keys):
                phrases = extract_phrases(fold(text.as_py()))
                counts = counts_by_group[cluster_id, toxic]
                if cluster_id is None:
                    counts.update(phrases)
                else:
                    for phrase, n in Counter(phrases).items():
                        counts[phrase] = max(n, counts.get(phrase, 0))
            for (cluster_id, toxic), counts in counts_by_group.items():
                votes = np.fromiter(counts.values(), np.int64)
                columns = {
                    "crowd": pa.repeat(pa.scalar(cluster_id, pa.int64()), len(votes)),
                    "phrase": pa.array(counts.keys(), pa.string()),
                    "n_toxic": votes * toxic,
                    "n_clean": votes * (not toxic),
                }
                yield pa.record_batch(columns)

    return examples.mapInArrow(
        count_partition, "crowd long, phrase string, n_toxic long, n_clean long"
    )


def _count_word_and_stem_votes(examples: DataFrame) -> DataFrame:
    """Count word and stem votes for unclustered texts. A stem may span several output rows.

    A stem's count is the sum over its words, minus each text's excess over `MAX_STEM_VOTES`. Words
    can therefore be aggregated first, and stems extracted once per corpus rather than per text.
    """
    min_stem_length = min(STEM_LENGTHS)

    def count_words_with_stem_corrections(words: list[str]) -> dict[str, int]:
        votes = dict.fromkeys(words, 1)
        prefix_counts = Counter(word[:min_stem_length] for word in votes)
        stem_counts = Counter(
            stems(
                word
                for word in votes
                if prefix_counts[word[:min_stem_length]] > MAX_STEM_VOTES
            )
        )
        return votes | {
            stem: MAX_STEM_VOTES - n
            for stem, n in stem_counts.items()
            if n > MAX_STEM_VOTES
        }

    phrase = col("phrase")

    def extract_stem(length: int) -> Column:
        has_stem = ~phrase.endswith(WILDCARD) & (F.length(phrase) >= length)
        return when(has_stem, concat(phrase.substr(1, length), lit(WILDCARD)))

    with_stems = explode(array(phrase, *map(extract_stem, STEM_LENGTHS)))
    totals = _add_up(_count_block_votes(examples, count_words_with_stem_corrections))
    return totals.withColumn("phrase", with_stems).filter(phrase.isNotNull())


def _learn_lexicon(
    examples: DataFrame, base_rate: float, max_bytes: int
) -> Lexicon | DataFrame:
    terms = materialize(_learn_terms(examples, base_rate))
    collected_terms = collect_if_small(terms, max_bytes)
    # A false positive from the filter is harmless: its exception would suppress no term.
    find_term_positions = (
        build_term_filter(terms)
        if collected_terms is None
        else Matcher(collected_terms).hits
    )
    entries = materialize(terms.union(_learn_exceptions(examples, find_term_positions)))
    release_materialized(terms)
    lexicon = collect_if_small(entries, max_bytes)
    if lexicon is None:
        return entries
    release_materialized(entries)
    return lexicon


def _learn_terms(examples: DataFrame, base_rate: float) -> DataFrame:
    """Return the terms significantly associated with toxicity, and their weights.

    A weight is the term's smoothed toxic rate, rescaled so that the base rate is 0 and 100% is 1.
    """

    def extract_candidates(words: list[str]) -> list[str]:
        distinct_words = set(words)
        stem_counts = Counter(stems(distinct_words))
        vote_range = range(MAX_STEM_VOTES)
        return [
            *distinct_words,
            *(stem for i in vote_range for stem, n in stem_counts.items() if n > i),
        ]

    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    n_texts = n_toxic + n_clean

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * ln(observed / (n_texts * expected_rate))
        ).otherwise(0)

    g_statistic = g_test_term(n_toxic, base_rate) + g_test_term(n_clean, 1 - base_rate)
    # Two pseudocounts at the base rate shrink the weights of rare terms.
    weight = (n_toxic - base_rate * n_texts) / ((1 - base_rate) * (n_texts + 2))
    return (
        _count_votes(examples, extract_candidates, _count_word_and_stem_votes)
        .filter((g_statistic >= MIN_EVIDENCE) & (weight >= MIN_WEIGHT))
        .select("phrase", weight.alias("weight"))
    )


def _learn_exceptions(
    examples: DataFrame, find_term_positions: Callable[[list[str]], Iterable[int]]
) -> DataFrame:
    def extract_candidates(words: list[str]) -> set[str]:
        return {
            phrase
            for pos in find_term_positions(words)
            for phrase in context_phrases(words, pos)
        }

    return (
        _count_votes(examples, extract_candidates)
        .filter((col("n_toxic") == 0) & (col("n_clean") >= MIN_EXCEPTION_TEXTS))
        .select("phrase", lit(None).cast("double").alias("weight"))
    )


def _fit_logistic(
    histogram: np.ndarray, l2_penalty: float = 0.05, n_iter: int = 50
) -> list[float]:
    """Fit the intercept and slope with Newton's method on rows of (density, label, count)."""
    densities, labels, counts = histogram.T
    features = np.column_stack([np.ones_like(densities), densities])
    coefs = np.zeros(2)
    for _ in range(n_iter):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - l2_penalty * coefs
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return coefs.tolist()
