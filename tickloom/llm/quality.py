"""Quality filters with adaptive thresholds per language and source.

An outlier in English prose can be normal in German legal text or source code. Each signal is
therefore sketched per group, and a document is rejected if it is far from its group's median. There
is no fixed rejection rate: a clean group loses no documents. Only built-in functions are used, and
evaluation reads each text once without shuffling it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    crc32,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.functions.columns import bind
from tickloom.llm import sketches
from tickloom.llm.columns import split_lines, strip_whitespace, split_words
from tickloom.llm.documents import DOCUMENT_KEY, select_texts, exclude_documents
from tickloom.operators.joins import broadcast_if_small
from tickloom.sources.storage import materialize, release_materialized

GROUP_COLUMNS = ("lang", "source")

# The two base rules, applied to every group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# A group's quantiles are smoothed toward its parent group's, weighted as this many documents.
PRIOR_DOCUMENTS = 50

# Ratios over few words are noisy. At this length, a text gets twice the variance of a long one.
SHORT_TEXT_WORDS = 30


@dataclass(frozen=True)
class Signal:
    """A ratio of two metrics. `least_spread` is a floor on the spread for low-variance groups."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.numerator) / greatest(self.denominator, lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.0125),
    Signal("capitals", "n_capitals", "word_chars", 0.025),
    Signal("non_letters", "n_non_letters", "word_chars", 0.035),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    Signal("stutters", "n_stutters", "n_words", 0.025),
)


def evaluate_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, tolerance: float = 8.0
) -> DataFrame:
    """Return the `compute_text_metrics` columns, `outliers` (signal names) and `kept` per document.

    A document is kept unless it fails a base rule or has an outlier: a signal more than
    `tolerance` spreads from its group's median. `group_cols` are ordered from coarse to fine, and
    null is a valid group value. A null or empty text has no words and fails the base rules.
    Each row is evaluated and counted separately, with or without a `doc_id`.
    """
    metrics = materialize(compute_text_metrics(docs, group_cols))
    signal_sketches = materialize(sketch_signals(metrics))
    thresholds = materialize(compute_thresholds(signal_sketches, len(group_cols)))
    release_materialized(signal_sketches)

    max_deviation = tolerance * sqrt(1 + SHORT_TEXT_WORDS / greatest("n_words", lit(1)))
    flags = (
        when(_deviation(signal) > max_deviation, signal.name) for signal in SIGNALS
    )
    return (
        metrics.join(
            broadcast_if_small(thresholds), to_json("group") == col("group_key"), "left"
        )
        .select(*metrics.columns, array_compact(array(*flags)).alias("outliers"))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def drop_low_quality(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS, tolerance: float = 8.0
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = evaluate_quality(docs, group_cols, tolerance).filter(~col("kept"))
    group_values = (
        col("group")[level].alias(name) for level, name in enumerate(group_cols)
    )
    return exclude_documents(docs, rejected.select(*DOCUMENT_KEY, *group_values))


def compute_text_metrics(
    docs: DataFrame, group_cols: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return each document's `group` as an array, its text metrics and `base_failed`.

    `n_lines` counts non-blank lines and `n_dup_lines` those that duplicate an earlier one.
    `n_repeat_words` counts words in five-word windows that occur more than once, and `n_stutters`
    counts words equal to the previous word.
    """
    group = array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = select_texts(docs, group.alias("group")).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                split_lines(text), lambda line: strip_whitespace(line) != ""
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    metrics = tokenized.select(
        *DOCUMENT_KEY,
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per `group` and `signal` from documents that pass the base rules."""
    values = (
        struct(lit(signal.name).alias("signal"), signal.value().alias("value"))
        for signal in SIGNALS
    )
    signal_values = metrics.filter(~col("base_failed")).select(
        "group", inline(array(*values))
    )
    return sketches.build_sketches(signal_values, ["group", "signal"], "value")


def compute_thresholds(signal_sketches: DataFrame, n_levels: int) -> DataFrame:
    """Return `<signal>_median` and `<signal>_spread` columns per `group_key` (the group as JSON).

    Sketches are rolled up from source to language to corpus. Each level is then smoothed toward
    its parent, so a source with only a few low-quality pages cannot set its own baseline.
    """
    baselines = _signal_baselines(signal_sketches, 0)
    for level in range(1, n_levels + 1):
        parents = baselines.select(
            col("group").alias("parent"),
            "signal",
            struct("median", "spread").alias("wider"),
        )
        weight = col("count") / (col("count") + PRIOR_DOCUMENTS)
        smoothed = (
            (weight * col(name) + (1 - weight) * col("wider")[name]).alias(name)
            for name in ("median", "spread")
        )
        children = _signal_baselines(signal_sketches, level).withColumn(
            "parent", F.slice("group", 1, level - 1)
        )
        baselines = children.join(parents, ["parent", "signal"]).select(
            "group", "signal", *smoothed
        )
    columns = {
        f"{signal.name}_{name}": when(col("signal") == signal.name, col(name))
        for signal in SIGNALS
        for name in ("median", "spread")
    }
    by_group = baselines.groupBy(to_json("group").alias("group_key"))
    return by_group.agg(*(F.max(value).alias(name) for name, value in columns.items()))


def _signal_baselines(signal_sketches: DataFrame, level: int) -> DataFrame:
    """Estimate the median and spread per group and signal at `level`.

    The spread is the distance to the nearer quartile, so one-sided outliers cannot inflate it.
    """
    keys = ["group", "signal"]
    merged = sketches.merge(
        signal_sketches.withColumn("group", F.slice("group", 1, level)), keys
    )
    quartiles = sketches.estimate_quantiles(
        merged, keys, {"low": 0.25, "median": 0.5, "high": 0.75}
    )
    median = col("median")
    return quartiles.withColumn(
        "spread", least(median - col("low"), col("high") - median)
    )


def _deviation(signal: Signal) -> Column:
    delta = signal.value() - col(f"{signal.name}_median")
    spread = greatest(f"{signal.name}_spread", lit(signal.least_spread))
    return (F.abs(delta) if signal.two_sided else delta) / spread


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Hashing rules out most texts and windows; only windows with equal hashes are compared.
    """

    def lookup_window(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("words"), start.alias("at"))

    def count_repeats(hashes: Column) -> Column:
        keys = transform(hashes, lambda window_hash, i: shiftleft(window_hash, 32) + i)
        candidates = _filter_duplicates(keys, lambda key: shiftright(key, 32))
        repeats = _filter_duplicates(
            transform(candidates, lookup_window), lambda window: window["words"]
        )
        n_covered = bind(sort_array(repeats["at"]), _count_covered_words)
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            n_covered
        )

    return bind(
        bind(transform(words, lambda word: crc32(word)), _window_hashes), count_repeats
    )


def _window_hashes(checksums: Column) -> Column:
    def hash_window(first: Column, i: Column) -> Column:
        return sum(
            (shiftleft(checksums[i + n], n) for n in range(1, REPEAT_WINDOW)), first
        )

    n_windows = greatest(size(checksums) - REPEAT_WINDOW + 1, lit(0))
    return transform(F.slice(checksums, 1, n_windows), hash_window)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the `items` whose `key` occurs more than once. It must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
