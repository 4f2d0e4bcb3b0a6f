"""Detect credentials in text using known patterns and token randomness scores.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.columns import bind
from tickloom.llm.columns import prefix_sums, text_or_empty
from tickloom.llm.randomness import ALPHABET, RandomnessModel


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. `group` captures it and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Matches any token long enough to be a key. The randomness model classifies these candidates.
RANDOM_TOKEN_PATTERN = SecretPattern("random", f"[{ALPHABET}]{{16,}}={{0,2}}")

_ALL_PATTERNS = (*KNOWN_PATTERNS, RANDOM_TOKEN_PATTERN)
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, match_start: int>>"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_ratio: float = 0.5,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `secrets` column: an array of (`kind`, `start`, `end`), sorted by start, then kind.

    Offsets are zero-based code points, and `end` is exclusive. Each known pattern yields its
    leftmost non-overlapping matches. A token whose log-likelihood ratio per character exceeds
    `min_ratio` is added as `random`, unless a known secret has the same start and covers it.

    An assignment's span covers its value. With `whole_matches` it starts at the name, such as
    `token` in `token = "..."`; the same secrets are found either way.

    A null or empty text has no secrets. Each row is scanned independently. Other columns pass
    through, but an existing `secrets` column is replaced.
    """
    text = text_or_empty()
    known_spans = (
        _find_spans(
            text,
            rule,
            lambda secret, min_length=rule.min_length: F.length(secret) >= min_length,
        )
        for rule in KNOWN_PATTERNS
    )
    random_spans = _find_spans(
        text, RANDOM_TOKEN_PATTERN, lambda token: model.score(token) > min_ratio
    )
    spans = bind(sort_array(concat(*known_spans, random_spans)), _drop_covered_spans)
    return docs.withColumn(
        "secrets", _format_spans(spans, "match_start" if whole_matches else "start")
    )


def _find_spans(
    text: Column, rule: SecretPattern, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of `rule` matches whose secret satisfies `predicate`.

    Offsets are computed only for texts with at least one such match.
    """
    pattern = lit(rule.pattern)
    rank = lit(_ALL_PATTERNS.index(rule))

    def secret_length(match: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return when(predicate(secret), F.length(secret))

    def locate_matches(matches: Column, lengths: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            length = get(lengths, i)
            match = get(matches, i)
            return when(
                length > 0, struct(end - length, rank, end, end - F.length(match))
            )

        end_deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = array_compact(transform(prefix_sums(end_deltas), build_span)).cast(
            _SPANS_TYPE
        )
        return when(array_max(lengths) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return bind(
        regexp_extract_all(text, pattern, 0),
        lambda matches: bind(
            transform(matches, secret_length),
            lambda lengths: locate_matches(matches, lengths),
        ),
    )


def _drop_covered_spans(ordered: Column) -> Column:
    def should_keep(span: Column, i: Column) -> Column:
        previous = get(ordered, i - 1)
        is_covered = previous["start"].eqNullSafe(span["start"]) & (
            previous["end"] >= span["end"]
        )
        return (span["rank"] < len(KNOWN_PATTERNS)) | ~is_covered

    return F.filter(ordered, should_keep)


def _format_spans(spans: Column, start_field: str) -> Column:
    """Convert `spans` to (`kind`, `start`, `end`), starting at and sorted by `start_field`."""
    kinds = array(*(lit(rule.kind) for rule in _ALL_PATTERNS))
    adjusted_spans = transform(
        spans, lambda span: span.withField("start", span[start_field])
    )
    return transform(
        sort_array(adjusted_spans),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
