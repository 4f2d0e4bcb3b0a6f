"""Match a weighted lexicon against text that may be obfuscated."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek letters, followed by the Latin letters they resemble in upper or lower case.
HOMOGLYPHS = (
    "авеѕіјкмнорстухԁԛԝ" "αβγεζηικνορτυχω" "ıɡ",
    "abesijkmhopctyxdqw" "abyeznikvoptuxw" "ig",
)

# Leetspeak digits and symbols, followed by the letters they represent.
SUBSTITUTIONS = (
    "01345789@$!",
    "oieastbgasi",
)

# Soft hyphen, zero-width characters, word joiner, byte order mark and stray combining accents.
INVISIBLE_CODE_POINTS = [
    0xAD,
    0x200B,
    0x200C,
    0x200D,
    0x2060,
    0xFEFF,
    *range(0x300, 0x370),
]

# Suffix that makes a term a prefix match.
WILDCARD = "*"

# The digit 1 can represent either i or l, so all three are normalized to i.
_NORMALIZATION_TABLE = {
    **str.maketrans(*HOMOGLYPHS),
    **str.maketrans("l_", "i "),
    **dict.fromkeys(INVISIBLE_CODE_POINTS),
}
_SUBSTITUTION_TABLE = str.maketrans(*SUBSTITUTIONS)
_WORD_PATTERN = re.compile(r"[\w@$]+(?:![\w@$]+)*")


def fold(text: str) -> list[str]:
    """Split `text` into words, normalized so that visually similar words compare equal."""
    normalized = (
        unicodedata.normalize("NFKC", text).casefold().translate(_NORMALIZATION_TABLE)
    )
    return [
        word if word.isalpha() else _decode_leetspeak(word)
        for word in _WORD_PATTERN.findall(normalized)
    ]


def _decode_leetspeak(word: str) -> str:
    """Replace leetspeak characters with letters, but only if the word already contains a letter.

    Three or more trailing dollar signs are stripped as decoration, unless they are the whole word.
    """
    if word.endswith("$$$"):
        word = word.rstrip("$") or word
    return word.translate(_SUBSTITUTION_TABLE) if any(map(str.isalpha, word)) else word


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems such as `insult*`, and exceptions that suppress matches."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()


class Matcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(lexicon.terms.items(), key=lambda term: term[1])
        for phrase, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := fold(phrase):
                key = " ".join(["", *words]) + (
                    "" if phrase.endswith(WILDCARD) else " "
                )
                self._automaton.add_word(key, (len(key), len(words), weight))
        self._automaton.make_automaton()

    def hits(self, words: Sequence[str]) -> dict[int, float]:
        """Map indices of the normalized `words` to the highest weight of a term starting there.

        Terms match whole words only. A match fully covered by exception phrases is suppressed.
        """
        if not len(self._automaton):
            return {}
        line = " ".join(["", *words, ""])
        matches = [
            (end - entry[0] + 1, *entry[1:])
            for end, entry in self._automaton.iter(line)
        ]
        terms, suppressed, index, prev_start = [], set(), 0, 0
        for start, n_words, weight in sorted(matches, key=lambda match: match[0]):
            index, prev_start = index + line.count(" ", prev_start, start), start
            span = range(index, index + n_words)
            if weight is None:
                suppressed.update(span)
            else:
                terms.append((weight, index, span))
        terms.sort(key=lambda term: term[0])
        return {
            index: weight
            for weight, index, span in terms
            if not suppressed.issuperset(span)
        }
