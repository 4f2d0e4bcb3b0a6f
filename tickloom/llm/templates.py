"""Normalise texts into templates by replacing numbers, units and names with typed slots."""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    window_hashes,
)

# Token types. A slot's type is also its placeholder value in a template.
LITERAL, NUMBER, UNIT, NAME = range(4)

# A window with fewer literal tokens, such as a row of numbers, is too generic to be a template.
MIN_LITERALS = 2

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion. Plurals in -s are generated.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro yen rupee degree percent
""".split()
UNIT_SYMBOLS = (
    "mm cm km ft inches feet mg kg lb lbs oz ml mph kph % ° $ € £ ¥ ₹".split()
)

# Character classes. Each `_SIGN` character is a separate token.
_SEPARATOR, _LETTER, _DIGIT, _SIGN = range(4)
_CODE_POINTS = 0x20000


class Windows(NamedTuple):
    """Token windows (n-grams) from the templates of a batch of texts."""

    hashes: np.ndarray
    # Per window: the row index of its text, its starting token position and the text's token count.
    rows: np.ndarray
    positions: np.ndarray
    n_words: np.ndarray
    # Per token of each window: the hash of the slot value, or zero for a literal.
    slots: np.ndarray


class Canonicaliser:
    """Tokenises texts, ignoring case, punctuation and whitespace, and detects their slots.

    Any capitalised word may be a name. A window with names is also emitted with the names as
    literals, so that duplicates with different casing still match. If that variant still has too
    few literals, all its tokens are treated as literals, as are those of a text shorter than a
    window.
    """

    def __init__(self, width: int):
        self.width = width
        characters = list(map(chr, range(_CODE_POINTS)))
        self._classes = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self._capitals = np.array([character.istitle() for character in characters])
        self._folded = np.array(
            [ord(character.casefold()[0]) for character in characters], np.uint32
        )

        units = [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS), *UNIT_SYMBOLS]
        hashes = self._split([*NUMBER_WORDS, *units])[0]
        token_types = np.repeat([NUMBER, UNIT], [len(NUMBER_WORDS), len(units)]).astype(
            np.uint8
        )
        self._listed = np.sort(hashes)
        self._listed_kinds = token_types[np.argsort(hashes)]
        self._maybe_listed = np.zeros(1 << 16, bool)
        self._maybe_listed[hashes.astype(np.uint16)] = True

    def windows(
        self, texts: Sequence[str], hash_filter=None, short_widths: Collection[int] = ()
    ) -> Iterator[Windows]:
        """Yield the windows of both template variants, followed by the all-literal windows.

        The latter include each text shorter than a window in full, and all windows of
        `short_widths`. `hash_filter`, if given, takes an array of window hashes and selects the
        ones to keep.
        """
        token_hashes, first_chars, offsets = self._split(texts)
        token_types = self._kinds(token_hashes, first_chars)
        lengths = np.diff(offsets)

        def select_windows(
            hashes: np.ndarray, mask: np.ndarray, variant: np.ndarray, width: int
        ) -> Windows:
            starts = np.flatnonzero(mask)
            if hash_filter:
                starts = starts[hash_filter(hashes[starts])]
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[rows + 1]
            starts, rows = starts[in_bounds], rows[in_bounds]
            token_indices = starts[:, None] + np.arange(width)
            slots = token_hashes[token_indices] * (variant[token_indices] != LITERAL)
            return Windows(
                hashes[starts], rows, starts - offsets[rows], lengths[rows], slots
            )

        prev_hashes = None
        for variant in (token_types, token_types * (token_types != NAME)):
            hashes = window_hashes(
                np.where(variant == LITERAL, token_hashes, variant), self.width
            )
            n_literals = lengths_to_offsets(variant == LITERAL)
            has_min_literals = (
                n_literals[self.width :] - n_literals[: len(hashes)] >= MIN_LITERALS
            )
            mask = (
                has_min_literals
                if prev_hashes is None
                else has_min_literals & (hashes != prev_hashes)
            )
            prev_hashes = hashes
            yield select_windows(hashes, mask, variant, self.width)

        literal_variant = np.full_like(token_types, LITERAL)
        if not has_min_literals.all():
            yield select_windows(
                window_hashes(token_hashes, self.width),
                ~has_min_literals,
                literal_variant,
                self.width,
            )
        for width in range(1, self.width):
            if width in short_widths or width in lengths:
                hashes = window_hashes(token_hashes, width)
                mask = np.full(len(hashes), width in short_widths)
                mask[offsets[:-1][lengths == width]] = True
                yield select_windows(hashes, mask, literal_variant, width)

    def _split(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's hash and first character, and the token offsets of each text."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        classes = self._classes.take(code_points, mode="clip")
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        classes[between_digits[np.isin(code_points[between_digits], list(b".,/"))]] = (
            _DIGIT
        )

        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _SIGN)) + 1
        )
        start_indices = np.flatnonzero(classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        # Compute each token's polynomial hash from one prefix sum, rebased to the token's start.
        powers = np.cumprod(np.full(len(code_points), GOLDEN_RATIO_64))
        prefix_sums = np.cumsum(powers * self._folded.take(code_points, mode="clip"))
        inverse_powers = powers[len(code_points) - starts] * np.uint64(
            pow(int(GOLDEN_RATIO_64), -len(code_points), 1 << 64)
        )
        hashes = mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return hashes, code_points[starts], np.searchsorted(starts, text_starts)

    def _kinds(self, token_hashes: np.ndarray, first_chars: np.ndarray) -> np.ndarray:
        token_types = self._capitals.take(first_chars, mode="clip") * np.uint8(NAME)
        token_types[self._classes.take(first_chars, mode="clip") == _DIGIT] = NUMBER
        candidates = np.flatnonzero(self._maybe_listed[token_hashes.astype(np.uint16)])
        vocab_indices = np.searchsorted(self._listed[:-1], token_hashes[candidates])
        in_vocab = self._listed[vocab_indices] == token_hashes[candidates]
        token_types[candidates[in_vocab]] = self._listed_kinds[vocab_indices[in_vocab]]
        return token_types


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Nd":
        return _DIGIT
    is_ideograph = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    if category == "Sc" or character in "%°" or is_ideograph:
        return _SIGN
    return _LETTER if category[0] in "LM" else _SEPARATOR
