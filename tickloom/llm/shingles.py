"""Shingle sets, their division into segments, and exact comparison within a block of them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    flatten_lists,
    concat_ranges,
    mix64,
    segment_sums,
    window_hashes,
    word_hashes,
)

# The ratio of the largest to the smallest size in a band. Wider bands give small sets needlessly
# many segments; narrower ones put more sets into two bands.
BAND_RATIO = Fraction(7, 5)


class SegmentedSet(NamedTuple):
    """A set cut into the segments of one size band."""

    # The key of each segment's subset. Keys are sums, so deleting a shingle is a subtraction.
    keys: np.ndarray
    # The segment of each shingle.
    segments: np.ndarray
    # One more than the number of shingles in which a partner from this band can differ.
    need: int


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are linked if their sets of `width`-word shingles reach this Jaccard `threshold`."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0 and at most 1."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted, distinct hashes. Fewer words than `width`, if any, are one shingle."""
        words = word_hashes(text)
        if 0 < len(words) < self.width:
            words = np.pad(words, (0, self.width - len(words)))
        hashes = np.sort(window_hashes(words, self.width))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, common, size, other_size):
        """Whether sets of these sizes with `common` shingles link. Takes arrays or columns."""
        union = size + other_size - common
        return common * self.threshold.denominator >= union * self.threshold.numerator

    def divisions(self, shingles: np.ndarray) -> Iterator[SegmentedSet]:
        """The set as cut in its own band, and in the band below if that can hold a partner."""
        size = len(shingles)
        if not size:
            return
        grow, shrink = max(BAND_RATIO, 1 / self.threshold).as_integer_ratio()
        below, top = 0, 1
        while top < size:
            below, top = top, -(-top * grow // shrink)
        yield self._divide(shingles, top)
        if self.links(below, below, size):
            yield self._divide(shingles, below)

    def _divide(self, shingles: np.ndarray, band_top: int) -> SegmentedSet:
        # Spare segments let a set pass over those it shares by chance, such as empty ones.
        n_segments = math.ceil(1.1 * self._need(band_top)) + 1
        segments = ((shingles >> 32) * n_segments >> 32).astype(np.int32)
        sums = segment_sums(
            shingles, np.searchsorted(segments, np.arange(n_segments + 1))
        )
        places = mix64(np.arange(n_segments, dtype=np.uint64) + (band_top << 32))
        return SegmentedSet(
            sums + places, segments, self._need(min(len(shingles), band_top))
        )

    def _need(self, most_common: int) -> int:
        share, whole = self.threshold.as_integer_ratio()
        return most_common * (whole - share) // share + 1


class VerificationBlock:
    """Resident sets under an inverted index, and visiting sets that probe it.

    Rows have `node`, `star`, `shingles`, `lists` and `is_visitor`. Residents are posted on their
    lists and visitors probe theirs. Rows with the same star are known to be connected.
    """

    def __init__(self, rows: pa.Table, similarity: ShingleSimilarity):
        self.similarity = similarity
        self.nodes = rows["node"].to_numpy()
        self.groups = rows["star"].to_numpy().copy()
        self.is_visitor = rows["is_visitor"].to_numpy()

        shingles, self.bounds = flatten_lists(rows["shingles"])
        universe, self.codes = np.unique(shingles, return_inverse=True)
        self.sizes = np.diff(self.bounds)
        self.marks = np.zeros(len(universe), np.int64)

        self.lists, self.list_bounds = flatten_lists(rows["lists"])
        owners = np.repeat(np.arange(len(rows)), np.diff(self.list_bounds))
        posted = np.flatnonzero(~self.is_visitor[owners])
        posted = posted[np.argsort(self.lists[posted])]
        self.index_lists = self.lists[posted]
        self.index_rows = owners[posted]

    def all_links(self) -> Iterator[tuple[int, int]]:
        """Every linked pair of a visitor's row and the row of a resident with a smaller node."""
        for visitor in np.flatnonzero(self.is_visitor):
            yield from (
                (visitor, row)
                for row in self._verified(visitor, self._candidates(visitor))
            )

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Enough links to connect what `all_links` connects. Connected sets are not compared."""
        groups = self.groups
        for visitor in np.flatnonzero(self.is_visitor):
            waiting, at_once = self._candidates(visitor), 8
            while len(waiting := waiting[groups[waiting] != groups[visitor]]):
                for row in self._verified(visitor, waiting[:at_once]):
                    if groups[row] != groups[visitor]:
                        groups[groups == groups[visitor]] = groups[row]
                        yield visitor, row
                waiting, at_once = waiting[at_once:], 4 * at_once

    def _candidates(self, visitor: int) -> np.ndarray:
        probed = self.lists[self.list_bounds[visitor] : self.list_bounds[visitor + 1]]
        first, last = (
            np.searchsorted(self.index_lists, probed, side)
            for side in ("left", "right")
        )
        rows = np.unique(self.index_rows[concat_ranges(first, last - first)])
        size = self.sizes[visitor]
        sizes = self.sizes[rows]
        possible = self.similarity.links(np.minimum(size, sizes), size, sizes)
        return rows[possible & (self.nodes[rows] < self.nodes[visitor])]

    def _verified(self, visitor: int, rows: np.ndarray) -> np.ndarray:
        own = self.codes[self.bounds[visitor] : self.bounds[visitor + 1]]
        sizes = self.sizes[rows]
        self.marks[own] = 1
        marked = self.marks[self.codes[concat_ranges(self.bounds[rows], sizes)]]
        self.marks[own] = 0
        common = np.add.reduceat(marked, np.cumsum(sizes) - sizes)
        return rows[self.similarity.links(common, len(own), sizes)]
