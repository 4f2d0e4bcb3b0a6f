"""Minimizer-based suffix sampling that covers every repeated window.

A byte window's anchor is the start of its minimizer: the seed with the smallest hash, where a seed
is a substring about half the window length (Roberts et al., 2004). Identical windows have anchors
at the same offset, so sorting the anchored suffixes groups all duplicates of each window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_64bit_ints,
    concat_ranges,
    run_offsets,
    mix64,
)

MIN_WINDOW, MAX_WINDOW = 8, 255

# Windows per chunk, sized to keep the working set in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_BITS = np.uint64(2 * _CHUNK_SIZE - 1)


class Sites(NamedTuple):
    """Anchor positions and the number of bytes their windows cover `before` and `after` them."""

    position: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def pack(self) -> np.ndarray:
        return self.position << 16 | self.before << 8 | self.after

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Sites":
        return cls(packed >> 16, packed >> 8 & 0xFF, packed & 0xFF)

    def take(self, indexer: np.ndarray) -> "Sites":
        return Sites(*(values[indexer] for values in self))

    def moved(self, offset: np.ndarray | int) -> "Sites":
        return self._replace(position=self.position + offset)


def seed_length(window_size: int) -> int:
    return max(8, window_size // 16 * 8)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Sites:
    """Find the anchors of all windows in `data` that do not cross a text boundary in `offsets`."""
    crosses_boundary = np.zeros(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    crosses_boundary[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = True
    return Sites.unpack(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *_iter_anchor_chunks(data, crosses_boundary, window_size),
            ]
        )
    )


def fingerprints(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Compute a non-negative hash of the `length` bytes starting at each position."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + words[positions + offset])
    return (hashes >> 1).astype(np.int64)


def _iter_anchor_chunks(
    data: np.ndarray, crosses_boundary: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        minimizers = _find_minimizers(
            data[start : start + _CHUNK_SIZE + window_size - 1], window_size
        )
        minimizers[crosses_boundary[start : start + len(minimizers)]] = -1
        runs = run_offsets(minimizers)
        anchors = minimizers[runs[:-1]]
        sites = Sites(
            anchors + start, anchors - runs[:-1], runs[1:] - 1 + window_size - anchors
        )
        yield sites.pack()[anchors >= 0]


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start position of each window's minimizer, choosing the leftmost on ties."""
    seed_size = seed_length(window_size)
    words = sliding_64bit_ints(data)
    keys = np.zeros(len(data) - seed_size + 1, np.uint64)
    for offset in range(0, seed_size, 8):
        keys ^= words[offset : offset + len(keys)]
        keys *= GOLDEN_RATIO_64
    keys = keys & ~_POSITION_BITS | np.arange(len(keys), dtype=np.uint64)

    seeds_covered = 1
    seeds_per_window = window_size - seed_size + 1
    while seeds_covered < seeds_per_window:
        step = min(seeds_covered, seeds_per_window - seeds_covered)
        keys = np.minimum(keys[:-step], keys[step:])
        seeds_covered = seeds_covered + step
    return (keys & _POSITION_BITS).astype(np.int64)
