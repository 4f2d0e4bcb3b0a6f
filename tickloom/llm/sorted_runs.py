"""Front-coded runs of sorted strings and a k-way merge using an LCP-aware loser tree.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous
string, plus the remaining tail. The merge follows Bingmann, Eberle and Sanders (2017).
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def extract_padded_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract strings as zero-padded rows. `data` must extend `width` bytes past every start."""
    return sliding_window_view(data, width)[starts] * length_mask(lengths, width)


def length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask over padded rows that is true for string bytes and false for padding."""
    return np.arange(width, dtype=np.uint8) < lengths.astype(np.uint8)[:, None]


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return a stable bytewise argsort of rows. Integer columns must be unsigned and big-endian."""
    keys = np.hstack(
        [column.view(np.uint8).reshape(len(column), -1) for column in columns]
    )
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")


def compute_lcp_array(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP of each padded row with the previous row, or zero for the first."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def merge_runs(
    lcps: Sequence[int],
    tails: bytes,
    tail_offsets: Sequence[int],
    run_offsets: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge non-empty runs and return the sorted order of their strings and its LCP array.

    Each tree node stores the loser of its last comparison and that string's LCP with the winner.
    A candidate that shares a longer prefix with the last output than the loser does must be
    smaller, and one that shares a shorter prefix must be greater. Bytes are compared only on a tie,
    and only past that prefix.
    """
    n_runs = len(run_offsets) - 1
    cursors = list(run_offsets[:-1])
    ends = run_offsets[1:]
    heads = [tails[tail_offsets[first] : tail_offsets[first + 1]] for first in cursors]

    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node], loser_lcps[node] = _compare_heads(
            heads, left, right, 0
        )

    order, merged_lcps = [], []
    run, lcp = winners[1], 0
    for _ in range(len(lcps)):
        order.append(cursors[run])
        merged_lcps.append(lcp)
        next_index = cursors[run] = cursors[run] + 1
        if next_index < ends[run]:
            lcp = lcps[next_index]
            tail = tails[tail_offsets[next_index] : tail_offsets[next_index + 1]]
            heads[run] = heads[run][:lcp] + tail
        else:
            lcp = -1  # Sentinel: an exhausted run loses every comparison.
        node = (run + n_runs) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                run, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    run,
                    loser_lcp,
                    lcp,
                )
            elif loser_lcp == lcp >= 0:
                run, losers[node], loser_lcps[node] = _compare_heads(
                    heads, run, losers[node], lcp
                )
            node >>= 1
    return np.array(order), np.array(merged_lcps)


def _compare_heads(
    heads: list[bytes], left: int, right: int, lcp: int
) -> tuple[int, int, int]:
    """Return the winner, the loser and their LCP, given that their first `lcp` bytes are equal."""
    left_tail = heads[left][lcp:]
    right_tail = heads[right][lcp:]
    if left_tail == right_tail:
        return left, right, lcp + len(left_tail)
    for left_byte, right_byte in zip(left_tail, right_tail):
        if left_byte != right_byte:
            break
        lcp += 1
    return (left, right, lcp) if left_tail < right_tail else (right, left, lcp)
