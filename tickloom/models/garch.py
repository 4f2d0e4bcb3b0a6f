"""GARCH(1,1) per symbol: after a return r, the variance v becomes omega + alpha*r^2 + beta*v.

For a fixed beta the variance is linear in omega and alpha, so Fisher scoring finds those two in a
few steps. The search does this from several starting points on a beta grid, then refines the grid.

Each series is packed once into time blocks. The recursion is linear, so each block is computed
from a zero state and then combined with the state carried over from preceding blocks. For each
beta in a grid, returns with nearly equal variance terms are binned into cells, whose number does
not grow with the series length. The search runs on those cells. A final pass scores the best
candidate on the unbinned returns.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickloom.functions.columns import floor_div
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.packing import map_packed, pack
from tickloom.sources.storage import materialize, release_materialized

# Omega is searched in units of the symbol's mean squared return.
MIN_OMEGA = 1e-6
MAX_PERSISTENCE = 0.999

BLOCK_MINUTES = 1 << 14

# Maximum relative difference between variances in a cell. The loss error is about its square.
_CELL_WIDTH = 0.04
# Terms below this are too small relative to the minimum omega to need separate cells.
_CELL_FLOOR = MIN_OMEGA / 100
# Smaller weights do not affect the result, and arithmetic near underflow is very slow.
_NEGLIGIBLE_WEIGHT = 1e-30
# Candidates are evaluated in chunks, using arrays of about this many values.
_VALUES_PER_CHUNK = 1 << 13

# The loss changes fastest near both ends of the range of beta, so the grid is finest there.
_BETAS = (
    *(0, 0.00001, 0.0001, 0.001, 0.003, 0.01, 0.025, 0.05),
    *(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.78, 0.85),
    *(0.9, 0.93, 0.955, 0.97, 0.98, 0.99, 0.995, 0.9975, MAX_PERSISTENCE),
)
# Each pair is (variance level implied by omega, fraction of the maximum allowed alpha).
_STARTING_POINTS = ((1, 0), (1, 0.5), (0.1, 1), (0.01, 0), (0.005, 1), (0, 1))
_NUM_GRIDS = 3
_STEPS_PER_GRID = 8
_MAX_LOCAL_MINIMA = 3

# A search is an array of candidates. Parameters are (omega, alpha, beta); `slopes` holds the two
# gradients and three Fisher information entries at `best`, and `stride` is the step size, which
# is reduced after an overshoot.
_CANDIDATE = np.dtype(
    [
        ("trial", float, 3),
        ("best", float, 3),
        ("loss", float),
        ("slopes", float, 5),
        ("stride", float),
    ]
)

_SEARCH_SCHEMA = "symbol string, returns long, mean_square double, search binary"
_FIT_SCHEMA = (
    "symbol string, returns long, omega double, alpha double, beta double, score double, "
    "next_vol double"
)


def fit_garch(
    returns: DataFrame, min_returns: int = 20, block_minutes: int = BLOCK_MINUTES
) -> DataFrame:
    """Fit GARCH(1,1) per symbol and return the parameters, score and next-step volatility.

    `score` is the mean of ln(v) + r^2/v.
    """
    squares = returns.selectExpr("symbol", "minute", "value * value AS squares")
    keys = ["symbol", floor_div("minute", block_minutes).alias("block")]
    totals = count("*").alias("length"), F.sum("squares").alias("total")
    blocks = materialize(
        pack(squares, keys, ["minute", "squares"], *totals).drop("minute")
    )
    searches = materialize(
        blocks.groupBy("symbol")
        .agg(
            F.sum("length").alias("returns"),
            (F.sum("total") / F.sum("length")).alias("mean_square"),
        )
        .filter((col("returns") >= min_returns) & (col("mean_square") > 0))
        .withColumn("search", lit(_initial_search().tobytes()))
    )
    for conclude in [*[_refine_grid] * (_NUM_GRIDS - 1), _select_best_candidate]:
        search_grid = partial(_search_grid, conclude=conclude)
        updated = materialize(
            _map_reduce_blocks(
                blocks, searches, _block_cells, search_grid, _SEARCH_SCHEMA
            )
        )
        release_materialized(searches)
        searches = updated
    return _map_reduce_blocks(
        blocks, searches, _block_loss, _build_fit_row, _FIT_SCHEMA
    )


def _map_reduce_blocks(
    blocks: DataFrame,
    searches: DataFrame,
    map_fn: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    reduce_fn: Callable[[SimpleNamespace, Iterable[np.ndarray]], tuple],
    schema: str,
) -> DataFrame:
    """Summarise each block with `map_fn`, then combine each symbol's summaries with `reduce_fn`.

    `map_fn` receives the search, the scaled squared returns and, per beta, the `shocks` and
    `initial` terms before each return and after the last. The variance is
    omega * (1 - initial) / (1 - beta) + alpha * shocks + initial.
    """

    def compute_local_end_states(rows: Iterator[SimpleNamespace]) -> Iterator[tuple]:
        for row in rows:
            weights = _decay(_trial_betas(row), np.arange(row.length)[::-1])
            decay = _decay(_trial_betas(row), row.length).ravel()
            yield row.symbol, row.block, row.length, weights @ row.squares / row.mean_square, decay

    def propagate_state(rows: Iterator[SimpleNamespace]) -> Iterator[tuple]:
        for _, symbol_rows in groupby(rows, attrgetter("symbol")):
            offset, state = 0, 0.0
            for row in symbol_rows:
                yield row.symbol, row.block, offset, state + np.zeros_like(row.end)
                offset = offset + row.length
                state = state * row.kept + row.end

    def map_blocks(rows: Iterator[SimpleNamespace]) -> Iterator[tuple]:
        for row in rows:
            betas = _trial_betas(row)
            squares = row.squares / row.mean_square
            initial = _decay(betas, row.earlier + np.arange(row.length + 1))
            summary = map_fn(
                _decode_search(row),
                squares,
                _accumulate_shocks(betas, row.state, squares),
                initial,
            )
            yield row.symbol, row.returns, row.mean_square, row.search, row.block, summary.ravel()

    def reduce_by_symbol(rows: Iterator[SimpleNamespace]) -> Iterator[tuple]:
        for _, symbol_rows in groupby(rows, attrgetter("symbol")):
            first = next(symbol_rows)
            yield reduce_fn(first, (row.summary for row in chain([first], symbol_rows)))

    def sort_blocks(df: DataFrame) -> DataFrame:
        return df.repartition("symbol").sortWithinPartitions("symbol", "block")

    key_schema = "symbol string, block long"
    array_type = "array<double>"
    joined = blocks.join(broadcast_if_small(searches), "symbol")
    end_states = map_packed(
        joined,
        compute_local_end_states,
        f"{key_schema}, length long, end {array_type}, kept {array_type}",
    )
    start_states = map_packed(
        sort_blocks(end_states),
        propagate_state,
        f"{key_schema}, earlier long, state {array_type}",
    )
    blocks_with_state = joined.join(start_states, ["symbol", "block"])
    summary_schema = f"{_SEARCH_SCHEMA}, block long, summary {array_type}"
    summaries = map_packed(
        blocks_with_state, map_blocks, summary_schema, rows_per_batch=16
    )
    return map_packed(sort_blocks(summaries), reduce_by_symbol, schema)


def _decay(betas: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Raise each beta to the power of `steps`, returning one row per beta."""
    log_decay = np.log(np.maximum(betas, _NEGLIGIBLE_WEIGHT))[:, None] * steps
    return np.exp(np.maximum(log_decay, np.log(_NEGLIGIBLE_WEIGHT)))


def _accumulate_shocks(
    betas: np.ndarray, state: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    """Run the recursion s -> square + beta * s from `state` per beta, as a doubling prefix scan."""
    shocks = np.column_stack([state, np.tile(squares, (len(betas), 1))])
    for lag in 2 ** np.arange(len(squares).bit_length()):
        shocks[:, lag:] += _decay(betas, lag) * shocks[:, :-lag]
    return shocks


def _block_cells(
    search: np.ndarray, squares: np.ndarray, shocks: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Bin a block into cells, each with a key prefixed by its beta index, a count and term sums."""
    shocks, initial = shocks[:, :-1], initial[:, :-1]
    keys = np.arange(len(shocks))[:, None]
    for term in (shocks, initial / (1 + _CELL_FLOOR - initial)):
        keys = keys << 16 | (np.log1p(term / _CELL_FLOOR) / _CELL_WIDTH).astype(int)
    columns = np.broadcast_arrays(keys, 1, squares, shocks, initial)
    return _merge_cells(np.column_stack([column.ravel() for column in columns]))


def _merge_cells(*parts: np.ndarray) -> np.ndarray:
    cells = np.vstack([part.reshape(-1, 5) for part in parts])
    keys, key_indices = np.unique(cells[:, 0], return_inverse=True)
    return np.column_stack(
        [keys, *(np.bincount(key_indices, column) for column in cells.T[1:])]
    )


def _search_grid(
    symbol: SimpleNamespace,
    parts: Iterable[np.ndarray],
    conclude: Callable[[np.ndarray], np.ndarray],
) -> tuple:
    keys, counts, squares, shocks, initial = reduce(_merge_cells, parts, np.empty(0)).T
    rows = keys.astype(int) >> 32
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    # One row of cells per beta, padded with empty cells that have unit variance.
    cells = np.zeros((4, rows[-1] + 1, columns.max() + 1))
    cells[-1] = 1
    cells[:, rows, columns] = counts, squares, shocks / counts, initial / counts

    search = _decode_search(symbol)
    betas = _trial_betas(symbol)
    for _ in range(_STEPS_PER_GRID - 1):
        search = _with_new_trials(
            _accept_improved_trials(search, _evaluate_trials(search, betas, cells))
        )
    search = conclude(
        _accept_improved_trials(search, _evaluate_trials(search, betas, cells))
    )
    return symbol.symbol, symbol.returns, symbol.mean_square, search.tobytes()


def _trial_betas(row: SimpleNamespace) -> np.ndarray:
    return np.unique(_decode_search(row)["trial"][:, 2])


def _decode_search(row: SimpleNamespace) -> np.ndarray:
    return np.frombuffer(row.search, _CANDIDATE)


def _initial_search() -> np.ndarray:
    return _new_search(
        [
            (
                max(level * (1 - beta), MIN_OMEGA),
                alpha_fraction * (MAX_PERSISTENCE - beta),
                beta,
            )
            for beta in _BETAS
            for level, alpha_fraction in _STARTING_POINTS
        ]
    )


def _new_search(trials: list[tuple[float, float, float]]) -> np.ndarray:
    search = np.ones(len(trials), _CANDIDATE)
    search["trial"], search["loss"] = trials, np.inf
    return search


def _evaluate_trials(
    search: np.ndarray, betas: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return each trial's loss, gradient and Fisher information, summed over its beta's cells."""
    trials = search["trial"]
    chunk_size = max(_VALUES_PER_CHUNK // cells.shape[-1], len(_STARTING_POINTS))
    chunks = (
        trials[start : start + chunk_size]
        for start in range(0, len(trials), chunk_size)
    )
    return np.vstack(
        [
            _loss_terms(chunk, *cells[:, np.searchsorted(betas, chunk[:, 2])])
            for chunk in chunks
        ]
    )


def _loss_terms(
    trials: np.ndarray,
    counts: np.ndarray,
    squares: np.ndarray,
    shocks: np.ndarray,
    initial: np.ndarray,
) -> np.ndarray:
    omega, alpha, beta = trials.T[:, :, None]
    omega_coef = (1 - initial) / (1 - beta)
    variance = omega * omega_coef + alpha * shocks + initial
    ratio = squares / variance
    dlogv_domega = omega_coef / variance
    dlogv_dalpha = shocks / variance
    factor_pairs = (
        (dlogv_domega, ratio - counts),
        (dlogv_dalpha, ratio - counts),
        (dlogv_domega, dlogv_domega * counts),
        (dlogv_domega, dlogv_dalpha * counts),
        (dlogv_dalpha, dlogv_dalpha * counts),
    )
    scoring_terms = (np.einsum("ij,ij->i", *pair) for pair in factor_pairs)
    return np.column_stack(
        [(counts * np.log(variance) + ratio).sum(axis=1), *scoring_terms]
    )


def _accept_improved_trials(search: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Accept trials that did not increase the loss, and reduce the step size of the rest."""
    updated = search.copy()
    updated["best"], updated["loss"], updated["slopes"] = (
        search["trial"],
        terms[:, 0],
        terms[:, 1:],
    )
    accepted = updated["loss"] <= search["loss"]
    search = np.where(accepted, updated, search)
    search["stride"] = np.where(
        accepted, np.minimum(2 * search["stride"], 1), search["stride"] / 4
    )
    return search


def _with_new_trials(search: np.ndarray) -> np.ndarray:
    search["trial"] = search["best"] + search["stride"][:, None] * _scoring_step(search)
    return _deduplicate_candidates(search)


def _deduplicate_candidates(search: np.ndarray) -> np.ndarray:
    """Keep the best of each group of near-duplicates, as most starts soon converge to one point."""
    ranked = search[search["loss"].argsort()]
    omega, alpha, beta = ranked["trial"].T
    dedup_keys = np.column_stack([beta, alpha.round(2), np.log(omega).round(1)])
    return ranked[np.unique(dedup_keys, axis=0, return_index=True)[1]]


def _refine_grid(search: np.ndarray) -> np.ndarray:
    """Return a new search on a finer beta grid around the lowest local minima of the loss."""
    ranked = search[search["loss"].argsort()]
    grid, best_indices = np.unique(ranked["best"][:, 2], return_index=True)
    loss = ranked["loss"][best_indices]
    minima = np.flatnonzero(
        (loss < np.r_[np.inf, loss[:-1]]) & (loss <= np.r_[loss[1:], np.inf])
    )
    trials = []
    for index in sorted(minima, key=loss.item)[:_MAX_LOCAL_MINIMA]:
        omega, alpha, _ = ranked["best"][best_indices[index]]
        subgrid = np.interp(index + np.linspace(-1, 1, 9), np.arange(len(grid)), grid)
        trials += [
            (omega, min(alpha, MAX_PERSISTENCE - beta), beta)
            for beta in np.unique(subgrid)
        ]
    return _new_search(trials)


def _scoring_step(search: np.ndarray) -> np.ndarray:
    """Return the Fisher scoring update for omega and alpha.

    If one parameter hits a bound, the other is solved for again.
    """
    omega, alpha, beta = search["best"].T
    g_omega, g_alpha, f_omega, f_cross, f_alpha = search["slopes"].T
    f_alpha = f_alpha * (1 + 1e-9) + 1e-100
    bounds = (-alpha, MAX_PERSISTENCE - beta - alpha)
    d_alpha = (f_omega * g_alpha - f_cross * g_omega) / (f_omega * f_alpha - f_cross**2)
    d_omega = np.maximum(
        (g_omega - f_cross * np.clip(d_alpha, *bounds)) / f_omega, MIN_OMEGA - omega
    )
    d_alpha = np.clip((g_alpha - f_cross * d_omega) / f_alpha, *bounds)
    return np.column_stack([d_omega, d_alpha, np.zeros_like(beta)])


def _select_best_candidate(search: np.ndarray) -> np.ndarray:
    omega, alpha, beta = search["best"][search["loss"].argmin()]
    # Clamp slightly inside the bounds so that they still hold after floating-point rounding.
    omega = max(omega, MIN_OMEGA * (1 + 1e-12))
    alpha = max(0.0, min(alpha, MAX_PERSISTENCE - beta - 1e-15))
    return _new_search([(omega, alpha, beta)])


def _block_loss(
    search: np.ndarray, squares: np.ndarray, shocks: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Return the exact loss of the single remaining trial and its variance after the block."""
    omega, alpha, beta = search["trial"][0]
    (variance,) = omega * (1 - initial) / (1 - beta) + alpha * shocks + initial
    return np.array(
        [(np.log(variance[:-1]) + squares / variance[:-1]).sum(), variance[-1]]
    )


def _build_fit_row(symbol: SimpleNamespace, parts: Iterable[np.ndarray]) -> tuple:
    (omega, alpha, beta), scale = _decode_search(symbol)["trial"][0], symbol.mean_square
    losses, variances = np.array(list(parts)).T
    score = losses.sum() / symbol.returns + np.log(scale)
    next_vol = np.sqrt(variances[-1] * scale)
    return symbol.symbol, symbol.returns, omega * scale, alpha, beta, score, next_vol
