"""Return correlations between symbols: top peers, clusters, and beta to the market leader.

Correlations use only the minutes that both symbols have, so no index can prune pairs. To avoid
materializing a row per pair, symbols are hashed into groups and each task processes one *tile*
(a pair of groups). It accumulates matrix products of their returns one day at a time, using memory
that depends only on the group size, and emits a few rows per symbol.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    var_pop,
    xxhash64,
)

from tickloom.analytics.candles import MINUTES_PER_DAY, minute_returns
from tickloom.functions.columns import double, floor_div
from tickloom.operators.components import connected_components
from tickloom.operators.packing import map_packed, pack
from tickloom.sources.storage import materialize

MIN_SHARED_MINUTES = 20
# Returns are shuffled once per group, and a tile's accumulators take 48 MB at this size.
SYMBOLS_PER_GROUP = 1_000

# Correlations equal to this many decimals are ties; further digits depend on summation order.
_TIE_DECIMALS = 13


@dataclass(frozen=True)
class Tile:
    """Correlation matrix block for the sorted symbols `left` and `right`, NaN where undefined."""

    left: list[str]
    right: list[str]
    correlation: np.ndarray
    shared: np.ndarray

    def sides(self) -> list["Tile"]:
        """Return this tile and, if its two groups differ, its transpose."""
        transposed = Tile(self.right, self.left, self.correlation.T, self.shared.T)
        return [self] if self.left == self.right else [self, transposed]


def most_correlated_peers(
    returns: DataFrame, places: int = 5, symbols_per_group: int = SYMBOLS_PER_GROUP
) -> DataFrame:
    """Return each symbol's top `places` peers by Pearson correlation of minute returns."""
    candidates = _reduce_tiles(
        returns,
        partial(_top_peers_in_tile, places=places),
        "symbol string, peer string, correlation double, shared_minutes long, closeness double",
        symbols_per_group,
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("closeness"), "peer")
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("symbol", "place", "peer", "correlation", "shared_minutes")
    )


def cluster_symbols(
    candles: DataFrame,
    threshold: float = 0.7,
    symbols_per_group: int = SYMBOLS_PER_GROUP,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with correlation >= `threshold`."""
    edges = _reduce_tiles(
        minute_returns(candles),
        partial(_edges_in_tile, threshold=threshold),
        "src string, dst string, links long",
        symbols_per_group,
    )
    edges = materialize(edges)
    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("src", "dst")).join(degrees, "node")
    symbols = candles.select(col("symbol").alias("node")).distinct()
    return symbols.join(components, "node", "left").select(
        col("node").alias("symbol"),
        coalesce("component", "node").alias("cluster"),
        coalesce("size", lit(1)).alias("cluster_size"),
        coalesce("links", lit(0)).alias("links"),
    )


def market_beta(candles: DataFrame) -> DataFrame:
    """Compute each symbol's OLS beta against the returns of the highest-turnover symbol."""
    candles = materialize(candles.select("symbol", "starttime", "close", "volume"))
    turnover = candles.groupBy("symbol").agg(F.sum(double("volume")).alias("volume"))
    leader = (
        turnover.orderBy(desc("volume"), "symbol").limit(1).select("symbol").scalar()
    )
    returns = minute_returns(candles)
    market = minute_returns(candles.filter(col("symbol") == leader)).toDF(
        "leader", "minute", "x"
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("value") < F.max("value"))
    beta = try_divide("covariance", "market_variance")
    return (
        returns.join(market, "minute")
        .filter(col("symbol") != col("leader"))
        .groupBy("symbol", "leader")
        .agg(
            count("*").alias("shared_minutes"),
            has_variance.alias("varies"),
            covar_pop("x", "value").alias("covariance"),
            var_pop("x").alias("market_variance"),
            var_pop("value").alias("variance"),
        )
        .filter(col("varies") & (col("shared_minutes") >= MIN_SHARED_MINUTES))
        .select(
            "symbol",
            "leader",
            "shared_minutes",
            beta.alias("beta"),
            least(beta * try_divide("covariance", "variance"), lit(1.0)).alias(
                "r_squared"
            ),
        )
    )


def _reduce_tiles(
    returns: DataFrame,
    reducer: Callable[[Tile], Iterator[tuple]],
    schema: str,
    symbols_per_group: int,
) -> DataFrame:
    """Apply `reducer` to tiles that together cover each pair of symbols exactly once."""
    day = floor_div("minute", MINUTES_PER_DAY).alias("day")
    minute_of_day = pmod("minute", MINUTES_PER_DAY).cast("short").alias("minute")
    returns_by_day = returns.select(day, "symbol", minute_of_day, "value")
    packed = materialize(pack(returns_by_day, ["day", "symbol"], ["minute", "value"]))
    (num_symbols,) = packed.agg(count_distinct("symbol")).first()
    num_cores = returns.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        math.ceil(num_symbols / symbols_per_group),
        min(num_symbols, math.isqrt(2 * num_cores)),
        1,
    )

    symbol_group = pmod(xxhash64("symbol"), num_groups)
    other_group = col("other")
    low = least(symbol_group, other_group)
    high = greatest(symbol_group, other_group)
    tiled = (
        packed.withColumn("other", explode(sequence(lit(0), lit(num_groups - 1))))
        .withColumn("tile", (floor_div(high * (high + 1), 2) + low).cast("int"))
        .withColumns({"is_left": symbol_group == low, "is_right": symbol_group == high})
        .repartitionById(num_groups * (num_groups + 1) // 2, "tile")
        .sortWithinPartitions("tile", "day")
    )

    def reduce_partition(rows: Iterator[SimpleNamespace]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, key=lambda row: row.tile):
            yield from reducer(_correlate(tile_rows))

    return map_packed(tiled, reduce_partition, schema)


def _correlate(rows: Iterator[SimpleNamespace]) -> Tile:
    """Correlate each pair in a tile from n, Sx, Sxx, Sy, Syy and Sxy over its shared minutes."""
    left: dict[str, int] = {}
    right: dict[str, int] = {}
    moments = np.zeros((6, 0, 0))
    for _, day_group in groupby(rows, key=lambda row: row.day):
        day_rows = list(day_group)
        x, has_x = _day_matrix([row for row in day_rows if row.is_left], left)
        y, has_y = _day_matrix([row for row in day_rows if row.is_right], right)
        is_shared = has_x.any(axis=0) & has_y.any(axis=0)
        x, has_x, y, has_y = (
            matrix.compress(is_shared, axis=1) for matrix in (x, has_x, y, has_y)
        )

        _, num_left, num_right = moments.shape
        moments = np.pad(
            moments, [(0, 0), (0, len(x) - num_left), (0, len(y) - num_right)]
        )
        operands = (
            (has_x, has_y),
            (x, has_y),
            (x * x, has_y),
            (has_x, y),
            (has_x, y * y),
            (x, y),
        )
        for moment, (a, b) in zip(moments, operands):
            moment += a @ b.T

    n, sx, sxx, sy, syy, sxy = moments
    scaled_var_x = n * sxx - sx * sx
    scaled_var_y = n * syy - sy * sy
    # Use a tolerance, since floating-point error can give a constant series nonzero variance.
    has_variance = (scaled_var_x > 1e-13 * n * sxx) & (scaled_var_y > 1e-13 * n * syy)
    var_product = np.where(
        has_variance & (n >= MIN_SHARED_MINUTES), scaled_var_x * scaled_var_y, np.nan
    )
    correlation = np.clip((n * sxy - sx * sy) / np.sqrt(var_product), -1, 1)
    if left == right:
        np.fill_diagonal(correlation, np.nan)
    sort_index = np.ix_(
        [left[s] for s in sorted(left)], [right[s] for s in sorted(right)]
    )
    return Tile(sorted(left), sorted(right), correlation[sort_index], n[sort_index])


def _day_matrix(
    rows: list[SimpleNamespace], symbol_index: dict[str, int]
) -> np.ndarray:
    """Build one day's symbol-by-minute return matrix and presence mask.

    New symbols are added to `symbol_index` in place.
    """
    for row in rows:
        symbol_index.setdefault(row.symbol, len(symbol_index))
    values, mask = matrices = np.zeros((2, len(symbol_index), MINUTES_PER_DAY))
    for row in rows:
        indices = symbol_index[row.symbol], row.minute
        values[indices], mask[indices] = row.value, 1
    return matrices


def _top_peers_in_tile(tile: Tile, places: int) -> Iterator[tuple]:
    for side in tile.sides():
        rounded_corr = side.correlation.round(_TIE_DECIMALS)
        for i, top_peers in enumerate(
            np.argsort(-rounded_corr, axis=1, kind="stable")[:, :places]
        ):
            for j in top_peers[~np.isnan(rounded_corr[i, top_peers])]:
                metrics = (
                    side.correlation[i, j],
                    int(side.shared[i, j]),
                    rounded_corr[i, j],
                )
                yield side.left[i], side.right[j], *metrics


def _edges_in_tile(tile: Tile, threshold: float) -> Iterator[tuple]:
    """Yield an edge from each linked symbol to its component root in the tile, with its degree.

    This preserves connectivity without emitting the full edge list, which can be quadratic in size.
    """
    adjacency = tile.correlation >= threshold
    sentinel = len(tile.left)
    roots = np.arange(sentinel)
    while True:
        right_roots = np.where(adjacency, roots[:, None], sentinel).min(
            axis=0, initial=sentinel
        )
        candidate_roots = np.where(adjacency, right_roots, sentinel).min(
            axis=1, initial=sentinel
        )
        if tile.left == tile.right:
            candidate_roots = np.minimum(candidate_roots, right_roots)
        if (candidate_roots >= roots).all():
            break
        roots = np.minimum(roots, candidate_roots)

    for side, side_roots in zip(tile.sides(), (roots, right_roots)):
        degrees = (side.correlation >= threshold).sum(axis=1)
        for i in np.flatnonzero(degrees):
            yield side.left[i], tile.left[side_roots[i]], degrees[i]
