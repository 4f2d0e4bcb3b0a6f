"""Estimate the dominant common factor of all symbols' returns: the leading eigenvector of X'X.

X has one row per minute and one unit-norm column per symbol. X'X is never formed; Spark only
multiplies a block of vectors by it. The method is LOBPCG (Knyazev, 2001): each iteration finds the
Ritz vectors in the span of the current vectors, their residuals and the previous search
directions. The convergence rate depends on the gap to the first eigenvalue outside the block, so a
close second eigenvalue does not slow it down.

Vectors stay in a DataFrame with one row per symbol. Only their inner products are collected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    sqrt,
    when,
)

from tickloom.sources.storage import materialize, release_materialized

_BLOCK_WIDTH = 16
_MAX_ITERATIONS = 500

# Error tolerance for the loadings, and the relative residual at which round-off stalls convergence.
_TOLERANCE = 1e-7
_ROUNDOFF_TOLERANCE = 1e-11


def market_factor(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Return each symbol's factor `loading` and the factor's `explained` variance ratio."""
    returns = materialize(returns)
    symbols = materialize(
        returns.groupBy("symbol")
        .agg(count("*").alias("n"), sqrt(F.sum(col("value") ** 2)).alias("length"))
        .filter((col("n") >= min_returns) & (col("length") > 0))
    )
    num_symbols = symbols.count()
    if num_symbols == 0:
        return symbols.select(
            "symbol", lit(0.0).alias("loading"), lit(0.0).alias("explained")
        )

    normalized = (col("value") / col("length")).alias("value")
    matrix = materialize(
        returns.join(symbols, "symbol").select("symbol", "minute", normalized)
    )
    eigenvalue, eigenvector = _leading_eigenpair(matrix, symbols)
    release_materialized(returns, symbols, matrix)
    sign = when(eigenvector.agg(F.sum("loading")).scalar() < 0, -1).otherwise(1)
    return eigenvector.select(
        "symbol",
        (sign * col("loading")).alias("loading"),
        lit(eigenvalue / num_symbols).alias("explained"),
    )


def _leading_eigenpair(
    matrix: DataFrame, symbols: DataFrame
) -> tuple[float, DataFrame]:
    """Compute the leading eigenvalue and eigenvector of X'X with LOBPCG.

    Each symbol's `row` holds its entries of the basis (newest block first), followed by its
    entries of X'X times the basis.
    """
    initial = expr(
        f"transform(sequence(1, {_BLOCK_WIDTH}), i -> if(i = 1, 1d, hash(symbol, i) / 2e9))"
    )
    state = materialize(
        _with_gram_products(
            matrix, symbols.select("symbol", initial.alias("row")), _BLOCK_WIDTH
        )
    )
    eigvals = None
    for _ in range(_MAX_ITERATIONS):
        gram, projected = _inner_products(state)
        if eigvals is not None:
            tolerance = max(
                _TOLERANCE * (eigvals[0] - eigvals[1]), _ROUNDOFF_TOLERANCE * eigvals[0]
            )
            if np.sqrt(gram[0, 0]) <= tolerance:
                loading = col("row")[_BLOCK_WIDTH].alias("loading")
                return float(eigvals[0]), state.select("symbol", loading)

        eigvals, coeffs = _ritz_pairs(gram, projected)
        directions = coeffs.copy()
        zeros = np.zeros_like(coeffs)
        directions[_BLOCK_WIDTH : 2 * _BLOCK_WIDTH] = 0
        # Column blocks: residuals, Ritz vectors, search directions, then X'X times the last two.
        update_matrix = np.block(
            [
                [-coeffs * eigvals, coeffs, directions, zeros, zeros],
                [coeffs, zeros, zeros, coeffs, directions],
            ]
        )
        updated = materialize(
            state.withColumn("row", _multiply_by_matrix(col("row"), update_matrix))
        )
        release_materialized(state)
        state = materialize(_with_gram_products(matrix, updated, 3 * _BLOCK_WIDTH))
        release_materialized(updated)
    raise ArithmeticError("The leading factor did not converge.")


def _with_gram_products(
    matrix: DataFrame, state: DataFrame, num_vectors: int
) -> DataFrame:
    """Insert X'X times the first block of each `row` after its first `num_vectors` entries."""
    sums = array(
        *(expr(f"sum(value * block[{i}])") for i in range(_BLOCK_WIDTH))
    ).alias("block")
    blocks = state.select("symbol", F.slice("row", 1, _BLOCK_WIDTH).alias("block"))
    minute_products = matrix.join(blocks, "symbol").groupBy("minute").agg(sums)
    gram_products = matrix.join(minute_products, "minute").groupBy("symbol").agg(sums)
    row = concat(
        F.slice("row", 1, num_vectors),
        "block",
        F.slice("row", num_vectors + 1, num_vectors),
    )
    return state.join(gram_products, "symbol").select("symbol", row.alias("row"))


def _inner_products(state: DataFrame) -> list[np.ndarray]:
    """Return the Gram matrix B'B and the projected matrix B'(X'X)B for the basis B."""

    def compute_partial_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _as_matrix(batch["row"])
            products = (np.hsplit(rows, 2)[0].T @ rows).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    partials = state.select("row").mapInArrow(
        compute_partial_products, "cell long, product double"
    )
    sums = (
        partials.groupBy("cell").sum("product").toArrow().sort_by("cell")[1].to_numpy()
    )
    return np.hsplit(sums.reshape(round(np.sqrt(len(sums) / 2)), -1), 2)


def _ritz_pairs(
    gram: np.ndarray, projected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values and their vectors as coefficients in the basis.

    Both are zero-padded to the block width if the rank of the basis is lower.
    """
    norms = np.sqrt(np.diag(gram))
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram * scale * scale[:, None])
    independent = gram_eigvals > 1e-8
    orthonormal = (
        scale[:, None]
        * gram_eigvecs[:, independent]
        / np.sqrt(gram_eigvals[independent])
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    coeffs = np.pad(orthonormal @ eigvecs[:, ::-1], [(0, 0), (0, _BLOCK_WIDTH)])
    return (
        np.pad(eigvals[::-1], (0, _BLOCK_WIDTH))[:_BLOCK_WIDTH],
        coeffs[:, :_BLOCK_WIDTH],
    )


def _multiply_by_matrix(row: Column, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        flat = (_as_matrix(rows) @ matrix).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * matrix.shape[1], flat
        )

    return multiply(row)


def _as_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
