"""Compare fitted models with brute-force baselines and evaluate forecasts on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, unix_micros, when

from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_pandas_df,
    collect_rows,
    run_sql,
    select,
    create_table_df,
)
from tests.recordings import HOUR, MIDNIGHT, SECOND, make_quote
from tickloom.analytics.candles import minute_returns
from tickloom.models import anomalies, correlation, factor, forecasts, garch
from tickloom.plans import catalog, research
from tickloom.plans.common import load_candles


def usable_returns(data_dir: str) -> pd.DataFrame:
    """Pivot returns by symbol, keeping symbols with at least 20 returns that are not all zero."""
    returns = to_pandas_df(select(data_dir, "returns", "FROM returns"))
    matrix = returns.pivot(index="starttime", columns="symbol", values="value")
    return matrix.loc[:, (matrix.count() >= 20) & (matrix.abs().sum() > 0)]


def split(examples: pd.DataFrame, time_col: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    times = np.unique(examples[time_col])
    is_test = examples[time_col] >= times[-math.ceil(len(times) / 5)]
    return examples[~is_test], examples[is_test].sort_values(
        ["symbol", time_col], ignore_index=True
    )


def assert_leading_factor(actual: pd.DataFrame, returns: pd.DataFrame) -> None:
    matrix = returns.fillna(0).to_numpy()
    matrix = matrix / np.linalg.norm(matrix, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    actual = actual.sort_values("symbol")
    assert list(actual.symbol) == list(returns.columns)
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(actual.loading, expected, atol=1e-6)
    np.testing.assert_allclose(
        actual.explained, eigenvalues[-1] / len(eigenvalues), rtol=1e-9
    )


def test_market_factor_is_the_leading_eigenvector(spark, data_dir):
    actual = to_pandas_df(research.market_factor(spark, data_dir))
    assert_leading_factor(actual, usable_returns(data_dir))


@pytest.mark.parametrize("shape", ["clear", "noisy", "two nearly equal factors"])
def test_market_factor_on_synthetic_returns(spark, shape):
    rng = np.random.default_rng(5)
    common_component = np.outer(rng.normal(size=60), rng.normal(0.5, size=150))
    values = common_component + (3.0 if shape == "noisy" else 0.1) * rng.normal(
        size=common_component.shape
    )
    if shape == "two nearly equal factors":
        # Two markets that trade at different times. Their eigenvalues differ by about 0.1 percent.
        values = np.kron(np.eye(2), values)
        values += 0.002 * rng.normal(size=values.shape)
    returns = pd.DataFrame(values)
    returns.columns = [f"S{i:03d}" for i in returns.columns]
    melted_df = (
        returns.rename_axis("minute").reset_index().melt("minute", var_name="symbol")
    )
    actual = factor.market_factor(spark.createDataFrame(melted_df))
    assert_leading_factor(to_pandas_df(actual), returns)


def test_correlations_do_not_depend_on_the_tile_size(spark, data_dirs):
    data_dir = data_dirs["sample"]
    candles = load_candles(spark, data_dir)
    peers = correlation.most_correlated_peers(
        minute_returns(candles), symbols_per_group=2
    )
    assert_results_equal(peers, run_sql(data_dir, catalog.sql("correlated_peers")))
    clusters = correlation.cluster_symbols(candles, symbols_per_group=2)
    assert_results_equal(
        clusters, run_sql(data_dir, catalog.sql("correlation_clusters"))
    )


def garch_score(returns: np.ndarray, omega, alpha, beta) -> tuple:
    """Return the mean loss and one-step-ahead variance for scalar or array parameters."""
    variance, total_loss = np.mean(returns**2), 0
    for squared_return in returns**2:
        total_loss = total_loss + np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    return total_loss / len(returns), variance


def grid_search_garch_score(returns: np.ndarray) -> float:
    """Return the lowest loss from a coarse-to-fine grid search over the feasible parameters."""
    centre, radius = np.full(3, 0.5), 0.5
    for _ in range(4):
        axes = [np.linspace(max(c - radius, 0), min(c + radius, 1), 21) for c in centre]
        raw_omega, raw_alpha, raw_beta = points = np.reshape(
            np.meshgrid(*axes), (3, -1)
        )
        omega = np.mean(returns**2) * (1e-6 + 2 * raw_omega**4)
        beta = 0.999 * (1 - raw_beta**2)
        scores, _ = garch_score(returns, omega, raw_alpha**2 * (0.999 - beta), beta)
        centre, radius = points[:, scores.argmin()], radius / 4
    return scores.min()


def assert_best_garch(fit, returns: np.ndarray) -> None:
    assert fit.returns == len(returns)
    assert fit.omega >= 1e-6 * np.mean(returns**2)
    assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
    score, variance = garch_score(returns, fit.omega, fit.alpha, fit.beta)
    assert (fit.score, fit.next_vol) == pytest.approx(
        (score, math.sqrt(variance)), rel=1e-9
    )
    assert fit.score <= grid_search_garch_score(returns) + 0.01


def test_garch_finds_the_best_parameters(spark, data_dir):
    returns = usable_returns(data_dir)
    fits = to_pandas_df(research.garch_volatility(spark, data_dir))
    assert sorted(fits.symbol) == list(returns.columns)
    for fit in fits.itertuples():
        assert_best_garch(fit, returns[fit.symbol].dropna().to_numpy())


def test_garch_fits_edge_case_and_multi_block_series(spark):
    rng = np.random.default_rng(2)
    returns_by_symbol = {
        "split": rng.normal(size=400) * np.repeat(rng.lognormal(-6, 0.7, 10), 40),
        "early jump": np.r_[0.1, np.zeros(30)],
        "late jump": np.r_[np.zeros(30), 0.1],
        "halted": np.r_[rng.normal(0, 0.01, 40), np.zeros(60)],
        "sparse": rng.normal(0, 0.01, 120) * (rng.random(120) < 0.1),
        "steady": np.full(20, 0.001),
        "heavy tails": rng.standard_cauchy(140) / 1000,
    }
    rows = [
        (s, 100 * i, float(r))
        for s, rs in returns_by_symbol.items()
        for i, r in enumerate(rs)
    ]
    returns = spark.createDataFrame(rows, "symbol string, minute long, value double")
    fits = to_pandas_df(garch.fit_garch(returns, block_minutes=1_500))
    assert sorted(fits.symbol) == sorted(returns_by_symbol)
    for fit in fits.itertuples():
        assert_best_garch(fit, returns_by_symbol[fit.symbol])


def test_garch_fits_long_series_with_high_persistence(spark):
    true_params = (1e-9, 0.004, 0.995)
    variance = 1e-6
    history = []
    for shock in np.random.default_rng(3).normal(size=210_000).tolist():
        history.append(shock * math.sqrt(variance))
        variance = (
            true_params[0]
            + true_params[1] * history[-1] ** 2
            + true_params[2] * variance
        )
    history = np.array(history)
    returns = pd.DataFrame(
        {"symbol": "A", "minute": range(len(history)), "value": history}
    )
    (fit,) = garch.fit_garch(spark.createDataFrame(pa.table(returns))).collect()

    score, variance = garch_score(history, fit.omega, fit.alpha, fit.beta)
    assert (fit.score, fit.next_vol) == pytest.approx(
        (score, math.sqrt(variance)), rel=1e-9
    )
    assert fit.score <= garch_score(history, *true_params)[0] + 1e-4


def test_regime_inertia_is_comparable_to_best_of_ten_kmeans_runs(spark, data_dir):
    query = """
        SELECT symbol, time_bucket(INTERVAL 15 MINUTE, starttime) AS bucket_start,
            ln(1 + avg(volume::DOUBLE)) AS activity,
            ln(max(high)::DOUBLE / min(low)) AS price_range,
            ln(arg_max(close, starttime)::DOUBLE / arg_min(open, starttime)) AS drift
        FROM candles GROUP BY ALL
    """
    result = research.market_regimes(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns("regime"), select(data_dir, "candles", query)
    )
    actual = to_pandas_df(result)
    points = actual[["activity", "price_range", "drift"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(200):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return labels

    assert set(actual.regime) == {0, 1, 2, 3}
    assert compute_inertia(actual.regime.to_numpy()) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(10)
    )


def test_next_move_log_loss_is_comparable_to_logistic_regression_baseline(
    spark, data_dir
):
    query = """
        WITH closing AS (
            SELECT *, date_trunc('minute', transactiontime) AS minute_start FROM quotes
            QUALIFY seq = max(seq) OVER (PARTITION BY symbol, minute_start)
        )
        SELECT a.symbol, a.minute_start, b.mid > a.mid AS went_up,
            a.bestbidqty::DOUBLE / (a.bestbidqty::DOUBLE + a.bestaskqty) AS balance,
            1.0::DOUBLE AS one
        FROM closing a
        JOIN closing b
            ON b.symbol = a.symbol AND b.minute_start = a.minute_start + INTERVAL 1 MINUTE
        WHERE a.mid <> b.mid
    """
    train_df, test_df = split(
        to_pandas_df(select(data_dir, "quotes", query)), "minute_start"
    )
    x = train_df[["one", "balance"]].to_numpy()
    weights = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (train_df.went_up - p)
        )
    baseline = 1 / (1 + np.exp(-test_df[["one", "balance"]] @ weights))

    def compute_log_loss(p_up: pd.Series) -> float:
        return -np.log(np.where(test_df.went_up, p_up, 1 - p_up)).mean()

    compare_cols = ["symbol", "minute_start", "went_up"]
    predictions = to_pandas_df(research.next_move_classifier(spark, data_dir))
    predictions = predictions.sort_values(compare_cols, ignore_index=True)
    pd.testing.assert_frame_equal(predictions[compare_cols], test_df[compare_cols])
    assert predictions.p_up.between(0, 1, inclusive="neither").all()
    assert compute_log_loss(predictions.p_up) <= 1.02 * compute_log_loss(baseline)


def test_range_forecast_mse_is_comparable_to_ar1_baseline(spark, data_dir):
    query = """
        WITH buckets AS (
            SELECT symbol, time_bucket(INTERVAL 5 MINUTE, starttime) AS bucket_start,
                ln(max(high)::DOUBLE / min(low)) AS actual
            FROM candles GROUP BY ALL
        )
        SELECT b.*, a.actual AS earlier
        FROM buckets a
        JOIN buckets b
            ON b.symbol = a.symbol AND b.bucket_start = a.bucket_start + INTERVAL 5 MINUTE
    """
    train_df, test_df = split(
        to_pandas_df(select(data_dir, "candles", query)), "bucket_start"
    )
    baseline = np.polyval(
        np.polyfit(train_df.earlier, train_df.actual, 1), test_df.earlier
    )

    compare_cols = ["symbol", "bucket_start", "actual"]
    predictions = to_pandas_df(research.volatility_forecast(spark, data_dir))
    predictions = predictions.sort_values(compare_cols, ignore_index=True)
    pd.testing.assert_frame_equal(
        predictions[compare_cols], test_df[compare_cols], rtol=1e-9
    )
    errors = [
        np.mean(np.square(y_pred - test_df.actual))
        for y_pred in (predictions.forecast, baseline)
    ]
    assert np.isfinite(predictions.forecast).all() and errors[0] <= 1.05 * errors[1]


def test_range_forecast_has_no_target_leakage(spark, data_dirs):
    candles = load_candles(spark, data_dirs["sample"])
    expected = collect_rows(forecasts.forecast_range(candles).drop("actual"))
    in_last_bucket = unix_micros("starttime") >= max(start for _, start, _ in expected)
    perturbed_df = candles.withColumn(
        "high", col("high") * when(in_last_bucket, 2).otherwise(1)
    )
    assert_rows_equal(forecasts.forecast_range(perturbed_df).drop("actual"), expected)


def test_range_forecast_uses_every_feature_on_a_short_history(spark, data_dirs):
    candles = load_candles(spark, data_dirs["sample"])
    examples = forecasts.range_examples(candles).drop("actual")
    predictions = to_pandas_df(
        forecasts.forecast_range(candles).join(examples, ["symbol", "bucket_start"])
    )
    design_matrix = predictions[list(forecasts.RANGE_FEATURES)].assign(one=1)
    assert (
        np.abs(np.linalg.lstsq(design_matrix, predictions.forecast)[0][:-1]) > 1e-4
    ).all()


def test_only_injected_anomalies_are_flagged(spark):
    rng, rows = random.Random(4), []
    for symbol, spread in {"TIGHT": 0.01, "WIDE": 2.0}.items():
        for i in range(300):
            time = (
                MIDNIGHT + i * SECOND + (HOUR if symbol == "WIDE" and i >= 200 else 0)
            )
            sizes = {"bestbidqty": rng.uniform(5, 9), "bestaskqty": rng.uniform(5, 9)}
            ask = 99 + spread * rng.uniform(1, 2)
            rows.append(make_quote(symbol, time, i, bestaskprice=ask, **sizes))
    # Inject a spread that is normal only for the other symbol, a crossed book and a zero bid size.
    rows[50]["bestaskprice"], rows[60]["bestaskprice"], rows[70]["bestbidqty"] = (
        102.0,
        98.0,
        0.0,
    )

    scores = anomalies.anomaly_scores(
        create_table_df(spark, "order_book_data", rows + rows[:9])
    )
    assert scores.count() == len(rows)
    assert_rows_equal(
        scores.where("anomalous").select("symbol", "update_id", "cause"),
        [
            ("TIGHT", 50, "spread"),
            ("TIGHT", 60, "spread"),
            ("TIGHT", 70, "size"),
            ("WIDE", 200, "pause"),
        ],
    )


def test_anomaly_scores_are_finite_on_dirty_quotes(spark, data_dir):
    scores = to_pandas_df(research.quote_anomaly_scores(spark, data_dir))
    assert (
        np.isfinite(scores.score).all() and scores.cause.isin(anomalies.MEASURES).all()
    )
    assert 0 < scores.anomalous.mean() < 0.1
