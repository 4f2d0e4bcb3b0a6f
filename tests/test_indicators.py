"""Compare recursive indicators, which SQL cannot express, with per-symbol Python references."""

import random
from itertools import accumulate, pairwise

import pytest

from tests import recordings
from tests.compare import assert_rows_equal, group_by_first_column, collect_rows, select
from tests.recordings import DAY, MIDNIGHT, MINUTE, make_candle
from tickloom.plans import charts


@pytest.fixture(scope="module", params=["sample", "awkward", "long"])
def data_dir(request, data_dirs, tmp_path_factory) -> str:
    if request.param != "long":
        return data_dirs[request.param]
    rng, rows = random.Random(3), []
    # Cover dense series with low and high volatility, and a sparse series spanning many days.
    profiles = {
        "CALM": (MINUTE, 0.0002),
        "WILD": (MINUTE, 0.01),
        "THIN": (DAY // 2, 0.004),
    }
    for symbol, (step, volatility) in profiles.items():
        price = 50.0
        for i in range(4500):
            price *= 1 + rng.gauss(0, volatility)
            rows.append(
                make_candle(
                    symbol, MIDNIGHT + i * step, round(price, 2), high=price * 1.01
                )
            )
    return recordings.write(tmp_path_factory.mktemp("long"), kline_1m_data=rows)


@pytest.fixture(scope="module")
def histories(data_dir) -> dict[str, list[tuple]]:
    query = "SELECT symbol, starttime, close, high, low FROM candles ORDER BY starttime"
    return group_by_first_column(collect_rows(select(data_dir, "candles", query)))


def exponential_average(values: list[float], span: int) -> list[float]:
    return list(
        accumulate(values, lambda average, x: average + (x - average) * 2 / (span + 1))
    )


def wilder_average(values: list[float]) -> list[float]:
    seeded = [sum(values[:14]) / 14, *values[14:]]
    return list(accumulate(seeded, lambda average, x: (13 * average + x) / 14))


def test_ema_and_macd_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, candles in histories.items():
        times, closes, _, _ = zip(*candles)
        fast, slow = exponential_average(closes, 12), exponential_average(closes, 26)
        macd = [ema12 - ema26 for ema12, ema26 in zip(fast, slow)]
        signal = exponential_average(macd, 9)
        # Rounding error in EMA differences scales with the price, so add ema12 before comparing.
        for time, ema12, ema26, macd_value, signal_value in zip(
            times, fast, slow, macd, signal
        ):
            expected.append(
                (symbol, time, ema12, ema26, macd_value + ema12, signal_value + ema12)
            )
    indicator_exprs = ("ema12", "ema26", "macd + ema12", "signal + ema12")
    actual = charts.ema_macd(spark, data_dir).selectExpr(
        "symbol", "starttime", *indicator_exprs
    )
    assert_rows_equal(actual, expected)


def test_rsi_and_atr_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, candles in histories.items():
        gains, losses, true_ranges = [], [], []
        for (_, prev_close, _, _), (_, close, high, low) in pairwise(candles):
            gains.append(max(close - prev_close, 0))
            losses.append(max(prev_close - close, 0))
            true_ranges.append(
                max(high - low, abs(high - prev_close), abs(low - prev_close))
            )
        smoothed = map(wilder_average, (gains, losses, true_ranges))
        for (time, *_), gain, loss, atr in zip(candles[14:], *smoothed):
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            expected.append((symbol, time, rsi, atr))
    assert_rows_equal(charts.rsi_atr(spark, data_dir), expected)


def test_swing_points_match_reference(spark, data_dir, histories):
    expected = []
    for symbol, candles in histories.items():
        kind, (extreme_time, extreme, _, _) = "high", candles[0]
        for time, close, _, _ in candles:
            is_new_extreme = close > extreme if kind == "high" else close < extreme
            is_reversal = (
                close < 0.99 * extreme if kind == "high" else close > 1.01 * extreme
            )
            if is_reversal:
                expected.append((symbol, extreme_time, extreme, kind, time))
                kind = "low" if kind == "high" else "high"
            if is_new_extreme or is_reversal:
                extreme_time, extreme = time, close
    assert expected
    assert_rows_equal(charts.swing_points(spark, data_dir), expected)
