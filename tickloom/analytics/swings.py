"""Detect alternating swing highs and lows (ZigZag), each confirmed by a reversal of the close.

Detection is a state machine that tracks a direction and a candidate pivot. A more extreme close
replaces the candidate and a reversal confirms it. Days can still be processed in parallel: a
candidate carried into a day can only be replaced by a new intraday high or low, after which the
state no longer depends on earlier days. Each day is therefore summarized by its first running
extrema and the exit state that each leads to. A sequential pass over these summaries finds every
day's entry state, and the days are then scanned independently.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from tickloom.functions.times import DAY, time_bucket
from tickloom.operators.packing import map_packed, pack
from tickloom.sources.storage import materialize

# Whether the trend is rising, and the index of the candidate pivot.
State = tuple[bool, int]


def swing_points(candles: DataFrame, reversal: float = 0.01) -> DataFrame:
    """Return each symbol's confirmed swing points, assuming an uptrend at the first candle."""
    keys = ["day", "symbol"]
    bucketed = candles.withColumns(
        {"day": time_bucket("starttime", DAY), "times": unix_micros("starttime")}
    )
    days = materialize(
        pack(bucketed.withColumnRenamed("close", "closes"), keys, ["times", "closes"])
    )
    summaries = map_packed(
        days,
        partial(_summarize_days, reversal=reversal),
        "day long, symbol string, first_time long, records array<float>, "
        "exit_rising array<boolean>, exit_times array<long>, exit_closes array<float>",
    )
    entry_states = map_packed(
        summaries.repartition("symbol").sortWithinPartitions("symbol", "day"),
        partial(_propagate_day_states, reversal=reversal),
        "day long, symbol string, rising boolean, time long, close float",
    )
    swings = map_packed(
        days.join(entry_states, keys),
        partial(_confirm_swings, reversal=reversal),
        "symbol string, starttime long, close float, kind string, confirmed_at long",
    )
    return swings.withColumns(
        {c: timestamp_micros(c) for c in ("starttime", "confirmed_at")}
    )


def _iter_states(closes: list[float], state: State, reversal: float) -> Iterator[State]:
    """Yield each new state reached while scanning `closes` forward from `state`."""
    rising, start = state
    candidate = closes[start]
    for index in range(start + 1, len(closes)):
        close = closes[index]
        moved_up = close > (candidate if rising else (1 + reversal) * candidate)
        if moved_up or close < ((1 - reversal) * candidate if rising else candidate):
            rising, candidate = moved_up, close
            yield rising, index


def _final_state(
    closes: list[float], state: State, cache: dict, reversal: float
) -> State:
    """Return the final state reached from `state`, memoized in `cache` as paths converge quickly."""
    path = [state]
    for next_state in _iter_states(closes, state, reversal):
        if path[-1] in cache:
            break
        path.append(next_state)
    final = cache.get(path[-1], path[-1])
    cache.update(dict.fromkeys(path, final))
    return final


def _summarize_days(
    days: Iterator[SimpleNamespace], reversal: float
) -> Iterator[tuple]:
    """Yield each day's running extrema, with the exit states for a fall and a rise from each."""
    for day in days:
        high = np.maximum.accumulate(day.closes)
        low = np.minimum.accumulate(day.closes)
        is_new_extreme = (high[1:] > high[:-1]) | (low[1:] < low[:-1])
        # A range of one reversal replaces any carried-over candidate; two allow for float error.
        within_range = low[:-1] >= (1 - reversal) ** 2 * high[:-1].astype(float)
        extrema_indices = [
            0,
            *(np.flatnonzero(is_new_extreme & within_range) + 1).tolist(),
        ]

        closes, cache = day.closes.tolist(), {}
        start_states = (
            (rising, index) for index in extrema_indices for rising in (False, True)
        )
        rising, exit_indices = map(
            list, zip(*(_final_state(closes, s, cache, reversal) for s in start_states))
        )
        exit_states = (rising, day.times[exit_indices], day.closes[exit_indices])
        yield day.day, day.symbol, day.times[0], day.closes[
            extrema_indices
        ], *exit_states


def _propagate_day_states(
    summaries: Iterator[SimpleNamespace], reversal: float
) -> Iterator[tuple]:
    """Yield each day's entry state. `summaries` must be sorted by symbol and day."""
    for symbol, days in groupby(summaries, key=lambda summary: summary.symbol):
        entry_state = None
        for day in days:
            entry_state = entry_state or (True, day.first_time, day.records[0])
            yield day.day, symbol, *entry_state
            rising, _, close = entry_state
            closes = [float(close), *day.records.tolist()]
            if transition := next(_iter_states(closes, (rising, 0), reversal), None):
                exit_index = 2 * (transition[1] - 1) + transition[0]
                entry_state = (
                    day.exit_rising[exit_index],
                    day.exit_times[exit_index],
                    day.exit_closes[exit_index],
                )


def _confirm_swings(
    days: Iterator[SimpleNamespace], reversal: float
) -> Iterator[tuple]:
    for day in days:
        times = [day.time, *day.times.tolist()]
        closes = [day.close, *day.closes.tolist()]
        was_rising, candidate_index = day.rising, 0
        for rising, index in _iter_states(
            closes, (was_rising, candidate_index), reversal
        ):
            if rising != was_rising:
                kind = "high" if was_rising else "low"
                yield day.symbol, times[candidate_index], closes[
                    candidate_index
                ], kind, times[index]
            was_rising, candidate_index = rising, index
