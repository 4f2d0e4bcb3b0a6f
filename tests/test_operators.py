"""Test that generic operators match naive implementations regardless of block boundaries."""

import math
import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, timestamp_seconds

from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    group_by_first_column,
    collect_rows,
)
from tickloom.functions.columns import floor_div
from tickloom.operators.asof import as_of_join
from tickloom.operators.components import connected_components
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.latest import max_row_per_key
from tickloom.operators.nearby import with_bounded_windows, with_trailing_aggregates
from tickloom.operators.quantiles import median, percentile_rank, values_at_ranks
from tickloom.operators.runs import runs
from tickloom.operators.series import (
    BLOCK,
    Series,
    previous,
    row_number,
    running_max,
    running_sum,
)


def make_events() -> list[tuple]:
    """Generate sorted (key, second, id, value) rows with key skew, tied times and long gaps."""
    rng = random.Random(1)
    seconds = [*range(-20, 40), 500, 10**6]
    keys = [*rng.choices(["hot", "cold", ""], [8, 1, 1], k=300), "single"]
    values = (-3, 0, 2, 2, 2, 2, 2, 900)
    return sorted(
        (key, rng.choice(seconds), i, rng.choice(values)) for i, key in enumerate(keys)
    )


EVENTS = make_events()


@pytest.fixture(scope="module")
def events(spark):
    df = spark.createDataFrame(EVENTS, "key string, second long, id long, value long")
    yield df.repartition(3).cache()
    spark.catalog.clearCache()


@pytest.fixture(params=[(1, None), (7, None), (10**9, None), (30, 20)], ids=str)
def series(request, spark) -> Series:
    block_seconds, block_rows = request.param
    return Series(
        ("key",), ("second", "id"), floor_div("second", block_seconds), block_rows
    )


def test_oversized_block_is_split_even_with_identical_timestamps(spark):
    skewed_df = spark.range(20_000).selectExpr("'hot' AS key", "0 AS second", "id")
    blocked_df = Series(("key",), ("second", "id"), col("second"), 2_000).with_block(
        skewed_df
    )
    sizes = [size for _, size in collect_rows(blocked_df.groupBy(BLOCK).count())]
    assert sum(sizes) == 20_000 and max(sizes) < 4_000


def test_scans_match_single_window_per_key(events, series):
    key_window = Window.partitionBy("key").orderBy("second", "id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "place": (row_number(), F.row_number().over(key_window)),
        "before": (previous("value"), lag("value").over(key_window)),
        "total": (running_sum("value"), F.sum("value").over(key_window)),
        "peak": (running_max("id"), F.max("id").over(key_window)),
        "earlier_peak": (
            running_max("id", include_own=False),
            F.max("id").over(preceding_window),
        ),
    }
    actual = series.scan(events, **{name: scan for name, (scan, _) in cases.items()})
    assert_results_equal(
        actual,
        events.withColumns(
            {name: window_expr for name, (_, window_expr) in cases.items()}
        ),
    )


@pytest.mark.parametrize("block", [1, 7, 10**9])
def test_bounded_windows_match_single_window_per_key(events, block):
    def build_window_columns(window):
        return {
            "total": F.sum("value").over(window.orderBy("second").rangeBetween(-9, 2))
        }

    actual = with_bounded_windows(
        events,
        ["key"],
        col("second"),
        build_window_columns,
        block=block,
        back=9,
        ahead=2,
    )
    assert_results_equal(
        actual, events.withColumns(build_window_columns(Window.partitionBy("key")))
    )


@pytest.mark.parametrize("include_now", [True, False])
def test_trailing_aggregates_match_sliding_window(events, include_now):
    timestamped_df = events.withColumn("time", timestamp_seconds("second"))
    aggregates = {f.__name__: (f, "value") for f in (count, F.sum, F.min, F.max)}
    bounds = (-9, 0) if include_now else (-10, -1)
    window = Window.partitionBy("key").orderBy("second").rangeBetween(*bounds)
    assert_results_equal(
        with_trailing_aggregates(
            timestamped_df,
            ["key"],
            "time",
            timedelta(seconds=10),
            aggregates,
            include_now,
        ),
        timestamped_df.withColumns(
            {name: f(column).over(window) for name, (f, column) in aggregates.items()}
        ),
    )


def test_runs_continue_across_blocks(events, series):
    expected = []
    for key, rows in group_by_first_column(EVENTS).items():
        key_runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        ends = [run[0][0] for run in key_runs[1:]] + [None]
        for run_number, (run, end) in enumerate(zip(key_runs, ends), start=1):
            start, _, value = run[0]
            expected.append(
                (key, run_number, value, start, end, len(run), max(r[1] for r in run))
            )
    assert_rows_equal(runs(events, series, ["value"], maxima=["id"]), expected)


def test_as_of_join_matches_latest_strictly_earlier_event(spark, events):
    probes = [
        (key, at)
        for key in ("hot", "single", "absent")
        for at in (-20, 0, 0, 499, 10**7)
    ]
    joined_df = as_of_join(
        probes=spark.createDataFrame(probes, "key string, at long"),
        probe_time=timestamp_seconds("at"),
        events=events.withColumn("time", timestamp_seconds("second")),
        event_order=["time", "id"],
        keys=["key"],
        block=timedelta(seconds=7),
    )

    def find_previous_id(key: str, probe_time: int) -> int | None:
        return next(
            (
                i
                for k, second, i, _ in reversed(EVENTS)
                if k == key and second < probe_time
            ),
            None,
        )

    assert_rows_equal(
        joined_df.select("key", "at", "latest.id"),
        [(*probe, find_previous_id(*probe)) for probe in probes],
    )


def test_order_statistics_are_exact(events):
    values_by_key = {
        key: sorted(i * v for _, i, v in rows)
        for key, rows in group_by_first_column(EVENTS).items()
    }
    scaled_df = events.withColumn("value", col("id") * col("value"))
    percentiles = (1, 50, 99, 100)
    assert_rows_equal(
        values_at_ranks(
            scaled_df,
            ["key"],
            "value",
            {f"p{p}": percentile_rank(p) for p in percentiles},
        ),
        [
            (key, len(xs), *(xs[math.ceil(p * len(xs) / 100) - 1] for p in percentiles))
            for key, xs in values_by_key.items()
        ],
    )
    assert_rows_equal(
        median(scaled_df, ["key"], "value"),
        [
            (key, len(xs), float(statistics.median(xs)))
            for key, xs in values_by_key.items()
        ],
    )


def test_max_row_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", None, 9),
        ("a", -math.inf, 1),
        ("b", math.inf, 9),
        ("b", math.nan, None),
    ]
    actual = max_row_per_key(
        spark.createDataFrame(rows, "key string, x double, y int"), ["key"], "xy"
    )
    assert_rows_equal(actual, [rows[1], rows[3]])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(150, i) for i in range(100, 150)]
        + [(200, 200)]
    )
    actual = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    components = (range(61), range(100, 151), range(200, 201))
    assert_rows_equal(
        actual, [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(5000, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, events, capsys, max_bytes, join
):
    keys_df = spark.createDataFrame([("cold",), ("x" * 1000,), (None,)], "key string")
    joined_df = events.join(broadcast_if_small(keys_df, max_bytes), "key", "left_semi")
    assert_rows_equal(joined_df, [row for row in EVENTS if row[0] == "cold"])
    joined_df.explain()
    assert join in capsys.readouterr().out.partition("Initial Plan")[0]
