"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
import statistics
from collections import Counter

import pytest

from tests.compare import (
    assert_rows_equal,
    group_by_first_column,
    collect_rows,
    run_sql,
    select,
    create_table_df,
)
from tests.recordings import MIDNIGHT, SECOND, make_quote
from tickloom.analytics import summaries
from tickloom.analytics.quotes import clean_quotes
from tickloom.feeds import BOOK
from tickloom.plans import liquidity
from tickloom.sources.recording import Recording


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT symbol, coalesce(day, 'all'), list(spread ORDER BY spread)
        FROM (SELECT *, transactiontime::DATE::VARCHAR AS day FROM quotes)
        GROUP BY symbol, ROLLUP (day)
    """
    exact = {
        (s, period): xs
        for s, period, xs in collect_rows(select(data_dir, "quotes", query))
    }
    actual = collect_rows(liquidity.approx_spread_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(xs)) for key, xs in exact.items()
    )
    for symbol, period, n, *estimates in actual:
        spreads = exact[symbol, period]
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((p - 0.005) * n)
            max_rank = math.ceil((p + 0.005) * n) + 1
            assert (
                spreads[max(min_rank, 1) - 1]
                <= estimate
                <= spreads[min(max_rank, n) - 1]
            )


def test_distinct_updates_are_within_five_percent(spark, data_dir):
    query = """
        SELECT symbol, period, count(*), count(DISTINCT update_id)
        FROM order_book_data, unnest([
            strftime(transactiontime, '%Y-%m-%d %H'), strftime(transactiontime, '%Y-%m-%d'), 'all'
        ]) AS periods(period)
        WHERE symbol IS NOT NULL AND update_id IS NOT NULL AND transactiontime IS NOT NULL
        GROUP BY ALL
    """
    exact = sorted(collect_rows(run_sql(data_dir, query)))
    actual = sorted(collect_rows(liquidity.approx_distinct_updates(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_update_sketches_have_bounded_size_and_count_duplicate_ids_once(spark):
    rows = [
        make_quote("AAA", MIDNIGHT + i * SECOND // 8, i % 40_000) for i in range(57_600)
    ]
    sketches_df = summaries.hourly_update_sketches(
        create_table_df(spark, "order_book_data", rows)
    )
    num_registers, header_bytes = 2**14, 40
    assert all(
        len(sketch) <= num_registers + header_bytes
        for *_, sketch in collect_rows(sketches_df)
    )
    actual = {
        period: n
        for _, period, _, n in collect_rows(summaries.distinct_updates(sketches_df))
    }
    hourly_counts = dict.fromkeys(("2024-03-01 00", "2024-03-01 01"), 28_800)
    assert actual == pytest.approx(
        hourly_counts | {"2024-03-01": 40_000, "all": 40_000}, rel=0.05
    )


def test_sample_is_uniform_and_weighted(spark, data_dir):
    query = f"SELECT {', '.join(BOOK.columns)} FROM quotes"
    population = collect_rows(select(data_dir, "quotes", query))
    times_by_symbol = group_by_first_column((row[1], row[7]) for row in population)
    sample = collect_rows(liquidity.quote_stratified_sample(spark, data_dir))

    sample_sizes = {
        symbol: min(len(times), 200) for symbol, times in times_by_symbol.items()
    }
    assert len(set(sample)) == len(sample) and {row[:8] for row in sample} <= set(
        population
    )
    assert Counter(row[1] for row in sample) == sample_sizes
    assert all(
        row[8] == len(times_by_symbol[row[1]]) / sample_sizes[row[1]] for row in sample
    )

    median_times = {
        symbol: statistics.median(t for (t,) in ts)
        for symbol, ts in times_by_symbol.items()
    }
    expected_before_median = sum(
        sample_sizes[s] / len(times_by_symbol[s])
        for _, s, *_, time in population
        if time < median_times[s]
    )
    actual_before_median = sum(row[7] < median_times[row[1]] for row in sample)
    assert abs(actual_before_median - expected_before_median) <= 2.5 * math.sqrt(
        len(sample)
    )


def test_sample_ignores_row_order_and_duplicates(spark, data_dirs):
    stored_df = Recording(spark, data_dirs["awkward"]).table(BOOK)
    first_sample_df, second_sample_df = (
        summaries.stratified_sample(clean_quotes(df))
        for df in (stored_df, stored_df.union(stored_df).repartition(5))
    )
    assert_rows_equal(first_sample_df, collect_rows(second_sample_df))
