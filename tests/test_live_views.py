"""Test that live views update after each batch and final results do not depend on batching."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import recordings
from tests.compare import assert_rows_equal, run_sql
from tests.faults import catch_up_with_crash_recovery
from tests.recordings import DAY, MIDNIGHT, MINUTE, SECOND, make_candle, make_quote
from tickloom.feeds import BOOK, KLINE
from tickloom.plans import catalog
from tickloom.sources.recording import Recording
from tickloom.streaming import candle_views, quote_views

# Maps the job that provides a view's reference SQL to the view class and its input feeds.
VIEWS = {
    "live_candle_series": (candle_views.LiveCandles, KLINE),
    "candle_table_upsert": (candle_views.CandleTable, KLINE),
    "stream_candle_rollup": (candle_views.CandleRollup, KLINE),
    "stream_price_alerts": (candle_views.PriceAlerts, KLINE),
    "live_latest_quote": (quote_views.PriceBoard, BOOK),
    "stream_quote_dedup": (quote_views.DistinctQuotes, BOOK),
    "stream_spread_windows": (quote_views.SpreadWindows, BOOK),
    "stream_quote_sessions": (quote_views.QuoteSessions, BOOK),
    "stream_candle_quote_join": (quote_views.CandlesWithQuotes, BOOK, KLINE),
}


@pytest.fixture(scope="module")
def interrupted(spark, data_dirs, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield each view's result after three out-of-order batches, with the second one replayed."""
    recording = Recording(spark, data_dirs["awkward"])
    root = tmp_path_factory.mktemp("views")

    def run_view(view_cls, *feeds) -> pa.Table:
        topics = (replace(recording.topic(feed), files_per_batch=1) for feed in feeds)
        view = view_cls(str(root / view_cls.name), *topics)
        if isinstance(view, candle_views.CandleTable):
            view.seed(recording.table(KLINE))
        catch_up_with_crash_recovery(spark, view)
        return view.read(spark).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_view, *view_spec) for name, view_spec in VIEWS.items()}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data(spark, tmp_path) -> Recording:
    return Recording(spark, recordings.write(tmp_path, files=1))


@pytest.fixture
def deliver(spark, tmp_path):
    """Publish one feed's rows `delay` after their event time, then update and read the view."""

    def publish_and_read(view, *rows, delay=0):
        records = [
            r | {"timestamp": r["timestamp"] + delay} for r in recordings.records(rows)
        ]
        topic = "kline_topic" if "close" in rows[0] else "book_topic"
        recordings.add_file(tmp_path, topic, records)
        view.catch_up(spark)
        return view.read(spark)

    return publish_and_read


@pytest.mark.parametrize("name", VIEWS)
def test_single_row_batch_has_bounded_write_amplification(data, deliver, name):
    view_cls, *feeds = VIEWS[name]
    view = view_cls(f"{data.path}/view", *map(data.topic, feeds))

    def make_row(feed, symbol: int, minute: int, revision: int = 0) -> dict:
        time = MIDNIGHT + minute * MINUTE
        price = 100.0 + minute % 2 + revision
        if feed is KLINE:
            return make_candle(f"S{symbol}", time, price)
        return make_quote(f"S{symbol}", time + revision * SECOND, minute, price)

    def count_rows_per_file() -> dict[Path, int]:
        return {
            file: pq.read_metadata(file).num_rows
            for file in Path(view.path).rglob("part-*.parquet")
        }

    for feed in feeds:
        view_df = deliver(
            view,
            *(make_row(feed, s, minute) for s in range(30) for minute in range(60)),
        )
    assert view_df.count() >= 30
    counts_before = count_rows_per_file()
    deliver(view, make_row(feeds[0], 7, 5, revision=3), delay=MINUTE)
    assert (
        0
        < sum(
            n for file, n in count_rows_per_file().items() if file not in counts_before
        )
        <= 6
    )


def test_correction_retracts_alert_in_next_hour(data, deliver):
    view = candle_views.PriceAlerts(f"{data.path}/view", data.topic(KLINE))
    alerts_df = deliver(
        view,
        make_candle("A", MIDNIGHT - MINUTE, 100.0),
        make_candle("A", MIDNIGHT, 101.0),
    )
    assert_rows_equal(alerts_df, [("A", MIDNIGHT, 100.0, 101.0, 1.0)])
    assert_rows_equal(
        deliver(
            view, make_candle("A", MIDNIGHT - MINUTE, 100.75, num_trades=4), delay=DAY
        ),
        [],
    )


def test_late_quote_merges_two_sessions(data, deliver):
    view = quote_views.QuoteSessions(f"{data.path}/view", data.topic(BOOK))
    start = MIDNIGHT - 30 * SECOND
    end = MIDNIGHT + 30 * SECOND
    assert (
        deliver(view, make_quote("A", start, 1), make_quote("A", end, 3)).count() == 2
    )
    merged_df = deliver(view, make_quote("A", MIDNIGHT, 2, bid=98.0), delay=MINUTE)
    assert_rows_equal(merged_df, [("A", start, end, 3, 98.0, 99.25)])


def test_late_quotes_update_already_written_candle(data, deliver):
    view = quote_views.CandlesWithQuotes(
        f"{data.path}/view", data.topic(BOOK), data.topic(KLINE)
    )
    first_start = MIDNIGHT - 9 * MINUTE
    second_start = MIDNIGHT - 30 * SECOND
    assert_rows_equal(deliver(view, make_quote("A", first_start, 1)), [])
    initial_df = deliver(
        view, make_candle("A", first_start, 5.0), make_candle("A", second_start, 6.0)
    )
    assert_rows_equal(
        initial_df.select("starttime", "quotes"), [(first_start, 1), (second_start, 0)]
    )
    updated_df = deliver(
        view,
        make_quote("A", second_start + MINUTE - 1000, 2),
        make_quote("A", second_start + MINUTE, 3),
    )
    assert_rows_equal(
        updated_df.select("starttime", "quotes"), [(first_start, 1), (second_start, 1)]
    )


def test_messages_beyond_allowed_lateness_are_quarantined(spark, data, deliver):
    view = candle_views.LiveCandles(f"{data.path}/view", data.topic(KLINE))
    assert_rows_equal(
        deliver(view, make_candle("A", MIDNIGHT, 5.0), delay=10 * MINUTE), []
    )
    assert_rows_equal(
        view.untimely(KLINE).read(spark).select("offset", "close"), [(0, 5.0)]
    )
