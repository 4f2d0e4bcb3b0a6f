"""Tests that backfills and rewrites are safe to rerun and that reports detect missing data."""

import json

import pytest

from tests import recordings
from tests.compare import assert_rows_equal, assert_results_equal, create_table_df
from tests.recordings import (
    DAY,
    MIDNIGHT,
    MINUTE,
    make_candle,
    frame,
    frame_text,
    payload,
    make_quote,
)
from tickloom.analytics.candles import current_candles
from tickloom.feeds import BOOK, KLINE
from tickloom.ingest.messages import to_rows
from tickloom.monitoring.topics import consumer_lag
from tickloom.plans import health, upkeep
from tickloom.sources.recording import Recording
from tickloom.sources.tables import ParquetTable
from tickloom.sources.topics import POSITION_COLUMNS


@pytest.mark.parametrize(
    ("job", "feed"),
    [(upkeep.book_backfill_missing, BOOK), (upkeep.kline_backfill_missing, KLINE)],
)
def test_backfill_is_idempotent(spark, data_dirs, tmp_path, job, feed):
    data_dir = data_dirs["awkward"]
    work_dir = str(tmp_path)
    appended_count = job(spark, data_dir, work_dir).count()
    assert appended_count > 0 and job(spark, data_dir, work_dir).isEmpty()
    count_before, count_after = (
        Recording(spark, path).table(feed).count() for path in (data_dir, work_dir)
    )
    assert count_after == count_before + appended_count


def test_backfill_adds_corrections_and_revisions_with_nulls(spark, tmp_path):
    stored = [
        make_candle("A", MIDNIGHT, 1.0),
        make_candle("B", MIDNIGHT, 1.0, volume=None),
    ]
    missing = [
        make_candle("A", MIDNIGHT, 2.0),
        make_candle("C", MIDNIGHT, 1.0, num_trades=None),
    ]
    topic_records = recordings.records(
        [*stored, *missing, missing[0], make_candle(None, MIDNIGHT, 1.0)]
    )
    data_dir = recordings.write(
        tmp_path, kline_1m_data=stored, kline_topic=topic_records
    )
    assert_rows_equal(
        upkeep.kline_backfill_missing(spark, data_dir),
        [tuple(r.values()) for r in missing],
    )


def test_backfilled_candles_match_full_ingest(spark, data_dir, tmp_path):
    upkeep.kline_backfill_missing(spark, data_dir, str(tmp_path))
    recording = Recording(spark, data_dir)
    backfilled_df = Recording(spark, str(tmp_path)).table(KLINE)
    full_ingest_df = recording.table(KLINE).union(
        to_rows(recording.records(KLINE), KLINE)
    )
    assert_results_equal(
        current_candles(backfilled_df), current_candles(full_ingest_df)
    )


FIRST = make_quote("A", MIDNIGHT, 1)
SECOND = make_quote("A", MIDNIGHT, 2)
UNREADABLE = dict.fromkeys(BOOK.columns)


@pytest.fixture
def lagging_topic(spark):
    """Return records for a duplicated quote, a deliberately truncated message and another quote."""
    messages = [
        json.dumps(recordings.make_message(row)).encode()
        for row in (FIRST, FIRST, SECOND)
    ]
    values = [*messages[:2], messages[2][:9], messages[2]]
    records = [
        recordings.make_kafka_record(value, n) | {"partition": 0}
        for n, value in enumerate(values)
    ]
    return create_table_df(spark, "book_topic", records)


@pytest.mark.parametrize(
    ("stored", "pending", "resume_offset"),
    [
        ([FIRST], 3, 1),
        ([FIRST, FIRST, UNREADABLE], 1, 3),
        ([UNREADABLE, UNREADABLE, FIRST, FIRST], 2, 2),
        ([FIRST, FIRST, UNREADABLE, SECOND], 0, 4),
    ],
    ids=["one copy", "all but the last", "older unreadable rows", "all"],
)
def test_resume_offset_does_not_skip_duplicate_or_malformed_records(
    spark, lagging_topic, stored, pending, resume_offset
):
    lag_df = consumer_lag(
        lagging_topic, create_table_df(spark, "order_book_data", stored), BOOK
    )
    assert_rows_equal(
        lag_df.select("pending", "resume_offset"), [(pending, resume_offset)]
    )


def test_consumer_lag_uses_stored_offsets_when_available(lagging_topic):
    stored_df = to_rows(lagging_topic, BOOK, keep=POSITION_COLUMNS).filter("offset > 0")
    assert_rows_equal(
        consumer_lag(lagging_topic, stored_df, BOOK).select("pending", "resume_offset"),
        [(1, 0)],
    )


def test_bulk_append_avoids_small_files_from_many_input_partitions(spark, tmp_path):
    df = create_table_df(
        spark, "order_book_data", [make_quote("A", n % 6 * DAY, n) for n in range(600)]
    )
    ParquetTable.for_feed(str(tmp_path), BOOK).append_bulk(df.repartition(16), "bulk")
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 6


def test_archive_rerun_overwrites_only_affected_day_partitions(spark, tmp_path):
    old_rows = [
        make_candle("OLD", MIDNIGHT - DAY, 1.0),
        make_candle("OLD", MIDNIGHT, 1.0),
    ]
    new_rows = [make_candle("NEW", MIDNIGHT, 1.0), make_candle("NEW", MIDNIGHT, 2.0)]
    for name, rows in {"first": old_rows, "second": new_rows}.items():
        data_dir = recordings.write(tmp_path / name, kline_1m_data=rows)
        report_df = upkeep.kline_daily_archive(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        report_df.selectExpr("string(day)", "symbol", "candles", "revisions"),
        [("2024-02-29", "OLD", 1, 1), ("2024-03-01", "NEW", 1, 2)],
    )


def test_reconciliation_counts_missing_and_duplicated_frames(spark, tmp_path):
    missing = make_quote("AAA", MIDNIGHT, 1)
    duplicated = make_quote("AAA", MIDNIGHT, 2, bestaskqty=None)
    delivered = make_quote("AAA", MIDNIGHT + MINUTE, 3)
    unsubscribed = make_quote("BBB", MIDNIGHT, 4)
    older = make_quote("AAA", MIDNIGHT - MINUTE, 0)
    texts = [
        frame_text(payload(row), False)
        for row in (missing, missing, duplicated, delivered, unsubscribed)
    ]
    data_dir = recordings.write(
        tmp_path,
        subscriptions=[recordings.make_subscription("aaa", BOOK.channel)],
        book_frames=[frame(text) for text in (*texts, "")],
        book_topic=recordings.records([older, duplicated, duplicated, delivered]),
    )
    assert_rows_equal(
        health.frame_topic_reconcile(spark, data_dir),
        [
            ("book", "AAA", MIDNIGHT, 3, 2, 2, 1),
            ("book", "AAA", MIDNIGHT + MINUTE, 1, 1, 0, 0),
        ],
    )
