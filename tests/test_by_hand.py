"""Small test cases with hand-calculated results, independent of the reference SQL."""

import pyarrow.parquet as pq
import pytest

from tests import recordings
from tests.compare import assert_rows_equal
from tests.recordings import (
    HOUR,
    MIDNIGHT,
    MINUTE,
    NAN,
    SECOND,
    make_candle,
    make_quote,
    make_kafka_record,
)
from tickloom.plans import catalog, health


def minute_timestamp(minute: int) -> int:
    return MIDNIGHT + minute * MINUTE


def make_book_quote(
    second: int, update_id: int, bid: float, ask: float, sizes=(1.0, 3.0)
) -> dict:
    overrides = {"bestaskprice": ask, "bestbidqty": sizes[0], "bestaskqty": sizes[1]}
    return make_quote("A", MIDNIGHT + second * SECOND, update_id, bid, **overrides)


# Each candle has a turnover of 10. The candle for the minute after the price drop is missing.
CLOSES = {-1: 10.0, 0: 5.0, 2: 20.0}
CANDLES = [
    make_candle("A", minute_timestamp(minute), close)
    for minute, close in CLOSES.items()
]

# Mid prices are 100, 200 and 100. The second quote is duplicated, and the last one is crossed.
QUOTES = [
    make_book_quote(-10, 1, 99.0, 101.0),
    *[make_book_quote(0, 2, 199.0, 201.0, (4.0, 2.0))] * 2,
    make_book_quote(30, 3, 98.0, 102.0),
    make_book_quote(200, 4, 103.0, 102.5),
]
RECORDS = [
    make_kafka_record(b"ab", 3, minute_timestamp(1)),
    make_kafka_record(None, 4, minute_timestamp(0)),
    make_kafka_record(b"c", 9, minute_timestamp(2)),
]

EXPECTED = {
    "candle_gap_fill": (
        "starttime close volume filled",
        [
            *((minute_timestamp(m), close, 10.0, False) for m, close in CLOSES.items()),
            (minute_timestamp(1), 5.0, 0.0, True),
        ],
    ),
    "candle_gaps": (
        "gap_start gap_end minutes",
        [(minute_timestamp(1), minute_timestamp(1), 1)],
    ),
    "daily_running_vwap": (
        "starttime day_volume vwap",
        [
            (minute_timestamp(-1), 10.0, 10.0),
            (minute_timestamp(0), 10.0, 5.0),
            (minute_timestamp(2), 20.0, 8.0),
        ],
    ),
    "max_drawdown": (
        "max_drawdown peak_time trough_time recovery_time",
        [(0.5, minute_timestamp(-1), minute_timestamp(0), minute_timestamp(2))],
    ),
    "quote_at_candle_close": (
        "starttime update_id",
        [(minute_timestamp(-1), 1), (minute_timestamp(0), 3), (minute_timestamp(2), 3)],
    ),
    "quote_bars": (
        "minute_start open_mid close_mid quotes mean_spread_bps",
        [
            (minute_timestamp(-1), 100.0, 100.0, 1, 200.0),
            (minute_timestamp(0), 200.0, 100.0, 2, 250.0),
        ],
    ),
    "time_weighted_spread": (
        "hour_start covered_seconds spread_bps",
        [(MIDNIGHT - HOUR, 10.0, 200.0), (MIDNIGHT, 90.0, 300.0)],
    ),
    "order_flow_imbalance": (
        "minute_start updates buy_flow sell_flow",
        [(minute_timestamp(0), 2, 7.0, 7.0)],
    ),
    "quote_markouts": (
        "heavier_side horizon_seconds quotes up down mean_abs_move_bps",
        [
            ("ask", 1, 1, 0, 0, 0.0),
            ("ask", 10, 1, 1, 0, 10_000.0),
            ("bid", 1, 1, 0, 0, 0.0),
            ("bid", 10, 1, 0, 0, 0.0),
        ],
    ),
    "crossed_quote_episodes": (
        "started_at ended_at quotes max_cross",
        [(MIDNIGHT + 200 * SECOND, None, 1, 0.5)],
    ),
    "topic_partition_health": (
        "bytes missing_offsets holes backward_steps",
        [(3, 4, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "kline_1m_data": CANDLES,
        "order_book_data": QUOTES,
        "book_topic": RECORDS,
    }
    return recordings.write(tmp_path_factory.mktemp("by-hand"), files=1, **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_result(spark, data_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert_rows_equal(
        catalog.discover_jobs()[name](spark, data_dir).select(columns.split()),
        expected_rows,
    )


def test_quarantined_candles_list_violated_rules(spark, tmp_path):
    rows = [
        make_candle("sound", minute_timestamp(0), 5.0),
        make_candle("upside down", minute_timestamp(0), 5.0, high=4.0),
        make_candle(
            "unreadable", minute_timestamp(0), 5.0, volume=NAN, num_trades=None
        ),
    ]
    data_dir = recordings.write(tmp_path, kline_1m_data=rows)
    health.candle_quality_audit(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        pq.read_table(
            tmp_path / "quarantine/candles", columns=["symbol", "high", "broken_rules"]
        ),
        [
            ("upside down", 4.0, ["high_below_low", "outside_range"]),
            ("unreadable", 5.0, ["null_value", "not_finite"]),
        ],
    )


def test_quarantined_quotes_list_violated_rules(spark, tmp_path):
    data_dir = recordings.write(
        tmp_path, order_book_data=[*QUOTES, make_book_quote(5, 1, 101.0, 101.0)]
    )
    health.quote_quality_audit(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        pq.read_table(
            tmp_path / "quarantine/quotes", columns=["update_id", "broken_rules"]
        ),
        [(1, ["id_conflict"]), (1, ["id_conflict", "locked"]), (4, ["crossed"])],
    )
