"""Tests that revision conflict detection gives the same results for skewed and non-skewed keys."""

import math

import pytest
from pyspark.sql.functions import lit

from tests import recordings
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    run_sql,
    create_table_df,
)
from tests.recordings import MIDNIGHT, make_candle
from tickloom.analytics.candles import CANDLE_KEY
from tickloom.monitoring import consistency
from tickloom.operators.skew import has_crowded_key
from tickloom.plans import catalog, health


def make_revision(
    symbol: str | None, num_trades: int | None, **overrides: object
) -> dict:
    defaults = {"num_trades": num_trades, "volume": 5.0, "isKlineClosed": False}
    return make_candle(symbol, MIDNIGHT, 10.0) | defaults | overrides


@pytest.mark.parametrize("crowded", [False, True])
def test_handles_duplicates_ties_and_edge_values_regardless_of_skew(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(consistency, "has_crowded_key", lambda df, keys: lit(crowded))
    rows = [
        *[make_revision("COPIED", 3, isKlineClosed=True)] * 3,
        *(
            make_revision("ZEROS", 3, isKlineClosed=True, volume=zero)
            for zero in (0.0, -0.0)
        ),
        *(make_revision("TIED", 3, volume=volume) for volume in (1.0, 2.0)),
        *(make_revision(None, 3, open=price) for price in (1.0, 2.0)),
        *(
            make_revision("ODD", 3, open=price)
            for price in (1.0, None, math.nan, math.inf)
        ),
        make_revision("ODD", None, open=2.0),
        *(
            make_revision("TWICE", 3, isKlineClosed=True, closetime=ts)
            for ts in (1, 2, 1)
        ),
        *[make_revision("WIDE", -(2**63), isKlineClosed=True)] * 2,
        make_revision("WIDE", 2**63 - 1, volume=4.0),
        *(
            make_revision("FELL", n, volume=volume)
            for n, volume in ((1, 3.0), (2, 9.0), (2, 2.0))
        ),
    ]
    conflicts_df = consistency.revision_conflicts(
        create_table_df(spark, "kline_1m_data", rows)
    )
    assert_rows_equal(
        conflicts_df.drop("interval", "starttime"),
        [
            ("TWICE", 2, True, False, False, False),
            ("WIDE", 2, False, True, False, True),
            ("FELL", 3, False, False, False, True),
        ],
    )
    assert consistency.revision_conflicts(
        create_table_df(spark, "kline_1m_data", [])
    ).isEmpty()


def test_heavily_duplicated_or_revised_candles_are_handled_as_skewed_keys(
    spark, tmp_path
):
    rows = [make_revision(f"S{n // 2}", n, volume=float(n % 7)) for n in range(1_000)]
    rows += [make_revision("COPIED", 1)] * 500 + [make_revision("COPIED", 2, open=1.0)]
    rows += [
        make_revision("REVISED", 100 * n, volume=float(n % 499)) for n in range(500)
    ]
    df = create_table_df(spark, "kline_1m_data", rows)
    skewed_symbols = {
        row["symbol"] for row in df.filter(has_crowded_key(df, CANDLE_KEY)).collect()
    }
    assert skewed_symbols >= {"COPIED", "REVISED"} and len(skewed_symbols) < 100

    data_dir = recordings.write(tmp_path, kline_1m_data=rows)
    expected = run_sql(data_dir, catalog.sql("candle_revision_conflicts"))
    assert_results_equal(health.candle_revision_conflicts(spark, data_dir), expected)
