"""Test that jobs sorting quotes per symbol return exact results on data skewed by a single burst."""

import random

import pytest

from tests import recordings
from tests.compare import assert_results_equal, run_sql
from tests.recordings import MIDNIGHT, make_quote
from tickloom.analytics import quotes
from tickloom.monitoring import topics
from tickloom.plans import catalog
from tickloom.plans.common import load_quotes


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = random.Random(9)
    tables = recordings.generate_edge_case_tables()
    timestamps = (MIDNIGHT - 1000, MIDNIGHT, MIDNIGHT, MIDNIGHT)
    bids = (97.0, 99.0, 99.0, 100.0)
    burst_quotes = [
        make_quote(
            "AAA", rng.choice(timestamps), i // 2, rng.choice(bids), bestaskprice=100.0
        )
        for i in range(4000)
    ]
    tables["order_book_data"] += burst_quotes
    tables["book_topic"] += recordings.records(burst_quotes, first_offset=2**50)
    return recordings.write(tmp_path_factory.mktemp("burst"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "crossed_quote_episodes",
        "flash_moves",
        "order_flow_imbalance",
        "out_of_order_quotes",
        "quote_markouts",
        "quote_price_history",
        "time_weighted_spread",
    ],
)
def test_splitting_burst_into_blocks_preserves_results(
    spark, data_dir, monkeypatch, name
):
    for module in (quotes, topics):
        monkeypatch.setattr(module, "BLOCK_ROWS", 300)
    assert quotes.quote_history().crowded_rows(load_quotes(spark, data_dir))
    assert_results_equal(
        catalog.discover_jobs()[name](spark, data_dir),
        run_sql(data_dir, catalog.sql(name)),
    )
