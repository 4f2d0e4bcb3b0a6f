"""End-to-end CLI tests, from synthetic text frames to job output."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.recordings import (
    MIDNIGHT,
    SECOND,
    make_candle,
    frame_text,
    payload,
    make_quote,
)
from tickloom.cli import main
from tickloom.plans import catalog


@pytest.fixture
def tickloom(spark, monkeypatch):
    """Return a CLI runner that uses the test Spark session and file-backed topics and tables."""
    for env_var in ("BOOTSTRAP_SERVER", "DB_URL"):
        monkeypatch.delenv(env_var, raising=False)
    return lambda command: main(command.split())


def test_ingested_frames_are_readable_by_views_and_jobs(tickloom, tmp_path):
    candle = make_candle("AAA", MIDNIGHT, 5.0)
    latest_quote = make_quote("AAA", MIDNIGHT + SECOND, 2)
    rows_by_feed = {
        "kline": [candle],
        "book": [latest_quote, make_quote("AAA", MIDNIGHT, 1), make_quote("BBB", 0, 3)],
    }
    for feed, rows in rows_by_feed.items():
        lines = [frame_text(payload(row), feed == "kline") for row in rows]
        (tmp_path / f"{feed}.txt").write_text("\n".join([*lines, "pong"]))

    root = tmp_path / "site"
    frame_args = f"--frames {tmp_path}/{{feed}}.txt --frame-format text"
    tickloom(f"run-all --root {root} {frame_args} --symbols AAA --once")
    tickloom(f"job latest_quote --data {root} --output {tmp_path}/latest")
    assert_rows_equal(
        pq.read_table(tmp_path / "latest"), [tuple(latest_quote.values())]
    )

    tickloom(f"live price-board candle-table --root {root} --once")
    for view, expected in {
        "price-board": latest_quote,
        "candle-table": candle | {"origin": "kept"},
    }.items():
        tickloom(f"show {view} --root {root} --output {tmp_path / view}")
        assert_rows_equal(pq.read_table(tmp_path / view), [tuple(expected.values())])

    filter_args = "--symbols AAA --until 2024-03-01T00:00:01"
    tickloom(
        f"job latest_quote --data {root} {filter_args} --output {tmp_path}/earlier"
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "earlier"), [tuple(rows_by_feed["book"][1].values())]
    )

    tickloom(f"replay kline --root {root}")
    tickloom(f"snapshot {tmp_path}/copy --root {root}")
    assert_rows_equal(
        pq.read_table(tmp_path / "copy/kline_1m_data.parquet"),
        [tuple(candle.values())] * 2,
    )


def test_every_job_is_listed_with_a_description(tickloom, capsys):
    tickloom("jobs")
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == catalog.discover_jobs().keys()


def test_missing_table_error_includes_table_name(tickloom, tmp_path):
    with pytest.raises(FileNotFoundError, match="kline_1m_data"):
        tickloom(f"job candle_series --data {tmp_path}")
