"""Tests that time range and symbol filters are pushed down to file and JDBC sources."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.compare import assert_rows_equal, create_table_df
from tests.recordings import HOUR, MIDNIGHT, make_quote
from tickloom.feeds import BOOK
from tickloom.plans.liquidity import latest_quote
from tickloom.sources.recording import Recording, Selection
from tickloom.streaming.deployment import Deployment, build_jdbc_options

QUOTES = [
    make_quote(symbol, MIDNIGHT + n * HOUR, n)
    for symbol in "AB"
    for n in range(-48, 72)
]
SINCE = datetime(2024, 3, 1, 20)
UNTIL = datetime(2024, 3, 2, 6, tzinfo=timezone(timedelta(hours=2)))


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def test_selection_prunes_day_partitions(session, tmp_path, capsys):
    Deployment(str(tmp_path)).table(BOOK).append(
        create_table_df(session, "order_book_data", QUOTES), "all"
    )
    selection = Selection(str(tmp_path), SINCE, UNTIL, ["B"])
    assert_rows_equal(
        Recording(session, selection).table(BOOK).select("update_id"),
        [(n,) for n in range(20, 28)],
    )
    latest_quote(session, selection).explain()
    partition_filters, pushed_filters = (
        capsys.readouterr().out.partition("PartitionFilters")[2].split("PushedFilters")
    )
    assert (
        ">= 2024-03-01" in partition_filters
        and "<= 2024-03-02" in partition_filters
        and "(symbol,B)" in pushed_filters
    )


def test_jdbc_selection_pushes_down_filters_and_reads_in_parallel(
    session, tmp_path, capsys
):
    # Derby ships with Spark and runs in-process. It cannot compare the text columns.
    jdbc_options = build_jdbc_options(
        {"DB_URL": f"jdbc:derby:{tmp_path}/database;create=true"}
    )
    table = Deployment(str(tmp_path), database=jdbc_options).table(BOOK)
    table.append(create_table_df(session, "order_book_data", QUOTES), "all")

    selection = Selection(str(tmp_path), SINCE, UNTIL, database=jdbc_options)
    assert_rows_equal(
        latest_quote(session, selection).select("symbol", "update_id"),
        [("A", 27), ("B", 27)],
    )
    latest_quote(
        session, Selection(str(tmp_path), SINCE, UNTIL, ["B"], jdbc_options)
    ).explain()
    scan = capsys.readouterr().out.partition("JDBCRelation")[2]
    assert "numPartitions=10" in scan
    assert "*EqualTo(symbol,B)" in scan and "*LessThan(transactiontime" in scan
