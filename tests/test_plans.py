"""Physical plan checks that keep jobs efficient at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tickloom.plans import catalog
from tickloom.sources.storage import get_shared_root


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def plan_of(session, data_dirs, capsys):
    def explain(job_name: str) -> str:
        catalog.discover_jobs()[job_name](session, data_dirs["sample"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed_plans(session, data_dirs, capsys, monkeypatch):
    """Return a helper that captures the final plans of a job's intermediate tables and result."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    def explain(job_name: str) -> str:
        result_df = catalog.discover_jobs()[job_name](session, data_dirs["sample"])
        plans = []
        for df in (*written_dfs, result_df):
            df.collect()
            df.explain()
            plans.append(
                capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]
            )
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("subscription_filter", 2),
        ("json_encode", 0),
        ("book_normalize", 0),
        ("candle_series", 1),
        ("latest_quote", 1),
        ("candle_revision_conflicts", 1),
        ("candle_rollups", 2),
        ("rolling_24h_ticker", 2),
        ("volume_spikes", 2),
        ("quote_snapshots", 2),
        ("quote_bars", 2),
    ],
)
def test_job_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|InArrow", plan
    )


def test_subscriptions_are_broadcast_and_frames_are_parsed_once(plan_of):
    plan = plan_of("subscribed_candles")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count('{"end_of_text":') == 1


@pytest.mark.parametrize("name", ["subscribed_candles", "kline_extract"])
def test_all_fields_share_one_number_formatting_expression(plan_of, name):
    assert plan_of(name).count("regexp_extract_all(") == 1


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("quote_at_candle_close", ["kline_1m_data", "order_book_data"]),
        ("bollinger_bands", ["kline_1m_data"]),
        ("market_beta", ["kline_1m_data"]),
        ("topic_partition_health", ["book_topic", "kline_topic"]),
    ],
)
def test_job_scans_each_table_once(executed_plans, name, tables):
    assert (
        sorted(re.findall(r"FileScan .*/sf0.01/(\w+)\.parquet", executed_plans(name)))
        == tables
    )


def test_markouts_pre_aggregate_before_shuffling_by_symbol(executed_plans):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(symbol#\d+, \d+\).*\n(.*)",
        executed_plans("quote_markouts"),
    )
    assert shuffle_inputs and all("partial_max" in node for node in shuffle_inputs)


def test_scans_apply_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(interval,1m)" in plan_of("candle_rollups")
    assert "GreaterThan(bestbidprice,0.0)" in plan_of("quote_bars")
    assert "value:string" not in plan_of("connection_summary")


def test_stratified_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("quote_stratified_sample"))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
