"""Tests that a table updated in many small batches stays correct and fast to read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, timestamp_micros
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.recordings import HOUR
from tickloom.sources import segments, storage
from tickloom.sources.layout import partition_by_hour

SCHEMA = StructType().add("time", "timestamp").add("total", "long")


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("time").agg(F.sum("total").alias("total"))


def create_unit_counts_df(spark, *timestamps: int) -> DataFrame:
    micros_df = spark.range(1).select(explode(lit(list(timestamps))).alias("micros"))
    return micros_df.select(
        timestamp_micros("micros").alias("time"), lit(1).cast("long").alias("total")
    )


def test_batch_retries_are_idempotent_and_deletes_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(segments, "MERGE_WIDTH", 2)
    table = segments.UpsertTable(
        str(tmp_path), SCHEMA, partition_by_hour("time"), ["time"]
    )
    table.merge(create_unit_counts_df(spark, 7, HOUR), add_up, "b0")
    for batch_id in ("b1", "b2", "b2", "b3", "b4", "b5", "b5", "b6", "b7"):
        if batch_id == "b3":
            deleted_df = create_unit_counts_df(spark, 7)
            table.put(
                deleted_df.limit(0),
                table.scope(deleted_df),
                batch_id,
                withdrawn=deleted_df,
            )
        else:
            table.merge(create_unit_counts_df(spark, 0), add_up, batch_id)
    assert_rows_equal(table.read(spark), [(0, 6), (HOUR, 1)])
    assert (
        len(table.read(spark).inputFiles()) <= 5
        and len(list(tmp_path.glob("*/segment=*"))) <= 7
    )


def test_deletes_only_directories_owned_by_this_process(spark, tmp_path):
    owned_dir = tmp_path / "own"
    unowned_dir = tmp_path / "foreign"
    for directory in (owned_dir, unowned_dir):
        directory.mkdir()
    storage.register_owned_dirs([str(owned_dir)])
    storage.delete_owned_dirs(spark, [str(owned_dir), str(unowned_dir)])
    assert list(tmp_path.iterdir()) == [unowned_dir]


def test_release_materialized_deletes_files(spark):
    materialized_df = storage.materialize(spark.range(3))
    file, *_ = materialized_df.inputFiles()
    storage.release_materialized(materialized_df)
    assert not storage.exists(spark, file)
