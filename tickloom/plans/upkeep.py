"""Jobs that backfill, clean and compact the stored tables. The source recording is never modified."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import maintenance
from tickloom.feeds import BOOK, KLINE, Feed
from tickloom.sources.layout import partition_by_day, compact_partitions
from tickloom.sources.recording import RecordingSource, Recording
from tickloom.sources.storage import new_temp_path
from tickloom.sources.tables import ParquetTable, new_batch_name


def book_backfill_missing(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the quote table with missing updates from the topic, and return the new rows."""
    return _backfill(Recording(spark, source), BOOK, work_dir)


def kline_backfill_missing(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the candle table with missing revisions from the topic, and return the new rows."""
    return _backfill(Recording(spark, source), KLINE, work_dir)


def book_table_dedup(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Write the quote table without duplicates or all-null rows, and return it."""
    deduplicated_df = maintenance.deduplicate_quotes(
        Recording(spark, source).table(BOOK)
    )
    path = f"{work_dir or new_temp_path(spark, 'dedup')}/tables/distinct_quotes"
    return compact_partitions(
        deduplicated_df, path, partition_by_day("transactiontime")
    )


def kline_daily_archive(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Compact candle revisions into an archive partitioned by day, and return its summary."""
    compacted_df = maintenance.compact_candles(Recording(spark, source).table(KLINE))
    path = f"{work_dir or new_temp_path(spark, 'archive')}/tables/candle_archive"
    return maintenance.summarise_archive(
        compact_partitions(compacted_df, path, partition_by_day("starttime"))
    )


def quote_retention(
    spark: SparkSession, source: RecordingSource, work_dir: str | None = None
) -> DataFrame:
    """Write the latest day of quotes in full and older days downsampled to minutes, and return the table."""
    retained_df = maintenance.apply_quote_retention(
        Recording(spark, source).table(BOOK)
    )
    path = f"{work_dir or new_temp_path(spark, 'retention')}/tables/retained_quotes"
    return compact_partitions(retained_df, path, partition_by_day("transactiontime"))


def _backfill(data: Recording, feed: Feed, work_dir: str | None) -> DataFrame:
    spark, batch_name = data.spark, new_batch_name()
    table = ParquetTable.for_feed(work_dir or new_temp_path(spark, "backfill"), feed)
    table.append_bulk(data.table(feed), "history")
    table.append_bulk(
        maintenance.find_missing_rows(data.records(feed), table.read(spark), feed),
        batch_name,
    )
    return table.read_batch(spark, batch_name)
