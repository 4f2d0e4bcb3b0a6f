"""Tests for exactly-once delivery by producers and consumers under failure. Credentials are fake."""

import os
import threading
import time
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests import recordings
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    collect_rows,
    run_sql,
    create_table_df,
)
from tests.faults import FAULT_MESSAGE, UnreliableTable, catch_up_with_crash_recovery
from tests.recordings import (
    MIDNIGHT,
    MINUTE,
    SECOND,
    frame,
    frame_text,
    payload,
    make_quote,
    make_subscription,
)
from tickloom.feeds import BOOK, FEEDS, KLINE
from tickloom.plans import catalog
from tickloom.sources.landing import ParquetFrames, TextFrames
from tickloom.sources.recording import Recording
from tickloom.sources.subscriptions import SymbolList
from tickloom.sources.topics import FileTopic
from tickloom.streaming.deployment import (
    Deployment,
    build_jdbc_options,
    build_kafka_options,
)
from tickloom.streaming.supervisor import ServicesFailedError, Supervisor

QUOTES = [make_quote("AAA", MIDNIGHT + i * SECOND, i) for i in range(6)]
ROWS = [tuple(row.values()) for row in QUOTES]


@pytest.fixture
def site(tmp_path) -> Deployment:
    return Deployment(str(tmp_path / "site"), files_per_batch=1)


@pytest.fixture
def topic(tmp_path) -> FileTopic:
    """Return a file-backed topic containing `QUOTES` in three batches of two."""
    for start in (0, 2, 4):
        batch = recordings.records(QUOTES[start : start + 2], start)
        topic_dir = recordings.add_file(tmp_path, "book_topic", batch)
    return FileTopic(BOOK.topic, topic_dir, files_per_batch=1)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_delivers_exactly_once_despite_producer_and_consumer_crashes(
    spark, data_dirs, site, feed
):
    recording = Recording(spark, data_dirs["awkward"])
    frame_source = replace(recording.frame_source(feed), files_per_batch=1)
    catch_up_with_crash_recovery(
        spark, site.producer(feed, frame_source, recording.subscription_source())
    )
    catch_up_with_crash_recovery(spark, site.consumer(feed))

    expected = run_sql(recording.path, catalog.sql(f"{feed.name}_end_to_end"))
    assert_results_equal(site.table(feed).read(spark), expected)
    rejects_query = f"FROM ({catalog.sql('frame_reject')}) WHERE feed = '{feed.name}'"
    assert_results_equal(
        site.rejects(feed).read(spark), run_sql(recording.path, rejects_query)
    )
    partition_offsets = collect_rows(
        site.topic(feed).read(spark).select("partition", "offset")
    )
    assert len(set(partition_offsets)) == expected.num_rows


@pytest.mark.parametrize("kind", [TextFrames, ParquetFrames])
def test_file_with_old_modification_time_is_published_once(spark, site, tmp_path, kind):
    landing_dir = tmp_path / "book_frames.parquet"
    landing_dir.mkdir()
    producer = site.producer(BOOK, kind(str(landing_dir)), SymbolList(["AAA"]))
    for row, age_days in zip(QUOTES, (0, 30, 0)):
        text = frame_text(payload(row), False)
        existing_files = set(landing_dir.iterdir())
        if kind is TextFrames:
            (landing_dir / f"{row['update_id']}.txt").write_text(text)
        else:
            recordings.add_file(tmp_path, "book_frames", [frame(text)])
        (new_file,) = set(landing_dir.iterdir()) - existing_files
        os.utime(new_file, (time.time() - age_days * 86_400,) * 2)
        producer.catch_up(spark)
    site.consumer(BOOK).catch_up(spark)
    assert_rows_equal(site.table(BOOK).read(spark), ROWS[:3])


def test_reconciliation_counts_reveal_missing_frame(spark, site, tmp_path):
    texts = [
        frame_text(payload(make_quote(s, MIDNIGHT, 1)), False)
        for s in ("AAA", "BBB", None)
    ]
    frame_source = ParquetFrames(
        recordings.add_file(tmp_path, "book_frames", [*map(frame, [*texts, ""])])
    )
    site.producer(BOOK, frame_source, SymbolList(["AAA"])).catch_up(spark)
    site.consumer(BOOK).catch_up(spark)
    recordings.add_file(tmp_path, "book_frames", [frame(texts[0])])
    assert_rows_equal(
        site.account(BOOK, frame_source.read(spark)), [(5, 1, 2, 1, 1, 0)]
    )


def test_frames_are_read_once_before_side_outputs_are_written(spark, site):
    symbols = ("AAA", "AAA", "BBB", None)
    texts = [
        "",
        *(frame_text(payload(make_quote(s, MIDNIGHT, 1)), False) for s in symbols),
    ]
    frames_df = create_table_df(spark, "book_frames", [*map(frame, texts)])
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_append = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def make_table_spy(table):
        def append(df, batch_id):
            rows_read_before_append.append(rows_read.value)
            table.append(df, batch_id)

        return SimpleNamespace(append=append)

    frame_source = SimpleNamespace(
        stream=lambda spark: frames_df.mapInArrow(count_rows, frames_df.schema)
    )
    producer = replace(
        site.producer(BOOK, frame_source, SymbolList(["AAA"])),
        rejects=make_table_spy(site.rejects(BOOK)),
        unsubscribed=make_table_spy(site.unsubscribed(BOOK)),
    )
    producer.process(producer.source(spark), "only")
    assert [*rows_read_before_append, rows_read.value] == [len(texts)] * 3

    site.consumer(BOOK).catch_up(spark)
    assert_rows_equal(site.account(BOOK, frames_df), [(5, 1, 2, 2, 2, 0)])


def test_failed_write_stops_consumer_and_is_retried_on_restart(spark, site, topic):
    consumer = site.consumer(BOOK, topic)
    table = UnreliableTable(consumer.table, failing=2)
    with pytest.raises(StreamingQueryException, match=FAULT_MESSAGE):
        replace(consumer, table=table).catch_up(spark)
    assert consumer.table.read(spark).count() == 2

    for _ in range(2):
        replace(consumer, table=table).catch_up(spark)
    assert table.appends == 4
    assert_rows_equal(consumer.table.read(spark), ROWS)


def test_skip_mode_records_skipped_offsets_and_continues(spark, site, topic, caplog):
    consumer = site.consumer(BOOK, topic, skip_failed_batches=True)
    replace(consumer, table=UnreliableTable(consumer.table, failing=2)).catch_up(spark)

    (skipped,) = site.skipped(BOOK).read(spark).collect()
    skipped_offsets = range(skipped.first_offset, skipped.last_offset + 1)
    assert (
        skipped.records == len(skipped_offsets) == 2
        and FAULT_MESSAGE in skipped.error
        and FAULT_MESSAGE in caplog.text
    )
    assert_rows_equal(
        consumer.table.read(spark),
        [row for row in ROWS if row[0] not in skipped_offsets],
    )


def test_consumer_reprocesses_topic_only_on_replay(spark, site, topic):
    consumer = site.consumer(BOOK, replace(topic, files_per_batch=3))
    for service in (consumer, consumer, consumer.replaying(), consumer):
        service.catch_up(spark)
    assert_rows_equal(consumer.table.read(spark), ROWS * 2)


def test_new_subscription_applies_to_later_frames(spark, site, tmp_path):
    frames = [
        frame(frame_text(payload(make_quote(s, MIDNIGHT, 1)), False))
        for s in ("AAA", "BBB")
    ]
    recording = Recording(spark, recordings.write(tmp_path, files=1))
    producer = site.producer(
        BOOK,
        recording.frame_source(BOOK),
        recording.subscription_source(),
        key_by_symbol=True,
    )
    with Supervisor(spark) as supervisor:
        supervisor.start([producer])
        for symbol in ("aaa", "bbb"):
            recordings.add_file(
                tmp_path, "subscriptions", [make_subscription(symbol, BOOK.channel)]
            )
            recordings.add_file(tmp_path, "book_frames", frames)
            supervisor.drain()
    assert_rows_equal(
        site.topic(BOOK).read(spark).select("key"), [(b"AAA",), (b"AAA",), (b"BBB",)]
    )


def test_one_failing_service_does_not_stop_another(spark, site, topic):
    kline_consumer = site.consumer(KLINE, topic)
    book_consumer = site.consumer(BOOK, topic)
    with pytest.raises(ServicesFailedError) as exc_info, Supervisor(
        spark
    ) as supervisor:
        supervisor.start(
            [
                replace(kline_consumer, table=UnreliableTable(kline_consumer.table, 1)),
                book_consumer,
            ]
        )
        supervisor.drain()
    assert list(exc_info.value.failures) == ["kline-consumer"]
    assert_rows_equal(book_consumer.table.read(spark), ROWS)
    assert not spark.streams.active


def test_graceful_shutdown_completes_in_flight_batch(spark, site, topic):
    consumer = site.consumer(BOOK, replace(topic, files_per_batch=3))
    write_started = threading.Event()

    class SlowTable:
        def append(self, df, batch_id):
            write_started.set()
            time.sleep(1)
            consumer.table.append(df, batch_id)

    with Supervisor(spark) as supervisor:
        supervisor.start([replace(consumer, table=SlowTable())])
        supervisor.wait(stop=write_started)
    assert_rows_equal(consumer.table.read(spark), ROWS)


def test_jdbc_table_is_created_populated_and_read_in_balanced_partitions(
    spark, tmp_path, topic
):
    # Derby ships with Spark and runs in-process.
    jdbc_options = build_jdbc_options(
        {"DB_URL": f"jdbc:derby:{tmp_path}/database;create=true"}
    )
    edge_cases = [
        make_quote("ÖRE ", 0, 7),
        make_quote("", MIDNIGHT + 123_000, 8),
        dict.fromkeys(BOOK.columns),
    ]
    extra_quotes = edge_cases + [
        make_quote("BBB", MIDNIGHT + i * 9 * MINUTE, i) for i in range(320)
    ]
    recordings.add_file(
        tmp_path, "book_topic", recordings.records(extra_quotes, len(QUOTES))
    )
    consumer = Deployment(str(tmp_path), database=jdbc_options).consumer(BOOK, topic)
    consumer.catch_up(spark)

    stored_df = consumer.table.read(spark)
    assert stored_df.schema.simpleString() == BOOK.table_schema().simpleString()
    assert (
        max(
            size
            for _, size in collect_rows(stored_df.groupBy(spark_partition_id()).count())
        )
        < 40
    )
    assert_rows_equal(stored_df, ROWS + [tuple(row.values()) for row in extra_quotes])


def test_kafka_and_jdbc_options_are_read_from_environment():
    environment = {
        "BOOTSTRAP_SERVER": "broker.invalid:9092",
        "KAFKA_API_KEY": "someone",
        "KAFKA_SECRET_KEY": 'hush"\\',
        "DB_URL": "jdbc:postgresql://database.invalid/market",
        "DB_USER": "someone",
        "DB_PASSWORD": "hush",
    }
    deployment = Deployment(
        "root", build_kafka_options(environment), build_jdbc_options(environment)
    )
    topic = deployment.topic(KLINE)
    table = deployment.table(BOOK)

    reader_options = topic.reader_options()
    writer_options = topic.writer_options()
    assert reader_options["subscribe"] == writer_options["topic"] == "kline_data"
    assert reader_options["startingOffsets"] == "earliest"
    assert reader_options["kafka.security.protocol"] == "SASL_SSL"
    assert writer_options["kafka.sasl.jaas.config"].endswith(
        r'username="someone" password="hush\"\\";'
    )
    assert (table.name, table.options["password"]) == (
        "websocket.order_book_data",
        "hush",
    )
    assert "hush" not in repr((deployment, deployment.consumer(BOOK)))


def test_rejects_incomplete_kafka_credentials():
    with pytest.raises(ValueError, match="both"):
        build_kafka_options(
            {"BOOTSTRAP_SERVER": "broker.invalid:9092", "KAFKA_API_KEY": "someone"}
        )
