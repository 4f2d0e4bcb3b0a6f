"""Command line: the long-running services, and every ready-made job by name.

Broker and database settings come from the environment: BOOTSTRAP_SERVER, KAFKA_API_KEY,
KAFKA_SECRET_KEY, DB_URL, DB_USER and DB_PASSWORD. Without them, topics and tables are files.
"""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import BOOK, FEEDS, KLINE, Feed
from tickloom.plans import catalog
from tickloom.session import build_session
from tickloom.sources.landing import ParquetFrames, TextFrames
from tickloom.sources.recording import Recording, Selection
from tickloom.sources.storage import FILES_PER_BATCH
from tickloom.sources.subscriptions import (
    DEFAULT_SYMBOLS,
    SubscriptionTable,
    SymbolList,
)
from tickloom.sources.topics import RECORDS_PER_BATCH
from tickloom.streaming import candle_views, quote_views
from tickloom.streaming.consumer import Consumer
from tickloom.streaming.deployment import (
    Deployment,
    build_jdbc_options,
    build_kafka_options,
)
from tickloom.streaming.producer import Producer
from tickloom.streaming.service import Service
from tickloom.streaming.supervisor import Supervisor
from tickloom.streaming.views import LiveView

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
FRAME_FORMATS = {"parquet": ParquetFrames, "text": TextFrames}

# Each live view, and the feeds whose topics it reads.
VIEWS = {
    view.name: (view, feeds)
    for view, *feeds in (
        (candle_views.LiveCandles, KLINE),
        (candle_views.CandleTable, KLINE),
        (candle_views.CandleRollup, KLINE),
        (candle_views.PriceAlerts, KLINE),
        (quote_views.PriceBoard, BOOK),
        (quote_views.DistinctQuotes, BOOK),
        (quote_views.SpreadWindows, BOOK),
        (quote_views.QuoteSessions, BOOK),
        (quote_views.CandlesWithQuotes, BOOK, KLINE),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.command(args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    service = (_site_options, _trigger_options)
    add(produce, *service, _producer_options).add_argument("feed", choices=FEED_BY_NAME)
    add(consume, *service, _consumer_options).add_argument("feed", choices=FEED_BY_NAME)
    add(run_all, *service, _producer_options, _consumer_options)
    add(live, *service).add_argument("views", nargs="+", choices=VIEWS)
    add(show, _site_options, _output_options).add_argument("view", choices=VIEWS)
    add(replay, _site_options, _consumer_options).add_argument(
        "feed", choices=FEED_BY_NAME
    )
    add(snapshot, _site_options, _snapshot_options)
    add(jobs)
    add(job, _job_options, _output_options)
    return parser


def _site_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--root", required=True, help="shared folder for checkpoints and files")
    add(
        "--records-per-batch",
        type=int,
        default=RECORDS_PER_BATCH,
        help="limit when reading Kafka",
    )
    add(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="limit when reading files",
    )
    pairs = {"nargs": 2, "action": "append", "default": [], "metavar": ("KEY", "VALUE")}
    add("--kafka-option", help="further option for Spark's Kafka connector", **pairs)
    add("--jdbc-option", help="further option for Spark's JDBC connector", **pairs)


def _trigger_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group().add_argument
    add("--once", action="store_true", help="process the present backlog and stop")
    add(
        "--every",
        type=float,
        default=0,
        metavar="SECONDS",
        help="least time between batches",
    )


def _producer_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--frames", required=True, help="landed frames; {feed} is filled in")
    add("--frame-format", choices=FRAME_FORMATS, default="parquet")
    add("--key-by-symbol", action="store_true", help="key messages by symbol")
    wanted = parser.add_mutually_exclusive_group()
    wanted.add_argument("--subscriptions", help="Parquet table of subscribed streams")
    wanted.add_argument("--symbols", nargs="+", default=DEFAULT_SYMBOLS)


def _consumer_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--exact", action="store_true", help="store amounts as decimals")
    add("--keep-position", action="store_true", help="store partition and offset")
    add(
        "--skip-failed-batches",
        action="store_true",
        help="log a failed write and carry on",
    )


def _snapshot_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output", help="new folder for the recording")
    parser.add_argument("--exact", action="store_true", help="the tables hold decimals")
    parser.add_argument(
        "--subscriptions", help="Parquet table of subscribed streams to include"
    )


def _job_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("name", choices=catalog.discover_jobs(), metavar="name")
    add("--data", required=True, help="a recording, or the root of a deployment")
    add("--database", action="store_true", help="read the stored tables from DB_URL")
    add(
        "--since",
        type=datetime.fromisoformat,
        help="earliest time of stored rows to read, in UTC",
    )
    add(
        "--until",
        type=datetime.fromisoformat,
        help="time before which stored rows must lie",
    )
    add("--symbols", nargs="+", default=(), help="symbols of stored rows to read")
    add("--work-dir", help="where a job that writes keeps its tables")


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; else a preview is printed"
    )


def produce(args: argparse.Namespace) -> None:
    """Publish one feed's landed frames to its topic."""
    _run_services(args, [_build_producer(args, FEED_BY_NAME[args.feed])])


def consume(args: argparse.Namespace) -> None:
    """Append one feed's topic to its table."""
    _run_services(args, [_build_consumer(args, FEED_BY_NAME[args.feed])])


def replay(args: argparse.Namespace) -> None:
    """Append one feed's whole retained topic to its table again, then stop."""
    _build_consumer(args, FEED_BY_NAME[args.feed]).replaying().catch_up(_get_session())


def run_all(args: argparse.Namespace) -> None:
    """Run the producers and consumers of all feeds side by side."""
    producers = [_build_producer(args, feed) for feed in FEEDS]
    _run_services(args, producers, [_build_consumer(args, feed) for feed in FEEDS])


def live(args: argparse.Namespace) -> None:
    """Keep live views of the topics current."""
    site = _build_deployment(args)
    views = [_build_view(site, name) for name in args.views]
    for view in views:
        if isinstance(view, candle_views.CandleTable):
            view.seed(site.table(KLINE).read(_get_session()))
    _run_services(args, views)


def show(args: argparse.Namespace) -> None:
    """Print or export the present content of a live view."""
    _write_or_show(
        _build_view(_build_deployment(args), args.view).read(_get_session()), args
    )


def snapshot(args: argparse.Namespace) -> None:
    """Copy the topics and tables into a recording, so that jobs can run on them."""
    spark = _get_session()
    site = _build_deployment(args)
    recording = Recording(spark, args.output)
    for feed in FEEDS:
        stored = site.table(feed, args.exact).read(spark)
        recording.save(feed, site.topic(feed).read(spark), stored)
    if args.subscriptions:
        recording.save_subscriptions(SubscriptionTable(args.subscriptions).read(spark))


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in catalog.discover_jobs().items():
        print(f"{name:26} {inspect.getdoc(function).splitlines()[0]}")


def job(args: argparse.Namespace) -> None:
    """Run one ready-made job on a recording."""
    function = catalog.discover_jobs()[args.name]
    writes = "work_dir" in inspect.signature(function).parameters
    database = build_jdbc_options(os.environ) if args.database else {}
    if args.database and not database:
        raise SystemExit("--database needs DB_URL to be set.")
    source = Selection(args.data, args.since, args.until, args.symbols, database)
    _write_or_show(
        function(
            _get_session(), source, **({"work_dir": args.work_dir} if writes else {})
        ),
        args,
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("tickloom")


def _build_deployment(args: argparse.Namespace) -> Deployment:
    return Deployment(
        root=args.root,
        kafka=build_kafka_options(os.environ) | dict(args.kafka_option),
        database=build_jdbc_options(os.environ) | dict(args.jdbc_option),
        records_per_batch=args.records_per_batch,
        files_per_batch=args.files_per_batch,
    )


def _build_view(site: Deployment, name: str) -> LiveView:
    kind, feeds = VIEWS[name]
    return kind(f"{site.root}/views/{name}", *map(site.topic, feeds))


def _build_producer(args: argparse.Namespace, feed: Feed) -> Producer:
    path = args.frames.replace("{feed}", feed.name)
    landed = FRAME_FORMATS[args.frame_format](path, args.files_per_batch)
    table = args.subscriptions
    wanted = SubscriptionTable(table) if table else SymbolList(args.symbols)
    return _build_deployment(args).producer(feed, landed, wanted, args.key_by_symbol)


def _build_consumer(args: argparse.Namespace, feed: Feed) -> Consumer:
    return _build_deployment(args).consumer(
        feed,
        exact=args.exact,
        keep_position=args.keep_position,
        skip_failed_batches=args.skip_failed_batches,
    )


def _run_services(args: argparse.Namespace, *stages: Sequence[Service]) -> None:
    """Run all services until SIGINT or SIGTERM, or with `--once` catch up stage after stage."""
    with Supervisor(_get_session()) as supervisor:
        if args.once:
            for stage in stages:
                supervisor.catch_up(stage)
            return
        stop = threading.Event()
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())
        supervisor.start(chain(*stages), {"processingTime": f"{args.every} seconds"})
        supervisor.wait(stop)
