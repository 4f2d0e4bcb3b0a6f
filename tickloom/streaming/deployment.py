"""Configuration of the topics, tables and checkpoints used by producers and consumers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from tickloom.feeds import Feed
from tickloom.functions.columns import all_not_null
from tickloom.ingest.frames import REJECT_SCHEMA
from tickloom.sources.landing import FrameSource
from tickloom.sources.layout import partition_by_day, get_topic_path
from tickloom.sources.storage import FILES_PER_BATCH
from tickloom.sources.subscriptions import Subscriptions
from tickloom.sources.tables import JdbcTable, ParquetTable, Table
from tickloom.sources.topics import (
    RECORDS_PER_BATCH,
    FileTopic,
    KafkaTopic,
    Topic,
    prepend_position_fields,
)
from tickloom.streaming.consumer import SKIPPED_SCHEMA, Consumer
from tickloom.streaming.producer import UNSUBSCRIBED_SCHEMA, Producer

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def build_kafka_options(environment: Mapping[str, str]) -> dict[str, str]:
    """Build Kafka options from BOOTSTRAP_SERVER, plus KAFKA_API_KEY and KAFKA_SECRET_KEY (SASL)."""
    if not environment.get("BOOTSTRAP_SERVER"):
        return {}
    options = {"kafka.bootstrap.servers": environment["BOOTSTRAP_SERVER"]}
    key = environment.get("KAFKA_API_KEY")
    secret = environment.get("KAFKA_SECRET_KEY")
    if bool(key) != bool(secret):
        raise ValueError("Set both KAFKA_API_KEY and KAFKA_SECRET_KEY, or neither.")
    if key and secret:
        jaas_config = f"{_PLAIN_LOGIN_MODULE} required username={_escape_and_quote(key)} password={_escape_and_quote(secret)};"
        options["kafka.security.protocol"] = "SASL_SSL"
        options["kafka.sasl.mechanism"] = "PLAIN"
        options["kafka.sasl.jaas.config"] = jaas_config
    return options


def build_jdbc_options(environment: Mapping[str, str]) -> dict[str, str]:
    """Build JDBC options from DB_URL, DB_USER and DB_PASSWORD."""
    if not environment.get("DB_URL"):
        return {}
    env_vars = {"url": "DB_URL", "user": "DB_USER", "password": "DB_PASSWORD"}
    options = {
        key: environment[name] for key, name in env_vars.items() if name in environment
    }
    if options["url"].startswith("jdbc:postgresql:"):
        options |= {"driver": "org.postgresql.Driver", "reWriteBatchedInserts": "true"}
    return options


def _escape_and_quote(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class Deployment:
    """Settings for one deployment. Checkpoints and rejects go under `root`, on shared storage.

    Topics use Kafka if `kafka` options are set, and tables use JDBC if `database` options are set.
    Otherwise they are also stored as files under `root`.
    """

    root: str
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_batch: int = RECORDS_PER_BATCH
    files_per_batch: int = FILES_PER_BATCH

    def topic(self, feed: Feed) -> Topic:
        if self.kafka:
            return KafkaTopic(feed.topic, self.kafka, self.records_per_batch)
        return FileTopic(
            feed.topic, get_topic_path(self.root, feed), self.files_per_batch
        )

    def table(
        self, feed: Feed, exact: bool = False, keep_position: bool = False
    ) -> Table:
        if self.database:
            return JdbcTable(feed.table, feed.time_column, self.database)
        schema = feed.table_schema(exact)
        schema = prepend_position_fields(schema) if keep_position else schema
        return ParquetTable.for_feed(self.root, feed, schema)

    def rejects(self, feed: Feed) -> ParquetTable:
        path = f"{self.root}/rejects/{feed.name}"
        return ParquetTable(path, REJECT_SCHEMA, partition_by_day("received_at"))

    def unsubscribed(self, feed: Feed) -> ParquetTable:
        path = f"{self.root}/unsubscribed/{feed.name}"
        return ParquetTable(path, UNSUBSCRIBED_SCHEMA, partition_by_day("counted_at"))

    def skipped(self, feed: Feed) -> ParquetTable:
        path = f"{self.root}/skipped/{feed.name}"
        return ParquetTable(path, SKIPPED_SCHEMA, partition_by_day("skipped_at"))

    def producer(
        self,
        feed: Feed,
        frame_source: FrameSource,
        subscriptions: Subscriptions,
        key_by_symbol: bool = False,
    ) -> Producer:
        return Producer(
            feed=feed,
            landed=frame_source,
            subscriptions=subscriptions,
            topic=self.topic(feed),
            rejects=self.rejects(feed),
            unsubscribed=self.unsubscribed(feed),
            checkpoint=f"{self.root}/checkpoints/{feed.name}-producer",
            key_by_symbol=key_by_symbol,
        )

    def consumer(
        self,
        feed: Feed,
        topic: Topic | None = None,
        exact: bool = False,
        keep_position: bool = False,
        skip_failed_batches: bool = False,
    ) -> Consumer:
        """Create the feed's consumer. `topic` defaults to the deployment's topic for the feed."""
        return Consumer(
            feed=feed,
            topic=topic or self.topic(feed),
            table=self.table(feed, exact, keep_position),
            checkpoint=f"{self.root}/checkpoints/{feed.name}-consumer",
            exact=exact,
            keep_position=keep_position,
            skipped=self.skipped(feed) if skip_failed_batches else None,
        )

    def account(self, feed: Feed, frames_df: DataFrame) -> DataFrame:
        """Return one row of counts that reconciles the feed's landed frames with its outputs.

        Each count is computed independently. Once the services have caught up, `frames` exceeds
        the sum of `rejected`, `unsubscribed` and `published` only if frames were lost.
        """
        spark = frames_df.sparkSession
        stored_df = self.table(feed).read(spark)
        counts_df = stored_df.agg(
            count("*").alias("stored"),
            count_if(~all_not_null(*feed.columns)).alias("incomplete"),
        )
        stages = {
            "frames": frames_df,
            "rejected": self.rejects(feed).read(spark),
            "published": self.topic(feed).read(spark),
        }
        counts_df = counts_df.withColumns(
            {name: df.agg(count("*")).scalar() for name, df in stages.items()}
        )
        unsubscribed_counts_df = self.unsubscribed(feed).read(spark)
        unsubscribed_total = unsubscribed_counts_df.agg(
            coalesce(F.sum("frames"), lit(0))
        ).scalar()
        return counts_df.withColumn("unsubscribed", unsubscribed_total).select(
            "frames", "rejected", "unsubscribed", "published", "stored", "incomplete"
        )
