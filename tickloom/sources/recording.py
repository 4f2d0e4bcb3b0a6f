"""Read and write recordings: directories with a Parquet snapshot of every stage of the feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.feeds import Feed
from tickloom.sources.landing import ParquetFrames
from tickloom.sources.layout import partition_by_day, get_table_path, get_topic_path
from tickloom.sources.storage import exists
from tickloom.sources.subscriptions import SubscriptionTable
from tickloom.sources.tables import JdbcTable
from tickloom.sources.topics import POSITION_COLUMNS, FileTopic, prepend_position_fields


@dataclass(frozen=True)
class Selection:
    """The recording at `path` with filters on its stored tables. Any job accepts it as its source.

    Rows are filtered from `since` (inclusive) to `until` (exclusive), and by `symbols` if given.
    Naive datetimes are treated as UTC. If `database` contains JDBC options, the tables are read
    over JDBC. Frames, topics and subscriptions are always read unfiltered from `path`.
    """

    path: str
    since: datetime | None = None
    until: datetime | None = None
    symbols: Sequence[str] = ()
    database: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def period(self) -> list[datetime | None]:
        return [bound and _to_utc(bound) for bound in (self.since, self.until)]

    def keeps_row(self, feed: Feed) -> Column:
        (since, until), event_time = self.period, col(feed.time_column)
        symbol_filter = col("symbol").isin(*self.symbols) if self.symbols else lit(True)
        return (
            symbol_filter
            & (since is None or event_time >= since)
            & (until is None or event_time < until)
        )

    def keeps_day(self, day: Column) -> Column:
        first_day, last_day = (
            bound and bound.date().isoformat() for bound in self.period
        )
        return (
            lit(True)
            & (first_day is None or day >= first_day)
            & (last_day is None or day <= last_day)
        )


def _to_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


# Job input: the path of a recording, or a filtered selection from one.
RecordingSource = str | Selection


@dataclass(frozen=True)
class Recording:
    """Access to the tables under `path`, each a Parquet file or directory named `<table>.parquet`.

    The tables are `subscriptions` and, per feed, `<feed>_frames`, `<feed>_topic` and the stored table
    under its unqualified name. The root of a deployment with file-based topics and tables
    can also be read as a recording.
    """

    spark: SparkSession
    data: RecordingSource

    @property
    def selection(self) -> Selection:
        return self.data if isinstance(self.data, Selection) else Selection(self.data)

    @property
    def path(self) -> str:
        return self.selection.path

    def subscription_source(self) -> SubscriptionTable:
        return SubscriptionTable(
            self._first_existing(f"{self.path}/subscriptions.parquet")
        )

    def subscriptions(self) -> DataFrame:
        return self.subscription_source().read(self.spark)

    def frame_source(self, feed: Feed) -> ParquetFrames:
        return ParquetFrames(
            self._first_existing(f"{self.path}/{feed.name}_frames.parquet")
        )

    def frames(self, feed: Feed) -> DataFrame:
        return self.frame_source(feed).read(self.spark)

    def topic(self, feed: Feed) -> FileTopic:
        location = self._first_existing(
            self._topic_path(feed), get_topic_path(self.path, feed)
        )
        return FileTopic(feed.topic, location)

    def records(self, feed: Feed) -> DataFrame:
        return self.topic(feed).read(self.spark)

    def table(self, feed: Feed, keep_position: bool = False) -> DataFrame:
        """Read the selected rows. With `keep_position`, include partition and offset if they are stored."""
        table_df = self._stored(feed)
        schema = feed.table_schema()
        if keep_position and set(POSITION_COLUMNS) <= set(table_df.columns):
            schema = prepend_position_fields(schema)
        # Cast to the expected schema, since a deployment may have stored decimals.
        return table_df.filter(self.selection.keeps_row(feed)).to(schema)

    def save(self, feed: Feed, records_df: DataFrame, table_df: DataFrame) -> None:
        """Write a feed's topic records and table rows, failing if they already exist in the recording."""
        records_df.write.parquet(self._topic_path(feed))
        table_df.to(feed.table_schema()).write.parquet(self._table_path(feed))

    def save_subscriptions(self, subscriptions: DataFrame) -> None:
        subscriptions.write.parquet(f"{self.path}/subscriptions.parquet")

    def _stored(self, feed: Feed) -> DataFrame:
        selection = self.selection
        snapshot_path = self._table_path(feed)
        if selection.database:
            table = JdbcTable(feed.table, feed.time_column, selection.database)
            return table.read(self.spark, *selection.period)
        location = self._first_existing(snapshot_path, get_table_path(self.path, feed))
        if location == snapshot_path:
            return self.spark.read.parquet(location)
        day = col(partition_by_day(feed.time_column).name).cast("string")
        return self.spark.read.parquet(location).filter(selection.keeps_day(day))

    def _topic_path(self, feed: Feed) -> str:
        return f"{self.path}/{feed.name}_topic.parquet"

    def _table_path(self, feed: Feed) -> str:
        return f"{self.path}/{feed.table.rpartition('.')[2]}.parquet"

    def _first_existing(self, *locations: str) -> str:
        for location in locations:
            if exists(self.spark, location):
                return location
        raise FileNotFoundError(
            f"The recording has no table at {' or '.join(locations)}"
        )
