"""Base class and helpers for streaming services: one query, a stable checkpoint and batch IDs."""

import logging
import time
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

# Arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]
DEFAULT_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class Service(ABC):
    """A streaming query whose micro-batches are written by `process`.

    An error in `process` stops the query and leaves the batch uncommitted, so a restart from the
    same checkpoint retries that batch.
    """

    name: str
    checkpoint: str

    @abstractmethod
    def source(self, spark: SparkSession) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. `batch_id` is unique to the batch and stable across retries."""

    def start(
        self, spark: SparkSession, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint."""
        return (
            self.source(spark)
            .writeStream.queryName(
                f"{self.name}-{zlib.crc32(self.checkpoint.encode()):08x}"
            )
            .outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process_numbered)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Process everything that has arrived since the checkpoint, then stop."""
        self.start(spark, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def _process_numbered(self, rows: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint: a restart keeps it and a replay gets a new one.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        if query_id is None:
            raise RuntimeError(
                "Batches cannot be named: PySpark's pinned thread mode is off."
            )
        start_time = time.monotonic()
        self.process(rows, f"{query_id}-{batch_number:010d}")
        log.info(
            "%s finished batch %d in %.1f s",
            self.name,
            batch_number,
            time.monotonic() - start_time,
        )


def run_writes_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run a batch's independent writes concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context, so a batch is read and parsed once for multiple writes."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
