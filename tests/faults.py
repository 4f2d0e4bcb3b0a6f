"""Fault injection helpers for recovery tests."""

from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import Table
from tickloom.streaming.service import Service

FAULT_MESSAGE = "made-up fault"


@dataclass
class UnreliableTable:
    """Table wrapper that raises ConnectionError on append number `failing` (1-based)."""

    table: Table
    failing: int
    appends: int = 0

    def append(self, df: DataFrame, batch_id: str) -> None:
        self.appends += 1
        if self.appends == self.failing:
            raise ConnectionError(FAULT_MESSAGE)
        self.table.append(df, batch_id)


class _CrashesAfterSecondBatch(Service):
    def __init__(self, service: Service):
        self.name = service.name
        self.checkpoint = service.checkpoint
        self._service, self._batches = service, 0

    def source(self, spark: SparkSession) -> DataFrame:
        return self._service.source(spark)

    def process(self, df: DataFrame, batch_id: str) -> None:
        self._service.process(df, batch_id)
        self._batches += 1
        if self._batches == 2:
            raise ConnectionError(FAULT_MESSAGE)


def catch_up_with_crash_recovery(spark: SparkSession, service: Service) -> None:
    """Crash when the second batch is written but not committed, then restart and finish."""
    with pytest.raises(StreamingQueryException, match=FAULT_MESSAGE):
        _CrashesAfterSecondBatch(service).catch_up(spark)
    service.catch_up(spark)
