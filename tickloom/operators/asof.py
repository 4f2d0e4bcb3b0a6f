"""As-of join: match each probe row to the latest preceding event, with unbounded lookback."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tickloom.functions.times import time_bucket
from tickloom.operators.series import Series, running_max


def as_of_join(
    probes: DataFrame,
    probe_time: Column,
    events: DataFrame,
    event_order: Sequence[str],
    keys: Sequence[str],
    block: timedelta,
) -> DataFrame:
    """Add a `latest` struct to each probe: the last event for its key strictly before `probe_time`.

    `event_order` lists the struct's fields, starting with the event time. The struct is null if
    there is no earlier event. Both sides are unioned into one timeline to avoid a pairwise join.
    """
    event = struct(*event_order).alias("_event")
    timeline = probes.withColumn("_time", probe_time).unionByName(
        events.select(*keys, col(event_order[0]).alias("_time"), event),
        allowMissingColumns=True,
    )
    timeline = timeline.withColumn("_is_event", col("_event").isNotNull())
    series = Series(tuple(keys), ("_time", "_is_event"), time_bucket("_time", block))
    matched = series.scan(timeline, latest=running_max("_event"))
    return matched.filter(~col("_is_event")).select(*probes.columns, "latest")
