"""Topic monitoring: partition balance, ordering, latency, precision loss and missing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from tickloom.feeds import BOOK, Feed, FieldKind
from tickloom.functions.casts import is_plain_decimal
from tickloom.functions.columns import double, floor_div, all_not_null, once
from tickloom.functions.documents import extract_json_fields, string_content
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    seconds_between,
    time_bucket,
)
from tickloom.ingest.messages import to_rows
from tickloom.operators.joins import broadcast_if_small, semi_join
from tickloom.operators.quantiles import percentile_rank, values_at_ranks
from tickloom.operators.series import (
    BLOCK_ROWS,
    Series,
    previous,
    row_number,
    running_max,
)
from tickloom.sources.storage import materialize
from tickloom.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS

_OFFSETS_PER_BLOCK = 1 << 18


def partition_health(records: DataFrame) -> DataFrame:
    """Report load, offset gaps and timestamp regressions per `feed` and partition."""
    series = Series(
        ("feed", "partition"), ("offset",), floor_div("offset", _OFFSETS_PER_BLOCK)
    )
    sizes = records.select("feed", *ARRIVAL_ORDER, octet_length("value").alias("size"))
    lagged = series.scan(
        sizes, last_offset=previous("offset"), last_time=previous("timestamp")
    )
    partition_stats = materialize(
        lagged.groupBy(*series.keys).agg(
            count("*").alias("records"),
            coalesce(F.sum("size"), lit(0)).alias("bytes"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            count_if(col("offset") - 1 > col("last_offset")).alias("holes"),
            count_if(col("timestamp") < col("last_time")).alias("backward_steps"),
        )
    )
    feed_totals = partition_stats.groupBy("feed").agg(F.sum("records").alias("total"))
    missing_offsets = col("last_offset") - col("first_offset") - (col("records") - 1)
    return partition_stats.join(feed_totals, "feed").select(
        *series.keys,
        "records",
        (col("records") / col("total")).alias("share"),
        "bytes",
        "first_offset",
        "last_offset",
        missing_offsets.alias("missing_offsets"),
        "holes",
        "backward_steps",
    )


def quote_disorder(records: DataFrame) -> DataFrame:
    """Count out-of-order quotes per symbol and measure how far they lag earlier arrivals."""
    required = ("symbol", "transactiontime")
    quotes = materialize(
        to_rows(records, BOOK.only(*required), keep=ARRIVAL_ORDER).filter(
            all_not_null(*required)
        )
    )
    series = Series(
        ("symbol",), ARRIVAL_ORDER, time_bucket("timestamp", 10 * MINUTE), BLOCK_ROWS
    )
    with_max_time = series.scan(quotes, newest=running_max("transactiontime"))
    lateness_ms = millis_between("transactiontime", "newest")
    return with_max_time.groupBy("symbol").agg(
        count("*").alias("messages"),
        count_if(lateness_ms > 0).alias("out_of_order"),
        count_if(lateness_ms > 1_000).alias("over_1s"),
        count_if(lateness_ms > 60_000).alias("over_1m"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def quote_latency(records: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of exchange-to-topic latency per symbol."""
    required = ("symbol", "eventtime")
    delays = (
        to_rows(records, BOOK.only(*required), keep=["timestamp"])
        .filter(all_not_null(*required))
        .select(
            "symbol",
            floor_time("timestamp", HOUR).alias("hour_start"),
            millis_between("eventtime", "timestamp").alias("delay"),
        )
    )
    ranks = {f"p{percent}_ms": percentile_rank(percent) for percent in (50, 95, 99)}
    ranks["max_ms"] = percentile_rank(100)
    percentiles = values_at_ranks(delays, ["symbol", "hour_start"], "delay", ranks)
    return percentiles.withColumnRenamed("n", "messages")


def precision_loss(records: DataFrame, feed: Feed) -> DataFrame:
    """Report the maximum error of storing decimal text as float32, per symbol and amount field."""
    names = [field.name for field in feed.fields_of(FieldKind.AMOUNT)]
    members = col("members")
    raw_amounts = (
        records.select(
            once(extract_json_fields("value", (), ["symbol", *names])).alias("members")
        )
        .filter(members[0].startswith('"'))
        .select(
            string_content(members[0]).alias("symbol"),
            *(
                string_content(members[i]).alias(name)
                for i, name in enumerate(names, start=1)
            ),
        )
    )

    def cast_amount(name: str) -> Column:
        precise = when(is_plain_decimal(name), col(name).try_cast("double"))
        stored = col(name).try_cast("float")
        return struct(lit(name), precise.alias("precise"), stored.alias("stored"))

    values = inline(array(*map(cast_amount, names))).alias("field", "precise", "stored")
    abs_error = F.abs(col("precise") - double("stored"))
    return (
        raw_amounts.select("symbol", values)
        .filter(col("precise") > 0)
        .groupBy("symbol", "field")
        .agg(
            count("*").alias("checked"),
            F.max(abs_error).alias("max_abs_error"),
            F.max(abs_error / col("precise")).alias("max_rel_error"),
        )
    )


def reconcile(sent: DataFrame, held: DataFrame, feed: Feed) -> DataFrame:
    """Count missing and surplus rows in `held` per symbol and minute of the typed rows `sent`."""
    sent = materialize(sent.filter(all_not_null("symbol", feed.time_column)))
    was_sent = col("was_sent")
    row_counts = (
        sent.withColumn("was_sent", lit(True))
        .unionByName(
            _restrict_to_recent_minutes(sent, held, feed).withColumn(
                "was_sent", lit(False)
            )
        )
        .groupBy(*feed.columns)
        .agg(count_if(was_sent).alias("sent"), count_if(~was_sent).alias("held"))
    )
    shortfall = col("sent") - col("held")
    return (
        row_counts.groupBy("symbol", _minute_start(feed))
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("held").alias("held"),
            F.sum(greatest(shortfall, lit(0))).alias("missing"),
            F.sum(greatest(-shortfall, lit(0))).alias("surplus"),
        )
        .filter(col("sent") > 0)
    )


def consumer_lag(records: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Report `pending` (possibly unstored) records and a safe `resume_offset` per partition.

    No checkpoint is required, so this also works after checkpoint loss. Records are matched by
    topic position if the table stores it, otherwise by content and duplicate count. A record with
    an inconclusive content match is pending unless it precedes a stored record that itself
    precedes all missing records.
    """
    parsed = materialize(to_rows(records, feed, keep=ARRIVAL_ORDER))
    if set(POSITION_COLUMNS) <= set(stored.columns):
        positions = stored.select(
            *POSITION_COLUMNS, lit(True).alias("is_stored")
        ).distinct()
        flagged = parsed.join(positions, list(POSITION_COLUMNS), "left").fillna(
            {"is_stored": False}
        )
    else:
        flagged = _with_is_stored(parsed, stored, feed)
    flagged = materialize(flagged.select(*ARRIVAL_ORDER, "is_stored"))

    def with_offset_bound(df: DataFrame, bound: Column) -> DataFrame:
        bounds = materialize(df.groupBy("partition").agg(bound))
        return flagged.join(broadcast_if_small(bounds), "partition", "left")

    offset = col("offset")
    is_stored = col("is_stored")
    with_first_gap = with_offset_bound(
        flagged, F.min(when(~is_stored, offset)).alias("gap")
    )
    is_safe = is_stored & (isnull("gap") | (offset < col("gap")))
    bounded = with_offset_bound(
        with_first_gap, F.max(when(is_safe, offset)).alias("safe")
    )

    is_pending = coalesce(~is_stored, offset > col("safe"), lit(True))
    first_offset, first_time = (
        F.min(when(is_pending, col(c))) for c in ("offset", "timestamp")
    )
    lag = seconds_between(first_time, F.max("timestamp"))
    return bounded.groupBy("partition").agg(
        count("*").alias("records"),
        count_if(is_pending).alias("pending"),
        coalesce(first_offset, F.max("offset") + 1).alias("resume_offset"),
        coalesce(lag, lit(0.0)).alias("lag_seconds"),
    )


def _with_is_stored(df: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Add `is_stored`, which is null where matching by content is inconclusive.

    If the table is missing some duplicates of a row, they may be the latest ones in any partition.
    Rows with a null symbol or time can also match older rows, so they require an exact count match.
    """
    content = struct(*feed.columns).alias("row")
    has_keys = all_not_null("symbol", feed.time_column)
    candidates = _restrict_to_recent_minutes(df, stored, feed).unionByName(
        stored.filter(~has_keys)
    )
    shortfalls = (
        df.select(content, lit(1).alias("owed"))
        .union(candidates.select(content, lit(-1)))
        .groupBy("row")
        .agg(F.sum("owed").alias("shortfall"))
    )
    occurrences = df.select(
        *ARRIVAL_ORDER,
        content,
        has_keys.alias("is_placed"),
        struct("partition").alias("origin"),
        bitwise_not("offset").alias("recency"),
    )
    newest_first = Series(
        ("row", "origin"), ("recency",), floor_div("recency", _OFFSETS_PER_BLOCK)
    )
    ranked = newest_first.scan(occurrences, rank=row_number()).join(
        materialize(shortfalls), "row"
    )
    is_conclusive = col("is_placed") | (col("shortfall") == 0)
    return ranked.withColumn(
        "is_stored", when(is_conclusive, col("rank") > col("shortfall"))
    )


def _restrict_to_recent_minutes(
    recent: DataFrame, history: DataFrame, feed: Feed
) -> DataFrame:
    """Filter `history` to the minutes in `recent`, which usually spans a much shorter range."""
    bucketed = history.filter(all_not_null("symbol")).select(
        *feed.columns, _minute_start(feed)
    )
    return semi_join(bucketed, recent.select(_minute_start(feed)).distinct()).select(
        *feed.columns
    )


def _minute_start(feed: Feed) -> Column:
    return floor_time(feed.time_column, MINUTE).alias("minute_start")
