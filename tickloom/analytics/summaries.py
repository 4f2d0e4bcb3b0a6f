"""Summaries of large quote tables: quantile and distinct-count sketches, price bands, samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    xxhash64,
)

from tickloom.feeds import BOOK
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import mid_price, spread_bps
from tickloom.functions.times import HOUR, day_label, floor_time, hour_label, utc_date

ALL_TIME = "all"

# 2^14 one-byte registers: 16 KB per sketch at most, and a standard error of 0.8 percent.
_REGISTER_BITS = 14


def spread_quantiles(quotes: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 spreads per symbol, by UTC day and overall, within `rank_error`."""
    quantiles = {"p50_bps": 0.5, "p90_bps": 0.9, "p99_bps": 0.99}
    spreads = quotes.select(
        "symbol", utc_date("transactiontime").alias("day"), spread_bps().alias("spread")
    )
    estimates = percentile_approx(
        "spread", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        spreads.groupingSets([["symbol", "day"], ["symbol"]], "symbol", "day")
        .agg(count("*").alias("quotes"), estimates.alias("estimates"))
        .select(
            "symbol",
            coalesce(col("day").cast("string"), lit(ALL_TIME)).alias("period"),
            "quotes",
            *(col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def hourly_update_sketches(raw_quotes: DataFrame) -> DataFrame:
    """Count rows and build a mergeable HyperLogLog sketch of update ids per symbol and hour."""
    return (
        raw_quotes.filter(all_not_null("symbol", "update_id", "transactiontime"))
        .groupBy("symbol", floor_time("transactiontime", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg("update_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def distinct_updates(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches to row counts and distinct update estimates by hour, day and overall."""
    hourly = sketches.select(
        "symbol", hour_label("hour_start", " ").alias("period"), "stored_rows", "sketch"
    )
    rollups = (
        sketches.withColumn(
            "period", explode(array(day_label("hour_start"), lit(ALL_TIME)))
        )
        .groupBy("symbol", "period")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    estimate = least(hll_sketch_estimate("sketch"), "stored_rows")
    return (
        hourly.unionByName(rollups)
        .withColumn("distinct_updates", estimate)
        .drop("sketch")
    )


def frequent_price_bands(quotes: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the 0.1%-wide price bands that contain at least `min_percent` of a symbol's quotes.

    The range of a float allows under 200,000 bands, so exact counts cost no more than a sketch.
    """
    band = floor(1000 * log(mid_price())).alias("band")
    return (
        quotes.groupBy("symbol", band)
        .agg(count("*").alias("band_quotes"))
        .withColumn(
            "symbol_quotes", F.sum("band_quotes").over(Window.partitionBy("symbol"))
        )
        .filter(100 * col("band_quotes") >= min_percent * col("symbol_quotes"))
    )


def stratified_sample(
    quotes: DataFrame, per_symbol: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `per_symbol` quotes for each symbol and add sampling weights.

    Quotes are ranked by hash, so the sample does not depend on row order or partitioning. Spark
    applies the rank limit before the shuffle, so a task sends at most `per_symbol` per symbol.
    """
    row_hash = xxhash64(lit(seed), *BOOK.columns)
    rank_window = Window.partitionBy("symbol").orderBy(row_hash, *BOOK.columns)
    sampled = quotes.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= per_symbol
    )
    weight = count("*") / least(count("*"), lit(per_symbol))
    weights = quotes.groupBy("symbol").agg(weight.alias("weight"))
    return sampled.join(weights, "symbol").select(*BOOK.columns, "weight")
