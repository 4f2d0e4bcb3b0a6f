"""Score quotes against per-symbol baselines to detect feed anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from tickloom.analytics.quotes import AMOUNT_COLUMNS, quote_history
from tickloom.feeds import BOOK
from tickloom.functions.columns import all_of, double, is_finite, all_not_null
from tickloom.functions.times import seconds_between
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.series import previous
from tickloom.sources.storage import materialize

MEASURES = ("spread", "size", "pause")

# Interdecile range of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563
# Lower bound on the scale, in log units, so a symbol with no variance still has some tolerance.
_MIN_SCALE = 0.25
# At this width, the range of the measures spans fewer than 8,000 bins.
_BIN_WIDTH = 0.05


def quote_measures(stored_quotes: DataFrame) -> DataFrame:
    """Compute each quote's spread, smaller-side notional and time since the previous quote.

    Duplicates and quotes with nulls or non-finite amounts are dropped. Crossed quotes and zero or
    negative amounts are kept, since they are the anomalies to detect. The inverse hyperbolic sine
    is used as a log-like transform that is also defined for those values.
    """
    is_well_formed = all_not_null(*BOOK.columns) & all_of(
        map(is_finite, AMOUNT_COLUMNS)
    )
    quotes = quote_history().scan(
        stored_quotes.filter(is_well_formed).distinct(),
        before=previous("transactiontime"),
    )
    bid, bid_size, ask, ask_size = map(double, AMOUNT_COLUMNS)
    spread_bps = try_divide(20_000 * (ask - bid), F.abs(ask) + F.abs(bid))
    return quotes.select(
        *BOOK.columns,
        asinh(100 * spread_bps).alias("spread"),
        asinh(least(bid * bid_size, ask * ask_size)).alias("size"),
        asinh(seconds_between("before", "transactiontime")).alias("pause"),
    )


def symbol_baselines(measures: DataFrame) -> DataFrame:
    """Estimate each measure's centre and scale per symbol from quantiles robust to outliers.

    Quantiles are computed from histograms, which unlike sketches do not depend on row order.
    """
    histograms = (
        measures.unpivot("symbol", MEASURES, "measure", "value")
        .filter(all_not_null("value"))
        .groupBy(
            "symbol",
            "measure",
            (rint(col("value") / _BIN_WIDTH) * _BIN_WIDTH).alias("bin"),
        )
        .count()
    )
    window = Window.partitionBy("symbol", "measure")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)

    def quantile(name: str, q: float) -> Column:
        return F.min(when((col("measure") == name) & (col("reached") >= q), col("bin")))

    def robust_scale(name: str) -> Column:
        interdecile_range = quantile(name, 0.9) - quantile(name, 0.1)
        return greatest(interdecile_range / _DECILE_SPAN, lit(_MIN_SCALE))

    return (
        histograms.withColumn("reached", cdf)
        .groupBy("symbol")
        .agg(
            *(quantile(name, 0.5).alias(f"{name}_centre") for name in MEASURES),
            *(robust_scale(name).alias(f"{name}_scale") for name in MEASURES),
        )
    )


def anomaly_scores(stored_quotes: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute a robust z-score per measure for each distinct, well-formed quote.

    `score` is the largest absolute z-score, `cause` names that measure, and `anomalous` is true
    if the score exceeds `threshold`.
    """
    measures = materialize(quote_measures(stored_quotes))
    z_scores = {
        f"{name}_z": coalesce(
            (col(name) - col(f"{name}_centre")) / col(f"{name}_scale"), lit(0.0)
        )
        for name in MEASURES
    }
    score = col("score")
    cause = coalesce(*(when(F.abs(f"{name}_z") == score, name) for name in MEASURES))
    return (
        measures.join(
            broadcast_if_small(materialize(symbol_baselines(measures))), "symbol"
        )
        .withColumns(z_scores)
        .select(
            *BOOK.columns, *z_scores, greatest(*map(F.abs, z_scores)).alias("score")
        )
        .withColumns({"cause": cause, "anomalous": score > threshold})
    )
