"""Jobs that fit models: correlation, volatility, regimes, forecasts and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.candles import minute_returns
from tickloom.feeds import BOOK
from tickloom.models import anomalies, correlation, factor, forecasts, garch, regimes
from tickloom.plans.common import load_candles
from tickloom.sources.recording import RecordingSource, Recording


def correlated_peers(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Find each symbol's five most correlated peers by one-minute returns."""
    return correlation.most_correlated_peers(
        minute_returns(load_candles(spark, source))
    )


def correlation_clusters(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with a correlation of at least 0.7."""
    return correlation.cluster_symbols(load_candles(spark, source))


def market_beta(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Compute each symbol's beta against the one-minute returns of the most traded symbol."""
    return correlation.market_beta(load_candles(spark, source))


def market_factor(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Estimate the dominant common factor of all returns, and each symbol's factor loading."""
    return factor.market_factor(minute_returns(load_candles(spark, source)))


def garch_volatility(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol, and forecast the next minute's volatility."""
    return garch.fit_garch(minute_returns(load_candles(spark, source)))


def market_regimes(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Cluster the 15-minute windows of every symbol into four market regimes."""
    return regimes.market_regimes(load_candles(spark, source))


def volatility_forecast(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Forecast the next five minutes' price range on the holdout set (last 20% of the period)."""
    return forecasts.forecast_range(load_candles(spark, source))


def next_move_classifier(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Predict the probability of a higher mid a minute later on the holdout set (last 20% of the period)."""
    return forecasts.predict_next_move(Recording(spark, source).table(BOOK))


def quote_anomaly_scores(spark: SparkSession, source: RecordingSource) -> DataFrame:
    """Score each quote by how anomalous its spread, size or timing is for its symbol."""
    return anomalies.anomaly_scores(Recording(spark, source).table(BOOK))
