"""Market regimes: k-means clustering of 15-minute candles by activity, range and direction."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
)

from tickloom.analytics.candles import resample_candles
from tickloom.functions.columns import double
from tickloom.functions.times import MINUTE
from tickloom.sources.storage import materialize

FEATURES = ("activity", "price_range", "drift")

# Grid cell width, in standard deviations. Assigning all of a cell's rows to one cluster adds at
# most 3 * 0.1^2 / 4 to their mean squared distance, compared with a total variance of 3.
_CELL = 0.1


def market_regimes(
    candles: DataFrame, regimes: int = 4, restarts: int = 8
) -> DataFrame:
    """Return the features and `regime` for each symbol and 15-minute bucket.

    Regimes are numbered from 0 in order of increasing price range.

    k-means often converges to a poor local optimum, so the best of several runs is used. Models
    are fitted on grid cells weighted by row count, which makes training cost nearly independent
    of the number of rows. Every row is then assigned to its nearest centroid.
    """
    features = materialize(
        resample_candles(candles, 15 * MINUTE).select(
            "symbol",
            "bucket_start",
            log1p(col("volume") / col("minutes")).alias("activity"),
            log(double("high") / double("low")).alias("price_range"),
            log(double("close") / double("open")).alias("drift"),
        )
    )
    z_scores = _standard_scores(features)
    cells = features.groupBy(*(floor(z_score / _CELL) for z_score in z_scores)).agg(
        array_to_vector(array(*map(avg, z_scores))).alias("features"),
        count("*").alias("weight"),
    )
    cells = materialize(cells.select("features", "weight"))
    if cells.isEmpty():
        return features.withColumn("regime", lit(0))

    @inheritable_thread_target(candles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=regimes,
            seed=seed,
            initMode="random" if seed % 2 else "k-means||",
            maxIter=100,
            tol=0.01,
            weightCol="weight",
            predictionCol="regime",
        ).fit(cells)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    points = features.withColumn("features", array_to_vector(array(*z_scores)))
    ranges = [
        centroid[FEATURES.index("price_range")]
        for centroid in best_model.clusterCenters()
    ]
    range_ranks = lit(np.argsort(np.argsort(ranges)).tolist())
    return (
        best_model.transform(points)
        .drop("features")
        .withColumn("regime", range_ranks[col("regime")])
    )


def _standard_scores(features: DataFrame) -> list[Column]:
    """Standardise each feature to zero mean and unit variance, or to 0 if it is constant."""
    moments = features.agg(*(array(avg(f), stddev_pop(f)) for f in FEATURES)).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
