"""Short-term forecasts, trained with Spark ML on historical data and scored on the latest period."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    log,
    stddev_pop,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.analytics.candles import MINUTES_PER_DAY
from tickloom.analytics.quotes import closing_quotes
from tickloom.functions.columns import double, all_not_null
from tickloom.functions.market import bid_share, mid_price
from tickloom.functions.times import DAY, HOUR, MINUTE, floor_time, time_bucket
from tickloom.operators.nearby import with_bounded_windows
from tickloom.operators.series import Series, row_number
from tickloom.sources.storage import materialize

BUCKET = 5 * MINUTE

# The first feature of each model is unpenalised. To avoid overfitting a short history, the others
# get an L2 penalty equivalent to `PRIOR_EXAMPLES` extra examples in which they have no effect.
MOVE_FEATURES = ("imbalance", "strong_imbalance")
RANGE_FEATURES = ("last_range", "last_minute_ranges", "hour_minute_ranges")
PRIOR_EXAMPLES = 200

# Spark penalises all coefficients equally. Scaling up a feature this much effectively exempts it.
_FREE_SCALE = 1_000
_MIN_PROBABILITY = 1e-6


def split_by_time(
    examples: DataFrame, time_col: str, num_parts: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out the last 1/`num_parts` of distinct times."""
    times = examples.select(time_col).distinct()
    ranked = Series((), (time_col,), time_bucket(time_col, DAY)).scan(
        times, place=row_number()
    )
    in_last_part = col("place") * num_parts > times.agg(count("*")).scalar() * (
        num_parts - 1
    )
    (cutoff,) = ranked.filter(in_last_part).agg(unix_micros(F.min(time_col))).first()
    is_holdout = col(time_col) >= timestamp_micros(lit(cutoff or 0))
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def move_examples(stored_quotes: DataFrame) -> DataFrame:
    """Build imbalance features from each minute's closing quote, labelled with the next mid move.

    A minute is dropped if the next minute is missing or closes at the same mid price.
    """
    minute = time_bucket("minute_start", MINUTE)
    mid = mid_price()

    def get_next_mid(window: WindowSpec) -> dict[str, Column]:
        ordered = window.orderBy("minute_start")
        is_consecutive = lead(minute).over(ordered) == minute + 1
        return {"next_mid": when(is_consecutive, lead(mid).over(ordered))}

    closes = closing_quotes(stored_quotes)
    with_next_mid = with_bounded_windows(
        closes, ["symbol"], minute, get_next_mid, block=MINUTES_PER_DAY, ahead=1
    )
    imbalance = 2 * bid_share() - 1
    return with_next_mid.filter(col("next_mid") != mid).select(
        "symbol",
        "minute_start",
        (col("next_mid") > mid).alias("went_up"),
        imbalance.alias("imbalance"),
        (imbalance**3).alias("strong_imbalance"),
    )


def predict_next_move(stored_quotes: DataFrame) -> DataFrame:
    """Predict `p_up` for the holdout set with a logistic regression on order book imbalance."""
    examples = materialize(move_examples(stored_quotes)).withColumn(
        "label", double("went_up")
    )
    training, holdout = split_by_time(examples, "minute_start")
    num_train, num_up = training.agg(count("*"), count_if("went_up")).first()
    if 0 < num_up < num_train:
        features = _feature_vector(MOVE_FEATURES, training)
        # An example carries at most a quarter of the Fisher information it has in a linear model.
        regression = LogisticRegression(
            regParam=PRIOR_EXAMPLES / 4 / num_train, standardization=False
        )
        model = regression.fit(training.select("label", features))
        holdout = model.transform(holdout.select("*", features))
        p_up = vector_to_array(col("probability"))[1]
    else:
        p_up = lit((num_up + 1) / (num_train + 2))
    p_up = least(greatest(p_up, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY))
    return holdout.select("symbol", "minute_start", "went_up", p_up.alias("p_up"))


def range_examples(candles: DataFrame) -> DataFrame:
    """Compute each five-minute bucket's log range and lagged range features.

    A bucket is dropped if the immediately preceding bucket has no range.
    """
    buckets = candles.groupBy(
        "symbol", floor_time("starttime", BUCKET).alias("bucket_start")
    ).agg(
        log(double(F.max("high")) / double(F.min("low"))).alias("actual"),
        F.sum(F.abs(log(double("high") / double("low")))).alias("minute_ranges"),
    )
    bucket_id = col("slot")
    per_hour = HOUR // BUCKET

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        prev_bucket, prev_hour = (
            window.orderBy(bucket_id).rangeBetween(-lag, -1) for lag in (1, per_hour)
        )
        return {
            "last_range": F.max("actual").over(prev_bucket),
            "last_minute_ranges": F.max("minute_ranges").over(prev_bucket),
            "hour_minute_ranges": avg("minute_ranges").over(prev_hour),
        }

    indexed = buckets.withColumn("slot", time_bucket("bucket_start", BUCKET))
    examples = with_bounded_windows(
        indexed,
        ["symbol"],
        bucket_id,
        build_lag_features,
        block=DAY // BUCKET,
        back=per_hour,
    )
    return examples.filter(all_not_null("last_range")).select(
        "symbol", "bucket_start", "actual", *RANGE_FEATURES
    )


def forecast_range(candles: DataFrame) -> DataFrame:
    """Compute a range `forecast` for the holdout set with a linear regression on lagged ranges."""
    training, holdout = split_by_time(
        materialize(range_examples(candles)), "bucket_start"
    )
    forecast = col("last_range")
    num_train, label_std = training.agg(count("*"), stddev_pop("actual")).first()
    if num_train:
        features = _feature_vector(RANGE_FEATURES, training)
        # Spark divides the penalty by the standard deviation of the label.
        penalty = label_std * PRIOR_EXAMPLES / num_train
        regression = LinearRegression(
            labelCol="actual", solver="normal", regParam=penalty, standardization=False
        )
        model = regression.fit(training.select("actual", features))
        holdout = model.transform(holdout.select("*", features))
        forecast = col("prediction")
    return holdout.select(
        "symbol", "bucket_start", "actual", forecast.alias("forecast")
    )


def _feature_vector(features: Sequence[str], training: DataFrame) -> Column:
    """Assemble `features` into a vector, each divided by its standard deviation in `training`."""
    stds = training.agg(*map(stddev_pop, features)).first()
    unpenalised, *penalised = (
        col(name) / (std or 1) for name, std in zip(features, stds)
    )
    return array_to_vector(array(unpenalised * _FREE_SCALE, *penalised)).alias(
        "features"
    )
