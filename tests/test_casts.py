"""Test that message values cast to column types, or null. The malformed values are synthetic."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import timestamp_micros

from tests.compare import assert_rows_equal
from tests.recordings import DAY, HOUR, INF, MIDNIGHT, NAN
from tickloom.functions import times
from tickloom.functions.casts import from_epoch_ms, to_decimal, to_float

NON_NUMERIC_CASES = dict.fromkeys(
    (None, "", " ", "n/a", "1,250.5", "1d", "2f", "0x1p3", "1e", ".", "١")
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that `transform` maps each `input_type` key in `cases` to its value."""

    def assert_cases(transform, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {input_type}"
        )
        assert_rows_equal(
            input_df.select("given", transform("given").alias("found")), cases.items()
        )

    return assert_cases


def test_casts_string_to_nearest_float(check):
    cases = {
        "101.75": 101.75,
        " 12.5\t": 12.5,
        "-.5": -0.5,
        "+7.": 7.0,
        "1.5E-7": float(np.float32(1.5e-7)),
        "123456789.12": 123456792.0,
        # Casting via double would round to the midpoint between two floats, then down to 1.
        "1.00000005960464477539062500001": 1 + 2**-23,
        "1e39": INF,
        "-Infinity": -INF,
        "NaN": NAN,
    }
    check(to_float, "string", cases | NON_NUMERIC_CASES)


def test_casts_string_to_exact_decimal(check):
    cases = {
        "123456789.12": Decimal("123456789.12"),
        " 1.25e2 ": Decimal(125),
        "0.000000005": Decimal("1e-8"),
        "-0.000000005": Decimal("-1e-8"),
        "0.0000000049": Decimal(0),
        "1e-2000000000": Decimal(0),
        "9" * 20: Decimal("9" * 20),
        **dict.fromkeys(("1e20", "1e2000000000", "NaN", "Infinity")),
    }
    fixed_scale_cases = {
        text: value and Decimal(f"{value:.8f}") for text, value in cases.items()
    }
    zero_cases = {text: Decimal("0e-8") for text, value in cases.items() if value == 0}
    check(to_decimal, "string", fixed_scale_cases | zero_cases | NON_NUMERIC_CASES)


def test_from_epoch_ms_returns_null_outside_timestamp_range(check):
    min_millis = -62_135_596_800_000
    max_millis = 253_402_300_799_999
    valid_cases = {
        millis: millis * 1000
        for millis in (min_millis, -1, 0, 1_709_251_200_123, max_millis)
    }
    check(
        from_epoch_ms,
        "long",
        valid_cases | dict.fromkeys((None, min_millis - 1, max_millis + 1, 2**63 - 1)),
    )


def test_floor_time_uses_utc_before_and_after_epoch(check):
    def floor_to_day(micros):
        return times.floor_time(timestamp_micros(micros), times.DAY)

    check(
        floor_to_day, "long", {-1: -DAY, 0: 0, MIDNIGHT + DAY - 1: MIDNIGHT, None: None}
    )


def test_hour_labels_round_trip(check):
    def to_hour_label(micros):
        return times.hour_label(timestamp_micros(micros))

    labels = {-HOUR: "1969-12-31T23", MIDNIGHT + 5 * HOUR: "2024-03-01T05"}
    check(to_hour_label, "long", labels)
    check(
        times.hour_from_label, "string", {text: hour for hour, text in labels.items()}
    )
