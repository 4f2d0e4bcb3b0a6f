"""Tests for decoding topic records, using synthetic valid and corrupt messages."""

import json
from decimal import Decimal

from tests.compare import assert_rows_equal, collect_rows, create_table_df
from tests.recordings import INF, MIDNIGHT, make_candle, make_message, make_kafka_record
from tickloom.feeds import FEEDS, KLINE
from tickloom.ingest import messages
from tickloom.ingest.repair import repair
from tickloom.plans import stages
from tickloom.sources.recording import Recording
from tickloom.sources.topics import POSITION_COLUMNS

ROW = make_candle("ÖRE", MIDNIGHT, 101.75)
VALID_MESSAGE = json.dumps(make_message(ROW)).encode()

INVALID_MESSAGES = [
    b"{oops",
    b" ",
    b"17",
    b"null",
    b"[" + VALID_MESSAGE + b"]",
    VALID_MESSAGE[:-1],
    VALID_MESSAGE + b"x",
    VALID_MESSAGE + VALID_MESSAGE,
    VALID_MESSAGE + b',{"end_of_text":0}',
    VALID_MESSAGE[:-1] + b', "z": [1,]}\n',
    VALID_MESSAGE.replace(b"RE", b"\xff"),
    VALID_MESSAGE.replace(b'"', b"'"),
]

# Pairs of (message field overrides, expected column changes in the decoded row).
FIELD_CASES = [
    ({"extra": {"close": "1"}}, {}),
    ({"close": 2.5}, {"close": 2.5}),
    ({"close": "n/a", "low": None}, {"close": None, "low": None}),
    ({"high": " 1e1 ", "low": "Infinity"}, {"high": 10.0, "low": INF}),
    ({"symbol": 7, "interval": [1, "m"]}, {"symbol": "7", "interval": '[1,"m"]'}),
    ({"symbol": "a}b"}, {"symbol": "a}b"}),
    ({"numTrades": "3"}, {"num_trades": None}),
    ({"numTrades": 3.0}, {"num_trades": None}),
    ({"numTrades": 2**63}, {"num_trades": None}),
    ({"numTrades": {"close": "1"}}, {"num_trades": None}),
    ({"klineClosed": "true"}, {"isKlineClosed": None}),
    ({"klineClosed": 1}, {"isKlineClosed": None}),
    ({"startTime": 0, "closeTime": 2**63 - 1}, {"starttime": 0, "closetime": None}),
]


def topic(spark, values):
    return create_table_df(
        spark,
        "kline_topic",
        [make_kafka_record(value, i) for i, value in enumerate(values)],
    )


def encode_with_overrides(overrides: dict) -> bytes:
    return json.dumps(make_message(ROW) | overrides).encode()


def test_value_that_is_not_a_json_object_decodes_to_null_row(spark):
    values = [None, b"", *INVALID_MESSAGES]
    assert_rows_equal(
        messages.to_rows(topic(spark, values), KLINE), [(None,) * 11] * len(values)
    )


def test_invalid_field_nulls_only_its_own_column(spark):
    values = [encode_with_overrides(overrides) for overrides, _ in FIELD_CASES]
    expected = [
        (i, *(ROW | changes).values()) for i, (_, changes) in enumerate(FIELD_CASES)
    ]
    assert_rows_equal(
        messages.to_rows(topic(spark, values), KLINE, keep=["offset"]), expected
    )


def test_duplicate_json_key_does_not_null_row(spark):
    value = b'{"symbol":"A","close":"1","z":1,"z":2}'
    values = [value, value + b"\n", value[:-1] + b',"numTrades":"3"}']
    decoded_df = messages.to_rows(topic(spark, values), KLINE)
    assert_rows_equal(
        decoded_df.select("symbol", "close", "num_trades"), [("A", 1.0, None)] * 3
    )


def test_field_names_are_case_sensitive(spark):
    decoded_df = messages.to_rows(
        topic(spark, [VALID_MESSAGE.replace(b"numTrades", b"numtrades")]), KLINE
    )
    assert_rows_equal(decoded_df, [tuple((ROW | {"num_trades": None}).values())])


def test_exact_mode_preserves_decimal_precision(spark):
    digits = "12345678901234567890.12345678"
    value = f'{{"close": "{digits}", "open": {digits}, "high": 15e-1, "low": true}}'.encode()
    decoded_df = messages.to_rows(topic(spark, [value]), KLINE, exact=True)
    expected = (Decimal(digits), Decimal(digits), Decimal("1.50000000"), None)
    assert_rows_equal(decoded_df.select("close", "open", "high", "low"), [expected])


def test_exact_mode_parses_scientific_notation_without_precision_loss(spark):
    value = b'{"symbol": "a:1.5", "close": 1.2345678912345678912e11, "numTrades": 3}'
    decoded_df = messages.to_rows(
        topic(spark, [value, value + b"x"]), KLINE, exact=True
    )
    expected = [("a:1.5", Decimal("123456789123.45678912"), 3), (None, None, None)]
    assert_rows_equal(decoded_df.select("symbol", "close", "num_trades"), expected)


def test_dead_letters_include_raw_bytes_and_reason(spark):
    expected_errors = {
        None: ("empty", None),
        b"": ("empty", None),
        **dict.fromkeys(INVALID_MESSAGES, ("malformed", None)),
        b"{}": ("bad_fields", ",".join(KLINE.columns)),
        encode_with_overrides({"numTrades": "3", "open": ""}): (
            "bad_fields",
            "open,num_trades",
        ),
    }
    dead_letters_df = messages.to_dead_letters(
        topic(
            spark,
            [*expected_errors, VALID_MESSAGE, encode_with_overrides({"low": "NaN"})],
        ),
        KLINE,
    )
    assert_rows_equal(
        dead_letters_df.select("value", "reason", "null_columns", "value_bytes"),
        [
            (value, *error, len(value or b""))
            for value, error in expected_errors.items()
        ],
    )


def test_only_formatting_errors_are_repaired(spark):
    repairable = {
        encode_with_overrides({"numTrades": " 3", "klineClosed": "True"}): {},
        encode_with_overrides({"numTrades": 3.0, "klineClosed": 0}): {
            "klineClosed": False
        },
        encode_with_overrides({"startTime": MIDNIGHT}): {},
        encode_with_overrides({"volume": "1,250.5"}): {"volume": "1250.5"},
        VALID_MESSAGE.replace(b"symbol", b"SYMBOL"): {},
    }
    unrepairable = [
        encode_with_overrides({"numTrades": 3.5}),
        encode_with_overrides({"numTrades": "3", "low": None}),
        encode_with_overrides({"klineClosed": 2}),
        encode_with_overrides({"volume": "1,250"}),
        encode_with_overrides({"closeTime": 2**63 - 1}),
        encode_with_overrides({"LOW": "1"}).replace(b'"low"', b'"Low"'),
        *INVALID_MESSAGES,
    ]
    dead_letters_df = messages.to_dead_letters(
        topic(spark, [*repairable, *unrepairable, VALID_MESSAGE]), KLINE
    )
    repaired = sorted(
        collect_rows(repair(dead_letters_df, KLINE).select("offset", "message"))
    )
    expected = [
        (i, make_message(ROW) | changes)
        for i, changes in enumerate(repairable.values())
    ]
    assert [(offset, json.loads(text)) for offset, text in repaired] == expected


def test_repaired_messages_decode_without_nulls_and_preserve_valid_fields(
    spark, data_dir
):
    repaired_df = stages.dead_letter_repair(spark, data_dir).withColumnRenamed(
        "message", "value"
    )
    for feed in FEEDS:
        sources = Recording(spark, data_dir).records(feed), repaired_df.filter(
            f"feed = '{feed.name}'"
        )
        original_rows, repaired_rows = (
            collect_rows(messages.to_rows(df, feed, keep=POSITION_COLUMNS))
            for df in sources
        )
        originals_by_position = {row[:2]: row for row in original_rows}
        assert repaired_rows
        for row in repaired_rows:
            original = originals_by_position[row[:2]]
            assert None in original and None not in row
            assert all(
                old is None or repr(old) == repr(new) for old, new in zip(original, row)
            )
