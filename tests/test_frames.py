"""Tests for validating, routing and encoding raw frames, using synthetic valid and corrupt data."""

import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests import recordings
from tests.compare import assert_rows_equal, collect_rows, run_sql, create_table_df
from tests.recordings import (
    INF,
    MIDNIGHT,
    make_candle,
    frame,
    frame_text,
    payload,
    make_quote,
    make_subscription,
)
from tickloom.feeds import BOOK, FEEDS, KLINE, Feed
from tickloom.ingest import frames, messages
from tickloom.plans import stages
from tickloom.sources.landing import TextFrames
from tickloom.sources.subscriptions import SymbolList

CANDLE = payload(make_candle("AAA", MIDNIGHT, 101.75))
QUOTE = payload(make_quote("AAA", MIDNIGHT, 42))

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e30, 1e30)
    | st.text(),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text(), inner, max_size=2),
    max_leaves=3,
)


def landed(spark, texts):
    return create_table_df(spark, "book_frames", [frame(text) for text in texts])


def expected_message(text: str, feed: Feed) -> dict | None:
    """Parse a frame with Python's JSON parser and return its message, or None if it is invalid."""
    try:
        fields = json.loads(text)
        for parent in feed.payload:
            fields = fields[parent]
        return {field.name: fields[field.key] for field in feed.fields}
    except (ValueError, KeyError, TypeError):
        return None


def to_canonical_multiset(documents) -> Counter:
    """Return a multiset of documents in which 1, 1.0, "1" and true differ, but 0.0 equals -0.0."""
    normalized = (
        json.loads(json.dumps(d), parse_float=lambda x: float(x) + 0.0)
        for d in documents
    )
    return Counter(json.dumps(document, sort_keys=True) for document in normalized)


def test_invalid_frames_are_rejected_with_reason(spark):
    valid_frame = frame_text(CANDLE, True)
    all_keys = "s,i,o,h,c,l,x,q,n,t,T"
    expected_errors = {
        "": ("malformed", None),
        "<html>502</html>": ("malformed", None),
        valid_frame[:-1]: ("malformed", None),
        valid_frame + "x": ("malformed", None),
        valid_frame + ',{"end_of_text":0}': ("malformed", None),
        valid_frame.replace('"n"', "7"): ("malformed", None),
        valid_frame + "," + valid_frame: ("malformed", None),
        valid_frame.replace('"', "'"): ("malformed", None),
        valid_frame.replace("}}}", ",}}}"): ("malformed", None),
        valid_frame.replace('"n": 3', '"n": 03'): ("malformed", None),
        "17": ("missing_key", all_keys),
        '{"result":null,"id":1}': ("missing_key", all_keys),
        '{"data":{"k":[1]}}': ("missing_key", all_keys),
        frame_text(QUOTE, False): ("missing_key", all_keys),
        valid_frame.replace('"q"', '"Q"').replace('"T"', '"f"'): ("missing_key", "q,T"),
    }
    valid_frames = [
        valid_frame,
        f"\n {valid_frame} ",
        valid_frame.replace('"s"', '"\\u0073"'),
        frame_text(CANDLE | {"q": None, "n": "3", "v": {"q": "x" * 70_000}}, True),
    ]
    parsed_df = frames.parse_frames(
        landed(spark, [*expected_errors, *valid_frames]), KLINE
    )
    rejected_df = frames.filter_rejected(parsed_df, KLINE).select(
        "value", "reason", "missing_keys"
    )
    assert_rows_equal(
        rejected_df, [(text, *error) for text, error in expected_errors.items()]
    )
    assert_rows_equal(
        frames.filter_accepted(parsed_df).select("value"),
        [(text,) for text in valid_frames],
    )


def test_corrupt_bytes_in_landing_file_do_not_fail_batch(spark, tmp_path):
    valid_frame = frame_text(QUOTE | {"s": "ÖRE", "b": "?"}, False).encode()
    prices = {
        b"1e999": INF,
        b"-1e-999": 0.0,
        b'"\\u0000"': None,
        b'"\\ud800"': None,
        b'"$1"': None,
    }
    malformed = [
        valid_frame[: valid_frame.index(b"RE") - 1],
        valid_frame.replace(b"?", b"\xff"),
        valid_frame.replace(b"?", b"\t"),
        b"\x00\x00",
        b"[" * 50_000,
    ]
    lines = [*malformed, *(valid_frame.replace(b'"?"', price) for price in prices)]
    (tmp_path / "frames.txt").write_bytes(b"\n".join(lines))

    raw_df = TextFrames(str(tmp_path)).read(spark)
    rejected_df = frames.filter_rejected(
        frames.parse_frames(raw_df, BOOK), BOOK
    ).selectExpr("binary(value)", "reason")
    assert_rows_equal(rejected_df, [(line, "malformed") for line in malformed])
    messages_df = frames.to_messages(raw_df, SymbolList(["ÖRE"]).read(spark), BOOK)
    decoded_df = messages.to_rows(messages_df, BOOK).select("update_id", "bestbidprice")
    assert_rows_equal(decoded_df, [(42, price) for price in prices.values()])


def test_numbers_are_published_verbatim_and_previewed_in_plain_notation(spark):
    expected_previews = {
        "1e999": "1" + "0" * 999,
        "[1e-7,1e2]": "[0.0000001,100]",
        '{"a":-1.50E+1,"b":"2.50e1"}': '{"a":-15,"b":"2.50e1"}',
        f"0.{'123' * 15}0": f"0.{'123' * 15}",
        "120.0": "120",
        "-0.0": "0",
        "1e99999": "1e99999",
    }
    texts = [
        frame_text(QUOTE | {"b": "?"}, False).replace('"?"', number)
        for number in expected_previews
    ]
    messages_df = frames.to_messages(
        landed(spark, texts), SymbolList(["AAA"]).read(spark), BOOK
    )
    published = b"".join(value for _, value in collect_rows(messages_df)).decode()
    assert all(f'"bestbidprice":{number},' in published for number in expected_previews)
    preview_df = messages.preview_records(
        messages_df.selectExpr("'' AS topic", "value"), BOOK
    )
    assert_rows_equal(
        preview_df.select("bestbidprice"),
        [(text,) for text in expected_previews.values()],
    )


def test_byte_order_marks_are_preserved_anywhere_in_landing_file(spark, tmp_path):
    texts = ["\ufeff", "\ufeff{}", "\ufeff\ufeffa\ufeff\ufeff"]
    hourly_frames = [
        frame(text) | {"received_at": n * recordings.HOUR}
        for n, text in enumerate(texts)
    ]
    data_dir = recordings.write(
        tmp_path, book_frames=hourly_frames + [frame(text) for text in texts]
    )
    assert_rows_equal(
        stages.frame_scan(spark, data_dir).select("value"), [(t,) for t in texts * 2]
    )


def test_only_subscribed_streams_are_published_once_per_frame(spark):
    subscriptions = [
        make_subscription(symbol, "kline_1m")
        for symbol in ("aaa", "aaa", "öre", "BBB", "7")
    ]
    subscriptions += [
        make_subscription("ccc", "bookTicker"),
        make_subscription("aaa", "kline_5m"),
    ]
    symbols = ("AAA", "AAA", "aAa", "ÖRE", "BBB", "CCC", " AAA", None, 7)
    texts = [frame_text(CANDLE | {"s": symbol}, True) for symbol in symbols]
    texts.append(frame_text(CANDLE | {"i": "5m"}, True))

    messages_df = frames.to_messages(
        landed(spark, texts),
        create_table_df(spark, "subscriptions", subscriptions),
        KLINE,
    )
    published = sorted(
        (json.loads(value)["symbol"], key) for key, value in collect_rows(messages_df)
    )
    assert published == [("AAA", None), ("AAA", None), ("aAa", None), ("ÖRE", None)]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from("ubBaAETz"), JSON_VALUES), min_size=80, max_size=80
    )
)
def test_values_are_published_unchanged_and_decoding_matches_direct_path(
    spark, overrides
):
    texts = [frame_text(QUOTE | {key: value}, False) for key, value in overrides]
    inputs = (
        landed(spark, texts),
        create_table_df(
            spark, "subscriptions", [make_subscription("aaa", "bookTicker")]
        ),
        BOOK,
    )
    messages_df = frames.to_messages(*inputs)
    published = (json.loads(value) for _, value in collect_rows(messages_df))
    assert to_canonical_multiset(published) == to_canonical_multiset(
        expected_message(text, BOOK) for text in texts
    )

    direct_df = messages.normalize(frames.to_fields(*inputs), BOOK)
    assert_rows_equal(direct_df, collect_rows(messages.to_rows(messages_df, BOOK)))


@pytest.mark.parametrize("job", [stages.json_encode, stages.topic_publish])
def test_recording_messages_match_python_reference(spark, data_dir, job):
    subscriptions = set(
        collect_rows(run_sql(data_dir, "SELECT symbol, channel FROM subscriptions"))
    )

    def should_emit(message: dict, feed: Feed) -> bool:
        symbol = message["symbol"]
        is_subscribed = (
            isinstance(symbol, str) and (symbol.lower(), feed.channel) in subscriptions
        )
        return job is stages.json_encode or (
            is_subscribed and message.get("interval", "1m") == "1m"
        )

    result = collect_rows(job(spark, data_dir))
    for feed in FEEDS:
        texts = collect_rows(run_sql(data_dir, f"SELECT value FROM {feed.name}_frames"))
        valid_messages = filter(
            None, (expected_message(text, feed) for (text,) in texts)
        )
        actual = [json.loads(row[-1]) for row in result if row[0] == feed.name]
        assert to_canonical_multiset(actual) == to_canonical_multiset(
            m for m in valid_messages if should_emit(m, feed)
        )
        assert {tuple(message) for message in actual} == {
            tuple(f.name for f in feed.fields)
        }
