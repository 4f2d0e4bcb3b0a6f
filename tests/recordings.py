"""Builders for small test recordings. All symbols, values and malformed messages are synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SECOND = 1_000_000
MINUTE = 60_000_000
HOUR = 3_600_000_000
DAY = 86_400_000_000
MIDNIGHT = 19_783 * DAY
NAN, INF = math.nan, math.inf

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FRAME_SCHEMA = pa.schema(
    {"connection_id": pa.int64(), "received_at": _TIMESTAMP_TYPE, "value": pa.string()}
)
_TOPIC_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": pa.string(),
        "partition": pa.int32(),
        "offset": pa.int64(),
        "timestamp": _TIMESTAMP_TYPE,
        "timestampType": pa.int32(),
    }
)
SCHEMAS = {
    "subscriptions": pa.schema(
        {
            "connection_id": pa.int64(),
            "connected_at": _TIMESTAMP_TYPE,
            "symbol": pa.string(),
            "channel": pa.string(),
        }
    ),
    "kline_frames": _FRAME_SCHEMA,
    "book_frames": _FRAME_SCHEMA,
    "kline_topic": _TOPIC_SCHEMA,
    "book_topic": _TOPIC_SCHEMA,
    "kline_1m_data": pa.schema(
        {
            **dict.fromkeys(("close", "high", "low", "open", "volume"), pa.float32()),
            "symbol": pa.string(),
            "interval": pa.string(),
            "num_trades": pa.int64(),
            "isKlineClosed": pa.bool_(),
            "closetime": _TIMESTAMP_TYPE,
            "starttime": _TIMESTAMP_TYPE,
        }
    ),
    "order_book_data": pa.schema(
        {
            "update_id": pa.int64(),
            "symbol": pa.string(),
            **dict.fromkeys(("bestbidprice", "bestbidqty"), pa.float32()),
            **dict.fromkeys(("bestaskprice", "bestaskqty"), pa.float32()),
            "eventtime": _TIMESTAMP_TYPE,
            "transactiontime": _TIMESTAMP_TYPE,
        }
    ),
}

_INVALID_FRAMES = (
    "",
    " ",
    "pong",
    "[]",
    "17",
    "null",
    "{}",
    '{"data":null}',
    '{"data":[1]}',
)
_INVALID_FRAMES += ("<p>a\r\nü</p>",)
_BAD_VALUES = (
    None,
    "n/a",
    "",
    " 12.5 ",
    "1e2",
    "NaN",
    "-Infinity",
    2.5,
    1.5e-07,
    "7",
    True,
    0,
)


def write(data_dir: Path, files: int = 3, **tables: list[dict]) -> str:
    """Write a recording with one Parquet directory per table. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file to a table and return the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), table_dir / f".{filename}"
    )
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def make_candle(symbol: str, start: int, close: float, **overrides: object) -> dict:
    return {
        **dict.fromkeys(("close", "high", "low", "open"), close),
        "volume": 10.0,
        "symbol": symbol,
        "interval": "1m",
        "num_trades": 3,
        "isKlineClosed": True,
        "closetime": start + MINUTE - 1000,
        "starttime": start,
        **overrides,
    }


def make_quote(
    symbol: str, timestamp: int, update_id: int, bid: float = 99.0, **overrides: object
) -> dict:
    return {
        "update_id": update_id,
        "symbol": symbol,
        "bestbidprice": bid,
        "bestbidqty": 7.0,
        "bestaskprice": bid + 0.25,
        "bestaskqty": 9.0,
        "eventtime": timestamp + 2000,
        "transactiontime": timestamp,
        **overrides,
    }


def make_message(row: dict) -> dict:
    """Build the topic message that would be stored as `row`."""
    column_to_field = {
        "num_trades": "numTrades",
        "isKlineClosed": "klineClosed",
        "closetime": "closeTime",
        "starttime": "startTime",
    }

    def serialize_value(column: str, value: object) -> object:
        if isinstance(value, float):
            return json.dumps(round(value, 6) if math.isfinite(value) else value)
        return value // 1000 if value is not None and column.endswith("time") else value

    return {
        column_to_field.get(column, column): serialize_value(column, value)
        for column, value in row.items()
    }


def payload(row: dict) -> dict:
    """Convert `row` to the exchange's payload format."""
    return dict(
        zip("chloqsinxTt" if "close" in row else "usbBaAET", make_message(row).values())
    )


def frame_text(fields: dict, is_candle: bool) -> str:
    return json.dumps(
        {"data": {"k": fields} if is_candle else fields}, ensure_ascii=False
    )


def frame(text: str, received_at: int = MIDNIGHT, connection_id: int = 1) -> dict:
    return {"connection_id": connection_id, "received_at": received_at, "value": text}


def make_kafka_record(
    value: bytes | None, offset: int, timestamp: int = MIDNIGHT, partition: int = 0
) -> dict:
    metadata = {"partition": partition, "offset": offset, "timestamp": timestamp}
    return {"value": value, "topic": "test", "timestampType": 0, **metadata}


def records(rows: list[dict], first_offset: int = 0) -> list[dict]:
    """Convert rows to Kafka records, each timestamped one second after its event time."""
    return [
        make_kafka_record(
            json.dumps(make_message(row)).encode(),
            offset,
            _get_event_time(row) + SECOND,
        )
        for offset, row in enumerate(rows, first_offset)
    ]


def make_subscription(symbol: str, channel: str, connection_id: int = 1) -> dict:
    connection = {
        "connection_id": connection_id,
        "connected_at": MIDNIGHT + len(symbol),
    }
    return {**connection, "symbol": symbol, "channel": channel}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with many ties, duplicates, nulls, extreme dates and gaps around midnight."""
    rng = random.Random(seed)
    candles = _add_dirty_rows(rng, _generate_candles(rng))
    quotes = _add_dirty_rows(rng, _generate_quotes(rng))
    subscribed_symbols = ("aaa", "aaa", "öre", "1000x", "BBB", "flat ", "", "never")
    return {
        "subscriptions": [
            make_subscription(symbol, channel, rng.randrange(3))
            for symbol in subscribed_symbols
            for channel in ("kline_1m", "bookTicker", "kline_5m")
        ],
        "kline_frames": _frames(rng, rng.sample(candles, 700)),
        "book_frames": _frames(rng, rng.sample(quotes, 700)),
        "kline_topic": _generate_records(
            rng, rng.sample(candles, len(candles) * 2 // 3)
        ),
        "book_topic": _generate_records(rng, rng.sample(quotes, len(quotes) * 2 // 3)),
        "kline_1m_data": rng.sample(candles, len(candles) * 19 // 20),
        "order_book_data": rng.sample(quotes, len(quotes) * 19 // 20),
    }


def _get_event_time(row: dict) -> int:
    return row.get("starttime") or row.get("transactiontime") or 0


def _generate_candles(rng: random.Random) -> list[dict]:
    minutes = [
        *range(-45, 40),
        100,
        162,
        *range(1395, 1480),
        *range(4 * 1440 - 5, 4 * 1440 + 30),
    ]
    start_times = [
        -719_162 * DAY,
        -2 * MINUTE,
        -MINUTE,
        0,
        *(MIDNIGHT + m * MINUTE for m in minutes),
    ]
    market_returns = {start: rng.gauss(0, 0.004) for start in start_times}
    rows = [
        make_candle("ONE", MIDNIGHT, 5.0),
        make_candle("LATE", 2_932_896 * DAY, 5.0),
    ]
    rows += [make_candle("FLAT", start, 1.0, volume=0.0) for start in start_times]
    for symbol, noise_scale in {
        "AAA": 1,
        "aaa": 9,
        "BBB": 2,
        "ÖRE": 3,
        "1000X": 4,
        "": 2,
    }.items():
        price = 100.0
        for start in start_times:
            open_price = price
            price = round(
                price
                * math.exp(market_returns[start] + rng.gauss(0, noise_scale / 1000)),
                1,
            )
            price_fields = {
                "open": open_price,
                "high": max(open_price, price) + 0.1,
                "low": min(open_price, price),
            }
            volume = round(rng.lognormvariate(3, 1.2), 2)
            rows.append(
                make_candle(symbol, start, price, volume=volume, **price_fields)
            )
            num_trades = rng.choice((1, 1, 1, 2, 3, 4, 20_000, 70_000))
            rows.append(
                make_candle(
                    symbol,
                    start,
                    open_price,
                    num_trades=num_trades,
                    isKlineClosed=False,
                )
            )
    for row in rng.sample(rows, 40):
        rows.append({**row, "interval": "5m"})
        rows.append(
            {**row, "starttime": row["starttime"] + rng.choice((1000, 30 * SECOND))}
        )
    return rows


def _generate_quotes(rng: random.Random) -> list[dict]:
    time_gaps = (
        0,
        0,
        0,
        1000,
        SECOND,
        SECOND,
        9 * SECOND,
        10 * SECOND,
        30 * SECOND,
        MINUTE,
    )
    rows = [
        make_quote("ONE", MIDNIGHT, 1),
        make_quote("AAA", -SECOND, 2),
        make_quote("AAA", 0, 3),
    ]
    for symbol in ("AAA", "aaa", "ÖRE", "FLAT", "QUOTED", ""):
        timestamp = MIDNIGHT - 30 * MINUTE
        bid = 100.0
        update_id = 10
        for step in range(450):
            timestamp += {250: 23 * HOUR, 400: 3 * DAY}.get(step, rng.choice(time_gaps))
            timestamp -= timestamp % SECOND if rng.random() < 0.3 else 0
            update_id += rng.choice((0, 1, 1, 1, 1, 2, 3, 5))
            row = make_quote(
                symbol, timestamp, update_id, bid, bestbidqty=float(rng.randint(5, 12))
            )
            if symbol != "FLAT":
                row["bestaskprice"] = bid + rng.choice(
                    (-0.25, 0, 0, 0.25, 0.25, 0.25, 0.5, 1)
                )
                bid += rng.choice((-1, -0.25, 0, 0, 0, 0, 0.25, 1))
            rows.append(row)
    return rows


def _add_dirty_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return `rows` plus duplicates, all-null rows and variants with one invalid value."""
    dirty_rows = rng.choices(rows, k=len(rows) // 5) + [dict.fromkeys(rows[0])] * 2
    for row in rng.choices(rows, k=len(rows) // 10):
        column = rng.choice(list(row))
        bad_value = rng.choice((None, NAN, INF, -INF, 0.0, -1.0))
        dirty_rows += [
            {**row, column: bad_value if isinstance(row[column], float) else None}
        ] * 2
    return rows + dirty_rows


def _corrupt_fields(rng: random.Random, fields: dict) -> dict:
    key = rng.choice(list(fields))
    random_draw = rng.random()
    if random_draw < 0.08:
        return {
            **fields,
            key: rng.choice(_BAD_VALUES if len(key) == 1 else _BAD_VALUES[:8]),
        }
    if random_draw < 0.11:
        return {name: value for name, value in fields.items() if name != key}
    if random_draw < 0.14:
        return {**fields, "extra": {key: [1]}}
    if random_draw < 0.15:
        return {
            name.swapcase() if name == key else name: value
            for name, value in fields.items()
        }
    return fields


def _corrupt_text(rng: random.Random, text: str) -> str:
    if rng.random() > 0.06:
        return text
    return rng.choice(
        (*_INVALID_FRAMES, text[: rng.randrange(len(text))], text + text, f" {text}\n")
    )


def _frames(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        frame(
            _corrupt_text(
                rng, frame_text(_corrupt_fields(rng, payload(row)), "close" in row)
            ),
            max(_get_event_time(row), 0)
            + rng.choice((0, 1, 5 * SECOND, 5 * SECOND + 1)),
            rng.randrange(4),
        )
        for row in rows
    ]


def _generate_records(rng: random.Random, rows: list[dict]) -> list[dict]:
    delays = (
        -1500,
        0,
        999,
        40_000,
        40_000,
        SECOND,
        MINUTE,
        10 * MINUTE,
        10 * MINUTE + 1,
    )
    values = [
        _corrupt_text(rng, json.dumps(_corrupt_fields(rng, make_message(row)))).encode()
        for row in rows
    ]
    values[:2] = None, b'{"symbol": "\xff"}'
    offsets = [0, 2**18 - 100, 2**40]
    kafka_records = []
    for row, value in zip(rows, values):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice((1, 1, 1, 1, 2, 90_000))
        published_at = max(_get_event_time(row), 0) + rng.choice(delays)
        kafka_records.append(
            make_kafka_record(value, offsets[partition], published_at, partition)
        )
    return kafka_records
