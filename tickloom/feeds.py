"""Declarative market feed definitions, so that all feeds can share one set of transforms.

Every feed passes through three stages: a *frame* is the exchange's raw nested JSON, a *message*
is the flat JSON on a topic, and a *row* is the typed record in a table.
"""

from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EXACT_AMOUNT = DecimalType(28, 8)


class FieldKind(Enum):
    """A field's logical type. An amount is a price, quantity or turnover as a decimal string."""

    TEXT = auto()
    AMOUNT = auto()
    INTEGER = auto()
    FLAG = auto()
    EPOCH_MS = auto()


MESSAGE_TYPES: dict[FieldKind, DataType] = {
    FieldKind.TEXT: StringType(),
    FieldKind.AMOUNT: StringType(),
    FieldKind.INTEGER: LongType(),
    FieldKind.FLAG: BooleanType(),
    FieldKind.EPOCH_MS: LongType(),
}
TABLE_TYPES = MESSAGE_TYPES | {
    FieldKind.AMOUNT: FloatType(),
    FieldKind.EPOCH_MS: TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """Mapping of one field: its `key` in a frame, `name` in a message and `column` in a table."""

    key: str
    name: str
    column: str
    kind: FieldKind


@dataclass(frozen=True)
class Feed:
    """A market data feed and its mapping from exchange frames to a topic and a table.

    `fields` are in message order and `columns` in table order. `payload` is the path to the
    fields inside a frame. `time_column` holds the event time, and the `update_key` columns
    uniquely identify an update. A row is an update only if its `required` columns are non-null.
    """

    name: str
    channel: str
    payload: tuple[str, ...]
    topic: str
    table: str
    fields: tuple[Field, ...]
    columns: tuple[str, ...]
    time_column: str
    update_key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def table_fields(self) -> list[Field]:
        return sorted(self.fields, key=lambda field: self.columns.index(field.column))

    def fields_of(self, kind: FieldKind) -> list[Field]:
        return [field for field in self.table_fields if field.kind is kind]

    def only(self, *columns: str) -> "Feed":
        """Return a copy pruned to the given table columns, so that the rest are not decoded."""
        fields = tuple(field for field in self.fields if field.column in columns)
        return replace(self, fields=fields, columns=columns)

    def message_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, MESSAGE_TYPES[f.kind]) for f in self.fields]
        )

    def table_schema(self, exact: bool = False) -> StructType:
        """Return the table schema, with decimals in place of 32-bit floats if `exact`."""
        types = TABLE_TYPES | {FieldKind.AMOUNT: EXACT_AMOUNT} if exact else TABLE_TYPES
        return StructType(
            [StructField(f.column, types[f.kind]) for f in self.table_fields]
        )


# Wire formats: the exchange's frame keys, and the topic, field, table and column names that
# downstream readers depend on. A candle's volume is its turnover `q`, not its quantity `v`.
_KLINE_COLUMNS = (
    "close",
    "high",
    "low",
    "open",
    "volume",
    "symbol",
    "interval",
    "num_trades",
    "isKlineClosed",
    "closetime",
    "starttime",
)
KLINE = Feed(
    name="kline",
    channel="kline_1m",
    payload=("data", "k"),
    topic="kline_data",
    table="websocket.kline_1m_data",
    fields=(
        Field("s", "symbol", "symbol", FieldKind.TEXT),
        Field("i", "interval", "interval", FieldKind.TEXT),
        Field("o", "open", "open", FieldKind.AMOUNT),
        Field("h", "high", "high", FieldKind.AMOUNT),
        Field("c", "close", "close", FieldKind.AMOUNT),
        Field("l", "low", "low", FieldKind.AMOUNT),
        Field("x", "klineClosed", "isKlineClosed", FieldKind.FLAG),
        Field("q", "volume", "volume", FieldKind.AMOUNT),
        Field("n", "numTrades", "num_trades", FieldKind.INTEGER),
        Field("t", "startTime", "starttime", FieldKind.EPOCH_MS),
        Field("T", "closeTime", "closetime", FieldKind.EPOCH_MS),
    ),
    columns=_KLINE_COLUMNS,
    time_column="starttime",
    # Key on all columns: revisions have no id, and a correction may change only a price.
    update_key=_KLINE_COLUMNS,
    required=("symbol", "interval", "starttime"),
)

BOOK = Feed(
    name="book",
    channel="bookTicker",
    payload=("data",),
    topic="order_book_data",
    table="websocket.order_book_data",
    fields=(
        Field("u", "update_id", "update_id", FieldKind.INTEGER),
        Field("s", "symbol", "symbol", FieldKind.TEXT),
        Field("b", "bestbidprice", "bestbidprice", FieldKind.AMOUNT),
        Field("B", "bestbidqty", "bestbidqty", FieldKind.AMOUNT),
        Field("a", "bestaskprice", "bestaskprice", FieldKind.AMOUNT),
        Field("A", "bestaskqty", "bestaskqty", FieldKind.AMOUNT),
        Field("E", "eventtime", "eventtime", FieldKind.EPOCH_MS),
        Field("T", "transactiontime", "transactiontime", FieldKind.EPOCH_MS),
    ),
    columns=(
        "update_id",
        "symbol",
        "bestbidprice",
        "bestbidqty",
        "bestaskprice",
        "bestaskqty",
        "eventtime",
        "transactiontime",
    ),
    time_column="transactiontime",
    update_key=("update_id", "symbol"),
    required=("update_id", "symbol"),
)

FEEDS = (KLINE, BOOK)
