"""Schemas of the message envelope, the two record types and their tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns every message source yields: a subset of Spark's Kafka source schema.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Log position of a message; a larger tuple was written later (newest write wins).
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
POSITION = ("topic", "partition", "offset")

# Validation statuses, in the order they are checked.
BAD_ARITY = "bad_arity"
BAD_NUMBER = "bad_number"
EMPTY_KEY = "empty_key"
OK = "ok"
STATUSES = (BAD_ARITY, BAD_NUMBER, EMPTY_KEY, OK)
# Status of a message that was rejected first and accepted after a repair.
RECOVERED = "recovered"
ACCEPTED = (OK, RECOVERED)

_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class RecordSpec:
    """One record type on the wire: its fields in order and its default topic.

    ``fields`` lists ``(column, kind)`` pairs where kind is ``string``,
    ``long`` or ``double``; the first field is the table key.
    """

    name: str
    topic: str
    fields: tuple[tuple[str, str], ...]
    time_field: str

    @property
    def key(self) -> str:
        return self.fields[0][0]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def arity(self) -> int:
        return len(self.fields)

    @property
    def table_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SPARK_TYPES[k]) for n, k in self.fields])

    def ddl(self) -> str:
        return ", ".join(f"{n} {_SPARK_TYPES[k].simpleString()}" for n, k in self.fields)


IMPRESSIONS = RecordSpec(
    name="impression",
    topic="app-impressions",
    fields=(
        ("request_id", "string"),
        ("ad_id", "string"),
        ("ad_title", "string"),
        ("advertiser_cost", "double"),
        ("app_id", "string"),
        ("app_title", "string"),
        ("impression_time", "long"),
    ),
    time_field="impression_time",
)

CLICKS = RecordSpec(
    name="click",
    topic="web-clicks",
    fields=(("request_id", "string"), ("click_time", "long")),
    time_field="click_time",
)

SPECS = {IMPRESSIONS.name: IMPRESSIONS, CLICKS.name: CLICKS}


def snake_case(name: str) -> str:
    """``requestId`` -> ``request_id``: record field names to table column names."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def table_columns_mapping(columns) -> dict[str, str]:
    """Renames that bring camelCase record fields to the stored snake_case columns."""
    return {c: snake_case(c) for c in columns if snake_case(c) != c}
