"""Column functions for the tab-separated wire format.

All of these are built-in Spark expressions (JVM side, whole-stage
codegen), except :func:`format_double`, which needs a shortest
round-trip decimal that no built-in provides (an Arrow-batched pandas
UDF used only when writing messages).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.functions import doubles

TAB = "\t"
LF = "\n"
CR = "\r"

# A signed 64-bit integer in plain ASCII digits, nothing around it.
LONG_TEXT = r"\A[+-]?[0-9]+\z"

# The text forms java.lang.Double.parseDouble accepts: optional surrounding
# characters up to U+0020, a sign, then NaN, Infinity, a decimal with
# optional exponent or a hexadecimal with binary exponent, and an optional
# f/F/d/D suffix on the numeric forms.
JDK_DOUBLE_TEXT = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)[\x00-\x20]*\z"
)

# Epoch milliseconds that fit a Spark timestamp, which counts microseconds in
# 64 bits: some 292,000 years either way, from the first whole day on.
MIN_TIMESTAMP_MS = -9223372022400000
MAX_TIMESTAMP_MS = 9223372036854775

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def payload_text(value: Column | str = "value") -> Column:
    """The message value decoded as UTF-8 text (null stays null)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def strip_newlines(text: Column) -> Column:
    """Delete every LF, including those inside fields; CR and spaces stay."""
    return F.replace(text, F.lit(LF), F.lit(""))


def split_fields(text: Column) -> Column:
    """Split on tabs and drop trailing empty fields only.

    Leading and inner empty fields count: ``'R\\t1\\t\\t'`` gives two fields,
    ``'\\tR'`` gives ``['', 'R']``, ``''`` gives ``['']``, a text of only tabs
    gives ``[]`` and null gives null.
    """
    trimmed = F.rtrim(text, F.lit(TAB))
    return (
        F.when((trimmed == F.lit("")) & (text != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, TAB, -1))
    )


def wire_fields(value: Column | str = "value") -> Column:
    """Fields of a raw message value under the wire rules."""
    return split_fields(strip_newlines(payload_text(value)))


def is_long_text(text: Column) -> Column:
    """True when ``text`` is a signed 64-bit integer in plain ASCII digits."""
    return text.rlike(LONG_TEXT) & text.try_cast("long").isNotNull()


def is_double_text(text: Column) -> Column:
    """True when ``text`` is a double the JDK parser accepts."""
    return text.rlike(JDK_DOUBLE_TEXT) & text.try_cast("double").isNotNull()


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``; null when the array is shorter."""
    return F.get(fields, position - 1)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the representable range."""
    return F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a whole unit (negative values floor too)."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def utc_bucket_start(ms: Column, unit_ms: int) -> Column:
    """Timestamp of the whole UTC unit (minute, hour) holding epoch ``ms``."""
    start = F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), floor_ms(ms, unit_ms))
    return F.timestamp_millis(start)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, whatever the session time zone."""
    return F.when(
        ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS),
        F.date_from_unix_date((floor_ms(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")),
    )


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def epoch_micros(moment: dt.datetime) -> int:
    """Epoch microseconds of a moment that carries its time zone."""
    if moment.tzinfo is None:
        raise ValueError("a moment must carry a time zone")
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def hour_of(ts: Column) -> Column:
    """A timestamp rounded down to its whole UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    """The value when finite, else null: what spend sums and averages use."""
    return F.when(finite(x), x)


def format_id(prefix: str, number: Column) -> Column:
    """Ids such as ``Ad-7`` from a prefix and an integer column."""
    return F.concat(F.lit(prefix), number.cast("string"))


def format_double(x: Column) -> Column:
    """JDK text of a double column (see :mod:`adtrail.functions.doubles`), null for null."""
    return doubles.format_double(x)


def format_long(x: Column) -> Column:
    """A long as plain decimal text."""
    return x.cast("string")


def has_separator(text: Column) -> Column:
    """True when a string would break a wire line: it holds a tab, LF or CR."""
    return text.rlike(r"[\t\n\r]")
