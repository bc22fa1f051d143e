"""Validate and type raw messages.

A message is one tab-separated record. Every LF is deleted first (so a
message is always one record), trailing empty fields are dropped, and the
record is accepted only with the exact field count of its type, readable
numbers and a non-empty key. Each message gets one status, checked in the
order ``bad_arity``, ``bad_number``, ``empty_key``, ``ok``.

These functions take a table or a stream with the envelope columns and
are pure column expressions: they plan as a single narrow stage with no
shuffle, on batches and on micro-batches alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.schemas import BAD_ARITY, BAD_NUMBER, EMPTY_KEY, OK, RecordSpec, table_columns_mapping

ON_ERROR_MODES = ("quarantine", "fail")


def _number_ok(fields: Column, spec: RecordSpec) -> Column:
    checks = []
    for position, (_, kind) in enumerate(spec.fields, start=1):
        text = wire.field(fields, position)
        if kind == "long":
            checks.append(wire.is_long_text(text))
        elif kind == "double":
            checks.append(wire.is_double_text(text))
    ok = F.lit(True)
    for check in checks:
        ok = ok & check
    return ok


def status_of(fields: Column, spec: RecordSpec) -> Column:
    """Validation status of a message from its split fields."""
    n = F.size(fields)
    return (
        F.when(fields.isNull() | (n != F.lit(spec.arity)), F.lit(BAD_ARITY))
        .when(~_number_ok(fields, spec), F.lit(BAD_NUMBER))
        .when(wire.field(fields, 1) == F.lit(""), F.lit(EMPTY_KEY))
        .otherwise(F.lit(OK))
    )


def typed_columns(fields: Column, spec: RecordSpec) -> list[Column]:
    """The record's columns cast from its fields (only meaningful for ok rows)."""
    out = []
    for position, (name, kind) in enumerate(spec.fields, start=1):
        text = wire.field(fields, position)
        if kind == "long":
            value = text.try_cast("long")
        elif kind == "double":
            value = text.try_cast("double")
        else:
            value = text
        out.append(value.alias(name))
    return out


def with_status(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add ``fields`` (the split payload) and ``status`` to envelope rows.

    Both leave through a generator, so that no later filter on the status repeats the split.
    """

    def checked(fields: Column) -> Column:
        return F.struct(fields.alias("fields"), status_of(fields, spec).alias("status"))

    return log.select("*", F.inline(F.transform(F.array(wire.wire_fields("value")), checked)))


def audit_messages(log: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per message with its raw payload text and validation status."""
    return with_status(log, spec).select(
        "partition",
        "offset",
        "timestamp",
        wire.payload_text("value").alias("payload"),
        "status",
    )


def parse_messages(
    log: DataFrame,
    spec: RecordSpec,
    on_error: str = "quarantine",
    keep_topic: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Typed records of the accepted messages, with their log position.

    With ``on_error="quarantine"`` rejected messages are left out (route
    them with :func:`audit_messages`). With ``on_error="fail"`` a message
    with a bad number or an empty key stops the job, as the strictest
    consumers expect; a wrong field count is always skipped silently.
    ``carry`` names extra input columns to keep beside the record.

    The split payload is bound once inside a higher-order function and the
    accepted record leaves through a generator, so the split runs once per
    message: a plain filter would be pushed below the projection and
    repeat the split in every field check.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")

    def record(fields: Column) -> Column:
        return F.struct(status_of(fields, spec).alias("status"), *typed_columns(fields, spec))

    def keep(rec: Column) -> Column:
        status = rec["status"]
        if on_error == "fail":
            # raise_error sits in the row filter so that it cannot be pruned away
            return F.when(
                status.isin(BAD_NUMBER, EMPTY_KEY),
                F.raise_error(F.concat(F.lit(f"rejected {spec.name} message: "), status)),
            ).otherwise(status == F.lit(OK))
        return status == F.lit(OK)

    bound = F.transform(F.array(wire.wire_fields("value")), record)
    position = (["topic"] if keep_topic else []) + ["partition", "offset", "timestamp"]
    accepted = log.select(*position, *carry, F.inline(F.filter(bound, keep)))
    return accepted.select(*position, *carry, *spec.columns)


def split_message_fields(log: DataFrame) -> DataFrame:
    """How each raw message splits into fields under the wire rules."""
    fields = wire.wire_fields("value")
    return log.select(
        "topic",
        "partition",
        "offset",
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
    ).withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.col("n_fields")).cast("int"))


def distinct_positions(df: DataFrame) -> DataFrame:
    """Drop fully repeated log rows (the same message landed twice).

    Copies are identical in every column, so a plain ``distinct`` over
    columns that include the log position is exact, and it plans as a
    hash aggregate with map-side partial aggregation.
    """
    return df.distinct()



def status_by_topic(fields: Column, topic: Column, specs) -> Column:
    """Validation status when one stream carries several record types, told apart by topic."""
    status = F.lit(None).cast("string")
    for spec in specs:
        status = F.when(topic == F.lit(spec.topic), status_of(fields, spec)).otherwise(status)
    return status


def to_table_columns(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Rename camelCase record fields (``requestId``) to the table's columns, in table order."""
    renamed = df.withColumnsRenamed(table_columns_mapping(df.columns))
    return renamed.select(*spec.columns)
