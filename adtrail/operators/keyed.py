"""Keyed tables: one row per key, the newest write winning.

A keyed table holds the last record written for each ``request_id``,
whatever the record's own payload time. "Newest" is the log position
``(timestamp, partition, offset)``; rows of an existing table count as
written before every log row.

All reductions use ``max_by`` over a struct, which Spark plans as a
partial aggregate before the shuffle and a final one after it: a hot key
(one broken client sending a large share of all messages) is reduced to a
single row per map task before anything moves, so no task ever holds a
whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.schemas import ARRIVAL_ORDER, RecordSpec

INSERT = "insert"
UPDATE = "update"


def arrival_key(order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, kept whole."""
    values = [c for c in columns if c != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), arrival_key(order)).alias("w")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"w.{c}").alias(c) for c in values])


def current_records(accepted: DataFrame, spec: RecordSpec) -> DataFrame:
    """The keyed table a stream of ``accepted`` records leaves behind."""
    return latest_per_key(accepted, spec.key, spec.columns)


def _tagged_union(store: DataFrame, accepted: DataFrame, spec: RecordSpec) -> DataFrame:
    # Store rows sort before every log row: source 0 against 1.
    cols = spec.columns
    old = store.select(
        *[F.col(c) for c in cols],
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
    )
    new = accepted.select(*[F.col(c) for c in cols], F.lit(1).alias("_src"), *ARRIVAL_ORDER)
    return old.unionByName(new)


def upsert(store: DataFrame, accepted: DataFrame, spec: RecordSpec) -> DataFrame:
    """Merge accepted log records into an existing keyed table.

    Keys with accepted records take the newest of them, all non-key
    columns together; other keys keep their stored row unchanged, nulls
    included. One shuffle on the key; applying the same log twice gives
    the same table.
    """
    merged = _tagged_union(store, accepted, spec)
    return latest_per_key(merged, spec.key, spec.columns, order=("_src", *ARRIVAL_ORDER))


def upsert_with_changes(store: DataFrame, accepted: DataFrame, spec: RecordSpec) -> DataFrame:
    """The merge result with the stored row beside it, from one aggregation.

    Columns: the key, ``new`` (struct of the merged row), ``old`` (struct
    of the stored row or null) and ``in_store``.
    """
    values = [c for c in spec.columns if c != spec.key]
    merged = _tagged_union(store, accepted, spec)
    row = F.struct(*[F.col(c) for c in values])
    return merged.groupBy(spec.key).agg(
        F.max_by(row, arrival_key(("_src", *ARRIVAL_ORDER))).alias("new"),
        F.max_by(row, F.when(F.col("_src") == 0, F.lit(1))).alias("old"),
        F.max(F.col("_src") == 0).alias("in_store"),
    )


def change_feed(
    store: DataFrame,
    accepted: DataFrame,
    spec: RecordSpec,
) -> DataFrame:
    """Keys the merge inserts or updates, with ``change`` and both versions.

    Unchanged keys are omitted. Two nulls compare equal and so do two NaN
    costs (Spark's null-safe equality treats NaN as equal to NaN).
    """
    values = [c for c in spec.columns if c != spec.key]
    both = upsert_with_changes(store, accepted, spec)
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    change = F.when(~F.col("in_store"), F.lit(INSERT)).when(differs, F.lit(UPDATE))
    return both.withColumn("change", change).where(F.col("change").isNotNull())
