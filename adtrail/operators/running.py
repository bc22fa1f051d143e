"""What was known of a key before each instant: running totals that no hot key can clog.

A window over a whole key would put all its rows into one task, and one ad or
one broken client can own a large share of them. Rows of one instant are added
up first, before the shuffle. Instants are then put in order within a minute,
and minutes within a key, so that a task holds at most one minute of a key, or
one row for each of its minutes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.skew import is_crowded

BLOCK_MICROS = 60_000_000


def known_before(
    events: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), greatest: Sequence[str] = (), time: str = "timestamp"
) -> DataFrame:
    """Totals over each key's strictly earlier events, one row per key and instant of ``events``.

    ``sums`` are 0 and ``greatest`` null where nothing came before. Keys must not be null.
    """
    keys = list(keys)
    totals = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(greatest, F.max)}
    micros = F.unix_micros(F.col(time))
    instants = events.groupBy(*keys, time).agg(*(total(c).alias(c) for c, total in totals.items()))
    instants = instants.withColumn("_block", micros - F.pmod(micros, F.lit(BLOCK_MICROS)))
    blocks = instants.groupBy(*keys, "_block").agg(*(total(c).alias(c) for c, total in totals.items()))

    within = Window.partitionBy(*keys, "_block").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = instants.select(*keys, time, "_block", *(total(c).over(within).alias(c) for c, total in totals.items()))
    carried = blocks.select(*keys, "_block", *(total(c).over(across).alias(f"_{c}") for c, total in totals.items()))

    none = F.lit(0)
    return inside.join(carried, [*keys, "_block"]).select(
        *keys,
        time,
        *((F.coalesce(F.col(c), none) + F.coalesce(F.col(f"_{c}"), none)).alias(c) for c in sums),
        *(F.greatest(c, f"_{c}").alias(c) for c in greatest),
    )


def with_known_before(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] | Mapping[str, Column] = (),
    greatest: Sequence[str] | Mapping[str, Column] = (),
    time: str = "timestamp",
    events: DataFrame | None = None,
    following: Mapping[str, Column] | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """``rows`` with each named column replaced by its total over the key's strictly earlier rows.

    As :func:`known_before`, but every row keeps its other columns, so none has to be looked up again: rows are shuffled
    once. An ordinary key's rows meet in one task; only crowded keys are cut into minutes, whose totals are shuffled
    besides. A mapping adds columns, from expressions that are worked out after the shuffle. Those of ``following`` are
    taken from the key's next row instead, in the order of time and ``ties``; they are never null but for its last row.
    ``events`` are the same rows with no more than keys, time and the columns that are used, where they can be read at less cost.
    """
    keys, following = list(keys), dict(following or {})
    sums, greatest = (c if isinstance(c, Mapping) else {name: F.col(name) for name in c} for c in (sums, greatest))
    totals = {**{c: F.sum(x) for c, x in sums.items()}, **{c: F.max(x) for c, x in greatest.items()}}
    events = rows if events is None else events
    micros = F.unix_micros(F.col(time))
    block = F.when(is_crowded(events, keys), micros - F.pmod(micros, F.lit(BLOCK_MICROS)))

    blocks = events.withColumn("_block", block).where(F.col("_block").isNotNull()).groupBy(*keys, "_block").agg(
        *(total.alias(c) for c, total in totals.items()),
        *(F.min_by(x, F.struct(time, *ties)).alias(c) for c, x in following.items()),
    )
    minutes = Window.partitionBy(*keys).orderBy("_block")
    across = minutes.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        *keys,
        "_block",
        *(F.sum(c).over(across).alias(f"_{c}") for c in sums),
        *(F.max(c).over(across).alias(f"_{c}") for c in greatest),
        *(F.lead(c).over(minutes).alias(f"_{c}") for c in following),
    )

    placed = rows.withColumn("_block", block).repartition(*keys, "_block").withColumn("_micros", micros)
    within = Window.partitionBy(*keys, "_block")
    # the finer order comes first, so that one sort serves both
    inside = placed.withColumns({f"_next_{c}": F.lead(x).over(within.orderBy("_micros", *ties)) for c, x in following.items()})
    earlier = within.orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumns({f"_own_{c}": total.over(earlier) for c, total in totals.items()})

    none = F.lit(0)
    found = inside.join(carried, [*keys, "_block"], "left").withColumns({
        **{c: F.coalesce(f"_own_{c}", none) + F.coalesce(f"_{c}", none) for c in sums},
        **{c: F.greatest(f"_own_{c}", f"_{c}") for c in greatest},
        **{c: F.coalesce(f"_next_{c}", f"_{c}") for c in following},
    })
    return found.select(*dict.fromkeys([*rows.columns, *totals, *following]))
