"""Health checks of the landed message logs.

Offsets rise with broker time inside a topic partition. These operators
find repeated deliveries, lost offset ranges and late messages, and size
the traffic per hour. None of them sorts or collects a whole partition:
work is split into bounded offset blocks or pre-aggregated per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.session import sized_broadcast

# Offsets per block when scanning for gaps: each block's distinct offsets
# are gathered into one array, so this bounds the memory of one group.
GAP_BLOCK = 1 << 16


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Payloads delivered more than once on a topic.

    Payload hashes are counted first, and only payloads whose hash repeats
    are shuffled. Those collapse to one row per (topic, value, position),
    counting copies, then to one per (topic, value): two aggregations with
    map-side combining, so a hot payload is pre-aggregated everywhere.
    """
    hashed = log.where(F.col("value").isNotNull()).withColumn("value_hash", F.xxhash64("value"))
    repeated = hashed.groupBy("topic", "value_hash").count().where(F.col("count") > 1).drop("count")
    per_position = (
        hashed.join(sized_broadcast(repeated), ["topic", "value_hash"], "left_semi")
        .groupBy("topic", "value", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    per_value = per_position.groupBy("topic", "value").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("positions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_value.where(F.col("copies") > 1).select(
        "topic",
        wire.payload_text("value").alias("value"),
        "copies",
        "positions",
        "first_seen",
        "last_seen",
    )


def offset_gaps(log: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets between each partition's least and greatest.

    Offsets are grouped into fixed blocks. Gaps inside a block come from
    the block's sorted distinct offsets (at most ``block`` values); gaps
    that straddle blocks come from consecutive non-empty blocks' bounds,
    a window over one summary row per block. Nothing holds a whole
    partition.
    """
    keys = ["topic", "partition"]
    blocks = (
        log.select(*keys, "offset", F.floor(F.col("offset") / F.lit(block)).alias("block"))
        .groupBy(*keys, "block")
        .agg(F.array_sort(F.collect_set("offset")).alias("offsets"))
    )
    inner = blocks.select(
        *keys,
        F.explode(
            F.filter(
                F.transform(
                    F.slice(F.col("offsets"), 2, F.greatest(F.size("offsets") - 1, F.lit(1))),
                    lambda cur, i: F.struct(
                        (F.element_at(F.col("offsets"), i + 1) + 1).alias("gap_start"),
                        (cur - 1).alias("gap_end"),
                    ),
                ),
                lambda g: g["gap_end"] >= g["gap_start"],
            )
        ).alias("g"),
    ).where(F.size(F.col("offsets")) > 1)
    bounds = blocks.select(
        *keys, "block", F.element_at("offsets", 1).alias("lo"), F.element_at("offsets", -1).alias("hi")
    )
    w = Window.partitionBy(*keys).orderBy("block")
    between = (
        bounds.withColumn("next_lo", F.lead("lo").over(w))
        .where(F.col("next_lo").isNotNull() & (F.col("next_lo") > F.col("hi") + 1))
        .select(*keys, F.struct((F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end")).alias("g"))
    )
    gaps = inner.unionByName(between)
    return gaps.select(
        *keys,
        F.col("g.gap_start").alias("gap_start"),
        F.col("g.gap_end").alias("gap_end"),
        (F.col("g.gap_end") - F.col("g.gap_start") + 1).alias("missing"),
    )


def hourly_volume(audited: DataFrame) -> DataFrame:
    """Messages, bytes and accepted messages per topic and UTC hour of receipt.

    ``audited`` has the envelope columns and a ``status``.
    """
    return audited.groupBy("topic", wire.hour_of(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("status") == F.lit("ok"), F.lit(1))).alias("accepted"),
    )


def late_rows(accepted: DataFrame, event_time: str, threshold_ms: int) -> DataFrame:
    """Accepted rows whose receive time trails their payload time by more than ``threshold_ms``."""
    received = wire.timestamp_ms(F.col("timestamp"))
    exact_lag = received.cast("decimal(21,0)") - F.col(event_time).cast("decimal(21,0)")
    return (
        accepted.where(exact_lag > F.lit(threshold_ms))
        .withColumn("event_time_ms", F.col(event_time))
        .withColumn("lag_ms", F.try_subtract(received, F.col(event_time)))
    )
