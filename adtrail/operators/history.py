"""Version numbers per key in arrival order, safe for hot keys.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends a
whole key to one task. That is right for ordinary keys, and their rows are
shuffled just once; but one broken client can own a large share of all
messages. The versions of such crowded keys are computed instead from a
global sort:

1. Range-partition and sort their rows by ``(key, order...)``. Range
   bounds come from sampling the full sort key, so a hot key is spread
   over many partitions; the partition count follows the row count.
2. Materialize the sorted rows once (reliable checkpoint), so positions
   are stable. A row's position inside its partition comes from
   ``monotonically_increasing_id``; partition sizes (one row per
   partition) turn it into a global position.
3. A key's first global position is a min-aggregate per (partition, key)
   and then per key, both map-side combined; joining it back on
   (partition, key) keeps the hot key spread out.

``version = global position - first position of the key + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.operators.skew import is_crowded
from adtrail.session import ensure_checkpoint_dir, sized_broadcast

# Sorted partitions hold about this many rows each when sized automatically.
ROWS_PER_PARTITION = 2_000_000


def number_versions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``version`` (1, 2, ... per ``key`` in ``order``) and ``is_current``; rows without a key are left out.

    ``partitions`` is for the sort of crowded keys.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # read once to tell the crowded keys and once for either kind
    df = df.where(F.col(key).isNotNull()).checkpoint(eager=True)
    crowded = is_crowded(df, [key])
    versions = Window.partitionBy(key).orderBy(*order)
    ordinary = df.where(~crowded).withColumns({
        "version": F.row_number().over(versions).cast("long"),
        "is_current": F.lead(F.lit(True)).over(versions).isNull(),
    })
    return ordinary.unionByName(_number_sorted(df.where(crowded), key, order, partitions))


def _number_sorted(df: DataFrame, key: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The versions of crowded keys, by their place in a global sort."""
    sort_cols = [key, *order]
    if partitions is None:
        floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(floor, math.ceil(df.count() / ROWS_PER_PARTITION))
    ordered = df.repartitionByRange(partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * F.lit(1 << 33))
    )
    ordered = ordered.checkpoint(eager=True)

    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition, so a single-partition window is fine here
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_start")
    # one row per partition: a bounded broadcast
    positioned = ordered.join(sized_broadcast(starts), "_pid").withColumn(
        "_pos", F.col("_start") + F.col("_local")
    )
    per_part = positioned.groupBy("_pid", key).agg(
        F.min("_pos").alias("_first_here"), F.max("_pos").alias("_last_here")
    )
    per_key = per_part.groupBy(key).agg(F.min("_first_here").alias("_first"), F.max("_last_here").alias("_last"))
    firsts = per_part.join(per_key, key).select("_pid", key, "_first", "_last")
    out = positioned.join(firsts, ["_pid", key])
    return out.withColumn("version", F.col("_pos") - F.col("_first") + 1).withColumn(
        "is_current", F.col("_pos") == F.col("_last")
    ).drop("_pid", "_local", "_start", "_pos", "_first", "_last")
