"""Range joins: attach to each point every range of its key that contains it.

Spark has no native range join, and an equi-join on the key alone pairs
each point with every range of its key. Instead both sides are cut into
fixed-width buckets of the range axis: a range is repeated once per
bucket it overlaps, a point lands in exactly one bucket, and the join is
an equi-join on (key, bucket) followed by the exact range test. The
output is exact for any bucket width; the width only trades the number
of repeated range rows against candidate pairs per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_width(ranges: DataFrame, start: str, end: str) -> int:
    """A bucket width near the mean range length, as a power of two.

    Each range then spans about two buckets and each bucket meets about
    two ranges, whatever the scale of the offsets.
    """
    mean = ranges.where(F.col(end) > F.col(start)).agg(F.avg(F.col(end) - F.col(start))).first()[0]
    if not mean or mean <= 1:
        return 1
    return 1 << max(0, round(math.log2(mean)))


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point: str,
    start: str,
    end: str,
    bucket: int | None = None,
) -> DataFrame:
    """Rows of ``points`` joined to ``ranges`` with ``start <= point < end`` on ``keys``.

    Empty ranges (``end <= start``) match nothing. ``bucket`` defaults to
    :func:`bucket_width` of the ranges.
    """
    keys = list(keys)
    if bucket is None:
        bucket = bucket_width(ranges, start, end)
    b = F.lit(bucket)
    spread = ranges.where(F.col(end) > F.col(start)).withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col(start) / b).cast("long"),
                F.floor((F.col(end) - 1) / b).cast("long"),
            )
        ),
    )
    located = points.withColumn("_bucket", F.floor(F.col(point) / b).cast("long"))
    joined = located.join(spread, keys + ["_bucket"], "inner")
    return joined.where((F.col(point) >= F.col(start)) & (F.col(point) < F.col(end))).drop("_bucket")
