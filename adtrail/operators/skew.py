"""Tell keys with many rows from ordinary ones, so that only the former take the long way round a full task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are counted in groups, so many for each shuffle partition.
GROUPS_PER_PARTITION = 32
# A group with more than so many times the mean group's rows is crowded.
CROWDED = 4


def is_crowded(rows: DataFrame, keys: Sequence[str]) -> Column:
    """True for every row whose key holds more than an eighth of what a shuffle partition holds on average.

    One small aggregate over ``rows`` counts groups of keys by their hash, so what moves doesn't grow with the number of
    keys. Keys that share a group with a large one pass for crowded as well, and so do null keys: both answers must
    lead to the same result.
    """
    groups = GROUPS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(*keys), F.lit(groups))
    sizes = {r["group"]: r["count"] for r in rows.groupBy(group.alias("group")).count().collect()}
    most = CROWDED * sum(sizes.values()) / groups
    return reduce(or_, [F.col(k).isNull() for k in keys], group.isin([g for g, n in sizes.items() if n > most]))
