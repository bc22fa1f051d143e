"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.tables import Scratch


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (a, b) but the components' smallest, which are the ``component`` values.

    Each turn links every node's larger neighbours, then its smaller ones, to the smallest it sees, which leaves a star
    around the smallest id of each component after a number of turns that grows with the logarithm of its size.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = scratch.written(both.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        large = scratch.written(large, "large-stars")
        low = scratch.written(large.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = scratch.written(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        scratch.remove(keep=1)
        if seen == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
