"""Which messages a stream has already processed, as ranges of offsets.

A landing job may write a batch of messages twice, and the copies may fall
into different micro-batches. Offsets of a partition rise without many gaps,
so a few ranges per partition say exactly which ones are done, however long
the stream has run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.schemas import POSITION
from adtrail.session import sized_broadcast
from adtrail.sinks.versions import BatchVersions

SOURCE = ("topic", "partition")
RANGES = "topic string, partition int, start long, end long"
#: Offsets that one task puts in order at a time.
BLOCK = 1 << 20


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (end excluded) that overlap or touch, joined into one."""
    order = Window.partitionBy(*SOURCE).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    numbered = opened.withColumn("n", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SOURCE, "n").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("n")


def block_of(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK)


def block_ranges(rows: DataFrame) -> DataFrame:
    """The offsets of ``rows`` as ranges within each ``block``; a partition's offsets are put in order block by block."""
    offsets = rows.select(*POSITION, block_of("offset").alias("block")).distinct()
    place = F.row_number().over(Window.partitionBy(*SOURCE, "block").orderBy("offset"))
    runs = offsets.withColumn("run", F.col("offset") - place).groupBy(*SOURCE, "block", "run")
    return runs.agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end")).drop("run")


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The offsets of ``rows`` as ranges."""
    return merged_ranges(block_ranges(rows).drop("block"))


class SeenOffsets:
    """The offsets that earlier micro-batches of one stream held."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ranges = BatchVersions(spark, path, RANGES)

    def first_deliveries(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` of a batch at positions that no earlier batch held, repeated rows once."""
        seen = sized_broadcast(self._ranges.before(batch_id)).alias("s")
        inside = (F.col("r.offset") >= F.col("s.start")) & (F.col("r.offset") < F.col("s.end"))
        same = (F.col("r.topic") == F.col("s.topic")) & (F.col("r.partition") == F.col("s.partition"))
        return rows.distinct().alias("r").join(seen, same & inside, "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Count the positions of ``rows`` as seen from the next batch on."""
        self._ranges.write(merged_ranges(self._ranges.before(batch_id).unionByName(offset_ranges(rows))), batch_id)
