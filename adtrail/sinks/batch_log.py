"""What each micro-batch of a table held: messages by status, and when they were received.

The figures are Spark's observed metrics: the write that stores a batch counts its rows on the way, so neither the audit
of an ingestion nor a search for the batches of a time span reads the messages again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtrail.schemas import RECOVERED, STATUSES
from adtrail.sinks.versions import read_if_there

COUNTED = (*STATUSES, RECOVERED)
FIGURES = f"messages long, {', '.join(f'{status} long' for status in COUNTED)}, first_received_us long, last_received_us long"


def figures() -> list[Column]:
    """The figures of some messages, as aggregates over ``status`` and ``timestamp``."""
    received = F.unix_micros("timestamp")
    return [
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("status") == F.lit(status)).alias(status) for status in COUNTED],
        F.min(received).alias("first_received_us"),
        F.max(received).alias("last_received_us"),
    ]


class BatchLog:
    """One small row per stored batch. It is written after the batch, so a batch that it names is complete."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def write_observed(self, rows: DataFrame, path: str, run: str, batch_id: int) -> None:
        """Write ``rows`` to ``path`` and note what went there as the figures of one batch; a replay replaces both."""
        seen = Observation()
        rows.observe(seen, *figures()).write.mode("overwrite").parquet(path)
        found, names = seen.get, [field.split()[0] for field in FIGURES.split(", ")]
        row = self.spark.range(0, 1, 1, 1).select(*[F.lit(found.get(name)).cast("long").alias(name) for name in names])
        row.write.mode("overwrite").parquet(f"{self.root}/run={run}/batch={batch_id}")

    def add(self, rows: DataFrame) -> None:
        """Note the figures of new batches that were written together; ``rows`` name their ``run`` and ``batch``."""
        found = rows.groupBy("run", "batch").agg(*figures())
        found.coalesce(1).write.mode("append").partitionBy("run", "batch").parquet(self.root)

    def read(self) -> DataFrame:
        return read_if_there(self.spark, self.root, f"{FIGURES}, run string, batch long")

    def received_between(self, after_us: int, until_us: int) -> Sequence[tuple[str, int]]:
        """Run and number of each batch that may hold messages received after the first moment and up to the second."""
        inside = (F.col("last_received_us") > F.lit(after_us)) & (F.col("first_received_us") <= F.lit(until_us))
        return [(r["run"], r["batch"]) for r in self.read().where(inside).select("run", "batch").distinct().collect()]
