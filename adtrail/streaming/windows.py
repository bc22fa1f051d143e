"""Streaming counts over payload time that never lose a late or repeated message.

Each micro-batch lands its accepted rows, narrowed to what the counts need,
in a folder of its own; rewriting it after a crash changes nothing. A read
takes every log position once and aggregates, so a message counts in its
minute however late it arrives, and no streaming state grows with the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtrail.operators import records
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.streaming.ingest import apply_trigger


def start_landing(
    accepted: DataFrame,
    columns: Sequence[str],
    path: str,
    checkpoint: str,
    trigger: str | None = "available_now",
) -> StreamingQuery:
    """Write ``columns`` and the log position of each micro-batch to ``path/batch=<id>``."""
    narrow = accepted.select(*ARRIVAL_ORDER, *columns)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = narrow.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Every landed row, repeated deliveries of a log position once."""
    return records.distinct_positions(spark.read.parquet(path).drop("batch"))
