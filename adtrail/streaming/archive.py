"""Archive raw messages by topic and day of receipt, so that history outlives the topics' retention.

Spark's file sink writes every micro-batch exactly once: files count from the
moment the sink's log names them, and a replayed batch that is in the log is
skipped. Readers of the archive go by that log too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions import wire
from adtrail.operators import records
from adtrail.schemas import ENVELOPE
from adtrail.streaming.ingest import DEFAULT_TRIGGER, apply_trigger

SCHEMA = T.StructType([*ENVELOPE.fields, T.StructField("day", T.DateType())])


def receipt_day(timestamp: Column) -> Column:
    """UTC calendar date of a broker time."""
    return wire.utc_day(wire.timestamp_ms(timestamp))


def start_archive(source: DataFrame, path: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write every message of a stream to ``path/topic=<topic>/day=<date>``.

    ``path`` and ``checkpoint`` belong together: start a new checkpoint with a new ``path``.
    """
    dated = source.withColumn("day", receipt_day(F.col("timestamp")))
    writer = dated.writeStream.format("parquet").partitionBy("topic", "day").outputMode("append")
    return apply_trigger(writer.option("path", path).option("checkpointLocation", checkpoint), trigger).start()


def read_archive(spark: SparkSession, path: str, topic: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Archived messages, each log position once; with a topic or day, only those folders are opened."""
    found = spark.read.schema(SCHEMA).parquet(path)
    if topic is not None:
        found = found.where(F.col("topic") == F.lit(topic))
    if day is not None:
        found = found.where(F.col("day") == F.lit(day))
    return records.distinct_positions(found.select("topic", "day", "partition", "offset", "timestamp", "key", "value"))
