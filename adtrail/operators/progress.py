"""Committed progress of a stopped stream, and where a restart resumes.

The progress log has one row per micro-batch, topic and partition with
the batch's offset range ``[start_offset, end_offset)`` and whether the
batch was committed. A restart resumes each partition after its last
committed batch; the uncommitted batch is processed again. Because the
keyed sink is an idempotent upsert, reprocessing never duplicates rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import sized_broadcast

PROGRESS_COLUMNS = ("run_id", "batch_id", "topic", "partition", "start_offset", "end_offset", "committed")

# Topic partitions are few (bounded by broker configuration), so a table
# with one row per partition is a safe broadcast.
MAX_PARTITIONS = 1_000_000

# Kafka's code for the earliest message that a partition still has.
KAFKA_EARLIEST = -2


def check_progress(progress: DataFrame) -> DataFrame:
    """Refuse a progress log that lacks the columns a restart relies on."""
    missing = [c for c in PROGRESS_COLUMNS if c not in progress.columns]
    if missing:
        raise ValueError(f"unreadable progress log: missing columns {missing}")
    return progress


def resume_points(progress: DataFrame, topic: str | None = None) -> DataFrame:
    """``topic, partition, resume_offset``: one past the last committed offset."""
    p = check_progress(progress)
    if topic is not None:
        p = p.where(F.col("topic") == F.lit(topic))
    return (
        p.where(F.col("committed"))
        .groupBy("topic", "partition")
        .agg(F.max("end_offset").alias("resume_offset"))
    )


def messages_to_apply(log: DataFrame, progress: DataFrame, topic: str | None = None) -> DataFrame:
    """Log rows at or past their partition's resume point.

    A partition with no committed batch resumes at its first message, so
    all of its rows apply.
    """
    points = sized_broadcast(resume_points(progress, topic), MAX_PARTITIONS)
    joined = log.join(points, ["topic", "partition"], "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.where(keep).drop("resume_offset")


def kafka_starting_offsets(points: DataFrame, partitions: dict[str, int] | None = None) -> str:
    """The ``startingOffsets`` option that resumes a Kafka source at ``points``.

    Kafka wants an offset for every partition: ``partitions`` gives their
    number per topic, and those without a committed batch start at the
    earliest message. Collects one row per topic partition, a set bounded by
    the broker's partition count.
    """
    offsets = {topic: {str(p): KAFKA_EARLIEST for p in range(n)} for topic, n in (partitions or {}).items()}
    for row in points.collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["resume_offset"])
    return json.dumps(offsets)


def partition_backlog(log_offsets: DataFrame, progress: DataFrame) -> DataFrame:
    """Per topic partition: where a restart resumes and what remains.

    ``log_offsets`` holds ``topic, partition, offset`` of the landed log
    (repeats allowed). ``resume_offset`` is one past the last committed
    offset, or the first offset in the log without a commit; ``backlog``
    counts distinct log offsets at or past it.
    """
    points = sized_broadcast(resume_points(progress), MAX_PARTITIONS)
    distinct = log_offsets.select("topic", "partition", "offset").distinct()
    joined = distinct.join(points, ["topic", "partition"], "left")
    pending = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.groupBy("topic", "partition").agg(
        F.coalesce(F.max("resume_offset"), F.min("offset")).alias("resume_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(pending, F.lit(1))).alias("backlog"),
    )
