"""The ingestion jobs: a topic or landed log into a keyed table, continuously.

Each micro-batch (every 4 seconds by default) is validated once and
cached, its rejected messages go to the quarantine folder with their
status, and its accepted rows are upserted into the keyed table. Progress
is checkpointed; a restart from the same checkpoint resumes without loss
or duplicates because every batch write is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions import wire
from adtrail.operators import progress, records
from adtrail.schemas import BAD_NUMBER, EMPTY_KEY, OK, RecordSpec
from adtrail.session import sized_broadcast
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs

DEFAULT_TRIGGER = "4 seconds"


def apply_trigger(writer, trigger: str | None):
    """``None`` or ``"available_now"`` processes what is there and stops."""
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def batch_rows(batch: DataFrame, spec: RecordSpec) -> DataFrame:
    """Every message of a batch as one row: record columns, position, payload, status.

    The payload is split and checked once and its row leaves through a
    generator; record columns are filled for accepted rows and the raw
    payload is kept for rejected ones.
    """

    def checked(fields):
        return F.struct(records.status_of(fields, spec).alias("status"), *records.typed_columns(fields, spec))

    def row(record):
        accepted = record["status"] == F.lit(OK)
        return F.struct(
            *[F.when(accepted, record[c]).alias(c) for c in spec.columns],
            F.when(~accepted, wire.payload_text("value")).alias("payload"),
            record["status"].alias("status"),
        )

    rows = F.transform(F.transform(F.array(wire.wire_fields("value")), checked), row)
    return batch.select("topic", "partition", "offset", "timestamp", F.inline(rows))


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: KeyedFolder,
    run: str,
    on_error: str = "quarantine",
    repair: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Validate one micro-batch and write its accepted and rejected rows in one pass."""
    spec = table.spec
    rows = batch_rows(logs.spread(batch), spec)
    if repair:
        rows = repair(rows)
    if on_error == "fail":
        # stop before anything of this batch is written
        guard = F.when(
            F.col("status").isin(BAD_NUMBER, EMPTY_KEY),
            F.raise_error(F.concat(F.lit(f"rejected {spec.name} message: "), F.col("status"))),
        ).otherwise(F.lit(True))
        rows = rows.where(guard)
    table.write_batch(rows, run, batch_id)


def start_ingest(
    source: DataFrame,
    table: KeyedFolder,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    on_error: str = "quarantine",
    query_name: str | None = None,
    pending: Callable[[DataFrame, str], DataFrame] | None = None,
    repair: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the ingestion of a streaming envelope DataFrame into ``table``.

    The run id of the written batches is the streaming query's id, which
    persists across restarts from the same checkpoint and changes when the
    checkpoint is reset. With ``query_name``, a query of that name already
    running in the session is returned instead of starting a second
    consumer. ``pending(batch, run)`` leaves out messages that need no
    processing; ``repair`` may accept rejected rows of a validated batch.
    """
    if on_error not in records.ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {records.ON_ERROR_MODES}")
    spark = source.sparkSession
    if query_name:
        running = active_query(spark, query_name)
        if running is not None:
            return running
    started = threading.Event()
    run: dict[str, str] = {}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        messages = pending(batch, run["id"]) if pending else batch
        ingest_batch(messages, batch_id, table, run["id"], on_error, repair)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = apply_trigger(writer, trigger).start()
    run["id"] = query.id.replace("-", "")
    started.set()
    return query


def active_query(spark, name: str) -> StreamingQuery | None:
    """The running streaming query called ``name`` in this session, if any."""
    for query in spark.streams.active:
        if query.name == name:
            return query
    return None


def resume_filter(source: DataFrame, progress_log: DataFrame, topic: str) -> DataFrame:
    """Keep the stream's messages at or past each partition's resume point.

    A stream-static join with one row per topic partition (a bounded,
    size-checked broadcast). On a Kafka source, prefer passing
    :func:`adtrail.operators.progress.kafka_starting_offsets` as
    ``startingOffsets`` so skipped messages are never read at all.
    """
    points = sized_broadcast(progress.resume_points(progress_log, topic), progress.MAX_PARTITIONS)
    joined = source.join(points, ["topic", "partition"], "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.where(keep).drop("resume_offset")


def start_resume(
    source: DataFrame,
    table: KeyedFolder,
    progress_log: DataFrame,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Restart ingestion after a stop, over the table the stopped job left.

    ``table.base`` is the stopped job's table. Committed messages are
    skipped, the uncommitted batch is processed again, and the stream then
    continues with new messages. An unreadable progress log raises instead
    of silently starting from scratch.
    """
    progress.check_progress(progress_log)
    filtered = resume_filter(source, progress_log, table.spec.topic)
    return start_ingest(filtered, table, checkpoint, trigger, on_error)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise error

