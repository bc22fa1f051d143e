"""Run user code on every micro-batch of a stream.

Two extension points: a table function plus an output action, and SQL
over the batch exposed as a temporary view. Inside ``foreachBatch`` the
batch is a static DataFrame, so anything the batch API allows works,
including joins with static tables and several outputs from one batch
(the batch is cached while its outputs are written, then released).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtrail.streaming.ingest import DEFAULT_TRIGGER, apply_trigger

Transform = Callable[[DataFrame], DataFrame]
Action = Callable[[DataFrame, int], None]


def start_batch_transform(
    source: DataFrame,
    transform: Transform,
    action: Action,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    cache: bool = False,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch, then ``action(result, batch_id)``.

    ``action`` must be idempotent per batch id (a batch is replayed after
    a crash). Set ``cache`` when the action reads its input more than once.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        result = transform(batch)
        if cache:
            result = result.persist()
        try:
            action(result, batch_id)
        finally:
            if cache:
                result.unpersist()

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def start_batch_sql(
    source: DataFrame,
    view: str,
    sql: str,
    action: Action,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Expose each micro-batch as the cached view ``view``, run ``sql``, pass the result to ``action``.

    With ``prepare``, the view shows ``prepare(batch, batch_id)`` instead. The view lives in the batch's own session, and is uncached and dropped
    once the action has written its outputs.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = prepare(batch, batch_id) if prepare else batch
        rows.createOrReplaceTempView(view)
        session.catalog.cacheTable(view)
        try:
            action(session.sql(sql), batch_id)
        finally:
            session.catalog.uncacheTable(view)
            session.catalog.dropTempView(view)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def write_batch_output(path: str) -> Action:
    """An idempotent action: overwrite ``path/batch=<id>`` with the batch result."""

    def action(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return action
