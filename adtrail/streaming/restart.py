"""Restart ingestion from the table alone, after its checkpoint was lost.

Every batch folder keeps the log position of each of its messages, rejected
ones included. A restart reads the topic from its first message and leaves out
the positions that other runs have written. It never goes by its own batches:
one that is replayed after a crash must come out whole again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.session import ensure_checkpoint_dir, sized_broadcast
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.streaming import ingest, seen


def unwritten(table: KeyedFolder) -> Callable[[DataFrame, str], DataFrame]:
    """A function of a batch and its run that keeps the messages which no other run has written to ``table``.

    What the others wrote is worked out once, when the first batch arrives, as ranges of offsets.
    """
    done: dict[str, DataFrame] = {}

    def pending(batch: DataFrame, run: str) -> DataFrame:
        if run not in done:
            ensure_checkpoint_dir(table.spark)
            others = table.written_positions().where(F.col("run") != F.lit(run))
            done[run] = sized_broadcast(seen.block_ranges(others).checkpoint()).alias("d")
        same = [F.col(f"m.{c}") == F.col(f"d.{c}") for c in seen.SOURCE]
        inside = (seen.block_of("m.offset") == F.col("d.block")) & F.col("m.offset").between(F.col("d.start"), F.col("d.end") - 1)
        return batch.alias("m").join(done[run], same[0] & same[1] & inside, "left_anti")

    return pending


def start_restart(source: DataFrame, table: KeyedFolder, checkpoint: str, trigger: str | None = ingest.DEFAULT_TRIGGER) -> StreamingQuery:
    """Go on with the ingestion into ``table`` from a new ``checkpoint``, without losing or repeating a message.

    ``source`` starts at the topic's earliest message. Stop every other run on the table first.
    """
    return ingest.start_ingest(source, table, checkpoint, trigger, pending=unwritten(table))
