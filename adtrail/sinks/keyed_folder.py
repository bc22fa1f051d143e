"""A keyed table kept as folders of Parquet files, updated by upserts.

Plain Parquet has no upsert, so the table is stored merge-on-read::

    <root>/batches/run=<run>/batch=<n>/   every message of one micro-batch:
                                          record columns for accepted rows,
                                          payload for rejected ones, and status
    <root>/figures/run=<run>/batch=<n>/   its messages by status and times of receipt

plus an optional *base*: an existing keyed table (any Parquet path) whose
rows count as written before every batch. A micro-batch write costs the
size of the batch, not of the table, and rewriting a batch folder is
idempotent, so replaying a batch after a crash changes nothing. Reading
reduces everything to the newest row per key (one shuffle on the key).

``run`` separates checkpoints: micro-batch ids restart at 0 when a
stream's checkpoint is reset, and a new run keeps the old batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions import wire
from adtrail.operators import keyed
from adtrail.schemas import ACCEPTED, RecordSpec
from adtrail.sinks.batch_log import BatchLog

ARRIVAL_FIELDS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]

QUARANTINE_SCHEMA = T.StructType(
    ARRIVAL_FIELDS
    + [T.StructField("payload", T.StringType()), T.StructField("status", T.StringType())]
)


OUTPUT_SCHEMA_EXTRA = [T.StructField("payload", T.StringType()), T.StructField("status", T.StringType())]
PARTITION_FIELDS = [T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())]


class KeyedFolder:
    """A keyed table of one record type stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: RecordSpec, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.base = base
        self.batch_log = BatchLog(spark, f"{self.root}/figures")

    @property
    def batch_schema(self) -> T.StructType:
        return T.StructType(self.spec.table_schema.fields + ARRIVAL_FIELDS)

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.batch_schema.fields + OUTPUT_SCHEMA_EXTRA + PARTITION_FIELDS)

    def batch_path(self, run: str, batch_id: int) -> str:
        return f"{self.root}/batches/run={run}/batch={batch_id}"

    def write_batch(self, rows: DataFrame, run: str, batch_id: int) -> None:
        """Write one micro-batch's rows, accepted and rejected, in a single pass.

        ``rows`` has the record columns (null on rejected rows), the log
        position, ``payload`` (kept for rejected rows) and ``status``.
        Rewriting the same batch replaces it, so a replay changes nothing.
        """
        cols = [f.name for f in self.batch_schema.fields] + ["payload", "status"]
        self.batch_log.write_observed(rows.select(*cols), self.batch_path(run, batch_id), run, batch_id)

    def write_batches(self, rows: DataFrame) -> None:
        """Add many new batches at once: ``rows`` as for :meth:`write_batch`, with their ``run`` and ``batch``."""
        cols = self.stored_schema.fieldNames()
        rows.select(*cols).repartition("run", "batch").write.mode("append").partitionBy("run", "batch").parquet(f"{self.root}/batches")
        self.batch_log.add(self._stored().join(self.batch_log.read(), ["run", "batch"], "left_anti"))

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.stored_schema).parquet(f"{self.root}/batches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.stored_schema)

    def is_empty(self) -> bool:
        """Whether no batch has been written yet."""
        return self._stored().isEmpty()

    def written_positions(self) -> DataFrame:
        """Run and log position of every message written so far, rejected ones included."""
        return self._stored().select("run", "topic", "partition", "offset")

    def accepted_rows(self, *extra: str) -> DataFrame:
        """Every accepted row written so far, with its log position and the stored columns named in ``extra``."""
        ok = self._stored().where(F.col("status").isin(*ACCEPTED))
        return ok.select(*[f.name for f in self.batch_schema.fields], *extra)

    def recent(self, retention: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
        """Accepted rows received within ``retention`` before ``as_of``, by default the newest message's time of receipt.

        Only the folders of batches that received something in that time are listed and read, so the answer costs the
        same however long the table has been fed. A batch counts once it is complete. Versions of a key that were folded
        away by :meth:`compact` are gone.
        """
        until = wire.epoch_micros(as_of) if as_of else self.batch_log.read().agg(F.max("last_received_us")).first()[0]
        after = (until or 0) - retention // dt.timedelta(microseconds=1)
        found = self.batch_log.received_between(after, until) if until is not None else []
        if not found:
            return self.spark.createDataFrame([], self.batch_schema)
        stored = self.spark.read.schema(self.stored_schema).option("basePath", f"{self.root}/batches")
        rows = stored.parquet(*[self.batch_path(*batch) for batch in found]).where(F.col("status").isin(*ACCEPTED))
        received = (F.col("timestamp") > F.timestamp_micros(F.lit(after))) & (F.col("timestamp") <= F.timestamp_micros(F.lit(until)))
        return rows.where(received).select(*self.batch_schema.fieldNames())

    def quarantined(self) -> DataFrame:
        """Every rejected message written so far, with its status."""
        bad = self._stored().where(~F.col("status").isin(*ACCEPTED))
        return bad.select(*QUARANTINE_SCHEMA.fieldNames())

    def base_rows(self) -> DataFrame:
        if self.base is None:
            return self.spark.createDataFrame([], self.spec.table_schema)
        return self.spark.read.parquet(self.base).select(*self.spec.columns)

    def read(self) -> DataFrame:
        """The table: base rows overwritten by the newest accepted row per key."""
        return keyed.upsert(self.base_rows(), self.accepted_rows(), self.spec)

    def compact(self, path: str) -> "KeyedFolder":
        """Fold all batches into one under ``path`` and return the table there.

        Reads get slower as batches pile up; the new table starts from one
        accepted row per key. Each row keeps its log position, so a later
        batch wins only with a newer message, and the quarantine comes along.
        A base stays what it is: older than every message. Stop the stream,
        compact, and restart it on the returned table with the same checkpoint.
        """
        names = [f.name for f in self.batch_schema.fields] + ["status"]
        newest = keyed.latest_per_key(self.accepted_rows("status"), self.spec.key, names)
        newest = newest.withColumn("payload", F.lit(None).cast("string"))
        rejected = self._stored().where(~F.col("status").isin(*ACCEPTED)).select(*newest.columns)
        table = KeyedFolder(self.spark, path, self.spec, base=self.base)
        table.write_batch(newest.unionByName(rejected), f"compacted-{uuid.uuid4().hex}", 0)
        return table
