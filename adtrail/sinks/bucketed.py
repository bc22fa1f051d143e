"""A keyed table stored by its key's hash, so that merging into it moves only the new messages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import keyed
from adtrail.schemas import ARRIVAL_ORDER, RecordSpec


class BucketedTable:
    """The newest row per key, in a catalog table of ``buckets`` files by the key's hash.

    Readers use the view ``name``. A merge writes a new table and then points the view at it, so they see either the old
    rows or the merged ones. Rows keep the log position they came with: a message merged late loses against a newer one.
    Choose ``buckets`` so that one holds a few hundred megabytes; it stays the same for the table's life. One job merges
    at a time.
    """

    def __init__(self, spark: SparkSession, name: str, spec: RecordSpec, buckets: int = 200) -> None:
        self.spark, self.name, self.spec, self.buckets = spark, name, spec, buckets
        self._made: list[str] = []

    def create(self, rows: DataFrame) -> None:
        """Start the table with ``rows``, one per key, which count as older than every message."""
        types = {"timestamp": "timestamp", "partition": "int", "offset": "long"}
        unplaced = [F.lit(None).cast(types[c]).alias(c) for c in ARRIVAL_ORDER]
        self._publish(rows.select(*self.spec.columns, *unplaced).repartition(self.buckets, self.spec.key))

    def merge(self, accepted: DataFrame) -> None:
        """Merge accepted messages; merging the same ones again changes nothing."""
        self._publish(self.merged(accepted))

    def merged(self, accepted: DataFrame) -> DataFrame:
        """The rows that a merge of ``accepted`` leaves. The stored side is read bucket by bucket and not shuffled."""
        key, columns = self.spec.key, [*self.spec.columns, *ARRIVAL_ORDER]
        # dealt like the buckets, or Spark would shuffle the stored side to the session's number of partitions
        new = keyed.latest_per_key(accepted, key, columns).repartition(self.buckets, key).alias("n")
        old = self.spark.table(self.name).alias("o")
        place = {side: F.struct(*[F.col(f"{side}.{c}") for c in ARRIVAL_ORDER]) for side in "no"}
        # a row without a position came with the table: a struct of nulls sorts before every other
        newer = F.col(f"o.{key}").isNull() | (F.col(f"n.{key}").isNotNull() & (place["n"] > place["o"]))
        both = old.join(new, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
        return both.select(*[F.when(newer, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in columns])

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.spec.columns)

    def _publish(self, rows: DataFrame) -> None:
        made = f"{self.name}_{uuid.uuid4().hex}"
        rows.write.bucketBy(self.buckets, self.spec.key).sortBy(self.spec.key).saveAsTable(made)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {made}")
        self._made.append(made)
        # the table before this one may still have readers
        for old in self._made[:-2]:
            self.spark.sql(f"DROP TABLE {old}")
        self._made = self._made[-2:]
