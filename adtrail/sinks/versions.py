"""Tables that are replaced as a whole, without a reader ever seeing half of one."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """A table whose new version takes the place of the old one at once.

    A version is written to a folder of its own. Only when that is complete does one small row in the manifest name it,
    and that row is what readers go by: a crash before it leaves the old version in place. One job writes at a time.
    Earlier versions stay readable by number, so that what changed since one of them can be told.
    """

    SCHEMA = "version long, folder string"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Folder of each complete version, oldest first."""
        rows = read_if_there(self.spark, f"{self.root}/manifest", self.SCHEMA).orderBy("version").collect()
        return {r["version"]: r["folder"] for r in rows}

    def latest(self) -> int:
        """The number of the version that readers see; 0 before the first."""
        return max(self.versions(), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The latest version, or an earlier one."""
        known = self.versions()
        return self.spark.read.parquet(f"{self.root}/{known[version or max(known)]}")

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows``, which may come from the table itself, as the new version and switch readers to it."""
        version, folder = self.latest() + 1, f"data-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(version, folder)], self.SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return version


class BatchVersions:
    """A small state table that each micro-batch writes anew from the one that the batch before it left.

    A replayed batch starts from the same version and writes the same one again. Versions that this object wrote and that
    no replay needs any more are removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._made: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        return read_if_there(self.spark, self._folder(batch_id - 1), self.schema)

    def write(self, state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(self._folder(batch_id))
        # the version before this one serves a replay, and the one before that a reader that is still at it
        for old in [b for b in self._made if b < batch_id - 2]:
            self._remove(self._folder(old))
            self._made.remove(old)
        if batch_id not in self._made:
            self._made.append(batch_id)

    def read(self) -> DataFrame:
        """The state after the last finished batch."""
        versions = self.spark.read.schema(f"{self.schema}, batch long").parquet(self.root)
        last = versions.agg(F.max("batch")).first()[0]
        return versions.where(F.col("batch") == F.lit(last)).drop("batch")

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
