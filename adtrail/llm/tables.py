"""Written intermediate tables and the text rules that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows reads files that every executor reaches, so a lost executor costs no recomputation,
    and Spark knows the table's true size when it plans the next join.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Written tables that one job reads for a while and then removes, so that the shared folder doesn't fill up."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._made: list[str] = []

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as by :func:`written`, until it is removed."""
        path = work_path(self.spark, name)
        df.write.parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, keep: int = 0) -> None:
        """Remove the tables written here but for the last ``keep``; nothing may read them any more."""
        done = self._made[: len(self._made) - keep]
        for made in done:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        self._made = self._made[len(done) :]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
