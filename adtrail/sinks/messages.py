"""Turn keyed tables back into wire messages: topics and text files.

A record is encoded as its fields joined by single tabs, with no quoting
or escaping, so a field holding a tab, LF or CR (or a null, which has no
text form) cannot be encoded; such rows are reported, never sent. Costs
are written as the JDK prints doubles: the shortest decimal that reads
back to the same value, E notation below 1e-3 and from 1e7 on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.schemas import RecordSpec


def _text(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "double":
        return wire.format_double(c)
    if kind == "long":
        return wire.format_long(c)
    return c


def encoding_problem(spec: RecordSpec) -> Column:
    """Why a row cannot be encoded (null when it can)."""
    problem = F.lit(None).cast("string")
    for name, kind in reversed(spec.fields):
        c = F.col(name)
        if kind == "string":
            problem = F.when(wire.has_separator(c), F.lit(f"separator in {name}")).otherwise(problem)
        problem = F.when(c.isNull(), F.lit(f"null {name}")).otherwise(problem)
    return problem


def encode_lines(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add ``line`` (the wire text without line end) and ``problem``."""
    line = F.concat_ws(wire.TAB, *[_text(n, k) for n, k in spec.fields])
    problem = encoding_problem(spec)
    return df.withColumn("problem", problem).withColumn("line", F.when(problem.isNull(), line))


def rejected_rows(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Rows that cannot be encoded, with the reason: the report of a publish."""
    return df.withColumn("problem", encoding_problem(spec)).where(F.col("problem").isNotNull())


def to_messages(df: DataFrame, spec: RecordSpec, topic: str | None = None) -> DataFrame:
    """Keyless messages ``key, value, topic`` for the encodable rows of ``df``."""
    encoded = encode_lines(df, spec).where(F.col("problem").isNull())
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.concat(F.col("line"), F.lit(wire.LF)).cast("binary").alias("value"),
        F.lit(topic or spec.topic).alias("topic"),
    )


def kafka_write_options(bootstrap_servers: str, acks: str = "all", client_id: str | None = None) -> dict[str, str]:
    """Producer options: every replica acknowledges each message."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": acks}
    if client_id:
        options["kafka.client.id"] = client_id
    return options


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, acks: str = "all") -> None:
    """Send messages (``key, value, topic``) to Kafka (needs the Kafka connector)."""
    messages.write.format("kafka").options(**kafka_write_options(bootstrap_servers, acks)).save()


def land_messages(messages: DataFrame, path: str) -> None:
    """Write messages as an envelope log folder, as a topic consumer would land them.

    Each output task is one partition; offsets rise within it in row order.
    """
    landed = messages.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    landed.write.mode("errorifexists").parquet(path)


def export_text_files(df: DataFrame, spec: RecordSpec, path: str, max_lines: int, mode: str = "errorifexists") -> DataFrame:
    """Write encodable rows as tab-separated text files of at most ``max_lines`` lines.

    Spark's commit protocol writes each file under a temporary name and
    moves it into place when the job commits, so readers never see a
    partial file. Returns the report of rows left out.
    """
    encoded = encode_lines(df, spec)
    encoded.where(F.col("problem").isNull()).select("line").write.option("maxRecordsPerFile", max_lines).mode(mode).text(path)
    return rejected_rows(df, spec)


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of exported files; only LF ends a line (CR is data)."""
    return spark.read.option("lineSep", wire.LF).text(path).withColumnRenamed("value", "line")
