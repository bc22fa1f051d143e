"""Read message logs and keyed tables, as batches or as streams.

A *log folder* holds one Parquet dataset per table, named ``<name>.parquet``
(a file or a directory of part files). Message logs carry the envelope
columns of :data:`adtrail.schemas.ENVELOPE`, the same columns Spark's Kafka
source yields, so every operator runs unchanged on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.schemas import ENVELOPE

IMPRESSION_LOG = "impression_log"
CLICK_LOG = "click_log"
OFFSET_LOG = "offset_log"
IMPRESSION_STORE = "impression_store"
CLICK_STORE = "click_store"
TITLE_FILES = "title_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    Parsing is CPU-bound, and a log landed as one large file with a single
    row group scans as one task. A log of many files already has enough
    splits and is left alone, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access plan the scan as it is
        return df
    return df.repartition(cores) if splits < cores else df


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A message log of the folder, projected to the envelope columns."""
    return spread(read_table(spark, folder, name).select(*ENVELOPE.fieldNames()))


def stream_log(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed message log read as a stream of new files.

    ``path`` may be a directory, a glob, or a single Parquet file; a single
    file is read through a glob, because the file source watches folders.
    The schema is fixed, never inferred.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # a pattern of one exact name: the file source lists patterns and folders only
        path = path[:-1] + "[t]"
    # a file counts however old it is
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_folder_log(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    return stream_log(spark, table_path(folder, name), **kw)


def kafka_stream_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    group_id_prefix: str | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` on one topic.

    New consumers start at the newest offset; committed progress lives in
    the streaming checkpoint, not in the broker. ``min_partitions`` splits
    large topic partitions into several tasks without a shuffle.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def stream_topic(spark: SparkSession, **options: str) -> DataFrame:
    """A live topic as a stream of envelope rows (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .load()
        .select(*ENVELOPE.fieldNames())
    )
