"""Pass messages on to another topic with their titles corrected from the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions import wire
from adtrail.operators import enrich, records
from adtrail.schemas import IMPRESSIONS, OK
from adtrail.sinks import messages
from adtrail.streaming.ingest import DEFAULT_TRIGGER, apply_trigger
from adtrail.streaming.seen import SeenOffsets

RELAYED = "source_partition int, source_offset long, key binary, value binary, topic string"


def corrected_messages(source: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Accepted impression messages with ``value`` rewritten: the catalog's titles in place of the carried ones.

    A carried title stays where the catalog has none for the id, or one that a field can't hold. All other fields keep
    their text. ``source`` may be a stream; the catalog is read anew for each of its batches.
    """
    accepted = records.with_status(source, IMPRESSIONS).where(F.col("status") == F.lit(OK))
    place = {name: F.col("fields")[i] for i, name in enumerate(IMPRESSIONS.columns)}
    found = accepted.select("topic", "partition", "offset", "fields", place["ad_id"].alias("ad_id"), place["app_id"].alias("app_id"))
    found = enrich.enrich(found, catalogs)

    def title(carried: str, catalog: str) -> Column:
        return F.when(F.col(catalog).isNull() | F.col(catalog).contains(wire.TAB), place[carried]).otherwise(F.col(catalog))

    texts = place | {"ad_title": title("ad_title", "catalog_ad_title"), "app_title": title("app_title", "catalog_app_title")}
    line = F.concat_ws(wire.TAB, *texts.values())
    return found.select("topic", "partition", "offset", F.concat(line, F.lit(wire.LF)).cast("binary").alias("value"))


def start_relay(
    source: DataFrame,
    catalogs: DataFrame,
    topic: str,
    path: str,
    checkpoint: str,
    brokers: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Relay a stream of impression messages to ``topic``, each log position once.

    Every batch is written to ``path/messages`` first, under its own name, and then sent to ``brokers``, which is
    acknowledged by every replica. After a crash the batch is written again in place and sent again, so that no message
    is lost. ``path`` and ``checkpoint`` belong together.
    """
    seen = SeenOffsets(source.sparkSession, f"{path}/seen")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark, target = batch.sparkSession, f"{path}/messages/batch={batch_id}"
        seen.add(batch, batch_id)
        seen.first_deliveries(batch, batch_id).select(
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
        ).write.mode("overwrite").parquet(target)
        if brokers:
            messages.publish_to_kafka(spark.read.schema(RELAYED).parquet(target).select("key", "value", "topic"), brokers)

    writer = corrected_messages(source, catalogs).writeStream.foreachBatch(each_batch)
    return apply_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_relayed(spark: SparkSession, path: str) -> DataFrame:
    """The messages relayed so far, with the log position of each original."""
    return spark.read.schema(RELAYED).parquet(f"{path}/messages").drop("batch")
