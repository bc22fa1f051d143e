"""A live delivery status per ad, folded from SQL answers on every micro-batch.

Each batch writes a new version of the status: the version before it merged
with the batch's own answers. Versions are named after the batch, so replaying
one after a crash rewrites the same folder from the same inputs. Messages that
an earlier batch already held are left out, told by the ranges of offsets that
are done. Versions that nothing needs any more are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.schemas import ARRIVAL_ORDER, IMPRESSIONS
from adtrail.sinks.versions import BatchVersions
from adtrail.streaming import batches
from adtrail.streaming.seen import SeenOffsets

VIEW = "impression_batch"
STATUS = """ad_id string, ad_title string, impressions long, total_cost double, first_received timestamp, last_received timestamp,
newest struct<timestamp: timestamp, partition: int, offset: long>"""
ROW_COLUMNS = [*ARRIVAL_ORDER, "ad_id", "ad_title", "advertiser_cost"]

AD_ANSWERS = f"""
SELECT ad_id,
       max_by(ad_title, struct(timestamp, partition, offset)) AS ad_title,
       count(*) AS impressions,
       coalesce(sum(advertiser_cost) FILTER (WHERE NOT isnan(advertiser_cost)
                                             AND abs(advertiser_cost) <> double('Infinity')), 0.0) AS total_cost,
       min(timestamp) AS first_received,
       max(timestamp) AS last_received,
       max(struct(timestamp, partition, offset)) AS newest
FROM {VIEW}
GROUP BY ad_id
"""


def merge_status(parts: DataFrame) -> DataFrame:
    """One status row per ad from several partial ones."""
    return parts.groupBy("ad_id").agg(
        F.max_by("ad_title", "newest").alias("ad_title"),
        F.sum("impressions").alias("impressions"),
        F.sum("total_cost").alias("total_cost"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.max("newest").alias("newest"),
    )


def start_ad_delivery(accepted: DataFrame, path: str, checkpoint: str, trigger: str | None = batches.DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the delivery status of a stream of accepted impressions under ``path``.

    ``path`` and ``checkpoint`` belong together: start a new checkpoint with a new ``path``.
    """

    spark = accepted.sparkSession
    seen, status = SeenOffsets(spark, f"{path}/seen"), BatchVersions(spark, f"{path}/status", STATUS)

    def first_deliveries(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.select(F.lit(IMPRESSIONS.topic).alias("topic"), *ROW_COLUMNS)
        seen.add(rows, batch_id)
        return seen.first_deliveries(rows, batch_id)

    def fold(answers: DataFrame, batch_id: int) -> None:
        status.write(merge_status(answers.unionByName(status.before(batch_id))), batch_id)

    return batches.start_batch_sql(accepted, VIEW, AD_ANSWERS, fold, checkpoint, trigger, first_deliveries)


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """The status after the last finished batch."""
    return BatchVersions(spark, f"{path}/status", STATUS).read().drop("newest")
