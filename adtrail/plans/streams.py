"""Streaming jobs run over a landed log folder until the log is consumed.

In production these jobs read a topic and run every 4 seconds until
stopped; here the same code reads the landed log as a file stream with an
available-now trigger, writes its tables under the session's shared work
folder and returns what the sink holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import asof, records
from adtrail.plans import wire_sql
from adtrail.schemas import CLICKS, IMPRESSIONS, RecordSpec
from adtrail.session import work_path
from adtrail.sinks import tables
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import archive, batches, delivery, ingest, windows
from adtrail.plans.inputs import LOG_OF, STORE_OF


def ingest_log(
    spark: SparkSession,
    folder: str,
    spec: RecordSpec,
    trigger: str | None = "available_now",
    work: str | None = None,
) -> KeyedFolder:
    """Stream a landed log into a new, empty keyed table and return the table."""
    work = work or work_path(spark, f"ingest-{spec.name}")
    table = KeyedFolder(spark, f"{work}/table", spec)
    source = logs.stream_folder_log(spark, folder, LOG_OF[spec.name])
    query = ingest.start_ingest(source, table, f"{work}/checkpoint", trigger=trigger)
    ingest.run_to_completion(query)
    return table


def ingest_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the impression log into an empty keyed table; the table it leaves."""
    return ingest_log(spark, folder, IMPRESSIONS).read()


def ingest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the click log into an empty keyed table; the table it leaves."""
    return ingest_log(spark, folder, CLICKS).read()


def compact_impression_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the impression log, fold its batch folders into a new base, and read the result.

    The maintenance step a long-running keyed table needs: afterwards
    reads start from one row per key instead of every batch written so
    far, and ingestion continues on the returned table.
    """
    work = work_path(spark, "compact-impression")
    table = ingest_log(spark, folder, IMPRESSIONS, work=work)
    return table.compact(f"{work}/base").read()


def resume_log(spark: SparkSession, folder: str, spec: RecordSpec, work: str | None = None) -> KeyedFolder:
    """Restart ingestion after a stop over the stored table the stopped run left."""
    work = work or work_path(spark, f"resume-{spec.name}")
    table = KeyedFolder(spark, f"{work}/table", spec, base=logs.table_path(folder, STORE_OF[spec.name]))
    source = logs.stream_folder_log(spark, folder, LOG_OF[spec.name])
    progress_log = logs.read_table(spark, folder, logs.OFFSET_LOG)
    query = ingest.start_resume(source, table, progress_log, f"{work}/checkpoint", trigger="available_now")
    ingest.run_to_completion(query)
    return table


def resume_impression_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The impression table after restarting the stopped impression job."""
    return resume_log(spark, folder, IMPRESSIONS).read()


def resume_click_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The click table after restarting the stopped click job."""
    return resume_log(spark, folder, CLICKS).read()


def landed_rows(spark: SparkSession, source: DataFrame, spec: RecordSpec, columns: list[str]) -> DataFrame:
    """The accepted rows of a message stream after its last micro-batch."""
    work = work_path(spark, f"landed-{spec.name}")
    query = windows.start_landing(records.parse_messages(source, spec), columns, f"{work}/rows", f"{work}/checkpoint")
    ingest.run_to_completion(query)
    return windows.read_landed(spark, f"{work}/rows")


def impressions_per_minute(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Impressions and spend per app and minute of payload time of a message stream."""
    rows = landed_rows(spark, source, IMPRESSIONS, ["impression_time", "app_id", "advertiser_cost"])
    minute = wire.utc_bucket_start(F.col("impression_time"), wire.MS_PER_MINUTE).alias("window_start")
    return rows.groupBy(minute, "app_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.coalesce(F.sum(wire.finite_or_null(F.col("advertiser_cost"))), F.lit(0.0)).alias("total_cost"),
    )


def stream_impressions_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming impressions and spend per app and minute of payload time."""
    return impressions_per_minute(spark, logs.stream_folder_log(spark, folder, LOG_OF[IMPRESSIONS.name]))


def clicks_per_minute(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Clicks and distinct clicked requests per minute of click time of a message stream."""
    minute = wire.utc_bucket_start(F.col("click_time"), wire.MS_PER_MINUTE).alias("window_start")
    rows = landed_rows(spark, source, CLICKS, ["click_time", "request_id"])
    return rows.groupBy(minute).agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("request_id").alias("requests"))


def stream_clicks_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming clicks and distinct clicked requests per minute of click time."""
    return clicks_per_minute(spark, logs.stream_folder_log(spark, folder, LOG_OF[CLICKS.name]))


def ad_delivery(spark: SparkSession, source: DataFrame) -> DataFrame:
    """The delivery status per ad that a stream of impression messages leaves."""
    work = work_path(spark, "ad-delivery")
    accepted = records.parse_messages(source, IMPRESSIONS)
    ingest.run_to_completion(delivery.start_ad_delivery(accepted, f"{work}/table", f"{work}/checkpoint", "available_now"))
    return delivery.read_status(spark, f"{work}/table")


def stream_ad_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, spend, current title and first and last receipt per ad, kept by SQL on every micro-batch."""
    return ad_delivery(spark, logs.stream_folder_log(spark, folder, LOG_OF[IMPRESSIONS.name]))


def archive_message_logs(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stream every raw message of both topics into one archive by topic and day of receipt; the archive read back."""
    work = work_path(spark, "archive")
    path = path or f"{work}/messages"
    both = logs.stream_folder_log(spark, folder, logs.IMPRESSION_LOG).unionByName(logs.stream_folder_log(spark, folder, logs.CLICK_LOG))
    ingest.run_to_completion(archive.start_archive(both, path, f"{work}/checkpoint", "available_now"))
    return archive.read_archive(spark, path)


def create_tables(spark: SparkSession, namespace: str, root: str) -> tuple[KeyedFolder, KeyedFolder]:
    """Empty SQL tables ``impressions`` and ``clicks`` in a new namespace, kept under ``root``."""
    found = KeyedFolder(spark, f"{root}/impressions", IMPRESSIONS), KeyedFolder(spark, f"{root}/clicks", CLICKS)
    tables.create_event_tables(spark, namespace, clicks=found[1], impressions=found[0])
    return found


REQUESTS_STATEMENT = """
SELECT coalesce(i.request_id, c.request_id) AS request_id, i.ad_id, i.ad_title, i.advertiser_cost, i.app_id, i.app_title,
       i.impression_time, c.click_time
FROM {namespace}.impressions i FULL OUTER JOIN {namespace}.clicks c ON i.request_id = c.request_id
"""


def query_event_tables(spark: SparkSession, folder: str, namespace: str | None = None, statement: str = REQUESTS_STATEMENT) -> DataFrame:
    """Answer SQL over both event tables after streaming both logs into them: by default every request with its click.

    ``{namespace}`` in the statement stands for the namespace. It stays in the catalog; ``DROP DATABASE <name> CASCADE``
    takes it out.
    """
    namespace = namespace or f"ads_{uuid.uuid4().hex}"
    work = work_path(spark, "event-tables")
    for table in create_tables(spark, namespace, work):
        source = logs.stream_folder_log(spark, folder, LOG_OF[table.spec.name])
        ingest.run_to_completion(ingest.start_ingest(source, table, f"{table.root}-checkpoint", trigger="available_now"))
    return spark.sql(statement.replace("{namespace}", namespace))


# Clicks are attributed to impressions at most this long before them.
ATTRIBUTION_WINDOW_MS = wire.MS_PER_HOUR


def attribute_landed(
    clicks: DataFrame, impressions: DataFrame, lookback_ms: int = ATTRIBUTION_WINDOW_MS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Each distinct accepted click with its as-of impression (or nulls), and its own columns named in ``carry``."""
    left = clicks.select(
        F.col("partition").alias("click_partition"),
        F.col("offset").alias("click_offset"),
        "request_id",
        "click_time",
        *carry,
    ).distinct()
    right = impressions.select(
        "request_id", "ad_id", "app_id", "advertiser_cost", "impression_time", "timestamp", "partition", "offset"
    )
    return asof.asof_join(
        left,
        right,
        key="request_id",
        left_id=["click_partition", "click_offset"],
        left_time="click_time",
        right_time="impression_time",
        lookback=lookback_ms,
        right_values=["ad_id", "app_id", "advertiser_cost", "impression_time"],
        right_tiebreak=["timestamp", "partition", "offset"],
    )


def stream_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute every accepted click to the latest impression of its request within an hour.

    Both topics are ingested as streams; each keeps every accepted row
    with its log position. Attribution runs over what the streams have
    landed, so it does not depend on which stream delivered first.
    """
    clicks = ingest_log(spark, folder, CLICKS).accepted_rows()
    impressions = ingest_log(spark, folder, IMPRESSIONS).accepted_rows()
    return attribute_landed(clicks, impressions)


_MINUTE = "CASE WHEN {t} BETWEEN -9223372022400000 AND 9223372036854775 THEN make_timestamp(CAST(floor({t} / 60000.0) AS BIGINT) * 60000000) END"

IMPRESSIONS_PER_MINUTE_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT partition, "offset", app_id, advertiser_cost, impression_time FROM parsed)
SELECT {_MINUTE.format(t="impression_time")} AS window_start, app_id, count(*) AS impressions,
       coalesce(sum(CASE WHEN isfinite(advertiser_cost) THEN advertiser_cost END), 0.0) AS total_cost
FROM once GROUP BY ALL
"""

AD_DELIVERY_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT "timestamp", partition, "offset", ad_id, ad_title, advertiser_cost FROM parsed)
SELECT ad_id, arg_max(ad_title, ("timestamp", partition, "offset")) AS ad_title, count(*) AS impressions,
       coalesce(sum(CASE WHEN isfinite(advertiser_cost) THEN advertiser_cost END), 0.0) AS total_cost,
       min("timestamp") AS first_received, max("timestamp") AS last_received
FROM once GROUP BY ad_id
"""

ARCHIVED_MESSAGES_SQL = """
SELECT DISTINCT topic, CAST(CAST(epoch_ms("timestamp") // 86400000 AS INTEGER) + DATE '1970-01-01' AS DATE) AS day,
       partition, "offset", "timestamp", key, value
FROM (SELECT * FROM impression_log UNION ALL BY NAME SELECT * FROM click_log)
"""

CLICKS_PER_MINUTE_SQL = f"""
WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE},
once AS (SELECT DISTINCT partition, "offset", request_id, click_time FROM parsed)
SELECT {_MINUTE.format(t="click_time")} AS window_start, count(*) AS clicks, count(DISTINCT request_id) AS requests
FROM once GROUP BY ALL
"""

CLICK_ATTRIBUTION_SQL = f"""
WITH i AS (
  WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE}
  SELECT DISTINCT partition, "offset", "timestamp", request_id, ad_id, app_id, advertiser_cost, impression_time FROM parsed
), c AS (
  WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE}
  SELECT DISTINCT partition AS click_partition, "offset" AS click_offset, request_id, click_time FROM parsed
), m AS (
  SELECT c.*, i.ad_id, i.app_id, i.advertiser_cost, i.impression_time,
         row_number() OVER (PARTITION BY c.click_partition, c.click_offset
                            ORDER BY i.impression_time DESC, i."timestamp" DESC, i.partition DESC, i."offset" DESC) AS rn
  FROM c LEFT JOIN i ON i.request_id = c.request_id
   AND i.impression_time BETWEEN c.click_time - 3600000 AND c.click_time
)
SELECT click_partition, click_offset, request_id, click_time, ad_id, app_id, advertiser_cost, impression_time
FROM m WHERE rn = 1
"""


def batch_status_counts(batch: DataFrame) -> DataFrame:
    """Messages per topic, partition and status within one micro-batch of either topic."""
    # bound in an array, the payload is split once for all checks
    fields = F.array(wire.wire_fields("value"))
    status = F.transform(fields, lambda f: records.status_by_topic(f, F.col("topic"), (IMPRESSIONS, CLICKS)))[0]
    return batch.groupBy("topic", "partition", status.alias("status")).agg(F.count(F.lit(1)).alias("messages"))


def attributed_clicks_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks that the as-of join attributes to each ad, with the median delay since the impression."""
    found = stream_click_attribution(spark, folder).where(F.col("impression_time").isNotNull())
    delay = F.col("click_time") - F.col("impression_time")
    return found.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"), F.median(delay).alias("median_delay_ms"))


def stream_batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    """A user table function and output action on every micro-batch of both topics.

    The function counts each batch's messages per topic, partition and
    status; the action writes the counts per batch; the totals are read
    back and summed.
    """
    work = work_path(spark, "batch-transform")
    source = logs.stream_folder_log(spark, folder, logs.IMPRESSION_LOG).unionByName(
        logs.stream_folder_log(spark, folder, logs.CLICK_LOG)
    )
    query = batches.start_batch_transform(
        source, batch_status_counts, batches.write_batch_output(f"{work}/out"), f"{work}/checkpoint",
        trigger="available_now",
    )
    ingest.run_to_completion(query)
    out = spark.read.parquet(f"{work}/out")
    return out.groupBy("topic", "partition", "status").agg(F.sum("messages").alias("messages"))
