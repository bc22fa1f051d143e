"""Batch jobs over the message logs: parsing, auditing and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import keyed, progress, records
from adtrail.plans import inputs, wire_sql
from adtrail.schemas import CLICKS, IMPRESSIONS, OK, RecordSpec
from adtrail.session import work_path
from adtrail.sinks.versions import VersionedTable
from adtrail.sources import logs


def parse_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed impression message as a typed row with its log position."""
    return inputs.accepted(spark, folder, IMPRESSIONS)


def parse_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed click message as a typed row with its log position."""
    return inputs.accepted(spark, folder, CLICKS)


def write_quarantine(audit: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the rejected rows of an audit table (status other than ok)."""
    audit.where(F.col("status") != F.lit(OK)).write.mode(mode).parquet(path)


def _audit(spark: SparkSession, folder: str, spec: RecordSpec, quarantine_path: str | None) -> DataFrame:
    audit = records.audit_messages(inputs.message_log(spark, folder, spec), spec)
    write_quarantine(audit, quarantine_path or work_path(spark, f"quarantine-{spec.name}"))
    return audit


def audit_impression_messages(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Every impression message with its payload text and validation status.

    The rejected ones are also written to ``quarantine_path`` (a new folder
    in the shared work area by default).
    """
    return _audit(spark, folder, IMPRESSIONS, quarantine_path)


def audit_click_messages(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Every click message with its payload text and validation status, rejected ones written aside."""
    return _audit(spark, folder, CLICKS, quarantine_path)


def audit_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, partition and validation status across both logs."""
    parts = []
    for spec in (IMPRESSIONS, CLICKS):
        log = inputs.message_log(spark, folder, spec)
        parts.append(records.with_status(log, spec).select("topic", "partition", "status"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("topic", "partition", "status").agg(F.count(F.lit(1)).alias("messages"))


def split_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """How every message of both logs splits into fields under the wire rules."""
    both = logs.read_log(spark, folder, logs.IMPRESSION_LOG).unionByName(
        logs.read_log(spark, folder, logs.CLICK_LOG)
    )
    return records.split_message_fields(both)


def merge_log(spark: SparkSession, folder: str, spec: RecordSpec, table_path: str | None = None) -> VersionedTable:
    """Merge the whole log into the keyed table at ``table_path``, which starts out as the stored table.

    The merged rows become the table's new version, which takes the old one's place for every reader once it is
    complete. Merging the same log again leaves the same rows.
    """
    table = VersionedTable(spark, table_path or work_path(spark, f"merged-{spec.name}"))
    old = table.read() if table.latest() else inputs.store(spark, folder, spec)
    table.replace(keyed.upsert(old, inputs.accepted(spark, folder, spec), spec))
    return table


def upsert_impression_store(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """The impression store after merging the whole impression log into it, written out as its new version."""
    return merge_log(spark, folder, IMPRESSIONS, table_path).read()


def upsert_click_store(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """The click store after merging the whole click log into it, written out as its new version."""
    return merge_log(spark, folder, CLICKS, table_path).read()


def impression_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored impressions the log inserts or updates, with the new values."""
    feed = keyed.change_feed(
        inputs.store(spark, folder, IMPRESSIONS), inputs.accepted(spark, folder, IMPRESSIONS), IMPRESSIONS
    )
    return feed.select(
        "request_id",
        "change",
        F.col("new.ad_id").alias("ad_id"),
        F.col("new.advertiser_cost").alias("advertiser_cost"),
        F.col("new.impression_time").alias("impression_time"),
    )


def click_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored clicks the log inserts or updates, with old and new click times."""
    feed = keyed.change_feed(inputs.store(spark, folder, CLICKS), inputs.accepted(spark, folder, CLICKS), CLICKS)
    return feed.select(
        "request_id",
        "change",
        F.col("old.click_time").alias("old_click_time"),
        F.col("new.click_time").alias("new_click_time"),
    )


def _resume(spark: SparkSession, folder: str, spec: RecordSpec) -> DataFrame:
    log = inputs.message_log(spark, folder, spec)
    offsets = logs.read_table(spark, folder, logs.OFFSET_LOG)
    applied = progress.messages_to_apply(log, offsets, spec.topic)
    accepted = records.parse_messages(applied, spec)
    return keyed.upsert(inputs.store(spark, folder, spec), accepted, spec)


def resume_impression_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The impression table a restart leaves, computed as one batch merge."""
    return _resume(spark, folder, IMPRESSIONS)


def resume_click_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The click table a restart leaves, computed as one batch merge."""
    return _resume(spark, folder, CLICKS)


def current_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The impression table left by ingesting the whole log into an empty table."""
    return inputs.current_impressions(spark, folder)


def current_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The click table left by ingesting the whole log into an empty table."""
    return inputs.current_clicks(spark, folder)


def partition_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: resume point after the stop, last offset, messages left."""
    offsets = logs.read_log(spark, folder, logs.IMPRESSION_LOG).unionByName(
        logs.read_log(spark, folder, logs.CLICK_LOG)
    )
    return progress.partition_backlog(offsets, logs.read_table(spark, folder, logs.OFFSET_LOG))


_UPSERT_BODY = """
merged AS (
  SELECT {cols}, 0 AS src, NULL::TIMESTAMPTZ AS ts, NULL::INTEGER AS part, NULL::BIGINT AS off FROM {store}
  UNION ALL
  SELECT {cols}, 1, "timestamp", partition, "offset" FROM applied
)
SELECT {cols} FROM merged
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY src DESC, ts DESC, part DESC, off DESC) = 1
"""

_I_COLS = "request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time"
_C_COLS = "request_id, click_time"

UPSERTED_IMPRESSION_STORE_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
applied AS (SELECT * FROM parsed),
{_UPSERT_BODY.format(cols=_I_COLS, store="impression_store")}
"""

UPSERTED_CLICK_STORE_SQL = f"""
WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE},
applied AS (SELECT * FROM parsed),
{_UPSERT_BODY.format(cols=_C_COLS, store="click_store")}
"""

_RESUMED = """
applied AS (
  SELECT p.* FROM parsed p
  LEFT JOIN (SELECT partition AS rp, max(end_offset) AS resume FROM offset_log
             WHERE committed AND topic = '{topic}' GROUP BY partition) r ON r.rp = p.partition
  WHERE r.resume IS NULL OR p."offset" >= r.resume
)"""

RESUMED_IMPRESSION_STORE_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
{_RESUMED.format(topic="app-impressions")},
{_UPSERT_BODY.format(cols=_I_COLS, store="impression_store")}
"""

RESUMED_CLICK_STORE_SQL = f"""
WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE},
{_RESUMED.format(topic="web-clicks")},
{_UPSERT_BODY.format(cols=_C_COLS, store="click_store")}
"""

IMPRESSION_STORE_CHANGES_SQL = f"""
WITH new AS ({UPSERTED_IMPRESSION_STORE_SQL.strip()})
SELECT n.request_id, CASE WHEN o.request_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       n.ad_id, n.advertiser_cost, n.impression_time
FROM new n LEFT JOIN impression_store o ON o.request_id = n.request_id
WHERE o.request_id IS NULL
   OR n.ad_id IS DISTINCT FROM o.ad_id OR n.ad_title IS DISTINCT FROM o.ad_title
   OR (n.advertiser_cost IS DISTINCT FROM o.advertiser_cost
       AND NOT (isnan(n.advertiser_cost) AND isnan(o.advertiser_cost)))
   OR n.app_id IS DISTINCT FROM o.app_id OR n.app_title IS DISTINCT FROM o.app_title
   OR n.impression_time IS DISTINCT FROM o.impression_time
"""

CLICK_STORE_CHANGES_SQL = f"""
WITH new AS ({UPSERTED_CLICK_STORE_SQL.strip()})
SELECT n.request_id, CASE WHEN o.request_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.click_time AS old_click_time, n.click_time AS new_click_time
FROM new n LEFT JOIN click_store o ON o.request_id = n.request_id
WHERE o.request_id IS NULL OR n.click_time IS DISTINCT FROM o.click_time
"""

AUDIT_STATUS_COUNTS_SQL = f"""
WITH i AS (WITH {wire_sql.IMPRESSION_AUDIT_CTES} SELECT topic, partition, status FROM audited),
c AS (WITH {wire_sql.CLICK_AUDIT_CTES} SELECT topic, partition, status FROM audited)
SELECT topic, partition, status, count(*) AS messages
FROM (SELECT * FROM i UNION ALL SELECT * FROM c) GROUP BY ALL
"""

SPLIT_MESSAGE_FIELDS_SQL = """
WITH raw AS (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN NULL ELSE replace(decode(value), chr(10), '') END AS p
  FROM (SELECT * FROM impression_log UNION ALL SELECT * FROM click_log)
), split AS (
  SELECT *, CASE WHEN p IS NULL THEN NULL
                 WHEN p <> '' AND rtrim(p, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(p, chr(9)), chr(9)) END AS fields
  FROM raw
)
SELECT topic, partition, "offset", fields, CAST(len(fields) AS INTEGER) AS n_fields FROM split
"""
