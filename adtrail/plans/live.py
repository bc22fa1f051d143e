"""Jobs on tables that are being fed: their audit, their latest messages, and merges that leave the stored rows in place."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.plans import inputs, wire_sql
from adtrail.plans.recovery import restarted_table
from adtrail.plans.streams import ingest_log
from adtrail.schemas import CLICKS, IMPRESSIONS, STATUSES
from adtrail.sinks.bucketed import BucketedTable


def ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic by status, and when they were received, as counted by the streams that ingested them.

    The figures come from each micro-batch's own write: no message is read a second time for them.
    """
    parts = []
    for spec in (IMPRESSIONS, CLICKS):
        batches = ingest_log(spark, folder, spec).batch_log.read()
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("messages", *STATUSES)]
        first, last = F.min("first_received_us"), F.max("last_received_us")
        received = [F.timestamp_micros(first).alias("first_received"), F.timestamp_micros(last).alias("last_received")]
        parts.append(batches.agg(*sums, *received).select(F.lit(spec.topic).alias("topic"), "*"))
    return parts[0].unionByName(parts[1])


def recent_live_impressions(spark: SparkSession, folder: str, retention: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Accepted impressions of the last minutes, from a table of many micro-batches of which only the latest are opened."""
    found = restarted_table(spark, folder, IMPRESSIONS).recent(retention)
    # overlapping batches of the stopped run, and rows that landed twice, hold a message more than once
    return found.select("partition", "offset", "timestamp", *IMPRESSIONS.columns).distinct()


def merge_bucketed_impressions(spark: SparkSession, folder: str, name: str | None = None, buckets: int = 16) -> DataFrame:
    """The stored impressions after merging the log into them, kept in buckets by request so that only the log is shuffled.

    The table ``name`` stays in the catalog.
    """
    table = BucketedTable(spark, name or f"impressions_{uuid.uuid4().hex}", IMPRESSIONS, buckets)
    table.create(inputs.store(spark, folder, IMPRESSIONS))
    table.merge(inputs.accepted(spark, folder, IMPRESSIONS))
    return table.read()


_AUDIT = """
SELECT '{topic}' AS topic, count(*) AS messages,
       count(*) FILTER (status = 'bad_arity') AS bad_arity, count(*) FILTER (status = 'bad_number') AS bad_number,
       count(*) FILTER (status = 'empty_key') AS empty_key, count(*) FILTER (status = 'ok') AS ok,
       min("timestamp") AS first_received, max("timestamp") AS last_received
FROM audited"""

INGESTION_AUDIT_SQL = f"""
SELECT * FROM (WITH {wire_sql.IMPRESSION_AUDIT_CTES} {_AUDIT.format(topic=IMPRESSIONS.topic)})
UNION ALL
SELECT * FROM (WITH {wire_sql.CLICK_AUDIT_CTES} {_AUDIT.format(topic=CLICKS.topic)})
"""
