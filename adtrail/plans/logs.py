"""Jobs that inspect the landed logs: deliveries, gaps, lateness, batches, history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import history, keyed, ranges, records
from adtrail.operators import logs as log_ops
from adtrail.plans import inputs
from adtrail.plans.wire_sql import (
    CLICK_AUDIT_CTES,
    IMPRESSION_AUDIT_CTES,
    PARSED_CLICKS_CTE,
    PARSED_IMPRESSIONS_CTE,
)
from adtrail.schemas import ARRIVAL_ORDER, BAD_ARITY, BAD_NUMBER, CLICKS, IMPRESSIONS, OK
from adtrail.session import work_path
from adtrail.sources import logs

HOUR_MS = wire.MS_PER_HOUR


def _both_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_log(spark, folder, logs.IMPRESSION_LOG).unionByName(logs.read_log(spark, folder, logs.CLICK_LOG))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once on a topic (retries or rewritten files)."""
    return log_ops.duplicate_deliveries(_both_logs(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return log_ops.offset_gaps(_both_logs(spark, folder).select("topic", "partition", "offset"))


def hourly_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and accepted messages per topic and UTC hour of receipt."""
    parts = [
        records.with_status(inputs.message_log(spark, folder, spec), spec).select(
            "topic", "timestamp", "value", "status"
        )
        for spec in (IMPRESSIONS, CLICKS)
    ]
    return log_ops.hourly_volume(parts[0].unionByName(parts[1]))


def rejected_messages_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per topic, status and UTC hour of receipt.

    A producer release that breaks the wire format shows up as a jump in
    one status from one hour on.
    """
    parts = [
        records.with_status(inputs.message_log(spark, folder, spec), spec).select("topic", "timestamp", "status")
        for spec in (IMPRESSIONS, CLICKS)
    ]
    rejected = parts[0].unionByName(parts[1]).where(F.col("status") != F.lit("ok"))
    return rejected.groupBy("topic", "status", wire.hour_of(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def lost_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of each topic whose every message was rejected, so that its keyed table lacks them."""
    parts = []
    for spec in (IMPRESSIONS, CLICKS):
        audited = records.with_status(inputs.message_log(spark, folder, spec), spec)
        named = audited.select("topic", "partition", "offset", "timestamp", wire.field(F.col("fields"), 1).alias("request_id"), "status")
        parts.append(records.distinct_positions(named.where("request_id <> ''")))
    status = F.col("status")
    found = parts[0].unionByName(parts[1]).groupBy("topic", "request_id").agg(
        F.count_if(status == BAD_ARITY).alias("bad_arity"),
        F.count_if(status == BAD_NUMBER).alias("bad_number"),
        F.max("timestamp").alias("last_received"),
        F.bool_or(status == OK).alias("accepted"),
    )
    return found.where("NOT accepted").drop("accepted")


def late_arrivals(spark: SparkSession, folder: str, threshold_ms: int = HOUR_MS) -> DataFrame:
    """Accepted impressions and clicks received more than ``threshold_ms`` after their payload time."""
    parts = []
    for spec in (IMPRESSIONS, CLICKS):
        accepted = records.parse_messages(inputs.message_log(spark, folder, spec), spec, keep_topic=True)
        once = accepted.select("topic", "partition", "offset", "timestamp", "request_id", spec.time_field).distinct()
        late = log_ops.late_rows(once, spec.time_field, threshold_ms)
        parts.append(
            late.select("topic", "partition", "offset", "request_id", "event_time_ms", "timestamp", "lag_ms")
        )
    return parts[0].unionByName(parts[1])


def invalid_cost_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted impressions whose cost is NaN, infinite, negative or at least 1."""
    once = inputs.accepted_once(spark, folder, IMPRESSIONS, ["request_id", "advertiser_cost"])
    cost = F.col("advertiser_cost")
    bad = F.isnan(cost) | (cost < 0) | (cost >= 1)
    return once.where(bad).select("partition", "offset", "request_id", "advertiser_cost")


def clicks_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks, distinct click times and click time range per request."""
    once = inputs.accepted_once(spark, folder, CLICKS, ["request_id", "click_time"])
    return once.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("click_time").alias("distinct_click_times"),
        F.min("click_time").alias("first_click_time"),
        F.max("click_time").alias("last_click_time"),
    )


def recent_impressions(
    spark: SparkSession,
    folder: str,
    retention: dt.timedelta = dt.timedelta(minutes=5),
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Accepted impressions received within ``retention`` before ``as_of``.

    ``as_of`` defaults to the newest receive time in the log. Both bounds
    are epoch microseconds folded into timestamp literals, so the time
    filter is pushed into the Parquet scan and no time zone is involved.
    """
    log = inputs.message_log(spark, folder, IMPRESSIONS)
    if as_of is None:
        as_of_us = log.select(F.unix_micros(F.max("timestamp"))).first()[0]
    else:
        as_of_us = wire.epoch_micros(as_of)
    if as_of_us is None:
        return inputs.accepted(spark, folder, IMPRESSIONS).limit(0)
    lo = F.timestamp_micros(F.lit(as_of_us - retention // dt.timedelta(microseconds=1)))
    hi = F.timestamp_micros(F.lit(as_of_us))
    window = log.where((F.col("timestamp") > lo) & (F.col("timestamp") <= hi))
    return records.distinct_positions(records.parse_messages(window, IMPRESSIONS))


def impression_request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted impression per request, numbered in arrival order."""
    once = inputs.accepted_once(
        spark, folder, IMPRESSIONS, ["request_id", "ad_id", "app_id", "advertiser_cost", "impression_time"]
    )
    versioned = history.number_versions(once, "request_id", list(ARRIVAL_ORDER))
    return versioned.select(
        "request_id", "version", "partition", "offset", "ad_id", "app_id", "advertiser_cost",
        "impression_time", "is_current",
    )


def order_sensitive_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose current impression depends on arrival order versus payload time."""
    accepted = inputs.accepted(spark, folder, IMPRESSIONS)
    pos = F.struct("partition", "offset", "impression_time")
    winners = accepted.groupBy("request_id").agg(
        F.max_by(pos, keyed.arrival_key()).alias("latest"),
        F.max_by(pos, F.struct("impression_time", *ARRIVAL_ORDER)).alias("by_time"),
    )
    differs = (F.col("latest.partition") != F.col("by_time.partition")) | (
        F.col("latest.offset") != F.col("by_time.offset")
    )
    return winners.where(differs).select(
        "request_id",
        F.col("latest.partition").alias("latest_partition"),
        F.col("latest.offset").alias("latest_offset"),
        F.col("latest.impression_time").alias("latest_impression_time"),
        F.col("by_time.impression_time").alias("max_impression_time"),
    )


def _batches(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    progress = logs.read_table(spark, folder, logs.OFFSET_LOG)
    if topic is not None:
        progress = progress.where(F.col("topic") == F.lit(topic))
    return progress.select("run_id", "batch_id", "topic", "partition", "start_offset", "end_offset", "committed")


def assign_batches(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Log rows with the (run_id, batch_id, committed) of every batch range holding them."""
    return ranges.range_join(log, batches, ["topic", "partition"], "offset", "start_offset", "end_offset")


# The per-batch report, over a view of the batched accepted impressions.
BATCH_APP_SPEND_QUERY = """
SELECT run_id, batch_id, app_id, count(*) AS impressions,
       coalesce(sum(CASE WHEN isnan(advertiser_cost) OR abs(advertiser_cost) = double('Infinity')
                         THEN NULL ELSE advertiser_cost END), 0.0) AS total_cost,
       max(committed) AS committed
FROM {view}
GROUP BY run_id, batch_id, app_id
"""


def batch_app_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted impressions and spend per app in each batch of the stopped run.

    The per-batch query is plain SQL over a temporary view of the batched
    accepted rows, grouped by (run_id, batch_id) so every batch is
    answered in one distributed job. The view is released once the answers
    are written.
    """
    accepted = inputs.accepted(spark, folder, IMPRESSIONS, keep_topic=True)
    narrow = accepted.select("topic", "partition", "offset", "app_id", "advertiser_cost")
    # fully repeated log rows count once per batch
    tagged = assign_batches(narrow, _batches(spark, folder, IMPRESSIONS.topic))
    once = tagged.select("run_id", "batch_id", "committed", "partition", "offset", "app_id", "advertiser_cost").distinct()
    view = f"impression_batches_{uuid.uuid4().hex}"
    answers = work_path(spark, "batch-app-spend")
    once.createOrReplaceTempView(view)
    try:
        spark.sql(BATCH_APP_SPEND_QUERY.format(view=view)).write.parquet(answers)
    finally:
        spark.catalog.dropTempView(view)
    return spark.read.parquet(answers)


def batch_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per batch, topic and validation status over the stopped run's batches."""
    parts = []
    for spec in (IMPRESSIONS, CLICKS):
        status = records.with_status(inputs.message_log(spark, folder, spec), spec)
        narrow = status.select("topic", "partition", "offset", "status")
        tagged = assign_batches(narrow, _batches(spark, folder, spec.topic))
        parts.append(tagged.select("run_id", "batch_id", "topic", "partition", "offset", "status").distinct())
    both = parts[0].unionByName(parts[1])
    return both.groupBy("run_id", "batch_id", "topic", "status").agg(F.count(F.lit(1)).alias("messages"))


_BOTH_LOGS = "(SELECT * FROM impression_log UNION ALL SELECT * FROM click_log)"

DUPLICATE_DELIVERIES_SQL = f"""
SELECT topic, decode(value) AS value, count(*) AS copies,
       count(DISTINCT (partition, "offset")) AS positions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM {_BOTH_LOGS} l
WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM {_BOTH_LOGS} l),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

HOURLY_TOPIC_VOLUME_SQL = f"""
WITH i AS (WITH {IMPRESSION_AUDIT_CTES} SELECT topic, "timestamp", value, status FROM audited),
c AS (WITH {CLICK_AUDIT_CTES} SELECT topic, "timestamp", value, status FROM audited),
b AS (SELECT * FROM i UNION ALL SELECT * FROM c)
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start, count(*) AS messages,
       coalesce(sum(coalesce(octet_length(value), 0)), 0) AS bytes,
       count(*) FILTER (WHERE status = 'ok') AS accepted
FROM b GROUP BY ALL
"""

REJECTED_MESSAGES_BY_HOUR_SQL = f"""
WITH i AS (WITH {IMPRESSION_AUDIT_CTES} SELECT topic, "timestamp", status FROM audited),
c AS (WITH {CLICK_AUDIT_CTES} SELECT topic, "timestamp", status FROM audited),
b AS (SELECT * FROM i UNION ALL SELECT * FROM c)
SELECT topic, status, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start, count(*) AS messages
FROM b WHERE status <> 'ok' GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
WITH i AS (
  WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
  SELECT DISTINCT topic, partition, "offset", request_id, impression_time AS event_time_ms, "timestamp" FROM parsed
), c AS (
  WITH {CLICK_AUDIT_CTES}, {PARSED_CLICKS_CTE}
  SELECT DISTINCT topic, partition, "offset", request_id, click_time AS event_time_ms, "timestamp" FROM parsed
), b AS (SELECT * FROM i UNION ALL SELECT * FROM c)
SELECT topic, partition, "offset", request_id, event_time_ms, "timestamp",
       epoch_ms("timestamp") - event_time_ms AS lag_ms
FROM b WHERE CAST(epoch_ms("timestamp") AS HUGEINT) - event_time_ms > 3600000
"""

INVALID_COST_IMPRESSIONS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
SELECT DISTINCT partition, "offset", request_id, advertiser_cost FROM parsed
WHERE isnan(advertiser_cost) OR advertiser_cost < 0 OR advertiser_cost >= 1
"""

CLICKS_PER_REQUEST_SQL = f"""
WITH {CLICK_AUDIT_CTES}, {PARSED_CLICKS_CTE},
once AS (SELECT DISTINCT partition, "offset", request_id, click_time FROM parsed)
SELECT request_id, count(*) AS clicks, count(DISTINCT click_time) AS distinct_click_times,
       min(click_time) AS first_click_time, max(click_time) AS last_click_time
FROM once GROUP BY request_id
"""

RECENT_IMPRESSIONS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
SELECT DISTINCT partition, "offset", "timestamp", request_id, ad_id, ad_title, advertiser_cost,
       app_id, app_title, impression_time
FROM parsed
WHERE "timestamp" > (SELECT max("timestamp") FROM impression_log) - INTERVAL 5 MINUTE
  AND "timestamp" <= (SELECT max("timestamp") FROM impression_log)
"""

IMPRESSION_REQUEST_HISTORY_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT partition, "offset", "timestamp", request_id, ad_id, app_id, advertiser_cost,
                impression_time FROM parsed),
v AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "timestamp", partition, "offset") AS version,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM once
)
SELECT request_id, version, partition, "offset", ad_id, app_id, advertiser_cost, impression_time,
       version = n AS is_current
FROM v
"""

ORDER_SENSITIVE_REQUESTS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE},
a AS (
  SELECT request_id, partition, "offset", impression_time,
         row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS ra,
         row_number() OVER (PARTITION BY request_id ORDER BY impression_time DESC, "timestamp" DESC,
                            partition DESC, "offset" DESC) AS rt
  FROM parsed
)
SELECT x.request_id, x.partition AS latest_partition, x."offset" AS latest_offset,
       x.impression_time AS latest_impression_time, y.impression_time AS max_impression_time
FROM a x JOIN a y ON x.request_id = y.request_id AND x.ra = 1 AND y.rt = 1
WHERE x.partition <> y.partition OR x."offset" <> y."offset"
"""

_BATCHED_IMPRESSIONS = f"""{IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT partition, "offset", app_id, advertiser_cost FROM parsed),
bi AS (
  SELECT o.run_id, o.batch_id, o.committed, p.*
  FROM offset_log o JOIN once p
    ON o.topic = 'app-impressions' AND p.partition = o.partition
   AND p."offset" >= o.start_offset AND p."offset" < o.end_offset
)"""

BATCH_APP_SPEND_SQL = f"""
WITH {_BATCHED_IMPRESSIONS}
SELECT run_id, batch_id, app_id, count(*) AS impressions,
       coalesce(sum(CASE WHEN isfinite(advertiser_cost) THEN advertiser_cost END), 0.0) AS total_cost,
       bool_or(committed) AS committed
FROM bi GROUP BY run_id, batch_id, app_id
"""

BATCH_AUDIT_COUNTS_SQL = f"""
WITH i AS (WITH {IMPRESSION_AUDIT_CTES} SELECT DISTINCT topic, partition, "offset", status FROM audited),
c AS (WITH {CLICK_AUDIT_CTES} SELECT DISTINCT topic, partition, "offset", status FROM audited),
b AS (SELECT * FROM i UNION ALL SELECT * FROM c)
SELECT o.run_id, o.batch_id, b.topic, b.status, count(*) AS messages
FROM offset_log o JOIN b ON b.topic = o.topic AND b.partition = o.partition
 AND b."offset" >= o.start_offset AND b."offset" < o.end_offset
GROUP BY ALL
"""

PARTITION_BACKLOG_SQL = f"""
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM {_BOTH_LOGS} l),
r AS (SELECT topic, partition, max(end_offset) AS resume FROM offset_log WHERE committed GROUP BY ALL),
j AS (SELECT o.*, r.resume FROM o LEFT JOIN r USING (topic, partition))
SELECT topic, partition, coalesce(max(resume), min("offset")) AS resume_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE resume IS NULL OR "offset" >= resume) AS backlog
FROM j GROUP BY topic, partition
"""

LOST_REQUESTS_SQL = f"""
WITH i AS (WITH {IMPRESSION_AUDIT_CTES} SELECT topic, partition, "offset", "timestamp", fields[1] AS request_id, status FROM audited),
c AS (WITH {CLICK_AUDIT_CTES} SELECT topic, partition, "offset", "timestamp", fields[1] AS request_id, status FROM audited),
once AS (SELECT * FROM i UNION SELECT * FROM c)
SELECT topic, request_id, count(*) FILTER (WHERE status = 'bad_arity') AS bad_arity,
       count(*) FILTER (WHERE status = 'bad_number') AS bad_number, max("timestamp") AS last_received
FROM once WHERE request_id <> '' GROUP BY ALL HAVING count(*) FILTER (WHERE status = 'ok') = 0
"""
