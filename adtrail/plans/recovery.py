"""Get back what went wrong before: a lost checkpoint, and messages that were rejected for a slip of their producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import keyed, repair
from adtrail.plans import inputs, wire_sql
from adtrail.plans.logs import assign_batches
from adtrail.schemas import CLICKS, IMPRESSIONS, RECOVERED, RecordSpec
from adtrail.session import work_path
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import ingest, restart

STOPPED = "stopped-"


def stopped_table(spark: SparkSession, folder: str, spec: RecordSpec, path: str) -> KeyedFolder:
    """The table of the stopped run: the messages of every batch that its progress log names."""
    table = KeyedFolder(spark, path, spec)
    batches = logs.read_table(spark, folder, logs.OFFSET_LOG).where(F.col("topic") == F.lit(spec.topic)).select(
        "topic", "partition", "start_offset", "end_offset",
        F.concat(F.lit(STOPPED), F.col("run_id").cast("string")).alias("run"), F.col("batch_id").alias("batch"),
    )
    table.write_batches(assign_batches(ingest.batch_rows(inputs.message_log(spark, folder, spec), spec), batches))
    return table


def restarted_table(spark: SparkSession, folder: str, spec: RecordSpec) -> KeyedFolder:
    """The table of the stopped run after a restart that knows only this table: every message of the topic, in many batches."""
    work = work_path(spark, f"restart-{spec.name}")
    table = stopped_table(spark, folder, spec, f"{work}/table")
    source = logs.stream_folder_log(spark, folder, inputs.LOG_OF[spec.name])
    ingest.run_to_completion(restart.start_restart(source, table, f"{work}/checkpoint", "available_now"))
    return table


def restart_without_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted message of both topics after a restart that knows only the tables, and whether the restart added it."""
    found = []
    for spec in (IMPRESSIONS, CLICKS):
        found.append(
            restarted_table(spark, folder, spec).accepted_rows("run").select(
                "topic", "partition", "offset", "timestamp", "request_id", F.col(spec.time_field).alias("event_time_ms"),
                (~F.startswith("run", F.lit(STOPPED))).alias("restarted"),
            )
        )
    # overlapping batches of the stopped run, and rows that landed twice, hold a message more than once
    return found[0].unionByName(found[1]).distinct()


def recover_rejected_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest impression per request when rejected messages with only one possible reading count too.

    Messages that can be read in no way, or in several, stay in the table's quarantine.
    """
    work = work_path(spark, "recovered-impression")
    table = KeyedFolder(spark, f"{work}/table", IMPRESSIONS)
    source = logs.stream_folder_log(spark, folder, logs.IMPRESSION_LOG)
    query = ingest.start_ingest(source, table, f"{work}/checkpoint", "available_now", repair=repair.recover_impressions)
    ingest.run_to_completion(query)
    newest = keyed.latest_per_key(table.accepted_rows("status"), IMPRESSIONS.key, [*IMPRESSIONS.columns, "status"])
    return newest.select(*IMPRESSIONS.columns, (F.col("status") == F.lit(RECOVERED)).alias("recovered"))


_EVENTS = """SELECT DISTINCT topic, partition, "offset", "timestamp", request_id, {time} AS event_time_ms FROM parsed"""

RESTARTED_EVENTS_SQL = f"""
WITH i AS (WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE} {_EVENTS.format(time="impression_time")}),
c AS (WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE} {_EVENTS.format(time="click_time")})
SELECT e.*, NOT EXISTS (SELECT 1 FROM offset_log o WHERE o.topic = e.topic AND o.partition = e.partition
                        AND e."offset" >= o.start_offset AND e."offset" < o.end_offset) AS restarted
FROM (SELECT * FROM i UNION ALL SELECT * FROM c) e
"""

_COST = wire_sql.COST_FROM_TEXT.replace("fields[4]", "f[a - 1]")
RECOVERED_IMPRESSIONS_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
bad AS (SELECT DISTINCT partition, "offset", "timestamp", string_split(rtrim(regexp_replace(p, '\\r\\z', ''), chr(9)), chr(9)) AS f
        FROM audited WHERE status <> 'ok' AND p IS NOT NULL),
app AS (SELECT *, unnest(range(5, len(f) + 1)) AS a FROM bad),
cut AS (SELECT *, unnest(range(a + 2, len(f) + 1)) AS t FROM app
        WHERE regexp_full_match(f[a], 'App-[0-9]+') AND regexp_full_match(f[a - 1], '{wire_sql.JDK_DOUBLE_RE2}') AND f[1] <> ''),
readings AS (SELECT *, count(*) OVER (PARTITION BY partition, "offset", "timestamp") AS n FROM cut
             WHERE regexp_full_match(f[t], '[+-]?[0-9]+')
               AND TRY_CAST(f[t] AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807),
both_ AS (
  SELECT "timestamp", partition, "offset", request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time,
         false AS recovered FROM parsed
  UNION ALL
  SELECT "timestamp", partition, "offset", f[1], f[2], array_to_string(f[3:a - 2], chr(9)), {_COST}, f[a],
         array_to_string(f[a + 1:t - 1], chr(9)), CAST(f[t] AS BIGINT), true FROM readings WHERE n = 1)
SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, recovered FROM both_
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""
