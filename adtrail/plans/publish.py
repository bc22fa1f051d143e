"""Publish and export the keyed tables, and prove the round trip."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import keyed
from adtrail.plans import catalog, inputs, wire_sql
from adtrail.schemas import CLICKS, IMPRESSIONS, RecordSpec
from adtrail.session import work_path
from adtrail.sinks import exports, messages, wide_column
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sinks.versions import VersionedTable
from adtrail.sources import logs
from adtrail.streaming import ingest, relay

CORRECTED_TOPIC = "app-impressions-corrected"


def _publish(spark: SparkSession, folder: str, spec: RecordSpec, topic: str, brokers: str | None, path: str | None) -> DataFrame:
    path = (path or work_path(spark, f"published-{spec.name}")).rstrip("/")
    rows = inputs.store(spark, folder, spec)
    messages.land_messages(messages.to_messages(rows, spec, topic), path)
    # rows left out, with the reason, beside the messages
    messages.rejected_rows(rows, spec).write.mode("errorifexists").parquet(f"{path}-left-out")
    published = spark.read.parquet(path).select("key", "value", "topic")
    if brokers:
        messages.publish_to_kafka(published, brokers)
    return published


def publish_impression_messages(
    spark: SparkSession, folder: str, topic: str = IMPRESSIONS.topic, brokers: str | None = None, path: str | None = None
) -> DataFrame:
    """Publish the impression store as keyless tab-separated messages on ``topic``; the messages.

    They are written as a message log to ``path`` (a new folder in the shared work area by default), with a report
    of the rows left out in ``<path>-left-out``, and sent to ``brokers`` when given, acknowledged by every replica.
    """
    return _publish(spark, folder, IMPRESSIONS, topic, brokers, path)


def publish_click_messages(
    spark: SparkSession, folder: str, topic: str = CLICKS.topic, brokers: str | None = None, path: str | None = None
) -> DataFrame:
    """Publish the click store, as :func:`publish_impression_messages` does with impressions."""
    return _publish(spark, folder, CLICKS, topic, brokers, path)


def unpublishable_rows(spark: SparkSession, folder: str, spec: RecordSpec) -> DataFrame:
    """Store rows a publish leaves out, with the reason."""
    return messages.rejected_rows(inputs.store(spark, folder, spec), spec)


def _export(spark: SparkSession, folder: str, spec: RecordSpec, max_lines: int, path: str | None) -> DataFrame:
    path = (path or work_path(spark, f"export-{spec.name}")).rstrip("/")
    report = messages.export_text_files(inputs.store(spark, folder, spec), spec, path, max_lines)
    # rows left out, with the reason, beside the exported folder
    report.write.mode("errorifexists").parquet(f"{path}-left-out")
    return messages.read_text_lines(spark, path)


def export_impression_files(spark: SparkSession, folder: str, max_lines: int = 100, path: str | None = None) -> DataFrame:
    """Export the impression store as text files of at most ``max_lines`` lines; the lines read back."""
    return _export(spark, folder, IMPRESSIONS, max_lines, path)


def export_click_files(spark: SparkSession, folder: str, max_lines: int = 200, path: str | None = None) -> DataFrame:
    """Export the click store as text files of at most ``max_lines`` lines; the lines read back."""
    return _export(spark, folder, CLICKS, max_lines, path)


def export_table_changes(spark: SparkSession, folder: str, path: str | None = None, impression_lines: int = 100, click_lines: int = 200) -> DataFrame:
    """Export only the impressions and clicks that merging both logs into the stored tables changed: ``kind, line``.

    Receivers have the stored tables from an earlier export. Each table's changes go to a folder of their own under
    ``path``, in files of at most so many lines. Both tables are exported at the same time, so that executors work on one
    while the other's many small files are moved into place.
    """
    path = (path or work_path(spark, "export-changes")).rstrip("/")

    def export(spec: RecordSpec, kind: str, lines: int) -> DataFrame:
        table = VersionedTable(spark, f"{path}/{kind}-table")
        exporter = exports.ChangeExporter(table, spec, f"{path}/{kind}")
        exporter.mark(table.replace(inputs.store(spark, folder, spec)))
        table.replace(keyed.upsert(table.read(), inputs.accepted(spark, folder, spec), spec))
        found = messages.read_text_lines(spark, exporter.export(lines))
        return found.select(F.lit(kind).alias("kind"), "line")

    with ThreadPoolExecutor(2) as pool:
        parts = pool.map(export, (IMPRESSIONS, CLICKS), ("impressions", "clicks"), (impression_lines, click_lines))
        return next(parts).unionByName(next(parts))


def reingest_published_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the impression store as messages, ingest them into an empty table, return it."""
    work = work_path(spark, "reingest-impressions")
    publish_impression_messages(spark, folder, path=f"{work}/topic")
    table = KeyedFolder(spark, f"{work}/table", IMPRESSIONS)
    source = logs.stream_log(spark, f"{work}/topic")
    ingest.run_to_completion(ingest.start_ingest(source, table, f"{work}/checkpoint", trigger="available_now"))
    return table.read()


def relay_corrected_impressions(
    spark: SparkSession, folder: str, topic: str = CORRECTED_TOPIC, brokers: str | None = None, path: str | None = None
) -> DataFrame:
    """Stream the impression log to ``topic`` with the catalog's titles in place of the carried ones; the messages sent."""
    work = work_path(spark, "relay-impressions")
    source = logs.stream_folder_log(spark, folder, logs.IMPRESSION_LOG)
    catalogs = catalog.load_title_catalogs(spark, folder)
    query = relay.start_relay(source, catalogs, topic, path or work, f"{work}/checkpoint", brokers, "available_now")
    ingest.run_to_completion(query)
    return relay.read_relayed(spark, path or work)


_I_TEXT = "concat_ws(chr(9), request_id, ad_id, ad_title, {cost}, app_id, app_title, CAST(impression_time AS VARCHAR))"
_ENCODABLE_I = """request_id IS NOT NULL AND ad_id IS NOT NULL AND ad_title IS NOT NULL AND advertiser_cost IS NOT NULL
  AND app_id IS NOT NULL AND app_title IS NOT NULL AND impression_time IS NOT NULL
  AND NOT regexp_matches(request_id || ad_id || ad_title || app_id || app_title, '[\\t\\n\\r]')"""
_ENCODABLE_C = "click_time IS NOT NULL AND request_id IS NOT NULL AND NOT regexp_matches(request_id, '[\\t\\n\\r]')"

EXPORTED_CLICK_LINES_SQL = f"""
SELECT request_id || chr(9) || CAST(click_time AS VARCHAR) AS line FROM click_store WHERE {_ENCODABLE_C}
"""

PUBLISHED_CLICK_MESSAGES_SQL = f"""
SELECT NULL::BLOB AS key, encode(request_id || chr(9) || CAST(click_time AS VARCHAR) || chr(10)) AS value,
       'web-clicks' AS topic
FROM click_store WHERE {_ENCODABLE_C}
"""

_TITLE = "CASE WHEN {t}.title IS NULL OR contains({t}.title, chr(9)) THEN fields[{i}] ELSE {t}.title END"
RELAYED_IMPRESSIONS_SQL = f"""
WITH titles AS ({catalog.TITLE_CATALOGS_SQL}), {wire_sql.IMPRESSION_AUDIT_CTES}
SELECT DISTINCT a.partition AS source_partition, a."offset" AS source_offset, NULL::BLOB AS key,
       encode(fields[1] || chr(9) || fields[2] || chr(9) || {_TITLE.format(t="ad", i=3)} || chr(9) || fields[4] || chr(9)
              || fields[5] || chr(9) || {_TITLE.format(t="app", i=6)} || chr(9) || fields[7] || chr(10)) AS value,
       '{CORRECTED_TOPIC}' AS topic
FROM audited a LEFT JOIN titles ad ON ad.kind = 'ad' AND ad.id = fields[2]
     LEFT JOIN titles app ON app.kind = 'app' AND app.id = fields[5]
WHERE status = 'ok'
"""

REINGESTED_IMPRESSIONS_SQL = f"""
SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time
FROM impression_store WHERE {_ENCODABLE_I} AND request_id <> ''
"""


def publish_live_keyed_tables(
    spark: SparkSession, folder: str, keyspace: str = "ad_events", host: str | None = None
) -> DataFrame:
    """Upsert the current click and impression tables into a wide-column store.

    Writes only when the store's connector is on the classpath; either way
    returns one row per target table with the rows it holds and whether
    they were written.
    """
    written = wide_column.connector_available(spark)
    summaries = []
    for spec, table in ((CLICKS, "clicks"), (IMPRESSIONS, "impressions")):
        current = inputs.current(spark, folder, spec)
        if written:
            wide_column.write_keyed_table(current, spec, keyspace, table, host)
        summaries.append(
            current.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(keyspace).alias("keyspace"), F.lit(table).alias("table"), "rows", F.lit(written).alias("written")
            )
        )
    return summaries[0].unionByName(summaries[1])
