"""Shared inputs of the jobs: accepted records and current keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators import keyed, records
from adtrail.schemas import CLICKS, IMPRESSIONS, RecordSpec
from adtrail.sources import logs

LOG_OF = {IMPRESSIONS.name: logs.IMPRESSION_LOG, CLICKS.name: logs.CLICK_LOG}
STORE_OF = {IMPRESSIONS.name: logs.IMPRESSION_STORE, CLICKS.name: logs.CLICK_STORE}


def message_log(spark: SparkSession, folder: str, spec: RecordSpec) -> DataFrame:
    return logs.read_log(spark, folder, LOG_OF[spec.name])


def store(spark: SparkSession, folder: str, spec: RecordSpec) -> DataFrame:
    return logs.read_table(spark, folder, STORE_OF[spec.name]).select(*spec.columns)


def accepted(spark: SparkSession, folder: str, spec: RecordSpec, keep_topic=False) -> DataFrame:
    """Every accepted message as a typed row with its log position."""
    return records.parse_messages(message_log(spark, folder, spec), spec, keep_topic=keep_topic)


def accepted_once(spark: SparkSession, folder: str, spec: RecordSpec, columns=None) -> DataFrame:
    """Accepted rows with fully repeated log rows counted once.

    ``columns`` narrows the row first (the log position is always kept),
    so the de-duplicating aggregate hashes only what the job needs.
    """
    df = accepted(spark, folder, spec)
    if columns is not None:
        keep = ["partition", "offset", "timestamp"] + [c for c in columns if c not in ("partition", "offset", "timestamp")]
        df = df.select(*keep)
    return records.distinct_positions(df)


def current(spark: SparkSession, folder: str, spec: RecordSpec, *columns: str) -> DataFrame:
    """The keyed table that ingesting the whole log into an empty table leaves.

    Only the key and the named ``columns`` are carried through the shuffle; without names, all are.
    """
    return keyed.latest_per_key(accepted(spark, folder, spec), spec.key, [spec.key, *columns] if columns else spec.columns)


def current_impressions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return current(spark, folder, IMPRESSIONS, *columns)


def current_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, folder, CLICKS)
