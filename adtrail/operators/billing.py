"""Which clicks an advertiser pays for: one per interval, on ads that were shown."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import ensure_checkpoint_dir

BILLING_INTERVAL_MS = 30_000
BILLABLE, REPEATED, UNSHOWN = "billable", "repeated", "unshown"
CLICK = ["click_partition", "click_offset"]


def billed_times(ordered: DataFrame, interval_ms: int) -> DataFrame:
    """The rows of ``ordered`` that are billed: each at least the interval after the last billed one of its request and ad.

    Whether a click is billed depends on the one billed before it, so rows are read in order. A task keeps one time, not a
    request's clicks.
    """

    def bill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, last = None, 0
        for rows in batches:
            billed = []
            for request_id, ad_id, time in zip(rows["request_id"], rows["ad_id"], rows["click_time"].tolist()):
                due = (request_id, ad_id) != group or time - last >= interval_ms
                if due:
                    group, last = (request_id, ad_id), time
                billed.append(due)
            yield rows.loc[billed, CLICK]

    return ordered.mapInPandas(bill, ordered.select(*CLICK).schema)


def click_verdicts(attributed: DataFrame, interval_ms: int = BILLING_INTERVAL_MS) -> DataFrame:
    """Attributed clicks with ``verdict``: billable, repeated, or unshown where no impression matches.

    ``attributed`` has one row per click with its ``timestamp`` of receipt. Of clicks at the same time only the first
    received can be billed, so the others leave before the shuffle: a hot request sends at most a row per millisecond.
    """
    if interval_ms < 1:
        raise ValueError("the billing interval must be at least a millisecond")
    ensure_checkpoint_dir(attributed.sparkSession)
    clicks = attributed.checkpoint()
    shown = clicks.where(F.col("impression_time").isNotNull())
    firsts = shown.groupBy("request_id", "ad_id", "click_time").agg(F.min(F.struct("timestamp", *CLICK)).alias("first"))
    ordered = (
        firsts.select("request_id", "ad_id", "click_time", *(F.col(f"first.{c}").alias(c) for c in CLICK))
        .repartition("request_id", "ad_id")
        .sortWithinPartitions("request_id", "ad_id", "click_time")
    )
    billed = billed_times(ordered, interval_ms).withColumn("billed", F.lit(True))
    verdict = F.when(F.col("impression_time").isNull(), UNSHOWN).when(F.col("billed"), BILLABLE).otherwise(REPEATED)
    return clicks.join(billed, CLICK, "left").select(*CLICK, "request_id", "click_time", "ad_id", verdict.alias("verdict"))
