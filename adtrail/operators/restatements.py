"""Reports as they stood at an earlier time, for many times in one pass.

A keyed table at midnight holds, per request, the newest row received before
it. Of a request's rows received on one day only the newest can ever be that
row, so one row per request and day is left, each valid from the midnight
after it until the next one's. A day's report is then a sum over the rows
valid at its end: no job per day, and no request with more rows than days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.schemas import ARRIVAL_ORDER


def _received(timestamp: str = "timestamp") -> Column:
    return wire.utc_day(wire.timestamp_ms(F.col(timestamp)))


def daily_versions(accepted: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's newest row of every day of receipt: ``key``, ``columns``, ``received`` and ``replaced`` (null: never)."""
    newest = F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("row")
    days = accepted.groupBy(key, _received().alias("received")).agg(newest)
    replaced = F.lead("received").over(Window.partitionBy(key).orderBy("received"))
    return days.select(key, "row.*", "received", replaced.alias("replaced"))


def daily_report_restatements(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per UTC day of impression time and app: figures as known at the day's end, and as known now.

    ``impressions`` and ``clicks`` are accepted rows with their log position.
    """
    versions = daily_versions(impressions, "request_id", ["app_id", "advertiser_cost", "impression_time"])
    versions = versions.withColumn("day", wire.utc_day(F.col("impression_time")))
    reported = (F.col("received") <= F.col("day")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("day")))
    versions = versions.withColumn("reported", F.coalesce(reported, F.lit(False))).withColumn("final", F.col("replaced").isNull())
    clicked = clicks.groupBy("request_id").agg(F.min(_received()).alias("clicked"))
    rows = versions.where("reported OR final").join(clicked, "request_id", "left")
    known = {"reported": F.col("reported") & (F.col("clicked") <= F.col("day")), "final": F.col("final") & F.col("clicked").isNotNull()}
    cost = wire.finite_or_null(F.col("advertiser_cost"))
    return rows.groupBy("day", "app_id").agg(
        *(F.count_if(F.col(v)).alias(f"{v}_impressions") for v in known),
        *(F.count_if(click).alias(f"{v}_clicks") for v, click in known.items()),
        *(F.coalesce(F.sum(F.when(F.col(v), cost)), F.lit(0.0)).alias(f"{v}_spend") for v in known),
    )
