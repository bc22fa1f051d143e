"""Reports over the keyed tables and accepted messages.

Every report is a declarative aggregate: Spark plans a map-side partial
aggregate before a single shuffle on the grouping keys, so skewed apps or
ads are pre-aggregated before anything moves. Joins between the keyed
tables are on ``request_id``, unique on both sides after the newest-write
reduction, so they carry no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import wire


def _finite_cost() -> Column:
    return wire.finite_or_null(F.col("advertiser_cost"))


def spend_by(current: DataFrame, key: str) -> DataFrame:
    """Impressions, total and mean of finite costs per ``key``."""
    cost = _finite_cost()
    return current.groupBy(key).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("total_cost"),
        F.avg(cost).alias("avg_cost"),
    )


def with_click_flag(impressions: DataFrame, clicked_requests: DataFrame) -> DataFrame:
    """Add ``clicked``: whether the impression's request has a current click.

    ``clicked_requests`` holds distinct ``request_id`` values.
    """
    flags = clicked_requests.select("request_id", F.lit(True).alias("clicked"))
    return impressions.join(flags, "request_id", "left").withColumn(
        "clicked", F.coalesce(F.col("clicked"), F.lit(False))
    )


def ctr_by(impressions: DataFrame, clicked_requests: DataFrame, key: str) -> DataFrame:
    """Impressions, clicked impressions and click-through rate per ``key``."""
    flagged = with_click_flag(impressions.select("request_id", key), clicked_requests)
    agg = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("clicked"), F.lit(1))).alias("clicks"),
    )
    return agg.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def daily_app_report(impressions: DataFrame, clicked_requests: DataFrame) -> DataFrame:
    """Per UTC day of impression time and app: impressions, clicks, spend, CTR."""
    flagged = with_click_flag(
        impressions.select("request_id", "app_id", "advertiser_cost", "impression_time"), clicked_requests
    )
    agg = flagged.groupBy(wire.utc_day(F.col("impression_time")).alias("day"), "app_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("clicked"), F.lit(1))).alias("clicks"),
        F.coalesce(F.sum(_finite_cost()), F.lit(0.0)).alias("spend"),
    )
    return agg.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def daily_spend(impressions: DataFrame) -> DataFrame:
    """Spend of finite costs per app and UTC day of impression time."""
    return impressions.groupBy("app_id", wire.utc_day(F.col("impression_time")).alias("day")).agg(
        F.coalesce(F.sum(_finite_cost()), F.lit(0.0)).alias("spend")
    )


def cumulative_spend(daily: DataFrame) -> DataFrame:
    """Running total of daily spend per app (one window row per app and day)."""
    w = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_spend", F.sum("spend").over(w))


def top_per_group(counts: DataFrame, group: str, item: str, measure: str, k: int) -> DataFrame:
    """The ``k`` items with the largest ``measure`` per group, ties by item ascending.

    Runs on already aggregated counts, so each window partition holds one
    row per distinct item of a group, never raw events.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def top_overall(counts: DataFrame, item: str, measure: str, k: int, total: Column) -> DataFrame:
    """The ``k`` largest rows overall with their share of ``total``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    node, never a full sort; ``total`` is a scalar subquery.
    """
    top = counts.orderBy(F.col(measure).desc(), F.col(item).asc()).limit(k)
    # a window over the k surviving rows only, so one partition is fine
    w = Window.orderBy(F.col(measure).desc(), F.col(item).asc())
    return top.withColumn("rank", F.row_number().over(w)).withColumn("share", F.col(measure) / total)


def attribute_current(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each current click joined to the current impression of its request."""
    joined = clicks.select("request_id", "click_time").join(
        impressions.select("request_id", "ad_id", "app_id", "advertiser_cost", "impression_time"),
        "request_id",
        "inner",
    )
    return joined.withColumn("delay_ms", F.try_subtract(F.col("click_time"), F.col("impression_time")))


def delay_stats(attributed: DataFrame) -> DataFrame:
    """Click delay statistics per app over attributed clicks."""
    d = F.col("delay_ms")
    return attributed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(d).alias("min_delay_ms"),
        F.max(d).alias("max_delay_ms"),
        F.avg(d).alias("avg_delay_ms"),
        F.count(F.when(d < 0, F.lit(1))).alias("negative_delays"),
    )


def spend_rollup(impressions: DataFrame) -> DataFrame:
    """Impressions and spend per (app, ad), per app and in total."""
    agg = impressions.rollup("app_id", "ad_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.coalesce(F.sum(_finite_cost()), F.lit(0.0)).alias("total_cost"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("app_ad")).when(F.col("_gid") == 1, F.lit("app")).otherwise(F.lit("all"))
    return agg.select(level.alias("level"), "app_id", "ad_id", "impressions", "total_cost")


# Relative standard deviation for distinct-count sketches: 1 %, so that a
# 5 % error bound holds with a margin of five standard deviations.
DISTINCT_RSD = 0.01


def approx_distinct_by(df: DataFrame, group: Column | str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``column`` per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias("distinct"),
    )


# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_quantiles_by(df: DataFrame, group: str, column: str, probabilities, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles of ``column`` per group."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
