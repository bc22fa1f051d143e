"""Spend, click-through and delay reports over the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import reports, restatements
from adtrail.plans import inputs
from adtrail.plans.wire_sql import (
    CLICK_AUDIT_CTES,
    CURRENT_CLICKS_SQL,
    CURRENT_IMPRESSIONS_SQL,
    IMPRESSION_AUDIT_CTES,
    PARSED_CLICKS_CTE,
    PARSED_IMPRESSIONS_CTE,
)
from adtrail.schemas import CLICKS, IMPRESSIONS


def _clicked_requests(spark: SparkSession, folder: str) -> DataFrame:
    # A request has a current click exactly when it has an accepted click.
    return inputs.accepted(spark, folder, CLICKS).select("request_id").distinct()


def spend_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Current impressions, total and mean finite cost per app."""
    return reports.spend_by(inputs.current_impressions(spark, folder, "app_id", "advertiser_cost"), "app_id")


def spend_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Current impressions, total and mean finite cost per ad."""
    return reports.spend_by(inputs.current_impressions(spark, folder, "ad_id", "advertiser_cost"), "ad_id")


def ctr_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate per ad over the current tables."""
    return reports.ctr_by(inputs.current_impressions(spark, folder, "ad_id"), _clicked_requests(spark, folder), "ad_id")


def ctr_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate per app over the current tables."""
    return reports.ctr_by(inputs.current_impressions(spark, folder, "app_id"), _clicked_requests(spark, folder), "app_id")


def daily_app_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily impressions, clicks, spend and CTR per app by UTC day of impression."""
    out = reports.daily_app_report(inputs.current_impressions(spark, folder, "app_id", "advertiser_cost", "impression_time"), _clicked_requests(spark, folder))
    return out.select("day", "app_id", "impressions", "clicks", "spend", "ctr")


def daily_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's figures per app as reported when the day ended, beside those that late messages have left."""
    impressions = inputs.accepted(spark, folder, IMPRESSIONS)
    return restatements.daily_report_restatements(impressions, inputs.accepted(spark, folder, CLICKS))


def cumulative_daily_spend_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of daily spend per app."""
    daily = reports.daily_spend(inputs.current_impressions(spark, folder, "app_id", "advertiser_cost", "impression_time"))
    return reports.cumulative_spend(daily).select("app_id", "day", "spend", "cumulative_spend")


def top_ads_per_app(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` ads with the most current impressions in each app."""
    counts = inputs.current_impressions(spark, folder, "app_id", "ad_id").groupBy("app_id", "ad_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    top = reports.top_per_group(counts, "app_id", "ad_id", "impressions", k)
    return top.select("app_id", F.col("rank").cast("int").alias("rank"), "ad_id", "impressions")


def app_request_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Each app's accepted impressions and the share of its busiest request; ties go to the least request id."""
    rows = inputs.accepted_once(spark, folder, IMPRESSIONS, ["app_id", "request_id"])
    requests = rows.groupBy("app_id", "request_id").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.struct((-F.col("n")).alias("n"), "request_id"))
    return (
        requests.groupBy("app_id")
        .agg(F.sum("n").alias("impressions"), F.count(F.lit(1)).alias("requests"), busiest.alias("top"))
        .select(
            "app_id",
            "impressions",
            "requests",
            F.col("top.request_id").alias("top_request_id"),
            (-F.col("top.n")).alias("top_impressions"),
            (-F.col("top.n") / F.col("impressions")).alias("share"),
        )
    )


def top_requests_by_messages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` request ids with the most accepted impression messages."""
    once = inputs.accepted_once(spark, folder, IMPRESSIONS, ["request_id"])
    counts = once.groupBy("request_id").agg(F.count(F.lit(1)).alias("messages"))
    total = once.select(F.count(F.lit(1))).scalar()
    top = reports.top_overall(counts, "request_id", "messages", k, total)
    return top.select(F.col("rank").cast("int").alias("rank"), "request_id", "messages", "share")


def attributed_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each current click with the current impression of its request and the delay."""
    out = reports.attribute_current(inputs.current_clicks(spark, folder), inputs.current_impressions(spark, folder, "ad_id", "app_id", "advertiser_cost", "impression_time"))
    return out.select(
        "request_id", "ad_id", "app_id", "advertiser_cost", "impression_time", "click_time", "delay_ms"
    )


def click_delay_stats_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Impression-to-click delay statistics per app over attributed current clicks."""
    return reports.delay_stats(attributed_clicks(spark, folder))


def orphan_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Current clicks whose request never had an accepted impression."""
    seen = inputs.accepted(spark, folder, IMPRESSIONS).select("request_id").distinct()
    return inputs.current_clicks(spark, folder).join(seen, "request_id", "left_anti").select(
        "request_id", "click_time"
    )


def spend_rollup_app_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and spend per app and ad, app subtotals and a grand total."""
    return reports.spend_rollup(inputs.current_impressions(spark, folder, "app_id", "ad_id", "advertiser_cost"))


def approx_distinct_requests_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Exact accepted impressions and estimated distinct requests per app."""
    once = inputs.accepted_once(spark, folder, IMPRESSIONS, ["request_id", "app_id"])
    out = reports.approx_distinct_by(once, "app_id", "request_id")
    return out.select("app_id", F.col("rows").alias("impressions"), F.col("distinct").alias("distinct_requests"))


def approx_distinct_clicked_requests_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Exact accepted clicks and estimated distinct requests per UTC hour of click time."""
    once = inputs.accepted_once(spark, folder, CLICKS, ["request_id", "click_time"])
    hour = wire.utc_bucket_start(F.col("click_time"), wire.MS_PER_HOUR).alias("hour_start")
    out = reports.approx_distinct_by(once, hour, "request_id")
    return out.select("hour_start", F.col("rows").alias("clicks"), F.col("distinct").alias("distinct_requests"))


def approx_cost_quantiles_per_app(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite cost per app."""
    once = inputs.accepted_once(spark, folder, IMPRESSIONS, ["app_id", "advertiser_cost"])
    finite = once.where(wire.finite(F.col("advertiser_cost")))
    out = reports.approx_quantiles_by(finite, "app_id", "advertiser_cost", (0.5, 0.9, 0.99))
    return out.select(
        "app_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


_CUR_I = CURRENT_IMPRESSIONS_SQL.strip()
_CUR_C = CURRENT_CLICKS_SQL.strip()
_FINITE = "CASE WHEN isfinite(advertiser_cost) THEN advertiser_cost END"

SPEND_BY_APP_SQL = f"""
WITH cur AS ({_CUR_I})
SELECT app_id, count(*) AS impressions, coalesce(sum({_FINITE}), 0.0) AS total_cost,
       avg({_FINITE}) AS avg_cost
FROM cur GROUP BY app_id
"""

SPEND_BY_AD_SQL = f"""
WITH cur AS ({_CUR_I})
SELECT ad_id, count(*) AS impressions, coalesce(sum({_FINITE}), 0.0) AS total_cost,
       avg({_FINITE}) AS avg_cost
FROM cur GROUP BY ad_id
"""

_FLAGGED = f"""cur AS ({_CUR_I}), clk AS ({_CUR_C}),
flagged AS (
  SELECT cur.*, clk.request_id IS NOT NULL AS clicked
  FROM cur LEFT JOIN clk ON clk.request_id = cur.request_id
)"""

CTR_BY_AD_SQL = f"""
WITH {_FLAGGED}
SELECT ad_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM flagged GROUP BY ad_id
"""

CTR_BY_APP_SQL = f"""
WITH {_FLAGGED}
SELECT app_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM flagged GROUP BY app_id
"""

DAILY_APP_REPORT_SQL = f"""
WITH {_FLAGGED}
SELECT DATE '1970-01-01' + CAST(floor(impression_time / 86400000.0) AS INTEGER) AS day,
       app_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       coalesce(sum({_FINITE}), 0.0) AS spend,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM flagged GROUP BY ALL
"""

_DAY_OF = "DATE '1970-01-01' + CAST(floor({ms} / 86400000.0) AS INTEGER)"
DAILY_REPORT_RESTATEMENTS_SQL = f"""
WITH i AS (WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
           SELECT *, {_DAY_OF.format(ms="impression_time")} AS day FROM parsed),
c AS (WITH {CLICK_AUDIT_CTES}, {PARSED_CLICKS_CTE} SELECT request_id, min("timestamp") AS clicked FROM parsed GROUP BY ALL),
days AS (SELECT DISTINCT day FROM i),
then_ AS (SELECT d.day AS cutoff, i.* FROM days d JOIN i ON i."timestamp" < d.day + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY d.day, request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1),
now_ AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1),
both_ AS (
  SELECT day, app_id, advertiser_cost, 1 AS r, 0 AS f, coalesce(clicked < day + INTERVAL 1 DAY, false) AS clicked
  FROM then_ LEFT JOIN c USING (request_id) WHERE day = cutoff
  UNION ALL SELECT day, app_id, advertiser_cost, 0, 1, clicked IS NOT NULL FROM now_ LEFT JOIN c USING (request_id))
SELECT day, app_id, sum(r)::BIGINT AS reported_impressions, sum(f)::BIGINT AS final_impressions,
       count(*) FILTER (WHERE clicked AND r = 1) AS reported_clicks, count(*) FILTER (WHERE clicked AND f = 1) AS final_clicks,
       coalesce(sum({_FINITE}) FILTER (WHERE r = 1), 0.0) AS reported_spend, coalesce(sum({_FINITE}) FILTER (WHERE f = 1), 0.0) AS final_spend
FROM both_ GROUP BY ALL
"""

CUMULATIVE_DAILY_SPEND_SQL = f"""
WITH cur AS ({_CUR_I}),
daily AS (
  SELECT app_id, DATE '1970-01-01' + CAST(floor(impression_time / 86400000.0) AS INTEGER) AS day,
         coalesce(sum({_FINITE}), 0.0) AS spend
  FROM cur GROUP BY ALL
)
SELECT app_id, day, spend,
       sum(spend) OVER (PARTITION BY app_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
FROM daily
"""

TOP_ADS_PER_APP_SQL = f"""
WITH cur AS ({_CUR_I}),
counts AS (SELECT app_id, ad_id, count(*) AS impressions FROM cur GROUP BY ALL)
SELECT app_id, CAST(rank AS INTEGER) AS rank, ad_id, impressions FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY impressions DESC, ad_id COLLATE C ASC) AS rank
  FROM counts
) WHERE rank <= 3
"""

TOP_REQUESTS_BY_MESSAGES_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT partition, "offset", request_id FROM parsed),
counts AS (SELECT request_id, count(*) AS messages FROM once GROUP BY request_id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, request_id COLLATE C) AS INTEGER) AS rank,
       request_id, messages, messages / (SELECT count(*) FROM once) AS share
FROM counts ORDER BY messages DESC, request_id COLLATE C LIMIT 10
"""

ATTRIBUTED_CLICKS_SQL = f"""
WITH cur AS ({_CUR_I}), clk AS ({_CUR_C})
SELECT clk.request_id, ad_id, app_id, advertiser_cost, impression_time, click_time,
       click_time - impression_time AS delay_ms
FROM clk JOIN cur ON cur.request_id = clk.request_id
"""

CLICK_DELAY_STATS_SQL = f"""
WITH att AS ({ATTRIBUTED_CLICKS_SQL.strip()})
SELECT app_id, count(*) AS clicks, min(delay_ms) AS min_delay_ms, max(delay_ms) AS max_delay_ms,
       avg(delay_ms) AS avg_delay_ms, count(*) FILTER (WHERE delay_ms < 0) AS negative_delays
FROM att GROUP BY app_id
"""

ORPHAN_CLICKS_SQL = f"""
WITH clk AS ({_CUR_C}), {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
SELECT request_id, click_time FROM clk
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.request_id = clk.request_id)
"""

SPEND_ROLLUP_SQL = f"""
WITH cur AS ({_CUR_I})
SELECT CASE grouping(app_id, ad_id) WHEN 0 THEN 'app_ad' WHEN 1 THEN 'app' ELSE 'all' END AS level,
       app_id, ad_id, count(*) AS impressions, coalesce(sum({_FINITE}), 0.0) AS total_cost
FROM cur GROUP BY ROLLUP (app_id, ad_id)
"""

