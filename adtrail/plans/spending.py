"""What advertisers are charged: daily budgets, and the clicks they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.operators import billing, budgets
from adtrail.plans import streams, wire_sql
from adtrail.plans.inputs import LOG_OF
from adtrail.schemas import CLICKS, IMPRESSIONS
from adtrail.sources import logs


def stream_ad_budgets(spark: SparkSession, folder: str, budget: float = budgets.DAILY_BUDGET) -> DataFrame:
    """When each ad used up its daily budget, and the impressions and cost delivered after that.

    The stream lands every accepted impression once, so a late message moves the moment at which the budget ran out.
    """
    source = logs.stream_folder_log(spark, folder, LOG_OF[IMPRESSIONS.name])
    return budgets.exhausted_budgets(streams.landed_rows(spark, source, IMPRESSIONS, ["ad_id", "advertiser_cost"]), budget)


def stream_billable_clicks(spark: SparkSession, folder: str, interval_ms: int = billing.BILLING_INTERVAL_MS) -> DataFrame:
    """Whether the advertiser is billed for each click: not for repeated ones, nor on ads that were never shown."""
    clicks = streams.ingest_log(spark, folder, CLICKS).accepted_rows()
    impressions = streams.ingest_log(spark, folder, IMPRESSIONS).accepted_rows()
    return billing.click_verdicts(streams.attribute_landed(clicks, impressions, carry=("timestamp",)), interval_ms)


AD_BUDGETS_SQL = f"""
WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT ad_id, CAST(CAST(epoch_ms("timestamp") // 86400000 AS INTEGER) + DATE '1970-01-01' AS DATE) AS day,
                "timestamp", partition, "offset", CASE WHEN isfinite(advertiser_cost) THEN advertiser_cost ELSE 0 END AS cost FROM parsed),
spent AS (SELECT *, row_number() OVER w AS n, sum(cost) OVER (w ROWS UNBOUNDED PRECEDING) AS spend FROM once
          WINDOW w AS (PARTITION BY ad_id, day ORDER BY "timestamp", partition, "offset")),
hit AS (SELECT ad_id, day, min(n) AS first_n FROM spent WHERE spend >= 10 - 0.000001 GROUP BY ALL)
SELECT ad_id, day, max("timestamp") FILTER (WHERE n = first_n) AS exhausted_at, max(spend) FILTER (WHERE n = first_n) AS spend,
       count(*) FILTER (WHERE n > first_n) AS excess_impressions, coalesce(sum(cost) FILTER (WHERE n > first_n), 0.0) AS excess_cost
FROM spent JOIN hit USING (ad_id, day) GROUP BY ALL
"""

BILLABLE_CLICKS_SQL = f"""
WITH RECURSIVE matched AS MATERIALIZED ({streams.CLICK_ATTRIBUTION_SQL}),
received AS (SELECT partition AS click_partition, "offset" AS click_offset, min("timestamp") AS ts FROM click_log GROUP BY ALL),
lined AS MATERIALIZED (SELECT m.*, row_number() OVER (PARTITION BY request_id, ad_id ORDER BY click_time, ts, click_partition, click_offset) AS n
          FROM matched m JOIN received USING (click_partition, click_offset) WHERE impression_time IS NOT NULL),
walk AS (
  SELECT click_partition, click_offset, request_id, ad_id, n, click_time AS last, true AS billed FROM lined WHERE n = 1
  UNION ALL
  SELECT l.click_partition, l.click_offset, l.request_id, l.ad_id, l.n,
         CASE WHEN l.click_time::HUGEINT - w.last >= 30000 THEN l.click_time ELSE w.last END, l.click_time::HUGEINT - w.last >= 30000
  FROM walk w JOIN lined l ON l.request_id = w.request_id AND l.ad_id = w.ad_id AND l.n = w.n + 1)
SELECT m.click_partition, m.click_offset, m.request_id, m.click_time, m.ad_id,
       CASE WHEN w.billed IS NULL THEN 'unshown' WHEN w.billed THEN 'billable' ELSE 'repeated' END AS verdict
FROM matched m LEFT JOIN walk w USING (click_partition, click_offset)
"""
