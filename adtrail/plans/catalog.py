"""Catalog jobs: title dimensions and the lookups that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import enrich as lookups
from adtrail.plans import inputs
from adtrail.plans.wire_sql import CURRENT_IMPRESSIONS_SQL, IMPRESSION_AUDIT_CTES, PARSED_IMPRESSIONS_CTE
from adtrail.schemas import IMPRESSIONS
from adtrail.sources import catalogs, logs


def load_title_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Both title files as one dimension table ``kind, idx, id, title``."""
    return catalogs.load_catalogs(logs.read_table(spark, folder, logs.TITLE_FILES))


def enrich_ad_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each current impression's ad id with the ad catalog's title."""
    current = inputs.current_impressions(spark, folder, "ad_id")
    out = lookups.lookup_title(current, load_title_catalogs(spark, folder), "ad", "ad_id", "catalog_ad_title")
    return out.select("request_id", "ad_id", "catalog_ad_title")


def enrich_app_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each current impression's app id with the app catalog's title."""
    current = inputs.current_impressions(spark, folder, "app_id")
    out = lookups.lookup_title(current, load_title_catalogs(spark, folder), "app", "app_id", "catalog_app_title")
    return out.select("request_id", "app_id", "catalog_app_title")


def enrich_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Current impressions with both catalog titles, the lookup feeding reports."""
    current = inputs.current_impressions(spark, folder, "ad_id", "app_id", "advertiser_cost", "impression_time")
    out = lookups.enrich(current, load_title_catalogs(spark, folder))
    return out.select(
        "request_id", "ad_id", "app_id", "advertiser_cost", "impression_time",
        "catalog_ad_title", "catalog_app_title",
    )


def impressions_without_catalog_title_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of impression time: current impressions, and those whose ad or app has no catalog line.

    Tracks catalog staleness: new ads and apps that reach traffic before
    their titles reach the catalog files.
    """
    enriched = enrich_impressions(spark, folder)
    day = wire.utc_day(F.col("impression_time")).alias("day")
    return enriched.groupBy(day).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(F.col("catalog_ad_title").isNull(), F.lit(1))).alias("without_ad_title"),
        F.count(F.when(F.col("catalog_app_title").isNull(), F.lit(1))).alias("without_app_title"),
    )


def stale_ad_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Current impressions whose carried ad title disagrees with the catalog."""
    current = inputs.current_impressions(spark, folder, "ad_id", "ad_title")
    return lookups.stale_titles(current, load_title_catalogs(spark, folder))


def unknown_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ad and app ids of accepted impressions that have no catalog line."""
    accepted = inputs.accepted_once(spark, folder, IMPRESSIONS, ["request_id", "ad_id", "app_id"])
    out = lookups.unknown_ids(accepted, load_title_catalogs(spark, folder))
    return out.select("kind", "id", "impressions", "requests")


CATALOG_LINES_CTE = """
catalog AS (
  SELECT CASE name WHEN 'ads.csv' THEN 'ad' ELSE 'app' END AS kind,
         CASE name WHEN 'ads.csv' THEN 'Ad-' ELSE 'App-' END AS prefix,
         regexp_replace(body, '(\\r\\n|\\r|\\n)$', '') AS text, body
  FROM title_files WHERE name IN ('ads.csv', 'applications.csv')
), lines AS (
  SELECT kind, prefix, unnest(CASE WHEN body = '' THEN []::VARCHAR[]
                                   ELSE regexp_split_to_array(text, '\\r\\n|\\r|\\n') END) AS title,
         generate_subscripts(CASE WHEN body = '' THEN []::VARCHAR[]
                                  ELSE regexp_split_to_array(text, '\\r\\n|\\r|\\n') END, 1) - 1 AS idx
  FROM catalog
), titles AS (
  SELECT kind, CAST(idx AS BIGINT) AS idx, prefix || idx AS id, title FROM lines
)"""

TITLE_CATALOGS_SQL = f"""
WITH {CATALOG_LINES_CTE}
SELECT kind, idx, id, title FROM titles
"""

_CURRENT = CURRENT_IMPRESSIONS_SQL.strip()

ENRICHED_AD_TITLES_SQL = f"""
WITH {CATALOG_LINES_CTE}, cur AS ({_CURRENT})
SELECT c.request_id, c.ad_id, t.title AS catalog_ad_title
FROM cur c LEFT JOIN titles t ON t.kind = 'ad' AND t.id = c.ad_id
"""

ENRICHED_APP_TITLES_SQL = f"""
WITH {CATALOG_LINES_CTE}, cur AS ({_CURRENT})
SELECT c.request_id, c.app_id, t.title AS catalog_app_title
FROM cur c LEFT JOIN titles t ON t.kind = 'app' AND t.id = c.app_id
"""

ENRICHED_IMPRESSIONS_SQL = f"""
WITH {CATALOG_LINES_CTE}, cur AS ({_CURRENT})
SELECT c.request_id, c.ad_id, c.app_id, c.advertiser_cost, c.impression_time,
       a.title AS catalog_ad_title, p.title AS catalog_app_title
FROM cur c
LEFT JOIN titles a ON a.kind = 'ad' AND a.id = c.ad_id
LEFT JOIN titles p ON p.kind = 'app' AND p.id = c.app_id
"""

IMPRESSIONS_WITHOUT_CATALOG_TITLE_BY_DAY_SQL = f"""
WITH e AS ({ENRICHED_IMPRESSIONS_SQL.strip()})
SELECT DATE '1970-01-01' + CAST(floor(impression_time / 86400000.0) AS INTEGER) AS day,
       count(*) AS impressions,
       count(*) FILTER (WHERE catalog_ad_title IS NULL) AS without_ad_title,
       count(*) FILTER (WHERE catalog_app_title IS NULL) AS without_app_title
FROM e GROUP BY ALL
"""

STALE_AD_TITLES_SQL = f"""
WITH {CATALOG_LINES_CTE}, cur AS ({_CURRENT})
SELECT c.request_id, c.ad_id, c.ad_title AS carried_title, t.title AS catalog_title
FROM cur c JOIN titles t ON t.kind = 'ad' AND t.id = c.ad_id
WHERE c.ad_title IS DISTINCT FROM t.title
"""

UNKNOWN_CATALOG_IDS_SQL = f"""
WITH {CATALOG_LINES_CTE}, {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE},
once AS (SELECT DISTINCT partition, "offset", request_id, ad_id, app_id FROM parsed),
ids AS (
  SELECT 'ad' AS kind, ad_id AS id, request_id FROM once
  UNION ALL SELECT 'app', app_id, request_id FROM once
)
SELECT kind, id, count(*) AS impressions, count(DISTINCT request_id) AS requests
FROM ids WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.kind = ids.kind AND t.id = ids.id)
GROUP BY kind, id
"""
