"""Train and apply the click probability model on the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import examples, model
from adtrail.plans import inputs, wire_sql
from adtrail.schemas import CLICKS, IMPRESSIONS
from adtrail.session import ensure_checkpoint_dir, work_path


def labelled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Current impressions with ``label`` 1 when the request has a current click."""
    current = inputs.current_impressions(spark, folder, *model.FEATURE_INPUTS)
    clicked = inputs.accepted(spark, folder, CLICKS).select("request_id").distinct().withColumn("label", F.lit(1.0))
    return current.join(clicked, "request_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def click_probability_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit on all but the last UTC day of impressions and score that held-out day.

    The fitted pipeline is saved under ``model_path`` (a new folder in the
    shared work area by default) for scoring new impressions.
    """
    ensure_checkpoint_dir(spark)
    # Fitting passes over the examples several times; materialize them once.
    labelled = labelled_examples(spark, folder).withColumn("day", wire.utc_day(F.col("impression_time")))
    labelled = labelled.checkpoint(eager=True)
    last_day = labelled.select(F.max("day")).first()[0]
    held_out = F.col("day") == F.lit(last_day)
    train = labelled.where(~held_out | F.col("day").isNull())
    test = labelled.where(held_out)
    fitted = model.fit(train)
    model.save_model(fitted, model_path or work_path(spark, "click-model"))
    return model.score(fitted, test).select("request_id", "p_click")


def build_click_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted impression with the history of its ad, app and request when it was received, and whether it was clicked."""
    columns = ["request_id", "ad_id", "app_id", "advertiser_cost", "impression_time"]
    impressions = inputs.accepted_once(spark, folder, IMPRESSIONS, columns)
    return examples.click_examples(impressions, inputs.accepted_once(spark, folder, CLICKS, ["request_id"]))


_EARLIER = 'ORDER BY epoch_us("timestamp") RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING'
CLICK_TRAINING_SET_SQL = f"""
WITH i AS (
  WITH {wire_sql.IMPRESSION_AUDIT_CTES}, {wire_sql.PARSED_IMPRESSIONS_CTE}
  SELECT DISTINCT partition, "offset", "timestamp", request_id, ad_id, app_id, advertiser_cost, impression_time FROM parsed
), c AS (
  WITH {wire_sql.CLICK_AUDIT_CTES}, {wire_sql.PARSED_CLICKS_CTE} SELECT DISTINCT partition, "offset", "timestamp", request_id FROM parsed
), owned AS (
  SELECT c."timestamp", i.partition, i."offset", i.ad_id, i.app_id FROM c JOIN i ON i.request_id = c.request_id AND i."timestamp" < c."timestamp"
  QUALIFY row_number() OVER (PARTITION BY c.partition, c."offset" ORDER BY i."timestamp" DESC, i.partition DESC, i."offset" DESC) = 1
), events AS (
  SELECT *, 1 AS shown, 0 AS clicks FROM i
  UNION ALL BY NAME SELECT "timestamp", ad_id, app_id, 0 AS shown, 1 AS clicks FROM owned
), counted AS (
  SELECT *, coalesce(sum(shown) OVER (PARTITION BY request_id {_EARLIER}), 0)::BIGINT AS request_impressions,
         coalesce(sum(shown) OVER (PARTITION BY ad_id {_EARLIER}), 0)::BIGINT AS ad_impressions,
         coalesce(sum(shown) OVER (PARTITION BY app_id {_EARLIER}), 0)::BIGINT AS app_impressions,
         coalesce(sum(clicks) OVER (PARTITION BY ad_id {_EARLIER}), 0)::BIGINT AS ad_clicks,
         coalesce(sum(clicks) OVER (PARTITION BY app_id {_EARLIER}), 0)::BIGINT AS app_clicks
  FROM events
)
SELECT partition, "offset", request_id, ad_id, app_id, advertiser_cost, impression_time, request_impressions, ad_impressions,
       app_impressions, ad_clicks, app_clicks, (partition, "offset") IN (SELECT (partition, "offset") FROM owned) AS clicked
FROM counted WHERE shown = 1
"""
