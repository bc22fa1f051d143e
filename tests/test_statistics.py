"""Approximate answers within their stated bounds, and the model's held-out quality."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.plans import inputs, model, reports
from adtrail.schemas import CLICKS, IMPRESSIONS


def test_approx_distinct_requests_per_app(spark, medium):
    got = {r["app_id"]: r for r in reports.approx_distinct_requests_per_app(spark, medium).collect()}
    once = inputs.accepted_once(spark, medium, IMPRESSIONS, ["request_id", "app_id"])
    exact = once.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["app_id"]]
        assert g["impressions"] == r["n"]
        assert abs(g["distinct_requests"] - r["d"]) <= max(0.05 * r["d"], 2)


def test_approx_distinct_clicked_requests_per_hour(spark, medium):
    got = {r["hour_start"]: r for r in reports.approx_distinct_clicked_requests_per_hour(spark, medium).collect()}
    once = inputs.accepted_once(spark, medium, CLICKS, ["request_id", "click_time"])
    hour = wire.utc_bucket_start(F.col("click_time"), wire.MS_PER_HOUR).alias("h")
    exact = once.groupBy(hour).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["h"]]
        assert g["clicks"] == r["n"]
        assert abs(g["distinct_requests"] - r["d"]) <= max(0.05 * r["d"], 2)


def test_cost_quantiles_within_rank_bound(spark, medium):
    got = {r["app_id"]: r for r in reports.approx_cost_quantiles_per_app(spark, medium).collect()}
    once = inputs.accepted_once(spark, medium, IMPRESSIONS, ["app_id", "advertiser_cost"])
    costs = {}
    for r in once.where(wire.finite(F.col("advertiser_cost"))).collect():
        costs.setdefault(r["app_id"], []).append(r["advertiser_cost"])
    assert set(costs) == set(got)
    for app, values in costs.items():
        values.sort()
        n = len(values)
        assert got[app]["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got[app][name]]
            assert ok and min(abs(i - target) for i in ok) <= 0.01 * n + 1, (app, name)


def test_click_model_beats_the_bar_on_held_out_day(spark, medium, tmp_path):
    scored = model.click_probability_model(spark, medium, model_path=str(tmp_path / "model"))
    labels = model.labelled_examples(spark, medium).select("request_id", "label")
    joined = scored.join(labels, "request_id")
    assert joined.count() == scored.count() > 0
    assert scored.where((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_click", labelCol="label").evaluate(joined)
    assert auc >= 0.6
    assert (tmp_path / "model" / "metadata").exists()
