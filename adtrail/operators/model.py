"""Click probability of a request from its current impression.

A Spark ML pipeline: ad id, app id, UTC hour of day and day of week of
the payload time hashed into one sparse vector (no id dictionary is
collected, so any number of distinct ids works and unseen ids need no
special case), plus the finite cost and a flag for a non-finite one,
feeding a logistic regression. Training and scoring are
distributed; the fitted pipeline is saved so new impressions can be
scored later with :func:`load_model`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions import wire

FEATURE_INPUTS = ("ad_id", "app_id", "advertiser_cost", "impression_time")


def features(impressions: DataFrame) -> DataFrame:
    """Numeric feature columns from the allowed impression fields."""
    t = F.col("impression_time")
    cost = F.col("advertiser_cost")
    hour = F.pmod(wire.floor_ms(t, wire.MS_PER_HOUR) / F.lit(wire.MS_PER_HOUR), F.lit(24))
    day = F.pmod(wire.floor_ms(t, wire.MS_PER_DAY) / F.lit(wire.MS_PER_DAY) + F.lit(4), F.lit(7))
    return (
        impressions.withColumn("f_cost", F.coalesce(wire.finite_or_null(cost), F.lit(0.0)))
        .withColumn("f_cost_bad", F.when(wire.finite(cost), F.lit(0.0)).otherwise(F.lit(1.0)))
        .withColumn("f_hour", F.coalesce(hour, F.lit(0)).cast("string"))
        .withColumn("f_weekday", F.coalesce(day, F.lit(0)).cast("string"))
        .withColumn("f_ad", F.coalesce(F.col("ad_id"), F.lit("")))
        .withColumn("f_app", F.coalesce(F.col("app_id"), F.lit("")))
    )


# Width of the hashed categorical features.
HASHED_FEATURES = 1 << 14


def pipeline(reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    cats = ["f_ad", "f_app", "f_hour", "f_weekday"]
    hasher = FeatureHasher(inputCols=cats, categoricalCols=cats, outputCol="f_cats", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=["f_cats", "f_cost", "f_cost_bad"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, assembler, lr])


def fit(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on ``examples`` (impression fields and a 0/1 ``label``)."""
    return pipeline(reg_param).fit(features(examples))


def score(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Impressions with ``p_click``, the predicted chance of a click."""
    scored = model.transform(features(impressions))
    return scored.withColumn("p_click", vector_to_array(F.col("probability"))[1])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
