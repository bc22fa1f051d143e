"""Training examples of click prediction, with nothing in them that was not known at the time.

Every impression is an example. Its history counts only what was received
before it; a click that came later decides its label and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.running import with_known_before
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import ensure_checkpoint_dir


def click_examples(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Accepted impressions with the earlier impressions and clicks of their request, ad and app, and ``clicked``.

    A click belongs to the newest impression of its request that was received before it. Both inputs hold each log
    position once.
    """
    ensure_checkpoint_dir(impressions.sparkSession)
    # a click has no position here, so it comes before the impressions of its instant, which it can't belong to
    events = impressions.unionByName(clicks.select("request_id", "timestamp"), allowMissingColumns=True).checkpoint()
    shown = F.col("partition").isNotNull()
    requests = with_known_before(
        events,
        ["request_id"],
        sums={"request_impressions": shown.cast("int")},
        greatest={"owner": F.when(shown, F.struct(*ARRIVAL_ORDER, "ad_id", "app_id"))},
        following={"clicked": ~shown},
        ties=["partition", "offset"],
    )
    requests = requests.withColumn("owner", F.when(~shown & F.col("owner").isNotNull(), F.struct("owner.ad_id", "owner.app_id"))).checkpoint()
    owned = requests.where(F.col("owner").isNotNull())

    examples = requests.where(shown).drop("owner")
    for kind in ("ad", "app"):
        key = f"{kind}_id"
        clicks_of = owned.select(F.col(f"owner.{key}").alias(key), "timestamp")
        views = requests.where(shown).select(key, "timestamp", "partition")
        counts = {f"{kind}_impressions": shown.cast("int"), f"{kind}_clicks": (~shown).cast("int")}
        rows, events = (df.unionByName(clicks_of, allowMissingColumns=True) for df in (examples, views))
        examples = with_known_before(rows, [key], counts, events=events).where(shown)
    return examples.select(
        "partition", "offset", "request_id", "ad_id", "app_id", "advertiser_cost", "impression_time",
        "request_impressions", "ad_impressions", "app_impressions", "ad_clicks", "app_clicks",
        F.coalesce("clicked", F.lit(False)).alias("clicked"),
    )
