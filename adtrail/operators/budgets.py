"""When each ad used up its budget of a day, and what was delivered after that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators.running import known_before
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.session import ensure_checkpoint_dir, sized_broadcast

DAILY_BUDGET = 10.0
#: Sums this close to the budget have used it up, so that rounding in the last digits never decides.
TOLERANCE = 1e-6


def exhausted_budgets(impressions: DataFrame, budget: float = DAILY_BUDGET) -> DataFrame:
    """One row per ad and UTC day of receipt on which the ad's costs reached ``budget``.

    ``impressions`` are accepted rows, each log position once. Costs add up in the order of the log; those that are not
    finite add nothing. A budget stays used up for the day, whatever negative costs follow.
    """
    ensure_checkpoint_dir(impressions.sparkSession)
    day = wire.utc_day(wire.timestamp_ms(F.col("timestamp"))).alias("day")
    cost = F.coalesce(wire.finite_or_null(F.col("advertiser_cost")), F.lit(0.0)).alias("cost")
    rows = impressions.select("ad_id", day, *ARRIVAL_ORDER, cost)

    earlier = known_before(rows.withColumnRenamed("cost", "earlier"), ["ad_id", "day"], sums=["earlier"])
    instant = Window.partitionBy("ad_id", "day", "timestamp").orderBy("partition", "offset")
    so_far = F.col("earlier") + F.sum("cost").over(instant.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spent = rows.join(earlier, ["ad_id", "day", "timestamp"]).withColumn("spend", so_far)
    reached = spent.where(F.col("spend") >= F.lit(budget - TOLERANCE)).groupBy("ad_id", "day").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "spend")).alias("reached")
    )

    after = F.struct(*ARRIVAL_ORDER) > F.struct(*(F.col(f"reached.{c}").alias(c) for c in ARRIVAL_ORDER))
    found = rows.join(sized_broadcast(reached.checkpoint()), ["ad_id", "day"]).groupBy("ad_id", "day").agg(
        F.first("reached").alias("reached"),
        F.count_if(after).alias("excess_impressions"),
        F.coalesce(F.sum(F.when(after, F.col("cost"))), F.lit(0.0)).alias("excess_cost"),
    )
    return found.select(
        "ad_id", "day", F.col("reached.timestamp").alias("exhausted_at"), F.col("reached.spend").alias("spend"),
        "excess_impressions", "excess_cost",
    )
