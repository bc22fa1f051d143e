"""The physical plans have the shape the design relies on."""

import pytest

from adtrail.operators import records
from adtrail.plans import catalog, ingest, logs, reports
from adtrail.schemas import IMPRESSIONS
from adtrail.sources import logs as sources
from adtrail.streaming.ingest import batch_rows as ingest_batch_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_is_one_narrow_stage_without_python(spark, medium):
    scan = sources.read_table(spark, medium, sources.IMPRESSION_LOG)
    plan = plan_text(records.parse_messages(scan, IMPRESSIONS))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # the payload is split once per message, not once per field check
    assert plan.count("split(") == 1


@pytest.mark.parametrize("rows", [ingest_batch_rows, records.audit_messages])
def test_checked_messages_are_split_once(spark, medium, rows):
    checked = rows(sources.read_table(spark, medium, sources.IMPRESSION_LOG), IMPRESSIONS)
    assert plan_text(checked.where("status <> 'ok'")).count("split(") == 1


def test_reports_carry_no_titles_through_the_reduction(spark, medium):
    hashed = plan_text(reports.spend_by_app(spark, medium)).split("Exchange hashpartitioning")[0]
    assert "ad_title" not in hashed and "app_title" not in hashed


def test_parse_reads_only_needed_columns(spark, medium):
    plan = plan_text(ingest.parse_clicks(spark, medium))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in plan or (
        "key:" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_catalog_lookup_is_broadcast(spark, medium):
    plan = plan_text(catalog.enrich_impressions(spark, medium))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_recent_window_is_pushed_to_the_scan(spark, medium):
    plan = plan_text(logs.recent_impressions(spark, medium))
    assert "PushedFilters" in plan and "timestamp" in plan.split("PushedFilters")[1][:400]


def test_spread_only_shuffles_narrow_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert sources.spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert "RoundRobinPartitioning" in plan_text(sources.spread(narrow))
