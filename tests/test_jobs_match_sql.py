"""Each job against a DuckDB statement of what it returns, over the same tables.

Runs on the 0.01 scale folder and on the small folder of odd rows (nulls,
repeated rows, repeated keys) when it is present.
"""

import pytest

from adtrail.plans import catalog, ingest, live, logs, model, publish, recovery, reports, spending, streams, wire_sql
from tests.oracle import duck, frames_equal

CASES = {
    "parse_impressions": (ingest.parse_impressions, wire_sql.PARSE_IMPRESSIONS_SQL),
    "parse_clicks": (ingest.parse_clicks, wire_sql.PARSE_CLICKS_SQL),
    "audit_impression_messages": (ingest.audit_impression_messages, wire_sql.AUDIT_IMPRESSIONS_SQL),
    "audit_click_messages": (ingest.audit_click_messages, wire_sql.AUDIT_CLICKS_SQL),
    "audit_status_counts": (ingest.audit_status_counts, ingest.AUDIT_STATUS_COUNTS_SQL),
    "split_message_fields": (ingest.split_message_fields, ingest.SPLIT_MESSAGE_FIELDS_SQL),
    "current_impressions": (ingest.current_impressions, wire_sql.CURRENT_IMPRESSIONS_SQL),
    "current_clicks": (ingest.current_clicks, wire_sql.CURRENT_CLICKS_SQL),
    "upsert_impression_store": (ingest.upsert_impression_store, ingest.UPSERTED_IMPRESSION_STORE_SQL),
    "upsert_click_store": (ingest.upsert_click_store, ingest.UPSERTED_CLICK_STORE_SQL),
    "impression_store_changes": (ingest.impression_store_changes, ingest.IMPRESSION_STORE_CHANGES_SQL),
    "click_store_changes": (ingest.click_store_changes, ingest.CLICK_STORE_CHANGES_SQL),
    "resume_impression_batch": (ingest.resume_impression_ingest_batch, ingest.RESUMED_IMPRESSION_STORE_SQL),
    "resume_click_batch": (ingest.resume_click_ingest_batch, ingest.RESUMED_CLICK_STORE_SQL),
    "partition_backlog": (ingest.partition_backlog, logs.PARTITION_BACKLOG_SQL),
    "load_title_catalogs": (catalog.load_title_catalogs, catalog.TITLE_CATALOGS_SQL),
    "enrich_ad_titles": (catalog.enrich_ad_titles, catalog.ENRICHED_AD_TITLES_SQL),
    "enrich_app_titles": (catalog.enrich_app_titles, catalog.ENRICHED_APP_TITLES_SQL),
    "enrich_impressions": (catalog.enrich_impressions, catalog.ENRICHED_IMPRESSIONS_SQL),
    "stale_ad_titles": (catalog.stale_ad_titles, catalog.STALE_AD_TITLES_SQL),
    "impressions_without_catalog_title_by_day": (
        catalog.impressions_without_catalog_title_by_day, catalog.IMPRESSIONS_WITHOUT_CATALOG_TITLE_BY_DAY_SQL
    ),
    "unknown_catalog_ids": (catalog.unknown_catalog_ids, catalog.UNKNOWN_CATALOG_IDS_SQL),
    "spend_by_app": (reports.spend_by_app, reports.SPEND_BY_APP_SQL),
    "spend_by_ad": (reports.spend_by_ad, reports.SPEND_BY_AD_SQL),
    "ctr_by_ad": (reports.ctr_by_ad, reports.CTR_BY_AD_SQL),
    "ctr_by_app": (reports.ctr_by_app, reports.CTR_BY_APP_SQL),
    "daily_app_report": (reports.daily_app_report, reports.DAILY_APP_REPORT_SQL),
    "cumulative_daily_spend_by_app": (reports.cumulative_daily_spend_by_app, reports.CUMULATIVE_DAILY_SPEND_SQL),
    "top_ads_per_app": (reports.top_ads_per_app, reports.TOP_ADS_PER_APP_SQL),
    "top_requests_by_messages": (reports.top_requests_by_messages, reports.TOP_REQUESTS_BY_MESSAGES_SQL),
    "attributed_clicks": (reports.attributed_clicks, reports.ATTRIBUTED_CLICKS_SQL),
    "click_delay_stats_by_app": (reports.click_delay_stats_by_app, reports.CLICK_DELAY_STATS_SQL),
    "orphan_clicks": (reports.orphan_clicks, reports.ORPHAN_CLICKS_SQL),
    "spend_rollup_app_ad": (reports.spend_rollup_app_ad, reports.SPEND_ROLLUP_SQL),
    "duplicate_deliveries": (logs.duplicate_deliveries, logs.DUPLICATE_DELIVERIES_SQL),
    "offset_gaps": (logs.offset_gaps, logs.OFFSET_GAPS_SQL),
    "hourly_topic_volume": (logs.hourly_topic_volume, logs.HOURLY_TOPIC_VOLUME_SQL),
    "late_arrivals": (logs.late_arrivals, logs.LATE_ARRIVALS_SQL),
    "rejected_messages_by_hour": (logs.rejected_messages_by_hour, logs.REJECTED_MESSAGES_BY_HOUR_SQL),
    "invalid_cost_impressions": (logs.invalid_cost_impressions, logs.INVALID_COST_IMPRESSIONS_SQL),
    "clicks_per_request": (logs.clicks_per_request, logs.CLICKS_PER_REQUEST_SQL),
    "recent_live_impressions": (live.recent_live_impressions, logs.RECENT_IMPRESSIONS_SQL),
    "ingestion_audit": (live.ingestion_audit, live.INGESTION_AUDIT_SQL),
    "merge_bucketed_impressions": (live.merge_bucketed_impressions, ingest.UPSERTED_IMPRESSION_STORE_SQL),
    "recent_impressions": (logs.recent_impressions, logs.RECENT_IMPRESSIONS_SQL),
    "impression_request_history": (logs.impression_request_history, logs.IMPRESSION_REQUEST_HISTORY_SQL),
    "order_sensitive_requests": (logs.order_sensitive_requests, logs.ORDER_SENSITIVE_REQUESTS_SQL),
    "batch_app_spend": (logs.batch_app_spend, logs.BATCH_APP_SPEND_SQL),
    "batch_audit_counts": (logs.batch_audit_counts, logs.BATCH_AUDIT_COUNTS_SQL),
    "ingest_impressions": (streams.ingest_impressions, wire_sql.CURRENT_IMPRESSIONS_SQL),
    "ingest_clicks": (streams.ingest_clicks, wire_sql.CURRENT_CLICKS_SQL),
    "compact_impression_table": (streams.compact_impression_table, wire_sql.CURRENT_IMPRESSIONS_SQL),
    "resume_impression_ingest": (streams.resume_impression_ingest, ingest.RESUMED_IMPRESSION_STORE_SQL),
    "resume_click_ingest": (streams.resume_click_ingest, ingest.RESUMED_CLICK_STORE_SQL),
    "stream_impressions_per_minute": (streams.stream_impressions_per_minute, streams.IMPRESSIONS_PER_MINUTE_SQL),
    "stream_clicks_per_minute": (streams.stream_clicks_per_minute, streams.CLICKS_PER_MINUTE_SQL),
    "stream_ad_delivery": (streams.stream_ad_delivery, streams.AD_DELIVERY_SQL),
    "archive_message_logs": (streams.archive_message_logs, streams.ARCHIVED_MESSAGES_SQL),
    "relay_corrected_impressions": (publish.relay_corrected_impressions, publish.RELAYED_IMPRESSIONS_SQL),
    "daily_report_restatements": (reports.daily_report_restatements, reports.DAILY_REPORT_RESTATEMENTS_SQL),
    "lost_requests": (logs.lost_requests, logs.LOST_REQUESTS_SQL),
    "stream_click_attribution": (streams.stream_click_attribution, streams.CLICK_ATTRIBUTION_SQL),
    "stream_billable_clicks": (spending.stream_billable_clicks, spending.BILLABLE_CLICKS_SQL),
    "stream_ad_budgets": (spending.stream_ad_budgets, spending.AD_BUDGETS_SQL),
    "build_click_training_set": (model.build_click_training_set, model.CLICK_TRAINING_SET_SQL),
    "restart_without_checkpoint": (recovery.restart_without_checkpoint, recovery.RESTARTED_EVENTS_SQL),
    "recover_rejected_impressions": (recovery.recover_rejected_impressions, recovery.RECOVERED_IMPRESSIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        path = data_root.parent / request.param
    if not path.exists():
        pytest.skip(f"{request.param} folder not present")
    return str(path)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = con.execute(sql).df()
    problem = frames_equal(got, want)
    assert problem is None, f"{name}: {problem}"
