"""Messages that arrive late, twice, or with extreme times change no result. All messages are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adtrail.functions import wire
from adtrail.operators import asof, progress, records
from adtrail.plans import streams
from adtrail.schemas import CLICKS, ENVELOPE, IMPRESSIONS
from adtrail.sinks import tables
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import delivery, ingest
from tests.helpers import START


def click(request, time, offset, received):
    return (None, f"{request}\t{time}\n".encode(), CLICKS.topic, 0, offset, START + received)


def test_clicks_count_in_their_minute_however_late(spark, tmp_path):
    days = dt.timedelta(days=1)
    files = [[click("a", 0, 0, 3 * days)], [click("b", 1, 1, 3 * days), click("a", 0, 0, 3 * days)], [click("c", 2, 2, days)]]
    for i, rows in enumerate(files):
        path = tmp_path / "log" / f"{i}"
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(str(path))
        for part in path.glob("*.parquet"):
            os.utime(part, (1e9 - 1e8 * i, 1e9 - 1e8 * i))
    source = logs.stream_log(spark, str(tmp_path / "log" / "*"), max_files_per_trigger=1)
    row = streams.clicks_per_minute(spark, source).collect()
    assert [(r["clicks"], r["requests"]) for r in row] == [(3, 3)]


def test_minutes_and_days_beyond_the_year_9999_stay_apart(spark):
    times = [(253402300800000 + 60_000 * i,) for i in range(2)] + [(wire.MIN_TIMESTAMP_MS,), (wire.MAX_TIMESTAMP_MS,), (-(2**63),), (2**63 - 1,)]
    df = spark.createDataFrame(times, "t long")
    minutes = df.select(F.unix_millis(wire.utc_bucket_start(F.col("t"), wire.MS_PER_MINUTE)), F.unix_date(wire.utc_day(F.col("t"))))
    first = [tuple(r) for r in minutes.collect()]
    assert first[:2] == [(253402300800000, 2932897), (253402300860000, 2932897)]
    assert first[2] == (wire.MIN_TIMESTAMP_MS, -106751991) and first[3][1] == 106751991 and first[4:] == [(None, None)] * 2


@pytest.mark.parametrize("hot", [0, 1, 256])
def test_attribution_is_the_same_for_hot_and_other_keys(spark, hot):
    far = [0, 2**53 + 1, -(2**53) - 1, 2**62 - 3, 2**62 + 5, 2**63 - 1, -(2**63) + 10]
    clicks = spark.createDataFrame([("k", i, t) for i, t in enumerate(far)], "key string, id int, c long")
    shown = spark.createDataFrame([("k", t - d) for t in far for d in (1, 4, 2000) if t - d >= -(2**63)], "key string, t long")
    found = asof.asof_join(clicks, shown, "key", ["id"], "c", "t", 1000, ["t"], hot_key_rows=hot)
    assert {r["id"]: r["t"] for r in found.collect()} == {i: t - 1 for i, t in enumerate(far)}


def test_compaction_keeps_newer_clicks_and_the_quarantine(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path / "t"), CLICKS)
    second = dt.timedelta(seconds=1)
    ingest.ingest_batch(spark.createDataFrame([click("a", 5, 5, 5 * second), click("", 1, 6, 6 * second)], ENVELOPE), 0, table, "r")
    compacted = table.compact(str(tmp_path / "small"))
    older = spark.createDataFrame([click("a", 4, 4, 4 * second)], ENVELOPE)
    for each in (table, compacted):
        ingest.ingest_batch(older, 1, each, "r")
        assert [tuple(r) for r in each.read().collect()] == [("a", 5)]
        assert each.quarantined().count() == 1


def test_a_statement_sees_batches_written_since_the_last(spark, tmp_path):
    clicks, others = (KeyedFolder(spark, str(tmp_path / n), CLICKS) for n in ("clicks", "others"))
    tables.create_event_tables(spark, "late_batches", clicks, others)
    counts = [spark.sql("SELECT * FROM late_batches.clicks").count()]
    for i in range(2):
        ingest.ingest_batch(spark.createDataFrame([click(f"r{i}", i, i, dt.timedelta(0))], ENVELOPE), i, clicks, "r")
        counts.append(spark.sql("SELECT * FROM late_batches.clicks").count())
    assert counts == [0, 1, 2]


def test_kafka_gets_an_offset_for_every_partition(spark):
    points = spark.createDataFrame([("t", 1, 30)], "topic string, partition int, resume_offset long")
    assert progress.kafka_starting_offsets(points, {"t": 3}) == '{"t": {"0": -2, "1": 30, "2": -2}}'


def test_reports_carry_no_titles_through_the_shuffle(spark, small):
    from adtrail.plans import reports

    plan = reports.spend_by_app(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    reduced = [line for line in plan.splitlines() if "max_by" in line]
    assert reduced and all("advertiser_cost" in line and "title" not in line for line in reduced)


def test_event_table_statement_and_small_reports(spark, small):
    from adtrail.plans import reports

    both = streams.query_event_tables(spark, small)
    assert both.count() == streams.ingest_impressions(spark, small).select("request_id").union(streams.ingest_clicks(spark, small).select("request_id")).distinct().count()
    matched = streams.stream_click_attribution(spark, small).where("impression_time is not null").count()
    assert streams.attributed_clicks_by_ad(spark, small).agg(F.sum("clicks")).first()[0] == matched
    apps = reports.app_request_concentration(spark, small).toPandas()
    assert (apps["top_impressions"] <= apps["impressions"]).all() and (apps["share"] * apps["impressions"] - apps["top_impressions"]).abs().max() < 1e-9


def shown(ad, title, cost, offset, received):
    value = f"Req-{offset}\t{ad}\t{title}\t{cost}\tApp-1\tx\t1\n".encode()
    return (None, value, IMPRESSIONS.topic, 0, offset, START + dt.timedelta(hours=received))


def landed(spark, root, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(str(root / f"{i}"))
        for part in (root / f"{i}").glob("*.parquet"):
            os.utime(part, (1e9 + 1e6 * i, 1e9 + 1e6 * i))
    return logs.stream_log(spark, str(root / "*"), max_files_per_trigger=1)


DELIVERIES = [
    [shown("a", "new", 1.0, 5, 5), shown("b", "b", "NaN", 6, 6)],
    [shown("a", "new", 1.0, 5, 5), shown("a", "old", 2.0, 1, 1)],
    [shown("", "none", 4.0, 7, 7)],
]
DELIVERED = {("a", "new", 2, 3.0), ("b", "b", 1, 0.0), ("", "none", 1, 4.0)}


def status_rows(status):
    return {(r["ad_id"], r["ad_title"], r["impressions"], r["total_cost"]) for r in status.collect()}


def test_delivery_status_counts_late_and_repeated_messages_once(spark, tmp_path):
    status = streams.ad_delivery(spark, landed(spark, tmp_path / "log", DELIVERIES))
    assert status_rows(status) == DELIVERED


def test_a_batch_written_before_a_crash_is_replayed_without_effect(spark, tmp_path):
    accepted = records.parse_messages(landed(spark, tmp_path / "log", DELIVERIES), IMPRESSIONS)
    table, checkpoint = str(tmp_path / "table"), tmp_path / "checkpoint"

    def run():
        ingest.run_to_completion(delivery.start_ad_delivery(accepted, table, str(checkpoint), "available_now"))

    run()
    # as if the job had stopped after the last batch's outputs, before its commit
    for commit in (checkpoint / "commits").glob("*2*"):
        commit.unlink()
    run()
    assert status_rows(delivery.read_status(spark, table)) == DELIVERED


def test_a_request_with_many_clicks_and_few_impressions(spark):
    clicks = spark.range(2000).selectExpr("'k' AS key", "id", "id * 10 AS c")
    impressions = spark.createDataFrame([("k", 5), ("k", 10_000)], "key string, t long")
    found = asof.asof_join(clicks, impressions, "key", ["id"], "c", "t", 1000, ["t"], hot_key_rows=100).collect()
    want = {i: max((t for t in (5, 10_000) if i * 10 - 1000 <= t <= i * 10), default=None) for i in range(2000)}
    assert {r["id"]: r["t"] for r in found} == want
