"""Figures of micro-batches, the recent window over a live table, and merges into bucketed tables."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from adtrail.operators import keyed, records
from adtrail.schemas import CLICKS
from adtrail.sinks.bucketed import BucketedTable
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.streaming import ingest
from tests.helpers import START, make_log


def batch(spark, minute, payloads):
    """Click messages received one second apart from ``minute`` on."""
    log = make_log(spark, payloads, CLICKS.topic, first_offset=minute * 100)
    return log.withColumn("timestamp", F.col("timestamp") + F.expr(f"INTERVAL {minute} MINUTES"))


def figures(table):
    return {r["batch"]: (r["messages"], r["ok"], r["bad_arity"], r["bad_number"], r["empty_key"]) for r in table.batch_log.read().collect()}


def test_each_write_counts_its_messages(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), CLICKS)
    mixed = batch(spark, 0, ["Req-1\t1", "Req-2", "Req-3\tx", "\t5", None])
    ingest.ingest_batch(mixed, 0, table, "r")
    ingest.ingest_batch(mixed, 0, table, "r")
    ingest.ingest_batch(mixed.limit(0), 1, table, "r")
    assert figures(table) == {0: (5, 1, 2, 1, 1), 1: (0, 0, 0, 0, 0)}


def test_recent_rows_come_from_the_matching_folders_only(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path), CLICKS)
    window = dt.timedelta(minutes=5)
    assert table.recent(window).count() == 0
    for n, minute in enumerate((0, 10, 14)):
        ingest.ingest_batch(batch(spark, minute, [f"Req-{n}\t1", f"Req-{n}\t2"]), n, table, "r")
    found = table.recent(window)
    assert {"batch=1", "batch=2"} == {f.split("/")[-2] for f in found.inputFiles()}
    # the newest message came at 14:01, so 10:00 is still within five minutes and 9:01 would not be
    assert sorted(r["request_id"] for r in found.collect()) == ["Req-1", "Req-1", "Req-2", "Req-2"]
    # the window's start is excluded, its end included
    edge = table.recent(window, START + dt.timedelta(minutes=15))
    assert sorted(r["request_id"] for r in edge.collect()) == ["Req-1", "Req-2", "Req-2"]
    assert table.recent(window, START + dt.timedelta(hours=1)).count() == 0


def parsed(spark, minute, payloads):
    return records.parse_messages(batch(spark, minute, payloads), CLICKS)


def test_merges_into_buckets_shuffle_only_new_messages(spark):
    table = BucketedTable(spark, f"clicks_{uuid.uuid4().hex}", CLICKS, buckets=4)
    store = spark.createDataFrame([("Req-1", None), ("Req-2", 5), ("req-1", 7)], "request_id string, click_time long")
    table.create(store)
    early, late = parsed(spark, 1, ["Req-1\t10", "Req-3\t20", "Req-3\t30"]), parsed(spark, 2, ["Req-3\t1", "Req-4\t2"])
    # the later messages are merged first, and all of them twice
    for messages in (late, early, late, early):
        table.merge(messages)
    expected = keyed.upsert(store, early.unionByName(late), CLICKS)
    assert sorted(table.read().collect()) == sorted(expected.collect())

    plan = table.merged(parsed(spark, 3, ["Req-5\t1"]))._jdf.queryExecution().executedPlan().toString().splitlines()
    join, scan = (next(n for n, line in enumerate(plan) if word in line) for word in ("SortMergeJoin", "FileScan parquet"))
    assert "Bucketed: true" in plan[scan]
    assert not [line for line in plan[join : scan + 1] if "Exchange" in line]
