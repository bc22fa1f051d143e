"""Restarts without a checkpoint, repaired messages, billing and running totals on small rows. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators import billing, examples, repair, running, skew
from adtrail.schemas import ENVELOPE, IMPRESSIONS
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import ingest, restart, seen
from tests.helpers import START, envelope_rows
from tests.test_streams_after_crashes import replay_last_batch

GOOD = "Req-{i}\tAd-1\ttitle\t0.5\tApp-3\tapp\t{i}\n"


def land(spark, path, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def test_restarts_without_checkpoint_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 4)
    log, table = str(tmp_path / "log"), KeyedFolder(spark, str(tmp_path / "table"), IMPRESSIONS)
    rows = envelope_rows([GOOD.format(i=i) if i != 2 else "broken" for i in range(20)], IMPRESSIONS.topic)

    def run(checkpoint, start=restart.start_restart):
        source = logs.stream_log(spark, log, max_files_per_trigger=1)
        ingest.run_to_completion(start(source, table, str(tmp_path / checkpoint), "available_now"))

    land(spark, log, rows[:3] + rows[5:9])
    run("first", lambda source, *rest: ingest.start_ingest(source, *rest))
    land(spark, log, rows[3:5] + rows[9:12])
    land(spark, log, rows[12:16])
    run("second")
    replay_last_batch(str(tmp_path / "second"))
    run("second")  # a replayed batch comes out whole
    land(spark, log, rows[14:])
    run("third")
    written = [r["offset"] for r in table.written_positions().collect()]
    assert sorted(set(written)) == list(range(20))
    assert len(written) == len(set(written))
    assert table.accepted_rows().count() == 19 and table.quarantined().count() == 1
    assert table.written_positions().select("run").distinct().count() == 3


CUTS = {
    "Req-1\tAd-1\ta\tb\t0.5\tApp-3\tc\t7": ("a\tb", "c", 7),
    "Req-1\tAd-1\ta\t0.5\tApp-3\tc\td\t\t7\r\n": ("a", "c\td\t", 7),
    "Req-1\tAd-1\ta\t0.5\tApp-3\tc\t7\textra": ("a", "c", 7),
    "Req-1\tAd-1\ta\t0.5\tApp-3\tc\t7\t8": None,  # either number may be the time
    "Req-1\tAd-1\ta\t0.5\tApp-3\t1.0\tApp-4\tc\t7": None,  # either id may be the app's
    "Req-1\tAd-1\ta\t0.5\tApp-3\t1.0\tApp-4\t7": ("a", "1.0\tApp-4", 7),  # no title is left for the second id
    "\tAd-1\ta\tb\t0.5\tApp-3\tc\t7": None,
    "Req-1\tAd-1\ta\t0,5\tApp-3\tc\t7": None,
    "Req-1\tAd-1\ta\t0.5\tApp-٣\tc\t7\tx": None,
    "Req-1\tAd-1\ta\t0.5\tApp-3\tc\t7\r\r": None,
    "\t\t": None,
    "": None,
    None: None,
    "Req-1\tAd-1" + "\tx" * 5000 + "\t0.5\tApp-3\tc\t7": ("\t".join("x" * 5000), "c", 7),
}


def test_only_messages_with_one_reading_are_recovered(spark):
    rows = spark.createDataFrame(list(enumerate(CUTS)), "n int, payload string")
    found = rows.withColumn("r", repair.only_reading(F.col("payload"))).orderBy("n").collect()
    got = [(r["r"]["ad_title"], r["r"]["app_title"], r["r"]["impression_time"]) if r["r"] else None for r in found]
    assert got == list(CUTS.values())


def test_totals_count_strictly_earlier_events_only(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_MICROS", 5_000_000)
    rng = random.Random(3)
    events = [(rng.choice("aab"), START + dt.timedelta(seconds=rng.randrange(-20, 20)), rng.randrange(5)) for _ in range(200)]
    rows = spark.createDataFrame(events, "k string, timestamp timestamp, n int").withColumn("top", F.struct("n"))
    got = {(r["k"], r["s"]): (r["n"], r["top"] and r["top"]["n"]) for r in running.known_before(rows, ["k"], ["n"], ["top"]).withColumn("s", F.unix_seconds("timestamp")).collect()}
    want = {}
    for key, time, _ in events:
        before = [n for k, t, n in events if k == key and t < time]
        want[key, int(time.timestamp())] = (sum(before), max(before, default=None))
    assert got == want


def test_rows_keep_their_columns_beside_what_was_known(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_MICROS", 5_000_000)
    rng = random.Random(4)
    events = [(i, rng.choice("aab"), START + dt.timedelta(seconds=rng.randrange(-20, 20)), rng.randrange(5)) for i in range(200)]
    rows = spark.createDataFrame(events, "id int, k string, timestamp timestamp, n int").withColumn("top", F.struct("n"))
    found = running.with_known_before(rows, ["k"], ["n"], ["top"])
    assert found.columns == rows.columns
    want = {}
    for i, key, time, _ in events:
        before = [n for _, k, t, n in events if k == key and t < time]
        want[i] = (sum(before), max(before, default=None))
    assert {r["id"]: (r["n"], r["top"] and r["top"]["n"]) for r in found.collect()} == want


@pytest.mark.parametrize("crowded", [0, 1_000_000])
def test_crowded_and_ordinary_keys_have_the_same_totals(spark, monkeypatch, crowded):
    monkeypatch.setattr(running, "BLOCK_MICROS", 5_000_000)
    monkeypatch.setattr(skew, "CROWDED", crowded)
    rng = random.Random(5)
    events = [(i, rng.choice(["a", "a", "b", None]), START + dt.timedelta(seconds=rng.randrange(-20, 20)), rng.randrange(5)) for i in range(200)]
    rows = spark.createDataFrame(events, "id int, k string, timestamp timestamp, n int")
    found = running.with_known_before(rows, ["k"], ["n"], {"top": F.col("id")}, following={"next": F.col("id")}, ties=["id"])
    assert found.columns == ["id", "k", "timestamp", "n", "top", "next"]

    def minute(time):
        return time.timestamp() // 5

    want = {}
    for i, key, time, _ in events:
        # rows without a key only know their own minute
        own = [e for e in events if e[1] == key and (key or minute(e[2]) == minute(time))]
        before = [e for e in own if e[2] < time]
        after = min(((t, j) for j, _, t, _ in own if (t, j) > (time, i)), default=(None, None))
        want[i] = sum(e[3] for e in before), max((e[0] for e in before), default=None), after[1]
    assert {r["id"]: (r["n"], r["top"], r["next"]) for r in found.collect()} == want


@pytest.mark.parametrize("crowded", [0, 1_000_000])
def test_training_examples_match_a_plain_count(spark, monkeypatch, crowded):
    monkeypatch.setattr(running, "BLOCK_MICROS", 5_000_000)
    monkeypatch.setattr(skew, "CROWDED", crowded)
    rng = random.Random(6)

    def at():
        return START + dt.timedelta(seconds=rng.randrange(30))

    shown = [(i % 2, i, at(), rng.choice("qqrst"), rng.choice(["x", "x", ""]), rng.choice("yz"), 0.5, 7) for i in range(60)]
    clicks = [(0, i, at(), rng.choice("qqrstu")) for i in range(25)]
    columns = "partition int, offset long, timestamp timestamp, request_id string"
    found = examples.click_examples(
        spark.createDataFrame(shown, columns + ", ad_id string, app_id string, advertiser_cost double, impression_time long"),
        spark.createDataFrame(clicks, columns),
    )
    owned = []
    for _, _, time, request in clicks:
        if earlier := [s for s in shown if s[3] == request and s[2] < time]:
            owned.append((time, max(earlier, key=lambda s: (s[2], s[0], s[1]))))
    want = {}
    for row in shown:
        views = [sum(s[k] == row[k] and s[2] < row[2] for s in shown) for k in (3, 4, 5)]
        want[row[1]] = *views, *(sum(s[k] == row[k] and time < row[2] for time, s in owned) for k in (4, 5)), any(s is row for _, s in owned)
    names = ["request_impressions", "ad_impressions", "app_impressions", "ad_clicks", "app_clicks", "clicked"]
    assert {r["offset"]: tuple(r[n] for n in names) for r in found.collect()} == want


def test_training_examples_are_shuffled_once_per_history(spark):
    shown = spark.createDataFrame(
        [(0, i, START + dt.timedelta(seconds=i), "Req-1", "Ad-1", "App-1", 0.5, 7) for i in range(3)],
        "partition int, offset long, timestamp timestamp, request_id string, ad_id string, app_id string, advertiser_cost double, impression_time long",
    )
    clicks = shown.where("offset = 1").select("partition", "offset", "timestamp", "request_id")
    found = examples.click_examples(shown, clicks)
    # by ad and by app; what else moves are totals and clicks
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(partition" not in plan
    assert plan.count("Exchange hashpartitioning") <= 12
    got = found.orderBy("offset").select("request_impressions", "ad_impressions", "app_impressions", "ad_clicks", "app_clicks", "clicked").collect()
    assert [tuple(r) for r in got] == [(0, 0, 0, 0, 0, True), (1, 1, 1, 0, 0, False), (2, 2, 2, 1, 1, False)]


def test_a_repeated_click_does_not_extend_the_interval(spark):
    clicks = [(0, 0, 100), (0, 1, 109), (0, 2, 110), (0, 3, 119), (0, 4, 110), (0, 5, 2**63 - 1), (0, 6, -(2**63))]
    rows = [(p, o, "Req-1", t, "Ad-1", t, START + dt.timedelta(seconds=o)) for p, o, t in clicks] + [(1, 0, "Req-1", 5, None, None, START)]
    schema = "click_partition int, click_offset long, request_id string, click_time long, ad_id string, impression_time long, timestamp timestamp"
    found = billing.click_verdicts(spark.createDataFrame(rows, schema), 10).collect()
    assert {(r["click_partition"], r["click_offset"]) for r in found if r["verdict"] == "billable"} == {(0, 0), (0, 2), (0, 5), (0, 6)}
    assert [r["click_partition"] for r in found if r["verdict"] == "unshown"] == [1] and len(found) == 8
    with pytest.raises(ValueError):
        billing.click_verdicts(spark.createDataFrame(rows, schema), 0)
