"""Relay, archive and delivery status after replays and repeated rows; tables and exports after crashes. All rows are made up."""

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adtrail.operators import keyed, records
from adtrail.plans import inputs, publish, streams
from adtrail.schemas import CLICKS, ENVELOPE, IMPRESSIONS
from adtrail.sinks import exports
from adtrail.sinks.versions import BatchVersions, VersionedTable
from adtrail.sources import logs
from adtrail.streaming import archive, delivery, ingest, relay, seen
from tests.helpers import envelope_rows

CATALOG = [("ad", 0, "Ad-0", "Corrected"), ("ad", 1, "Ad-1", "has\ttab"), ("app", 3, "App-3", "")]


@pytest.fixture
def landed(spark, tmp_path):
    """Three files of impressions; the last repeats rows of the first, and holds a bad message."""
    payloads = [f"Req-{i}\tAd-{i % 3}\tcarried {i}\t0.50\tApp-3\tapp\t{1_793_577_600_000 + i}\n" for i in range(12)]
    rows = envelope_rows([*payloads, "broken"], IMPRESSIONS.topic, step_s=20_000)
    for n, part in enumerate((rows[:5], rows[5:9], [*rows[1:3], *rows[9:], rows[9]])):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    return str(tmp_path / "log")


def replay_last_batch(checkpoint):
    """As after a crash between writing a batch and committing it."""
    commits = Path(checkpoint) / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def twice(start, checkpoint):
    ingest.run_to_completion(start())
    replay_last_batch(checkpoint)
    ingest.run_to_completion(start())


def test_relay_sends_each_accepted_message_once(spark, landed, tmp_path):
    catalogs = spark.createDataFrame(CATALOG, "kind string, idx long, id string, title string")
    path, checkpoint = str(tmp_path / "relay"), str(tmp_path / "checkpoint")
    source = lambda: logs.stream_log(spark, landed, max_files_per_trigger=1)
    twice(lambda: relay.start_relay(source(), catalogs, "fixed", path, checkpoint, trigger="available_now"), checkpoint)
    found = {r["source_offset"]: r for r in relay.read_relayed(spark, path).collect()}
    assert relay.read_relayed(spark, path).count() == 12 and set(found) == set(range(12))
    titles = {i: "Corrected" if i % 3 == 0 else f"carried {i}" for i in found}
    assert {i: bytes(r["value"]).decode() for i, r in found.items()} == {
        i: f"Req-{i}\tAd-{i % 3}\t{titles[i]}\t0.50\tApp-3\t\t{1_793_577_600_000 + i}\n" for i in found
    }
    assert {(r["key"], r["topic"]) for r in found.values()} == {(None, "fixed")}


def test_archive_keeps_every_message_and_reads_one_day(spark, landed, tmp_path):
    path, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    source = lambda: logs.stream_log(spark, landed, max_files_per_trigger=1)
    twice(lambda: archive.start_archive(source(), path, checkpoint, "available_now"), checkpoint)
    everything = archive.read_archive(spark, path)
    want = spark.read.parquet(landed).distinct().select("partition", "offset", "timestamp", "key", "value")
    assert sorted(everything.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)
    day = dt.date(2026, 11, 3)
    one = archive.read_archive(spark, path, IMPRESSIONS.topic, day)
    assert 0 < one.count() == everything.where(F.col("day") == F.lit(day)).count() < 13
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day#", plan)


def test_delivery_status_counts_repeats_once_and_drops_old_versions(spark, landed, tmp_path):
    path, checkpoint = str(tmp_path / "status"), str(tmp_path / "checkpoint")
    for n in range(3):  # more files, so that there are more batches than versions kept
        spark.read.parquet(landed).limit(4).coalesce(1).write.mode("append").parquet(landed)
    source = lambda: records.parse_messages(logs.stream_log(spark, landed, max_files_per_trigger=1), IMPRESSIONS)
    twice(lambda: delivery.start_ad_delivery(source(), path, checkpoint, "available_now"), checkpoint)
    assert {r["ad_id"]: r["impressions"] for r in delivery.read_status(spark, path).collect()} == {f"Ad-{i}": 4 for i in range(3)}
    assert len(list(Path(path, "status").glob("batch=*"))) < 6


def test_seen_offsets_are_few_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 10)
    offsets = lambda *found: spark.createDataFrame([("t", p, o) for p, o in found], "topic string, partition int, offset long")
    known = seen.SeenOffsets(spark, str(tmp_path))
    known.add(offsets(*((0, o) for o in range(35)), (0, 40), (1, 7)), 0)
    known.add(offsets((0, 35), (0, 36), (0, 3), (1, 9)), 1)
    assert sorted(tuple(r)[1:] for r in BatchVersions(spark, str(tmp_path), seen.RANGES).read().collect()) == [(0, 0, 37), (0, 40, 41), (1, 7, 8), (1, 9, 10)]
    fresh = known.first_deliveries(offsets((0, 36), (0, 37), (0, 37), (1, 8), (2, 7)), 2)
    assert sorted((r["partition"], r["offset"]) for r in fresh.collect()) == [(0, 37), (1, 8), (2, 7)]


def test_a_new_version_is_seen_only_when_complete(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.replace(spark.range(3))
    reader = VersionedTable(spark, str(tmp_path / "table"))
    failing = table.read().select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        table.replace(failing)
    assert reader.latest() == 1 and reader.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert reader.latest() == 2 and reader.read().count() == 2 and reader.read(1).count() == 3


def test_exports_hold_changes_only(spark, small, tmp_path):
    store, accepted = inputs.store(spark, small, CLICKS), inputs.accepted(spark, small, CLICKS)
    table = VersionedTable(spark, str(tmp_path / "table"))
    exporter = exports.ChangeExporter(table, CLICKS, str(tmp_path / "out"))
    table.replace(store)
    first = spark.read.text(exporter.export(50))
    assert first.count() + spark.read.parquet(str(tmp_path / "out/changes-0-1-left-out")).count() == store.count()
    table.replace(keyed.upsert(table.read(), accepted, CLICKS))
    folder = exporter.export(50)
    changed = {r["request_id"] for r in keyed.change_feed(store, accepted, CLICKS).collect()}
    assert {r["value"].split("\t")[0] for r in spark.read.text(folder).collect()} <= changed
    assert spark.read.text(folder).count() + spark.read.parquet(f"{folder}-left-out").count() == len(changed)
    table.replace(table.read())
    assert spark.read.text(exporter.export(50)).isEmpty()


def test_statements_may_hold_braces(spark, small):
    found = streams.query_event_tables(spark, small, statement="SELECT '{}' AS braces, count(*) AS n FROM {namespace}.clicks").first()
    assert found["braces"] == "{}" and found["n"] == inputs.current_clicks(spark, small).count()


def test_changes_of_both_tables_are_exported(spark, small):
    lines = publish.export_table_changes(spark, small).groupBy("kind").count().collect()
    assert {r["kind"] for r in lines} == {"impressions", "clicks"}
