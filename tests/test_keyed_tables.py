"""Newest write wins, idempotent batch writes, restarts and checkpoint resets."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from adtrail.operators import keyed, progress, records
from adtrail.schemas import CLICKS, ENVELOPE
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import ingest
from tests.helpers import START


def clicks(spark, rows):
    """rows: (offset, request_id, click_time) on partition 0, one second apart."""
    data = [
        (None, f"{rid}\t{t}\n".encode(), CLICKS.topic, 0, off, START + dt.timedelta(seconds=off))
        for off, rid, t in rows
    ]
    return spark.createDataFrame(data, ENVELOPE)


def table_of(folder):
    return {r["request_id"]: r["click_time"] for r in folder.read().collect()}


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_batches_replay_and_reset(spark, work):
    table = KeyedFolder(spark, f"{work}/table", CLICKS)
    b0 = clicks(spark, [(0, "Req-1", 300), (1, "Req-2", 400), (2, "Req-1", 200)])
    ingest.ingest_batch(b0, 0, table, "run-a")
    assert table_of(table) == {"Req-1": 200, "Req-2": 400}

    b1 = clicks(spark, [(3, "Req-2", 100), (4, "Req-3", 500)])
    ingest.ingest_batch(b1, 1, table, "run-a")
    assert table_of(table) == {"Req-1": 200, "Req-2": 100, "Req-3": 500}

    # replayed after a crash between write and commit
    ingest.ingest_batch(b1, 1, table, "run-a")
    assert table_of(table) == {"Req-1": 200, "Req-2": 100, "Req-3": 500}
    assert table.accepted_rows().count() == 5

    # only malformed messages
    bad = spark.createDataFrame(
        [(None, b"Req-9\t\n", CLICKS.topic, 0, 5, START + dt.timedelta(seconds=5))], ENVELOPE
    )
    ingest.ingest_batch(bad, 2, table, "run-a")
    assert table_of(table) == {"Req-1": 200, "Req-2": 100, "Req-3": 500}
    assert [r["status"] for r in table.quarantined().collect()] == ["bad_arity"]

    # checkpoint reset: batch ids restart at 0 in a new run, old keys survive
    ingest.ingest_batch(clicks(spark, [(6, "Req-3", 50)]), 0, table, "run-b")
    assert table_of(table) == {"Req-1": 200, "Req-2": 100, "Req-3": 50}


def test_stream_result_independent_of_batches_and_restart(spark, work, medium):
    log = logs.read_log(spark, medium, logs.CLICK_LOG)
    expected = {r["request_id"]: r["click_time"] for r in keyed.current_records(records.parse_messages(log, CLICKS), CLICKS).collect()}

    # land the log as several files so the stream sees several micro-batches
    landed = f"{work}/landed"
    log.repartitionByRange(5, "partition", "offset").write.parquet(landed)
    table = KeyedFolder(spark, f"{work}/table", CLICKS)
    checkpoint = f"{work}/checkpoint"
    source = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 2).parquet(landed)
    q = ingest.start_ingest(source, table, checkpoint, trigger="available_now")
    ingest.run_to_completion(q)
    assert q.lastProgress is not None
    assert table_of(table) == expected

    # a restart from the same checkpoint finds nothing new and changes nothing
    q = ingest.start_ingest(source, table, checkpoint, trigger="available_now")
    ingest.run_to_completion(q)
    assert table_of(table) == expected
    runs = {r[0] for r in spark.read.option("recursiveFileLookup", "false").parquet(f"{work}/table/batches").select("run").distinct().collect()}
    assert len(runs) == 1


def test_upsert_keeps_store_rows_and_nulls(spark):
    store = spark.createDataFrame([("Req-1", None), ("Req-2", 5), ("req-1", 7)], "request_id string, click_time long")
    log = clicks(spark, [(0, "Req-1", 10), (1, "Req-3", 20), (2, "Req-3", 30)])
    merged = keyed.upsert(store, records.parse_messages(log, CLICKS), CLICKS)
    assert {r[0]: r[1] for r in merged.collect()} == {"Req-1": 10, "Req-2": 5, "req-1": 7, "Req-3": 30}
    twice = keyed.upsert(merged, records.parse_messages(log, CLICKS), CLICKS)
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_change_feed(spark):
    store = spark.createDataFrame([("A", None), ("B", 5), ("C", 7)], "request_id string, click_time long")
    log = clicks(spark, [(0, "A", 1), (1, "B", 5), (2, "D", 9)])
    feed = keyed.change_feed(store, records.parse_messages(log, CLICKS), CLICKS)
    got = {r["request_id"]: (r["change"], r["old"]["click_time"] if r["old"] else None, r["new"]["click_time"]) for r in feed.collect()}
    assert got == {"A": ("update", None, 1), "D": ("insert", None, 9)}


def test_resume_points(spark):
    prog = spark.createDataFrame(
        [(1, 0, "t", 0, 10, 20, True), (1, 1, "t", 0, 20, 30, True), (2, 0, "t", 0, 30, 35, False),
         (1, 0, "t", 1, 5, 9, False)],
        "run_id int, batch_id long, topic string, partition int, start_offset long, end_offset long, committed boolean",
    )
    pts = {(r["topic"], r["partition"]): r["resume_offset"] for r in progress.resume_points(prog).collect()}
    assert pts == {("t", 0): 30}
    assert progress.kafka_starting_offsets(progress.resume_points(prog)) == '{"t": {"0": 30}}'
    with pytest.raises(ValueError):
        progress.resume_points(prog.drop("committed"))


def test_quarantine_holds_every_rejected_message(spark, work, small):
    table = KeyedFolder(spark, f"{work}/table", CLICKS)
    source = logs.stream_folder_log(spark, small, logs.CLICK_LOG)
    ingest.run_to_completion(ingest.start_ingest(source, table, f"{work}/cp", trigger="available_now"))
    audit = records.audit_messages(logs.read_log(spark, small, logs.CLICK_LOG), CLICKS)
    assert table.quarantined().count() == audit.where(F.col("status") != "ok").count()
    assert table.accepted_rows().count() == audit.where(F.col("status") == "ok").count()


def test_named_ingest_is_not_started_twice(spark, work, small):
    table = KeyedFolder(spark, f"{work}/table", CLICKS)
    source = logs.stream_folder_log(spark, small, logs.CLICK_LOG)
    first = ingest.start_ingest(source, table, f"{work}/cp", trigger="10 seconds", query_name="clicks_ingest_test")
    try:
        second = ingest.start_ingest(source, table, f"{work}/cp", trigger="10 seconds", query_name="clicks_ingest_test")
        assert second.id == first.id
    finally:
        first.stop()


def test_store_merge_is_written_and_idempotent(spark, work, small):
    from adtrail.plans import ingest as jobs

    from adtrail.plans import inputs

    first = jobs.merge_log(spark, small, CLICKS, f"{work}/merged").read().collect()
    again = jobs.merge_log(spark, small, CLICKS, f"{work}/merged").read().collect()
    assert sorted(first) == sorted(again)
    in_memory = keyed.upsert(inputs.store(spark, small, CLICKS), inputs.accepted(spark, small, CLICKS), CLICKS)
    assert sorted(first) == sorted(in_memory.collect())


def test_fail_mode_stops_the_batch_before_writing(spark, work):
    table = KeyedFolder(spark, f"{work}/table", CLICKS)
    batch = clicks(spark, [(0, "Req-1", 1)]).unionByName(
        spark.createDataFrame([(None, b"Req-2\t1.5\n", CLICKS.topic, 0, 1, START)], ENVELOPE)
    )
    with pytest.raises(Exception, match="rejected click message"):
        ingest.ingest_batch(batch, 0, table, "run", on_error="fail")
    assert table.accepted_rows().count() == 0
    # a wrong field count alone does not stop it
    ok = clicks(spark, [(0, "Req-1", 1)]).unionByName(
        spark.createDataFrame([(None, b"Req-2\t\n", CLICKS.topic, 0, 1, START)], ENVELOPE)
    )
    ingest.ingest_batch(ok, 0, table, "run", on_error="fail")
    assert table_of(table) == {"Req-1": 1}
