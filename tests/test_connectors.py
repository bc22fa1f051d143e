"""Connector option mapping and keyed-folder compaction."""

import datetime as dt

from adtrail.schemas import CLICKS, ENVELOPE, IMPRESSIONS
from adtrail.sinks import messages, wide_column
from adtrail.sinks.keyed_folder import KeyedFolder
from adtrail.sources import logs
from adtrail.streaming import ingest
from tests.helpers import START


def test_kafka_options():
    opts = logs.kafka_stream_options("broker:9092", "app-impressions", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "app-impressions"
    assert opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert messages.kafka_write_options("broker:9092")["kafka.acks"] == "all"


def test_wide_column_statements():
    assert wide_column.create_table_cql("ads", "clicks", CLICKS) == (
        "CREATE TABLE IF NOT EXISTS ads.clicks (request_id text, click_time bigint, PRIMARY KEY (request_id))"
    )
    assert "advertiser_cost double" in wide_column.create_table_cql("ads", "impressions", IMPRESSIONS)
    assert wide_column.write_options("ads", "clicks", "cass-1") == {
        "keyspace": "ads", "table": "clicks", "spark.cassandra.connection.host": "cass-1",
    }


def test_compaction_keeps_the_table(spark, tmp_path):
    rows = [(None, f"Req-{i % 3}\t{i}\n".encode(), CLICKS.topic, 0, i, START + dt.timedelta(seconds=i)) for i in range(9)]
    table = KeyedFolder(spark, str(tmp_path / "t"), CLICKS)
    ingest.ingest_batch(spark.createDataFrame(rows[:5], ENVELOPE), 0, table, "r")
    compacted = table.compact(str(tmp_path / "base"))
    assert sorted(compacted.read().collect()) == sorted(table.read().collect())
    later = spark.createDataFrame(rows[5:], ENVELOPE)
    ingest.ingest_batch(later, 1, table, "r")
    ingest.ingest_batch(later, 1, compacted, "r")
    assert sorted(compacted.read().collect()) == sorted(table.read().collect())
    assert compacted.read().count() == 3


def test_event_tables_in_the_catalog(spark, tmp_path):
    from adtrail.sinks import tables

    rows = [(None, f"Req-{i % 3}\t{i}\n".encode(), CLICKS.topic, 0, i, START + dt.timedelta(seconds=i)) for i in range(7)]
    clicks = KeyedFolder(spark, str(tmp_path / "clicks"), CLICKS)
    ingest.ingest_batch(spark.createDataFrame(rows, ENVELOPE), 0, clicks, "r")
    store = spark.createDataFrame([("Req-9", 1)], "request_id string, click_time long")
    store.write.parquet(str(tmp_path / "store"))
    based = KeyedFolder(spark, str(tmp_path / "imps"), CLICKS, base=str(tmp_path / "store"))
    ingest.ingest_batch(spark.createDataFrame(rows[:2], ENVELOPE), 0, based, "r")
    tables.create_event_tables(spark, "adtrail_test", clicks, based)
    got = {r[0]: r[1] for r in spark.sql("SELECT * FROM adtrail_test.clicks").collect()}
    assert got == {r[0]: r[1] for r in clicks.read().collect()} == {"Req-0": 6, "Req-1": 4, "Req-2": 5}
    got = {r[0]: r[1] for r in spark.sql("SELECT * FROM adtrail_test.impressions").collect()}
    assert got == {"Req-9": 1, "Req-0": 0, "Req-1": 1}
    assert spark.sql("SELECT count(*) FROM adtrail_test.clicks_quarantine").first()[0] == 0


def test_batch_sql_runs_on_each_micro_batch(spark, tmp_path, small):
    from pyspark.sql import functions as F

    from adtrail.streaming import batches

    source = logs.stream_folder_log(spark, small, logs.CLICK_LOG)
    sql = "SELECT partition, count(*) AS messages FROM click_batch GROUP BY partition"
    out = str(tmp_path / "out")
    q = batches.start_batch_sql(source, "click_batch", sql, batches.write_batch_output(out), str(tmp_path / "cp"),
                                trigger="available_now")
    ingest.run_to_completion(q)
    got = {r["partition"]: r["messages"] for r in spark.read.parquet(out).groupBy("partition").agg(F.sum("messages").alias("messages")).collect()}
    want = {r["partition"]: r["count"] for r in logs.read_log(spark, small, logs.CLICK_LOG).groupBy("partition").count().collect()}
    assert got == want
    assert not spark.catalog.tableExists("click_batch")


def test_broadcast_only_when_proven_small(spark):
    from adtrail.session import sized_broadcast

    dim = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "id long, title string")
    facts = spark.range(1000).withColumnRenamed("id", "id")

    def plan(d):
        return facts.join(d, "id", "left")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(sized_broadcast(dim))
    # too many rows, or too many bytes: no broadcast hint is added
    assert sized_broadcast(dim, max_rows=10) is dim
    assert sized_broadcast(dim, max_bytes=1000) is dim
