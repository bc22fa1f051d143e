"""Publishing and exporting keyed tables, checked against a plain Python encoder."""

import threading

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adtrail.functions.doubles import java_double_string
from adtrail.plans import publish
from adtrail.plans.inputs import LOG_OF, STORE_OF
from adtrail.schemas import CLICKS, IMPRESSIONS
from adtrail.sinks import exports, messages
from adtrail.sources import logs
from tests.helpers import make_log


def _python_line(row):
    fields = [row["request_id"], row["ad_id"], row["ad_title"], row["advertiser_cost"], row["app_id"],
              row["app_title"], row["impression_time"]]
    if any(f is None for f in fields):
        return None
    strings = [fields[i] for i in (0, 1, 2, 4, 5)]
    if any(c in s for s in strings for c in "\t\n\r"):
        return None
    fields[3] = java_double_string(fields[3])
    fields[6] = str(fields[6])
    return "\t".join(fields)


def test_impression_messages_match_python_encoder(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    store = pq.read_table(f"{folder}/impression_store.parquet").to_pylist()
    want = sorted(line + "\n" for line in map(_python_line, store) if line is not None)
    got = publish.publish_impression_messages(spark, folder).collect()
    assert all(r["key"] is None and r["topic"] == "app-impressions" for r in got)
    assert sorted(bytes(r["value"]).decode("utf-8") for r in got) == want
    # a publish to a named place leaves the same messages there, and the other rows in a report
    path = str(tmp_path / "topic")
    publish.publish_impression_messages(spark, folder, path=path)
    assert spark.read.parquet(path).count() == len(got)
    assert spark.read.parquet(f"{path}-left-out").count() == len(store) - len(got)
    reported = publish.unpublishable_rows(spark, folder, IMPRESSIONS).count()
    assert reported + len(got) == len(store)


def test_messages_of_made_up_rows(spark):
    # made-up rows: a tab in a title, a null cost and an odd cost
    rows = [("Req-1", "Ad-1", "a\tb", 0.5, "App-1", "x", 1), ("Req-2", "Ad-1", "t", None, "App-1", "x", 1),
            ("Req-3", "Ad-1", "t", 1.0e-5, "App-1", "", -7)]
    df = spark.createDataFrame(rows, IMPRESSIONS.table_schema)
    got = [bytes(r["value"]).decode() for r in messages.to_messages(df, IMPRESSIONS, "topic-x").collect()]
    assert got == ["Req-3\tAd-1\tt\t1.0E-5\tApp-1\t\t-7\n"]
    problems = {r["request_id"]: r["problem"] for r in messages.rejected_rows(df, IMPRESSIONS).collect()}
    assert problems == {"Req-1": "separator in ad_title", "Req-2": "null advertiser_cost"}


def test_export_files_hold_at_most_n_lines(spark, small, tmp_path):
    lines = publish.export_click_files(spark, small, max_lines=7, path=str(tmp_path / "clicks"))
    per_file = lines.groupBy(F.input_file_name()).count().collect()
    assert per_file and max(r["count"] for r in per_file) <= 7
    assert lines.count() == publish.publish_click_messages(spark, small).count()
    assert not list((tmp_path / "clicks").glob("_temporary*"))


def test_recent_impressions_window(spark, small):
    import datetime as dt

    from adtrail.operators import records
    from adtrail.plans import logs
    from adtrail.schemas import IMPRESSIONS
    from adtrail.sources import logs as sources

    log = sources.read_log(spark, small, sources.IMPRESSION_LOG)
    stamps = sorted({r[0] for r in log.select("timestamp").collect()})
    as_of = stamps[len(stamps) // 2].astimezone(dt.timezone.utc)
    retention = dt.timedelta(hours=2)
    got = sorted((r["partition"], r["offset"]) for r in logs.recent_impressions(spark, small, retention, as_of).collect())
    accepted = records.parse_messages(log, IMPRESSIONS).select("partition", "offset", "timestamp").distinct().collect()
    want = sorted(
        (r["partition"], r["offset"]) for r in accepted
        if as_of - retention < r["timestamp"].astimezone(dt.timezone.utc) <= as_of
    )
    assert got == want and got


def test_changes_of_both_tables_are_exported_at_the_same_time(spark, tmp_path, monkeypatch):
    shown, clicked = "Req-1\tAd-1\tTea\t0.5\tApp-1\tMaps\t7", "Req-1\t9"
    for spec, payload in ((IMPRESSIONS, shown), (CLICKS, clicked)):
        make_log(spark, [payload], spec.topic).write.parquet(logs.table_path(str(tmp_path), LOG_OF[spec.name]))
        spark.createDataFrame([], spec.table_schema).write.parquet(logs.table_path(str(tmp_path), STORE_OF[spec.name]))
    both, export = threading.Barrier(2, timeout=30), exports.ChangeExporter.export

    def meet(self, max_lines):
        both.wait()
        return export(self, max_lines)

    monkeypatch.setattr(exports.ChangeExporter, "export", meet)
    found = publish.export_table_changes(spark, str(tmp_path)).collect()
    assert sorted(found) == [("clicks", clicked), ("impressions", shown)]
