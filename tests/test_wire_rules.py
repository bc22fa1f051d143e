"""Wire rules on hand-built messages: newlines, splitting, counts, numbers, keys."""

import math

import pytest
from pyspark.sql import functions as F

from adtrail.functions.doubles import java_double_string
from adtrail.operators import records
from adtrail.schemas import CLICKS, IMPRESSIONS
from adtrail.sources import catalogs
from tests.helpers import make_log

# Made-up messages, some deliberately broken: (payload, status, parsed row or None)
CLICK_CASES = [
    ("Req-1\t100\n", "ok", ("Req-1", 100)),
    ("Req-1\t-5", "ok", ("Req-1", -5)),
    ("Req\n-1\t1\n00\n", "ok", ("Req-1", 100)),
    ("Req-1\t1\nReq-2\t2\n", "bad_arity", None),
    ("Req-1\t100\t\t\n", "ok", ("Req-1", 100)),
    ("Req-1\t\n", "bad_arity", None),
    ("Req-1\t\t100\n", "bad_arity", None),
    ("\t\t", "bad_arity", None),
    ("", "bad_arity", None),
    ("Req-1\tabc\tx\n", "bad_arity", None),
    (None, "bad_arity", None),
    ("Req-1\t100\r\n", "bad_number", None),
    ("Req-1\t 100\n", "bad_number", None),
    ("Req-1\t1.5\n", "bad_number", None),
    ("Req-1\t9223372036854775808\n", "bad_number", None),
    ("Req-1\t-9223372036854775808\n", "ok", ("Req-1", -9223372036854775808)),
    ("Req-1\t+7\n", "ok", ("Req-1", 7)),
    ("\t100\n", "empty_key", None),
    ("req-1\t١٢\n", "bad_number", None),
]

IMPRESSION_CASES = [
    ('Req-1\tAd-2\t"Tea", hot\t0.25\tApp-3\tCafé\t100\n', "ok",
     ("Req-1", "Ad-2", '"Tea", hot', 0.25, "App-3", "Café", 100)),
    ("Req-1\tAd-2\t\t 1.0E-4 \tApp-3\t\t100\n", "ok", ("Req-1", "Ad-2", "", 0.0001, "App-3", "", 100)),
    ("Req-1\tAd-2\tA\tB\t0.25\tApp-3\tMaps\t100\n", "bad_arity", None),
    ("Req-1\tAd-2\tTea\t\tApp-3\tMaps\t100\n", "bad_number", None),
    ("Req-1\tAd-2\tTea\t0,5\tApp-3\tMaps\t100\n", "bad_number", None),
    ("Req-1\tAd-2\tTea\t0.5d\tApp-3\tMaps\t100\n", "ok", ("Req-1", "Ad-2", "Tea", 0.5, "App-3", "Maps", 100)),
    ("Req-1\tAd-2\tTea\tNaN\tApp-3\tMaps\t100\n", "ok", ("Req-1", "Ad-2", "Tea", float("nan"), "App-3", "Maps", 100)),
    ("Req-1\tAd-2\tTea\t-Infinity\tApp-3\tMaps\t100\n", "ok",
     ("Req-1", "Ad-2", "Tea", float("-inf"), "App-3", "Maps", 100)),
    ("Req-1\tAd-2\tTea\tinf\tApp-3\tMaps\t100\n", "bad_number", None),
    ("Req-1\tAd-2\tTea\tnan\tApp-3\tMaps\t100\n", "bad_number", None),
    ("Req-1\tAd-2\tTea\t0x1p3\tApp-3\tMaps\t100\n", "ok", ("Req-1", "Ad-2", "Tea", 8.0, "App-3", "Maps", 100)),
    ("Req-1\tAd-2\tTea\t1e400\tApp-3\tMaps\t100\n", "ok",
     ("Req-1", "Ad-2", "Tea", float("inf"), "App-3", "Maps", 100)),
    ("Req-1\tAd-2\tTea\t0.25\tApp-3\tMaps\tn/a\n", "bad_number", None),
    ("\tAd-2\tTea\t0.25\tApp-3\tMaps\t100\n", "empty_key", None),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("spec,cases", [(CLICKS, CLICK_CASES), (IMPRESSIONS, IMPRESSION_CASES)])
def test_status_and_rows(spark, spec, cases):
    log = make_log(spark, [c[0] for c in cases], spec.topic)
    statuses = {r["offset"]: r["status"] for r in records.audit_messages(log, spec).collect()}
    parsed = {r["offset"]: tuple(r[c] for c in spec.columns) for r in records.parse_messages(log, spec).collect()}
    for offset, (payload, status, row) in enumerate(cases):
        assert statuses[offset] == status, repr(payload)
        if row is None:
            assert offset not in parsed, repr(payload)
        else:
            assert all(_same(a, b) for a, b in zip(parsed[offset], row)), (payload, parsed[offset])


def test_fail_mode_raises_on_bad_number(spark):
    log = make_log(spark, ["Req-1\t100\n", "Req-1\t1.5\n"], CLICKS.topic)
    with pytest.raises(Exception, match="rejected click message"):
        records.parse_messages(log, CLICKS, on_error="fail").collect()


def test_fail_mode_skips_wrong_field_count(spark):
    log = make_log(spark, ["Req-1\t100\n", "Req-1\t1.5\tx\n"], CLICKS.topic)
    assert records.parse_messages(log, CLICKS, on_error="fail").count() == 1


def test_split_message_fields(spark):
    payloads = ["R\t1\t\t", "\tR", "", "\t\t", None, "a\r\t b"]
    got = {r["offset"]: (r["fields"], r["n_fields"]) for r in records.split_message_fields(make_log(spark, payloads, "t")).collect()}
    assert got[0] == (["R", "1"], 2)
    assert got[1] == (["", "R"], 2)
    assert got[2] == ([""], 1)
    assert got[3] == ([], 0)
    assert got[4] == (None, None)
    assert got[5] == (["a\r", " b"], 2)


def test_catalog_lines(spark):
    files = spark.createDataFrame([("ads.csv", "a\r\nb\rc\n\nd,e\n"), ("applications.csv", "")], "name string, body string")
    rows = catalogs.load_catalogs(files).orderBy("kind", "idx").collect()
    assert [(r["kind"], r["idx"], r["id"], r["title"]) for r in rows] == [
        ("ad", 0, "Ad-0", "a"),
        ("ad", 1, "Ad-1", "b"),
        ("ad", 2, "Ad-2", "c"),
        ("ad", 3, "Ad-3", ""),
        ("ad", 4, "Ad-4", "d,e"),
    ]


def test_catalog_keeps_blank_last_line(spark):
    files = spark.createDataFrame([("applications.csv", "x\n\n")], "name string, body string")
    rows = catalogs.load_catalogs(files).orderBy("idx").collect()
    assert [(r["id"], r["title"]) for r in rows] == [("App-0", "x"), ("App-1", "")]


@pytest.mark.parametrize(
    "value,text",
    [
        (0.25, "0.25"), (1e-4, "1.0E-4"), (1.2e-4, "1.2E-4"), (1e7, "1.0E7"), (9999999.0, "9999999.0"),
        (0.001, "0.001"), (100.0, "100.0"), (2e23, "2.0E23"), (float("nan"), "NaN"), (float("inf"), "Infinity"),
        (float("-inf"), "-Infinity"), (-0.0, "-0.0"), (0.0, "0.0"), (12345678.0, "1.2345678E7"),
        (0.1 + 0.2, "0.30000000000000004"), (-3.5e-10, "-3.5E-10"),
    ],
)
def test_java_double_string(value, text):
    assert java_double_string(value) == text
    assert float(text.replace("E", "e").replace("Infinity", "inf")) == value or math.isnan(value)


def test_camel_case_fields_map_to_table_columns(spark):
    df = spark.createDataFrame([(5, "Req-1")], "clickTime long, requestId string")
    out = records.to_table_columns(df, CLICKS)
    assert out.columns == ["request_id", "click_time"]
    assert out.first() == ("Req-1", 5)
