"""Custom operators against brute force on small generated rows, hot keys included."""

import random

from pyspark.sql import functions as F

from adtrail import session
from adtrail.operators import asof, history, ranges
from adtrail.operators import logs as log_ops


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    # key r0 is hot: it holds most impressions
    imps = [(("r0" if rng.random() < 0.6 else f"r{rng.randint(1, 5)}"), rng.randint(-300, 300), i) for i in range(600)]
    clicks = [(f"r{rng.randint(0, 7)}", rng.randint(-320, 320), j) for j in range(250)]
    lookback = 45
    right = spark.createDataFrame(imps, "request_id string, t long, seq long")
    left = spark.createDataFrame(clicks, "request_id string, c long, cid long")
    for base, hot_rows in ((2, 50), (5, 0), (16, 50), (16, 10_000)):
        out = asof.asof_join(
            left, right, "request_id", ["cid"], "c", "t", lookback, ["t", "seq"], ["seq"], base=base, hot_key_rows=hot_rows
        )
        got = {r["cid"]: (r["t"], r["seq"]) for r in out.collect()}
        assert len(got) == len(clicks)
        for key, c, cid in clicks:
            cands = [(t, s) for k, t, s in imps if k == key and c - lookback <= t <= c]
            assert got[cid] == (max(cands) if cands else (None, None)), (base, key, c)


def test_asof_join_deals_out_a_hot_key_that_lies_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(asof, "TASK_ROWS", 1_000)
    impressions = spark.range(0, 3_000, 1, 1).select(F.lit("hot").alias("key"), F.col("id").alias("t"))
    sizes = [r["count"] for r in asof._scattered(impressions, 3).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) < 1_000
    clicks = spark.createDataFrame([(i, "hot", 7 * i) for i in range(300)], "id long, key string, c long")
    found = asof.asof_join(clicks, impressions, "key", ["id"], "c", "t", 1_000, ["t"], hot_key_rows=100).collect()
    assert {r["id"]: r["t"] for r in found} == {i: 7 * i for i in range(300)}


def test_asof_join_never_gathers_a_hot_key_in_one_task(spark, monkeypatch):
    # too many keys to broadcast, and one that owns half of all right rows
    right = spark.range(0, 4000, 1, 8).selectExpr("if(id % 2 = 0, 'hot', concat('r', id)) AS k", "id AS t")
    left = spark.range(0, 4000, 1, 8).selectExpr("if(id % 100 = 0, 'hot', concat('r', id)) AS k", "id AS c")
    most, matches = [], asof._block_matches

    def watched(left, right, *rest):
        most.append(right.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return matches(left, right, *rest)

    monkeypatch.setattr(asof, "_block_matches", watched)
    monkeypatch.setattr(asof, "sized_broadcast", lambda df: session.sized_broadcast(df, max_rows=100))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = asof.asof_join(left, right, "k", ["c"], "c", "t", 50, ["t"]).where("t = c").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == 40 + 2000
    assert most == [250]


def test_asof_join_deals_more_rows_to_more_tasks(spark, monkeypatch):
    right = spark.range(0, 8000, 1, 8).selectExpr("concat('r', id % 4000) AS k", "id AS t")
    left = spark.range(0, 4000, 1, 8).selectExpr("concat('r', id) AS k", "id AS c")
    most, matches = [], asof._direct_matches

    def watched(left, right, *rest):
        most.append(right.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return matches(left, right, *rest)

    monkeypatch.setattr(asof, "_direct_matches", watched)
    monkeypatch.setattr(asof, "TASK_ROWS", 200)
    found = asof.asof_join(left, right, "k", ["c"], "c", "t", 50, ["t"]).where("t = c").count()
    assert found == 4000
    assert most[0] < 400


def test_offset_gaps_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for part in range(3):
        present = sorted(rng.sample(range(1000, 1400), 300))
        rows += [("t", part, o) for o in present]
        rows += [("t", part, present[5])]  # a repeated row
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted((r["partition"], r["gap_start"], r["gap_end"], r["missing"]) for r in log_ops.offset_gaps(df, block=16).collect())
    want = []
    for part in range(3):
        offs = sorted({o for t, p, o in rows if p == part})
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.append((part, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_versions_with_hot_key(spark):
    rng = random.Random(11)
    rows = [(("hot" if rng.random() < 0.5 else f"k{rng.randint(0, 30)}"), rng.randint(0, 10_000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "request_id string, ts long, offset long")
    out = history.number_versions(df, "request_id", ["ts", "offset"], partitions=7).collect()
    got = {(r["request_id"], r["ts"], r["offset"]): (r["version"], r["is_current"]) for r in out}
    by_key = {}
    for k, ts, off in rows:
        by_key.setdefault(k, []).append((ts, off))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for v, (ts, off) in enumerate(items, start=1):
            want[(k, ts, off)] = (v, v == len(items))
    assert got == want


def test_versions_of_ordinary_keys_take_one_shuffle(spark):
    rows = [(f"k{i % 900}" if i % 900 else None, i // 3, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "request_id string, ts long, offset long")
    out = history.number_versions(df, "request_id", ["ts", "offset"])
    got = {r["offset"]: (r["version"], r["is_current"]) for r in out.collect()}
    # rows without a key have no version
    assert got == {i: (i // 900 + 1, i + 900 >= 5000) for k, _, i in rows if k}
    ordinary = out._jdf.queryExecution().optimizedPlan().children().head()
    assert "Window" in ordinary.toString() and "Join" not in ordinary.toString()


def test_range_join_matches_brute_force(spark):
    rng = random.Random(5)
    ranges_rows = []
    for p in range(2):
        start = 0
        for b in range(40):
            length = rng.choice([0, 1, 3, 10, 50])
            ranges_rows.append((p, b, start, start + length))
            start += length
    # a second run whose ranges overlap the first
    ranges_rows += [(0, 100, 5, 60), (1, 101, 0, 2)]
    points = [(rng.randint(0, 1), rng.randint(0, 700)) for _ in range(500)]
    r = spark.createDataFrame(ranges_rows, "partition int, batch long, lo long, hi long")
    p = spark.createDataFrame(points, "partition int, offset long")
    out = ranges.range_join(p, r, ["partition"], "offset", "lo", "hi", bucket=8)
    got = sorted((row["partition"], row["offset"], row["batch"]) for row in out.collect())
    want = sorted((pp, o, b) for pp, o in points for rp, b, lo, hi in ranges_rows if rp == pp and lo <= o < hi)
    assert got == want
