"""As-of join: match each event to the latest earlier event of the same key.

For every left row (a click at time ``c``) find, among right rows (the
impressions) of the same key with ``c - lookback <= t <= c``, the one
with the greatest ``(t, tie-break...)``; keep unmatched left rows.

Most keys have few right rows; they are joined on the key directly and
filtered to the window. Joining a hot key that way would pair a click
with every impression of its request, and one broken client can own a
large share of all impressions. For keys above a row threshold the time
axis is cut into aligned blocks of sizes ``base**k`` instead, and so it is
for keys with as many left rows:

* every right row belongs to exactly one block per level, and the best
  row of each (key, level, block) is a ``max_by`` aggregate, combined
  map-side, so hot keys shrink before the shuffle;
* a left row's window ``[c - lookback, c]`` is covered exactly by a
  bounded set of disjoint aligned blocks, at most ``2 * (base - 1)`` per
  level;
* an equi-join on (key, level, block) and a ``max_by`` per left row give
  the exact answer.

Work is linear in the input: each right row appears once per level and
each left row at most ``2 * (base - 1) * levels`` times, whatever the
skew. Block arithmetic stays within 64 bits for times up to 2**62;
clicks of hot keys beyond that are joined directly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.session import ensure_checkpoint_dir, sized_broadcast

DEFAULT_BASE = 16
SAFE_TIME = 1 << 62


def _levels(lookback: int, base: int) -> int:
    # the top level's blocks are the largest power of ``base`` below the window width
    width, k = lookback + 1, 0
    while base**k < width:
        k += 1
    return max(k, 1)


def _floor_div(x: Column, d: int) -> Column:
    return _floor_div_col(x, F.lit(d).cast("long"))


def _cover(lo: Column, hi: Column, base: int, levels: int) -> Column:
    """Array of ``struct(level, block)`` covering ``[lo, hi]`` exactly.

    Folds over the levels with ``aggregate``; the accumulator holds the
    still uncovered range ``[left, right)``, which is aligned to the
    current level's block size.
    """
    empty = F.array().cast("array<struct<level:int,block:bigint>>")
    init = F.struct(lo.alias("left"), (hi + F.lit(1)).alias("right"), empty.alias("parts"))

    def blocks(level: Column, a: Column, b: Column, size: Column) -> Column:
        first, stop = _floor_div_col(a, size), _floor_div_col(b, size)
        ids = F.when(stop > first, F.sequence(first, stop - F.lit(1))).otherwise(F.array().cast("array<bigint>"))
        return F.transform(ids, lambda blk: F.struct(level.cast("int").alias("level"), blk.alias("block")))

    def step(acc: Column, level: Column) -> Column:
        size = F.pow(F.lit(base), level).cast("long")
        nxt = size * F.lit(base)
        last = level == F.lit(levels - 1)
        left, right = acc["left"], acc["right"]
        new_left = F.when(last, right).otherwise(F.least(-_floor_div_col(-left, nxt) * nxt, right))
        new_right = F.when(last, new_left).otherwise(F.greatest(_floor_div_col(right, nxt) * nxt, new_left))
        parts = F.concat(acc["parts"], blocks(level, left, new_left, size), blocks(level, new_right, right, size))
        return F.struct(new_left.alias("left"), new_right.alias("right"), parts.alias("parts"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(levels - 1)), init, step)["parts"]


def _floor_div_col(x: Column, d: Column) -> Column:
    return F.call_function("div", x - F.pmod(x, d), d)


# Keys with at most this many rows on either side are joined directly; hotter
# keys go through the block decomposition.
HOT_KEY_ROWS = 256

# A task sorts about this many rows of the direct join's sides, or of hot keys' right rows at all levels, however large the input.
TASK_ROWS = 500_000


def _within(time: str, bound: int) -> Column:
    return F.col(time).between(1 - bound, bound - 1)


def _block_matches(left, right, key, left_id, left_time, right_time, lookback, rank, payload, base):
    """Best match per left row for hot keys, by aligned time blocks."""
    levels = _levels(lookback, base)
    per_level = _scattered(right, levels).where(_within(right_time, SAFE_TIME)).select(
        key,
        rank.alias("_rank"),
        payload.alias("_payload"),
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("level"), _floor_div(F.col(right_time), base**k).alias("block")) for k in range(levels)])
        ).alias("_at"),
    )
    best_in_block = per_level.groupBy(key, F.col("_at.level").alias("_level"), F.col("_at.block").alias("_block")).agg(
        F.max_by("_payload", "_rank").alias("_payload"), F.max("_rank").alias("_rank")
    )
    t = F.col(left_time)
    windows = left.where(_within(left_time, SAFE_TIME - lookback - 1)).select(
        *left_id, key, F.explode(_cover(t - F.lit(lookback), t, base, levels)).alias("_at")
    ).select(*left_id, key, F.col("_at.level").alias("_level"), F.col("_at.block").alias("_block"))
    return windows.join(best_in_block, [key, "_level", "_block"], "inner").select(*left_id, "_payload", "_rank")


def _direct_matches(left, right, key, left_id, left_time, right_time, lookback, rank, payload):
    """Best match per left row for keys with few right rows: join on the key, filter the window."""
    t, r = F.col(left_time), F.col(right_time)
    cands = right.select(key, r.alias("_t"), rank.alias("_rank"), payload.alias("_payload"))
    joined = left.select(*left_id, key, t.alias("_c")).join(cands, key, "inner")
    in_window = (F.col("_t") <= F.col("_c")) & (
        F.col("_t").cast("decimal(21,0)") >= F.col("_c").cast("decimal(21,0)") - F.lit(lookback)
    )
    return joined.where(in_window).select(*left_id, "_payload", "_rank")


def _dealt(sides: Sequence[DataFrame], key: str, rows: int) -> list[DataFrame]:
    """Both sides of a join on ``key``, over more tasks than the session's default where ``rows`` ask for them."""
    tasks = math.ceil(rows / TASK_ROWS)
    if tasks <= int(sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return list(sides)
    return [df.repartition(tasks, key) for df in sides]


def _scattered(hot: DataFrame, levels: int) -> DataFrame:
    """The hot keys' rows dealt out evenly where they are many: their log may hold them side by side, in one task's file."""
    tasks = math.ceil(hot.count() * levels / TASK_ROWS)
    if tasks <= 1:
        return hot
    return hot.repartition(max(tasks, int(hot.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *hot.columns)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: Sequence[str],
    left_time: str,
    right_time: str,
    lookback: int,
    right_values: Sequence[str],
    right_tiebreak: Sequence[str] = (),
    base: int = DEFAULT_BASE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """``left`` with ``right_values`` of its as-of match (nulls when none).

    ``left_id`` names columns unique per left row; every left row appears
    exactly once in the output. Keys with more than ``hot_key_rows`` rows on
    either side use the block decomposition; the rest join directly, so no
    left row ever meets more than ``hot_key_rows`` candidates. ``left`` and the
    hot keys are written to the checkpoint folder once. ``right`` is read anew
    for each step, best from files. Its hot rows are dealt out evenly, whatever
    their key, and each task reduces its own to the best of every block. The
    other rows are dealt by key. Both go to as many tasks as their number asks for.
    """
    left_id = list(left_id)
    rank = F.struct(F.col(right_time), *[F.col(c) for c in right_tiebreak])
    payload = F.struct(*[F.col(c) for c in right_values])

    ensure_checkpoint_dir(left.sparkSession)
    left = left.checkpoint()
    right = right.select(*dict.fromkeys([key, right_time, *right_tiebreak, *right_values]))
    crowded = [df.groupBy(key).count().where(F.col("count") > hot_key_rows).select(key) for df in (left, right)]
    hot = sized_broadcast(crowded[0].union(crowded[1]).distinct().checkpoint())
    ordinary = [df.join(hot, key, "left_anti") for df in (left, right)]
    direct = _direct_matches(
        *_dealt(ordinary, key, max(left.count(), right.count())),
        key, left_id, left_time, right_time, lookback, rank, payload,
    )
    blocks = _block_matches(
        left.join(hot, key, "left_semi"), right.join(hot, key, "left_semi"),
        key, left_id, left_time, right_time, lookback, rank, payload, base,
    )
    far = SAFE_TIME - lookback - 1
    extreme = _direct_matches(
        left.join(hot, key, "left_semi").where(~_within(left_time, far)),
        right.join(hot, key, "left_semi").where(~_within(right_time, far - lookback)),
        key, left_id, left_time, right_time, lookback, rank, payload,
    )
    matched = direct.unionByName(blocks).unionByName(extreme).groupBy(*left_id).agg(F.max_by("_payload", "_rank").alias("_payload"))
    out = left.join(matched, left_id, "left")
    return out.select(
        *[c for c in left.columns],
        *[F.col(f"_payload.{c}").alias(c) for c in right_values],
    )
