"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest dimension broadcast to every task; larger ones shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getConf().get(key, None)
        except Exception:
            value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder instead, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = _conf(spark, CHECKPOINT_DIR_KEY)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="adtrail-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/adtrail/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))


def sized_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``df`` marked for broadcast only when it is proven small.

    One job counts the rows where they are and sums their string and
    binary lengths plus eight bytes per other column. Above
    either bound the plain DataFrame is returned, so the join falls back to
    a shuffle join and nothing unbounded is shipped to every task.
    """
    sizes = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("bytes")).first()
    small = probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df
