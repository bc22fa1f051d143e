"""Title catalogs: one title per line, the 0-based line number is the id.

Despite ``.csv`` names, a catalog line is the whole title: commas and
quotes are data and nothing is trimmed. One final line ending is removed,
then the text is split on CRLF, a lone CR or a lone LF; blank lines are
titles too and keep their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.wire import format_id

AD_FILE = "ads.csv"
APP_FILE = "applications.csv"

# kind -> (file name, id prefix)
CATALOGS = {"ad": (AD_FILE, "Ad-"), "app": (APP_FILE, "App-")}

LINE_BREAK = r"\r\n|\r|\n"


def explode_catalog(files: DataFrame, kind: str, max_titles: int | None = None) -> DataFrame:
    """Rows ``kind, idx, id, title`` for one catalog file of ``files`` (name, body).

    ``max_titles`` keeps only the first lines, for a catalog capped at a
    fixed number of ids.
    """
    file_name, prefix = CATALOGS[kind]
    body = F.col("body")
    text = F.regexp_replace(body, r"(?:\r\n|\r|\n)\z", "")
    lines = F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(text, LINE_BREAK, -1)
    )
    out = (
        files.where(F.col("name") == F.lit(file_name))
        .select(F.posexplode(lines).alias("idx", "title"))
        .select(
            F.lit(kind).alias("kind"),
            F.col("idx").cast("long").alias("idx"),
            format_id(prefix, F.col("idx")).alias("id"),
            "title",
        )
    )
    if max_titles is not None:
        out = out.where(F.col("idx") < F.lit(max_titles))
    return out


def load_catalogs(files: DataFrame, max_ads: int | None = None, max_apps: int | None = None) -> DataFrame:
    """Both catalogs as one dimension table ``kind, idx, id, title``."""
    return explode_catalog(files, "ad", max_ads).unionByName(explode_catalog(files, "app", max_apps))


def read_text_catalog(spark, path: str, kind: str) -> DataFrame:
    """A catalog straight from a text file (read whole, so CR and CRLF survive)."""
    file_name, _ = CATALOGS[kind]
    files = spark.read.text(path, wholetext=True).select(
        F.lit(file_name).alias("name"), F.col("value").alias("body")
    )
    return explode_catalog(files, kind)
