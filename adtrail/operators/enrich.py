"""Look up catalog titles for impressions.

The catalogs are dimensions keyed by id. A lookup is a left join on the
exact id (byte for byte): an id with no catalog line keeps its row with a
null title, and no row is ever dropped or repeated. The catalog side is
broadcast only when its row count is checked to be small; otherwise the
join shuffles both sides on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import sized_broadcast


def catalog_of(catalogs: DataFrame, kind: str) -> DataFrame:
    """``id, title`` of one catalog kind; ids are unique within a kind."""
    return catalogs.where(F.col("kind") == F.lit(kind)).select("id", "title")


def lookup_title(
    facts: DataFrame,
    catalogs: DataFrame,
    kind: str,
    id_column: str,
    title_column: str,
) -> DataFrame:
    """Add ``title_column``: the catalog title whose id equals ``id_column``."""
    dim = catalog_of(catalogs, kind).withColumnRenamed("id", id_column).withColumnRenamed("title", title_column)
    return facts.join(sized_broadcast(dim), id_column, "left")


def enrich(impressions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Impressions with ``catalog_ad_title`` and ``catalog_app_title`` attached."""
    with_ad = lookup_title(impressions, catalogs, "ad", "ad_id", "catalog_ad_title")
    return lookup_title(with_ad, catalogs, "app", "app_id", "catalog_app_title")


def stale_titles(impressions: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Impressions whose carried ad title differs from the ad catalog's, byte for byte."""
    dim = catalog_of(catalogs, "ad").select(F.col("id").alias("ad_id"), F.col("title").alias("catalog_title"))
    joined = impressions.join(sized_broadcast(dim), "ad_id", "inner")
    return joined.where(~F.col("ad_title").eqNullSafe(F.col("catalog_title"))).select(
        "request_id", "ad_id", F.col("ad_title").alias("carried_title"), "catalog_title"
    )


def unknown_ids(accepted: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Ad and app ids of ``accepted`` impressions that have no catalog line.

    Known ids, nearly all of them, leave first through an anti join with
    the catalog, so that only the unknown ones are shuffled and counted.
    """
    ids = accepted.select(
        F.explode(
            F.array(
                F.struct(F.lit("ad").alias("kind"), F.col("ad_id").alias("id")),
                F.struct(F.lit("app").alias("kind"), F.col("app_id").alias("id")),
            )
        ).alias("k"),
        "request_id",
    ).select("k.kind", "k.id", "request_id")
    known = sized_broadcast(catalogs.select("kind", "id"))
    return ids.join(known, ["kind", "id"], "left_anti").groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("request_id").alias("requests"),
    )
