"""Keyed tables as named Spark SQL tables.

``create_event_tables`` creates a namespace with, per record type, a
view that reduces the micro-batch folders of a :class:`KeyedFolder` to the
newest row per ``request_id`` (the table users query with SQL) and a view
of the quarantined messages. A statement sees every batch written before it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from adtrail.schemas import ARRIVAL_ORDER
from adtrail.sinks.keyed_folder import KeyedFolder


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_keyed_table(spark: SparkSession, namespace: str, name: str, table: KeyedFolder) -> None:
    """Register ``namespace.name`` (latest row per key) over ``table``'s folders."""
    spec = table.spec
    ns = _quote(namespace)
    if table.is_empty():
        table.write_batch(spark.createDataFrame([], table.stored_schema), "created", 0)
    # a path lists its files anew for each statement, so every batch written before it is seen
    batches = f"parquet.{_quote(table.root + '/batches')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")
    values = [c for c in spec.columns if c != spec.key]
    plain = ", ".join(_quote(c) for c in spec.columns)
    arrival = ", ".join(_quote(c) for c in ARRIVAL_ORDER)
    sources = f"SELECT {plain}, 1 AS src, {arrival} FROM {batches} WHERE status = 'ok'"
    if table.base is not None:
        base = f"{ns}.{_quote(name + '_base')}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {base} USING parquet LOCATION '{table.base}'")
        nulls = ", ".join(
            f"CAST(NULL AS {t}) AS {_quote(c)}" for c, t in zip(ARRIVAL_ORDER, ("TIMESTAMP", "INT", "BIGINT"))
        )
        sources = f"SELECT {plain}, 0 AS src, {nulls} FROM {base} UNION ALL {sources}"
    picked = ", ".join(f"w.{_quote(c)} AS {_quote(c)}" for c in values)
    spark.sql(
        f"CREATE OR REPLACE VIEW {ns}.{_quote(name)} AS "
        f"SELECT {_quote(spec.key)}, {picked} FROM ("
        f"SELECT {_quote(spec.key)}, max_by(struct({', '.join(_quote(c) for c in values)}), struct(src, {arrival})) AS w "
        f"FROM ({sources}) GROUP BY {_quote(spec.key)})"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {ns}.{_quote(name + '_quarantine')} AS "
        f"SELECT topic, `partition`, `offset`, `timestamp`, payload, status FROM {batches} WHERE status <> 'ok'"
    )


def create_event_tables(spark: SparkSession, namespace: str, clicks: KeyedFolder, impressions: KeyedFolder) -> None:
    """The namespace with the ``clicks`` and ``impressions`` tables."""
    create_keyed_table(spark, namespace, "clicks", clicks)
    create_keyed_table(spark, namespace, "impressions", impressions)
