"""Keyed tables in a wide-column store (Cassandra) instead of files.

The store's primary key is ``request_id`` and an insert overwrites the
row, so appending the newest row per key is an upsert. Writing goes
through the Spark Cassandra connector's DataFrame source; when the
connector is not on the classpath the write fails with a clear error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtrail.schemas import RecordSpec

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# CQL that creates the namespace and the two keyed tables.
CREATE_KEYSPACE_CQL = (
    "CREATE KEYSPACE IF NOT EXISTS {keyspace} "
    "WITH replication = {{'class': 'SimpleStrategy', 'replication_factor': {replication}}}"
)


def create_table_cql(keyspace: str, table: str, spec: RecordSpec) -> str:
    """CQL creating a table for ``spec`` keyed by its first field."""
    cql_types = {"string": "text", "long": "bigint", "double": "double"}
    cols = ", ".join(f"{n} {cql_types[k]}" for n, k in spec.fields)
    return f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({cols}, PRIMARY KEY ({spec.key}))"


def write_options(keyspace: str, table: str, host: str | None = None) -> dict[str, str]:
    options = {"keyspace": keyspace, "table": table}
    if host:
        options["spark.cassandra.connection.host"] = host
    return options


def connector_available(spark) -> bool:
    """Whether the Cassandra connector's data source can be loaded."""
    try:
        spark._jvm.java.lang.Class.forName("com.datastax.spark.connector.cql.CassandraConnector")
        return True
    except Exception:
        return False


def write_keyed_table(df: DataFrame, spec: RecordSpec, keyspace: str, table: str, host: str | None = None) -> None:
    """Upsert the rows of a keyed table into ``keyspace.table``."""
    if not connector_available(df.sparkSession):
        raise RuntimeError("the Spark Cassandra connector is not on the classpath")
    df.select(*spec.columns).write.format(CASSANDRA_FORMAT).options(**write_options(keyspace, table, host)).mode(
        "append"
    ).save()
