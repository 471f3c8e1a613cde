"""Upsert sinks: key-value hashes, document indexes and relational tables.

Each sink is a DataFrame transform that decides the final row per key on
the cluster (last write by arrival order, or latest aggregate), followed by
a transport.  The bundled transport keeps the store as a :class:`KeyedTable`
folder; client transports for external stores are written per partition
and need their client libraries and a reachable server.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import double_text
from tidemark.sinks.keyed_table import KeyedTable


def last_write_per_field(
    df: DataFrame, name: str, field: str = "id", value: str = "temperature", order: str = "seq"
) -> DataFrame:
    """Final contents of hash ``name`` after writing every row in ``order``: ``(name, field, value)``.

    Rows with a null value are not written.  Values are stored as text.
    """
    rows = df.where(F.col(value).isNotNull())
    last = rows.groupBy(F.col(field).alias("field")).agg(F.max_by(double_text(F.col(value)), F.col(order)).alias("value"))
    return last.select(F.lit(name).alias("name"), "field", "value")


def _version(table: KeyedTable, version: int | None) -> int:
    """``version``, by which a replay is known and ignored, or by default the next one."""
    return version if version is not None else (table.latest() if table.versions() else 0) + 1


def write_hash(spark: SparkSession, contents: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Store hash contents in a keyed folder table and return what it holds."""
    store = KeyedTable(spark, path, ["name", "field"])
    store.merge(contents, _version(store, version))
    return store.read()


def redis_hash_writer(host: str, port: int = 6379) -> Callable[[Iterable], None]:
    """Partition writer issuing ``HSET name field value`` (needs the ``redis`` package)."""

    def write(rows: Iterable) -> None:
        import redis

        client = redis.Redis(host=host, port=port)
        pipe = client.pipeline(transaction=False)
        for r in rows:
            pipe.hset(r["name"], r["field"], r["value"])
        pipe.execute()

    return write


def documents(df: DataFrame, doc_id: str = "id", fields: Sequence[str] = ("id", "temperature")) -> DataFrame:
    """Documents keyed by ``doc_id`` with the given fields."""
    return df.select(F.col(doc_id).alias("doc_id"), *fields)


def bulk_upsert_actions(docs: DataFrame, index: str) -> DataFrame:
    """Bulk-API lines (action, then document) upserting each document by its id."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("update")))
    body_cols = [c for c in docs.columns if c != "doc_id"]
    body = F.to_json(F.struct(F.struct(*body_cols).alias("doc"), F.lit(True).alias("doc_as_upsert")))
    return docs.select("doc_id", F.concat_ws("\n", action, body).alias("action"))


def upsert_documents(spark: SparkSession, docs: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Upsert documents by ``doc_id`` into a folder index and return the index."""
    index = KeyedTable(spark, path, ["doc_id"])
    index.merge(docs, _version(index, version))
    return index.read()


def validate_for_table(
    rows: DataFrame, key: str = "id", value: str = "temp", key_length: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those a ``(varchar(key_length) not null, double not null)`` table accepts,
    and a quarantine with a ``reason``."""
    v = F.col(value)
    reason = (
        F.when(F.col(key).isNull(), "null key")
        .when(F.char_length(F.col(key)) > key_length, f"key longer than {key_length}")
        .when(v.isNull(), "null value")
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), "value not finite")
    )
    checked = rows.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted, rejected


def upsert_table(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str] = ("id",),
    initial: DataFrame | None = None,
    version: int | None = None,
) -> DataFrame:
    """Upsert ``rows`` on ``keys`` into a folder table seeded with ``initial``; return the table."""
    table = KeyedTable(spark, path, keys)
    if initial is not None and not table.versions():
        table.commit(initial.select(*rows.columns), 0)
    table.merge(rows, _version(table, version))
    return table.read()


def jdbc_upsert(rows: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict | None = None,
                merge_sql: Callable[[str, str, Sequence[str], Sequence[str]], str] | None = None) -> None:
    """Upsert into a JDBC table: write a staging table in parallel, then one MERGE.

    The MERGE text defaults to the SQL standard form; pass ``merge_sql`` for
    dialects such as ``INSERT ... ON DUPLICATE KEY UPDATE``.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    rows.write.mode("overwrite").jdbc(url, staging, properties=props)
    cols = rows.columns
    sql = (merge_sql or standard_merge)(table, staging, keys, cols)
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        stmt.close()
    finally:
        conn.close()


def standard_merge(table: str, staging: str, keys: Sequence[str], cols: Sequence[str]) -> str:
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    names = ", ".join(cols)
    values = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def fan_out(df: DataFrame, sinks: dict[str, Callable[[DataFrame], None]]) -> None:
    """Deliver one computed result to several sinks, computing it once."""
    df.persist()
    try:
        for write in sinks.values():
            write(df)
    finally:
        df.unpersist()
