"""Database tables through JDBC: parallel range reads, batched appends, keyed upserts.

Executors read and write in parallel; an upsert stages the new rows in a
table (written by the executors) and then applies one set-based statement
on the driver, so a replayed batch writes the same final rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` with one query per range of the numeric ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = 200, partitions: int | None = None,
                properties: Mapping[str, str] | None = None, column_types: str | None = None) -> None:
    """Insert all rows in batches of ``batch_size`` statements per round trip.

    Failed tasks are retried by Spark (``spark.task.maxFailures``); pair with
    a unique key or an upsert where a retried batch must not duplicate rows.
    """
    writer = df if partitions is None else df.repartition(partitions)
    w = writer.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))


def upsert_statement(url: str, target: str, staging: str, key: Sequence[str], columns: Sequence[str],
                     update: Sequence[str] | None) -> str:
    """SQL that applies ``staging`` to ``target`` by ``key``.

    ``update`` None replaces whole rows (columns not staged become null);
    otherwise only the listed columns change on existing rows.
    """
    cols = ", ".join(columns)
    if url.startswith("jdbc:mysql"):
        if update is None:
            return f"REPLACE INTO {target} ({cols}) SELECT {cols} FROM {staging}"
        sets = ", ".join(f"{c} = VALUES({c})" for c in update)
        return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    changed = [c for c in columns if c not in key] if update is None else list(update)
    sets = ", ".join(f"{c} = s.{c}" for c in changed)
    values = ", ".join(f"s.{c}" for c in columns)
    stmt = f"MERGE INTO {target} t USING {staging} s ON {on} "
    if update is None:
        stmt = (f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE "
                + " AND ".join(f"{target}.{k} = s.{k}" for k in key) + "); "
                + f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}")
        return stmt
    return stmt + f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({values})"


def upsert_rows(df: DataFrame, url: str, target: str, key: Sequence[str], update: Sequence[str] | None = None,
                batch_size: int = 200, properties: Mapping[str, str] | None = None) -> None:
    """Insert rows or change existing rows with the same ``key`` (replace, or ``update`` columns only)."""
    props = dict(properties or {})
    staging = f"{target}_staging"
    df.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, staging, properties=props)
    statement = upsert_statement(url, target, staging, key, df.columns, update)
    _execute(df.sparkSession, url, props, statement)


def _execute(spark: SparkSession, url: str, props: Mapping[str, str], statements: str) -> None:
    """Run SQL statements on the driver through the JVM's JDBC driver manager."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements.split("; "):
            stmt.executeUpdate(s)
        conn.commit()
    finally:
        conn.close()
