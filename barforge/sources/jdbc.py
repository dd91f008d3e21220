"""Upserting the feature table into an external SQL database over JDBC.

Rows are written in batches (``batchsize``) into a staging table by Spark's
JDBC writer, from many tasks at once, each task in its own transactions;
then one statement merges the staging table into the target by key in a
single transaction on the driver's connection. The statement depends on the
database: ``MERGE`` where the database supports it, ``INSERT ... ON
DUPLICATE KEY UPDATE`` for MySQL and ``INSERT ... ON CONFLICT`` for SQLite
and PostgreSQL.

The target table must exist with a primary key on the key columns; the
staging table is replaced on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barforge.functions.timefmt import timestamp_text
from barforge.schema import DEFAULT_PERIODS, KEY, feature_columns

DIALECTS = ("merge", "mysql", "sqlite", "postgresql")


def _q(name: str, dialect: str) -> str:
    return f"`{name}`" if dialect == "mysql" else f'"{name}"'


def upsert_statement(
    target: str,
    staging: str,
    columns: Sequence[str],
    key: Sequence[str] = KEY,
    dialect: str = "merge",
) -> str:
    """The statement that upserts every staging row into ``target`` by ``key``."""
    if dialect not in DIALECTS:
        raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")
    cols = [_q(c, dialect) for c in columns]
    keys = [_q(k, dialect) for k in key]
    values = [_q(c, dialect) for c in columns if c not in key]
    col_list = ", ".join(cols)
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in values)
        return f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    if dialect in ("sqlite", "postgresql"):
        updates = ", ".join(f"{c} = excluded.{c}" for c in values)
        where = " WHERE true" if dialect == "sqlite" else ""
        return (
            f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging}{where} "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in values)
    inserts = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({inserts})"
    )


def rows_for_export(features: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """Feature rows in table order with the bar time as second-precision UTC text."""
    cols = feature_columns(periods)
    return features.select(*[timestamp_text(features["ts"]).alias("ts") if c == "ts" else c for c in cols])


def upsert_jdbc(
    features: DataFrame,
    url: str,
    target: str,
    properties: dict[str, str],
    dialect: str = "merge",
    batch_size: int = 2000,
    periods: Sequence[int] = DEFAULT_PERIODS,
    staging: str | None = None,
) -> int:
    """Upsert feature rows into ``target`` at ``url``; returns the number of rows submitted.

    ``properties`` holds the JDBC driver class and credentials. Rows go to the
    staging table in batches of ``batch_size``, then one merge statement
    applies them in a single transaction.
    """
    spark = features.sparkSession
    rows = rows_for_export(features, periods)
    staging = staging or f"{target}_staging"
    props = {**properties, "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    rows.write.jdbc(url, staging, mode="overwrite", properties=props)
    submitted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {staging}) c", properties=properties).first()["n"]
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in properties.items():
        info.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(target, staging, rows.columns, KEY, dialect))
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return int(submitted)
