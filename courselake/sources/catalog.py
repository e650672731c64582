"""Declare the snapshot's tables in the catalog over their current folders.

No data moves: tables are external, so dropping one leaves its files, and
repointing only changes where the catalog looks. Both operations work from
one ``{table: location}`` mapping, so every table of a snapshot is handled
the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _norm(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:") :] if p.startswith("file:") else p


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """The folder a catalog table reads, or None when the catalog has none."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(database)}.{_q(table)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def _create(spark: SparkSession, database: str, table: str, location: str, source: str, schema: StructType | None, options: Mapping[str, str]) -> None:
    kwargs = dict(options)
    if schema is not None:
        spark.catalog.createTable(f"{database}.{table}", path=location, source=source, schema=schema, **kwargs)
    else:
        spark.catalog.createTable(f"{database}.{table}", path=location, source=source, **kwargs)


def register_snapshot(
    spark: SparkSession,
    database: str,
    locations: Mapping[str, str],
    source: str = "parquet",
    schemas: Mapping[str, StructType] | None = None,
    options: Mapping[str, str] | None = None,
) -> list[str]:
    """Drop the database's tables listed in ``locations`` and declare them over those folders.

    Returns the declared table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    existing = {t.name for t in spark.catalog.listTables(database)}
    for table, location in locations.items():
        if table in existing:
            spark.sql(f"DROP TABLE {_q(database)}.{_q(table)}")
        _create(spark, database, table, location, source, (schemas or {}).get(table), options or {})
    return list(locations)


def repoint_snapshot(
    spark: SparkSession,
    database: str,
    locations: Mapping[str, str],
    source: str = "parquet",
    schemas: Mapping[str, StructType] | None = None,
    options: Mapping[str, str] | None = None,
    drop_others: bool = False,
) -> dict[str, str]:
    """Switch existing tables to newer folders; declare any table not yet in the catalog.

    A table whose columns differ in the new folder is declared anew.

    With ``drop_others``, external tables that ``locations`` does not name leave
    the catalog; their files stay. Use it where the database holds nothing but the snapshot.

    Returns ``{table: action}`` with action 'repointed', 'unchanged', 'created' or 'dropped'.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")
    found = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
    existing, actions = {t.name for t in found}, {}
    for table, location in locations.items():
        if table not in existing:
            _create(spark, database, table, location, source, (schemas or {}).get(table), options or {})
            actions[table] = "created"
            continue
        current = table_location(spark, database, table)
        if current is not None and _norm(current) == _norm(location):
            actions[table] = "unchanged"
            continue
        declared = (schemas or {}).get(table) or spark.read.format(source).options(**(options or {})).load(location).schema
        if _columns(declared) != _columns(spark.table(f"{_q(database)}.{_q(table)}").schema):
            spark.sql(f"DROP TABLE {_q(database)}.{_q(table)}")
            _create(spark, database, table, location, source, (schemas or {}).get(table), options or {})
        else:
            quoted = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {_q(database)}.{_q(table)} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(f"{database}.{table}")
        actions[table] = "repointed"
    if drop_others:
        for table in {t.name for t in found if t.tableType == "EXTERNAL"} - {name.lower() for name in locations}:
            spark.sql(f"DROP TABLE {_q(database)}.{_q(table)}")
            actions[table] = "dropped"
    return actions


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_row_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Row count and location of each declared table; counts are computed by Spark over the data."""
    parts = []
    for t in tables:
        loc = table_location(spark, database, t)
        parts.append(
            spark.table(f"{_q(database)}.{_q(t)}")
            .groupBy()
            .count()
            .select(F.lit(t).alias("table_name"), F.lit(loc).alias("location"), F.col("count").alias("n_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
