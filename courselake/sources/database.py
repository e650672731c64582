"""Copy whole tables of a live relational database into the lake, one folder per table.

Each table is read over JDBC in parallel ranges of a numeric key, so no
single connection streams a whole large table. Columns holding secrets (API
keys, LTI secrets, personal tokens) are nulled before anything is written.
Each table goes to its own folder, replacing an earlier copy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.schemas import ALL_TABLES, columns
from courselake.sources.text import APP_NULL, write_tsv

# Columns of the collaboration tool's database that hold secrets.
DEFAULT_SECRETS: dict[str, tuple[str, ...]] = {
    "canvas": ("api_key", "lti_key", "lti_secret"),
    "users": ("bookmarklet_token",),
}

# The collaboration tool's tables copied by default.
DEFAULT_TABLES = (
    "activities",
    "activity_types",
    "asset_users",
    "asset_whiteboard_elements",
    "assets",
    "assets_categories",
    "canvas",
    "categories",
    "chats",
    "comments",
    "courses",
    "events",
    "pinned_user_assets",
    "users",
    "whiteboard_elements",
    "whiteboard_members",
    "whiteboard_sessions",
    "whiteboards",
)


def default_partition_column(table: str) -> str | None:
    """``id`` when a known table has a numeric ``id`` column, else None (one connection)."""
    if table in ALL_TABLES and dict(columns(table)).get("id") in ("int", "long"):
        return "id"
    return None


def null_secrets(df: DataFrame, secret_columns: Sequence[str]) -> DataFrame:
    """``df`` with each listed column (that it has) replaced by a typed null."""
    present = {c.lower(): c for c in df.columns}
    out = df
    for name in secret_columns:
        col = present.get(name.lower())
        if col is not None:
            out = out.withColumn(col, F.lit(None).cast(df.schema[col].dataType))
    return out


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int] | None:
    """Smallest and largest value of ``column`` in ``table``, read with one small query; None when empty."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = "id",
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read one table over JDBC, split into ``num_partitions`` ranges of ``partition_column``.

    Spark's range reads cover every row, including nulls and values outside
    the bounds, so the copy is whole. Without a partition column the table is
    read over one connection.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column:
        bounds = key_bounds(spark, url, table, partition_column, props)
        if bounds is not None and bounds[1] > bounds[0]:
            return spark.read.jdbc(
                url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                numPartitions=num_partitions, properties=props,
            )
    return spark.read.jdbc(url, table, properties=props)


def copy_tables(
    frames: Mapping[str, DataFrame],
    dest: str,
    secrets: Mapping[str, Sequence[str]] = DEFAULT_SECRETS,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Write each table to ``<dest>/<table>`` with its secret columns nulled; returns the folders.

    ``fmt`` is ``parquet``, or ``text`` for gzipped tab-separated files that
    write null as an empty field and backslash, tab, LF and CR as escape
    sequences, the form ``scan_tsv(..., null_token="")`` reads.
    """
    written = {}
    for table, df in frames.items():
        clean = null_secrets(df, secrets.get(table, ()))
        folder = posixpath.join(dest, table)
        if fmt == "parquet":
            clean.write.mode("overwrite").parquet(folder)
        elif fmt == "text":
            write_tsv(clean, folder, APP_NULL)
        else:
            raise ValueError(f"unknown format {fmt!r}")
        written[table] = folder
    return written


def extract_database(
    spark: SparkSession,
    url: str,
    dest: str,
    tables: Sequence[str] = DEFAULT_TABLES,
    properties: Mapping[str, str] | None = None,
    secrets: Mapping[str, Sequence[str]] = DEFAULT_SECRETS,
    partition_columns: Mapping[str, str | None] | None = None,
    num_partitions: int = 64,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Copy whole database tables into ``<dest>/<table>`` folders, secrets nulled.

    ``partition_columns`` names each table's numeric key for parallel range
    reads (by default ``id`` where the table has a numeric one; ``None``
    reads over one connection, as for link tables). Tables are copied in
    order and the job stops at the first error.
    """
    keys = partition_columns or {}
    frames = {
        t: read_database_table(spark, url, t, properties, keys.get(t, default_partition_column(t)), num_partitions)
        for t in tables
    }
    return copy_tables(frames, dest, secrets, fmt)
