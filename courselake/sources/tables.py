"""Read the lake's Parquet tables from a folder.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Reads are lazy: Catalyst prunes columns and pushes filters into
each scan when a query runs.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.schemas import ALL_TABLES, REQUEST_COLUMNS, column_names, columns

SNAPSHOT_TABLES = (
    "course_dim",
    "user_dim",
    "pseudonym_dim",
    "enrollment_dim",
    "course_score_fact",
    "assignment_dim",
    "submission_dim",
    "submission_fact",
    "assignment_override_dim",
    "assignment_override_user_rollup_fact",
    "requests",
    "clickstream_raw",
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one Parquet table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    """Lazily read several Parquet tables under ``root``, by name."""
    return {n: read_table(spark, root, n) for n in names}


def existing_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Those of the named tables that lie under ``root``, by name.

    A table of that name without the columns of its layout is another system's, and is left out.
    """
    found = {}
    for name in names:
        try:
            table = read_table(spark, root, name)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            continue
        if name not in ALL_TABLES or set(column_names(name)) <= set(table.columns):
            found[name] = table
    return found


def scan_request_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet request archive in the request log's column order and types.

    Archives written with the request time as text in ``timestamp_full``
    instead of a typed ``timestamp`` are read too: the text is parsed, and a
    value that does not parse becomes null. Columns missing from an archive
    are null; other columns are cast to the log's types.
    """
    df = spark.read.parquet(path)
    present = set(df.columns)
    out = []
    for name, dtype in columns("requests"):
        if name == "timestamp" and name not in present and "timestamp_full" in present:
            value = F.col("timestamp_full").try_cast("timestamp_ntz")
        elif name in present:
            value = F.col(name).try_cast(dtype)
        else:
            value = F.lit(None).cast(dtype)
        out.append(value.alias(name))
    return df.select(*out).select(*REQUEST_COLUMNS)
