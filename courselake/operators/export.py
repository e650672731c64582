"""Render a table as tab-separated export lines.

The export format: a header line of column names, then one line per row. Each
line starts with an ``ordinal`` field (1 for the header, 2 for data rows) so
that sorting on it puts the header first. Values are text, nulls are empty,
and a backslash, tab, carriage return or line feed inside a value gets a
backslash before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions import to_text


def escape_text(value: Column) -> Column:
    """Put a backslash before backslash, tab, CR and LF; null becomes empty text."""
    return F.coalesce(F.regexp_replace(value, r"([\\\t\r\n])", r"\\$1"), F.lit(""))


def data_lines(df: DataFrame) -> DataFrame:
    """One ``(ordinal=2, line)`` row per input row, repeats kept."""
    fields = [escape_text(to_text(F.col(f"`{c}`"))) for c in df.columns]
    return df.select(F.lit(2).alias("ordinal"), F.concat_ws("\t", F.lit("2"), *fields).alias("line"))


def header_line(df: DataFrame) -> DataFrame:
    """The single ``(ordinal=1, line)`` header row, built on the DataFrame's session."""
    spark = df.sparkSession
    text = "\t".join(["1", *[c.replace("\\", "\\\\").replace("\t", "\\\t") for c in df.columns]])
    return spark.createDataFrame([(1, text)], "ordinal int, line string")


def union_header(df: DataFrame) -> DataFrame:
    """``UNION ALL`` of the header row and the data rows, header partition first.

    ``union`` concatenates partitions in order, so the header is the first
    partition and a writer emits it as the first part file; data rows keep the
    input's parallelism.
    """
    return header_line(df).union(data_lines(df).select(F.col("ordinal").cast("int"), "line"))


def order_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total order on ``keys``; ties are unordered."""
    return df.orderBy(*keys)
