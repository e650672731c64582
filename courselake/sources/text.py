"""Readers for the text dumps: headerless tab-separated tables, grant lists and JSON lines.

The dumps carry no header, so columns are taken by position from the layouts
in ``courselake.schemas``. Lines are read as text and split on tabs, which
keeps the two null conventions apart exactly: the LMS dumps write null as
``\\N`` and keep an empty field as empty text, while the collaboration tool's
dumps write null as an empty field. Values are then typed with ``try_cast``, so
a malformed value becomes null instead of failing the job, and booleans
written as ``t``/``f`` are read correctly. Gzipped files are read as they are;
a gzip file cannot be split, so a scan runs at most one task per file.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType, TimestampNTZType, TimestampType

from courselake.schemas import columns

LMS_NULL = "\\N"
APP_NULL = ""

#: Types whose text never holds a character that needs escaping.
UNESCAPED_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def escape_field(value: Column) -> Column:
    r"""Text of a value with backslash, tab, LF and CR written as ``\\``, ``\t``, ``\n``, ``\r``."""
    text = value.cast("string")
    for char, letter in (("\\", "\\"), ("\t", "t"), ("\n", "n"), ("\r", "r")):
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return text


def unescape_field(text: Column) -> Column:
    r"""Undo ``escape_field``: ``\\``, ``\t``, ``\n`` and ``\r`` back to the characters.

    The text is cut at escaped backslashes first, so ``\\t`` decodes to a
    backslash and a ``t``, not to a tab.
    """

    def decoded(part: Column) -> Column:
        for letter, char in (("t", "\t"), ("n", "\n"), ("r", "\r")):
            part = F.replace(part, F.lit("\\" + letter), F.lit(char))
        return part

    parts = F.split(text, r"\\\\", -1)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(parts, decoded), "\\")).otherwise(text)


def dump_lines(df: DataFrame, null_token: str = LMS_NULL) -> DataFrame:
    """One tab-separated text line per row, in column order, as the column ``value``.

    Nulls are written as ``null_token`` and text is escaped with
    ``escape_field``; timestamps are written as ``yyyy-MM-dd HH:mm:ss`` with a
    fraction when it is nonzero, and booleans as ``true``/``false``.
    """
    fields = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        text = value.cast("string") if isinstance(field.dataType, UNESCAPED_TYPES) else escape_field(value)
        fields.append(F.coalesce(text, F.lit(null_token)))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, dest: str, null_token: str = LMS_NULL) -> None:
    """Write ``df`` as gzipped, headerless tab-separated text to ``dest``, replacing it."""
    dump_lines(df, null_token).write.mode("overwrite").option("compression", "gzip").text(dest)


def typed_fields(
    lines: DataFrame,
    table: str,
    null_token: str = LMS_NULL,
    line_col: str = "value",
    decode_escapes: bool = False,
    layout: StructType | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Split tab-separated ``lines`` into the typed columns of ``table``, by position.

    Short lines give nulls for the missing fields, and extra fields are
    ignored. Backslash sequences are left as written unless
    ``decode_escapes`` is set. ``layout`` gives the columns of a table that
    ``courselake.schemas`` does not know; the columns ``keep`` of ``lines`` stay.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in layout.fields] if layout else columns(table)
    parts = F.split(F.col(line_col), "\t", -1)
    out = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        value = F.when(raw != F.lit(null_token), raw)
        if decode_escapes:
            value = unescape_field(value)
        out.append((value if dtype == "string" else value.try_cast(dtype)).alias(name))
    return lines.select(*out, *keep)


def scan_tsv(
    spark: SparkSession, path: str, table: str, null_token: str = LMS_NULL, decode_escapes: bool = False
) -> DataFrame:
    """Read a folder of headerless, optionally gzipped, tab-separated files as ``table``."""
    return typed_fields(spark.read.text(path), table, null_token, decode_escapes=decode_escapes)


def scan_access_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated research grants: ``id, canvas_course_id, research_group``.

    Grant files carry a fourth field, the date access was requested, which the
    table leaves out.
    """
    schema = "id int, canvas_course_id int, research_group string, requested_on string"
    return spark.read.csv(path, schema=schema, mode="PERMISSIVE").select("id", "canvas_course_id", "research_group")


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw clickstream lines, one JSON event per line, into the text column ``event``."""
    return spark.read.text(path).select(F.col("value").alias("event"))


# Uncompressed text is about this many times its gzipped size.
GZIP_RATIO = 4


def spread_lines(spark: SparkSession, path: str | list[str], lines: DataFrame, file_col: str | None = None) -> DataFrame:
    """``lines`` read from ``path``, spread over many tasks when one file is large.

    A gzip file cannot be split, so each file is read by one task. When a
    file is larger than one target partition, the lines are redistributed
    round-robin, so typing and writing a very large file run in parallel;
    otherwise the one-task-per-file reading is kept, with no extra shuffle.

    Name the file's column as ``file_col`` where the lines are written to a
    folder per file. Then each file's lines go to as many tasks as its size
    needs, not to all, so the number of written files grows with the data only.
    ``lines`` must come straight from the text reader.
    """
    from courselake.session import TARGET_PARTITION_BYTES

    stats = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .agg(F.max("length").alias("largest"), F.sum("length").alias("total"))
        .first()
    )
    if stats is None or stats["largest"] is None or stats["largest"] <= TARGET_PARTITION_BYTES:
        return lines
    parts = max(2, -(-int(stats["total"]) * GZIP_RATIO // TARGET_PARTITION_BYTES))
    if file_col is None:
        return lines.repartition(parts)
    pieces = F.ceil(F.col("_metadata.file_size") * GZIP_RATIO / TARGET_PARTITION_BYTES)
    dealt = lines.withColumn("_piece", F.pmod(F.monotonically_increasing_id(), pieces))
    return dealt.repartition(parts, file_col, "_piece").drop("_piece")


def convert_snapshot(
    spark: SparkSession,
    src_root: str,
    dest_root: str,
    tables: Iterable[str],
    null_token: str = LMS_NULL,
    decode_escapes: bool = False,
) -> dict[str, str]:
    """Convert each table's text dump folder ``<src_root>/<table>`` to ``<dest_root>/<table>.parquet``.

    Every row is kept and typed by the table's layout; an earlier Parquet copy
    is replaced. Returns the written paths. Parquet output is columnar and
    splittable, so later scans read only the columns and row groups they need.
    A table whose dump has one very large file is spread over many tasks
    after reading (``spread_lines``).
    """
    written = {}
    for table in tables:
        src = posixpath.join(src_root, table)
        dest = posixpath.join(dest_root, f"{table}.parquet")
        lines = spread_lines(spark, src, spark.read.text(src))
        typed_fields(lines, table, null_token, decode_escapes=decode_escapes).write.mode("overwrite").parquet(dest)
        written[table] = dest
    return written
