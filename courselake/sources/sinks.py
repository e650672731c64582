"""Sinks: stored tables, sorted and interleaved layouts, day partitions, text exports.

Writes replace earlier output whole (``overwrite``) unless stated otherwise,
and every writer keeps the DataFrame's parallelism: nothing is funnelled
through the driver or a single task unless a caller asks for one file.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from courselake.operators import union_header
from courselake.sources.catalog import repoint_snapshot
from courselake.session import checkpoint_root, lake_path

DEFAULT_DATABASE = "analytics"
BLANK_DAY = "_blank_day"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def materialize(
    df: DataFrame,
    table: str,
    database: str = DEFAULT_DATABASE,
    path: str | None = None,
) -> DataFrame:
    """Create the database if needed and replace ``database.table`` with ``df``.

    Each run writes a new version folder under ``path`` (by default under the
    lake root) and then points the catalog table at it, so the switch is one
    catalog change and DataFrames still reading the previous version keep
    working. Older versions are left for a storage lifecycle rule to expire.
    Returns the stored table, read back.
    """
    spark = df.sparkSession
    base = path or lake_path(spark, database, table)
    version = posixpath.join(base, f"v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(version)
    repoint_snapshot(spark, database, {table: version})
    return spark.table(f"{_quote(database)}.{_quote(table)}")


def materialize_split(
    df: DataFrame,
    split_col: str,
    tables: Mapping[str, tuple[str, Sequence[str]]],
    database: str = DEFAULT_DATABASE,
    path: str | None = None,
) -> dict[str, DataFrame]:
    """Store ``df`` as one catalog table per value of ``split_col``, in one pass over ``df``.

    ``tables`` maps each value of ``split_col`` to ``(table, columns)``. The
    rows are written once, partitioned by ``split_col``, into a new version
    folder; each table is then pointed at its partition folder and declares
    only its ``columns``. A value with no rows gets an empty folder. Returns
    each stored table, read back, by table name.
    """
    spark = df.sparkSession
    base = path or lake_path(spark, database, "__".join(t for t, _ in tables.values()))
    version = posixpath.join(base, f"v={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").partitionBy(split_col).parquet(version)
    stored = df.drop(split_col).schema
    locations, schemas = {}, {}
    for value, (table, cols) in tables.items():
        folder = posixpath.join(version, f"{split_col}={value}")
        schema = StructType([stored[c] for c in cols])
        try:
            spark.read.parquet(folder)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            spark.createDataFrame([], schema).write.parquet(folder)
        locations[table], schemas[table] = folder, schema
    repoint_snapshot(spark, database, locations, schemas=schemas)
    return {table: spark.table(f"{_quote(database)}.{_quote(table)}") for table in locations}


def sorted_layout(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort each partition, so files hold disjoint, ordered key ranges."""
    cols = [F.col(k) for k in keys]
    out = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)


def write_sorted(df: DataFrame, dest: str, keys: Sequence[str], num_partitions: int | None = None) -> None:
    """Store a table ordered by ``keys``: Parquet min/max statistics then skip files on key filters."""
    sorted_layout(df, keys, num_partitions).write.mode("overwrite").parquet(dest)


def zorder_value(keys: Sequence[str], bounds: Mapping[str, tuple[int, int]]) -> F.Column:
    """Interleave the bits of each key's position in its [min, max] range (a Z-order value).

    Each key is scaled to ``63 // len(keys)`` bits after subtracting its
    minimum; nulls take position 0.
    """
    bits = 63 // len(keys)
    top = (1 << bits) - 1
    scaled = []
    for k in keys:
        lo, hi = bounds[k]
        span = max(int(hi) - int(lo), 1)
        pos = ((F.col(k).cast("double") - F.lit(float(lo))) * F.lit(top / span)).cast("long")
        scaled.append(F.coalesce(F.least(F.greatest(pos, F.lit(0)), F.lit(top)), F.lit(0)).cast("long"))
    z = F.lit(0).cast("long")
    n = len(keys)
    for b in range(bits):
        for i, s in enumerate(scaled):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(s, b).bitwiseAND(F.lit(1)), b * n + i))
    return z


def interleaved_layout(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Cluster rows on several keys at once: range-partition and sort on their Z-order value.

    The key ranges come from one small aggregate over a checkpointed copy of
    ``df``, so the (possibly expensive) plan behind ``df`` runs once.
    """
    checkpoint_root(df.sparkSession)
    staged = df.checkpoint(eager=True)
    row = staged.agg(*[F.min(k).alias(f"lo_{k}") for k in keys], *[F.max(k).alias(f"hi_{k}") for k in keys]).first()
    bounds = {k: (row[f"lo_{k}"] or 0, row[f"hi_{k}"] or 0) for k in keys}
    z = staged.withColumn("_z", zorder_value(keys, bounds))
    z = z.repartitionByRange(num_partitions, "_z") if num_partitions else z.repartitionByRange("_z")
    return z.sortWithinPartitions("_z").drop("_z")


def write_interleaved(df: DataFrame, dest: str, keys: Sequence[str], num_partitions: int | None = None) -> None:
    """Store a table clustered on ``keys`` together, so filters on any of them skip files."""
    interleaved_layout(df, keys, num_partitions).write.mode("overwrite").parquet(dest)


def partition_by_day(df: DataFrame, dest: str, day_col: str = "timestamp_day", tiebreak: str = "id") -> None:
    """Write one folder per value of ``day_col`` (null goes to the default null folder).

    Rows are range-partitioned on (day, tiebreak) first: each task then writes
    few days, and a very busy day is split across several tasks and files.
    Everything that ``dest`` held before is replaced, days that are gone included.
    An empty day shares the null folder, since a folder needs a name; the column
    BLANK_DAY marks its rows for ``read_day_partitions``.
    """
    laid = df.withColumn(BLANK_DAY, F.col(day_col) == "").repartitionByRange(F.col(day_col), F.col(tiebreak)).sortWithinPartitions(day_col)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(day_col).parquet(dest)


def read_day_partitions(spark: SparkSession, src: str, schema: StructType, day_col: str = "timestamp_day") -> DataFrame:
    """Read a whole day-partitioned layout back as it was written, in the order of ``schema``.

    To read some days only, filter ``spark.read.parquet(src)`` on ``day_col``, which skips the other folders.
    """
    stored = spark.read.schema(StructType([*schema.fields, StructField(BLANK_DAY, BooleanType())])).parquet(src)
    return stored.withColumn(day_col, F.when(F.col(BLANK_DAY), "").otherwise(F.col(day_col))).select(*schema.fieldNames())


def export_lines(df: DataFrame) -> DataFrame:
    """The export's ``(ordinal, line)`` rows: the header, then one escaped line per row."""
    return union_header(df)


def export_table(df: DataFrame, dest: str, single_file: bool = False) -> DataFrame:
    """Write ``df`` as gzip TSV text with a header line, replacing ``dest``.

    By default the header is the first part file and data rows are written in
    parallel parts; concatenating the parts in name order gives the same bytes
    as one file (gzip members concatenate). ``single_file=True`` writes one
    file through one task, for small tables only.
    """
    lines = export_lines(df)
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions("ordinal")
    lines.select("line").write.mode("overwrite").option("compression", "gzip").text(dest)
    return lines


def export_bundle(tables: Mapping[str, DataFrame], root: str, group: str, date: str, single_file: bool = False) -> list[str]:
    """Export each table to ``<root>/<group>/<date>/<table>``, in order, stopping at the first failure."""
    written = []
    for name, df in tables.items():
        dest = posixpath.join(root, group, date, name)
        export_table(df, dest, single_file=single_file)
        written.append(dest)
    return written


def write_text(df: DataFrame, dest: str, column: str = "event") -> None:
    """Write one text line per row of ``column``, replacing ``dest``."""
    df.select(column).write.mode("overwrite").text(dest)
