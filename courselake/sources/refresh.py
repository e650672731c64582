"""The nightly refresh: brings the lake and its catalog to the newest daily dump.

Under the lake's folder lie

* ``daily`` and ``term``: the landed dump files, as text;
* ``tables/<date>/<run>/<table>.parquet``: the tables converted from a day's files;
* ``tables/requests``: request rows, one partition per dump file. A term's files are
  converted once each, not every night;
* the logs ``days`` (which tables a finished run left for a day), ``request_files`` (files
  converted) and ``retired`` (files that a manifest no longer named).

The catalog changes last, and only when everything before it worked. So a run that
fails or is repeated leaves readers with whole tables. Nothing is deleted: a request file
missing from the manifest first leaves the catalog, and ``retired_files`` names it for
removal once no run can read it any more.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.schemas import REQUEST_COLUMNS, ddl
from courselake.sources.catalog import repoint_snapshot, table_location
from courselake.sources.ingest import (
    REQUEST_TABLE,
    decoded_path,
    list_files,
    parse_manifest,
    plain_path,
    prune_obsolete,
    refresh_snapshot,
    route_files,
    select_manifest,
)
from courselake.sources.text import spread_lines, typed_fields

FILE_COLUMN = "dump_file"
DAYS = "run string, date date, table_name string, location string, files string"
REQUEST_FILES = "filename string"
RETIRED = "path string, filename string, retired_on date"

#: Partitions that one catalog statement adds or drops.
PARTITIONS_AT_ONCE = 500


def _log(spark: SparkSession, lake: str, name: str, ddl_text: str) -> DataFrame:
    """One of the lake's logs; empty before its first entry."""
    try:
        return spark.read.schema(ddl_text).parquet(posixpath.join(lake, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], ddl_text)


def newest_snapshot(spark: SparkSession, lake: str) -> tuple[dt.date, dict[str, str]] | None:
    """The newest day that a run finished, and where its tables are; None for a new lake."""
    days = _log(spark, lake, "days", DAYS)
    newest = days.select("date", "run").orderBy(F.desc("date"), F.desc("run")).first()
    if newest is None:
        return None
    return newest.date, {r.table_name: r.location for r in days.filter(F.col("run") == newest.run).collect()}


def convert_day(spark: SparkSession, lake: str, routed: DataFrame, date: str, layouts: Mapping[str, StructType]) -> None:
    """Converts a day's landed text files to typed Parquet tables and logs them together when all are done.

    A table whose files an earlier run of that day has converted keeps its result.
    """
    day = F.lit(date).cast("date")
    done = {(r.table_name, r.files): r.location for r in _log(spark, lake, "days", DAYS).filter(F.col("date") == day).collect()}
    files: dict[str, list[str]] = {}
    for row in routed.filter(F.col("table") != REQUEST_TABLE).select("table", "target").distinct().collect():
        files.setdefault(row.table, []).append(row.target)
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    entries = []
    for table, paths in sorted(files.items()):
        key = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
        location = done.get((table, key))
        if location is None:
            location = posixpath.join(lake, "tables", date, run, f"{table}.parquet")
            lines = spread_lines(spark, paths, spark.read.text(paths))
            typed_fields(lines, table, decode_escapes=True, layout=layouts.get(table)).write.parquet(location)
        entries.append((run, dt.date.fromisoformat(date), table, location, key))
    spark.createDataFrame(entries, DAYS).coalesce(1).write.mode("append").parquet(posixpath.join(lake, "days"))


def convert_requests(spark: SparkSession, lake: str, routed: DataFrame) -> None:
    """Converts the request files that no earlier run has converted, each to a partition of its own."""
    requests = routed.filter(F.col("table") == REQUEST_TABLE).select("filename", "target").distinct()
    new = requests.join(_log(spark, lake, "request_files", REQUEST_FILES), "filename", "left_anti").collect()
    if not new:
        return
    paths = [r.target for r in new]
    read = spark.read.text(paths).withColumn(FILE_COLUMN, decoded_path(F.col("_metadata.file_name")))
    lines = spread_lines(spark, paths, read, FILE_COLUMN)
    rows = typed_fields(lines, REQUEST_TABLE, decode_escapes=True, keep=[FILE_COLUMN])
    # A repeated run replaces what a failed one left of the same files.
    stored = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FILE_COLUMN)
    stored.parquet(posixpath.join(lake, "tables", REQUEST_TABLE))
    names = spark.createDataFrame([(r.filename,) for r in new], REQUEST_FILES)
    names.coalesce(1).write.mode("append").parquet(posixpath.join(lake, "request_files"))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_requests(spark: SparkSession, lake: str, database: str, filenames: Iterable[str]) -> None:
    """Declares ``database.requests`` over the partitions of ``filenames`` alone.

    The partitioned table lies in the database ``<database>_files``. Adding and
    dropping its partitions changes the catalog only; the files stay. Readers use
    a view without the partition column.
    """
    files, location = f"`{database}_files`", posixpath.join(lake, "tables", REQUEST_TABLE)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {files}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    known = spark.catalog.tableExists(f"{files}.requests")
    if known and plain_path(table_location(spark, f"{database}_files", REQUEST_TABLE)) != plain_path(location):
        spark.sql(f"DROP TABLE {files}.requests")
        known = False
    if not known:
        spark.sql(
            f"CREATE TABLE {files}.requests ({ddl(REQUEST_TABLE)}, {FILE_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({FILE_COLUMN}) LOCATION {_quoted(location)}"
        )
    wanted = set(filenames)
    shown = spark.sql(f"SHOW PARTITIONS {files}.requests")
    held = {r.name for r in shown.select(decoded_path(F.substring_index("partition", "=", -1)).alias("name")).collect()}
    for change, names in (("ADD IF NOT EXISTS", sorted(wanted - held)), ("DROP IF EXISTS", sorted(held - wanted))):
        for i in range(0, len(names), PARTITIONS_AT_ONCE):
            parts = [f"PARTITION ({FILE_COLUMN} = {_quoted(n)})" for n in names[i : i + PARTITIONS_AT_ONCE]]
            spark.sql(f"ALTER TABLE {files}.requests {change} {(' ' if 'ADD' in change else ', ').join(parts)}")
    if any(t.name == REQUEST_TABLE and t.tableType != "VIEW" for t in spark.catalog.listTables(database)):
        spark.sql(f"DROP TABLE `{database}`.requests")
    columns = ", ".join(f"`{c}`" for c in REQUEST_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.requests AS SELECT {columns} FROM {files}.requests")


def refresh_lake(
    spark: SparkSession,
    entries: DataFrame,
    date: str,
    lake: str,
    term_regex: str,
    database: str = "lms",
    layouts: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """One night's run over the dump files that the manifest ``entries`` names; returns ``catalog_report``.

    Files are landed that are not there yet, converted, and declared: the newest
    finished day's tables, and the request files of the manifest. Tables that
    this day lacks leave the catalog. ``layouts`` has the columns of tables that
    ``courselake.schemas`` does not know. A failed copy stops the run before the
    catalog changes. Repeating a run changes nothing.
    """
    lake = plain_path(lake)
    daily, term = posixpath.join(lake, "daily"), posixpath.join(lake, "term")
    landing, _ = refresh_snapshot(spark, entries, term_regex, daily, term, date)
    failed = landing.filter(F.col("status") != "landed").select("filename", "error").take(5)
    if failed:
        raise RuntimeError(f"dump files could not be landed: {', '.join(f'{r.filename} ({r.error})' for r in failed)}")
    selected = select_manifest(parse_manifest(entries), term_regex)
    routed = route_files(selected, daily, term, date).checkpoint()
    convert_day(spark, lake, routed, date, layouts or {})
    convert_requests(spark, lake, routed)

    _, locations = newest_snapshot(spark, lake)
    declare_requests(spark, lake, database, [r.filename for r in routed.filter(F.col("table") == REQUEST_TABLE).select("filename").distinct().collect()])
    repoint_snapshot(spark, database, locations, drop_others=True)

    obsolete = prune_obsolete(list_files(spark, term), routed, term).join(_log(spark, lake, "retired", RETIRED), "path", "left_anti")
    obsolete.withColumn("retired_on", F.lit(date).cast("date")).coalesce(1).write.mode("append").parquet(posixpath.join(lake, "retired"))
    return catalog_report(spark, lake, database)


def retired_files(spark: SparkSession, lake: str, before: str) -> DataFrame:
    """Request files that left the catalog on a day before ``before``, for the caller to remove.

    Leave a day or more between, so that queries which began before the switch
    can finish. A file that a later manifest names again is listed still: look
    it up in that manifest before removing it.
    """
    return _log(spark, plain_path(lake), "retired", RETIRED).filter(F.col("retired_on") < F.lit(before).cast("date"))


def catalog_report(spark: SparkSession, lake: str, database: str) -> DataFrame:
    """``table_name, snapshot_date, row_count`` of every table of the database, counted through the catalog.

    ``snapshot_date`` is null for the request log, which belongs to the term.
    """
    date, locations = newest_snapshot(spark, plain_path(lake))
    parts = [
        spark.table(f"`{database}`.`{t.name}`").agg(
            F.lit(t.name).alias("table_name"),
            F.lit(date if t.name in locations else None).cast("date").alias("snapshot_date"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    return reduce(DataFrame.unionByName, parts)
