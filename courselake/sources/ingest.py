"""Land the LMS vendor's daily dump files in the lake, from a fetched file manifest.

The manifest is a table: one row per dump file, with ``url``, ``table``,
``filename`` and ``partial``. A refresh is a chain of DataFrame steps:

1. ``validate_manifest`` keeps entries that have all four keys;
2. ``select_manifest`` keeps every non-request file, every partial request
   file, and the full request files of the current term;
3. ``route_files`` gives each file its lake path: request files go to the
   term's request folder, every other table to a folder for the day;
4. ``ingest_new_files`` lands, on the executors, only files whose path does
   not exist yet, each copied to a temporary name and then renamed, and
   returns a status row per file;
5. ``prune_obsolete`` lists request files in the term folder that the
   selected manifest no longer names, for the caller to retire.

The library never deletes data: ``prune_obsolete`` only reports, so the
caller (or a storage lifecycle rule) removes retired files once every copy of
the run succeeded. ``courselake.sources.refresh`` chains these steps with the
conversion and the catalog into one nightly run.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.session import checkpoint_root

MANIFEST_KEYS = ("url", "table", "filename", "partial")
MANIFEST_SCHEMA = "url string, `table` string, filename string, partial boolean"
LANDING_SCHEMA = "filename string, `table` string, target string, status string, bytes long, error string"
REQUEST_TABLE = "requests"


def validate_manifest(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Check each JSON manifest entry for the four keys; adds ``missing_keys`` and ``valid``.

    A key that is present with a null value passes. Text that is not a JSON
    object is invalid, with every key missing.
    """
    keys = F.json_object_keys(F.col(entry_col))
    required = F.array(*[F.lit(k) for k in MANIFEST_KEYS])
    missing = F.coalesce(F.array_except(required, keys), required)
    return entries.withColumn("missing_keys", missing).withColumn("valid", F.size("missing_keys") == 0)


def parse_manifest(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Valid entries as typed rows; a ``partial`` that is not a JSON boolean becomes null."""
    checked = validate_manifest(entries, entry_col).filter("valid")
    return checked.select(F.from_json(F.col(entry_col), MANIFEST_SCHEMA).alias("m")).select("m.*")


def select_manifest(manifest: DataFrame, term_regex: str) -> DataFrame:
    """Files to keep for the refresh.

    Every file of a table other than requests; partial request files; and full
    request files whose URL matches ``term_regex`` anywhere (unanchored). A
    request file whose ``partial`` is not a boolean is left out.
    """
    is_requests = F.col("table") == F.lit(REQUEST_TABLE)
    keep = (
        ~is_requests
        | (is_requests & (F.col("partial") == F.lit(True)))
        | (is_requests & (F.col("partial") == F.lit(False)) & F.col("url").rlike(term_regex))
    )
    return manifest.filter(F.coalesce(keep, F.lit(False)))


def latest_table_files(dump: DataFrame, table: str, dump_col: str = "dump") -> DataFrame:
    """Flatten ``artifactsByTable.<table>.files`` of each dump JSON document to ``filename, table, url``."""
    schema = "artifactsByTable map<string, struct<files: array<struct<filename: string, url: string>>>>"
    parsed = dump.select(F.from_json(F.col(dump_col), schema).alias("d"))
    files = parsed.select(F.explode(F.col("d.artifactsByTable").getItem(table).getField("files")).alias("f"))
    return files.select(F.col("f.filename"), F.lit(table).alias("table"), F.col("f.url"))


def daily_folder(date: str) -> str:
    """Folder name of one day's snapshot: the hex MD5 of the ``yyyy-MM-dd`` date, a dash, then the date."""
    return f"{hashlib.md5(date.encode('utf-8')).hexdigest()}-{date}"


def route_files(manifest: DataFrame, daily_root: str, term_root: str, date: str) -> DataFrame:
    """Add each file's lake path as ``target``.

    Request files go to ``<term_root>/requests/<filename>``; every other file
    to ``<daily_root>/<md5(date)>-<date>/<table>/<filename>``. The date is fixed
    once for the whole run, so a run crossing midnight lands in one folder.
    """
    daily_root, term_root = plain_path(daily_root), plain_path(term_root)
    day = posixpath.join(daily_root, daily_folder(date))
    target = F.when(
        F.col("table") == F.lit(REQUEST_TABLE),
        F.concat_ws("/", F.lit(term_root.rstrip("/")), F.lit(REQUEST_TABLE), F.col("filename")),
    ).otherwise(F.concat_ws("/", F.lit(day), F.col("table"), F.col("filename")))
    return manifest.withColumn("target", target)


def plain_path(path: str) -> str:
    """A local file's address as a plain path; other addresses as they are. So both spellings name the same file."""
    return re.sub("^file:(//)?(?=/)", "", path)


def decoded_path(path: Column) -> Column:
    """A path as ``list_files`` gives it, from the percent-encoded form that Spark notes, in which a plus sign stands for itself."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:(//)?(?=/)", "")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths of the files under ``root`` (recursively), without reading their contents.

    Empty files and names starting with ``_`` or ``.`` are not listed. A
    missing root gives an empty listing.
    """
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], "path string")
        raise
    return listing.filter(F.col("length") > 0).select(F.regexp_replace("path", "^file:(//)?(?=/)", "").alias("path"))


def ingest_new_files(routed: DataFrame, listing: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Land the routed files whose ``target`` is not in ``listing``; one status row per landed file.

    The test is by name only, as the vendor never rewrites a file under the
    same name. Copies run on the executors, spread over ``num_tasks`` tasks
    (by default one per file, up to the session's shuffle partitions), and
    each lands under a temporary name that is renamed when complete, so a lost
    task leaves no partial file under a real name. ``url`` is a web address, or
    a file in any store that the workers reach.
    """
    # Defined here, not at module level, so the workers receive the function
    # itself and need only the standard library, pandas and pyarrow.
    def _copy_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Copy each row's ``url`` to its ``target`` through a temporary name in the target folder."""
        import shutil
        import urllib.request

        from pyarrow import fs as pafs

        def store_of(address: str) -> tuple[pafs.FileSystem, str]:
            return pafs.FileSystem.from_uri(address) if "://" in address else (pafs.LocalFileSystem(), address)

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                status, size, error = "landed", None, None
                tmp = None
                try:
                    filesystem, path = store_of(row.target)
                    parent = posixpath.dirname(path)
                    filesystem.create_dir(parent, recursive=True)
                    tmp = posixpath.join(parent, f".landing-{uuid.uuid4().hex}-{posixpath.basename(path)}")
                    if row.url.startswith(("http:", "https:", "file:")):
                        source = urllib.request.urlopen(row.url)
                    else:
                        store, name = store_of(row.url)
                        source = store.open_input_stream(name, compression=None)
                    with source as src, filesystem.open_output_stream(tmp, compression=None) as dst:
                        shutil.copyfileobj(src, dst, 1 << 20)
                    size = filesystem.get_file_info(tmp).size
                    filesystem.move(tmp, path)
                    tmp = None
                except Exception as exc:
                    status, error = "failed", f"{type(exc).__name__}: {exc}"
                    if tmp is not None:
                        try:
                            filesystem.delete_file(tmp)
                        except Exception:
                            pass
                out.append((row.filename, row.table, row.target, status, size, error))
            yield pd.DataFrame(out, columns=["filename", "table", "target", "status", "bytes", "error"])

    todo = routed.join(listing.select(F.col("path").alias("target")), "target", "left_anti")
    spark = routed.sparkSession
    n = num_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out without a key: the join has already shuffled by target, so a second shuffle by it would be
    # left out of the plan, and the join's small partitions merged into a single task that copies every file.
    return todo.select("url", "filename", "table", "target").repartition(n).mapInPandas(_copy_partition, LANDING_SCHEMA)


def prune_obsolete(listing: DataFrame, selected: DataFrame, term_root: str) -> DataFrame:
    """Request files in the term folder whose name no selected file of any table has.

    Returns ``path, filename``. Nothing is deleted: the caller retires these
    files once every copy of the run has succeeded, and refuses to act on an
    empty manifest, which would list the whole folder.
    """
    prefix = plain_path(term_root).rstrip("/") + "/" + REQUEST_TABLE + "/"
    in_folder = listing.filter(F.col("path").startswith(F.lit(prefix)))
    named = in_folder.withColumn("filename", F.expr(f"substring(path, {len(prefix) + 1})"))
    keep = selected.select("filename").distinct()
    return named.join(keep, "filename", "left_anti").select("path", "filename")


def refresh_snapshot(
    spark: SparkSession,
    entries: DataFrame,
    term_regex: str,
    daily_root: str,
    term_root: str,
    date: str,
) -> tuple[DataFrame, DataFrame]:
    """Run one refresh: select, route and land new files, then list obsolete request files.

    Returns ``(landing, obsolete)``. The landing status is computed first and
    checkpointed to the session's checkpoint folder, so a lost executor never
    repeats a copy; obsolete files are listed only when the manifest is not
    empty and every copy succeeded, and are otherwise an empty table.
    """
    checkpoint_root(spark)
    selected = select_manifest(parse_manifest(entries), term_regex).checkpoint()
    if selected.isEmpty():
        raise ValueError("the manifest selects no files; refusing to refresh from it")
    routed = route_files(selected, daily_root, term_root, date)
    landing = ingest_new_files(routed, list_files(spark, daily_root).unionByName(list_files(spark, term_root))).checkpoint()
    failed = landing.filter(F.col("status") != "landed").limit(1).count() > 0
    if failed:
        return landing, spark.createDataFrame([], "path string, filename string")
    return landing, prune_obsolete(list_files(spark, term_root), selected, term_root)
