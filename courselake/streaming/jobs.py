"""Structured Streaming jobs over arriving request-log and clickstream files.

All of them run with ``trigger(availableNow=True)``: each run processes every
file that arrived since the last run, in bounded micro-batches, then stops.
The checkpoint records processed files and committed batches, so a stopped
or failed run resumes where it left off.

Exactly-once output:

* ``stream_requests`` uses the Parquet file sink, whose commit log makes
  appends exactly-once.
* The ``foreachBatch`` jobs write each batch into its own ``batch_id``
  partition with dynamic partition overwrite, so a replayed batch replaces
  its own earlier attempt instead of adding a copy.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.plans.clickstream import FLAT_COLUMNS, parse_clickstream, quarantine_reason
from courselake.schemas import REQUEST_COLUMNS, ddl, schema
from courselake.sources.ingest import decoded_path, list_files

# Files per micro-batch: a first run over a large folder becomes a series of
# bounded, checkpointed batches instead of one batch over every file.
MAX_FILES_PER_TRIGGER = 1000

HOURLY_PARTIAL_SCHEMA = "course_id long, hour_start timestamp_ntz, user_id long, n long, event_date date, batch_id long"
HOURLY_RESULT_SCHEMA = "course_id long, hour_start timestamp_ntz, n_requests long, n_users long, event_date date"
FLAT_SCHEMA = (
    "event string, distinct_id string, created_at timestamp_ntz, asset_id string, comment_id string, "
    "whiteboard_id string, whiteboard_element_id string, event_properties string, batch_id long"
)
QUARANTINE_SCHEMA = "event string, reason string, batch_id long"


def _read_or_empty(spark: SparkSession, ddl: str, path: str) -> DataFrame:
    """Read a sink written by a stream; a stream that has seen no rows yet has no folder."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], ddl)


def _overwrite_partitions(df: DataFrame, dest: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(dest)
    )


def _hour(timestamp: F.Column) -> F.Column:
    """The clock hour of a ``timestamp_ntz``; unlike ``date_trunc``, independent of the session's time zone."""
    return F.concat(F.substring(timestamp.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def _file_stream(spark: SparkSession, ddl, src: str, file_glob: str | None, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files arriving in folder ``src``, or only in its entries that match ``file_glob``.

    An entry may be a file or a table's folder of part files.
    """
    reader = spark.readStream.schema(ddl)
    if file_glob:
        src = posixpath.join(src, f"{{{file_glob}}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def request_stream(
    spark: SparkSession, src: str, file_glob: str | None = None, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming read of the request files arriving in ``src``, with the request log's schema."""
    return _file_stream(spark, schema("requests"), src, file_glob, max_files_per_trigger)


def stream_requests(
    spark: SparkSession,
    src: str,
    dest: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append rows of request files not seen before to the Parquet table at ``dest``.

    Files are tracked by the source's log in ``checkpoint``; a file already
    processed is never read again. ``stream_current_requests`` also notices
    source files that were retired, and rebuilds without them.
    """
    q = (
        request_stream(spark, src, file_glob, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(dest)
    )
    q.awaitTermination()
    return read_request_table(spark, dest)


def read_request_table(spark: SparkSession, dest: str) -> DataFrame:
    """The streamed request table at ``dest`` (empty before the first rows arrive)."""
    return _read_or_empty(spark, ddl("requests"), dest).select(*REQUEST_COLUMNS)


def generation_paths(data_root: str, checkpoint_root: str, name: str, generation: int) -> tuple[str, str]:
    """Destination and checkpoint of one rebuild generation of a streamed table.

    A rebuild after source files were retired takes the next generation: a new
    destination and a new checkpoint, never a reused one.
    """
    return f"{data_root}/{name}/gen={generation}", f"{checkpoint_root}/{name}/gen={generation}"


def processed_files(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Paths of the files that the stream with this checkpoint has taken in; None before its first run."""
    try:
        entries = spark.read.text(posixpath.join(checkpoint, "sources", "0"))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return None
    path = F.get_json_object("value", "$.path")
    return entries.filter(F.col("value").startswith("{")).select(decoded_path(path).alias("path")).distinct()


def stream_current_requests(
    spark: SparkSession,
    src: str,
    data_root: str,
    checkpoint_dir: str,
    name: str = "requests",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Keeps a table of exactly the request files that lie in ``src`` now.

    New files are appended, like ``stream_requests`` does. When a file that the
    stream has taken in is gone from ``src``, its rows cannot be taken back out
    of an append-only table, so the next generation is built from the files
    that are left, with a checkpoint of its own. The earlier one stays as it
    is for those who still read it.
    """
    generation, known = 1, processed_files(spark, generation_paths(data_root, checkpoint_dir, name, 1)[1])
    while (later := processed_files(spark, generation_paths(data_root, checkpoint_dir, name, generation + 1)[1])) is not None:
        generation, known = generation + 1, later
    folder = posixpath.join(src, file_glob) if file_glob else src
    if known is not None and not known.join(list_files(spark, folder), "path", "left_anti").isEmpty():
        generation += 1
    dest, checkpoint = generation_paths(data_root, checkpoint_dir, name, generation)
    return stream_requests(spark, src, dest, checkpoint, file_glob, max_files_per_trigger)


def hourly_course_activity_stream(
    spark: SparkSession,
    src: str,
    partials: str,
    result: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Requests and distinct users per course and clock hour, kept exact under late rows.

    Each micro-batch is reduced to (course, hour, user, count) partials, which
    are stored under (event_date, batch_id). Then the result rows of the days
    the batch touched are recomputed from all partials of those days and
    replace those day partitions of ``result``. Late or out-of-order rows land
    in their own hour; no watermark drops anything, and state lives in files
    that shrink the input by the per-user pre-aggregation. Each batch reads
    only the partial folders of the days it touched.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        part = (
            batch.filter(F.col("course_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("course_id", _hour(F.col("timestamp")).alias("hour_start"), "user_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("event_date", F.to_date("hour_start"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        _overwrite_partitions(part, partials, ["event_date", "batch_id"])
        stored = spark.read.schema(HOURLY_PARTIAL_SCHEMA).parquet(partials)
        # The days this batch touched: one row per day, so few. Filtering the
        # partition column by them lets the scan read only those day folders.
        touched = [r.event_date for r in stored.filter(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
        if not touched:
            return
        recomputed = (
            stored.filter(F.col("event_date").isin(touched))
            .groupBy("course_id", "hour_start", "event_date")
            .agg(F.sum("n").cast("long").alias("n_requests"), F.count_distinct("user_id").alias("n_users"))
        )
        _overwrite_partitions(recomputed, result, ["event_date"])

    q = (
        request_stream(spark, src, file_glob, max_files_per_trigger)
        .select("course_id", "user_id", "timestamp")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_hourly_activity(spark, result)


def read_hourly_activity(spark: SparkSession, result: str) -> DataFrame:
    """The hourly course activity table kept by ``hourly_course_activity_stream``."""
    return _read_or_empty(spark, HOURLY_RESULT_SCHEMA, result).select("course_id", "hour_start", "n_requests", "n_users")


def stream_clickstream(
    spark: SparkSession,
    src: str,
    dest: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Parse arriving raw clickstream lines into the flattened event table.

    Usable lines go to ``dest``; lines that cannot be attributed to a user and
    time also go, with their reason, to ``quarantine``. A bad line never stops
    the stream.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = parse_clickstream(batch).withColumn("reason", quarantine_reason()).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        parsed = parsed.persist()
        try:
            _overwrite_partitions(parsed.filter(F.col("usable")).select(*FLAT_COLUMNS, "batch_id"), dest, ["batch_id"])
            _overwrite_partitions(
                parsed.filter(F.col("reason").isNotNull()).select(F.col("line").alias("event"), "reason", "batch_id"),
                quarantine,
                ["batch_id"],
            )
        finally:
            parsed.unpersist()

    stream = _file_stream(spark, "event string", src, file_glob, max_files_per_trigger)
    q = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return read_flat_clickstream(spark, dest)


def read_flat_clickstream(spark: SparkSession, dest: str) -> DataFrame:
    """The flattened event table kept by ``stream_clickstream``."""
    return _read_or_empty(spark, FLAT_SCHEMA, dest).select(*FLAT_COLUMNS)


def read_clickstream_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined clickstream lines kept by ``stream_clickstream``, with reasons."""
    return _read_or_empty(spark, QUARANTINE_SCHEMA, quarantine).select("event", "reason")


# DuckDB SQL of the hourly result as one batch aggregation: the stream must end equal to it.
HOURLY_COURSE_ACTIVITY_SQL = """
SELECT course_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM requests WHERE course_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""
