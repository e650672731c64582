"""Page-view statistics kept current from newly landed request files alone.

The state is one count per user and course that has page views. It doesn't depend on
enrollments, so someone who enrols later brings earlier views along, and someone who
leaves takes theirs away. Each night adds the views of the new files to the state and
then judges all students of that night by it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators import student_population
from courselake.operators.aggregates import course_page_views
from courselake.sources.ingest import list_files
from courselake.streaming.jobs import MAX_FILES_PER_TRIGGER, _read_or_empty, request_stream

VIEWS = "user_id long, course_id long, n long"
STATS = "night int, course_id long, n_students long, page_views long, mean_page_views double, stddev_page_views double"


def add_new_views(spark: SparkSession, src: str, views: str, checkpoint: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> bool:
    """Adds the page views of request files that arrived in ``src`` to the state under ``views``; tells whether there were any files.

    Each batch writes the whole state anew, to a folder of its own. A batch that
    is repeated after a failure starts from the same earlier state, so it counts once.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        before = _read_or_empty(spark, VIEWS, posixpath.join(views, f"batch={batch_id - 1}"))
        new = course_page_views(batch).select("user_id", "course_id", F.lit(1).cast("long").alias("n"))
        total = before.unionByName(new).groupBy("user_id", "course_id").agg(F.sum("n").alias("n"))
        total.write.mode("overwrite").parquet(posixpath.join(views, f"batch={batch_id}"))

    before = last_batch(spark, views)
    requests = request_stream(spark, src, None, max_files_per_trigger).select("user_id", "course_id", "url")
    query = requests.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return last_batch(spark, views) != before


def last_batch(spark: SparkSession, views: str) -> int | None:
    """Number of the newest state, from the names of its files."""
    return list_files(spark, views).agg(F.max(F.regexp_extract("path", r"/batch=(\d+)/", 1).cast("long"))).first()[0]


def update_page_view_stats(spark: SparkSession, src: str, enrollments: DataFrame, store: str, checkpoint: str, night: int) -> DataFrame:
    """Statistics per night and course up to ``night``, the latter from all requests landed so far and that night's ``enrollments``.

    Only files that no earlier night has read are read. A night that is finished
    is not computed again unless new files came. Courses without students have no row.
    """
    views, stats = posixpath.join(store, "views"), posixpath.join(store, "stats")
    new = add_new_views(spark, src, views, checkpoint)
    if new or _read_or_empty(spark, STATS, stats).filter(F.col("night") == night).isEmpty():
        counts = _read_or_empty(spark, VIEWS, posixpath.join(views, f"batch={last_batch(spark, views)}"))
        students = student_population(enrollments).join(counts, ["user_id", "course_id"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
        per_course = students.groupBy("course_id").agg(
            F.count(F.lit(1)).alias("n_students"),
            F.sum("n").alias("page_views"),
            F.avg("n").alias("mean_page_views"),
            F.stddev_pop("n").alias("stddev_page_views"),
        )
        per_course.write.mode("overwrite").parquet(posixpath.join(stats, f"night={night}"))
    return _read_or_empty(spark, STATS, stats).select("night", "course_id", "n_students", "page_views", "mean_page_views", "stddev_page_views")
