"""Forum threads rebuilt from who answers whom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.plans.timeline import utc_time
from courselake.session import checkpoint_root


def thread_places(posts: DataFrame) -> DataFrame:
    """``entry_id, root_entry_id, depth`` of every post that belongs to a thread.

    ``posts`` has unique ``entry_id`` and ``parent_id``. A post without parent, or
    whose parent doesn't exist, starts a thread. Posts whose parents run in a
    circle, and those below them, belong to none.

    Every round doubles the steps that a post looks up, so a thread of depth d
    takes about log2(d) rounds. A deep thread has posts at every depth, so a
    round that places none leaves only circles.
    """
    checkpoint_root(posts.sparkSession)
    known = posts.select(F.col("entry_id").alias("parent_id"), F.lit(True).alias("known"))
    links = posts.select("entry_id", "parent_id").join(known, "parent_id", "left").select(
        "entry_id",
        F.when(F.col("known"), F.col("parent_id")).otherwise(F.col("entry_id")).alias("up"),
        F.when(F.col("known"), 1).otherwise(0).alias("steps"),
        F.col("known").isNull().alias("placed"),
    ).checkpoint()
    placed, open_posts = [links.filter("placed")], links.filter("NOT placed")
    while not open_posts.isEmpty():
        above = reduce(DataFrame.unionByName, placed, open_posts).select(
            F.col("entry_id").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"), F.col("placed").alias("ends")
        )
        moved = open_posts.join(above, "up").select(
            "entry_id", F.col("further").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("placed")
        ).checkpoint()
        if moved.filter("placed").isEmpty():
            break
        placed.append(moved.filter("placed"))
        open_posts = moved.filter("NOT placed")
    return reduce(DataFrame.unionByName, placed).select("entry_id", F.col("up").alias("root_entry_id"), F.col("steps").alias("depth"))


def discussion_threads(posts: DataFrame) -> DataFrame:
    """One row per thread: where it starts, its posts, authors and depth, and its first and last time.

    ``posts`` has ``entry_id, parent_id, topic_id, course_id, user_id, created_at``,
    the last as text. Topic and course are those of the post that starts the thread.
    """
    at = utc_time(F.col("created_at"))
    starts = F.col("depth") == 0
    return posts.join(thread_places(posts), "entry_id").groupBy("root_entry_id").agg(
        F.max(F.when(starts, F.col("topic_id"))).alias("topic_id"),
        F.max(F.when(starts, F.col("course_id"))).alias("course_id"),
        F.count(F.lit(1)).alias("n_posts"),
        F.countDistinct("user_id").alias("n_authors"),
        F.max("depth").alias("max_depth"),
        F.min(at).alias("first_post_at"),
        F.max(at).alias("last_post_at"),
    )
