"""Engagement points: what members earn by their activities under their course's own settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def engagement_points(users: DataFrame, activities: DataFrame, settings: DataFrame) -> DataFrame:
    """Points and rank of every member of a course.

    ``settings`` has ``course_id, type, points, enabled``, one row per course and
    type at most. An activity earns its type's points where that is enabled, and
    0 otherwise. Members with equal points share a rank.

    Ranks come from the number of members per course and sum of points, so a
    very large course isn't put in order in one task.
    """
    per_type = activities.filter("user_id IS NOT NULL AND course_id IS NOT NULL").groupBy("user_id", "course_id", "type")
    earned = (
        per_type.agg(F.count(F.lit(1)).alias("n"))
        .join(settings.filter("enabled").select("course_id", "type", "points"), ["course_id", "type"], "left")
        .groupBy("user_id", "course_id")
        .agg(F.sum("n").alias("n_activities"), F.sum(F.col("n") * F.coalesce("points", F.lit(0))).alias("engagement_points"))
    )
    members = (
        users.filter("course_id IS NOT NULL").select(F.col("id").alias("user_id"), "course_id")
        .join(earned, ["user_id", "course_id"], "left")
        .na.fill(0, ["n_activities", "engagement_points"])
    )
    better = Window.partitionBy("course_id").orderBy(F.desc("engagement_points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        members.groupBy("course_id", "engagement_points").agg(F.count(F.lit(1)).alias("_n"))
        .select("course_id", "engagement_points", (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("course_rank"))
    )
    return members.join(ranks, ["course_id", "engagement_points"]).select("user_id", "course_id", "n_activities", "engagement_points", "course_rank")
