"""Aggregations behind the student-analytics tables.

All of them aggregate before joining: the request log is reduced to one row
per (user, course) with a map-side partial count before anything is shuffled
against the enrollment population, so the shuffle volume follows the number of
student-course pairs, not the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions import is_page_view, round_cents, truncated_mean

STUDENT = "StudentEnrollment"
ENROLLED_STATES = ("active", "completed")


def student_population(enrollments: DataFrame, states: tuple[str, ...] = ENROLLED_STATES) -> DataFrame:
    """Distinct (user_id, course_id) of student enrollments in the given states."""
    return (
        enrollments.filter(
            (F.col("type") == STUDENT)
            & F.col("workflow_state").isin(list(states))
            & F.col("user_id").isNotNull()
            & F.col("course_id").isNotNull()
        )
        .select("user_id", "course_id")
        .distinct()
    )


def distinct_enrollments(enrollments: DataFrame) -> DataFrame:
    """One row per active or completed student and course, with its enrollment row count."""
    return (
        enrollments.filter(
            (F.col("type") == STUDENT)
            & F.col("workflow_state").isin(list(ENROLLED_STATES))
            & F.col("user_id").isNotNull()
            & F.col("course_id").isNotNull()
        )
        .groupBy("user_id", "course_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def course_page_views(requests: DataFrame) -> DataFrame:
    """Request rows that are course page views, with user and course known."""
    return requests.filter(is_page_view("url") & F.col("user_id").isNotNull() & F.col("course_id").isNotNull())


def page_view_counts(population: DataFrame, requests: DataFrame) -> DataFrame:
    """Page views per population (user_id, course_id); 0 for students who viewed nothing.

    Repeated request rows each count. The requests are counted per pair first
    (partial aggregation on the map side), then left-joined from the population.
    """
    views = course_page_views(requests).groupBy("user_id", "course_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        population.select("user_id", "course_id")
        .join(views, ["user_id", "course_id"], "left")
        .select("user_id", "course_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("user_page_views"))
    )


def group_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: member count, exact mean, truncated mean and population
    standard deviation rounded half up to cents. All are mergeable aggregates,
    so a hot group is reduced map-side instead of landing whole in one task."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.sum(value).alias("_total"),
            F.avg(value).alias("exact_mean"),
            F.stddev_pop(value).alias("_sd"),
        )
        .select(
            *keys,
            "n_members",
            "exact_mean",
            truncated_mean(F.col("_total"), F.col("n_members")).alias("truncated_mean"),
            round_cents(F.coalesce(F.col("_sd"), F.lit(0.0))).alias("stddev"),
        )
    )


def course_view_stats(counts: DataFrame) -> DataFrame:
    """Per course: students, exact and truncated mean page views, population sd in cents."""
    s = group_stats(counts, ["course_id"], "user_page_views")
    return s.select(
        "course_id",
        F.col("n_members").alias("n_students"),
        "exact_mean",
        F.col("truncated_mean").alias("avg_course_page_views"),
        F.col("stddev").alias("stddev_course_page_views"),
    )


def latest_override(rollup: DataFrame, overrides: DataFrame) -> DataFrame:
    """Latest active override due date per (assignment_id, user_id) covered by an override.

    Null when no covering override is active or dated. Repeated rollup rows
    change nothing, since only the maximum is kept.
    """
    active = overrides.filter(F.col("workflow_state") == "active").select(
        F.col("id").alias("assignment_override_id"), F.col("due_at").alias("override_due_at")
    )
    return (
        rollup.select("assignment_id", "user_id", "assignment_override_id")
        .join(active, "assignment_override_id", "left")
        .groupBy("assignment_id", "user_id")
        .agg(F.max("override_due_at").alias("due_at"))
    )


def asset_reuse_counts(elements: DataFrame) -> DataFrame:
    """Whiteboard placements per non-null asset, across all courses."""
    return elements.filter(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(F.count(F.lit(1)).alias("re_uses"))


def whiteboard_asset_counts(elements: DataFrame) -> DataFrame:
    """Elements carrying an asset per board; not distinct, and 0 for text-only boards."""
    return elements.groupBy("whiteboard_id").agg(F.count("asset_id").alias("assets_used_count"))
