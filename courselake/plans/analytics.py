"""Student-analytics tables built from one LMS snapshot and the request log.

Transforms here take DataFrames and return DataFrames; they do no I/O.
``lms`` is a mapping from table name to DataFrame. Global ids (17 digits)
join the tables; short ids (``canvas_id``) are what people see.

Plan shape, chosen for very large inputs:

* requests are reduced to per-(user, course) counts before any join;
* per-course statistics are mergeable aggregates joined back, so a course
  with a third of all students is never buffered in one task;
* dimension joins are plain equi-joins, so the adaptive planner broadcasts a
  dimension only once its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions import SHARD_BASE, TERM_SHORT_IDS, short_id, submission_status, term_code
from courselake.operators import (
    course_page_views,
    course_view_stats,
    distinct_enrollments,
    group_zscore,
    latest_override,
    page_view_counts,
    salted_join,
    student_population,
)

Tables = Mapping[str, DataFrame]

# Default judging time and term window of the jobs; the SQL below uses the same values.
DEFAULT_AS_OF = "2026-03-15 00:00:00"
INACTIVE_AS_OF = "2026-04-01 00:00:00"
TERM_FIRST_DAY = "2026-01-12"
TERM_LAST_DAY = "2026-05-15"
INACTIVE_DAYS = 14

STATUSES = ("missing", "unsubmitted", "late", "submitted", "on_time")


def _ts(value: str | dt.datetime):
    return F.lit(str(value)).cast("timestamp_ntz")


# ---------------------------------------------------------------- identities


def active_identities(user_dim: DataFrame, pseudonym_dim: DataFrame) -> DataFrame:
    """One row per active login of a user: global and short user id, login name, student-system id."""
    logins = pseudonym_dim.filter(F.col("workflow_state") == "active").select(
        "user_id", F.col("unique_name").alias("sis_login_id"), "sis_user_id"
    )
    users = user_dim.select(F.col("id").alias("global_user_id"), F.col("canvas_id").alias("canvas_user_id"))
    return users.join(logins, users.global_user_id == logins.user_id, "inner").select(
        "global_user_id", "canvas_user_id", "sis_login_id", "sis_user_id"
    )


def duplicate_logins(user_dim: DataFrame, pseudonym_dim: DataFrame) -> DataFrame:
    """Users with two or more active logins; their analytics rows repeat once per login."""
    counts = (
        pseudonym_dim.filter(F.col("workflow_state") == "active")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_active_logins"))
        .filter(F.col("n_active_logins") >= 2)
    )
    users = user_dim.select(F.col("id").alias("user_id"), F.col("canvas_id").alias("canvas_user_id"))
    return counts.join(users, "user_id", "inner").select("user_id", "canvas_user_id", "n_active_logins")


# ---------------------------------------------------------------- page views


def page_view_zscores(enrollment_dim: DataFrame, requests: DataFrame, exact_mean: bool = False) -> DataFrame:
    """Per enrolled (user_id, course_id): page views, course mean, sd in cents and z-score.

    The mean is the integer part of the course mean by default (``exact_mean``
    keeps the fraction); the sd is about the exact mean either way.
    """
    counts = page_view_counts(student_population(enrollment_dim), requests)
    z = group_zscore(counts, ["course_id"], "user_page_views", exact_mean=exact_mean)
    return z.select(
        "user_id",
        "course_id",
        "user_page_views",
        F.col("mean").alias("avg_course_page_views"),
        F.col("stddev").alias("stddev_course_page_views"),
        F.col("zscore").alias("user_page_views_zscore"),
    )


def page_views_zscore(lms: Tables, exact_mean: bool = False) -> DataFrame:
    """Each enrolled student's page views in a course against classmates, with login identities.

    Two active logins give two rows with equal statistics; a student with no
    active login keeps one row whose identity columns are null.
    """
    z = page_view_zscores(lms["enrollment_dim"], lms["requests"], exact_mean)
    ids = active_identities(lms["user_dim"], lms["pseudonym_dim"])
    courses = lms["course_dim"].select(
        F.col("id").alias("_cid"),
        F.col("canvas_id").alias("canvas_course_id"),
        F.col("code").alias("canvas_course_code"),
        F.col("sis_source_id").alias("sis_course_id"),
    )
    out = z.join(ids, z.user_id == ids.global_user_id, "left").join(courses, z.course_id == courses._cid, "left")
    return out.select(
        "user_id",
        "canvas_user_id",
        "sis_login_id",
        "sis_user_id",
        "course_id",
        "canvas_course_id",
        "canvas_course_code",
        "sis_course_id",
        "user_page_views",
        "avg_course_page_views",
        "stddev_course_page_views",
        "user_page_views_zscore",
    )


def distinct_enrollment_counts(enrollment_dim: DataFrame) -> DataFrame:
    """One row per active or completed student and course, with its enrollment row count."""
    return distinct_enrollments(enrollment_dim).select("user_id", "course_id", "n_rows")


def student_page_views(enrollment_dim: DataFrame, requests: DataFrame) -> DataFrame:
    """Page views per enrolled student and course, zeros included."""
    return page_view_counts(student_population(enrollment_dim), requests)


def course_page_view_stats(enrollment_dim: DataFrame, requests: DataFrame) -> DataFrame:
    """Per course: enrolled students, exact and truncated mean page views, sd in cents."""
    return course_view_stats(student_page_views(enrollment_dim, requests))


def course_activity_ranking(enrollment_dim: DataFrame, requests: DataFrame, course_dim: DataFrame) -> DataFrame:
    """Courses ranked by page views per enrolled student within each term (ties share the lowest rank)."""
    stats = course_page_view_stats(enrollment_dim, requests)
    courses = course_dim.select(F.col("id").alias("course_id"), "enrollment_term_id", F.col("canvas_id").alias("canvas_course_id"))
    w = Window.partitionBy("enrollment_term_id").orderBy(F.col("exact_mean").desc())
    return (
        stats.join(courses, "course_id", "inner")
        .withColumn("rank", F.rank().over(w).cast("int"))
        .select("enrollment_term_id", "course_id", "canvas_course_id", "exact_mean", "rank")
    )


def inactive_students(enrollment_dim: DataFrame, requests: DataFrame, as_of: str = INACTIVE_AS_OF, days: int = INACTIVE_DAYS) -> DataFrame:
    """Active students with no page view of their course in the ``days`` before ``as_of``.

    ``last_view_at`` is the latest page view before ``as_of``, null if none.
    """
    now = _ts(as_of)
    last = (
        course_page_views(requests)
        .filter(F.col("timestamp") < now)
        .groupBy("user_id", "course_id")
        .agg(F.max("timestamp").alias("last_view_at"))
    )
    pop = student_population(enrollment_dim, ("active",))
    cutoff = F.timestamp_add("DAY", F.lit(-days), now)
    return (
        pop.join(last, ["user_id", "course_id"], "left")
        .filter(F.col("last_view_at").isNull() | (F.col("last_view_at") < cutoff))
        .select("user_id", "course_id", "last_view_at")
    )


def weekly_page_views_zscore(enrollment_dim: DataFrame, requests: DataFrame) -> DataFrame:
    """Week-by-week page views of every enrolled student against classmates.

    Weeks start Monday 00:00. A (course, week) appears when some population
    member viewed the course that week; then every member of the course gets a
    row, with 0 views if idle.
    """
    pop = student_population(enrollment_dim)
    weekly = (
        course_page_views(requests)
        .filter(F.col("timestamp").isNotNull())
        .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("timestamp"))))
        .groupBy("user_id", "course_id", "week_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(pop, ["user_id", "course_id"], "inner")
    )
    # Course-weeks with at least one view. Summing ``n`` (rather than taking
    # distinct keys) keeps this branch's input identical to the one joined
    # below, so the request scan and its aggregation run once and are reused.
    course_weeks = (
        weekly.groupBy("course_id", "week_start")
        .agg(F.sum("n").alias("_views"))
        .filter(F.col("_views") > 0)
        .select("course_id", "week_start")
    )
    # Every member of a course for every week it was viewed; a course with a
    # very large roster is salted so its grid is built by many tasks.
    grid = salted_join(pop, course_weeks, ["course_id"])
    views = grid.join(weekly, ["course_id", "week_start", "user_id"], "left").select(
        "course_id", "week_start", "user_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("views")
    )
    z = group_zscore(views, ["course_id", "week_start"], "views")
    return z.select(
        "course_id",
        "week_start",
        "user_id",
        "views",
        F.col("mean").alias("avg_views"),
        F.col("stddev").alias("stddev_views"),
        "zscore",
    )


# ---------------------------------------------------------------- submissions


def judged_submissions(lms: Tables) -> DataFrame:
    """Submission facts of published assignments with their effective due date.

    Columns: short user, course and assignment ids, the submission state,
    effective ``due_at`` (latest active override if any, even when earlier,
    else the assignment's), ``submitted_at``, score, grade, points.
    """
    fact = lms["submission_fact"].select("submission_id", "assignment_id", "course_id", "user_id", "score")
    sub = lms["submission_dim"].select(F.col("id").alias("submission_id"), "workflow_state", "submitted_at", "grade")
    users = lms["user_dim"].select(F.col("id").alias("user_id"), F.col("canvas_id").alias("canvas_user_id"))
    courses = lms["course_dim"].select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"))
    assignments = (
        lms["assignment_dim"]
        .filter(F.col("workflow_state") == "published")
        .select(
            F.col("id").alias("assignment_id"),
            F.col("canvas_id").alias("canvas_assignment_id"),
            F.col("due_at").alias("assignment_due_at"),
            "points_possible",
        )
    )
    overrides = latest_override(lms["assignment_override_user_rollup_fact"], lms["assignment_override_dim"]).withColumnRenamed(
        "due_at", "override_due_at"
    )
    rows = (
        fact.join(sub, "submission_id", "inner")
        .join(users, "user_id", "inner")
        .join(courses, "course_id", "inner")
        .join(assignments, "assignment_id", "inner")
        .join(overrides, ["assignment_id", "user_id"], "left")
    )
    return rows.select(
        F.col("canvas_user_id").alias("user_id"),
        F.col("canvas_course_id").alias("course_id"),
        F.col("canvas_assignment_id").alias("assignment_id"),
        "workflow_state",
        F.coalesce(F.col("override_due_at"), F.col("assignment_due_at")).alias("due_at"),
        "submitted_at",
        "score",
        "grade",
        "points_possible",
    )


def assignment_submissions_scores(lms: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status, effective due date, score and grade of each submission to a published assignment."""
    rows = judged_submissions(lms)
    status = submission_status("workflow_state", "submitted_at", "due_at", _ts(as_of))
    return rows.select(
        "user_id",
        "course_id",
        "assignment_id",
        status.alias("assignment_status"),
        "due_at",
        "submitted_at",
        "score",
        "grade",
        "points_possible",
    )


def _status_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.count_if(F.col("assignment_status") == s).alias(f"n_{s}") for s in STATUSES]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("n_total"))


def assignment_status_summary(scores: DataFrame) -> DataFrame:
    """Per (course_id, assignment_id): submissions by status and in total."""
    return _status_counts(scores, ["course_id", "assignment_id"]).select(
        "course_id", "assignment_id", *[f"n_{s}" for s in STATUSES], "n_total"
    )


def student_missing_rate(scores: DataFrame) -> DataFrame:
    """Per (user_id, course_id): rows, missing and late counts and their shares."""
    g = scores.groupBy("user_id", "course_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("assignment_status") == "missing").alias("n_missing"),
        F.count_if(F.col("assignment_status") == "late").alias("n_late"),
    )
    return g.select(
        "user_id",
        "course_id",
        "n_rows",
        "n_missing",
        "n_late",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
    )


def effective_due_dates(lms: Tables) -> DataFrame:
    """Effective due date per (assignment_id, user_id) with a submission to a published assignment."""
    pairs = lms["submission_dim"].select("assignment_id", "user_id").distinct()
    assignments = (
        lms["assignment_dim"]
        .filter(F.col("workflow_state") == "published")
        .select(F.col("id").alias("assignment_id"), F.col("due_at").alias("assignment_due_at"))
    )
    overrides = latest_override(lms["assignment_override_user_rollup_fact"], lms["assignment_override_dim"]).withColumnRenamed(
        "due_at", "override_due_at"
    )
    rows = pairs.join(assignments, "assignment_id", "inner").join(overrides, ["assignment_id", "user_id"], "left")
    return rows.select(
        "assignment_id",
        "user_id",
        "override_due_at",
        F.coalesce(F.col("override_due_at"), F.col("assignment_due_at")).alias("due_at"),
        F.col("override_due_at").isNotNull().alias("is_overridden"),
    )


def submission_status_history(lms: Tables, first_day: str = TERM_FIRST_DAY, last_day: str = TERM_LAST_DAY) -> DataFrame:
    """Status mix of all submissions for each day, judged at the end of that day.

    Only unsubmitted work changes with time: it turns from 'unsubmitted' to
    'missing' on the calendar day of its due date. So each submission emits at
    most three (status, day, +/-1) deltas, those are summed per (status, day),
    and a running sum over days gives each day's counts. The work over the data
    is one pass with map-side aggregation; only the per-day table is ordered.
    """
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    rows = judged_submissions(lms)
    unsubmitted = F.col("workflow_state").eqNullSafe("unsubmitted")
    fixed = submission_status("workflow_state", "submitted_at", "due_at", F.lit(None).cast("timestamp_ntz"))
    due_day = F.greatest(F.to_date("due_at"), first)

    def delta(status, day, n):
        return F.struct(F.lit(status).alias("assignment_status") if isinstance(status, str) else status.alias("assignment_status"),
                        day.alias("snapshot_date"), F.lit(n).alias("delta"))

    deltas = rows.select(
        F.explode(
            F.when(~unsubmitted, F.array(delta(fixed, first, 1)))
            .when(F.col("due_at").isNull(), F.array(delta("unsubmitted", first, 1)))
            .otherwise(F.array(delta("unsubmitted", first, 1), delta("unsubmitted", due_day, -1), delta("missing", due_day, 1)))
        ).alias("d")
    ).select("d.*")
    deltas = deltas.filter(F.col("snapshot_date") <= last).groupBy("assignment_status", "snapshot_date").agg(
        F.sum("delta").alias("delta")
    )
    spark = rows.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(first, last)).alias("snapshot_date"),
    ).select(
        F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("assignment_status"),
        "snapshot_date",
        F.lit(0).cast("long").alias("delta"),
    )
    per_day = deltas.unionByName(grid).groupBy("assignment_status", "snapshot_date").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("assignment_status").orderBy("snapshot_date")
    return (
        per_day.withColumn("n_rows", F.sum("delta").over(w).cast("long"))
        .filter(F.col("n_rows") > 0)
        .select("snapshot_date", "assignment_status", "n_rows")
    )


# ---------------------------------------------------------------- course scores


def user_course_scores(lms: Tables) -> DataFrame:
    """Current and final score of each active student enrollment, by short ids.

    Rows are per enrollment and score row: a student in two sections appears
    twice, an enrollment without a score row disappears.
    """
    enr = lms["enrollment_dim"].filter((F.col("type") == "StudentEnrollment") & (F.col("workflow_state") == "active")).select(
        F.col("id").alias("enrollment_id"), "user_id", "course_id"
    )
    scores = lms["course_score_fact"].select("enrollment_id", "current_score", "final_score")
    users = lms["user_dim"].select(F.col("id").alias("user_id"), F.col("canvas_id").alias("canvas_user_id"))
    courses = lms["course_dim"].select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"))
    rows = enr.join(scores, "enrollment_id", "inner").join(users, "user_id", "inner").join(courses, "course_id", "inner")
    return rows.select(
        F.col("canvas_user_id").alias("user_id"),
        F.col("canvas_course_id").alias("course_id"),
        "current_score",
        "final_score",
    )


def course_score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of final scores per course (rank error about 1/accuracy)."""
    q = F.percentile_approx("final_score", [0.25, 0.5, 0.75], accuracy)
    return (
        scores.filter(F.col("final_score").isNotNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q"))
        .select("course_id", "n_scores", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def student_course_engagement(lms: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One advising row per enrolled student and course.

    Joins page views and z-score, missing and late counts at ``as_of`` and the
    greatest current and final scores, all reported by short ids.
    """
    z = page_view_zscores(lms["enrollment_dim"], lms["requests"])
    users = lms["user_dim"].select(F.col("id").alias("user_id"), F.col("canvas_id").alias("canvas_user_id"))
    courses = lms["course_dim"].select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"))
    base = z.join(users, "user_id", "inner").join(courses, "course_id", "inner").select(
        "canvas_user_id", "canvas_course_id", "user_page_views", "user_page_views_zscore"
    )
    status = (
        assignment_submissions_scores(lms, as_of)
        .groupBy(F.col("user_id").alias("canvas_user_id"), F.col("course_id").alias("canvas_course_id"))
        .agg(
            F.count_if(F.col("assignment_status") == "missing").alias("n_missing"),
            F.count_if(F.col("assignment_status") == "late").alias("n_late"),
        )
    )
    scores = (
        user_course_scores(lms)
        .groupBy(F.col("user_id").alias("canvas_user_id"), F.col("course_id").alias("canvas_course_id"))
        .agg(F.max("current_score").alias("current_score"), F.max("final_score").alias("final_score"))
    )
    keys = ["canvas_user_id", "canvas_course_id"]
    return base.join(status, keys, "left").join(scores, keys, "left").select(
        *keys,
        "user_page_views",
        "user_page_views_zscore",
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
        "current_score",
        "final_score",
    )


# ---------------------------------------------------------------- enrollment structure


PAIR_CHUNK = 256


def co_enrollment_pairs(enrollment_dim: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Pairs of courses (course_a < course_b) sharing enrolled students, with the count.

    Each student contributes every pair of their courses, which is also what
    the result holds, so the work is that of the result. To keep a student
    with a very large course load (a test or shared account) from enumerating
    all of their pairs in one task, each student's courses are hashed into
    ``ceil(n / chunk)`` parts, and the pairs are enumerated per cell of the
    parts-by-parts grid: every pair lands in exactly one cell, and no cell
    holds more than about ``chunk`` courses per side. A student with at most
    ``chunk`` courses has a single cell and no copies. Pair counts are
    combined map-side before the final shuffle.
    """
    sc = (
        enrollment_dim.filter(
            (F.col("type") == "StudentEnrollment")
            & F.col("workflow_state").isin("active", "completed")
            & F.col("user_id").isNotNull()
            & F.col("course_id").isNotNull()
        )
        .select("user_id", "course_id")
        .distinct()
    )
    # Only students with more than ``chunk`` courses need several parts; there
    # are at most (rows / chunk) of them, so they are broadcast and everyone
    # else joins as one part, with no shuffle and no task per student.
    load = (
        sc.groupBy("user_id")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_parts"))
        .filter(F.col("_parts") > 1)
    )
    sc = (
        sc.join(F.broadcast(load), "user_id", "left")
        .withColumn("_parts", F.coalesce(F.col("_parts"), F.lit(1)))
        .withColumn("_part", F.pmod(F.xxhash64("course_id"), F.col("_parts")).cast("int"))
    )
    cells = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    a = sc.select("user_id", F.col("_part").alias("_pa"), cells.alias("_pb"), F.col("course_id").alias("course_a"))
    b = sc.select("user_id", cells.alias("_pa"), F.col("_part").alias("_pb"), F.col("course_id").alias("course_b"))
    return (
        a.join(b, ["user_id", "_pa", "_pb"], "inner")
        .filter(F.col("course_a") < F.col("course_b"))
        .groupBy("course_a", "course_b")
        .agg(F.count(F.lit(1)).alias("shared_students"))
    )


def term_ids(course_dim: DataFrame) -> DataFrame:
    """Each course with its term's short id and term code (null when unknown)."""
    sid = short_id("enrollment_term_id")
    return course_dim.select(
        F.col("id").alias("course_id"),
        F.col("canvas_id").alias("canvas_course_id"),
        "enrollment_term_id",
        sid.alias("term_short_id"),
        term_code(sid).alias("term_code"),
    )


# ------------------------------------------------------------------ the same results as SQL
# DuckDB SQL over the snapshot tables registered as views under their names.
# Each states what its query returns in the join-then-aggregate form, so that
# tests check the rewrites above against it.

_POP = """SELECT DISTINCT user_id, course_id FROM enrollment_dim
  WHERE type = 'StudentEnrollment' AND workflow_state IN ('active', 'completed')
    AND user_id IS NOT NULL AND course_id IS NOT NULL"""

_PAGE_VIEW = """r.url IS NOT NULL AND r.url LIKE '/courses/%'
    AND r.url NOT LIKE '/courses/%/files/%module_item_id%'
    AND r.url NOT LIKE '/courses/%/files/%/inline_view'
    AND r.url NOT LIKE '/courses/%/modules/items/assignment_info'
    AND r.url NOT LIKE '/courses/%/modules/progressions'"""

_VIEWS = f"""SELECT p.user_id, p.course_id, count(r.user_id) AS n
  FROM ({_POP}) p LEFT JOIN requests r
    ON r.user_id = p.user_id AND r.course_id = p.course_id AND {_PAGE_VIEW}
  GROUP BY p.user_id, p.course_id"""

_STATS = f"""SELECT course_id, count(*) AS n_students, avg(n) AS exact_mean,
    CAST(floor(sum(n) / count(*)) AS DOUBLE) AS avg_v,
    CAST(stddev_pop(n) AS DECIMAL(14,2)) AS sd
  FROM ({_VIEWS}) GROUP BY course_id"""

ACTIVE_IDENTITIES_SQL = """
SELECT u.id AS global_user_id, u.canvas_id AS canvas_user_id, p.unique_name AS sis_login_id, p.sis_user_id
FROM user_dim u JOIN pseudonym_dim p ON p.user_id = u.id
WHERE p.workflow_state = 'active'
"""

DUPLICATE_LOGINS_SQL = """
SELECT p.user_id, u.canvas_id AS canvas_user_id, count(*) AS n_active_logins
FROM pseudonym_dim p JOIN user_dim u ON u.id = p.user_id
WHERE p.workflow_state = 'active'
GROUP BY p.user_id, u.canvas_id HAVING count(*) >= 2
"""

DISTINCT_ENROLLMENTS_SQL = """
SELECT user_id, course_id, count(*) AS n_rows FROM enrollment_dim
WHERE type = 'StudentEnrollment' AND workflow_state IN ('active', 'completed')
  AND user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY user_id, course_id
"""

PAGE_VIEW_COUNTS_SQL = f"SELECT user_id, course_id, n AS user_page_views FROM ({_VIEWS})"

COURSE_VIEW_STATS_SQL = f"""
SELECT course_id, n_students, exact_mean, avg_v AS avg_course_page_views, sd AS stddev_course_page_views
FROM ({_STATS})
"""

PAGE_VIEWS_ZSCORE_SQL = f"""
WITH v AS ({_VIEWS}), s AS ({_STATS}),
ident AS ({ACTIVE_IDENTITIES_SQL})
SELECT v.user_id, i.canvas_user_id, i.sis_login_id, i.sis_user_id,
  v.course_id, c.canvas_id AS canvas_course_id, c.code AS canvas_course_code, c.sis_source_id AS sis_course_id,
  v.n AS user_page_views, s.avg_v AS avg_course_page_views, s.sd AS stddev_course_page_views,
  CASE WHEN s.sd > 0 THEN (v.n - s.avg_v) / CAST(s.sd AS DOUBLE) ELSE 0.0 END AS user_page_views_zscore
FROM v JOIN s ON s.course_id = v.course_id
LEFT JOIN ident i ON i.global_user_id = v.user_id
LEFT JOIN course_dim c ON c.id = v.course_id
"""

COURSE_ACTIVITY_RANKING_SQL = f"""
SELECT c.enrollment_term_id, s.course_id, c.canvas_id AS canvas_course_id, s.exact_mean,
  CAST(rank() OVER (PARTITION BY c.enrollment_term_id ORDER BY s.exact_mean DESC) AS INTEGER) AS rank
FROM ({_STATS}) s JOIN course_dim c ON c.id = s.course_id
"""

INACTIVE_STUDENTS_SQL = f"""
WITH pop AS (SELECT DISTINCT user_id, course_id FROM enrollment_dim
  WHERE type = 'StudentEnrollment' AND workflow_state = 'active'
    AND user_id IS NOT NULL AND course_id IS NOT NULL),
pv AS (SELECT r.user_id, r.course_id, r.timestamp FROM requests r
  WHERE {_PAGE_VIEW} AND r.timestamp < TIMESTAMP '{INACTIVE_AS_OF}')
SELECT p.user_id, p.course_id, max(pv.timestamp) AS last_view_at
FROM pop p LEFT JOIN pv ON pv.user_id = p.user_id AND pv.course_id = p.course_id
GROUP BY p.user_id, p.course_id
HAVING count(*) FILTER (WHERE pv.timestamp >= TIMESTAMP '{INACTIVE_AS_OF}' - INTERVAL {INACTIVE_DAYS} DAY) = 0
"""

WEEKLY_PAGE_VIEWS_ZSCORE_SQL = f"""
WITH pop AS ({_POP}),
pv AS (SELECT r.user_id, r.course_id, CAST(date_trunc('week', r.timestamp) AS DATE) AS week_start
  FROM requests r JOIN pop p ON p.user_id = r.user_id AND p.course_id = r.course_id
  WHERE {_PAGE_VIEW} AND r.timestamp IS NOT NULL),
weeks AS (SELECT DISTINCT course_id, week_start FROM pv),
grid AS (SELECT p.course_id, w.week_start, p.user_id FROM pop p JOIN weeks w ON w.course_id = p.course_id),
v AS (SELECT g.course_id, g.week_start, g.user_id, count(pv.user_id) AS views
  FROM grid g LEFT JOIN pv ON pv.course_id = g.course_id AND pv.week_start = g.week_start AND pv.user_id = g.user_id
  GROUP BY 1, 2, 3),
s AS (SELECT course_id, week_start, CAST(floor(sum(views) / count(*)) AS DOUBLE) AS avg_views,
  CAST(stddev_pop(views) AS DECIMAL(14,2)) AS stddev_views FROM v GROUP BY 1, 2)
SELECT v.course_id, v.week_start, v.user_id, v.views, s.avg_views, s.stddev_views,
  CASE WHEN s.stddev_views > 0 THEN (v.views - s.avg_views) / CAST(s.stddev_views AS DOUBLE) ELSE 0.0 END AS zscore
FROM v JOIN s ON s.course_id = v.course_id AND s.week_start = v.week_start
"""

_LATEST_OVERRIDE = """SELECT r.assignment_id, r.user_id, max(o.due_at) AS due_at
  FROM assignment_override_user_rollup_fact r
  LEFT JOIN assignment_override_dim o ON o.id = r.assignment_override_id AND o.workflow_state = 'active'
  GROUP BY r.assignment_id, r.user_id"""

LATEST_OVERRIDE_SQL = _LATEST_OVERRIDE


def _judged_sql(as_of: str) -> str:
    due = "coalesce(lo.due_at, a.due_at)"
    return f"""
SELECT u.canvas_id AS user_id, c.canvas_id AS course_id, a.canvas_id AS assignment_id,
  CASE WHEN s.workflow_state = 'unsubmitted' AND {due} < TIMESTAMP '{as_of}' THEN 'missing'
       WHEN s.workflow_state = 'unsubmitted' THEN 'unsubmitted'
       WHEN {due} < s.submitted_at THEN 'late'
       WHEN s.submitted_at IS NULL OR {due} IS NULL THEN 'submitted'
       ELSE 'on_time' END AS assignment_status,
  {due} AS due_at, s.submitted_at, f.score, s.grade, a.points_possible
FROM submission_fact f
JOIN submission_dim s ON s.id = f.submission_id
JOIN user_dim u ON u.id = f.user_id
JOIN course_dim c ON c.id = f.course_id
JOIN assignment_dim a ON a.id = f.assignment_id AND a.workflow_state = 'published'
LEFT JOIN ({_LATEST_OVERRIDE}) lo ON lo.assignment_id = f.assignment_id AND lo.user_id = f.user_id
"""


ASSIGNMENT_SUBMISSIONS_SCORES_SQL = _judged_sql(DEFAULT_AS_OF)

ASSIGNMENT_STATUS_SUMMARY_SQL = f"""
SELECT course_id, assignment_id,
  count(*) FILTER (WHERE assignment_status = 'missing') AS n_missing,
  count(*) FILTER (WHERE assignment_status = 'unsubmitted') AS n_unsubmitted,
  count(*) FILTER (WHERE assignment_status = 'late') AS n_late,
  count(*) FILTER (WHERE assignment_status = 'submitted') AS n_submitted,
  count(*) FILTER (WHERE assignment_status = 'on_time') AS n_on_time,
  count(*) AS n_total
FROM ({ASSIGNMENT_SUBMISSIONS_SCORES_SQL}) GROUP BY course_id, assignment_id
"""

STUDENT_MISSING_RATE_SQL = f"""
SELECT user_id, course_id, count(*) AS n_rows,
  count(*) FILTER (WHERE assignment_status = 'missing') AS n_missing,
  count(*) FILTER (WHERE assignment_status = 'late') AS n_late,
  (count(*) FILTER (WHERE assignment_status = 'missing')) / count(*) AS missing_share,
  (count(*) FILTER (WHERE assignment_status = 'late')) / count(*) AS late_share
FROM ({ASSIGNMENT_SUBMISSIONS_SCORES_SQL}) GROUP BY user_id, course_id
"""

EFFECTIVE_DUE_DATES_SQL = f"""
SELECT p.assignment_id, p.user_id, lo.due_at AS override_due_at,
  coalesce(lo.due_at, a.due_at) AS due_at, lo.due_at IS NOT NULL AS is_overridden
FROM (SELECT DISTINCT assignment_id, user_id FROM submission_dim) p
JOIN assignment_dim a ON a.id = p.assignment_id AND a.workflow_state = 'published'
LEFT JOIN ({_LATEST_OVERRIDE}) lo ON lo.assignment_id = p.assignment_id AND lo.user_id = p.user_id
"""

SUBMISSION_STATUS_HISTORY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date
  FROM generate_series(DATE '{TERM_FIRST_DAY}', DATE '{TERM_LAST_DAY}', INTERVAL 1 DAY) t(d)),
base AS (
  SELECT s.workflow_state AS st, coalesce(lo.due_at, a.due_at) AS due_at, s.submitted_at
  FROM submission_fact f
  JOIN submission_dim s ON s.id = f.submission_id
  JOIN user_dim u ON u.id = f.user_id
  JOIN course_dim c ON c.id = f.course_id
  JOIN assignment_dim a ON a.id = f.assignment_id AND a.workflow_state = 'published'
  LEFT JOIN ({_LATEST_OVERRIDE}) lo ON lo.assignment_id = f.assignment_id AND lo.user_id = f.user_id),
judged AS (
  SELECT d.snapshot_date,
    CASE WHEN b.st = 'unsubmitted' AND b.due_at < CAST(d.snapshot_date + INTERVAL 1 DAY AS TIMESTAMP) THEN 'missing'
         WHEN b.st = 'unsubmitted' THEN 'unsubmitted'
         WHEN b.due_at < b.submitted_at THEN 'late'
         WHEN b.submitted_at IS NULL OR b.due_at IS NULL THEN 'submitted'
         ELSE 'on_time' END AS assignment_status
  FROM days d CROSS JOIN base b)
SELECT snapshot_date, assignment_status, count(*) AS n_rows FROM judged GROUP BY 1, 2
"""

USER_COURSE_SCORES_SQL = """
SELECT u.canvas_id AS user_id, c.canvas_id AS course_id, s.current_score, s.final_score
FROM enrollment_dim e
JOIN course_score_fact s ON s.enrollment_id = e.id
JOIN user_dim u ON u.id = e.user_id
JOIN course_dim c ON c.id = e.course_id
WHERE e.type = 'StudentEnrollment' AND e.workflow_state = 'active'
"""

STUDENT_COURSE_ENGAGEMENT_SQL = f"""
WITH v AS ({_VIEWS}), s AS ({_STATS}),
z AS (SELECT v.user_id, v.course_id, v.n AS user_page_views,
  CASE WHEN s.sd > 0 THEN (v.n - s.avg_v) / CAST(s.sd AS DOUBLE) ELSE 0.0 END AS user_page_views_zscore
  FROM v JOIN s ON s.course_id = v.course_id),
st AS (SELECT user_id, course_id,
  count(*) FILTER (WHERE assignment_status = 'missing') AS n_missing,
  count(*) FILTER (WHERE assignment_status = 'late') AS n_late
  FROM ({ASSIGNMENT_SUBMISSIONS_SCORES_SQL}) GROUP BY 1, 2),
sc AS (SELECT user_id, course_id, max(current_score) AS current_score, max(final_score) AS final_score
  FROM ({USER_COURSE_SCORES_SQL}) GROUP BY 1, 2)
SELECT u.canvas_id AS canvas_user_id, c.canvas_id AS canvas_course_id, z.user_page_views, z.user_page_views_zscore,
  coalesce(st.n_missing, 0) AS n_missing, coalesce(st.n_late, 0) AS n_late, sc.current_score, sc.final_score
FROM z JOIN user_dim u ON u.id = z.user_id JOIN course_dim c ON c.id = z.course_id
LEFT JOIN st ON st.user_id = u.canvas_id AND st.course_id = c.canvas_id
LEFT JOIN sc ON sc.user_id = u.canvas_id AND sc.course_id = c.canvas_id
"""

CO_ENROLLMENT_PAIRS_SQL = """
WITH sc AS (SELECT DISTINCT user_id, course_id FROM enrollment_dim
  WHERE type = 'StudentEnrollment' AND workflow_state IN ('active', 'completed')
    AND user_id IS NOT NULL AND course_id IS NOT NULL)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students
FROM sc a JOIN sc b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""

TERM_IDS_SQL = f"""
SELECT id AS course_id, canvas_id AS canvas_course_id, enrollment_term_id,
  enrollment_term_id % {SHARD_BASE} AS term_short_id,
  CASE enrollment_term_id % {SHARD_BASE} {" ".join(f"WHEN {sid} THEN '{code}'" for code, sid in TERM_SHORT_IDS.items())} END AS term_code
FROM course_dim
"""
