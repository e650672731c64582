"""Runnable jobs: each reads the lake's tables under ``root`` and returns its result.

Every job has the signature ``job(spark, root) -> DataFrame``. Jobs whose
purpose includes storing or writing something (a stored table, an archive, a
day layout, an export, a stream's sink) do that write and return what was
stored, read back. Stored tables go under the lake root and streaming
checkpoints under the session's checkpoint folder (see ``courselake.session``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courselake.operators import (
    course_view_stats as _course_view_stats,
    distinct_enrollments as _distinct_enrollments,
    latest_override as _latest_override,
    page_view_counts as _page_view_counts,
    student_population,
)
from courselake.plans import analytics as A
from courselake.plans import influence, integrity, timeline
from courselake.plans import clickstream as C
from courselake.plans import models as M
from courselake.plans import requests as R
from courselake.plans import research as RS
from courselake.schemas import schema
from courselake.session import checkpoint_root, lake_path, work_path
from courselake.sources import catalog as catalog_ops
from courselake.sources.sinks import export_table as _export_table
from courselake.sources.sinks import (
    export_lines,
    export_bundle,
    interleaved_layout,
    materialize,
    materialize_split,
    partition_by_day,
    read_day_partitions,
    sorted_layout,
    write_text,
)
from courselake.sources.tables import SNAPSHOT_TABLES, existing_tables, read_table, read_tables, table_path
from courselake import streaming as S

EXTRACT_FROM = "2026-02-01"
EXTRACT_TO = "2026-03-31"
RESEARCH_GROUP = "reading-lab%"


def _t(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, names)


def _source_key(path: str) -> str:
    """Short stable key of a source location, so each source has its own stream state."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


# ------------------------------------------------------------------ student analytics


def assignment_submissions_scores(spark: SparkSession, root: str) -> DataFrame:
    """Submission status table at the default judging time, stored clustered on user, course and assignment."""
    lms = _t(spark, root, "submission_fact", "submission_dim", "user_dim", "assignment_dim", "course_dim",
             "assignment_override_user_rollup_fact", "assignment_override_dim")
    df = A.assignment_submissions_scores(lms)
    return materialize(interleaved_layout(df, ["user_id", "course_id", "assignment_id"]), "assignment_submissions_scores")


def user_course_scores(spark: SparkSession, root: str) -> DataFrame:
    """Course scores of active student enrollments, stored sorted by course."""
    lms = _t(spark, root, "enrollment_dim", "course_score_fact", "user_dim", "course_dim")
    return materialize(sorted_layout(A.user_course_scores(lms), ["course_id", "user_id"]), "user_course_scores")


def page_views_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Page-view z-scores with login identities, stored as a table."""
    lms = _t(spark, root, "enrollment_dim", "requests", "user_dim", "pseudonym_dim", "course_dim")
    return materialize(A.page_views_zscore(lms), "page_views_zscore")


def student_analytics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the three student-analytics tables in order; the first failure stops the run.

    Returns one row per stored table with its step number and row count.
    """
    steps = [assignment_submissions_scores, user_course_scores, page_views_zscore]
    counts = []
    for i, step in enumerate(steps, start=1):
        stored = step(spark, root)
        counts.append(stored.groupBy().count().select(F.lit(i).alias("step"), F.lit(step.__name__).alias("table_name"), F.col("count").alias("n_rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def active_identities(spark: SparkSession, root: str) -> DataFrame:
    """One row per active login of each user: global and short user id, login name, student-system id."""
    t = _t(spark, root, "user_dim", "pseudonym_dim")
    return A.active_identities(t["user_dim"], t["pseudonym_dim"])


def duplicate_logins(spark: SparkSession, root: str) -> DataFrame:
    """Users holding more than one active login, whose analytics rows repeat once per login."""
    t = _t(spark, root, "user_dim", "pseudonym_dim")
    return A.duplicate_logins(t["user_dim"], t["pseudonym_dim"])


def latest_override(spark: SparkSession, root: str) -> DataFrame:
    """Latest active override due date for each assignment and student an override covers."""
    t = _t(spark, root, "assignment_override_user_rollup_fact", "assignment_override_dim")
    return _latest_override(t["assignment_override_user_rollup_fact"], t["assignment_override_dim"])


def distinct_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """One row per student and course with an active or completed student enrollment, with its row count."""
    return _distinct_enrollments(read_table(spark, root, "enrollment_dim"))


def page_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page views of each enrolled student in each course, 0 for students who viewed nothing."""
    t = _t(spark, root, "enrollment_dim", "requests")
    return _page_view_counts(student_population(t["enrollment_dim"]), t["requests"])


def course_view_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per course: enrolled students, truncated and exact mean page views, population sd in cents."""
    return _course_view_stats(page_view_counts(spark, root))


def course_activity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Courses ranked within their term by page views per enrolled student."""
    t = _t(spark, root, "enrollment_dim", "requests", "course_dim")
    return A.course_activity_ranking(t["enrollment_dim"], t["requests"], t["course_dim"])


def inactive_students(spark: SparkSession, root: str) -> DataFrame:
    """Active students with no page view of their course in the two weeks before the judging time."""
    t = _t(spark, root, "enrollment_dim", "requests")
    return A.inactive_students(t["enrollment_dim"], t["requests"])


def weekly_page_views_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolled student's weekly page views against classmates, as z-scores per course and week."""
    t = _t(spark, root, "enrollment_dim", "requests")
    return A.weekly_page_views_zscore(t["enrollment_dim"], t["requests"])


def term_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each course tagged with its term's short id and term code."""
    return A.term_ids(read_table(spark, root, "course_dim"))


def _submission_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return _t(spark, root, "submission_fact", "submission_dim", "user_dim", "assignment_dim", "course_dim",
              "assignment_override_user_rollup_fact", "assignment_override_dim")


def assignment_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per assignment, counts of missing, unsubmitted, late, undated and on-time submissions."""
    return A.assignment_status_summary(A.assignment_submissions_scores(_submission_tables(spark, root)))


def student_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per student and course, the share of submissions that are missing or late."""
    return A.student_missing_rate(A.assignment_submissions_scores(_submission_tables(spark, root)))


def effective_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Effective due date of every published assignment for every student with a submission, overrides applied."""
    return A.effective_due_dates(_t(spark, root, "submission_dim", "assignment_dim", "assignment_override_user_rollup_fact",
                                    "assignment_override_dim"))


def submission_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day status mix of all submissions over the term, each day judged at its end."""
    return A.submission_status_history(_submission_tables(spark, root))


def course_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of active students' final scores in each course."""
    lms = _t(spark, root, "enrollment_dim", "course_score_fact", "user_dim", "course_dim")
    return A.course_score_quantiles(A.user_course_scores(lms))


def student_course_engagement(spark: SparkSession, root: str) -> DataFrame:
    """One advising row per enrolled student and course: page-view z-score, missing and late counts, scores."""
    return A.student_course_engagement(read_tables(spark, root, SNAPSHOT_TABLES))


def co_enrollment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of courses sharing enrolled students, with the number of shared students."""
    return A.co_enrollment_pairs(read_table(spark, root, "enrollment_dim"))


def predict_at_risk_students(spark: SparkSession, root: str) -> DataFrame:
    """Logistic-regression risk of a low final score for each active student enrollment."""
    return M.predict_at_risk_students(read_tables(spark, root, SNAPSHOT_TABLES))


def student_activity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means activity profiles of enrolled students."""
    return M.student_activity_clusters(read_tables(spark, root, SNAPSHOT_TABLES))


# ------------------------------------------------------------------ request log


def course_daily_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct viewers per course per day."""
    return R.course_daily_page_views(read_table(spark, root, "requests"))


def approx_course_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct users sending requests to each course."""
    return R.approx_course_users(read_table(spark, root, "requests"))


def interaction_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request handling time per controller."""
    return R.interaction_time_quantiles(read_table(spark, root, "requests"))


def top_course_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-viewed pages of each course."""
    return R.top_course_pages(read_table(spark, root, "requests"))


def request_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's requests cut into sessions at gaps of more than 30 minutes."""
    return R.request_sessions(read_table(spark, root, "requests"))


def pseudonymize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Research copy of course requests: users as MD5 pseudonyms, network identifiers removed."""
    t = _t(spark, root, "requests", "user_dim", "course_dim")
    return R.pseudonymize_requests(t["requests"], t["user_dim"], t["course_dim"])


def course_time_on_task(spark: SparkSession, root: str) -> DataFrame:
    """Requests and estimated active time of each user in each course."""
    return R.course_time_on_task(read_table(spark, root, "requests"))


def _research_members(tables: dict[str, DataFrame], research_group: str) -> DataFrame:
    access = RS.research_data_access_dict(tables["data_access_dict"], research_group)
    return RS.research_user_enrollments(tables["users"], RS.research_courses(tables["courses"], access))


def research_activities(spark: SparkSession, root: str, research_group: str = RESEARCH_GROUP) -> DataFrame:
    """Member activities in the courses granted to a research group, with both people as pseudonyms."""
    t = _t(spark, root, "data_access_dict", "courses", "users", "activities")
    return RS.research_activities(t["activities"], _research_members(t, research_group))


def research_mixpanel_events(spark: SparkSession, root: str, research_group: str = RESEARCH_GROUP) -> DataFrame:
    """Clickstream events of members of the courses granted to a research group, with users as pseudonyms."""
    t = _t(spark, root, "data_access_dict", "courses", "users", "clickstream_raw")
    return RS.research_mixpanel_events(t["clickstream_raw"], _research_members(t, research_group))


def member_influence(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of each course's members over who acts on whose contributions."""
    return influence.member_influence(read_table(spark, root, "activities"))


def research_extracts(spark: SparkSession, root: str, research_group: str = RESEARCH_GROUP, date: str | None = None) -> DataFrame:
    """Export everything that a research group may see, as far as its tables exist; return each exported table's row count.

    The tables go to one folder each under the group and ``date`` (by default
    today). Rows are counted while they are written. ``research_export`` does
    the same for a lake that keeps the tool's and the LMS tables apart.
    """
    checkpoint_root(spark)
    tables = existing_tables(spark, root, {*RS.APP_INPUTS, *RS.LMS_INPUTS, "clickstream_raw"})
    if "clickstream_raw" in tables:
        tables.setdefault("mixpanel_events", tables["clickstream_raw"])
    extracts = RS.research_extracts(tables, tables, research_group, stage=lambda df: df.checkpoint())
    written = {("users" if name == "tool_users" else name): Observation(name) for name in extracts}
    observed = {name: rows.observe(count, F.count(F.lit(1)).alias("n")) for (name, count), rows in zip(written.items(), extracts.values())}
    day = date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    export_bundle(observed, lake_path(spark, "research"), _group_folder(research_group), day)
    # A table found to be empty may be written without a count.
    return spark.createDataFrame([(name, count.get.get("n", 0)) for name, count in written.items()], "table_name string, row_count long")


def research_timeline(spark: SparkSession, root: str, research_group: str = RESEARCH_GROUP) -> DataFrame:
    """Everything that people did in a research group's courses, in both systems, under one pseudonym each."""
    t = _t(spark, root, "data_access_dict", "course_dim", "user_dim", "requests", "assignment_dim", "submission_dim",
           "courses", "users", "clickstream_raw", "activities")
    return timeline.research_timeline(t, research_group)


def _group_folder(research_group: str) -> str:
    """The pattern of a research group without its wildcards."""
    return research_group.replace("%", "").replace("_", "").strip("-") or "all"


def snapshot_integrity(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each snapshot table point to nothing, per link to another table."""
    return integrity.snapshot_integrity(_t(spark, root, *integrity.LINKED_TABLES))


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log with repeated deliveries removed: one row per request id."""
    return R.dedupe_requests(read_table(spark, root, "requests"))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean request log and the quarantined rows; return the quarantine.

    The log is read and checked once: rows are written together, split by
    outcome, and the two tables point at the two halves.
    """
    requests = read_table(spark, root, "requests")
    stored = materialize_split(
        R.checked_requests(requests),
        "check",
        {"clean": ("requests_clean", requests.columns), "quarantine": ("requests_quarantine", R.QUARANTINE_COLUMNS)},
    )
    return stored["requests_quarantine"]


def convert_request_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the whole request log as a snappy Parquet archive, replacing the previous one."""
    dest = lake_path(spark, "archive", "requests_parquet")
    requests = spark.read.schema(schema("requests")).parquet(table_path(root, "requests"))
    requests.write.mode("overwrite").option("compression", "snappy").parquet(dest)
    return spark.read.schema(schema("requests")).parquet(dest)


def partition_requests_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Lay the request log out in one folder per ``timestamp_day`` and read it back whole."""
    dest = lake_path(spark, "layout", "requests_by_day")
    partition_by_day(read_table(spark, root, "requests"), dest)
    return read_day_partitions(spark, dest, schema("requests"))


def _stream_paths(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    """Sink folder of a streamed table, and its checkpoint keyed by that sink.

    Each source gets its own sink, and each sink its own checkpoint, so state
    and output can never belong to different runs.
    """
    data = lake_path(spark, "streams", _source_key(source), name)
    return data, work_path(spark, "streams", _source_key(data))


def stream_requests(spark: SparkSession, root: str) -> DataFrame:
    """Append newly arrived request files to the streamed request table (restart-safe); rebuild it when files were retired."""
    data, state = _stream_paths(spark, table_path(root, "requests"), "requests")
    return S.stream_current_requests(spark, root, data, state, file_glob="requests.parquet")


def hourly_course_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming per-course hourly requests and distinct users, exact under late rows."""
    data, state = _stream_paths(spark, table_path(root, "requests"), "hourly_course_activity")
    return S.hourly_course_activity_stream(
        spark,
        root,
        posixpath.join(data, "partials"),
        posixpath.join(data, "result"),
        state,
        file_glob="requests.parquet",
    )


# ------------------------------------------------------------------ clickstream


def flatten_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per usable raw clickstream line: event, user, time and object ids."""
    return C.flatten_clickstream(read_table(spark, root, "clickstream_raw"))


def quarantine_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Write lines that cannot be attributed to a user and time, with reasons, and return them."""
    dest = lake_path(spark, "quarantine", "clickstream")
    C.quarantine_clickstream(read_table(spark, root, "clickstream_raw")).write.mode("overwrite").parquet(dest)
    return spark.read.schema("event string, reason string").parquet(dest)


def extract_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw lines of the default date range as a text folder, replacing the last extract."""
    dest = lake_path(spark, "extracts", "clickstream")
    write_text(C.select_clickstream(read_table(spark, root, "clickstream_raw"), EXTRACT_FROM, EXTRACT_TO), dest)
    return spark.read.option("lineSep", "\n").text(dest).select(F.col("value").alias("event"))


def clickstream_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily event counts and distinct users per clickstream event name."""
    return C.clickstream_daily_counts(read_table(spark, root, "clickstream_raw"))


def approx_daily_clickstream_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clickstream users per day, for dashboards over large volumes."""
    return C.approx_daily_clickstream_users(read_table(spark, root, "clickstream_raw"))


def clickstream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each tool user's clickstream events cut into sessions at gaps of more than 30 minutes."""
    return C.clickstream_sessions(read_table(spark, root, "clickstream_raw"))


def stream_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Parse arriving clickstream lines into the flattened event table (restart-safe)."""
    data, state = _stream_paths(spark, table_path(root, "clickstream_raw"), "clickstream")
    return S.stream_clickstream(
        spark,
        root,
        posixpath.join(data, "events"),
        posixpath.join(data, "quarantine"),
        state,
        file_glob="clickstream_raw.parquet",
    )


# ------------------------------------------------------------------ export and catalog


def export_table(spark: SparkSession, root: str) -> DataFrame:
    """Export the course table as gzip TSV text; return its lines, which may hold line feeds, with their ordinal."""
    courses = read_table(spark, root, "course_dim")
    _export_table(courses, lake_path(spark, "exports", "course_dim"), single_file=True)
    return export_lines(courses)


def research_export(
    spark: SparkSession,
    app_root: str,
    lms_root: str,
    group: str,
    dest_root: str,
    date: str,
    folder: str | None = None,
    base_url: str = RS.DEFAULT_BOARD_BASE_URL,
    include_identified: bool = False,
    salt: str | None = None,
) -> list[str]:
    """Export one research group's bundle as tab-separated text, one folder per table.

    Reads the collaboration tool's tables under ``app_root`` and the LMS
    tables under ``lms_root`` (``<name>.parquet`` each). ``group`` is the SQL
    ``LIKE`` pattern of the research group; the bundle goes to
    ``<dest_root>/<folder>/<date>/<table>``, with ``folder`` defaulting to the
    pattern without wildcards. The scoped parents are checkpointed to the
    session's checkpoint folder, so each is computed once and a lost executor
    does not recompute the scoping. Tables are exported in order, and the
    first failure stops the export.
    """
    checkpoint_root(spark)
    app = existing_tables(spark, app_root, RS.APP_INPUTS)
    lms = existing_tables(spark, lms_root, RS.LMS_INPUTS)
    extracts = RS.research_extracts(app, lms, group, base_url, include_identified, salt, stage=lambda df: df.checkpoint())
    return export_bundle(extracts, dest_root, folder or _group_folder(group), date)


def register_snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare (or repoint) the snapshot database's tables over ``root`` and drop any others; return each table's row count."""
    locations = {name: table_path(root, name) for name in SNAPSHOT_TABLES}
    catalog_ops.repoint_snapshot(spark, "lms", locations, drop_others=True)
    return catalog_ops.table_row_counts(spark, "lms", list(locations))
