"""One pseudonymised history of what people did in a research group's courses, in the LMS and in the collaboration tool."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions import epoch_to_timestamp, pseudonymize
from courselake.plans.research import (
    RESEARCH_ACTIVITIES_SQL,
    RESEARCH_MIXPANEL_EVENTS_SQL,
    granted_lms_courses,
    research_activities,
    research_courses,
    research_data_access_dict,
    research_mixpanel_events,
    research_user_enrollments,
)


def utc_time(text: Column) -> Column:
    """A time written as text, with or without its offset, as UTC; unreadable ones are null."""
    zoned = F.when(text.rlike(r":\d\d(\.\d+)?\s*(Z|[-+]\d\d(:?\d\d)?)$"), text).otherwise(F.concat(text, F.lit("+00:00")))
    # As decimal seconds, so that the session's time zone plays no part.
    return epoch_to_timestamp((F.unix_micros(zoned.try_cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(26,6)"))


def research_timeline(t: Mapping[str, DataFrame], group: str, salt: str | None = None) -> DataFrame:
    """Page requests, submissions, clicks and activities in granted courses, one row each, with who, where and when.

    A person has the same pseudonym in all four. Events of unknown people or
    times are left out. Repeated deliveries of a request count once.
    """
    access = research_data_access_dict(t["data_access_dict"], group)
    courses = granted_lms_courses(t["course_dim"], access).select("course_id", "canvas_course_id")
    people = t["user_dim"].select(F.col("id").alias("user_id"), pseudonymize("canvas_id", salt).alias("hashed_user_id"))
    members = research_user_enrollments(t["users"], research_courses(t["courses"], access), salt)

    def events(rows: DataFrame, source: str, time: str | Column, action: str) -> DataFrame:
        at = F.col(time) if isinstance(time, str) else time
        return rows.select("hashed_user_id", "canvas_course_id", at.alias("occurred_at"), F.lit(source).alias("source"), F.col(action).alias("action"))

    requests = t["requests"].select("id", "course_id", "user_id", "timestamp", "web_application_controller")
    pages = requests.join(courses, "course_id").dropDuplicates(["id"]).join(people, "user_id")
    assignments = t["assignment_dim"].select(F.col("id").alias("assignment_id"), "course_id").join(courses, "course_id")
    submissions = t["submission_dim"].select("assignment_id", "user_id", "submitted_at", "submission_type")
    parts = [
        events(pages, "page", "timestamp", "web_application_controller"),
        events(submissions.join(assignments, "assignment_id").join(people, "user_id"), "submission", "submitted_at", "submission_type"),
        events(research_mixpanel_events(t["clickstream_raw"], members), "click", "created_at", "event"),
        events(research_activities(t["activities"], members), "activity", utc_time(F.col("created_at")), "type"),
    ]
    known = [p.filter("hashed_user_id IS NOT NULL AND occurred_at IS NOT NULL") for p in parts]
    return known[0].unionByName(known[1]).unionByName(known[2]).unionByName(known[3])


# DuckDB SQL of the same history for the default research group.
RESEARCH_TIMELINE_SQL = f"""
WITH c AS (
  SELECT id AS course_id, canvas_id AS canvas_course_id FROM course_dim
  WHERE canvas_id IN (SELECT canvas_course_id FROM data_access_dict WHERE research_group LIKE 'reading-lab%')
), p AS (SELECT id AS user_id, md5(CAST(canvas_id AS VARCHAR)) AS hashed_user_id FROM user_dim),
r AS (SELECT DISTINCT ON (id) * FROM requests)
SELECT * FROM (
  SELECT hashed_user_id, canvas_course_id, timestamp AS occurred_at, 'page' AS source, web_application_controller AS action
  FROM r JOIN c USING (course_id) JOIN p USING (user_id)
  UNION ALL
  SELECT hashed_user_id, canvas_course_id, submitted_at, 'submission', submission_type
  FROM submission_dim s JOIN assignment_dim a ON a.id = s.assignment_id JOIN c ON c.course_id = a.course_id JOIN p ON p.user_id = s.user_id
  UNION ALL
  SELECT hashed_user_id, canvas_course_id, created_at, 'click', event FROM ({RESEARCH_MIXPANEL_EVENTS_SQL})
  UNION ALL
  SELECT hashed_user_id, canvas_course_id, CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP), 'activity', type
  FROM ({RESEARCH_ACTIVITIES_SQL})
) WHERE hashed_user_id IS NOT NULL AND occurred_at IS NOT NULL
"""
