"""Each job against SQL stating its result, run by DuckDB over the same tables.

Runs at sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

import pytest

from courselake import jobs, streaming
from courselake.plans import analytics as A
from courselake.plans import clickstream as C
from courselake.plans import integrity, timeline
from courselake.plans import requests as R
from courselake.plans import research as RS

from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

CASES = {
    "flatten_clickstream": (jobs.flatten_clickstream, C.FLATTEN_CLICKSTREAM_SQL),
    "quarantine_clickstream": (jobs.quarantine_clickstream, C.QUARANTINE_CLICKSTREAM_SQL),
    "stream_clickstream": (jobs.stream_clickstream, C.FLATTEN_CLICKSTREAM_SQL),
    "clickstream_daily_counts": (jobs.clickstream_daily_counts, C.CLICKSTREAM_DAILY_COUNTS_SQL),
    "clickstream_sessions": (jobs.clickstream_sessions, C.CLICKSTREAM_SESSIONS_SQL),
    "extract_clickstream": (jobs.extract_clickstream, C.extract_clickstream_sql(jobs.EXTRACT_FROM, jobs.EXTRACT_TO)),
    "convert_request_archive": (jobs.convert_request_archive, R.REQUESTS_UNCHANGED_SQL),
    "stream_requests": (jobs.stream_requests, R.REQUESTS_UNCHANGED_SQL),
    "partition_requests_by_day": (jobs.partition_requests_by_day, R.REQUESTS_UNCHANGED_SQL),
    "validate_requests": (jobs.validate_requests, R.VALIDATE_REQUESTS_SQL),
    "dedupe_requests": (jobs.dedupe_requests, R.DEDUPE_REQUESTS_SQL),
    "course_daily_page_views": (jobs.course_daily_page_views, R.COURSE_DAILY_PAGE_VIEWS_SQL),
    "top_course_pages": (jobs.top_course_pages, R.TOP_COURSE_PAGES_SQL),
    "request_sessions": (jobs.request_sessions, R.REQUEST_SESSIONS_SQL),
    "course_time_on_task": (jobs.course_time_on_task, R.COURSE_TIME_ON_TASK_SQL),
    "research_activities": (jobs.research_activities, RS.RESEARCH_ACTIVITIES_SQL),
    "research_mixpanel_events": (jobs.research_mixpanel_events, RS.RESEARCH_MIXPANEL_EVENTS_SQL),
    "research_timeline": (jobs.research_timeline, timeline.RESEARCH_TIMELINE_SQL),
    "research_extracts": (jobs.research_extracts, RS.RESEARCH_EXTRACTS_SQL),
    "snapshot_integrity": (jobs.snapshot_integrity, integrity.SNAPSHOT_INTEGRITY_SQL),
    "pseudonymize_requests": (jobs.pseudonymize_requests, R.PSEUDONYMIZE_REQUESTS_SQL),
    "hourly_course_activity_stream": (jobs.hourly_course_activity_stream, streaming.HOURLY_COURSE_ACTIVITY_SQL),
    "inactive_students": (jobs.inactive_students, A.INACTIVE_STUDENTS_SQL),
    "weekly_page_views_zscore": (jobs.weekly_page_views_zscore, A.WEEKLY_PAGE_VIEWS_ZSCORE_SQL),
    "duplicate_logins": (jobs.duplicate_logins, A.DUPLICATE_LOGINS_SQL),
    "assignment_submissions_scores": (jobs.assignment_submissions_scores, A.ASSIGNMENT_SUBMISSIONS_SCORES_SQL),
    "user_course_scores": (jobs.user_course_scores, A.USER_COURSE_SCORES_SQL),
    "page_views_zscore": (jobs.page_views_zscore, A.PAGE_VIEWS_ZSCORE_SQL),
    "active_identities": (jobs.active_identities, A.ACTIVE_IDENTITIES_SQL),
    "latest_override": (jobs.latest_override, A.LATEST_OVERRIDE_SQL),
    "distinct_enrollments": (jobs.distinct_enrollments, A.DISTINCT_ENROLLMENTS_SQL),
    "page_view_counts": (jobs.page_view_counts, A.PAGE_VIEW_COUNTS_SQL),
    "course_view_stats": (jobs.course_view_stats, A.COURSE_VIEW_STATS_SQL),
    "term_ids": (jobs.term_ids, A.TERM_IDS_SQL),
    "assignment_status_summary": (jobs.assignment_status_summary, A.ASSIGNMENT_STATUS_SUMMARY_SQL),
    "student_missing_rate": (jobs.student_missing_rate, A.STUDENT_MISSING_RATE_SQL),
    "student_course_engagement": (jobs.student_course_engagement, A.STUDENT_COURSE_ENGAGEMENT_SQL),
    "co_enrollment_pairs": (jobs.co_enrollment_pairs, A.CO_ENROLLMENT_PAIRS_SQL),
    "effective_due_dates": (jobs.effective_due_dates, A.EFFECTIVE_DUE_DATES_SQL),
    "submission_status_history": (jobs.submission_status_history, A.SUBMISSION_STATUS_HISTORY_SQL),
    "course_activity_ranking": (jobs.course_activity_ranking, A.COURSE_ACTIVITY_RANKING_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)
