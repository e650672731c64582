"""Incremental, restartable Structured Streaming jobs over arriving files."""

from courselake.streaming.jobs import (
    HOURLY_COURSE_ACTIVITY_SQL,
    generation_paths,
    hourly_course_activity_stream,
    read_clickstream_quarantine,
    read_flat_clickstream,
    read_hourly_activity,
    read_request_table,
    stream_clickstream,
    stream_current_requests,
    stream_requests,
)
from courselake.streaming.upkeep import update_page_view_stats

__all__ = [
    "generation_paths",
    "hourly_course_activity_stream",
    "read_clickstream_quarantine",
    "read_flat_clickstream",
    "read_hourly_activity",
    "read_request_table",
    "HOURLY_COURSE_ACTIVITY_SQL",
    "stream_clickstream",
    "stream_current_requests",
    "stream_requests",
    "update_page_view_stats",
]
