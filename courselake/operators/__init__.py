"""Reusable DataFrame operators: filters and joins, aggregates, group-relative windows, export lines."""

from courselake.operators.aggregates import (
    asset_reuse_counts,
    course_page_views,
    course_view_stats,
    distinct_enrollments,
    group_stats,
    latest_override,
    page_view_counts,
    student_population,
    whiteboard_asset_counts,
)
from courselake.operators.export import data_lines, escape_text, header_line, order_rows, union_header
from courselake.operators.windows import group_zscore, salted_join, session_summaries, top_n_per_group

__all__ = [
    "asset_reuse_counts",
    "course_page_views",
    "course_view_stats",
    "data_lines",
    "distinct_enrollments",
    "escape_text",
    "group_stats",
    "group_zscore",
    "header_line",
    "latest_override",
    "order_rows",
    "page_view_counts",
    "salted_join",
    "session_summaries",
    "student_population",
    "top_n_per_group",
    "union_header",
    "whiteboard_asset_counts",
]
