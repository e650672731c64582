"""Column-level functions: pseudonyms, JSON text, epoch times, page-view and status rules."""

from courselake.functions.scalar import (
    PAGE_VIEW_EXCLUDE,
    PAGE_VIEW_INCLUDE,
    SHARD_BASE,
    TERM_SHORT_IDS,
    build_link,
    empty_to_null,
    epoch_to_timestamp,
    first_known,
    flag_to_int,
    guarded_ratio,
    is_page_view,
    json_text,
    pseudonymize,
    round_cents,
    short_id,
    submission_status,
    term_code,
    term_id,
    to_text,
    truncated_mean,
)

__all__ = [
    "PAGE_VIEW_EXCLUDE",
    "PAGE_VIEW_INCLUDE",
    "SHARD_BASE",
    "TERM_SHORT_IDS",
    "build_link",
    "empty_to_null",
    "epoch_to_timestamp",
    "first_known",
    "flag_to_int",
    "guarded_ratio",
    "is_page_view",
    "json_text",
    "pseudonymize",
    "round_cents",
    "short_id",
    "submission_status",
    "term_code",
    "term_id",
    "to_text",
    "truncated_mean",
]
