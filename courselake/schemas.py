"""Column layouts of every input table, in file order.

The text dumps carry no header, so a column's position is its identity: these
layouts list columns exactly in the order the exporting systems write them.
Every column is nullable. Types use Spark's DDL names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Learning-management-system (LMS) snapshot tables and the request log, in
# dump column order. assignment_fact declares the corrected types for its
# account, term, points and peer-review columns.
LMS_TABLES: dict[str, str] = {
    "user_dim": (
        "id long, canvas_id long, root_account_id long, name string, time_zone string, created_at "
        "timestamp_ntz, visibility string, school_name string, school_position string, gender string, "
        "locale string, public string, birthdate timestamp_ntz, country_code string, workflow_state "
        "string, sortable_name string, global_canvas_id string"
    ),
    "pseudonym_dim": (
        "id long, canvas_id long, user_id long, account_id long, workflow_state string, last_request_at "
        "timestamp_ntz, last_login_at timestamp_ntz, current_login_at timestamp_ntz, last_login_ip "
        "string, current_login_ip string, position int, created_at timestamp_ntz, updated_at "
        "timestamp_ntz, password_auto_generated boolean, deleted_at timestamp_ntz, sis_user_id string, "
        "unique_name string, integration_id string, authentication_provider_id long"
    ),
    "course_dim": (
        "id long, canvas_id long, root_account_id long, account_id long, enrollment_term_id long, name "
        "string, code string, type string, created_at timestamp_ntz, start_at timestamp_ntz, conclude_at "
        "timestamp_ntz, publicly_visible boolean, sis_source_id string, workflow_state string, wiki_id "
        "long, syllabus_body string"
    ),
    "course_section_dim": (
        "id long, canvas_id long, name string, course_id long, enrollment_term_id long, default_section "
        "boolean, accepting_enrollments boolean, can_manually_enroll boolean, start_at timestamp_ntz, "
        "end_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, workflow_state string, "
        "restrict_enrollments_to_section_dates boolean, nonxlist_course_id long, sis_source_id string"
    ),
    "enrollment_fact": (
        "enrollment_id long, user_id long, course_id long, enrollment_term_id long, course_account_id "
        "long, course_section_id long, computed_final_score double, computed_current_score double"
    ),
    "enrollment_dim": (
        "id long, canvas_id long, root_account_id long, course_section_id long, role_id long, type "
        "string, workflow_state string, created_at timestamp_ntz, updated_at timestamp_ntz, start_at "
        "timestamp_ntz, end_at timestamp_ntz, completed_at timestamp_ntz, self_enrolled boolean, "
        "sis_source_id string, course_id long, user_id long, last_activity_at timestamp_ntz"
    ),
    "assignment_fact": (
        "assignment_id long, course_id long, course_account_id long, enrollment_term_id long, "
        "points_possible double, peer_review_count int, assignment_group_id long, external_tool_id long"
    ),
    "assignment_dim": (
        "id long, canvas_id long, course_id long, title string, description string, due_at timestamp_ntz, "
        "unlock_at timestamp_ntz, lock_at timestamp_ntz, points_possible double, grading_type string, "
        "submission_types string, workflow_state string, created_at timestamp_ntz, updated_at "
        "timestamp_ntz, peer_review_count int, peer_reviews_due_at timestamp_ntz, peer_reviews_assigned "
        "boolean, peer_reviews boolean, automatic_peer_reviews boolean, all_day boolean, all_day_date "
        "timestamp_ntz, could_be_locked boolean, grade_group_students_individually boolean, "
        "anonymous_peer_reviews boolean, muted boolean, assignment_group_id long, position int, "
        "visibility string, external_tool_id long"
    ),
    "assignment_override_fact": (
        "assignment_override_id long, account_id long, assignment_id long, assignment_group_id long, "
        "course_id long, course_section_id long, enrollment_term_id long, group_id long, "
        "group_category_id long, group_parent_account_id long, nonxlist_course_id long, quiz_id long, "
        "group_wiki_id long"
    ),
    "assignment_override_dim": (
        "id long, canvas_id long, assignment_id long, course_section_id long, group_id long, quiz_id "
        "long, all_day string, all_day_date timestamp_ntz, assignment_version int, created_at "
        "timestamp_ntz, due_at timestamp_ntz, due_at_overridden string, lock_at timestamp_ntz, "
        "lock_at_overridden string, set_type string, title string, unlock_at timestamp_ntz, "
        "unlock_at_overridden string, updated_at timestamp_ntz, quiz_version int, workflow_state string"
    ),
    "assignment_override_user_fact": (
        "assignment_override_user_id long, account_id long, assignment_group_id long, assignment_id long, "
        "assignment_override_id long, course_id long, enrollment_term_id long, quiz_id long, user_id long"
    ),
    "assignment_override_user_dim": (
        "id long, canvas_id long, assignment_id long, assignment_override_id long, quiz_id long, user_id "
        "long, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "assignment_override_user_rollup_fact": (
        "assignment_id long, assignment_override_id long, assignment_override_user_adhoc_id long, "
        "assignment_group_id long, course_id long, course_account_id long, course_section_id long, "
        "enrollment_id long, enrollment_term_id long, group_category_id long, group_id long, "
        "group_parent_account_id long, group_wiki_id long, nonxlist_course_id long, quiz_id long, user_id "
        "long"
    ),
    "course_score_fact": (
        "score_id long, canvas_id long, account_id long, course_id long, enrollment_id long, "
        "current_score double, final_score double, muted_current_score double, muted_final_score double"
    ),
    "discussion_entry_dim": (
        "id long, canvas_id long, message string, workflow_state string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz, depth int"
    ),
    "discussion_entry_fact": (
        "discussion_entry_id long, parent_discussion_entry_id long, user_id long, topic_id long, "
        "course_id long, enrollment_term_id long, course_account_id long, topic_user_id long, "
        "topic_assignment_id long, topic_editor_id long, enrollment_rollup_id long, message_length int"
    ),
    "discussion_topic_dim": (
        "id long, canvas_id long, title string, message string, type string, workflow_state string, "
        "last_reply_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, delayed_post_at "
        "timestamp_ntz, posted_at timestamp_ntz, deleted_at timestamp_ntz, discussion_type string, pinned "
        "boolean, locked boolean, course_id long, group_id long"
    ),
    "discussion_topic_fact": (
        "discussion_topic_id long, course_id long, enrollment_term_id long, course_account_id long, "
        "user_id long, assignment_id long, editor_id long, enrollment_rollup_id long, message_length int, "
        "group_id long, group_parent_course_id long, group_parent_account_id long, "
        "group_parent_course_account_id long"
    ),
    "submission_fact": (
        "submission_id long, assignment_id long, course_id long, enrollment_term_id long, user_id long, "
        "grader_id long, course_account_id long, enrollment_rollup_id long, score double, published_score "
        "double, what_if_score double, submission_comments_count int, account_id long, "
        "assignment_group_id long, group_id long, quiz_id long, quiz_submission_id long, wiki_id long"
    ),
    "submission_dim": (
        "id long, canvas_id long, body string, url string, grade string, submitted_at timestamp_ntz, "
        "submission_type string, workflow_state string, created_at timestamp_ntz, updated_at "
        "timestamp_ntz, processed boolean, process_attempts int, grade_matches_current_submission "
        "boolean, published_grade string, graded_at timestamp_ntz, has_rubric_assessment boolean, attempt "
        "int, has_admin_comment boolean, assignment_id long, excused string, graded_anonymously string, "
        "grader_id long, group_id long, quiz_submission_id long, user_id long, grade_state string"
    ),
    "submission_comment_fact": (
        "submission_comment_id long, submission_id long, recipient_id long, author_id long, assignment_id "
        "long, course_id long, enrollment_term_id long, course_account_id long, message_size_bytes int, "
        "message_character_count int, message_word_count int, message_line_count int"
    ),
    "submission_comment_dim": (
        "id long, canvas_id long, submission_id long, recipient_id long, author_id long, "
        "assessment_request_id long, group_comment_id string, comment string, author_name string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, anonymous boolean, teacher_only_comment "
        "boolean, hidden boolean"
    ),
    "requests": (
        "id string, timestamp timestamp_ntz, timestamp_year string, timestamp_month string, timestamp_day "
        "string, user_id long, course_id long, root_account_id long, course_account_id long, quiz_id "
        "long, discussion_id long, conversation_id long, assignment_id long, url string, user_agent "
        "string, http_method string, remote_ip string, interaction_micros long, "
        "web_application_controller string, web_application_action string, web_application_context_type "
        "string, web_application_context_id string, real_user_id long, session_id string, user_agent_id "
        "long, http_status string, http_version string"
    ),
    "historical_requests": (
        "id string, timestamp timestamp_ntz, timestamp_year string, timestamp_month string, timestamp_day "
        "string, user_id long, course_id long, root_account_id long, course_account_id long, quiz_id "
        "long, discussion_id long, conversation_id long, assignment_id long, url string, user_agent "
        "string, http_method string, remote_ip string, interaction_micros long, "
        "web_application_controller string, web_application_action string, web_application_context_type "
        "string, web_application_context_id string, real_user_id long, session_id string, user_agent_id "
        "long, http_status string, http_version string"
    ),
    "historical_requests_parquet": (
        "id string, timestamp timestamp_ntz, timestamp_year string, timestamp_month string, timestamp_day "
        "string, user_id long, course_id long, root_account_id long, course_account_id long, quiz_id "
        "long, discussion_id long, conversation_id long, assignment_id long, url string, user_agent "
        "string, http_method string, remote_ip string, interaction_micros long, "
        "web_application_controller string, web_application_action string, web_application_context_type "
        "string, web_application_context_id string, real_user_id long, session_id string, user_agent_id "
        "long, http_status string, http_version string"
    ),
    "conversation_message_participant_fact": (
        "conversation_message_id long, conversation_id long, user_id long, course_id long, "
        "enrollment_term_id long, course_account_id long, group_id long, account_id long, "
        "enrollment_rollup_id long, message_size_bytes int, message_character_count int, "
        "message_word_count int, message_line_count int"
    ),
    "conversation_dim": (
        "id long, canvas_id long, has_attachments boolean, has_media_objects boolean, subject string, "
        "course_id long, group_id long, account_id long"
    ),
    "conversation_message_dim": (
        "id long, canvas_id long, conversation_id long, author_id long, created_at timestamp_ntz, "
        "generated boolean, has_attachments boolean, has_media_objects boolean, body string"
    ),
}

# Collaboration-tool tables, the access grants and the raw clickstream, in
# dump column order. Timestamps of the tool's tables are kept as text.
APP_TABLES: dict[str, str] = {
    "mixpanel_events": (
        "event string"
    ),
    "data_access_dict": (
        "id int, canvas_course_id int, research_group string"
    ),
    "activities": (
        "id int, type string, object_id int, object_type string, metadata string, created_at string, "
        "updated_at string, asset_id int, course_id int, user_id int, actor_id int, reciprocal_id int"
    ),
    "activity_types": (
        "id int, type string, points int, enabled boolean, course_id int, created_at string, updated_at "
        "string"
    ),
    "asset_users": (
        "created_at string, updated_at string, asset_id int, user_id int"
    ),
    "asset_whiteboard_elements": (
        "uid string, element string, created_at string, updated_at string, asset_id int, element_asset_id "
        "int"
    ),
    "assets": (
        "id int, type string, url string, download_url string, title string, canvas_assignment_id int, "
        "description string, preview_status string, thumbnail_url string, image_url string, pdf_url "
        "string, preview_metadata string, mime string, source string, body string, likes int, dislikes "
        "int, views int, comment_count int, created_at string, updated_at string, deleted_at string, "
        "course_id int, visible boolean, impact_percentile int, impact_score int, trending_percentile "
        "int, trending_score int"
    ),
    "assets_categories": (
        "created_at string, updated_at string, category_id int, asset_id int"
    ),
    "canvas": (
        "canvas_api_domain string, api_key string, lti_key string, lti_secret string, use_https boolean, "
        "name string, logo string, created_at string, updated_at string, supports_custom_messaging "
        "boolean"
    ),
    "categories": (
        "id int, title string, canvas_assignment_id int, canvas_assignment_name string, created_at "
        "string, updated_at string, course_id int, deleted_at string, visible boolean"
    ),
    "chats": (
        "id int, body string, created_at string, updated_at string, whiteboard_id int, user_id int"
    ),
    "comments": (
        "id int, body string, created_at string, updated_at string, asset_id int, user_id int, parent_id "
        "int"
    ),
    "courses": (
        "id int, canvas_course_id int, enable_upload boolean, name string, assetlibrary_url string, "
        "whiteboards_url string, active boolean, created_at string, updated_at string, canvas_api_domain "
        "string, engagementindex_url string, enable_daily_notifications boolean, "
        "enable_weekly_notifications boolean, dashboard_url string"
    ),
    "events": (
        "id int, uuid string, event_name string, event_metadata string, canvas_domain string, user_id "
        "int, user_full_name string, canvas_user_id int, canvas_course_role string, course_id int, "
        "canvas_course_id int, course_name string, activity_id int, asset_id int, comment_id int, "
        "whiteboard_id int, whiteboard_element_uid int, created_at timestamp_ntz, updated_at "
        "timestamp_ntz"
    ),
    "pinned_user_assets": (
        "asset_id int, user_id int, created_at string, updated_at string"
    ),
    "users": (
        "id int, canvas_user_id int, canvas_course_role string, canvas_enrollment_state string, "
        "canvas_full_name string, canvas_image string, canvas_email string, points int, share_points "
        "boolean, last_activity string, bookmarklet_token string, created_at string, updated_at string, "
        "course_id int, canvas_course_sections string, personal_bio string, looking_for_collaborators "
        "boolean"
    ),
    "whiteboard_elements": (
        "uid int, element string, created_at string, updated_at string, whiteboard_id int, asset_id int"
    ),
    "whiteboard_members": (
        "created_at string, updated_at string, user_id int, whiteboard_id int"
    ),
    "whiteboard_sessions": (
        "socket_id string, created_at string, updated_at string, whiteboard_id int, user_id int"
    ),
    "whiteboards": (
        "id int, title string, thumbnail_url string, image_url string, created_at string, updated_at "
        "string, course_id int, deleted_at string"
    ),
}

ALL_TABLES: dict[str, str] = {**LMS_TABLES, **APP_TABLES}

_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl(table: str) -> str:
    """DDL string of a table's columns, for ``spark.read.schema``."""
    return ALL_TABLES[table]


def columns(table: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a table's layout, in file order."""
    return [tuple(c.strip().split(" ", 1)) for c in ALL_TABLES[table].split(",")]


def schema(table: str) -> T.StructType:
    """StructType of a table, all fields nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns(table)])


def column_names(table: str) -> list[str]:
    """Column names of a table's layout, in file order."""
    return [n for n, _ in columns(table)]


REQUEST_COLUMNS: list[str] = column_names("requests")
