"""Research extracts: grants-scoped, pseudonymised copies of the collaboration tool and LMS forums.

A research group is granted courses (``data_access_dict``). Scope cascades
from the grants to the tool's courses, then to the people enrolled in them
and the assets and boards of those courses, then to their children: authors,
comments, categories, elements, members and chats. LMS forum posts, topics
and conversations are scoped by the grants directly, through ``course_dim``.

People appear only as ``hashed_user_id``: the MD5 of their short LMS user id
(``canvas_user_id``), the same pseudonym the request-log copy uses, so extracts
join across sources. An unsalted MD5 of a small integer can be reversed by
enumeration, so the output is pseudonymised, not anonymous; pass a secret
``salt`` to ``research_extracts`` for pseudonyms that cannot be enumerated.
Free text (comments, chats, posts) passes through untouched.

Grants are a set: a course granted twice is in scope once, and scope is
applied with semi-joins, so no child row is ever repeated by the scoping.
The scoped parents (courses, people, assets, boards) are small next to the
children; Spark broadcasts them when its size estimate allows, and otherwise
shuffles both sides on the join key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions import build_link, flag_to_int, pseudonymize
from courselake.operators import asset_reuse_counts, whiteboard_asset_counts
from courselake.plans.clickstream import FLATTEN_CLICKSTREAM_SQL, parse_clickstream

TIMES = ("created_at", "updated_at")
COURSE = ("canvas_course_id", "canvas_course_name")
DEFAULT_BOARD_BASE_URL = "https://whiteboards.example.edu"

# The exported bundle, in export order: scoped app tables, then LMS forums
# and conversations. The roster with identities (user_enrollments) is left
# out unless asked for; the roster without them (tool_users) is in.
BUNDLE_TABLES = (
    "courses",
    "mixpanel_events",
    "activities",
    "ei_score_configs",
    "assets",
    "asset_users",
    "asset_categories",
    "asset_comments",
    "asset_whiteboard_elements",
    "whiteboards",
    "whiteboard_members",
    "whiteboard_elements",
    "whiteboard_chats",
    "tool_users",
    "events",
    "canvas_discussions_entry",
    "canvas_discussions_topic",
    "canvas_conversations",
)


def _hashed(col: str, salt: str | None) -> F.Column:
    return pseudonymize(F.col(col), salt)


# ------------------------------------------------------------------ scope roots


def research_data_access_dict(grants: DataFrame, group: str) -> DataFrame:
    """Grants whose research group matches the SQL ``LIKE`` pattern ``group``."""
    return grants.filter(F.col("research_group").like(group)).select("id", "canvas_course_id", "research_group")


def granted_course_ids(access: DataFrame) -> DataFrame:
    """The distinct granted LMS course ids (short ids)."""
    return access.select("canvas_course_id").filter(F.col("canvas_course_id").isNotNull()).distinct()


def research_courses(courses: DataFrame, access: DataFrame) -> DataFrame:
    """The tool's courses that are granted, with the three flags as 0/1."""
    return courses.join(granted_course_ids(access), "canvas_course_id", "left_semi").select(
        "id",
        "canvas_course_id",
        F.col("name").alias("canvas_course_name"),
        flag_to_int("active").alias("active"),
        "canvas_api_domain",
        "assetlibrary_url",
        "whiteboards_url",
        "engagementindex_url",
        flag_to_int("enable_daily_notifications").alias("enable_daily_notifications"),
        flag_to_int("enable_weekly_notifications").alias("enable_weekly_notifications"),
    )


def research_user_enrollments(users: DataFrame, courses: DataFrame, salt: str | None = None) -> DataFrame:
    """Members of granted courses, of any role or state.

    Holds identities (user id, full name, email) beside the pseudonym; the
    default bundle exports ``research_tool_users`` instead.
    """
    c = courses.select(F.col("id").alias("course_id"), *COURSE)
    return users.join(c, "course_id", "inner").select(
        "id",
        "canvas_user_id",
        _hashed("canvas_user_id", salt).alias("hashed_user_id"),
        "canvas_course_role",
        "canvas_enrollment_state",
        "canvas_full_name",
        "canvas_email",
        "points",
        flag_to_int("share_points").alias("share_points"),
        *TIMES,
        F.col("course_id").alias("tool_course_id"),
        *COURSE,
    )


def _members(user_enrollments: DataFrame) -> DataFrame:
    """Pseudonym lookup by the tool's user id."""
    return user_enrollments.select(F.col("id").alias("user_id"), "hashed_user_id")


# ------------------------------------------------------------------ people's activity


def research_mixpanel_events(raw: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Clickstream events of in-scope people, flattened from the raw JSON lines.

    The event's ``distinct_id`` is the tool's user id; lines that do not parse,
    or whose user is out of scope, drop out at the join.
    """
    ev = parse_clickstream(raw).filter(F.col("usable"))
    people = user_enrollments.select(F.col("id").cast("string").alias("distinct_id"), "hashed_user_id", *COURSE)
    return ev.join(people, "distinct_id", "inner").select(
        "event",
        "hashed_user_id",
        *COURSE,
        "created_at",
        "asset_id",
        F.col("comment_id").alias("asset_comment_id"),
        "whiteboard_id",
        "whiteboard_element_id",
        "event_properties",
    )


def research_activities(activities: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Activities of a member in their own course; the actor is pseudonymised when in scope, else null."""
    member = user_enrollments.select(
        F.col("id").alias("user_id"), F.col("tool_course_id").alias("course_id"), "hashed_user_id", *COURSE
    )
    actor = user_enrollments.select(F.col("id").alias("actor_id"), F.col("hashed_user_id").alias("hashed_actor_id"))
    return (
        activities.join(member, ["user_id", "course_id"], "inner")
        .join(actor, "actor_id", "left")
        .select(
            "id", "type", "object_id", "object_type", "metadata", *TIMES, "asset_id", *COURSE,
            "hashed_user_id", "hashed_actor_id", "reciprocal_id",
        )
    )


def research_ei_score_configs(activity_types: DataFrame, courses: DataFrame) -> DataFrame:
    """Engagement-point settings of granted courses."""
    c = courses.select(F.col("id").alias("course_id"), *COURSE)
    return activity_types.join(c, "course_id", "inner").select(
        "id", "type", "points", flag_to_int("enabled").alias("enabled"), *COURSE, *TIMES
    )


# ------------------------------------------------------------------ assets


def research_assets(assets: DataFrame, elements: DataFrame, courses: DataFrame) -> DataFrame:
    """Assets of granted courses with their whiteboard re-use count and library link.

    ``re_uses`` counts placements on any board of any course and is null (not
    0) for an asset never placed. Soft-deleted assets stay.
    """
    c = courses.select(F.col("id").alias("course_id"), *COURSE, "assetlibrary_url")
    return (
        assets.withColumnRenamed("id", "asset_id")
        .join(c, "course_id", "inner")
        .join(asset_reuse_counts(elements), "asset_id", "left")
        .select(
            "asset_id",
            F.col("type").alias("file_type"),
            "title", "description", "mime", "likes", "dislikes", "views", "comment_count", "re_uses",
            "created_at", "deleted_at", "updated_at",
            *COURSE,
            "canvas_assignment_id",
            build_link("assetlibrary_url", F.lit("#col_asset="), "asset_id").alias("asset_link"),
            "impact_percentile", "impact_score", "trending_percentile", "trending_score",
        )
    )


def research_asset_users(asset_users: DataFrame, assets: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Authorship of in-scope assets by in-scope people (matched on user id alone)."""
    return (
        asset_users.join(assets.select("asset_id"), "asset_id", "left_semi")
        .join(_members(user_enrollments), "user_id", "inner")
        .select(*TIMES, "asset_id", "hashed_user_id")
    )


def research_asset_categories(assets_categories: DataFrame, categories: DataFrame, assets: DataFrame) -> DataFrame:
    """Category tags of in-scope assets; a tag naming an unknown category is kept with nulls."""
    cat = categories.select(
        F.col("id").alias("category_id"), F.col("title").alias("category_name"), flag_to_int("visible").alias("visible_flag")
    )
    return (
        assets_categories.join(assets.select("asset_id"), "asset_id", "left_semi")
        .join(cat, "category_id", "left")
        .select(*TIMES, "category_id", "asset_id", "category_name", "visible_flag")
    )


def research_asset_comments(comments: DataFrame, assets: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Comments on in-scope assets by in-scope people."""
    return (
        comments.join(assets.select("asset_id"), "asset_id", "left_semi")
        .join(_members(user_enrollments), "user_id", "inner")
        .select(F.col("id").alias("comment_id"), "body", *TIMES, "asset_id", "hashed_user_id", "parent_id")
    )


def research_asset_whiteboard_elements(asset_elements: DataFrame, assets: DataFrame) -> DataFrame:
    """Board elements stored with an in-scope asset."""
    return asset_elements.join(assets.select("asset_id"), "asset_id", "left_semi").select(
        "uid", "element", *TIMES, "asset_id", "element_asset_id"
    )


# ------------------------------------------------------------------ whiteboards


def research_whiteboards(
    whiteboards: DataFrame, elements: DataFrame, courses: DataFrame, base_url: str = DEFAULT_BOARD_BASE_URL
) -> DataFrame:
    """Boards of granted courses that hold at least one element, with an asset count and a link.

    A board without elements is left out, and with it its members and chats.
    """
    c = courses.select(F.col("id").alias("course_id"), *COURSE, "canvas_api_domain", "whiteboards_url")
    link = build_link(
        F.lit(base_url.rstrip("/") + "/whiteboards/"), "whiteboard_id",
        F.lit("?api_domain="), "canvas_api_domain",
        F.lit("&course_id="), "canvas_course_id",
        F.lit("&tool_url="), "whiteboards_url",
    )
    return (
        whiteboards.withColumnRenamed("id", "whiteboard_id")
        .join(c, "course_id", "inner")
        .join(whiteboard_asset_counts(elements), "whiteboard_id", "inner")
        .select("whiteboard_id", "title", *TIMES, *COURSE, "deleted_at", "assets_used_count", link.alias("whiteboard_link"))
    )


def research_whiteboard_members(members: DataFrame, whiteboards: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Membership of in-scope boards by in-scope people."""
    return (
        members.join(whiteboards.select("whiteboard_id"), "whiteboard_id", "left_semi")
        .join(_members(user_enrollments), "user_id", "inner")
        .select(*TIMES, "whiteboard_id", "hashed_user_id")
    )


def research_whiteboard_elements(elements: DataFrame, whiteboards: DataFrame) -> DataFrame:
    """Elements of in-scope boards."""
    return elements.join(whiteboards.select("whiteboard_id"), "whiteboard_id", "left_semi").select(
        "uid", "element", *TIMES, "whiteboard_id", "asset_id"
    )


def research_whiteboard_chats(chats: DataFrame, whiteboards: DataFrame, user_enrollments: DataFrame) -> DataFrame:
    """Chat lines on in-scope boards by in-scope people."""
    return (
        chats.join(whiteboards.select("whiteboard_id"), "whiteboard_id", "left_semi")
        .join(_members(user_enrollments), "user_id", "inner")
        .select(F.col("id").alias("chat_id"), "body", *TIMES, "whiteboard_id", "hashed_user_id")
    )


# ------------------------------------------------------------------ rosters and app events


def research_tool_users(user_enrollments: DataFrame) -> DataFrame:
    """The roster without the tool's user id, the LMS user id, names or emails."""
    return user_enrollments.select(
        "hashed_user_id", "canvas_course_role", "canvas_enrollment_state", "points", "share_points",
        *TIMES, "tool_course_id", *COURSE,
    )


def research_events(events: DataFrame, courses: DataFrame, salt: str | None = None) -> DataFrame:
    """The tool's own events in granted courses; the user need not be a member."""
    return events.join(courses.select("canvas_course_id"), "canvas_course_id", "left_semi").select(
        "uuid", "event_name", "event_metadata", "canvas_domain",
        _hashed("canvas_user_id", salt).alias("hashed_user_id"),
        "canvas_course_role", "canvas_course_id", "course_name", "activity_id", "asset_id", "comment_id",
        "whiteboard_id", "whiteboard_element_uid", *TIMES,
    )


# ------------------------------------------------------------------ LMS forums and conversations


def granted_lms_courses(course_dim: DataFrame, access: DataFrame) -> DataFrame:
    """LMS courses granted to the group, by short id; the tool need not know the course."""
    return course_dim.join(
        granted_course_ids(access).withColumnRenamed("canvas_course_id", "canvas_id"), "canvas_id", "left_semi"
    ).select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"), F.col("name").alias("canvas_course_name"))


def _user_hash(user_dim: DataFrame, key: str, out: str, salt: str | None) -> DataFrame:
    return user_dim.select(F.col("id").alias(key), _hashed("canvas_id", salt).alias(out))


def research_canvas_discussions_entry(lms: Mapping[str, DataFrame], access: DataFrame, salt: str | None = None) -> DataFrame:
    """Forum posts in granted courses; a post missing from the entry table or an unknown author gives nulls."""
    entry = lms["discussion_entry_dim"].select(
        F.col("id").alias("discussion_entry_id"), "message", "workflow_state", *TIMES, "deleted_at", "depth"
    )
    return (
        lms["discussion_entry_fact"]
        .join(granted_lms_courses(lms["course_dim"], access), "course_id", "inner")
        .join(entry, "discussion_entry_id", "left")
        .join(_user_hash(lms["user_dim"], "user_id", "hashed_user_id", salt), "user_id", "left")
        .select(
            "discussion_entry_id", "parent_discussion_entry_id", "hashed_user_id", *COURSE,
            F.col("topic_id").alias("discussion_topic_id"), "message_length", "message", "workflow_state",
            *TIMES, "deleted_at", "depth",
        )
    )


def research_canvas_discussions_topic(lms: Mapping[str, DataFrame], access: DataFrame, salt: str | None = None) -> DataFrame:
    """Forum topics in granted courses, by the same rules as the posts; pinned and locked as 0/1."""
    topic = lms["discussion_topic_dim"].select(
        F.col("id").alias("discussion_topic_id"), "title", "message", "workflow_state", *TIMES,
        "posted_at", "deleted_at", "discussion_type", "pinned", "locked",
    )
    return (
        lms["discussion_topic_fact"]
        .join(granted_lms_courses(lms["course_dim"], access), "course_id", "inner")
        .join(topic, "discussion_topic_id", "left")
        .join(_user_hash(lms["user_dim"], "user_id", "hashed_user_id", salt), "user_id", "left")
        .select(
            "discussion_topic_id", *COURSE, "hashed_user_id", "title", "message_length", "message",
            "workflow_state", *TIMES, "posted_at", "deleted_at", "discussion_type",
            flag_to_int("pinned").alias("pinned"), flag_to_int("locked").alias("locked"),
        )
    )


def research_canvas_conversations(lms: Mapping[str, DataFrame], access: DataFrame, salt: str | None = None) -> DataFrame:
    """One row per conversation message and participant in a granted course.

    Participant rows are scoped by their own course. Message fields (course,
    author, body, flags) come from the message side, which is scoped by its
    conversation's course: when that course is not granted, the participant
    row stays with those fields null.
    """
    granted = granted_lms_courses(lms["course_dim"], access)
    conv = lms["conversation_dim"].select(F.col("id").alias("conversation_id"), "subject", F.col("course_id"))
    messages = (
        lms["conversation_message_dim"]
        .select(
            F.col("id").alias("conversation_message_id"), "conversation_id", "author_id", "created_at",
            "generated", "has_attachments", "has_media_objects", "body",
        )
        .join(conv, "conversation_id", "left")
        .join(granted.select("course_id", "canvas_course_id", F.col("canvas_course_name").alias("name")), "course_id", "inner")
        .join(_user_hash(lms["user_dim"], "author_id", "hashed_author_id", salt), "author_id", "left")
        .drop("course_id", "author_id")
    )
    return (
        lms["conversation_message_participant_fact"]
        .join(granted.select("course_id"), "course_id", "left_semi")
        .join(messages, ["conversation_id", "conversation_message_id"], "left")
        .join(_user_hash(lms["user_dim"], "user_id", "hashed_participant_user_id", salt), "user_id", "left")
        .select(
            "conversation_message_id", "conversation_id", "hashed_participant_user_id", "canvas_course_id", "name",
            "message_size_bytes", "hashed_author_id", "created_at",
            flag_to_int("generated").alias("generated"),
            flag_to_int("has_attachments").alias("has_attachments"),
            flag_to_int("has_media_objects").alias("has_media_objects"),
            "body", "subject",
        )
    )


# ------------------------------------------------------------------ the whole extract

# Tables the extracts read.
APP_INPUTS = (
    "data_access_dict", "courses", "users", "mixpanel_events", "activities", "activity_types", "assets",
    "whiteboard_elements", "asset_users", "assets_categories", "categories", "comments", "asset_whiteboard_elements",
    "whiteboards", "whiteboard_members", "chats", "events",
)
LMS_INPUTS = (
    "course_dim", "user_dim", "discussion_entry_fact", "discussion_entry_dim", "discussion_topic_fact",
    "discussion_topic_dim", "conversation_dim", "conversation_message_dim", "conversation_message_participant_fact",
)


# What the extracts about assets, boards and LMS forums need at least.
ASSETS = {"assets", "whiteboard_elements"}
BOARDS = {"whiteboards", "whiteboard_elements"}
PEOPLE = {"course_dim", "user_dim"}


def without_user_ids(events: DataFrame) -> DataFrame:
    """Events whose ``event_properties`` lack ``distinct_id``: beside a pseudonym, it would tell whose it is."""
    properties = F.try_variant_get(F.try_parse_json("event_properties"), "$", "map<string,variant>")
    kept = F.map_filter(properties, lambda key, _: key != "distinct_id")
    return events.withColumn("event_properties", F.to_json(kept))


def research_extracts(
    app: Mapping[str, DataFrame],
    lms: Mapping[str, DataFrame],
    group: str,
    base_url: str = DEFAULT_BOARD_BASE_URL,
    include_identified: bool = False,
    salt: str | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Every extract of one research group, as one graph of DataFrames, in export order.

    ``app`` maps the collaboration tool's table names (``data_access_dict``,
    ``courses``, ``users``, ``activities``, ...) to DataFrames and ``lms`` the
    LMS tables. An extract is left out where a table that it reads is missing;
    only grants, courses and users are needed. The scoped parents (granted courses, members, assets, boards)
    are each read by several extracts; ``stage``, when given, is applied to
    each of them once (for example ``DataFrame.checkpoint``), so an export of
    the whole bundle computes them once. With ``include_identified`` the
    roster with identities (``user_enrollments``) is exported in place of the
    roster without them.
    """
    keep = stage or (lambda df: df)
    given = {*app, *lms}
    access = research_data_access_dict(app["data_access_dict"], group)
    courses = keep(research_courses(app["courses"], access))
    members = keep(research_user_enrollments(app["users"], courses, salt))
    assets = keep(research_assets(app["assets"], app["whiteboard_elements"], courses)) if given >= ASSETS else None
    boards = keep(research_whiteboards(app["whiteboards"], app["whiteboard_elements"], courses, base_url)) if given >= BOARDS else None
    # Each extract with the tables it reads beside the grants, courses and users.
    extracts = {
        "courses": (set(), lambda: courses),
        "mixpanel_events": ({"mixpanel_events"}, lambda: without_user_ids(research_mixpanel_events(app["mixpanel_events"], members))),
        "activities": ({"activities"}, lambda: research_activities(app["activities"], members)),
        "ei_score_configs": ({"activity_types"}, lambda: research_ei_score_configs(app["activity_types"], courses)),
        "assets": (ASSETS, lambda: assets),
        "asset_users": (ASSETS | {"asset_users"}, lambda: research_asset_users(app["asset_users"], assets, members)),
        "asset_categories": (
            ASSETS | {"assets_categories", "categories"},
            lambda: research_asset_categories(app["assets_categories"], app["categories"], assets),
        ),
        "asset_comments": (ASSETS | {"comments"}, lambda: research_asset_comments(app["comments"], assets, members)),
        "asset_whiteboard_elements": (
            ASSETS | {"asset_whiteboard_elements"},
            lambda: research_asset_whiteboard_elements(app["asset_whiteboard_elements"], assets),
        ),
        "whiteboards": (BOARDS, lambda: boards),
        "whiteboard_members": (BOARDS | {"whiteboard_members"}, lambda: research_whiteboard_members(app["whiteboard_members"], boards, members)),
        "whiteboard_elements": (BOARDS, lambda: research_whiteboard_elements(app["whiteboard_elements"], boards)),
        "whiteboard_chats": (BOARDS | {"chats"}, lambda: research_whiteboard_chats(app["chats"], boards, members)),
        "tool_users": (set(), lambda: research_tool_users(members)),
        "events": ({"events"}, lambda: research_events(app["events"], courses, salt)),
        "canvas_discussions_entry": (
            PEOPLE | {"discussion_entry_fact", "discussion_entry_dim"},
            lambda: research_canvas_discussions_entry(lms, access, salt),
        ),
        "canvas_discussions_topic": (
            PEOPLE | {"discussion_topic_fact", "discussion_topic_dim"},
            lambda: research_canvas_discussions_topic(lms, access, salt),
        ),
        "canvas_conversations": (
            PEOPLE | {"conversation_dim", "conversation_message_dim", "conversation_message_participant_fact"},
            lambda: research_canvas_conversations(lms, access, salt),
        ),
    }
    out = {name: build() for name, (needed, build) in extracts.items() if given >= needed}
    if include_identified:
        out = {("user_enrollments" if k == "tool_users" else k): (members if k == "tool_users" else v) for k, v in out.items()}
    return out


__all__ = [
    "APP_INPUTS",
    "BUNDLE_TABLES",
    "LMS_INPUTS",
    "granted_course_ids",
    "granted_lms_courses",
    "research_activities",
    "research_asset_categories",
    "research_asset_comments",
    "research_asset_users",
    "research_asset_whiteboard_elements",
    "research_assets",
    "research_canvas_conversations",
    "research_canvas_discussions_entry",
    "research_canvas_discussions_topic",
    "research_courses",
    "research_data_access_dict",
    "research_ei_score_configs",
    "research_events",
    "research_extracts",
    "research_mixpanel_events",
    "research_tool_users",
    "research_user_enrollments",
    "research_whiteboard_chats",
    "research_whiteboard_elements",
    "research_whiteboard_members",
    "research_whiteboards",
]


_MEMBERS_SQL = """
SELECT u.id, u.course_id, md5(CAST(u.canvas_user_id AS VARCHAR)) AS hashed_user_id, c.canvas_course_id, c.name AS canvas_course_name
FROM users u JOIN courses c ON c.id = u.course_id
WHERE c.canvas_course_id IN (SELECT canvas_course_id FROM data_access_dict WHERE research_group LIKE 'reading-lab%')
"""

RESEARCH_ACTIVITIES_SQL = f"""
WITH members AS ({_MEMBERS_SQL})
SELECT a.id, a.type, a.object_id, a.object_type, a.metadata, a.created_at, a.updated_at, a.asset_id, m.canvas_course_id,
       m.canvas_course_name, m.hashed_user_id, (SELECT hashed_user_id FROM members x WHERE x.id = a.actor_id) AS hashed_actor_id, a.reciprocal_id
FROM activities a JOIN members m ON m.id = a.user_id AND m.course_id = a.course_id
"""

RESEARCH_MIXPANEL_EVENTS_SQL = f"""
WITH members AS ({_MEMBERS_SQL}), flat AS ({FLATTEN_CLICKSTREAM_SQL})
SELECT f.event, m.hashed_user_id, m.canvas_course_id, m.canvas_course_name, f.created_at, f.asset_id, f.comment_id AS asset_comment_id,
       f.whiteboard_id, f.whiteboard_element_id, f.event_properties
FROM flat f JOIN members m ON CAST(m.id AS VARCHAR) = f.distinct_id
"""

RESEARCH_EXTRACTS_SQL = f"""
WITH granted AS (
    SELECT id FROM courses WHERE canvas_course_id IN (SELECT canvas_course_id FROM data_access_dict WHERE research_group LIKE 'reading-lab%')
)
SELECT 'courses' AS table_name, count(*) AS row_count FROM granted
UNION ALL SELECT 'users', count(*) FROM users WHERE course_id IN (SELECT id FROM granted)
UNION ALL SELECT 'mixpanel_events', count(*) FROM ({RESEARCH_MIXPANEL_EVENTS_SQL})
UNION ALL SELECT 'activities', count(*) FROM ({RESEARCH_ACTIVITIES_SQL})
"""
