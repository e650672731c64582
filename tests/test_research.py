"""Research extracts on small built tables: scope, pseudonyms and join rules.

All names, emails and texts below are made up for the test.
"""

import json
import hashlib

import pytest

from courselake.plans import research as R
from courselake.schemas import column_names, schema

GROUP = "lab-a%"


def md5(v):
    return hashlib.md5(str(v).encode()).hexdigest()


def frame(spark, table, rows):
    cols = column_names(table)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema(table))


@pytest.fixture(scope="module")
def tables(spark):
    app = {
        # Course 101 is granted twice; 202 is granted to another group; 303 to nobody.
        "data_access_dict": [
            {"id": 1, "canvas_course_id": 101, "research_group": "lab-a-2026"},
            {"id": 2, "canvas_course_id": 101, "research_group": "lab-a-2027"},
            {"id": 3, "canvas_course_id": 202, "research_group": "lab-b"},
            {"id": 4, "canvas_course_id": 404, "research_group": "lab-a-2026"},
        ],
        "courses": [
            {"id": 1, "canvas_course_id": 101, "name": "Granted", "active": True, "canvas_api_domain": "lms.example.edu",
             "assetlibrary_url": "https://lib.example.edu/1", "whiteboards_url": "https://wb.example.edu/1",
             "enable_daily_notifications": False, "enable_weekly_notifications": None},
            {"id": 2, "canvas_course_id": 202, "name": "Other group", "active": True},
            {"id": 3, "canvas_course_id": 303, "name": "Not granted", "active": False},
        ],
        "users": [
            {"id": 10, "canvas_user_id": 5001, "course_id": 1, "canvas_full_name": "Test Person", "canvas_email": "p@example.edu",
             "canvas_course_role": "Learner", "points": 7, "share_points": True},
            {"id": 11, "canvas_user_id": 5002, "course_id": 1, "canvas_full_name": "Other Person", "share_points": None},
            {"id": 20, "canvas_user_id": 6001, "course_id": 2},
            {"id": 30, "canvas_user_id": 7001, "course_id": 3},
        ],
        "activities": [
            {"id": 1, "type": "like", "user_id": 10, "course_id": 1, "actor_id": 11},
            {"id": 2, "type": "like", "user_id": 10, "course_id": 1, "actor_id": 30},
            {"id": 3, "type": "like", "user_id": 10, "course_id": 2, "actor_id": 11},
            {"id": 4, "type": "view", "user_id": 30, "course_id": 3, "actor_id": 10},
        ],
        "activity_types": [
            {"id": 1, "type": "like", "points": 1, "enabled": True, "course_id": 1},
            {"id": 2, "type": "like", "points": 1, "enabled": False, "course_id": 3},
        ],
        "assets": [
            {"id": 100, "type": "link", "title": "used twice", "course_id": 1},
            {"id": 101, "type": "file", "title": "never used", "course_id": 1, "deleted_at": "2026-01-01"},
            {"id": 300, "type": "file", "title": "ungranted", "course_id": 3},
        ],
        "whiteboard_elements": [
            {"uid": 1, "whiteboard_id": 500, "asset_id": 100},
            {"uid": 2, "whiteboard_id": 500, "asset_id": None},
            {"uid": 3, "whiteboard_id": 900, "asset_id": 100},
            {"uid": 4, "whiteboard_id": 502, "asset_id": None},
        ],
        "whiteboards": [
            {"id": 500, "title": "with elements", "course_id": 1},
            {"id": 501, "title": "empty", "course_id": 1},
            {"id": 502, "title": "text only", "course_id": 1},
            {"id": 900, "title": "ungranted", "course_id": 3},
        ],
        "asset_users": [
            {"asset_id": 100, "user_id": 10}, {"asset_id": 100, "user_id": 30}, {"asset_id": 300, "user_id": 10},
        ],
        "assets_categories": [
            {"asset_id": 100, "category_id": 1}, {"asset_id": 100, "category_id": 99}, {"asset_id": 300, "category_id": 1},
        ],
        "categories": [{"id": 1, "title": "Week 1", "visible": True}],
        "comments": [
            {"id": 1, "body": "made-up comment", "asset_id": 100, "user_id": 11},
            {"id": 2, "body": "by outsider", "asset_id": 100, "user_id": 30},
        ],
        "asset_whiteboard_elements": [{"uid": "a", "asset_id": 100}, {"uid": "b", "asset_id": 300}],
        "whiteboard_members": [
            {"whiteboard_id": 500, "user_id": 10}, {"whiteboard_id": 501, "user_id": 10}, {"whiteboard_id": 900, "user_id": 10},
        ],
        "chats": [
            {"id": 1, "body": "hello", "whiteboard_id": 500, "user_id": 11},
            {"id": 2, "body": "empty board", "whiteboard_id": 501, "user_id": 11},
        ],
        "events": [
            {"id": 1, "uuid": "u1", "canvas_user_id": 9999, "canvas_course_id": 101},
            {"id": 2, "uuid": "u2", "canvas_user_id": 5001, "canvas_course_id": 303},
        ],
        "mixpanel_events": [
            {"event": '{"event": "open", "properties": {"distinct_id": "10", "time": 1767225600, "asset_id": ""}}'},
            {"event": '{"event": "open", "properties": {"distinct_id": 30, "time": 1767225600}}'},
            {"event": '{"event": "open", "properties": {"distinct_id": "10"'},
        ],
    }
    lms = {
        "course_dim": [
            {"id": 1001, "canvas_id": 101, "name": "Granted"},
            {"id": 1004, "canvas_id": 404, "name": "Granted, not in the tool"},
            {"id": 1003, "canvas_id": 303, "name": "Not granted"},
        ],
        "user_dim": [{"id": 77, "canvas_id": 5001}, {"id": 78, "canvas_id": 5002}],
        "discussion_entry_fact": [
            {"discussion_entry_id": 1, "user_id": 77, "course_id": 1001, "topic_id": 9, "message_length": 4},
            {"discussion_entry_id": 2, "user_id": 12345, "course_id": 1004},
            {"discussion_entry_id": 3, "user_id": 77, "course_id": 1003},
        ],
        "discussion_entry_dim": [{"id": 1, "message": "post", "depth": 1}],
        "discussion_topic_fact": [
            {"discussion_topic_id": 9, "user_id": 78, "course_id": 1001},
            {"discussion_topic_id": 8, "user_id": 78, "course_id": 1003},
        ],
        "discussion_topic_dim": [{"id": 9, "title": "Topic", "pinned": True, "locked": None}],
        "conversation_dim": [{"id": 1, "subject": "granted", "course_id": 1001}, {"id": 2, "subject": "other", "course_id": 1003}],
        "conversation_message_dim": [
            {"id": 11, "conversation_id": 1, "author_id": 77, "body": "hi", "generated": False},
            {"id": 21, "conversation_id": 2, "author_id": 78, "body": "elsewhere"},
        ],
        "conversation_message_participant_fact": [
            {"conversation_message_id": 11, "conversation_id": 1, "user_id": 78, "course_id": 1001},
            {"conversation_message_id": 21, "conversation_id": 2, "user_id": 77, "course_id": 1001},
            {"conversation_message_id": 21, "conversation_id": 2, "user_id": 78, "course_id": 1003},
        ],
    }
    return (
        {k: frame(spark, k, v) for k, v in app.items()},
        {k: frame(spark, k, v) for k, v in lms.items()},
    )


@pytest.fixture(scope="module")
def bundle(tables):
    app, lms = tables
    return {k: v.collect() for k, v in R.research_extracts(app, lms, GROUP, base_url="https://boards.example.edu/").items()}


def test_bundle_has_the_default_tables_and_no_identities(bundle, tables):
    assert tuple(bundle) == R.BUNDLE_TABLES
    app, lms = tables
    for name, df in R.research_extracts(app, lms, GROUP).items():
        assert not {"canvas_full_name", "canvas_email", "canvas_user_id"} & set(df.columns), name
    identified = R.research_extracts(app, lms, GROUP, include_identified=True)
    assert "user_enrollments" in identified and "tool_users" not in identified


def test_scope_follows_grants_as_a_set(bundle):
    assert [(r.id, r.canvas_course_id, r.active, r.enable_daily_notifications) for r in bundle["courses"]] == [(1, 101, 1, 0)]
    users = sorted((r.hashed_user_id, r.tool_course_id, r.share_points) for r in bundle["tool_users"])
    assert users == sorted([(md5(5001), 1, 1), (md5(5002), 1, None)])
    for name in ("activities", "assets", "whiteboards", "tool_users", "events", "canvas_discussions_entry"):
        assert {r.canvas_course_id for r in bundle[name]} <= {101, 404}, name


def test_activity_actor_is_hashed_only_in_scope(bundle):
    got = sorted((r.id, r.hashed_user_id, r.hashed_actor_id) for r in bundle["activities"])
    assert got == [(1, md5(5001), md5(5002)), (2, md5(5001), None)]


def test_assets_reuse_and_links(bundle):
    got = {r.asset_id: (r.re_uses, r.asset_link, r.file_type) for r in bundle["assets"]}
    assert got == {100: (2, "https://lib.example.edu/1#col_asset=100", "link"), 101: (None, "https://lib.example.edu/1#col_asset=101", "file")}
    assert sorted((r.asset_id, r.hashed_user_id) for r in bundle["asset_users"]) == [(100, md5(5001))]
    cats = sorted((r.category_id, r.category_name, r.visible_flag) for r in bundle["asset_categories"])
    assert cats == [(1, "Week 1", 1), (99, None, None)]
    assert [(r.comment_id, r.hashed_user_id) for r in bundle["asset_comments"]] == [(1, md5(5002))]
    assert [r.uid for r in bundle["asset_whiteboard_elements"]] == ["a"]


def test_boards_without_elements_drop_with_their_members_and_chats(bundle):
    boards = {r.whiteboard_id: (r.assets_used_count, r.whiteboard_link) for r in bundle["whiteboards"]}
    assert boards == {
        500: (1, "https://boards.example.edu/whiteboards/500?api_domain=lms.example.edu&course_id=101&tool_url=https://wb.example.edu/1"),
        502: (0, "https://boards.example.edu/whiteboards/502?api_domain=lms.example.edu&course_id=101&tool_url=https://wb.example.edu/1"),
    }
    assert [(r.whiteboard_id, r.hashed_user_id) for r in bundle["whiteboard_members"]] == [(500, md5(5001))]
    assert [r.chat_id for r in bundle["whiteboard_chats"]] == [1]
    assert sorted(r.uid for r in bundle["whiteboard_elements"]) == [1, 2, 4]


def test_events_and_clickstream(bundle):
    assert [(r.uuid, r.hashed_user_id) for r in bundle["events"]] == [("u1", md5(9999))]
    clicks = bundle["mixpanel_events"]
    assert [(r.event, r.hashed_user_id, r.asset_id, str(r.created_at)) for r in clicks] == [
        ("open", md5(5001), None, "2026-01-01 00:00:00")
    ]


def test_lms_forums_use_grants_directly(bundle):
    entries = sorted((r.discussion_entry_id, r.hashed_user_id, r.canvas_course_id, r.message) for r in bundle["canvas_discussions_entry"])
    assert entries == [(1, md5(5001), 101, "post"), (2, None, 404, None)]
    topics = [(r.discussion_topic_id, r.hashed_user_id, r.pinned, r.locked) for r in bundle["canvas_discussions_topic"]]
    assert topics == [(9, md5(5002), 1, None)]


def test_conversation_rows_stay_when_the_message_course_is_not_granted(bundle):
    got = sorted(
        (r.conversation_message_id, r.hashed_participant_user_id, r.canvas_course_id, r.hashed_author_id, r.body, r.generated)
        for r in bundle["canvas_conversations"]
    )
    assert got == [(11, md5(5002), 101, md5(5001), "hi", 0), (21, md5(5001), None, None, None, None)]


def test_salt_changes_every_pseudonym(tables):
    app, lms = tables
    plain = {r.hashed_user_id for r in R.research_extracts(app, lms, GROUP)["tool_users"].collect()}
    salted = {r.hashed_user_id for r in R.research_extracts(app, lms, GROUP, salt="secret")["tool_users"].collect()}
    assert plain.isdisjoint(salted) and len(salted) == 2


def test_research_export_writes_every_table_with_a_header(spark, tables, bundle):
    import os
    import tempfile

    from courselake import jobs

    app, lms = tables
    base = tempfile.mkdtemp(prefix="research-")
    for name, df in {**app, **lms}.items():
        df.write.parquet(os.path.join(base, "in", f"{name}.parquet"))
    written = jobs.research_export(spark, os.path.join(base, "in"), os.path.join(base, "in"), GROUP, os.path.join(base, "out"), "2026-03-01")
    assert [os.path.basename(p) for p in written] == list(R.BUNDLE_TABLES)
    assert all(p.startswith(os.path.join(base, "out", "lab-a", "2026-03-01")) for p in written)
    for path, name in zip(written, R.BUNDLE_TABLES):
        lines = [r.value for r in spark.read.text(path).collect()]
        headers = [line for line in lines if line.startswith("1\t")]
        assert len(headers) == 1, name
        assert len(lines) - 1 == len(bundle[name]), name
    header = [line for line in spark.read.text(written[0]).collect() if line.value.startswith("1\t")][0].value
    assert header.split("\t")[1:4] == ["id", "canvas_course_id", "canvas_course_name"]


def test_exported_events_hold_no_user_id_and_missing_tables_are_left_out(tables):
    app, lms = tables
    few = R.research_extracts({k: app[k] for k in ("data_access_dict", "courses", "users", "mixpanel_events")}, {}, GROUP)
    assert list(few) == ["courses", "mixpanel_events", "tool_users"]
    (event,) = few["mixpanel_events"].collect()
    assert json.loads(event.event_properties) == {"time": 1767225600, "asset_id": ""}


def test_research_extracts_of_no_course_are_counted_as_empty(spark):
    from courselake import jobs
    from tests.conftest import data_root

    counts = {r.table_name: r.row_count for r in jobs.research_extracts(spark, data_root("sf0.001"), "no such group").collect()}
    assert counts == {"courses": 0, "users": 0, "mixpanel_events": 0, "activities": 0}
