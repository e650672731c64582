"""Threads of made-up forum posts."""

from datetime import datetime

from courselake.plans.threads import discussion_threads, thread_places

POSTS = "entry_id long, parent_id long, topic_id long, course_id long, user_id long, created_at string"


def test_places_follow_the_parents(spark):
    parents = {1: None, **{i: i - 1 for i in range(2, 101)}, 200: 999, 201: 200, 300: 301, 301: 300, 302: 301, 303: 303}
    posts = spark.createDataFrame(list(parents.items()), "entry_id long, parent_id long")
    found = {r.entry_id: (r.root_entry_id, r.depth) for r in thread_places(posts).collect()}
    assert found == {**{i: (1, i - 1) for i in range(1, 101)}, 200: (200, 0), 201: (200, 1)}
    assert thread_places(posts.limit(0)).count() == 0


def test_thread_rows(spark):
    rows = [
        (1, None, 7, 5, 10, "2026-03-01 09:00:00.250+00"), (2, 1, 8, 5, None, "no time"), (3, 2, None, 5, 10, None),
        (4, 1, 7, 5, 11, "2026-03-01 12:00:00+02"), (5, None, None, 6, None, None),
    ]
    found = sorted(map(tuple, discussion_threads(spark.createDataFrame(rows, POSTS)).collect()))
    first, last = datetime(2026, 3, 1, 9, 0, 0, 250000), datetime(2026, 3, 1, 10)
    assert found == [(1, 7, 5, 4, 2, 2, first, last), (5, None, 6, 1, 0, 0, None, None)]
