"""Engagement points of made-up members."""

from courselake.plans.points import engagement_points


def test_points_and_shared_ranks(spark):
    users = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5), (5, None), (6, 7)], "id long, course_id long")
    acts = spark.createDataFrame(
        [(1, 5, "like"), (1, 5, "like"), (2, 5, "post"), (3, 5, "like"), (3, 5, None), (3, 7, "post"), (4, 5, "off"), (9, 5, "post")],
        "user_id long, course_id long, type string",
    )
    settings = spark.createDataFrame([(5, "like", 2, True), (5, "post", 4, True), (5, "off", 9, False)], "course_id long, type string, points int, enabled boolean")
    found = {r.user_id: tuple(r)[1:] for r in engagement_points(users, acts, settings).collect()}
    assert found == {1: (5, 2, 4, 1), 2: (5, 1, 4, 1), 3: (5, 2, 2, 3), 4: (5, 1, 0, 4), 6: (7, 0, 0, 1)}
