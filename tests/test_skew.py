"""Operators that split hot keys, checked against brute force on small built rows."""

import itertools
import random

from courselake.plans.analytics import co_enrollment_pairs

ENROLLMENT_DDL = "user_id long, course_id long, type string, workflow_state string"


def test_co_enrollment_pairs_split_hot_students_exactly(spark):
    rng = random.Random(11)
    rows = []
    for user in range(40):
        for course in rng.sample(range(30), rng.randint(0, 5)):
            rows.append((user, course, "StudentEnrollment", rng.choice(["active", "completed", "deleted"])))
    # One student in almost every course, enrolled twice in some of them.
    for course in range(28):
        rows.append((999, course, "StudentEnrollment", "active"))
        if course % 3 == 0:
            rows.append((999, course, "StudentEnrollment", "completed"))
    # Rows that must not count: other types, null ids, a near-miss type.
    rows += [(1, 2, "TeacherEnrollment", "active"), (None, 3, "StudentEnrollment", "active"),
             (5, None, "StudentEnrollment", "active"), (6, 4, "studentenrollment", "active")]
    df = spark.createDataFrame(rows, ENROLLMENT_DDL)

    courses_of = {}
    for u, c, t, w in rows:
        if t == "StudentEnrollment" and w in ("active", "completed") and u is not None and c is not None:
            courses_of.setdefault(u, set()).add(c)
    expected = {}
    for cs in courses_of.values():
        for a, b in itertools.combinations(sorted(cs), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1

    for chunk in (2, 5, 256):
        got = {(r.course_a, r.course_b): r.shared_students for r in co_enrollment_pairs(df, chunk=chunk).collect()}
        assert got == expected


def test_salted_join_equals_a_plain_join_with_a_hot_key(spark):
    from courselake.operators import salted_join

    big = spark.createDataFrame([(u, 1 if u < 900 else u % 7) for u in range(1000)] + [(5, 1), (5, 1)], "user_id long, course_id long")
    small = spark.createDataFrame([(1, "w1"), (1, "w2"), (3, "w1"), (99, "w9")], "course_id long, week string")
    plain = big.join(small, "course_id", "inner")
    for hot in (10, 300, 10**6):
        salted = salted_join(big, small, ["course_id"], hot_rows=hot)
        assert sorted(salted.columns) == sorted(plain.columns)
        s, p = salted.select(*plain.columns), plain
        assert s.exceptAll(p).isEmpty() and p.exceptAll(s).isEmpty()
