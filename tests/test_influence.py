"""Member influence against a dense solution of its equations, over made-up interactions."""

import numpy as np
import pytest

from courselake.plans.influence import member_influence

CASES = {
    1: [(1, 2)],  # one who never acts
    2: [(1, 2), (2, 1), (2, 1), (3, 1), (4, 4), (None, 1), (1, None)],
    3: [(i, i + 1) for i in range(60)],  # a chain
    4: [(i, i % 7) for i in range(1, 300)] + [(0, i) for i in range(1, 300, 2)],  # hubs
    5: [(1, 2), (2, 1), (3, 4), (4, 5), (5, 3)],  # two parts that never meet
}


def dense(pairs):
    pairs = [(a, u) for a, u in pairs if a is not None and u is not None and a != u]
    names = sorted({x for p in pairs for x in p})
    at = {x: i for i, x in enumerate(names)}
    n, r = len(names), np.zeros((len(names),) * 2)
    for actor, user in pairs:
        r[at[user], at[actor]] += 1
    made = r.sum(0)
    flow = np.where(made > 0, r / np.maximum(made, 1), 1 / n)
    s = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {x: (int(made[at[x]]), int(r.sum(1)[at[x]]), s[at[x]]) for x in names}


def test_equals_dense_solution(spark):
    rows = [(course, user, actor) for course, pairs in CASES.items() for actor, user in pairs] + [(None, 1, 2)]
    found = member_influence(spark.createDataFrame(rows, "course_id long, user_id long, actor_id long")).collect()
    expected = {(course, user): values for course, pairs in CASES.items() for user, values in dense(pairs).items()}
    assert {(r.course_id, r.user_id): (r.interactions_made, r.interactions_received) for r in found} == {k: v[:2] for k, v in expected.items()}
    for r in found:
        assert r.influence == pytest.approx(expected[r.course_id, r.user_id][2], rel=1e-4)


def test_no_interactions(spark):
    assert member_influence(spark.createDataFrame([(1, 2, 2)], "course_id long, user_id long, actor_id long")).isEmpty()
