"""Learned jobs: held-out accuracy of the risk model, nearest-centre property of the clusters."""

import datetime as dt
import random

import numpy as np

from courselake.plans import models
from courselake.plans.analytics import DEFAULT_AS_OF

BASE = 10720000000000000


def _snapshot(spark, n_students=400, seed=3):
    """Made-up snapshot for the test: idle, late students end with low scores."""
    rng = random.Random(seed)
    courses = [(BASE + c, c, f"C{c}", None, 5491 + BASE) for c in (1, 2)]
    users, enrollments, scores, requests, assignments, subs, facts = [], [], [], [], [], [], []
    for c in (1, 2):
        for a in range(6):
            aid = c * 100 + a
            assignments.append((BASE + aid, aid, BASE + c, dt.datetime(2026, 2, 1 + a), 10.0, "published"))
    sid = 0
    for u in range(n_students):
        c = 1 + u % 2
        engaged = rng.random() < 0.5
        users.append((BASE + 1000 + u, 1000 + u))
        eid = 5000 + u
        enrollments.append((BASE + eid, eid, "StudentEnrollment", "active", BASE + c, BASE + 1000 + u))
        views = rng.randint(20, 60) if engaged else rng.randint(0, 8)
        for v in range(views):
            requests.append((BASE + 1000 + u, BASE + c, f"/courses/{c}/pages/{v % 5}", dt.datetime(2026, 2, 1) + dt.timedelta(hours=v)))
        for a in range(6):
            aid = c * 100 + a
            sid += 1
            late = (not engaged) and rng.random() < 0.7
            state = "unsubmitted" if (not engaged and rng.random() < 0.3) else "graded"
            submitted = None if state == "unsubmitted" else dt.datetime(2026, 2, 1 + a) + dt.timedelta(days=2 if late else -1)
            subs.append((BASE + sid, sid, BASE + aid, BASE + 1000 + u, state, submitted, "A"))
            facts.append((BASE + sid, BASE + aid, BASE + c, BASE + 1000 + u, 9.0))
        final = rng.uniform(75, 98) if engaged else rng.uniform(30, 65)
        scores.append((sid, eid, BASE + eid, final - 3, final))
    t = {
        "course_dim": spark.createDataFrame(courses, "id long, canvas_id long, code string, sis_source_id string, enrollment_term_id long"),
        "user_dim": spark.createDataFrame(users, "id long, canvas_id long"),
        "enrollment_dim": spark.createDataFrame(
            enrollments, "id long, canvas_id long, type string, workflow_state string, course_id long, user_id long"
        ),
        "course_score_fact": spark.createDataFrame(
            scores, "score_id long, canvas_id long, enrollment_id long, current_score double, final_score double"
        ),
        "requests": spark.createDataFrame(requests, "user_id long, course_id long, url string, timestamp timestamp_ntz"),
        "assignment_dim": spark.createDataFrame(
            assignments, "id long, canvas_id long, course_id long, due_at timestamp_ntz, points_possible double, workflow_state string"
        ),
        "submission_dim": spark.createDataFrame(
            subs, "id long, canvas_id long, assignment_id long, user_id long, workflow_state string, submitted_at timestamp_ntz, grade string"
        ),
        "submission_fact": spark.createDataFrame(facts, "submission_id long, assignment_id long, course_id long, user_id long, score double"),
        "assignment_override_user_rollup_fact": spark.createDataFrame([], "assignment_id long, user_id long, assignment_override_id long"),
        "assignment_override_dim": spark.createDataFrame([], "id long, due_at timestamp_ntz, workflow_state string"),
        "pseudonym_dim": spark.createDataFrame([], "id long, user_id long, workflow_state string, unique_name string, sis_user_id string"),
    }
    return t


def test_risk_model_beats_majority_on_holdout(spark):
    out = models.predict_at_risk_students(_snapshot(spark), DEFAULT_AS_OF).filter("is_holdout AND low_final IS NOT NULL").collect()
    assert len(out) > 30
    y = np.array([r.low_final for r in out])
    pred = np.array([1.0 if r.predicted_at_risk else 0.0 for r in out])
    accuracy = float((y == pred).mean())
    majority = max(y.mean(), 1 - y.mean())
    assert accuracy >= 0.9 and accuracy > majority
    assert all(0.0 <= r.risk_probability <= 1.0 for r in out)


def test_clusters_assign_each_point_to_its_nearest_centre(spark):
    out = models.student_activity_clusters(_snapshot(spark, n_students=200), DEFAULT_AS_OF, k=3).collect()
    assert len(out) == 200
    pts = np.array([r.scaled_features for r in out])
    labels = np.array([r.cluster for r in out])
    centres = {c: pts[labels == c].mean(axis=0) for c in set(labels)}
    for p, c in zip(pts, labels):
        d = {k: float(np.sum((p - v) ** 2)) for k, v in centres.items()}
        assert d[c] <= min(d.values()) + 1e-6
