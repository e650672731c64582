"""Approximate results against exact values, within the allowed error."""

import math

from pyspark.sql import functions as F

from courselake import jobs
from courselake.plans import analytics as A
from courselake.plans import clickstream as C
from courselake.sources.tables import read_tables

from tests.conftest import data_root


def _within_count(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 5 if exact < 100 else 0)


def test_approx_course_users(spark):
    root = data_root("sf0.01")
    got = {r.course_id: r.approx_users for r in jobs.approx_course_users(spark, root).collect()}
    req = read_tables(spark, root, ["requests"])["requests"]
    exact = {
        r.course_id: r.n
        for r in req.filter(F.col("course_id").isNotNull()).groupBy("course_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    assert all(_within_count(got[k], exact[k]) for k in exact)


def test_approx_daily_clickstream_users(spark):
    root = data_root("odd")
    got = {r.event_date: r.approx_users for r in jobs.approx_daily_clickstream_users(spark, root).collect()}
    raw = read_tables(spark, root, ["clickstream_raw"])["clickstream_raw"]
    p = C.parse_clickstream(raw).filter("usable AND created_at IS NOT NULL AND distinct_id IS NOT NULL")
    exact = {r.d: r.n for r in p.groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("distinct_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_within_count(got[k], exact[k]) for k in exact)


def _rank_bounds_ok(values, q, got):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, min(n - 1, math.floor((q - 0.01) * n)))]
    hi = s[max(0, min(n - 1, math.ceil((q + 0.01) * n)))]
    return lo <= got <= hi


def test_interaction_time_quantiles(spark):
    root = data_root("sf0.01")
    req = read_tables(spark, root, ["requests"])["requests"].filter(F.col("interaction_micros").isNotNull())
    groups = {}
    for r in req.select("web_application_controller", "interaction_micros").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in jobs.interaction_time_quantiles(spark, root).collect():
        vals = groups[r.web_application_controller]
        assert r.n_requests == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_bounds_ok(vals, q, v)


def test_course_score_quantiles(spark):
    root = data_root("odd")
    lms = read_tables(spark, root, ["enrollment_dim", "course_score_fact", "user_dim", "course_dim"])
    groups = {}
    for r in A.user_course_scores(lms).filter("final_score IS NOT NULL").collect():
        groups.setdefault(r.course_id, []).append(r.final_score)
    out = jobs.course_score_quantiles(spark, root).collect()
    assert {r.course_id for r in out} == set(groups)
    for r in out:
        vals = groups[r.course_id]
        assert r.n_scores == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_bounds_ok(vals, q, v)
