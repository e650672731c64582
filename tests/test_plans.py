"""Plan checks: built-in operators only, filters in the scans, no repeated scans."""

import collections
import contextlib
import io
import re

import pytest

from courselake import jobs
from courselake.plans import analytics as A
from courselake.sources.tables import SNAPSHOT_TABLES, read_tables

from tests.conftest import data_root

PLANNED = [
    "page_view_counts",
    "course_view_stats",
    "course_activity_ranking",
    "inactive_students",
    "weekly_page_views_zscore",
    "assignment_status_summary",
    "student_missing_rate",
    "effective_due_dates",
    "submission_status_history",
    "student_course_engagement",
    "co_enrollment_pairs",
    "course_daily_page_views",
    "top_course_pages",
    "request_sessions",
    "clickstream_sessions",
    "flatten_clickstream",
    "dedupe_requests",
]


def plan_text(df, executed=False):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        if executed:
            df.collect()
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_root("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in text, bad


def scans_by_table(text):
    """Number of file scans of each table in the executed (final) plan."""
    tree = text.split("== Initial Plan ==")[0]
    counts = collections.Counter()
    for node in re.findall(r"Scan parquet\s+\((\d+)\)", tree):
        m = re.search(r"\(" + node + r"\) Scan parquet.*?Location: [^\[]*\[([^\]]*)\]", text, re.S)
        counts[m.group(1).rsplit("/", 1)[-1]] += 1
    return counts


def test_page_views_zscore_reads_requests_once_with_pushdown(spark):
    lms = read_tables(spark, data_root("sf0.01"), SNAPSHOT_TABLES)
    text = plan_text(A.page_views_zscore(lms), executed=True)
    assert "PushedFilters: [IsNotNull(url), StringStartsWith(url,/courses/), IsNotNull(user_id), IsNotNull(course_id)]" in text
    assert "ReadSchema: struct<user_id:bigint,course_id:bigint,url:string>" in text
    assert scans_by_table(text)["requests.parquet"] == 1


@pytest.mark.parametrize("name", ["weekly_page_views_zscore", "student_course_engagement", "course_activity_ranking"])
def test_request_log_is_scanned_once(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_root("sf0.01")), executed=True)
    assert scans_by_table(text)["requests.parquet"] == 1


def test_top_pages_limits_groups_before_the_shuffle(spark):
    text = plan_text(jobs.top_course_pages(spark, data_root("sf0.01")))
    assert "WindowGroupLimit" in text


@pytest.fixture
def small_partitions(spark):
    """Tiny partition targets and no broadcasts, so a small table can show skew handling."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_hot_user_is_split_across_tasks_in_the_pseudonym_join(spark, small_partitions):
    from courselake.plans.requests import pseudonymize_requests
    from courselake.schemas import schema

    cols = schema("requests").fieldNames()
    # One busy user holds most rows; the rest are spread over many users.
    rows = [dict(id=f"h{i}", user_id=1, course_id=10 + i % 3, url=f"/courses/{i % 3}/p{i}") for i in range(4000)]
    rows += [dict(id=f"o{i}", user_id=100 + i, course_id=10, url="/courses/1") for i in range(400)]
    requests = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema("requests"))
    users = spark.createDataFrame([(u, 5000 + u) for u in [1] + list(range(100, 500))], "id long, canvas_id long")
    courses = spark.createDataFrame([(c, 900 + c) for c in (10, 11, 12)], "id long, canvas_id long")
    df = pseudonymize_requests(requests, users, courses)
    assert df.count() == 4400
    text = plan_text(df, executed=True)
    assert "skew=true" in text


def test_a_hot_course_is_salted_in_the_zscore_join_back(spark, small_partitions):
    import math
    import statistics

    from courselake.operators import group_zscore

    # One course holds most students; many small courses hold the rest, some with no spread.
    rows = [(u, 1, u % 7) for u in range(3000)]
    rows += [(10000 + u, 100 + u // 3, u % 2) for u in range(600)]
    df = spark.createDataFrame(rows, "user_id long, course_id long, views long")
    salted = group_zscore(df, ["course_id"], "views", hot_group_rows=500)
    plain = group_zscore(df, ["course_id"], "views", hot_group_rows=None)
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()

    by_course = {}
    for u, c, v in rows:
        by_course.setdefault(c, []).append(v)
    got = {(r.user_id, r.course_id): (r.mean, float(r.stddev), r.zscore) for r in salted.collect()}
    for u, c, v in rows:
        vals = by_course[c]
        sd = round(statistics.pstdev(vals) + 1e-12, 2)
        mean = math.floor(sum(vals) / len(vals))
        z = (v - mean) / sd if sd > 0 else 0.0
        assert got[(u, c)][0] == mean and got[(u, c)][1] == sd and abs(got[(u, c)][2] - z) < 1e-9

    text = plan_text(salted, executed=True)
    assert re.search(r"Left keys \[\d+\]: \[[^\]]*_salt", text)
    assert "CartesianProduct" not in text
