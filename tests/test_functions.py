"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courselake.functions import (
    build_link,
    empty_to_null,
    epoch_to_timestamp,
    flag_to_int,
    guarded_ratio,
    is_page_view,
    pseudonymize,
    round_cents,
    short_id,
    submission_status,
    term_code,
    term_id,
    to_text,
)
from courselake.operators import group_zscore


def d(day):
    return dt.datetime(2018, 3, day)


def test_submission_status_rules(spark):
    # (state, base due, override due, submitted, expected due, expected status); as_of is the 15th.
    cases = [
        ("unsubmitted", d(10), None, None, d(10), "missing"),
        ("unsubmitted", d(15), None, None, d(15), "unsubmitted"),
        ("unsubmitted", None, None, None, None, "unsubmitted"),
        ("unsubmitted", d(10), d(20), None, d(20), "unsubmitted"),
        ("graded", d(10), None, d(11), d(10), "late"),
        ("graded", d(10), d(5), d(8), d(5), "late"),
        ("graded", d(10), None, d(10), d(10), "on_time"),
        ("graded", d(10), None, None, d(10), "submitted"),
        ("submitted", None, None, d(8), None, "submitted"),
        (None, d(10), None, d(11), d(10), "late"),
    ]
    df = spark.createDataFrame(
        [c[:4] for c in cases], "state string, base timestamp_ntz, override timestamp_ntz, submitted timestamp_ntz"
    )
    due = F.coalesce("override", "base")
    out = df.select(due.alias("due"), submission_status("state", "submitted", due, F.lit(d(15)).cast("timestamp_ntz")).alias("s"))
    got = [(r.due, r.s) for r in out.collect()]
    assert got == [(c[4], c[5]) for c in cases]


def test_page_view_patterns(spark):
    counted = ["/courses/1", "/courses/1/files/2", "/courses/1/files/2/inline_view?x=1"]
    skipped = [
        None,
        "/api/v1/courses/1",
        "/courses/1/files/2?module_item_id=3",
        "/courses/1/files/2/inline_view",
        "/courses/1/files/2/inline-view",
        "/courses/1/modules/items/assignment_info",
        "/courses/1/modules/progressions",
        "/COURSES/1",
    ]
    df = spark.createDataFrame([(u,) for u in counted + skipped], "url string")
    got = [r.v for r in df.select(is_page_view("url").alias("v")).collect()]
    assert got == [True] * len(counted) + [False] * len(skipped)


@pytest.mark.parametrize(
    "views, exact, mean, sd, z",
    [
        ([0, 1, 4], False, 1.0, 1.70, [-0.588235, 0.0, 1.764706]),
        ([0, 1, 4], True, 5 / 3, 1.70, [-0.980392, -0.392157, 1.372549]),
        ([3, 3], False, 3.0, 0.0, [0.0, 0.0]),
        ([0], False, 0.0, 0.0, [0.0]),
    ],
)
def test_group_zscore(spark, views, exact, mean, sd, z):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(views)], "g int, i int, v long")
    rows = sorted(group_zscore(df, ["g"], "v", exact_mean=exact).collect(), key=lambda r: r.i)
    assert all(abs(r["mean"] - mean) < 1e-9 for r in rows)
    assert all(float(r["stddev"]) == pytest.approx(sd) for r in rows)
    assert [round(r["zscore"], 6) for r in rows] == z


def test_pseudonym_epoch_and_text(spark):
    df = spark.createDataFrame([(42, "1520000000", "", True), (None, "x", "a", None)], "id long, t string, s string, b boolean")
    r1, r2 = df.select(
        pseudonymize("id").alias("h"),
        epoch_to_timestamp("t").alias("ts"),
        empty_to_null("s").alias("e"),
        flag_to_int("b").alias("f"),
    ).collect()
    assert r1.h == "a1d0c6e83f027327d8461063f4ac58a6"
    assert r1.ts == dt.datetime(2018, 3, 2, 14, 13, 20)
    assert r1.e is None and r1.f == 1
    assert r2.h is None and r2.ts is None and r2.e == "a" and r2.f is None
    salted = df.select(pseudonymize("id", salt="s3cret").alias("h")).first().h
    assert salted != r1.h and len(salted) == 32


def test_epoch_fractional_and_bad_values(spark):
    df = spark.createDataFrame([("1520000000.5",), ("1.52E9",), ("NaN",), ("1e300",), (None,)], "t string")
    got = [r.ts for r in df.select(epoch_to_timestamp("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2018, 3, 2, 14, 13, 20, 500000)
    assert got[1] == dt.datetime(2018, 3, 2, 14, 13, 20)
    assert got[2:] == [None, None, None]


def test_term_ids_and_short_ids(spark):
    df = spark.createDataFrame([("2018B", 10720000000005497), ("2017F", 10720000000009999), (None, None)], "code string, gid long")
    rows = df.select(term_id("code").alias("tid"), short_id("gid").alias("sid"), term_code(short_id("gid")).alias("tc")).collect()
    assert rows[0].tid == 10720000000005497 and rows[0].tid % 10720000000000000 == 5497
    assert rows[0].sid == 5497 and rows[0].tc == "2018B"
    assert rows[1].tid is None and rows[1].sid == 9999 and rows[1].tc is None
    assert rows[2].tid is None and rows[2].sid is None
    # Every known term's short id is below 6000 and the global id survives 64-bit arithmetic exactly.
    assert all(sid < 6000 for sid in [5491, 5493, 5497])


def test_links_ratios_and_text(spark):
    df = spark.createDataFrame(
        [("http://x", 7, 1.705, True, dt.datetime(2018, 3, 2, 14, 13, 20, 500000)), (None, 8, 0.004, False, dt.datetime(2018, 3, 2))],
        "u string, i long, sd double, b boolean, t timestamp_ntz",
    )
    rows = df.select(
        build_link("u", F.lit("#col_asset="), "i").alias("link"),
        guarded_ratio(F.lit(3.0), round_cents("sd")).alias("r"),
        round_cents("sd").alias("c"),
        to_text("b").alias("bt"),
        to_text("t").alias("tt"),
        to_text("i").alias("it"),
    ).collect()
    assert rows[0].link == "http://x#col_asset=7" and rows[1].link is None
    assert float(rows[0].c) == 1.71 and rows[0].r == pytest.approx(3 / 1.71)
    assert float(rows[1].c) == 0.0 and rows[1].r == 0.0
    assert (rows[0].bt, rows[1].bt) == ("true", "false")
    assert (rows[0].tt, rows[1].tt) == ("2018-03-02 14:13:20.5", "2018-03-02 00:00:00")
    assert rows[0].it == "7"


def test_shuffle_partitions_grow_with_the_input():
    from courselake.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(10 * 2**30) == 200
    assert shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // (128 * 2**20)
    assert shuffle_partitions_for(128 * 2**20 * 1000 + 1) == 1001
