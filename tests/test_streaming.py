"""Streaming jobs: files arriving over several runs, restarts, late rows."""

import os
import uuid

from pyspark.sql import functions as F

from courselake import streaming
from courselake.plans.clickstream import flatten_clickstream, quarantine_clickstream
from courselake.schemas import schema
from courselake.sources.tables import read_table

from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _land(df, folder, name):
    """Write one source file into the landing folder, as an upstream system would."""
    tmp = os.path.join(folder, f"_tmp_{name}")
    df.coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _split(df, n):
    keyed = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    return [keyed.filter(F.col("_k") == i).drop("_k") for i in range(n)]


def test_stream_requests_survives_restarts(spark, scratch):
    req = read_table(spark, data_root("odd"), "requests")
    parts = _split(req, 4)
    base = os.path.join(scratch, f"stream-req-{uuid.uuid4().hex[:8]}")
    land, dest, ckpt = os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    os.makedirs(land)
    for i in (0, 1):
        _land(parts[i], land, f"f{i}")
    first = streaming.stream_requests(spark, land, dest, ckpt, max_files_per_trigger=1)
    assert first.count() == parts[0].count() + parts[1].count()
    again = streaming.stream_requests(spark, land, dest, ckpt)
    assert again.count() == first.count()
    for i in (2, 3):
        _land(parts[i], land, f"f{i}")
    final = streaming.stream_requests(spark, land, dest, ckpt)
    assert _rows(final) == _rows(req)


def test_hourly_activity_with_late_files(spark, scratch):
    req = read_table(spark, data_root("odd"), "requests")
    # Later files carry rows from earlier hours: a late and out-of-order arrival.
    early = req.filter(F.col("timestamp") >= F.lit("2026-03-01").cast("timestamp_ntz"))
    late = req.filter(~(F.col("timestamp") >= F.lit("2026-03-01").cast("timestamp_ntz")) | F.col("timestamp").isNull())
    base = os.path.join(scratch, f"hourly-{uuid.uuid4().hex[:8]}")
    land = os.path.join(base, "in")
    os.makedirs(land)
    _land(early, land, "a")
    args = (os.path.join(base, "partials"), os.path.join(base, "result"), os.path.join(base, "ckpt"))
    streaming.hourly_course_activity_stream(spark, land, *args)
    for i, part in enumerate(_split(late, 2)):
        _land(part, land, f"late{i}")
    streaming.hourly_course_activity_stream(spark, land, *args, max_files_per_trigger=1)
    got = streaming.hourly_course_activity_stream(spark, land, *args)
    exact = (
        req.filter(F.col("course_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("course_id", F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user_id").alias("n_users"))
    )
    assert _rows(got) == _rows(exact)


def test_stream_clickstream_matches_batch(spark, scratch):
    raw = read_table(spark, data_root("odd"), "clickstream_raw")
    base = os.path.join(scratch, f"click-{uuid.uuid4().hex[:8]}")
    land = os.path.join(base, "in")
    os.makedirs(land)
    parts = _split(raw, 3)
    _land(parts[0], land, "p0")
    args = (os.path.join(base, "events"), os.path.join(base, "quarantine"), os.path.join(base, "ckpt"))
    streaming.stream_clickstream(spark, land, *args)
    _land(parts[1], land, "p1")
    _land(parts[2], land, "p2")
    streaming.stream_clickstream(spark, land, *args, max_files_per_trigger=1)
    got = streaming.stream_clickstream(spark, land, *args)
    assert _rows(got) == _rows(flatten_clickstream(raw))
    assert _rows(streaming.read_clickstream_quarantine(spark, args[1])) == _rows(quarantine_clickstream(raw))


def test_retired_files_lead_to_a_new_generation(spark, tmp_path):
    requests = spark.read.parquet(f"{data_root('sf0.001')}/requests.parquet")
    source, data, state = (str(tmp_path / name) for name in ("in coming", "data", "state"))
    requests.filter("interaction_micros % 2 = 0").coalesce(1).write.parquet(source)
    run = lambda: streaming.stream_current_requests(spark, source, data, state)
    even = run()
    assert even.count() == requests.filter("interaction_micros % 2 = 0").count()
    (retired,) = [f for f in os.listdir(source) if f.endswith(".parquet")]
    requests.filter("interaction_micros % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    assert run().count() == run().count() == requests.filter("interaction_micros IS NOT NULL").count()
    assert sorted(os.listdir(f"{data}/requests")) == ["gen=1"]

    os.rename(os.path.join(source, retired), str(tmp_path / "retired"))
    left = run()
    assert sorted(os.listdir(f"{data}/requests")) == ["gen=1", "gen=2"]
    assert left.exceptAll(requests.filter("interaction_micros % 2 = 1")).isEmpty() and left.count() == run().count()
    assert left.count() + even.filter("interaction_micros % 2 = 0").count() == requests.filter("interaction_micros IS NOT NULL").count()


def test_page_view_stats_follow_new_files_and_enrollments(spark, tmp_path):
    """Made-up views: user 2 is enrolled only on the second night and brings an earlier view along; user 1 leaves."""
    src, store, state = (str(tmp_path / name) for name in ("landed", "store", "state"))
    column = {name: i for i, name in enumerate(schema("requests").fieldNames())}

    def land(*views):
        rows = [[None] * len(column) for _ in views]
        for row, (user, url) in zip(rows, views):
            row[column["user_id"]], row[column["course_id"]], row[column["url"]] = user, 9, url
        spark.createDataFrame(rows, schema("requests")).write.mode("append").parquet(src)

    def night(number, *users):
        enrolled = spark.createDataFrame([(u, 9, "StudentEnrollment", "active") for u in users], "user_id long, course_id long, type string, workflow_state string")
        return [tuple(r)[:5] for r in streaming.update_page_view_stats(spark, src, enrolled, store, state, number).orderBy("night").collect()]

    land((1, "/courses/9"), (1, "/courses/9"), (2, "/courses/9"), (3, "/dashboard"))
    first = (1, 9, 2, 2, 1.0)
    assert night(1, 1, 3) == [first]
    land((3, "/courses/9"), (3, "/courses/9"), (3, "/courses/9"))
    assert night(2, 2, 3) == night(2, 2, 3) == [first, (2, 9, 2, 4, 2.0)]
