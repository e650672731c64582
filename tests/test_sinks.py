"""Sinks and layouts: export bytes, day folders, sorted and interleaved tables, catalog."""

import contextlib
import glob
import gzip
import io
import os
import uuid

from pyspark.sql import functions as F

from courselake import jobs
from courselake.schemas import schema
from courselake.sources import catalog
from courselake.sources.sinks import (
    export_table,
    interleaved_layout,
    materialize,
    partition_by_day,
    read_day_partitions,
    write_interleaved,
    write_sorted,
    zorder_value,
)
from courselake.sources.tables import read_table

from tests.conftest import data_root


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _gunzip_parts(dest):
    data = b""
    for part in sorted(glob.glob(os.path.join(dest, "part-*"))):
        with open(part, "rb") as fh:
            data += fh.read()
    return gzip.decompress(data)


def test_export_escapes_and_header_first(spark, scratch):
    df = spark.createDataFrame([("a\tb\nc\\d", None)], "x string, y string")
    for single in (True, False):
        dest = _fresh(scratch, "export")
        export_table(df, dest, single_file=single)
        assert _gunzip_parts(dest) == b"1\tx\ty\n2\ta\\\tb\\\nc\\\\d\t\n"
        if single:
            assert len(glob.glob(os.path.join(dest, "part-*"))) == 1


def test_export_of_many_rows_keeps_header_first(spark, scratch):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id"), (F.col("id") % 2 == 0).alias("even"))
    dest = _fresh(scratch, "export-many")
    export_table(df, dest)
    lines = _gunzip_parts(dest).decode().split("\n")[:-1]
    assert lines[0] == "1\tid\teven"
    assert sorted(lines[1:]) == sorted(f"2\t{i}\t{'true' if i % 2 == 0 else 'false'}" for i in range(1000))


def test_export_job_lines(spark):
    out = jobs.export_table(spark, data_root("sf0.01"))
    rows = out.collect()
    course = read_table(spark, data_root("sf0.01"), "course_dim")
    assert sum(1 for r in rows if r.ordinal == 1) == 1
    assert sum(1 for r in rows if r.ordinal == 2) == course.count()
    header = [r.line for r in rows if r.ordinal == 1][0]
    assert header.split("\t") == ["1", *course.columns]
    assert all(len(r.line.split("\t")) == len(course.columns) + 1 for r in rows if r.ordinal == 2)


def test_partition_by_day_reads_one_day(spark, scratch):
    req = read_table(spark, data_root("odd"), "requests")
    dest = _fresh(scratch, "by-day")
    partition_by_day(req, dest)
    back = spark.read.schema(schema("requests")).parquet(dest)
    day = req.filter(F.col("timestamp_day").isNotNull()).select("timestamp_day").first()[0]
    one = back.filter(F.col("timestamp_day") == day)
    assert one.count() == req.filter(F.col("timestamp_day") == day).count()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one.explain()
    assert "PartitionFilters: [isnotnull(timestamp_day" in buf.getvalue()
    assert back.count() == req.count()
    assert back.filter(F.col("timestamp_day").isNull()).count() == req.filter(F.col("timestamp_day").isNull()).count()


def test_sorted_and_interleaved_layouts_keep_rows(spark, scratch):
    df = spark.range(0, 5000, numPartitions=5).select(
        (F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), (F.col("id") * 7 % 1001).alias("c")
    )
    s_dest, z_dest = _fresh(scratch, "sorted"), _fresh(scratch, "zorder")
    write_sorted(df, s_dest, ["a"], num_partitions=4)
    write_interleaved(df, z_dest, ["a", "b", "c"], num_partitions=4)
    for dest in (s_dest, z_dest):
        back = spark.read.parquet(dest)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    # Sorted files hold disjoint key ranges.
    ranges = spark.read.parquet(s_dest).groupBy(F.spark_partition_id().alias("p")).agg(F.min("a"), F.max("a")).collect()
    spans = sorted((r[1], r[2]) for r in ranges)
    assert all(spans[i][1] <= spans[i + 1][0] for i in range(len(spans) - 1))


def test_zorder_value_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (0, 3), (3, 3)], "x long, y long")
    z = df.select(zorder_value(["x", "y"], {"x": (0, 3), "y": (0, 3)}).alias("z")).collect()
    # With 31 bits a key, 3 scales to 2**31 - 1: x fills the even bits, y the odd bits.
    evens = sum(1 << (2 * b) for b in range(31))
    assert [r.z for r in z] == [0, evens, evens << 1, evens | (evens << 1)]


def test_materialize_replaces_table(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = materialize(spark.range(3), name, database="scratch_db")
    assert first.count() == 3
    second = materialize(spark.range(5), name, database="scratch_db")
    assert second.count() == 5
    assert spark.table(f"scratch_db.{name}").count() == 5


def test_register_and_repoint_snapshot(spark, scratch):
    a, b = _fresh(scratch, "snap-a"), _fresh(scratch, "snap-b")
    spark.range(2).write.parquet(a)
    spark.range(7).write.parquet(b)
    db = f"snap_{uuid.uuid4().hex[:6]}"
    catalog.register_snapshot(spark, db, {"t": a})
    assert spark.table(f"{db}.t").count() == 2
    assert catalog.repoint_snapshot(spark, db, {"t": b, "u": a}) == {"t": "repointed", "u": "created"}
    assert spark.table(f"{db}.t").count() == 7
    assert catalog.repoint_snapshot(spark, db, {"t": b})["t"] == "unchanged"
    catalog.register_snapshot(spark, db, {"t": a})
    assert spark.table(f"{db}.t").count() == 2
    spark.range(3).write.saveAsTable(f"{db}.kept")
    assert catalog.repoint_snapshot(spark, db, {"t": b}, drop_others=True) == {"t": "repointed", "u": "dropped"}
    assert {t.name for t in spark.catalog.listTables(db)} >= {"t", "kept"} and os.path.exists(a)


def test_day_layout_keeps_empty_and_null_days(spark, scratch):
    rows = [("a", "2026-01-13"), ("b", ""), ("c", None)]
    dest = _fresh(scratch, "blank-day")
    partition_by_day(spark.createDataFrame(rows, "id string, timestamp_day string"), dest)
    back = read_day_partitions(spark, dest, spark.createDataFrame([], "timestamp_day string, id string").schema)
    assert sorted((r["id"], r["timestamp_day"]) for r in back.collect()) == rows


def test_register_snapshot_tables_job(spark):
    out = {r.table_name: r.n_rows for r in jobs.register_snapshot_tables(spark, data_root("sf0.01")).collect()}
    assert out["requests"] == read_table(spark, data_root("sf0.01"), "requests").count()
    assert len(out) == 12


def test_validate_requests_stores_both_halves_in_one_pass(spark):
    from courselake import jobs
    from courselake.plans import requests as R

    root = data_root("odd")
    quarantine = jobs.validate_requests(spark, root)
    clean = spark.table("analytics.requests_clean")
    requests = spark.read.parquet(os.path.join(root, "requests.parquet"))
    assert clean.columns == requests.columns
    assert quarantine.columns == R.QUARANTINE_COLUMNS
    assert clean.count() + quarantine.count() == requests.count()
    expected = R.clean_requests(requests)
    assert clean.exceptAll(expected).isEmpty() and expected.exceptAll(clean).isEmpty()


def test_split_store_gives_an_empty_table_for_a_missing_value(spark):
    from courselake.sources.sinks import materialize_split

    df = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")], "id long, v string, part string")
    out = materialize_split(df, "part", {"keep": ("split_keep", ["id", "v"]), "drop": ("split_drop", ["id"])})
    assert sorted(tuple(r) for r in out["split_keep"].collect()) == [(1, "a"), (2, "b")]
    assert out["split_drop"].columns == ["id"] and out["split_drop"].count() == 0


def test_student_analytics_refresh_runs_in_order_and_stops_at_the_first_failure(spark, scratch):
    from courselake.plans import analytics as A
    from courselake.sources.tables import SNAPSHOT_TABLES, read_tables

    root = data_root("sf0.001")
    out = jobs.student_analytics_refresh(spark, root).orderBy("step").collect()
    assert [(r.step, r.table_name) for r in out] == [
        (1, "assignment_submissions_scores"), (2, "user_course_scores"), (3, "page_views_zscore")]
    lms = read_tables(spark, root, SNAPSHOT_TABLES)
    assert out[0].n_rows == A.assignment_submissions_scores(lms).count()
    assert out[1].n_rows == A.user_course_scores(lms).count()
    assert out[2].n_rows == A.page_views_zscore(lms).count()

    # A snapshot missing the course score table: step 2 fails, step 3 never runs.
    partial = _fresh(scratch, "partial-snapshot")
    for name in SNAPSHOT_TABLES:
        if name != "course_score_fact":
            read_table(spark, root, name).write.parquet(os.path.join(partial, f"{name}.parquet"))
    before = {t: catalog.table_location(spark, "analytics", t) for t in ("assignment_submissions_scores", "page_views_zscore")}
    try:
        jobs.student_analytics_refresh(spark, partial)
        raised = False
    except Exception:
        raised = True
    assert raised
    assert catalog.table_location(spark, "analytics", "assignment_submissions_scores") != before["assignment_submissions_scores"]
    assert catalog.table_location(spark, "analytics", "page_views_zscore") == before["page_views_zscore"]
