"""Streams over tables stored as folders, and clickstream lines that are nearly JSON."""

import json

from courselake import jobs
from courselake.plans.clickstream import clickstream_daily_counts, flatten_clickstream, parse_clickstream, quarantine_clickstream
from tests.conftest import data_root


def test_streams_read_a_file_and_a_folder_of_parts_alike(spark, tmp_path):
    source = data_root("sf0.001")
    for name in ("requests", "clickstream_raw"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_requests, jobs.stream_clickstream, jobs.hourly_course_activity_stream):
        from_folder, from_file = job(spark, str(tmp_path)), job(spark, source)
        assert from_file.count() > 0
        assert from_folder.exceptAll(from_file).isEmpty() and from_file.exceptAll(from_folder).isEmpty()


def test_lines_that_are_nearly_json(spark):
    """Made-up lines, each broken or odd in one way."""
    good = json.dumps({"event": "view", "properties": {"distinct_id": "7", "time": 1520000000, "asset_id": 5}})
    lines = {
        good: (True, "7", "5"),
        good + " junk": (False, None, None),
        f"{good},{good}": (False, None, None),
        "{'event': 'view', 'properties': {'distinct_id': '7'}}": (False, None, None),
        json.dumps({"event": "view", "properties": json.dumps({"distinct_id": "7"})}): (True, None, None),
        '{"event": "view", "properties": {"distinct_id": 12345678.0}}': (True, "12345678.0", None),
        good[:-3]: (False, None, None),
        "null": (False, None, None),
    }
    rows = parse_clickstream(spark.createDataFrame([(x,) for x in lines], "event string")).collect()
    assert {r["line"]: (r["usable"], r["distinct_id"], r["asset_id"]) for r in rows} == lines


def test_times_and_users_must_be_numbers_to_the_last_character(spark):
    line = lambda user, time: json.dumps({"event": "view", "properties": {"distinct_id": user, "time": time}})
    raw = spark.createDataFrame([(line("7", "1520000000d"),), (line("42\n", 1520000000),), (line("42", "1520000000"),)], "event string")
    assert sorted(r["reason"] for r in quarantine_clickstream(raw).collect()) == ["bad_time", "bad_user"]


def test_lines_are_parsed_once_however_many_columns_are_read(spark):
    """One parse gives the event, one its properties; the optimiser must not copy them into filters and columns."""
    raw = spark.createDataFrame([("{}",)], "event string")
    for df in (flatten_clickstream(raw), quarantine_clickstream(raw), clickstream_daily_counts(raw)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
