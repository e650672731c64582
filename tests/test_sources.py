"""Text readers, database copies and manifest-driven ingest, on small files the tests write."""

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from courselake.schemas import column_names, schema
from courselake.sources import database as D
from courselake.sources import ingest as I
from courselake.sources.text import APP_NULL, scan_access_csv, scan_json_lines, scan_tsv


def _fresh():
    return tempfile.mkdtemp(prefix="sources-")


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_scan_tsv_keeps_null_token_and_empty_text_apart(spark):
    root = _fresh()
    n = len(column_names("course_dim"))
    full = ["1", "101", "\\N", "", "7", 'He said "hi', "C1", "x", "2026-01-02 03:04:05", "\\N", "\\N", "t", "SIS1", "available", "9", "body"]
    assert len(full) == n
    short = ["2", "102", "3"]
    bad = ["3", "not-a-number", "", "", "", "Tab\\tKept", "", "", "2026-13-45", "", "", "maybe", "", "", "", "", "extra", "fields"]
    _write_gz(os.path.join(root, "course_dim", "part-0.gz"), ["\t".join(full), "\t".join(short), "\t".join(bad)])
    rows = {r.id: r for r in scan_tsv(spark, os.path.join(root, "course_dim"), "course_dim").collect()}
    a, b, c = rows[1], rows[2], rows[3]
    assert (a.canvas_id, a.root_account_id, a.account_id, a.name, a.publicly_visible) == (101, None, None, 'He said "hi', True)
    assert a.created_at == dt.datetime(2026, 1, 2, 3, 4, 5) and a.syllabus_body == "body"
    assert (b.canvas_id, b.root_account_id, b.name, b.syllabus_body) == (102, 3, None, None)
    assert (c.canvas_id, c.name, c.created_at, c.publicly_visible, c.code) == (None, "Tab\\tKept", None, None, "")


def test_scan_tsv_app_dialect_reads_empty_as_null(spark):
    root = _fresh()
    _write_gz(os.path.join(root, "chats", "a.gz"), ["1\thello\t2026-01-01\t\t5\t", "2\t\\N\t\t\t5\t7"])
    rows = sorted(scan_tsv(spark, os.path.join(root, "chats"), "chats", APP_NULL).collect())
    assert [tuple(r) for r in rows] == [(1, "hello", "2026-01-01", None, 5, None), (2, "\\N", None, None, 5, 7)]


def test_access_csv_and_json_lines(spark):
    root = _fresh()
    with open(os.path.join(root, "grants.csv"), "w") as f:
        f.write("1,101,lab-a,2026-01-05\n2,202,lab-b,2026-01-06\n")
    assert [tuple(r) for r in scan_access_csv(spark, os.path.join(root, "grants.csv")).orderBy("id").collect()] == [
        (1, 101, "lab-a"), (2, 202, "lab-b")]
    _write_gz(os.path.join(root, "events", "e.json.gz"), ['{"event": "a"}', "not json"])
    assert sorted(r.event for r in scan_json_lines(spark, os.path.join(root, "events")).collect()) == sorted(['{"event": "a"}', "not json"])


def test_copy_tables_nulls_secrets_and_round_trips(spark):
    dest = _fresh()
    canvas = spark.createDataFrame(
        # Made-up keys and secrets for the test.
        [("lms.example.edu", "key-1", "lti-1", "secret-1", True, "Campus\twith tab")],
        "canvas_api_domain string, api_key string, lti_key string, lti_secret string, use_https boolean, name string",
    )
    users = spark.createDataFrame([(1, "tok-1", None)], "id int, bookmarklet_token string, canvas_email string")
    written = D.copy_tables({"canvas": canvas, "users": users}, dest)
    got = spark.read.parquet(written["canvas"]).first()
    assert (got.api_key, got.lti_key, got.lti_secret, got.canvas_api_domain) == (None, None, None, "lms.example.edu")
    assert spark.read.parquet(written["users"]).first().bookmarklet_token is None
    text = D.copy_tables({"users": users}, os.path.join(dest, "text"), fmt="text")
    raw = spark.read.text(text["users"]).first().value
    assert raw == "1\t\t"
    names = D.copy_tables({"canvas": canvas}, os.path.join(dest, "text2"), fmt="text")
    assert spark.read.text(names["canvas"]).first().value.endswith("\ttrue\tCampus\\twith tab")


def test_default_partition_columns():
    assert D.default_partition_column("users") == "id"
    assert D.default_partition_column("asset_users") is None
    assert D.default_partition_column("unknown_table") is None


def _entries(spark, items):
    return spark.createDataFrame([(json.dumps(e) if not isinstance(e, str) else e,) for e in items], "entry string")


def test_manifest_checks_and_selection(spark):
    items = [
        {"url": "https://dumps.example.edu/requests/201709-1.gz", "table": "requests", "filename": "r1.gz", "partial": False},
        {"url": "https://dumps.example.edu/requests/201601-1.gz", "table": "requests", "filename": "r0.gz", "partial": False},
        {"url": "https://dumps.example.edu/requests/p.gz", "table": "requests", "filename": "rp.gz", "partial": True},
        {"url": "https://dumps.example.edu/requests/q.gz", "table": "requests", "filename": "rq.gz", "partial": "yes"},
        {"url": "https://dumps.example.edu/user_dim/u.gz", "table": "user_dim", "filename": "u.gz", "partial": None},
        {"url": "https://dumps.example.edu/x.gz", "table": "course_dim", "filename": "c.gz"},
        "[1, 2]",
    ]
    checked = {r.entry: (r.valid, sorted(r.missing_keys)) for r in I.validate_manifest(_entries(spark, items)).collect()}
    assert checked[json.dumps(items[4])] == (True, [])
    assert checked[json.dumps(items[5])] == (False, ["partial"])
    assert checked["[1, 2]"] == (False, sorted(I.MANIFEST_KEYS))
    chosen = I.select_manifest(I.parse_manifest(_entries(spark, items)), r"requests/20170[89]")
    assert sorted(r.filename for r in chosen.collect()) == ["r1.gz", "rp.gz", "u.gz"]


def test_latest_table_files(spark):
    doc = {"artifactsByTable": {"requests": {"files": [{"filename": "a.gz", "url": "u-a"}, {"filename": "b.gz", "url": "u-b"}]},
                                "user_dim": {"files": [{"filename": "c.gz", "url": "u-c"}]}}}
    df = spark.createDataFrame([(json.dumps(doc),)], "dump string")
    assert [tuple(r) for r in I.latest_table_files(df, "requests").collect()] == [("a.gz", "requests", "u-a"), ("b.gz", "requests", "u-b")]


def test_refresh_lands_new_files_once_and_lists_obsolete_ones(spark):
    src, lake = _fresh(), _fresh()
    daily, term = os.path.join(lake, "daily"), os.path.join(lake, "term")
    for name, body in [("r1.gz", b"req-1"), ("u.gz", b"users"), ("rp.gz", b"partial")]:
        with open(os.path.join(src, name), "wb") as f:
            f.write(body)
    # A request file from an earlier manifest, no longer named.
    os.makedirs(os.path.join(term, "requests"))
    with open(os.path.join(term, "requests", "old.gz"), "wb") as f:
        f.write(b"old")
    items = [
        {"url": "file://" + os.path.join(src, "r1.gz"), "table": "requests", "filename": "r1.gz", "partial": False},
        {"url": "file://" + os.path.join(src, "rp.gz"), "table": "requests", "filename": "rp.gz", "partial": True},
        {"url": "file://" + os.path.join(src, "u.gz"), "table": "user_dim", "filename": "u.gz", "partial": False},
        {"url": "file://" + os.path.join(src, "missing.gz"), "table": "user_dim", "filename": "m.gz", "partial": False},
    ]
    landing, obsolete = I.refresh_snapshot(spark, _entries(spark, items), "r1", daily, term, "2026-03-01")
    status = {r.filename: (r.status, r.bytes) for r in landing.collect()}
    assert status["r1.gz"] == ("landed", 5) and status["rp.gz"] == ("landed", 7) and status["u.gz"] == ("landed", 5)
    assert status["m.gz"][0] == "failed"
    assert obsolete.count() == 0
    day = os.path.join(daily, I.daily_folder("2026-03-01"))
    assert open(os.path.join(day, "user_dim", "u.gz"), "rb").read() == b"users"
    assert open(os.path.join(term, "requests", "r1.gz"), "rb").read() == b"req-1"
    assert not [n for n in os.listdir(os.path.join(term, "requests")) if n.startswith(".landing")]

    landing, obsolete = I.refresh_snapshot(spark, _entries(spark, items[:3]), "r1", daily, term, "2026-03-01")
    assert landing.count() == 0
    assert [r.filename for r in obsolete.collect()] == ["old.gz"]
    assert os.path.exists(os.path.join(term, "requests", "old.gz"))

    with pytest.raises(ValueError):
        I.refresh_snapshot(spark, _entries(spark, ["{}"]), "r1", daily, term, "2026-03-01")


def test_daily_folder_is_md5_of_the_date():
    assert I.daily_folder("2026-03-01").endswith("-2026-03-01")
    assert len(I.daily_folder("2026-03-01")) == 32 + 1 + 10


SNAPSHOT_LMS = ["course_dim", "user_dim", "pseudonym_dim", "enrollment_dim", "course_score_fact", "assignment_dim",
                "submission_dim", "submission_fact", "assignment_override_dim", "assignment_override_user_rollup_fact", "requests"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_text_dumps_convert_back_to_the_same_tables_and_answers(spark, scale):
    from courselake.plans.analytics import page_views_zscore
    from courselake.sources.tables import read_tables
    from courselake.sources.text import convert_snapshot, write_tsv
    from tests.conftest import data_root

    src = data_root(scale)
    text_root, lake_root = os.path.join(_fresh(), "text"), os.path.join(_fresh(), "lake")
    original = read_tables(spark, src, SNAPSHOT_LMS)
    for name, df in original.items():
        write_tsv(df, os.path.join(text_root, name))
    convert_snapshot(spark, text_root, lake_root, SNAPSHOT_LMS, decode_escapes=True)
    converted = read_tables(spark, lake_root, SNAPSHOT_LMS)
    for name in SNAPSHOT_LMS:
        a, b = original[name], converted[name]
        assert a.schema.simpleString() == b.schema.simpleString(), name
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    before, after = page_views_zscore(original), page_views_zscore(converted)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_escapes_round_trip(spark):
    from courselake.sources.text import escape_field, unescape_field

    values = ["plain", "tab\there", "line\nbreak\r", "back\\slash", "\\t literal", "\\N", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.back for r in df.select(unescape_field(escape_field(F.col("v"))).alias("back")).collect()]
    assert got == values


def test_request_archive_reads_typed_and_text_times(spark):
    from courselake.schemas import REQUEST_COLUMNS
    from courselake.sources.tables import scan_request_archive

    base = _fresh()
    typed = spark.createDataFrame([("r1", dt.datetime(2026, 2, 3, 4, 5, 6), "/courses/1")], "id string, timestamp timestamp_ntz, url string")
    typed.write.parquet(os.path.join(base, "typed"))
    # An archive that stored the time as text, with one unparseable value.
    text = spark.createDataFrame([("r2", "2026-02-03 04:05:06.5", 7), ("r3", "not a time", None)], "id string, timestamp_full string, user_id int")
    text.write.parquet(os.path.join(base, "text"))
    a = scan_request_archive(spark, os.path.join(base, "typed"))
    b = scan_request_archive(spark, os.path.join(base, "text")).orderBy("id").collect()
    assert a.columns == REQUEST_COLUMNS and a.first().timestamp == dt.datetime(2026, 2, 3, 4, 5, 6)
    assert [(r.id, r.timestamp, r.user_id) for r in b] == [("r2", dt.datetime(2026, 2, 3, 4, 5, 6, 500000), 7), ("r3", None, None)]
    assert scan_request_archive(spark, os.path.join(base, "text")).schema["user_id"].dataType.simpleString() == "bigint"


def test_a_large_dump_file_is_spread_before_typing(spark, monkeypatch):
    from courselake import session
    from courselake.sources.text import spread_lines

    root = _fresh()
    _write_gz(os.path.join(root, "t", "big.gz"), [f"{i}\tx" for i in range(2000)])
    lines = spark.read.text(os.path.join(root, "t"))
    assert spread_lines(spark, os.path.join(root, "t"), lines).rdd.getNumPartitions() == lines.rdd.getNumPartitions()
    # With a tiny target partition the one file counts as large.
    monkeypatch.setattr(session, "TARGET_PARTITION_BYTES", 1000)
    spread = spread_lines(spark, os.path.join(root, "t"), lines)
    assert spread.rdd.getNumPartitions() > 1
    assert sorted(r.value for r in spread.collect()) == sorted(r.value for r in lines.collect())
