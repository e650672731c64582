"""The nightly refresh over two days of dumps that the test writes. All rows are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from courselake.schemas import schema
from courselake.sources.ingest import REQUEST_TABLE, ingest_new_files
from courselake.sources.refresh import convert_requests, newest_snapshot, refresh_lake, retired_files
from courselake.sources.text import write_tsv

ODD = ["tab\there", "line\nbreak\r", "back\\slash \\t \\\\n", "", None, "nul\x00", "\\N"]


def _table(spark, name, rows):
    """Rows of a table from dicts; other columns are null."""
    fields = schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in fields.fieldNames()) for r in rows], fields)


def _manifest(spark, folder, day, tables):
    entries = []
    for name, rows in tables.items():
        write_tsv(rows.coalesce(1), os.path.join(folder, day, name))
        for part in os.listdir(os.path.join(folder, day, name)):
            if part.endswith(".gz"):
                url = "file://" + os.path.join(folder, day, name, part)
                entries.append(json.dumps({"url": url, "table": name, "filename": f"{day} {part}", "partial": False}))
    return spark.createDataFrame([(e,) for e in entries], "entry string")


def _stored_files(folder):
    return {os.path.join(top, f): os.path.getmtime(os.path.join(top, f)) for top, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_two_nights(spark, tmp_path):
    vendor, lake = str(tmp_path / "vendor"), str(tmp_path / "lake")
    users = _table(spark, "user_dim", [{"id": i, "name": text} for i, text in enumerate(ODD)])
    logged = [_table(spark, "requests", [{"id": f"{night}-{i}", "url": text} for i, text in enumerate(ODD)]) for night in (1, 2)]
    first = _manifest(spark, vendor, "2026-03-01", {"user_dim": users.limit(2), "old_dim": users, "requests": logged[0]})
    second = _manifest(spark, vendor, "2026-03-02", {"user_dim": users, "requests": logged[1]})
    layouts = {"old_dim": schema("user_dim")}

    report = refresh_lake(spark, first, "2026-03-01", lake, "/requests/", "nights", layouts)
    assert {(r.table_name, str(r.snapshot_date), r.row_count) for r in report.collect()} == {
        ("user_dim", "2026-03-01", 2), ("old_dim", "2026-03-01", 7), ("requests", "None", 7)
    }
    for _ in range(2):
        report = refresh_lake(spark, second, "2026-03-02", lake, "/requests/", "nights").collect()
        assert {(r.table_name, str(r.snapshot_date), r.row_count) for r in report} == {("user_dim", "2026-03-02", 7), ("requests", "None", 7)}
        assert {r.id: r.name for r in spark.table("nights.user_dim").collect()} == dict(enumerate(ODD))
        assert {r.id: r.url for r in spark.table("nights.requests").collect()} == {f"2-{i}": text for i, text in enumerate(ODD)}
    tables = os.path.join(lake, "tables")
    before = _stored_files(tables)
    refresh_lake(spark, second, "2026-03-02", lake, "/requests/", "nights")
    assert _stored_files(tables) == before  # nothing is converted twice

    retired = [r.filename for r in retired_files(spark, lake, "2026-03-03").collect()]
    assert len(retired) == 1 and retired[0].startswith("2026-03-01 ")
    assert retired_files(spark, lake, "2026-03-02").isEmpty()

    # An older day that is refreshed late does not take the catalog back.
    refresh_lake(spark, first, "2026-03-01", lake, "/requests/", "nights", layouts)
    assert str(newest_snapshot(spark, lake)[0]) == "2026-03-02" and spark.table("nights.user_dim").count() == 7

    missing = second.select(F.replace("entry", F.lit("part-"), F.lit("gone-")).alias("entry"))
    with pytest.raises(RuntimeError, match="gone-"):
        refresh_lake(spark, missing, "2026-03-03", lake, "/requests/", "nights")
    assert spark.table("nights.user_dim").count() == 7


def test_files_are_landed_by_many_tasks(spark, tmp_path):
    for i in range(16):
        (tmp_path / f"{i}.gz").write_bytes(b"made up")
    routed = spark.createDataFrame(
        [(str(tmp_path / f"{i}.gz"), "user_dim", f"{i}.gz", str(tmp_path / "lake" / f"{i}.gz")) for i in range(16)],
        "url string, `table` string, filename string, target string",
    )
    landed = ingest_new_files(routed, spark.createDataFrame([], "path string")).withColumn("task", F.spark_partition_id()).collect()
    assert [r.status for r in landed] == ["landed"] * 16 and len(os.listdir(tmp_path / "lake")) == 16
    assert len({r.task for r in landed}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_request_files_are_stored_in_as_many_pieces_as_their_size_needs(spark, tmp_path, monkeypatch):
    rows = _table(spark, "requests", [{"id": f"{i}", "url": ODD[i % len(ODD)]} for i in range(4000)])
    write_tsv(rows.repartition(8), str(tmp_path / "dumps"))
    paths = [str(tmp_path / "dumps" / f) for f in os.listdir(tmp_path / "dumps") if f.endswith(".gz")]
    monkeypatch.setattr("courselake.session.TARGET_PARTITION_BYTES", max(map(os.path.getsize, paths)) - 1)
    routed = spark.createDataFrame([(REQUEST_TABLE, os.path.basename(p), p) for p in paths], "`table` string, filename string, target string")
    convert_requests(spark, str(tmp_path / "lake"), routed)
    stored = str(tmp_path / "lake" / "tables" / "requests")
    assert sorted((r.id, r.url) for r in spark.read.parquet(stored).collect()) == sorted((r.id, r.url) for r in rows.collect())
    assert len(paths) == 8 and len(_stored_files(stored)) <= 5 * len(paths)
