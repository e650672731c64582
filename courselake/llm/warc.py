"""Web archives (WARC 1.1): a writer for crawled pages and a Spark data source that reads them.

The writer stores equal payloads once. The first page with a payload is a
``response`` record, later ones are ``revisit`` records that refer to it. Records are
written by Spark's text writer, compressed, so files appear in any store that Spark writes to,
and only whole, committed files are seen.

The reader plans groups of files as partitions. It parses a record's headers first and
tests pushed-down predicates on them; the payload of a record that fails, or any payload
when the option ``payload`` is false, is skipped without being read.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from courselake.llm.joins import parts_of, spread_join
from courselake.session import checkpoint_root

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Columns of the data source and the record headers that they hold.
HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"

#: Bytes of archives per partition; a larger file is a partition of its own.
PARTITION_BYTES = 128 * 1024 * 1024

#: Bytes of records that the reader hands over at once.
BATCH_BYTES = 8 * 1024 * 1024


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each five hex digits are four base-32 digits."""
    hex_digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(hex_digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload an earlier page has.

    ``pages`` has ``page_id, digest``. The earlier page is the one with the
    smallest id. A digest shared by very many pages is joined in parts.
    """
    first = pages.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"), parts_of(pages))
    return spread_join(pages, first.filter("_n > 1").drop("_n"), ["digest"]).filter("page_id > refers_to").select("page_id", "refers_to")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", max_records_per_file: int = 500_000) -> None:
    """Writes one record for each row of ``pages`` (page_id, url, html) to new files under ``path``.

    The payload is the html as UTF-8; null html is an empty payload. A null url
    has no target header, and line breaks in a url are escaped. Rows that share
    an id are all written. ``date`` is the capture time in every record. Files
    are compressed with gzip.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"))
    digest = sha1_base32(F.col("html"))
    checkpoint_root(pages.sparkSession)
    roles = revisits(pages.select("page_id", digest.alias("digest")).checkpoint()).dropDuplicates(["page_id"])
    rows = pages.join(roles, "page_id", "left")

    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), digest, F.lit("\r\nWARC-Payload-Length: "), F.octet_length("html"),
        F.coalesce(F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("_block"), F.lit("\r\n\r\n"), F.col("_block"),
    )
    rows.withColumn("_block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max_records_per_file).option("compression", "gzip").text(path)


class Files(InputPartition):
    """Archive files that one task reads in turn."""

    def __init__(self, paths: list[str]):
        self.paths = paths


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def read_records(stream: io.BufferedReader, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of the records whose headers have one of the ``wanted`` values; others are skipped over."""
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        if any(headers.get(name) not in values for name, values in wanted.items()):
            stream.seek(length, 1)
            continue
        if not with_payload or headers.get("warc-type") == "revisit":
            stream.seek(length, 1)
            yield headers, None
            continue
        block = stream.read(length)
        if headers.get("content-type", "").startswith("application/http"):
            block = block[block.index(b"\r\n\r\n") + 4 :]
        yield headers, block


class WarcReader(DataSourceReader):
    """Plans and reads the archives under the option ``path``."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over equality and IN tests on text columns that hold a header as it stands."""
        for test in filters:
            name = HEADER_COLUMNS.get(test.attribute[0]) if hasattr(test, "attribute") and len(test.attribute) == 1 else None
            if name in ("WARC-Type", "WARC-Target-URI") and isinstance(test, (EqualTo, In)):
                values = set(test.value if isinstance(test, In) else [test.value])
                self.wanted[name.lower()] = self.wanted.get(name.lower(), values) & values
            elif not (isinstance(test, IsNotNull) and name == "WARC-Type"):
                yield test

    def partitions(self) -> list[Files]:
        from pyarrow import fs

        store, top = _filesystem(self.path)
        found = store.get_file_info(fs.FileSelector(top, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and not f.base_name.startswith(("_", ".")))
        groups, size = [[]], 0
        for path, n in files:
            if groups[-1] and size + n > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += n
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = _filesystem(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                rows, size = [], 0
                plain = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
                for headers, payload in read_records(io.BufferedReader(plain, 1 << 20), self.wanted, self.with_payload):
                    known = [headers.get(name.lower()) for name in HEADER_COLUMNS.values()]
                    rows.append((*known, payload))
                    size += 500 + len(payload or b"")
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = dict(zip([*HEADER_COLUMNS, "payload"], zip(*rows) if rows else [()] * 7))
    columns["payload_bytes"] = [None if n is None else int(n) for n in columns["payload_bytes"]]
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    return pa.RecordBatch.from_pydict({name: pa.array(values, kinds.get(name, pa.string())) for name, values in columns.items()})


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)`` after ``spark.dataSource.register(WarcSource)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``. Filters on type and target URI are tested before payloads are read."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_id(record: Column) -> Column:
    """The page id in a record id that ``write_warc`` made."""
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
