"""Clickstream events of the collaboration tool: parse, flatten, quarantine, count, sessionize.

Each raw line is one JSON document ``{"event": ..., "properties": {...}}``.
Each line is parsed twice: for the event with its ``properties`` as text, and for the
six properties used downstream. A truncated line or a non-object is flagged instead of
failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions import empty_to_null, epoch_to_timestamp
from courselake.operators import session_summaries

SESSION_GAP_SECONDS = 30 * 60
FLAT_COLUMNS = [
    "event",
    "distinct_id",
    "created_at",
    "asset_id",
    "comment_id",
    "whiteboard_id",
    "whiteboard_element_id",
    "event_properties",
]

_TOP = "array<struct<event string, properties string>>"
_PROPS = "distinct_id string, time string, asset_id string, comment_id string, whiteboard_id string, whiteboard_element_id string"


_PROPERTY_NAMES = [field.split()[0] for field in _PROPS.split(", ")]
_TYPED = ", ".join(f"{name}: string" for name in _PROPERTY_NAMES)


def _plain_number(text: F.Column) -> F.Column:
    """A number written with an exponent in plain decimal form; other text as it is."""
    plain = F.regexp_replace(text.try_cast("decimal(38,9)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+\z"), F.coalesce(plain, text)).otherwise(text)


def parse_clickstream(raw: DataFrame, line_col: str = "event") -> DataFrame:
    """Parse raw lines into ``line, usable, event, distinct_id, created_at``, the four object ids and ``event_properties``.

    ``usable`` is true when the whole line is one JSON object. JSON numbers in
    text fields come back in plain decimal form; missing keys give null, and so
    do all properties if ``properties`` is not an object.
    """
    # As the only element of an array: text after the object, or a second one, is then no longer ignored.
    strict = {"allowSingleQuotes": "false"}
    line = F.concat(F.lit("["), F.col(line_col), F.lit("]"))
    parses = F.struct(
        F.from_json(line, _TOP, strict).alias("top"), F.from_json(line, f"array<struct<properties struct<{_TYPED}>>>", strict).alias("typed")
    )

    def fields(parse: F.Column) -> F.Column:
        usable = F.coalesce(F.size(parse["top"]) == 1, F.lit(False)) & F.get(parse["top"], F.lit(0)).isNotNull()
        top, typed = F.get(parse["top"], F.lit(0)), F.get(parse["typed"], F.lit(0))["properties"]
        props = {name: F.when(usable, _plain_number(typed[name])) for name in _PROPERTY_NAMES}
        return F.struct(
            usable.alias("usable"),
            F.when(usable, top["event"]).alias("event"),
            props["distinct_id"].alias("distinct_id"),
            epoch_to_timestamp(props["time"]).alias("created_at"),
            *[empty_to_null(props[name]).alias(name) for name in _PROPERTY_NAMES if name not in ("distinct_id", "time")],
            F.when(usable, top["properties"]).alias("event_properties"),
        )

    # The optimiser copies an expression into every use, filters included, but never across a generator.
    # So each line is parsed once, however many columns a query reads.
    once = F.explode_outer(F.transform(F.array(parses), fields))
    return raw.select(F.col(line_col).alias("line"), once.alias("p")).select("line", "p.*")


def flatten_clickstream(raw: DataFrame) -> DataFrame:
    """One typed row per usable line, repeats kept; other lines are skipped without error."""
    return parse_clickstream(raw).filter(F.col("usable")).select(*FLAT_COLUMNS)


def quarantine_reason() -> F.Column:
    """First failing check of a parsed line, null when it can be attributed to a user and time."""
    return (
        F.when(~F.col("usable"), F.lit("malformed"))
        .when(F.col("event").isNull() | (F.col("event") == ""), F.lit("no_event"))
        .when(F.col("created_at").isNull(), F.lit("bad_time"))
        .when(~F.coalesce(F.col("distinct_id").rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_user"))
    )


def quarantine_clickstream(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot be attributed to a user and time, with the first failing reason."""
    return (
        parse_clickstream(raw)
        .withColumn("reason", quarantine_reason())
        .filter(F.col("reason").isNotNull())
        .select(F.col("line").alias("event"), "reason")
    )


def select_clickstream(raw: DataFrame, from_date: str | dt.date, to_date: str | dt.date, event_name: str | None = None) -> DataFrame:
    """Raw lines whose UTC event date lies in [from_date, to_date], optionally of one event name."""
    p = parse_clickstream(raw)
    day = F.to_date("created_at")
    cond = F.col("usable") & F.col("created_at").isNotNull() & day.between(F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date"))
    if event_name is not None:
        cond = cond & (F.col("event") == F.lit(event_name))
    return p.filter(cond).select(F.col("line").alias("event"))


def clickstream_daily_counts(raw: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and event name."""
    return (
        parse_clickstream(raw)
        .filter(F.col("usable") & F.col("event").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("event_date"), "event")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("distinct_id").alias("n_users"))
    )


def approx_daily_clickstream_users(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day."""
    return (
        parse_clickstream(raw)
        .filter(F.col("usable") & F.col("created_at").isNotNull() & F.col("distinct_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("event_date"))
        .agg(F.approx_count_distinct("distinct_id", rsd).cast("double").alias("approx_users"))
    )


def clickstream_sessions(raw: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each tool user's events cut into sessions at gaps longer than ``gap_seconds``.

    The shared demo account carries a large share of all lines; it is
    ordered in per-day pieces rather than in one task.
    """
    rows = (
        parse_clickstream(raw)
        .filter(F.col("usable") & F.col("distinct_id").isNotNull() & F.col("created_at").isNotNull())
        .select("distinct_id", "created_at", "event")
    )
    s = session_summaries(rows, "distinct_id", "created_at", gap_seconds, distinct=("event",))
    return s.select(
        "distinct_id",
        "session_start",
        "session_end",
        "n_events",
        F.col("n_distinct_event").alias("n_event_names"),
    )


# ------------------------------------------------------------------ the same results as SQL
# DuckDB: a line is usable when it is valid JSON whose top level is an object.

_PARSED = """SELECT line, ok AS usable,
    j ->> '$.event' AS ev,
    j ->> '$.properties.distinct_id' AS distinct_id,
    CASE WHEN isfinite(TRY_CAST(j ->> '$.properties.time' AS DOUBLE))
      THEN make_timestamp(CAST(TRY_CAST(j ->> '$.properties.time' AS DOUBLE) * 1000000 AS BIGINT)) END AS created_at,
    nullif(j ->> '$.properties.asset_id', '') AS asset_id,
    nullif(j ->> '$.properties.comment_id', '') AS comment_id,
    nullif(j ->> '$.properties.whiteboard_id', '') AS whiteboard_id,
    nullif(j ->> '$.properties.whiteboard_element_id', '') AS whiteboard_element_id,
    CAST(j -> '$.properties' AS VARCHAR) AS event_properties
  FROM (SELECT line, coalesce(ok, false) AS ok, CASE WHEN ok THEN line END AS j FROM (
    SELECT event AS line,
      json_type(CASE WHEN json_valid(event) THEN event END) = 'OBJECT' AS ok
    FROM clickstream_raw))"""

FLATTEN_CLICKSTREAM_SQL = f"""
SELECT ev AS event, distinct_id, created_at, asset_id, comment_id, whiteboard_id, whiteboard_element_id, event_properties
FROM ({_PARSED}) WHERE usable
"""

QUARANTINE_CLICKSTREAM_SQL = f"""
SELECT line AS event, reason FROM (
  SELECT line, CASE WHEN NOT usable THEN 'malformed'
    WHEN ev IS NULL OR ev = '' THEN 'no_event'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN distinct_id IS NULL OR NOT regexp_full_match(distinct_id, '[0-9]+') THEN 'bad_user' END AS reason
  FROM ({_PARSED}))
WHERE reason IS NOT NULL
"""

CLICKSTREAM_DAILY_COUNTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS event_date, ev AS event, count(*) AS n_events, count(DISTINCT distinct_id) AS n_users
FROM ({_PARSED}) WHERE usable AND ev IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""

CLICKSTREAM_SESSIONS_SQL = f"""
WITH r AS (SELECT distinct_id, created_at AS ts, ev FROM ({_PARSED})
  WHERE usable AND distinct_id IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT DISTINCT distinct_id, ts FROM r),
g AS (SELECT distinct_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY distinct_id ORDER BY ts) IS NULL
    OR ts - lag(ts) OVER (PARTITION BY distinct_id ORDER BY ts) > INTERVAL {SESSION_GAP_SECONDS} SECOND THEN 1 ELSE 0 END AS st FROM t),
s AS (SELECT distinct_id, ts, sum(st) OVER (PARTITION BY distinct_id ORDER BY ts) AS sno FROM g)
SELECT r.distinct_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS n_events,
  count(DISTINCT r.ev) AS n_event_names
FROM r JOIN s ON s.distinct_id = r.distinct_id AND s.ts = r.ts
GROUP BY r.distinct_id, s.sno
"""


def extract_clickstream_sql(from_date: str, to_date: str, event_name: str | None = None) -> str:
    """DuckDB SQL selecting the raw lines of an extract."""
    name = "" if event_name is None else f" AND ev = '{event_name}'"
    return f"""
SELECT line AS event FROM ({_PARSED})
WHERE usable AND created_at IS NOT NULL
  AND CAST(created_at AS DATE) BETWEEN DATE '{from_date}' AND DATE '{to_date}'{name}
"""
