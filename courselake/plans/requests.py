"""Jobs over the web request log: traffic, sessions, quality checks and research copies.

The request log is the largest input and grows with the data; one course
holds a tenth of it. Every aggregate here is partial-aggregated on the map
side, distinct counts use Spark's expand-and-aggregate plan or HyperLogLog++
sketches, quantiles use mergeable percentile sketches, and per-group top-k
pushes a group limit below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions import is_page_view, pseudonymize
from courselake.operators import session_summaries, top_n_per_group
from courselake.schemas import REQUEST_COLUMNS

SESSION_GAP_SECONDS = 30 * 60


def course_daily_page_views(requests: DataFrame) -> DataFrame:
    """Page views and distinct viewers per course per calendar day of ``timestamp``."""
    return (
        requests.filter(is_page_view("url") & F.col("course_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("course_id", F.to_date("timestamp").alias("view_date"))
        .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("user_id").alias("distinct_users"))
    )


def approx_course_users(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per course, any request (0 when all anonymous)."""
    return (
        requests.filter(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


def interaction_time_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of request handling time per controller (null is a group)."""
    q = F.percentile_approx("interaction_micros", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.filter(F.col("interaction_micros").isNotNull())
        .groupBy("web_application_controller")
        .agg(F.count(F.lit(1)).alias("n_requests"), q.alias("q"))
        .select(
            "web_application_controller",
            "n_requests",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def top_course_pages(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-viewed URLs of each course; ties broken by URL in binary order."""
    counts = (
        requests.filter(is_page_view("url") & F.col("course_id").isNotNull())
        .groupBy("course_id", "url")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    top = top_n_per_group(counts, ["course_id"], [F.col("views").desc(), F.col("url").asc()], n)
    return top.select("course_id", F.col("rank").cast("int").alias("rank"), "url", "views")


def request_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's requests cut into sessions at gaps longer than ``gap_seconds``."""
    rows = requests.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    s = session_summaries(rows, "user_id", "timestamp", gap_seconds, distinct=("course_id",))
    return s.select(
        "user_id",
        "session_start",
        "session_end",
        F.col("n_events").alias("n_requests"),
        F.col("n_distinct_course_id").alias("n_courses"),
    )


def course_time_on_task(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Requests and active seconds of each user in each course, from the gaps between the user's requests.

    A gap of at most ``gap_seconds`` is credited to the course of the request it
    starts with: the smallest course id, if several requests share that time.
    Repeated deliveries of a request count once. A user's next request is looked
    for within bins as long as the gap, or else is the first of the next bin, so
    no task orders all requests of a busy account.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    gap = gap_seconds * 1_000_000
    known = requests.select("id", "user_id", "course_id", "timestamp").filter("user_id IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["id"])
    counted = known.groupBy("user_id", F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp")).alias("t"), "course_id").agg(F.count(F.lit(1)).alias("n"))
    times = counted.groupBy("user_id", "t").agg(F.min("course_id").alias("course_id")).withColumn("bin", F.floor(F.col("t") / gap))
    following = times.groupBy("user_id", (F.floor(F.col("t") / gap) - 1).alias("bin")).agg(F.min("t").alias("later"))
    own = F.lead("t").over(Window.partitionBy("user_id", "bin").orderBy("t"))
    pause = F.coalesce("own", "later") - F.col("t")
    gaps = times.withColumn("own", own).join(following, ["user_id", "bin"], "left").select("user_id", "course_id", F.when(pause <= gap, pause).alias("active"), F.lit(0).alias("n"))
    both = gaps.unionByName(counted.select("user_id", "course_id", F.lit(0).alias("active"), "n")).filter("course_id IS NOT NULL")
    return both.groupBy("user_id", "course_id").agg(F.sum("n").alias("request_count"), (F.coalesce(F.sum("active"), F.lit(0)) / 1e6).alias("active_seconds"))


def pseudonymize_requests(requests: DataFrame, user_dim: DataFrame, course_dim: DataFrame, salt: str | None = None) -> DataFrame:
    """Research copy of requests: user replaced by an MD5 pseudonym, network identifiers dropped."""
    users = user_dim.select(F.col("id").alias("user_id"), pseudonymize(F.col("canvas_id"), salt).alias("hashed_user_id"))
    courses = course_dim.select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"))
    return (
        requests.select("user_id", "course_id", "timestamp", "url", "http_method", "http_status", "web_application_controller")
        .join(users, "user_id", "inner")
        .join(courses, "course_id", "inner")
        .select(
            "hashed_user_id",
            "canvas_course_id",
            "timestamp",
            "url",
            "http_method",
            "http_status",
            "web_application_controller",
        )
    )


def request_check_reason() -> F.Column:
    """First failing check of a request row, or null when it passes every check."""
    ts = F.col("timestamp")
    day_ok = (
        F.col("timestamp_day").eqNullSafe(F.date_format(ts, "yyyy-MM-dd"))
        & F.col("timestamp_year").eqNullSafe(F.date_format(ts, "yyyy"))
        & F.col("timestamp_month").eqNullSafe(F.date_format(ts, "MM"))
    )
    status_ok = F.coalesce(F.col("http_status").rlike(r"^[1-5][0-9][0-9]\z"), F.lit(False))
    return (
        F.when(ts.isNull(), F.lit("null_timestamp"))
        .when(~day_ok, F.lit("day_mismatch"))
        .when(F.col("url").isNull(), F.lit("null_url"))
        .when(~status_ok, F.lit("bad_status"))
    )


QUARANTINE_COLUMNS = ["id", "timestamp", "timestamp_day", "url", "http_status", "reason"]


def checked_requests(requests: DataFrame) -> DataFrame:
    """Every row with its first failing ``reason`` (null when it passes) and ``check``: 'clean' or 'quarantine'."""
    return requests.withColumn("reason", request_check_reason()).withColumn(
        "check", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Rows failing a check, with the first failing reason."""
    return (
        requests.withColumn("reason", request_check_reason())
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Rows passing every check, all columns unchanged."""
    return requests.filter(request_check_reason().isNull()).select(*requests.columns)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.

    Repeated deliveries of a request are exact copies of one another, so a
    whole-row ``distinct`` keeps exactly one row per id. It runs as a hash
    aggregate with a map-side partial, where de-duplicating on ``id`` alone
    keeps the other 26 columns through ``first()`` buffers that force a
    sort-based aggregate.
    """
    return requests.select(*REQUEST_COLUMNS).distinct()


# ------------------------------------------------------------------ the same results as SQL

_PAGE_VIEW = """url IS NOT NULL AND url LIKE '/courses/%'
    AND url NOT LIKE '/courses/%/files/%module_item_id%'
    AND url NOT LIKE '/courses/%/files/%/inline_view'
    AND url NOT LIKE '/courses/%/modules/items/assignment_info'
    AND url NOT LIKE '/courses/%/modules/progressions'"""

COURSE_DAILY_PAGE_VIEWS_SQL = f"""
SELECT course_id, CAST(timestamp AS DATE) AS view_date, count(*) AS page_views, count(DISTINCT user_id) AS distinct_users
FROM requests WHERE {_PAGE_VIEW} AND course_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""

TOP_COURSE_PAGES_SQL = f"""
SELECT course_id, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT course_id, url, views,
    row_number() OVER (PARTITION BY course_id ORDER BY views DESC, CAST(url AS BLOB)) AS rank
  FROM (SELECT course_id, url, count(*) AS views FROM requests
        WHERE {_PAGE_VIEW} AND course_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

REQUEST_SESSIONS_SQL = f"""
WITH r AS (SELECT user_id, timestamp AS ts, course_id FROM requests WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
t AS (SELECT DISTINCT user_id, ts FROM r),
g AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
    OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL {SESSION_GAP_SECONDS} SECOND THEN 1 ELSE 0 END AS st FROM t),
s AS (SELECT user_id, ts, sum(st) OVER (PARTITION BY user_id ORDER BY ts) AS sno FROM g)
SELECT r.user_id, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS n_requests,
  count(DISTINCT r.course_id) AS n_courses
FROM r JOIN s ON s.user_id = r.user_id AND s.ts = r.ts
GROUP BY r.user_id, s.sno
"""

PSEUDONYMIZE_REQUESTS_SQL = """
SELECT md5(CAST(u.canvas_id AS VARCHAR)) AS hashed_user_id, c.canvas_id AS canvas_course_id, r.timestamp, r.url,
  r.http_method, r.http_status, r.web_application_controller
FROM requests r JOIN user_dim u ON u.id = r.user_id JOIN course_dim c ON c.id = r.course_id
"""

VALIDATE_REQUESTS_SQL = """
SELECT id, timestamp, timestamp_day, url, http_status, reason FROM (
  SELECT *, CASE
    WHEN timestamp IS NULL THEN 'null_timestamp'
    WHEN timestamp_day IS DISTINCT FROM strftime(timestamp, '%Y-%m-%d')
      OR timestamp_year IS DISTINCT FROM strftime(timestamp, '%Y')
      OR timestamp_month IS DISTINCT FROM strftime(timestamp, '%m') THEN 'day_mismatch'
    WHEN url IS NULL THEN 'null_url'
    WHEN http_status IS NULL OR NOT regexp_full_match(http_status, '[1-5][0-9][0-9]') THEN 'bad_status'
  END AS reason FROM requests)
WHERE reason IS NOT NULL
"""

DEDUPE_REQUESTS_SQL = "SELECT DISTINCT * FROM requests"

REQUESTS_UNCHANGED_SQL = "SELECT * FROM requests"

COURSE_TIME_ON_TASK_SQL = """
WITH known AS (SELECT DISTINCT id, user_id, course_id, "timestamp" AS ts FROM requests WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
times AS (SELECT user_id, ts, min(course_id) AS course_id FROM known GROUP BY user_id, ts),
gaps AS (SELECT *, date_diff('microsecond', ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts)) AS us FROM times),
active AS (SELECT user_id, course_id, sum(us) AS us FROM gaps WHERE us <= 1800000000 GROUP BY user_id, course_id)
SELECT k.user_id, k.course_id, count(*) AS request_count, coalesce(any_value(a.us), 0) / 1e6 AS active_seconds
FROM known k LEFT JOIN active a ON a.user_id = k.user_id AND a.course_id = k.course_id
WHERE k.course_id IS NOT NULL GROUP BY k.user_id, k.course_id
"""
