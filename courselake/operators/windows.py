"""Group-relative operators: z-scores, gap-based sessions and per-group top-k.

Each is written so that one very large group (a course with a third of all
students, a user or shared account with a third of all events) is never
buffered whole in a single task:

* ``group_zscore`` aggregates with mergeable partial aggregates and joins the
  per-group statistics back, salting very large groups for that join,
  instead of a whole-partition window.
* ``session_summaries`` orders events inside (key, few-hour bucket)
  partitions and stitches sessions that cross bucket borders from one
  summary row per (key, bucket).
* ``top_n_per_group`` uses a rank filter that Spark turns into a map-side
  group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.operators.aggregates import group_stats


HOT_GROUP_ROWS = 1_000_000


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Inner join on ``keys`` that spreads very large keys of ``big`` over many tasks.

    A key with more than ``hot_rows`` rows in ``big`` has its rows hashed into
    ``ceil(n / hot_rows)`` parts, and its rows in ``small`` are copied once per
    part, so each part joins separately. The hot keys come from one count per
    key of ``big`` and are broadcast: there are at most (rows / ``hot_rows``)
    of them. Other keys join as usual, with no copies.
    """
    parts = F.broadcast(
        big.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > F.lit(hot_rows))
        .select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_parts"))
    )
    n_parts = F.coalesce(F.col("_parts"), F.lit(1))
    left = big.join(parts, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), n_parts))
    right = small.join(parts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_parts - 1).cast("array<bigint>"))
    )
    return left.drop("_parts").join(right.drop("_parts"), [*keys, "_salt"], "inner").drop("_salt")


def group_zscore(
    df: DataFrame, keys: list[str], value: str, exact_mean: bool = False, hot_group_rows: int | None = HOT_GROUP_ROWS
) -> DataFrame:
    """Standardise ``value`` within its group.

    Adds ``mean`` (the truncated mean, or the exact one with ``exact_mean``),
    ``stddev`` (population standard deviation about the exact mean, rounded to
    cents as ``decimal(14,2)``) and ``zscore`` = (value - mean) / stddev, which
    is 0 when the rounded stddev is 0.

    The statistics are mergeable aggregates joined back to the rows. A group
    with more than ``hot_group_rows`` rows (a course with a third of all
    students) is salted for that join: its rows are hashed into
    ``ceil(n / hot_group_rows)`` parts and its statistics row is copied once
    per part, so no task joins more than about ``hot_group_rows`` rows of one
    group. The hot groups are found from the statistics and broadcast; there
    are at most (rows / ``hot_group_rows``) of them. ``None`` turns salting off.
    """
    stats = group_stats(df, keys, value)
    mean_col = "exact_mean" if exact_mean else "truncated_mean"
    stats = stats.select(*keys, "n_members", F.col(mean_col).alias("mean"), "stddev")
    z = F.when(
        F.col("stddev") > 0,
        (F.col(value).cast("double") - F.col("mean")) / F.col("stddev").cast("double"),
    ).otherwise(F.lit(0.0))
    if hot_group_rows is None:
        return df.join(stats.drop("n_members"), keys, "inner").withColumn("zscore", z)
    parts = F.broadcast(
        stats.filter(F.col("n_members") > F.lit(hot_group_rows)).select(
            *keys, F.ceil(F.col("n_members") / F.lit(hot_group_rows)).cast("int").alias("_parts")
        )
    )
    n_parts = F.coalesce(F.col("_parts"), F.lit(1))
    rows = df.join(parts, keys, "left").withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), n_parts))
    salted = stats.drop("n_members").join(parts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_parts - 1).cast("array<bigint>"))
    )
    joined = rows.drop("_parts").join(salted.drop("_parts"), [*keys, "_salt"], "inner").drop("_salt")
    rest = [c for c in df.columns if c not in keys]
    return joined.select(*keys, *rest, "mean", "stddev").withColumn("zscore", z)


def session_summaries(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800, distinct: tuple[str, ...] = ()) -> DataFrame:
    """Cut each key's events into sessions and summarise each session.

    Events of a key are ordered by time; a session starts at the first event
    and at every event more than ``gap_seconds`` after the previous one (a gap
    of exactly ``gap_seconds`` stays in the session). Events with a null key
    or time are skipped. Returns one row per session: ``key, session_start,
    session_end, n_events`` and, for each column ``c`` in ``distinct``,
    ``n_distinct_c`` (distinct non-null values).

    Two events in one time bin as wide as the gap always share a session. So
    events are first reduced to their (key, bin), before any shuffle, and only
    the bins are put in order: a key has at most (time span / gap) of them,
    however many events it has.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap = gap_seconds * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def micros(column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch, F.col(column).cast("timestamp_ntz"))

    # Each event is counted once per ``distinct`` column, as (column, value) text.
    names = list(distinct) or [None]
    values = F.array(*[F.struct(F.lit(c).cast("string").alias("_dn"), (F.col(c) if c else F.lit(None)).cast("string").alias("_dv")) for c in names])
    known = events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
    pieces = (
        known.select(key, F.col(ts).alias("_ts"), F.floor(micros(ts) / gap).alias("_bin"), F.inline(values))
        .groupBy(key, "_bin", "_dn", "_dv")
        .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy(key).orderBy("_bin")
    bins = pieces.groupBy(key, "_bin").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last")).withColumn("_before", F.lag("_last").over(order))
    starts = F.col("_before").isNull() | (micros("_first") - micros("_before") > gap)
    bins = bins.select(key, "_bin", F.max(F.when(starts, F.col("_bin"))).over(order).alias("_session"))
    per_value = pieces.join(bins, [key, "_bin"]).groupBy(key, "_session", "_dn", "_dv").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")
    )
    first = F.col("_dn").eqNullSafe(F.lit(names[0]))
    return per_value.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum(F.when(first, F.col("_n"))).alias("n_events"),
        *[F.count(F.when(F.col("_dn") == c, F.col("_dv"))).alias(f"n_distinct_{c}") for c in distinct],
    ).drop("_session")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under a total order, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a group with millions of candidates ships at most ``n`` rows
    per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
