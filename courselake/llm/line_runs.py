"""Removal of repeated runs of lines, by a suffix array over line ids.

A document is a sequence of line ids, and a suffix starts at each of its lines. Prefix
doubling ranks suffixes by their first line, then by two, four and so on: the rank of a
prefix of 2n lines is the pair of ranks of its halves. Suffixes with equal ranks form an
interval whose common prefix has that many lines. Suffixes alone in their interval are dropped
before the next round, so a round handles only what still repeats. Doubling ends at the
shortest run that counts, as a longer run is the union of such intervals at successive lines.

Ranks are 128-bit hashes instead of positions in a global sort: they tell intervals apart
just as well and need no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.columns import keeps_columns
from courselake.llm.joins import parts_of, spread_join
from courselake.session import checkpoint_root

MIN_LINES = 2
LONG_LINE = 200


def _tied(suffixes: DataFrame) -> DataFrame:
    """The suffixes that share their rank (h1, h2), with ``later``: whether an earlier one has it."""
    intervals = suffixes.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first"), parts_of(suffixes))
    joined = spread_join(suffixes, intervals.filter("n > 1").drop("n"), ["h1", "h2"])
    return joined.withColumn("later", F.struct("doc_id", "at") != F.col("first")).drop("first")


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """``doc_id, deleted``: numbers of the lines, from 0, that belong to a later copy of a repeated run.

    A run is ``min_lines`` or more successive lines, or a single line of
    ``long_line`` or more characters. The copy with the smallest document id and
    line is the first. Blank lines are no part of a run and do not interrupt it.
    Only documents with such lines are returned.
    """
    checkpoint_root(docs.sparkSession)
    lines = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("h1"), F.xxhash64(F.lit(1), x).alias("h2"), F.length(x).alias("length"), x.rlike(r"\S").alias("full")),
    )
    suffixes = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.filter(lines, lambda x: x["full"])).alias("at", "x")).select("doc_id", "at", "x.line", "x.h1", "x.h2", "x.length")
    tied = _tied(suffixes).checkpoint()
    deleted = tied.filter(F.col("later") & (F.col("length") >= long_line)).select("doc_id", "line")

    covered = 1
    tied = tied.withColumn("lines", F.array("line"))
    in_order = Window.partitionBy("doc_id").orderBy("at")
    while covered < min_lines:
        step = min(covered, min_lines - covered)
        ahead = F.lead(F.struct("at", "h1", "h2", "lines"), step).over(in_order)
        longer = tied.withColumn("next", ahead).filter(F.col("next.at") == F.col("at") + step)
        tied = _tied(
            longer.select(
                "doc_id", "at",
                F.xxhash64("h1", "next.h1").alias("h1"), F.xxhash64("h2", "next.h2").alias("h2"),
                F.array_union("lines", "next.lines").alias("lines"),
            )
        )
        covered += step
    if min_lines > 1:
        deleted = deleted.unionByName(tied.filter("later").select("doc_id", F.explode("lines").alias("line")))
    return deleted.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("deleted"))


@keeps_columns("doc_id", "text", "n_chars", "n_deleted")
def drop_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE) -> DataFrame:
    """``docs`` without later copies of repeated runs of lines, and ``n_deleted``, how many lines that were.

    Other lines and columns stay as they are; ``n_chars``, if there is one, is
    brought up to date. A document of which nothing but blank lines is left has
    an empty text. Null texts stay null.
    """
    found = repeated_lines(docs, min_lines, long_line).withColumnRenamed("doc_id", "_id")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "deleted")
    rest = F.array_join(F.transform(left, lambda i: F.get(F.col("_lines"), i)), "\n")
    rows = docs.join(found, F.col("doc_id") == F.col("_id"), "left").withColumn("_lines", F.when(F.col("deleted").isNotNull(), lines))
    text = F.when(F.col("deleted").isNull(), F.col("text")).when(rest.rlike(r"\S"), rest).otherwise(F.lit(""))
    new = {"text": text, "n_deleted": F.coalesce(F.size("deleted"), F.lit(0))}
    out = rows.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns if c != "n_deleted"], F.greatest(new["n_deleted"], F.lit(0)).alias("n_deleted"))
    return out.withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
