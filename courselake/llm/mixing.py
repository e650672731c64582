"""Mixing document sources to target weights.

Each document gets a hash-random key. Within its source, documents are ordered by
that key and words are summed up to each of them; a source whose budget is ``e``
full passes and a remainder takes every document ``e`` times, and once more the
documents whose sum lies within the remainder. A document that straddles the cut
is taken if most of it lies inside, so a source misses its budget by half a
document at most, and no document is cut.

The sums are distributed: keys are uniform, so equal ranges of them hold equally
many documents. A source of n documents is split into about sqrt(n) ranges; rows
are summed within a range, and range totals within the source. So a source with a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courselake.llm.columns import keeps_columns
from courselake.llm.text import word_count
from courselake.session import checkpoint_root

#: A source is repeated so many times at most.
MAX_EPOCHS = 3


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in code-point order, null last: 1, 2, 3, 1, ... One row per source in and out."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(totals: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words that each source should give: ``totals`` with ``source, weight, source_size``, and ``target``.

    The targets add up to the words of all sources and follow the weights, but a
    source gives ``max_epochs`` times its size at most. What it cannot give is
    shared among the others by weight, until none is above its limit: in order
    of size / weight, a source is at its limit if the words and weights left for
    it and all later ones would ask more of it. One small row per source.
    """
    limit = max_epochs * F.col("source_size")
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = totals.select(
        "*",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))).alias("_words"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))).alias("_weights"),
    ).withColumn("_full", limit * F.col("_weights") <= F.col("_words") * F.col("weight"))
    share = F.max(F.when(~F.col("_full"), F.struct(F.col("_weights"), F.col("_words")))).over(everything)
    return left.withColumn("_share", share).select(
        *totals.columns,
        F.when(F.col("_full"), limit.cast("double"))
        .otherwise(F.col("weight") * F.col("_share._words") / F.col("_share._weights"))
        .alias("target"),
    )


def mix_plan(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken``: the
    document's words, its source's words and budget, how many times the document
    is taken, and the words this gives. ``weights`` has ``source, weight`` with a
    positive weight for every source; without it, weights cycle through 1, 2, 3.

    A null source is a source of its own. Documents without words have size 0
    and are taken like their neighbours in the order. Rows with equal ids are
    ordered together by size. An empty table gives an empty plan. The same
    documents and seed give the same plan on every run.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    weights = cycled_weights(totals) if weights is None else weights.select("source", "weight")
    targets = source_targets(_join_source(totals, weights), max_epochs)

    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    ranged = _join_source(sized, targets).select(
        "*", key.alias("_key"), F.floor(key / F.lit(2.0**63) * F.ceil(F.sqrt("_docs"))).alias("_range")
    )
    earlier_ranges = (
        ranged.groupBy("source", "_range")
        .agg(F.sum("size").alias("_total"))
        .select("source", F.col("_range").alias("_in"), _sum_before("_total", Window.partitionBy("source").orderBy("_range")).alias("_start"))
    )
    summed = ranged.withColumn("_within", _sum_before("size", Window.partitionBy("source", "_range").orderBy("_key", "size")))
    placed = _join_source(summed, earlier_ranges, F.col("_range") == F.col("_in"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - passes * F.col("source_size")
    once_more = F.col("_start") + F.col("_within") + F.col("size") / 2 < rest
    copies = passes + once_more.cast("long")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


@keeps_columns("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_plan`` takes it, whole, with the same columns.

    Rows that share an id and source are taken equally often.
    """
    plan = mix_plan(docs, weights, seed, max_epochs).filter("copies > 0").dropDuplicates(["doc_id", "source"])
    plan = plan.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies")
    rows = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def _sum_before(column: str, order: WindowSpec) -> Column:
    """The sum of ``column`` over the rows before this one."""
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _join_source(left: DataFrame, right: DataFrame, also: Column | None = None) -> DataFrame:
    """Joins on ``source``, where null equals null; keeps the left one."""
    same = F.col("source").eqNullSafe(F.col("_of"))
    return left.join(right.withColumnRenamed("source", "_of"), same if also is None else same & also).drop("_of")
