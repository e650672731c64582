"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest pivots, in order; pivots are a few of the vectors
themselves, chosen far from each other. So a dense group holds few of them, which all its
members share, however many of the rows it has. Similar vectors see the same pivots first, so each vector is entered
in the inverted lists of its nearest pivots, and vectors that share enough of them are
compared by cosine. Lists are cut into blocks and each task compares two blocks as matrices,
so a list that holds a third of all rows is spread over many tasks. A task returns a count
and one link per vector, never pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.components import connected_components
from courselake.llm.text import let
from courselake.session import checkpoint_root

#: Pivots are about the square root of the rows, within these bounds.
PIVOTS = (16, 2048)

#: Inverted lists that a vector is entered in, and how many two vectors must share.
NEAREST = 8
SHARED = 2

#: Vectors that pivots are chosen from, for each pivot.
CANDIDATES = 4

BLOCK_ROWS = 512


def spread_pivots(candidates: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Up to ``count`` of the unit vectors ``candidates``, each the farthest from those before it.

    After the first PIVOTS[0], none is taken within twice the angle of ``threshold`` from
    another: members of a dense group would rank many such pivots by chance.
    """
    closest = 2 * threshold**2 - 1
    chosen, near = [0], candidates @ candidates[0]
    near[0] = np.inf
    while len(chosen) < min(count, len(candidates)):
        farthest = int(near.argmin())
        if len(chosen) >= PIVOTS[0] and near[farthest] >= closest:
            break
        chosen.append(farthest)
        near = np.maximum(near, candidates @ candidates[farthest])
        near[farthest] = np.inf
    return candidates[chosen]


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the rows of two blocks of a list: for each row their number and the smallest id it is tied to."""
    pivot, left, right = (table[name][0].as_py() for name in ("pivot", "i", "j"))
    ids, block = table["id"].to_numpy(), table["block"].to_numpy()
    vectors = np.stack(table["vector"].to_numpy())
    nearest = np.stack(table["nearest"].to_numpy())
    order = np.argsort(ids, kind="stable")
    ids, block, vectors, nearest = ids[order], block[order], vectors[order], nearest[order]

    names, places = np.unique(nearest, return_inverse=True)
    seen = np.zeros((len(ids), len(names)), np.float32)
    np.put_along_axis(seen, places.reshape(nearest.shape), 1, axis=1)
    earlier = seen[:, names < pivot]
    linked = (vectors @ vectors.T >= threshold) & (seen @ seen.T >= SHARED)
    linked &= earlier @ earlier.T == 0  # a pair is counted in the first list that both are in
    np.fill_diagonal(linked, False)
    if left != right:
        linked &= block[:, None] != block[None, :]
    counts = linked.sum(axis=1)
    root = np.arange(len(ids))
    while True:  # ids are sorted, so the smallest place is the smallest id
        low = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
        if (low == root).all():
            break
        root = low
    found = counts > 0
    return pa.table({"id": ids[found], "n": counts[found].astype(np.int64), "root": ids[root[found]]})


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``embeddings`` (vec_id, embedding, label).

    Rows with equal labels are linked if the cosine of their vectors, in double
    precision, is ``threshold`` or more. ``n_links`` counts a row's links and
    ``component_id`` is the smallest id that links lead to. Rows with a null
    label, and vectors that are null, empty, zero, hold a null or non-finite
    component, are linked with nothing, and so are vectors of different lengths.
    Links are found through the index, so a few can be missed; links below the
    threshold are never returned.
    """
    checkpoint_root(embeddings.sparkSession)

    def unit(vector: Column) -> Column:
        norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
        return let(norm, lambda n: F.when((n > 0) & (n < float("inf")), F.transform(vector, lambda x: x / n)))

    known = embeddings.filter("label IS NOT NULL").select(F.col("vec_id").alias("id"), "label", let(F.col("embedding").cast("array<double>"), unit).alias("vector"))
    usable = known.filter("vector IS NOT NULL").checkpoint()
    everything = embeddings.select("vec_id")
    # Embeddings of one model have one length, so there are few.
    lengths = usable.groupBy(F.size("vector").alias("length")).count().filter("count > 1").collect()
    found = [_links(usable.filter(F.size("vector") == r["length"]), r["count"], threshold) for r in lengths]
    if not found:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, found)
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    return (
        everything.join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def _links(usable: DataFrame, n_rows: int, threshold: float) -> DataFrame:
    """``id, n, root`` per list of the index and block: a vector's links there and the smallest id it is tied to.

    ``usable`` has ``id, label`` and a unit ``vector``; all have one length.
    """
    count = min(max(PIVOTS[0], math.isqrt(n_rows)), PIVOTS[1])
    candidates = usable.orderBy(F.xxhash64("id"), "id").limit(CANDIDATES * count).select("vector").toArrow()["vector"]
    pivots = spread_pivots(np.stack(candidates.to_numpy()), count, threshold)
    depth = min(NEAREST, len(pivots))

    def describe(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :depth].astype(np.int32)
                bounds = pa.array(np.arange(0, nearest.size + 1, depth), pa.int32())
                columns = {name: batch[name] for name in ("id", "label", "vector")}
                yield pa.RecordBatch.from_pydict(columns | {"nearest": pa.ListArray.from_arrays(bounds, pa.array(nearest.ravel()))})

    label = usable.schema["label"].dataType.simpleString()
    described = usable.mapInArrow(describe, f"id bigint, label {label}, vector array<double>, nearest array<int>").checkpoint()
    entries = described.withColumn("pivot", F.explode("nearest"))
    lists = entries.groupBy("label", "pivot").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = (
        entries.join(lists, ["label", "pivot"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", other)
        .select("label", "pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "vector", "nearest")
    )
    return placed.groupBy("label", "pivot", "i", "j").applyInArrow(lambda t: _compare(t, threshold), "id bigint, n bigint, root bigint").checkpoint()
