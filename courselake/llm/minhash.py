"""Near-duplicate documents by MinHash, banding, verification and connected components.

1. Each document becomes its set of word shingles and the minima of that set under many
   universal hash functions. Documents with equal sets are one class from here on.
2. The minima are cut into bands; classes that agree in a band share a bucket. There are
   as many bands as it takes to miss a link at the threshold once in 100,000.
3. Links are confirmed in rounds, so a large group never gives all its pairs. A round
   compares each class of a bucket with one leader, then merges what is linked. Only buckets
   that still hold several components go on, without the leader. After two rounds, what is
   left of them is compared in blocks, so no link that matters to a component is lost.
4. A leader's pair is tested by set sizes, then by the share of equal minima, then on the
   full sets. Blocks are compared on the full sets, and return links instead of pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.columns import keeps_columns
from courselake.llm.components import connected_components
from courselake.llm.joins import parts_of, spread_join
from courselake.llm.shingles import WordHasher, as_bytes, mixed, shingle_set, text_slices
from courselake.llm.stored import stored

ROWS_PER_BAND = 5
MISSED = 1e-5
LEADER_ROUNDS = 2

#: Shingles of a block in the last comparison, which bounds a task's memory.
BLOCK_SHINGLES = 1 << 16


def band_count(percent: int, rows: int = ROWS_PER_BAND) -> int:
    """Bands for which two sets at the threshold share no band with probability MISSED at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))


def _sketches(docs: DataFrame, n_words: int, bands: int) -> DataFrame:
    """``id, n_shingles, set_id, minima, bands`` per document; without words, only ``id`` and 0."""
    random = np.random.default_rng(11)
    count = bands * ROWS_PER_BAND
    factors = random.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 2**63, count, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, number = WordHasher(), np.arange(bands, dtype=np.uint64)
        for batch in text_slices(batches):
            sizes, set_ids, minima, keys = [], [], [], []
            for words in hasher(as_bytes(batch["text"])):
                shingles = shingle_set(words, n_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    set_ids.append(None), minima.append(None), keys.append(None)
                    continue
                least = np.full(count, 2**64 - 1, np.uint64)
                for i in range(0, len(shingles), 512):
                    least = np.minimum(least, (shingles[i : i + 512, None] * factors + shifts).min(axis=0))
                key = number
                for row in least.reshape(bands, ROWS_PER_BAND).T:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
                set_ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                minima.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(set_ids, pa.binary()),
                    "minima": pa.array(minima, pa.list_(pa.int32())),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, set_id binary, minima array<int>, bands array<bigint>")


def _shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_slices(batches):
            sets = [shingle_set(words, n_words).view(np.int64) for words in hasher(as_bytes(batch["text"]))]
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "id bigint, shingles array<bigint>")


def _of_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both ends, as ``a_...`` and ``b_...``."""
    for end in ("b", "a"):
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{end}_{column}")), end)
    return pairs


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two sketches can belong to linked documents, by their set sizes and then by their share of equal minima."""
    share, minima = percent / 100, band_count(percent) * ROWS_PER_BAND
    least = minima * share - 4.3 * math.sqrt(minima * share * (1 - share))
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    equal = F.size(F.filter(F.zip_with(f"{a}.minima", f"{b}.minima", lambda x, y: x == y), lambda same: same))
    return F.when(100 * sizes[0] >= percent * sizes[1], equal >= least).otherwise(F.lit(False))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    full = _of_both(pairs, sets, "shingles")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - shared
    return full.filter(100 * shared >= percent * either).select("a", "b")


def _links_in_blocks(table: pa.Table, percent: int) -> pa.Table:
    """Links ``a, b`` that join the components of two blocks of a bucket; once joined, components are not compared again."""
    left, right = table["i"][0].as_py(), table["j"][0].as_py()
    ids, component, block = (table[name].to_numpy() for name in ("id", "component", "block"))
    component = component.copy()
    shingles = table["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    names, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    held, links = np.zeros(len(names), bool), []
    for row in range(len(ids) - 1):
        others = np.arange(row + 1, len(ids))
        apart = component[others] != component[row]
        apart &= 100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row])
        if left != right:
            apart &= block[others] != block[row]
        if not apart.any():
            continue
        own = codes[starts[row] : starts[row] + sizes[row]]
        held[own] = True
        shared = np.add.reduceat(held[codes[starts[row + 1] :]], starts[row + 1 :] - starts[row + 1], dtype=np.int64)
        held[own] = False
        for other in others[apart & (100 * shared >= percent * (sizes[row] + sizes[others] - shared))]:
            if component[other] != component[row]:
                links.append((ids[row], ids[other]))
                component[component == component[other]] = component[row]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _across_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join components in a bucket; ``members`` has ``bucket, id, component``.

    A bucket is cut into blocks of about BLOCK_SHINGLES shingles and each task
    compares two of them on the full sets. A task returns fewer links than it has rows.
    """
    rows = members.join(sets.select("id", F.size("shingles").alias("size")), "id")
    split = rows.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), parts_of(rows)
    ).filter("low < high")
    placed = (
        spread_join(rows, split.select("bucket", "blocks", "_parts"), ["bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    return placed.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(lambda t: _links_in_blocks(t, percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if their sets of ``n_words``-word shingles share at
    least ``percent`` per cent of their union; ``component_id`` is the smallest id
    that links lead to, the document's own included. A shorter text is one
    shingle. Null and blank texts have no shingles and are linked with nothing.
    Rows with a null id are left out. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter("id IS NOT NULL")
    sketches = stored(_sketches(docs, n_words, band_count(percent)))
    many = sketches.select("id", "n_shingles", "set_id")
    known = many.filter("set_id IS NOT NULL")
    classes = stored(known.groupBy("set_id").agg(F.min("id").alias("first"), parts_of(known)))
    heads = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    keyed = heads.select("id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), parts_of(keyed)).filter("n > 1").drop("n")
    buckets = stored(spread_join(keyed, shared, ["bucket"]))
    sets = stored(_shingle_sets(docs.join(buckets.select("id").distinct(), "id", "left_semi"), n_words))
    sketched = sketches.select("id", F.struct("n_shingles", "minima").alias("sketch"))
    members, component = buckets.withColumn("component", F.col("id")), None
    for turn in range(LEADER_ROUNDS + 1):
        if turn < LEADER_ROUNDS:
            # Buckets that hold several components, each with a leader: the smallest id, then any other.
            order = F.col("id") if turn == 0 else F.xxhash64(F.lit(turn), "bucket", "id")
            split = members.groupBy("bucket").agg(
                F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(order.alias("o"), "id", "component")).alias("leader"), parts_of(members)
            ).filter("low < high")
            live = stored(spread_join(members, split.select("bucket", "leader", "_parts"), ["bucket"]).filter("id <> leader.id"))
            pairs = live.filter("component <> leader.component").select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()
            pairs = _of_both(pairs, sketched, "sketch").filter(_similar("a_sketch", "b_sketch", percent)).select("a", "b")
            found = _confirmed(stored(pairs), sets, percent)
        else:
            found = _across_components(members, sets, percent)
        links = found if component is None else found.unionByName(component.select(F.col("id").alias("a"), F.col("component").alias("b")))
        component = connected_components(links)
        # A leader has been compared with all of its bucket and can leave it.
        members = live.select("bucket", "id").join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))

    heads_in = classes.join(component.withColumnRenamed("id", "first"), "first", "left").select("set_id", "_parts", F.coalesce("component", "first").alias("component_id"))
    grouped = spread_join(known, heads_in, ["set_id"]).select("id", "n_shingles", "component_id")
    alone = many.filter("set_id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).withColumnRenamed("id", "doc_id")


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id. Columns stay as they are."""
    found = near_duplicates(docs, n_words, percent).filter("doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    return docs.join(found, F.col("doc_id") == F.col("_id"), "left_anti")
