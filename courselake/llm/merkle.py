"""Merkle manifests: one hash for a whole dataset, and a proof for each row that it belongs.

Each group of rows (say, a language) is a hash tree over its rows in order, and the
groups' roots are the leaves of one more tree. ``fanout`` consecutive nodes have the hash
of their joined hashes as parent; a last run may be shorter, even a single node.

Rows are dealt into aligned blocks of ``fanout ** levels`` leaves, whose subtrees are
hashed within tasks. Above the blocks there is no central tree and no way down again:
in a butterfly exchange, groups of ``fanout`` blocks swap their subtree roots round by
round. Every block hashes the shared ancestor for itself and keeps the siblings it saw,
so after the last round it holds the root and its whole upper proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.stored import stored

#: A proof has one entry per level, from the leaf up: the joined hashes left and right of the node among its siblings.
PROOF = "array<struct<left: string, right: string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 over the values: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the dataset's root only for the leaf that was hashed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _hash_levels(nodes: list[bytes], fanout: int, levels: int) -> list[list[bytes]]:
    """The nodes of every level, from the leaves to ``levels`` above them."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([hashlib.sha256(b"".join(below[i : i + fanout])).hexdigest().encode() for i in range(0, len(below), fanout)])
    return out


def _siblings(nodes: list[bytes], fanout: int) -> Iterator[tuple[bytes, bytes]]:
    for i in range(len(nodes)):
        start = i - i % fanout
        yield b"".join(nodes[start:i]), b"".join(nodes[i + 1 : start + fanout])


def _levels_above(size: int, fanout: int) -> int:
    """How many levels lie above ``size`` nodes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def number_leaves(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Adds ``_tree``, the place of the row's group, ``_place``, that of the row in it from 0, and ``_size``, the group's rows.

    Rows are range-partitioned, so a group with most of the rows is spread over
    many tasks. What is put in order in one place has a row per range and group.
    """
    keys = [F.col(f"`{group}`"), F.col(f"`{order}`"), F.col("leaf")]
    ranged = leaves.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys, "_row")
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()))
    runs = ranged.groupBy(F.col(f"`{group}`").alias("_group"), F.col("_range").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    in_group = Window.partitionBy("_group")
    before = in_group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group", "_of",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(in_group).alias("_size"),
        (F.dense_rank().over(Window.orderBy(F.col("_group").asc_nulls_first())) - 1).cast("long").alias("_tree"),
    )
    placed = ranged.withColumn("_within", F.row_number().over(Window.partitionBy("_range", f"`{group}`").orderBy(*keys, "_row")) - 1)
    joined = placed.join(runs, (F.col("_range") == F.col("_of")) & F.col(f"`{group}`").eqNullSafe(F.col("_group")))
    return joined.withColumn("_place", F.col("_start") + F.col("_within")).drop("_row", "_range", "_of", "_group", "_start", "_within")


def exchange(nodes: DataFrame, fanout: int, rounds: int) -> DataFrame:
    """Root and proof of each node by butterfly exchange.

    ``nodes`` has ``tree, block, blocks, node``: a node's hash, its place from 0
    among the ``blocks`` nodes of its tree. In round r, the nodes whose places
    differ only in digit r (to the base ``fanout``) swap what they have, which
    is one subtree root each. A place beyond the last node is filled with an
    empty one, so that every subtree finds a partner for each of its nodes;
    there are at most ``fanout`` times as many. Returns ``tree, block, root, proof``.
    """
    if rounds:
        last = F.col("block") == F.col("blocks") - 1
        full = F.element_at(F.filter(F.array(*[F.lit(fanout**r) for r in range(rounds + 1)]), lambda p: p >= F.col("blocks")), 1)
        empty = nodes.filter(last & (full > F.col("blocks"))).select(
            "tree", F.explode(F.sequence(F.col("blocks"), full - 1)).alias("block"), "blocks", F.lit(None).cast("string").alias("node")
        )
        nodes = nodes.select("tree", "block", "blocks", "node").unionByName(empty)
    nodes = nodes.withColumn("proof", F.array().cast(PROOF))
    for r in range(rounds):
        stride = fanout**r
        partners = F.col("block") - F.floor(F.col("block") / stride) % fanout * stride
        met = nodes.groupBy("tree", "blocks", partners.alias("_met")).agg(F.array_sort(F.collect_list(F.struct("block", "node", "proof"))).alias("_all"))
        seen = met.select("tree", "blocks", "_all", F.explode("_all").alias("_own"))

        def joined(test) -> Column:
            return F.array_join(F.transform(F.filter("_all", test), lambda other: other["node"]), "")

        level = F.struct(
            joined(lambda other: other["block"] < F.col("_own.block")).alias("left"),
            joined(lambda other: other["block"] > F.col("_own.block")).alias("right"),
        )
        whole = joined(lambda other: other["node"].isNotNull())
        going = F.col("blocks") > stride
        nodes = seen.select(
            "tree", F.col("_own.block").alias("block"), "blocks",
            F.when(~going, F.col("_own.node")).when(whole != "", F.sha2(whole, 256)).alias("node"),
            F.when(going, F.concat("_own.proof", F.array(level))).otherwise(F.col("_own.proof")).alias("proof"),
        )
    return nodes.filter("block < blocks").select("tree", "block", F.col("node").alias("root"), "proof")


def with_proofs(leaves: DataFrame, group: str, order: str, fanout: int = 2, levels: int = 12) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to rows that have their hash in the column ``leaf``.

    ``subroot`` is the hash of the row's group, ``root`` that of the dataset.
    Within a group, leaves ascend by ``order``; rows equal in it by their hash.
    Groups are ordered by name, null first. A column named like one of the new
    ones is replaced; others stay. An empty table stays empty.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    renamed = {c: f"c{i}" for i, c in enumerate(kept) if c != "leaf"}
    rows = leaves.select(*[F.col(f"`{c}`").alias(renamed.get(c, c)) for c in kept])
    block_size = fanout**levels
    numbered = number_leaves(rows, renamed[group], renamed[order])
    numbered = stored(numbered.withColumn("_block", F.floor(F.col("_place") / block_size)))
    most_blocks, n_trees = numbered.agg(F.coalesce(F.max("_block"), F.lit(0)) + 1, F.coalesce(F.max("_tree"), F.lit(0)) + 1).first()

    def local(block: pa.Table) -> list[list[bytes]]:
        """The block's own levels; a tree of one block ends at its root, others all go up equally far."""
        in_order = pa.array(np.argsort(block["_place"].to_numpy()))
        size = block["_size"][0].as_py()
        up = levels if size > block_size else _levels_above(size, fanout)
        return _hash_levels([h.encode() for h in block["leaf"].take(in_order).to_pylist()], fanout, up)

    def block_root(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "tree": block["_tree"][:1],
                "block": block["_block"][:1],
                "blocks": pa.array([-(-block["_size"][0].as_py() // block_size)]),
                "node": pa.array([local(block)[-1][0].decode()]),
            }
        )

    by_block = numbered.select("_tree", "_block", "_place", "_size", "leaf").groupBy("_tree", "_block")
    roots = stored(by_block.applyInArrow(block_root, "tree long, block long, blocks long, node string"))
    upper = stored(exchange(roots, fanout, _levels_above(most_blocks, fanout)))
    groups = upper.filter("block = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("block"), F.lit(n_trees).cast("long").alias("blocks"), F.col("root").alias("node")
    )
    top = exchange(groups, fanout, _levels_above(n_trees, fanout)).select(F.col("block").alias("tree"), F.col("root").alias("_top"), F.col("proof").alias("_rest"))
    above = upper.join(top, "tree").select(
        F.col("tree").alias("_tree"), F.col("block").alias("_block"), F.col("root").alias("subroot"), F.col("_top").alias("root"), F.concat("proof", "_rest").alias("upper")
    )

    carried = [c for c in numbered.columns if not c.startswith("_")]

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        nodes = local(block)
        n, place = block.num_rows, block["_place"].to_numpy() % block_size
        entries = [pair for level in nodes[:-1] for pair in _siblings(level, fanout)]
        bases = np.cumsum([0, *map(len, nodes[:-1])])
        shared = [(u["left"].encode(), u["right"].encode()) for u in above["upper"][0].as_py()]
        at = [bases[i] + place // fanout**i for i in range(len(nodes) - 1)] + [np.full(n, len(entries) + i) for i in range(len(shared))]
        entries += shared
        sides = [pa.array([e[side] for e in entries], pa.binary()).cast(pa.string()) for side in (0, 1)]
        flat = pa.StructArray.from_arrays(sides, ["left", "right"]).take(pa.array(np.stack(at, 1).ravel() if at else np.zeros(0, int)))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(at), pa.int32()), flat)
        columns = {c: block[c] for c in carried}
        return pa.table(columns | {name: pa.array(above[name].to_pylist() * n, pa.string()) for name in ("subroot", "root")} | {"proof": proof})

    kinds = {f.name: f.dataType.simpleString() for f in numbered.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), "subroot string", "root string", f"proof {PROOF}"])
    proved = numbered.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_block")).applyInArrow(prove, schema)
    return proved.select(*[F.col(renamed.get(c, c)).alias(c) for c in kept], "subroot", "root", "proof")


def check_claims(leaves: DataFrame, group: str, order: str, fanout: int = 2, levels: int = 12) -> DataFrame:
    """Tests rows against the manifest: does the hash in ``claimed`` lead to the dataset's root by the proof of ``leaf``?

    Adds ``subroot, root, proof, folded_root, verified``. ``claimed`` is the hash
    of the row as it was received, ``leaf`` that of the row as it was signed.
    """
    proved = with_proofs(leaves, group, order, fanout, levels).withColumn("folded_root", fold(F.col("claimed"), F.col("proof")))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
