"""Resampling, manifests and sequence files against plain Python versions. All texts are made up."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courselake.llm import merkle, resampling, sequences
from courselake.llm.words import ALPHANUMERIC, find_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [
    None, "", " \n\t", "One", "one two", "Ünïcode wörter - hier, und DORT 42x7", "a\x00b it's <tag>", "x" * 100 + " tail",
    *["the same text of some words " * n for n in (1, 1, 5, 40)], "　weite　Räume", "long " * 30_000, "y" * 70_000,
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, ("de", None, "en", "en")[i % 4], "src", None if i % 5 == 0 else len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def expected_draw(docs, target, percent=25, least=20):
    buckets = {i: [zlib.crc32(f.encode()) % 10_000 for f in features(t)[1]] for i, t in docs.items()}
    s = Counter(b for bs in buckets.values() for b in bs)
    t = Counter(zlib.crc32(f.encode()) % 10_000 for text in target for f in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    out = {}
    for i, bs in buckets.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in bs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    able = sorted((-out[i][2], i) for i in out if len(features(docs[i])[0]) >= least)
    ranks = {i: r + 1 for r, (_, i) in enumerate(able[: percent * len(able) // 100])}
    return {i: (*v, ranks.get(i)) for i, v in out.items()}


def test_crcs_of_all_lengths():
    values = [b"", b"a", b"\x00\xff", b"ab", b"x" * 64, b"y" * 65, b"z" * 1000, b"ba"]
    assert resampling.crc32_all(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


def test_draw_equals_plain_python(spark):
    texts = TEXTS + [f"word{i % 7} and some {i} further words " * (i % 9) for i in range(300)]
    target = spark.createDataFrame([("word3 and some further words",), (None,)], "text string")
    gains = resampling.target_gains(documents(spark, texts), target)
    drawn = resampling.draw(resampling.importance_weights(documents(spark, texts), gains))
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert found == expected_draw(dict(enumerate(texts)), ["word3 and some further words"])


def test_resample_keeps_columns_and_copies(spark):
    docs = documents(spark, ["many words of the kind that is wanted here " * 3] * 8).withColumn("rank", F.lit("own")).withColumn("_score", F.lit(1))
    drawn = resampling.resample(docs, docs.select("text"))
    assert drawn.columns == docs.columns and drawn.count() == 2
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs.unionByName(docs), docs).count() == 4


def merkle_tree(rows, fanout):
    """Subroots, root and proofs by the plain definition; rows are (group, id, leaf)."""

    def climb(nodes):
        proofs, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(at):
                run = place - place % fanout
                proofs[i] += nodes[run:place] + nodes[place + 1 : run + fanout]
                at[i] = place // fanout
            nodes = [hashlib.sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
        return nodes[0], proofs

    groups = {}
    for group, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        groups.setdefault(group, []).append((i, leaf))
    trees = {g: climb([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = climb([subroot for subroot, _ in trees.values()])
    return {
        i: (trees[g][0], root, hashlib.sha256("".join(proof + upper).encode()).hexdigest())
        for (g, members), upper in zip(groups.items(), above)
        for (i, _), proof in zip(members, trees[g][1])
    }


@pytest.mark.parametrize("n, fanout, levels", [(1, 2, 2), (2, 2, 2), (11, 2, 1), (150, 2, 2), (203, 3, 1), (90, 2, 12), (60, 4, 0)])
def test_proofs_equal_plain_tree(spark, n, fanout, levels):
    docs = documents(spark, [f"text {i}" for i in range(n)]).withColumn("_tree", F.lit("own")).withColumn("root", F.lit(1))
    leaves = docs.withColumn("leaf", merkle.row_hash(F.col("doc_id"), F.col("text"), F.lit(None)))
    proved = merkle.with_proofs(leaves, "lang", "doc_id", fanout, levels)
    rows = proved.withColumn("sha", merkle.proof_hash(F.col("proof"))).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    plain = {r.doc_id: hashlib.sha256(f"{len(str(r.doc_id))}:{r.doc_id}{len(r.text)}:{r.text}-".encode()).hexdigest() for r in rows}
    assert {r.doc_id: r.leaf for r in rows} == plain and len(rows) == n
    assert {r.doc_id: (r.subroot, r.root, r.sha) for r in rows} == merkle_tree([(r.lang, r.doc_id, r.leaf) for r in rows], fanout)
    assert all(r.folded == r.root and r["_tree"] == "own" for r in rows)


def test_claims_repeated_rows_and_empty_table(spark):
    docs = documents(spark).withColumn("leaf", merkle.row_hash(F.col("doc_id"), F.col("text")))
    twice = docs.unionByName(docs).withColumn("claimed", F.when(F.col("doc_id") == 3, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")))
    checked = merkle.check_claims(twice, "lang", "doc_id", levels=1)
    assert sorted(r.doc_id for r in checked.filter("NOT verified").collect()) == [3, 3]
    assert checked.count() == 2 * len(TEXTS)
    assert merkle.check_claims(twice.limit(0), "lang", "doc_id").count() == 0


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_and_bounds():
    words, bounds = find_words([b"", b"A b", b"c", b" - "], ALPHANUMERIC, lower=True)
    assert words.to_pylist() == [b"a", b"b", b"c"] and bounds.tolist() == [0, 0, 2, 3, 3]


@pytest.mark.parametrize("length", [4, 64, 2048])
def test_sequences_round_trip(spark, scratch, length):
    from tokenizers import Tokenizer

    texts = TEXTS + ["<|startoftext|>in a text<|endoftext|>", "é ́x ΣΑΣ İ", "don't \x85stop now"] + [f"text {i}" for i in range(60)]
    path = os.path.join(scratch, f"sequences-{length}")
    sequences.write_sequences(documents(spark, texts).withColumn("start", F.lit(0)), tokenizer_file(), path, length)
    found = {r.doc_id: (r.start, np.frombuffer(r.data, "<u4").tolist()) for r in sequences.read_documents(spark, path).collect()}
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file()), 0, {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, ids)
        start += len(ids)
    assert found == expected

    stream = [token for _, ids in expected.values() for token in ids]
    shards = spark.read.parquet(os.path.join(path, "shards")).orderBy("shard").collect()
    kept = []
    for shard in shards:
        file = sequences.SequenceFile(os.path.join(path, shard.file))
        for ids, mask in (file[i] for i in range(len(file))):
            assert len(ids) == len(mask) == length and not ids.flags.owndata
            kept += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert kept == stream


def test_no_documents_no_files(spark, scratch):
    path = os.path.join(scratch, "sequences-none")
    sequences.write_sequences(documents(spark).limit(0), tokenizer_file(), path)
    assert sequences.read_documents(spark, path).count() == 0
