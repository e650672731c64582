"""Passages that repeat in a corpus, by a sparse suffix array over words.

Only suffixes at minimiser positions are kept: of every 26 successive positions, the one
whose next eight words hash lowest. Equal text selects equal positions, so any shared passage
of 50 words has a kept suffix within its first 26 words, followed by 24 more that are equal.
The kept suffixes are sorted over the whole corpus by these 25 words, and neighbours compared:
one that differs from both has no repeated passage around it and goes.

Around the others, matches are extended to both sides. A passage of 50 words may begin at any
of the 26 positions up to a kept suffix, so the suffixes from there on are sorted by their
first 50 words, and neighbours that agree refer to the first of them. Successive positions that
refer to successive positions of one document make one passage, however long.

Both sorts compare 64-bit hashes of the words in place of the words, which keeps equal ones side
by side. Rows are dealt out by hash, document and position, so a passage that very many documents
share is spread over many tasks. No text is ever compared with another pair by pair.

Of equal passages within one document only the first is compared with other documents. The
later ones are found in the document itself and refer to that first one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.joins import parts_of, spread_join
from courselake.llm.shingles import FACTOR, INVERSE, WordHasher, as_bytes, mixed, text_slices
from courselake.llm.stored import stored

MIN_WORDS = 50
WINDOW = 26
GRAM = 8


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on, by differences of one running polynomial."""
    up = np.full(len(words), FACTOR, np.uint64)
    down = np.full(len(words) - n + 1, INVERSE, np.uint64)
    up[0] = down[0] = 1
    running = np.append(np.uint64(0), np.cumsum(words * np.cumprod(up, dtype=np.uint64), dtype=np.uint64))
    return mixed((running[n:] - running[:-n]) * np.cumprod(down, dtype=np.uint64))


def kept_suffixes(words: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, bool]:
    """Positions of the kept suffixes, the hashes of the words that they are grouped by, and whether any of these are equal.

    Of suffixes that stand in equal passages, with equal words around them, only the first is kept.
    """
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), False
    prefix, margin = min_words - WINDOW + 1, WINDOW - 1
    order = run_hashes(words, GRAM)[: len(words) - prefix + 1]
    picked = np.lib.stride_tricks.sliding_window_view(order, WINDOW).argmin(axis=1) + np.arange(len(order) - WINDOW + 1)
    at = np.unique(picked)
    runs, margins = run_hashes(words, prefix)[at], run_hashes(words, margin)
    before = np.where(at >= margin, margins[np.maximum(at - margin, 0)], at.astype(np.uint64))
    after = np.where(at + min_words <= len(words), margins[np.minimum(at + prefix, len(margins) - 1)], at.astype(np.uint64))
    _, first = np.unique(mixed(mixed(runs + before * np.uint64(FACTOR)) + after), return_index=True)
    first.sort()
    return at[first], runs[first], len(np.unique(runs)) < len(runs)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their start on."""
    most, done, step = min(len(a), len(b)), 0, 64
    while done < most:
        end = min(most, done + step)
        differs = np.flatnonzero(a[done:end] != b[done:end])
        if len(differs):
            return done + int(differs[0])
        done, step = end, 2 * step
    return most


def repeats_within(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Passages of ``words`` that stand further ahead in it, too, as (start, end, start of the first)."""
    if len(words) <= min_words:
        return []
    _, first, place = np.unique(run_hashes(words, min_words), return_index=True, return_inverse=True)
    first = first[place]
    later = np.flatnonzero(first < np.arange(len(first)))
    spans, at = [], 0
    while at < len(later):
        start = int(later[at])
        source = int(first[start])
        end = start + max(min_words, _agreeing(words[start:], words[source:]))
        spans.append((start, end, source))
        at = int(np.searchsorted(later, end - min_words, side="right"))
    return spans


def passage_starts(words: np.ndarray, kept: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, np.ndarray]]:
    """Runs of positions from which ``min_words`` words lead over one of the ``kept`` suffixes: start, and the words' hash at each.

    Of positions with equal words only the first is among them.
    """
    if len(words) < min_words:
        return []
    hashes = run_hashes(words, min_words)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, np.clip(kept - WINDOW + 1, 0, len(hashes)), 1)
    np.add.at(edges, np.minimum(kept + 1, len(hashes)), -1)
    at = np.flatnonzero(np.cumsum(edges[:-1]))
    at = at[np.sort(np.unique(hashes[at], return_index=True)[1])]
    return [(int(run[0]), hashes[run]) for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(run)]


def with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``run, id, at`` sorted by ``run``, those whose ``run`` a neighbour has, too.

    The first and last row of a partition stay, as their neighbours may be in another one.
    """
    waiting, equal = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if waiting is None else pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        run = rows["run"].to_numpy()
        same = run[1:] == run[:-1]
        before = np.append(equal, same)
        yield rows.slice(0, len(run) - 1).filter(pa.array(before[:-1] | same)).select(["id", "at"])
        waiting, equal = rows.slice(len(run) - 1), bool(before[-1])
    if waiting is not None:
        yield waiting.select(["id", "at"])


def with_first_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ``key, id, at`` in this order, those with the ``key`` of their predecessor, and the first row that has it.

    Equal rows may begin in an earlier partition. So all rows with a partition's
    first key are returned, with that key, and a last row without ``id`` tells its
    last key and the first row that has it here.
    """
    head = key = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids, at = (batch[name].to_numpy() for name in ("key", "id", "at"))
        if head is None:
            head = keys[0]
        begins = np.append(keys[0] != key if key is not None else True, keys[1:] != keys[:-1])
        place = np.maximum.accumulate(np.where(begins, np.arange(len(keys)), -1))
        first_id, first_at = ids[place], at[place]
        if first is not None:
            first_id[place < 0], first_at[place < 0] = first
        key, first = keys[-1], (first_id[-1], first_at[-1])
        kept = ~begins | (keys == head)
        columns = [ids[kept], at[kept], first_id[kept], first_at[kept], pa.array(keys[kept], mask=keys[kept] != head)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "at", "first_id", "first_at", "key"])
    if first is not None:
        columns = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.array([first[0]]), pa.array([first[1]]), pa.array([key])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "at", "first_id", "first_at", "key"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, first_doc_id, first_start``: passages that stand earlier in the corpus, too.

    A passage is ``min_words`` or more successive words, equal but for the case
    of A-Z and for white space. ``start`` and ``end`` count words from 0.
    ``first_doc_id`` is the smallest id with that text. Where a smaller id has only
    a part of a passage, that part is a passage of its own, which may overlap the
    rest. Documents with equal words throughout are one class: the others refer to
    the first as a whole, and only the first is compared with the rest of the
    corpus. Of a passage that one document holds several times, the later copies
    refer to the first in the same document.

    ``min_words`` is 34 or more. Null texts and shorter ones have no passages, an
    empty table has none. Rows with a null id are left out. Rows that share an id
    count as one document: passages are not sought between them.
    """
    if min_words < WINDOW + GRAM:
        raise ValueError(f"min_words must be at least {WINDOW + GRAM}")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").filter("id IS NOT NULL")

    inner = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "first")]))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_slices(batches):
            words = hasher(as_bytes(batch["text"]))
            kept = [kept_suffixes(w, min_words) for w in words]
            repeats = [repeats_within(w, min_words) if equal else [] for w, (_, _, equal) in zip(words, kept)]
            bounds = pa.array(np.append(0, np.cumsum([len(p) for p, _, _ in kept])), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n_words": pa.array([len(w) for w in words], pa.int32()),
                    "whole": pa.array([run_hashes(w, len(w))[0] if len(w) else 0 for w in words], pa.uint64()).view(pa.int64()),
                    "at": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([p for p, _, _ in kept]).astype(np.int32))),
                    "within": pa.array([[dict(zip(("start", "end", "first"), span)) for span in spans] for spans in repeats], inner),
                    "run": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([h for _, h, _ in kept]).view(np.int64))),
                }
            )

    selected = stored(docs.mapInArrow(select, "id bigint, n_words int, whole bigint, at array<int>, within array<struct<start: int, end: int, first: int>>, run array<bigint>"))
    long = selected.filter(F.col("n_words") >= min_words).select("id", "n_words", "whole")
    firsts = long.groupBy("whole", "n_words").agg(F.min("id").alias("first"), parts_of(long))
    copies = stored(spread_join(long, firsts, ["whole", "n_words"]).filter("id <> first"))

    compared_once = selected.join(copies.select("id"), "id", "left_anti")
    within = compared_once.select("id", F.explode("within").alias("s")).select(F.col("id").alias("doc_id"), "s.start", "s.end", F.col("id").alias("first_doc_id"), F.col("s.first").alias("first_start"))
    whole = copies.select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), F.col("n_words").alias("end"), F.col("first").alias("first_doc_id"), F.lit(0).alias("first_start"))
    suffixes = compared_once.select("id", F.explode(F.arrays_zip("at", "run")).alias("s")).select("s.run", "id", "s.at")
    return _shared(docs, suffixes, min_words).unionByName(within).unionByName(whole)


def _shared(docs: DataFrame, suffixes: DataFrame, min_words: int) -> DataFrame:
    """The passages around ``suffixes`` (``run, id, at``) that a document with a smaller id has, too."""

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_slices(batches):
            kept = [np.array(at, np.int64) for at in batch["kept"].to_pylist()]
            found = [(i, *run) for i, at, w in zip(batch["id"].to_pylist(), kept, hasher(as_bytes(batch["text"]))) for run in passage_starts(w, at, min_words)]
            bounds = np.append(0, np.cumsum([len(keys) for _, _, keys in found])).astype(np.int32)
            keys = np.concatenate([np.zeros(0, np.uint64), *[keys for _, _, keys in found]]).view(np.int64)
            columns = [pa.array([i for i, _, _ in found], pa.int64()), pa.array([s for _, s, _ in found], pa.int32()), pa.ListArray.from_arrays(bounds, keys)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "keys"])

    ordered = suffixes.repartitionByRange("run", "id", "at").sortWithinPartitions("run")
    kept = ordered.mapInArrow(with_equal_neighbour, "id bigint, at int").groupBy("id").agg(F.collect_list("at").alias("kept"))
    positions = stored(docs.join(kept, "id").select("id", "text", "kept").mapInArrow(starts, "id bigint, start int, keys array<bigint>"))

    rows = positions.select("id", "start", F.posexplode("keys").alias("n", "key")).select("key", "id", (F.col("start") + F.col("n")).alias("at"))
    ordered = rows.repartitionByRange("key", "id", "at").sortWithinPartitions("key", "id", "at")
    matches = stored(ordered.mapInArrow(with_first_equal, "id bigint, at int, first_id bigint, first_at int, key bigint"))
    # One row per partition at most, whatever the size of the corpus.
    begun = matches.filter("id IS NULL").groupBy("key").agg(F.min(F.struct("first_id", "first_at")).alias("begun"))
    first = F.least(F.struct("first_id", "first_at"), "begun")
    matches = matches.filter("id IS NOT NULL").join(F.broadcast(begun), "key", "left").select("id", "at", first.alias("first"))
    matches = matches.filter("id <> first.first_id").select("id", "at", "first.first_id", (F.col("at") - F.col("first.first_at")).alias("shift"))

    place = F.row_number().over(Window.partitionBy("id", "first_id", "shift").orderBy("at"))
    spans = matches.withColumn("run", F.col("at") - place).groupBy("id", "first_id", "shift", "run").agg(F.min("at").alias("start"), (F.max("at") + min_words).alias("end"))
    return spans.select(F.col("id").alias("doc_id"), "start", "end", F.col("first_id").alias("first_doc_id"), (F.col("start") - F.col("shift")).alias("first_start"))
