"""Importance resampling: draws the documents whose words are distributed like those of a target corpus.

A document's features are its words and pairs of neighbouring words, hashed into
buckets by CRC-32. A bucket's gain is the log ratio of its share in the target to its
share in the documents, and a document weighs the mean gain of its features. Gumbel
noise on the weights turns taking the highest scores into sampling without replacement.

Inside a task, the distinct features of a batch are grouped by length into matrices of
bytes. All CRCs of a matrix are updated together, column by column, and the buckets are
scattered back to where the features stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.shingles import as_bytes, text_slices
from courselake.llm.stored import stored
from courselake.llm.words import ALPHANUMERIC, find_words

N_BUCKETS = 10_000

#: Gains, weights and scores are integers in this fraction of a nat.
SCALE = 1000

#: Features of more bytes are too rare to fill a matrix and get their CRC one by one.
LONGEST = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def crc32_all(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a large binary array without nulls."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    crcs = np.zeros(len(values), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if not len(same):
            continue
        size = int(sizes[same[0]])
        if size > LONGEST:
            crcs[same] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in same]
            continue
        matrix = data[np.arange(size)[:, None] + offsets[same]]
        crc = np.full(len(same), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        crcs[same] = ~crc
    return crcs


def feature_buckets(texts: list[bytes], n_buckets: int = N_BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and their bounds by text, then buckets of all word pairs and their bounds by text."""
    words, bounds = find_words(texts, ALPHANUMERIC, lower=True)
    coded = words.dictionary_encode()
    codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    together = text_of[1:] == text_of[:-1]
    pairs = pa.array((codes[:-1] * len(known) + codes[1:])[together]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(known), 1))
    joined = pc.binary_join_element_wise(known.take(pa.array(first)), known.take(pa.array(second)), pa.scalar(b" ", pa.large_binary()))
    pair_bounds = np.append(0, np.cumsum(np.maximum(np.diff(bounds) - 1, 0)))
    return (
        (crc32_all(known) % np.uint32(n_buckets))[codes],
        bounds,
        (crc32_all(joined) % np.uint32(n_buckets))[pairs.indices.to_numpy()],
        pair_bounds,
    )


def bucket_counts(texts: DataFrame, text: str = "text", n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own; the driver gets one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in text_slices(batches, text):
            words, _, pairs, _ = feature_buckets(as_bytes(batch[text]), n_buckets)
            counts += np.bincount(words, minlength=n_buckets) + np.bincount(pairs, minlength=n_buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held, pa.int32()), "n": pa.array(counts[held])})

    total = np.zeros(n_buckets, np.int64)
    for bucket, n in texts.select(text).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def target_gains(docs: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Each bucket's gain: how much likelier its features are in ``target`` than in ``docs``, with one added to every count."""
    have, want = bucket_counts(docs, n_buckets=n_buckets), bucket_counts(target, n_buckets=n_buckets)
    ratios = (want + 1.0) * (have.sum() + float(n_buckets)) / ((have + 1.0) * (want.sum() + float(n_buckets)))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``; the weight is the mean gain, rounded down."""

    def sums(buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(gains[buckets]))[bounds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds, pairs, pair_bounds = feature_buckets(as_bytes(batch["text"]), len(gains))
            n_words, n_pairs = np.diff(bounds), np.diff(pair_bounds)
            weight = (sums(words, bounds) + sums(pairs, pair_bounds)) // np.maximum(n_words + n_pairs, 1)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_words": pa.array(n_words), "n_features": pa.array(n_words + n_pairs), "weight": pa.array(weight)}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise from a hash of the seed and id, the same on every run, in the unit of the weights."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def draw(weights: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Adds ``score`` and ``rank``: of the rows with ``min_words`` words, the best ``percent`` get ranks from 1.

    Others have a null rank. Equal scores are ranked by ``doc_id``. Ranks are
    counted without a global sort: scores are integers, so the rows above each
    score are summed up over one row per score, and rows are put in order only
    within a score. The noise spreads even equal weights, so that no score
    holds more than about one row in 2,700.
    """
    scored = stored(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    per_score = scored.filter(F.col("n_words") >= min_words).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = per_score.select(
        F.col("score").alias("_score"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.floor(percent * F.sum("_n").over(Window.partitionBy()) / 100).alias("_drawn"),
    ).filter("_above < _drawn")
    placed = scored.join(places, (F.col("score") == F.col("_score")) & (F.col("n_words") >= min_words), "left")
    within = F.row_number().over(Window.partitionBy("_score").orderBy("doc_id", "weight", "n_features"))
    ranked = placed.filter("_score IS NOT NULL").withColumn("_rank", F.col("_above") + within)
    drawn = ranked.select(*scored.columns, F.when(F.col("_rank") <= F.col("_drawn"), F.col("_rank")).alias("rank"))
    return drawn.unionByName(placed.filter("_score IS NULL").select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns: those most like the ``text`` column of ``target``.

    ``docs`` has ``doc_id`` and ``text``. A null or empty text has no features,
    weighs 0 and is too short to be drawn, unless ``min_words`` is 0. Rows that
    share an id are drawn together. Without documents the result is empty;
    with an empty target, gains favour what is rare in ``docs``.
    """
    drawn = draw(importance_weights(docs, target_gains(docs, target)), percent, min_words, seed)
    return docs.join(drawn.filter("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
