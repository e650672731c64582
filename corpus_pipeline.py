"""The corpus pipeline: raw documents in, token ids of a clean and balanced corpus out.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` stores each result as
Parquet and hands the stored rows to the next stage, so a lost executor never repeats an
earlier stage. ``root`` holds the table ``labels``, which the toxicity stage learns from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm import bpe, line_runs, minhash, mixing, toxicity
from courselake.llm.jobs import rank_file
from courselake.session import work_path
from courselake.sources.tables import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays below TOXIC."""
    lexicon, known = toxicity.fit_lexicon(toxicity.training_sample(docs, read_table(spark, root, "labels")))
    return toxicity.drop_toxic(docs, lexicon, known, TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines; those of which nothing is left go."""
    cleaned = line_runs.drop_repeated_lines(docs)
    return cleaned.filter("n_deleted = 0 OR text <> ''").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's weight asks for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids and their byte offsets in place of the text."""
    return bpe.encode(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``; returns the stored result of the last."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
