"""One query per operator: each reads the tables under ``root``, applies the operator and returns a digest of its result."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm import bpe, licenses, line_runs, minhash, mixing, passages, quality, resampling, sequences, toxicity, vectors, warc
from courselake.session import work_path
from courselake.sources.tables import read_table


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k byte-level BPE rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, decoded again: token count and digests of the ids and of the decoded bytes."""
    ranks = rank_file()
    tokens = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), ranks, offsets=None)
    return bpe.decode(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe.ids_digest().alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, with the size and target of its source."""
    return mixing.mix_plan(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document's words, symbols and repetitions, and whether the quality rules keep it."""
    scored = quality.score_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a lexicon learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    lexicon, known = toxicity.fit_lexicon(toxicity.training_sample(docs, read_table(spark, root, "labels")))
    return toxicity.score_toxicity(docs, lexicon, known).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "terms",
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and which record holds it."""
    path = work_path(spark, "warc", uuid.uuid4().hex)
    warc.write_warc(read_table(spark, root, "pages"), path)
    records = warc.read_warc(spark, path)
    stored = F.col("record_type") == "response"
    return records.select(
        warc.page_id(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, warc.sha1_base32(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by 3-word shingles at a similarity of 0.85."""
    groups = minhash.near_duplicates(read_table(spark, root, "documents"), n_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines, and how many lines that were."""
    return line_runs.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def license_texts(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document holds, with the share of the notice that was found and where."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding, among those with its label at a cosine of 0.93."""
    groups = vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand earlier in the corpus, too, with the document that has them."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def importance_resample(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document; the quarter most like the benchmark texts is drawn."""
    docs = read_table(spark, root, "documents")
    gains = resampling.target_gains(docs, read_table(spark, root, "benchmark"))
    return resampling.draw(resampling.importance_weights(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to sequence files and read back: their place, number and checksum."""
    path = work_path(spark, "sequences", uuid.uuid4().hex)
    sequences.write_sequences(read_table(spark, root, "documents"), posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return sequences.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("data") / 4).cast("long").alias("n_tokens"), F.crc32("data").alias("ids_crc32")
    )
