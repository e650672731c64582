"""Token ids of whole documents in binary files of equal-length sequences.

Each file is an Arrow stream with a footer (the IPC file format), uncompressed. Its
columns are ``ids`` and ``mask``, fixed-size lists, so sequence i of a mapped file is a
slice of memory that needs no decoding; ``mask`` is false where the last sequence is filled up.
Ids take two bytes each where the vocabulary allows it, and the mask takes one bit.
``docs`` and ``starts`` name the documents that begin in a sequence, and where.

Documents lie in the order of their ids, each closed by an end id, and run on from
sequence to sequence. Files hold disjoint ranges of ids. Tasks write them to names of
their own, and the table ``shards`` beside them lists those that count, so a task that is
lost or run twice leaves no wrong file behind.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.shingles import as_bytes, text_slices
from courselake.llm.words import NOT_WHITE, find_words

LENGTH = 2048

#: Sequences per record batch.
ROWS = 256

#: Bytes of text that are encoded together: more of them hold fewer distinct words each.
BATCH_BYTES = 4_000_000

#: Cached words per task; the cache starts anew when it is full.
CACHED_WORDS = 300_000

SHARDS = "shard int, file string, n_docs long, n_tokens long"


def filesystem(path: str):
    """The file system of a path or address, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class WordEncoder:
    """Token ids of whole texts; the tokenizer encodes each distinct word once.

    Words are cut at white space and after ASCII letters that a mark follows, and
    A-Z become lower case. This is exact for a tokenizer that drops white space,
    ignores case and keeps letters apart from marks, which ``checked`` tests. A
    batch that holds a special token's text is cut at white space alone.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = id_type(self.tokenizer.get_vocab_size(), end_id)
        self.known: dict[bytes, bytes] = {}
        self.end = np.array([end_id], self.kind).tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Encodes new words, many joined by spaces at a time; a token's offset tells its word."""
        for group in (words[i : i + 256] for i in range(0, len(words), 256)):
            texts = [w.decode() for w in group]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
            ids = np.array(found.ids, self.kind)
            firsts = np.fromiter((start for start, _ in found.offsets), np.int64, len(ids))
            cuts = (np.searchsorted(firsts, starts) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.known.update(zip(group, (data[a:b] for a, b in itertools.pairwise(cuts))))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        lowered = b"\n".join(texts).lower()
        plain = not any(token in lowered for token in self.special)
        words, bounds = find_words(texts, NOT_WHITE, lower=plain, cut_marks=plain)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn([w for w in distinct if w not in self.known])
        parts = [*map(self.known.__getitem__, distinct), self.end]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // self.kind.itemsize
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), pa.array(np.frombuffer(b"".join(parts), self.kind)))
        codes = np.insert(coded.indices.to_numpy().astype(np.int64), bounds[1:], len(distinct))
        ends = np.cumsum(sizes[codes])[bounds[1:] + np.arange(len(texts))]
        return lists.take(pa.array(codes)).flatten().to_numpy(), np.diff(ends, prepend=0)


def id_type(vocabulary: int, end_id: int) -> np.dtype:
    """The smaller of two unsigned types that holds every token id."""
    return np.dtype(np.uint16 if max(vocabulary, end_id + 1) <= 1 << 16 else np.uint32)


def checked(tokenizer_json: str) -> str:
    """The tokenizer's file, if sample texts have the same ids as their words one by one; an error otherwise."""
    encode = WordEncoder(tokenizer_json, 0).tokenizer.encode
    words = ("ab", ",cd", ".", "'s", "12", "é", "(x", "##")
    alone = [i for w in words for i in encode(w, add_special_tokens=False).ids]
    for white in " \t\n\x0b\x0c\r":
        text = f"{white}AB,cd.{white}'S{white} 12{white}é{white}(x##{white}"
        if encode(text, add_special_tokens=False).ids != alone:
            raise ValueError("this tokenizer keeps white space, tells case apart or joins words, so it cannot encode word by word")
    return tokenizer_json


def _schema(length: int, token: np.dtype, doc_id: pa.DataType) -> pa.Schema:
    lists = {
        "ids": pa.list_(pa.from_numpy_dtype(token), length),
        "mask": pa.list_(pa.bool_(), length),
        "docs": pa.list_(doc_id),
        "starts": pa.list_(pa.int32()),
    }
    return pa.schema(list(lists.items()))


class Packer:
    """Cuts a run of documents into record batches of equal-length sequences."""

    def __init__(self, length: int, token: np.dtype, doc_id: pa.DataType):
        self.length, self.token, self.schema = length, token, _schema(length, token, doc_id)
        self.ids: list[np.ndarray] = []
        self.docs: list[pa.Array] = []
        self.starts: list[np.ndarray] = []
        self.waiting = 0

    def add(self, docs: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Takes documents in; gives the batches that are full."""
        self.docs.append(docs)
        self.starts.append(self.waiting + np.cumsum(sizes) - sizes)
        self.ids.append(ids)
        self.waiting += len(ids)
        if self.waiting >= ROWS * self.length:
            yield from self.cut(self.waiting // (ROWS * self.length) * ROWS)

    def cut(self, rows: int) -> Iterator[pa.RecordBatch]:
        """The next ``rows`` sequences in batches of ROWS; what is missing in the last one is filled up and masked."""
        ids, starts, docs = np.concatenate(self.ids), np.concatenate(self.starts), pa.concat_arrays(self.docs)
        for first in range(0, rows, ROWS):
            n = min(ROWS, rows - first)
            part = ids[first * self.length : (first + n) * self.length]
            padded, mask = np.zeros(n * self.length, self.token), np.zeros(n * self.length, bool)
            padded[: len(part)], mask[: len(part)] = part, True
            bounds = np.searchsorted(starts, np.arange(first, first + n + 1) * self.length)
            begun = slice(bounds[0], bounds[-1])
            lists = pa.array(bounds - bounds[0], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                    pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
                    pa.ListArray.from_arrays(lists, docs[begun]),
                    pa.ListArray.from_arrays(lists, pa.array(starts[begun] % self.length, pa.int32())),
                ],
                schema=self.schema,
            )
        done = rows * self.length
        later = int(np.searchsorted(starts, done))
        self.ids, self.docs, self.starts = [ids[done:].copy()], [docs[later:]], [starts[later:] - done]
        self.waiting = len(self.ids[0])

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            yield from self.cut(-(-self.waiting // self.length))


def write_sequences(docs: DataFrame, tokenizer_path: str, path: str, length: int = LENGTH, end_id: int = 1) -> None:
    """Encodes the texts of ``docs`` (doc_id, text) into new files under ``path``.

    The driver reads the tokenizer's file and sends it to the tasks with the
    code. A null or empty text has only the end id. Rows that share an id lie
    side by side, ordered by text. An empty table has no files. Other columns
    are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = checked(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = WordEncoder(tokenizer, end_id)
        shard, packer, n_docs, n_tokens = TaskContext.get().partitionId(), None, 0, 0
        name = f"{shard:06d}-{uuid.uuid4().hex}.arrow"
        store, folder = filesystem(path)
        for batch in text_slices(batches, most=BATCH_BYTES):
            if not batch.num_rows:
                continue
            if packer is None:
                packer = Packer(length, encode.kind, batch["doc_id"].type)
                store.create_dir(folder, recursive=True)
                sink = store.open_output_stream(posixpath.join(folder, name), compression=None)
                writer = pa.ipc.new_file(sink, packer.schema)
            ids, sizes = encode(as_bytes(batch["text"]))
            for full in packer.add(batch["doc_id"], ids, sizes):
                writer.write_batch(full)
            n_docs, n_tokens = n_docs + len(sizes), n_tokens + len(ids)
        if packer is not None:
            for rest in packer.finish():
                writer.write_batch(rest)
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, SHARDS).write.parquet(posixpath.join(path, "shards"))


def documents_in(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents of a file, batch by batch: their ids, their sizes, and their tokens joined. One that goes on is kept back."""
    docs, ids, starts = None, np.zeros(0, np.uint16), np.zeros(0, np.int64)
    for i in range(file.num_record_batches):
        batch = file.get_batch(i)
        length = batch.schema.field("ids").type.list_size
        rows = np.repeat(np.arange(batch.num_rows), np.diff(batch["starts"].offsets.to_numpy()))
        begun = len(ids) + rows * length + batch["starts"].flatten().to_numpy()
        real = batch["mask"].flatten().true_count
        ids = np.concatenate([ids, batch["ids"].flatten().to_numpy()[:real]])
        starts = np.concatenate([starts, begun])
        docs = batch["docs"].flatten() if docs is None else pa.concat_arrays([docs, batch["docs"].flatten()])
        if len(starts) > 1 and i < file.num_record_batches - 1:
            yield docs[:-1], np.diff(starts), ids[: starts[-1]]
            docs, ids, starts = docs[-1:], ids[starts[-1] :], np.zeros(1, np.int64)
    if docs is not None:
        yield docs, np.diff(starts, append=len(ids)), ids


def read_documents(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """The documents in the files under ``path``: ``doc_id, start, data``.

    ``start`` counts the ids of all documents before it in the whole corpus, and
    ``data`` holds the document's own ids, its end id included, as little-endian
    32-bit numbers.
    """
    shards = spark.read.schema(SHARDS).parquet(posixpath.join(path, "shards"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = filesystem(path)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(posixpath.join(folder, name)) as source:
                    for docs, sizes, ids in documents_in(pa.ipc.open_file(source)):
                        ends = np.cumsum(sizes)
                        cuts = pa.py_buffer(np.append(0, ends * 4).astype(np.int64))
                        data = pa.Array.from_buffers(pa.large_binary(), len(docs), [None, cuts, pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_pydict({"doc_id": docs, "start": pa.array(start + ends - sizes), "data": data.cast(pa.binary())})
                        start += len(ids)

    return shards.repartitionByRange(max(shards.count(), 1), "shard").mapInArrow(run, f"doc_id {id_type}, start bigint, data binary")


class SequenceFile:
    """Random access to the sequences of one file. Both arrays are views of the mapped file; nothing is copied."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))

    def __len__(self) -> int:
        n = self.file.num_record_batches
        return (n - 1) * ROWS + self.file.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``i``; the mask is one bit a token."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self.file.get_batch(i // ROWS)
        return batch["ids"][i % ROWS].values.to_numpy(), batch["mask"][i % ROWS].values
