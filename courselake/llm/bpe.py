"""Byte-level BPE encoding and decoding of whole texts.

Text is split into pieces the way GPT-2 style tokenizers do: an English
contraction ending, or an optional space with a run of letters, digits or other
marks, or a run of white space whose last character is left to the next piece.
Instead of a regular expression, a batch of texts becomes one array of code-point
classes. Each class stands for a transition function of a small automaton, and
functions compose associatively, so a blocked prefix scan gives the automaton's
state before every character, hence all piece boundaries, in array operations.

Pieces are merged by rank (lowest rank first, leftmost on ties) with a cache,
since most pieces repeat. Each token keeps its byte offset in the text.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.shingles import text_slices

#: Classes of characters as the automaton reads them. White space comes in three kinds: followed by
#: more white space or the end, and the last one before a piece, either a space or another character.
#: SHORT and LONG are apostrophes that begin a contraction ending of one or two letters.
LETTER, DIGIT, OTHER, BLANK, LAST_SPACE, LAST_BLANK, SHORT, LONG = range(8)

#: States after a character: what the piece so far is. DONE: the next character begins a piece. ONE and TWO:
#: so many letters of a contraction ending are still to come. JOIN: a space that the next run takes in.
DONE, LETTERS, DIGITS, OTHERS, BLANKS, JOIN, ONE, TWO = range(8)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Characters per block of the scan, and bytes of text that one scan covers.
BLOCK = 256
BATCH_BYTES = 1_500_000

#: Cached pieces per task; the cache starts anew when it is full.
CACHED_PIECES = 400_000

_RUNS = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS}


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins at it."""
    if state == TWO:
        return ONE, False
    if state == ONE:
        return DONE, False
    if symbol in _RUNS:
        return _RUNS[symbol], state not in (_RUNS[symbol], JOIN)
    if symbol in (SHORT, LONG):
        if state in (OTHERS, JOIN):
            return OTHERS, False
        return (ONE if symbol == SHORT else TWO), True
    if symbol == BLANK:
        return BLANKS, state != BLANKS
    return (JOIN if symbol == LAST_SPACE else DONE), True


#: Transition functions by symbol; from 8 on, those of a text's first character, which ignore the state.
NEXT = np.array([[_step(s if k < 8 else DONE, k % 8)[0] for s in range(8)] for k in range(16)], np.uint8)
BEGINS = np.array([[_step(s if k < 8 else DONE, k % 8)[1] for s in range(8)] for k in range(16)], bool)


def code_point_classes() -> np.ndarray:
    """The class of every code point: LETTER, DIGIT, BLANK or OTHER.

    Read off the tokenizer library's own pattern engine, so that both agree on
    the Unicode version. Returned as run starts and classes, two short arrays.
    """
    import tiktoken

    points = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (BLANK, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(points)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    starts = np.flatnonzero(np.diff(classes, prepend=255))
    return np.stack([starts, classes[starts]])


def piece_starts(text: str, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions where pieces begin in joined texts; ``first`` has each non-empty text's first position."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    symbols = classes[points]
    opens = np.zeros(n + 1, bool)
    opens[first] = True
    opens[n] = True
    blank = symbols == BLANK
    last = blank & ~np.append(blank[1:], False) & ~opens[1:]
    symbols[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    ends = np.append(first[1:], n)
    for i in np.flatnonzero(points == 39):
        end = ends[np.searchsorted(first, i, side="right") - 1]
        for ending in CONTRACTIONS:
            if i + len(ending) < end and text.startswith(ending, i + 1):
                symbols[i] = SHORT if len(ending) == 1 else LONG
    symbols[first] += 8

    padded = np.zeros(-(-n // BLOCK) * BLOCK, np.uint8)
    padded[:n] = symbols
    steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    flat_next, flat_begins = NEXT.ravel(), BEGINS.ravel()
    composed = np.tile(np.arange(8, dtype=np.uint8), (steps.shape[1], 1))
    for row in steps:
        composed = flat_next[(row[:, None] * np.uint8(8)) + composed]
    state = np.zeros(steps.shape[1], np.uint8)
    now = DONE
    for i, function in enumerate(composed.tolist()):
        state[i] = now
        now = function[now]
    begins = np.empty(steps.shape, bool)
    for i, row in enumerate(steps):
        at = row * np.uint8(8) + state
        begins[i] = flat_begins[at]
        state = flat_next[at]
    return np.flatnonzero(begins.T.ravel()[:n])


class Merger(dict):
    """Maps a piece's bytes to its token ids, as the bytes of an int32 array; merges it when it is asked for first."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        ids = [whole] if whole is not None else self.merge(piece)
        out = np.array(ids, np.int32).tobytes()
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = out
        return out

    def merge(self, data: bytes) -> list[int]:
        """Merges the pair of lowest rank, leftmost first, until none is left; n log n in the length."""
        ranks, n = self.ranks, len(data)
        after = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is merged into another
        before = list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            middle = after[i]
            if not middle or middle >= n or ranks.get(data[i : after[middle]]) != rank:
                continue  # one of the two has changed since
            end = after[i] = after[middle]
            after[middle] = 0
            if end < n:
                before[end] = i
                if (r := ranks.get(data[i : after[end]])) is not None:
                    heapq.heappush(heap, (r, i))
            if i and (r := ranks.get(data[before[i] : end])) is not None:
                heapq.heappush(heap, (r, before[i]))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i : after[i]]])
            i = after[i]
        return out


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes by rank from a ``.tiktoken`` file's content: base64 of the token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def _replaced(batch: pa.RecordBatch, dropped: list[str], **columns: pa.Array) -> pa.RecordBatch:
    kept = {name: batch[name] for name in batch.schema.names if name not in (*dropped, *columns)}
    return pa.RecordBatch.from_pydict(kept | columns)


def cut_pieces(text: str, starts: np.ndarray) -> pa.Array:
    """The UTF-8 bytes of the pieces that begin at the characters ``starts``."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    sizes = (1 + (points > 0x7F).view(np.int8) + (points > 0x7FF).view(np.int8) + (points > 0xFFFF).view(np.int8)).astype(np.int8)
    at = np.append(0, np.cumsum(sizes, dtype=np.int64))
    offsets = np.append(at[starts], at[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text.encode())])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", offsets: str | None = "offsets") -> DataFrame:
    """Replaces ``text`` by its token ids and each token's byte offset in the text.

    ``ranks_path`` names a rank file that the driver reads; its content goes to
    the tasks with the code (about 1 MB). Tokens, pieces and order are those of
    the tokenizer library without special tokens. A null or empty text has no
    tokens. Other columns stay, except ones named like the two new columns.
    With ``offsets=None``, only the ids are returned.
    """
    with open(ranks_path, "rb") as file:
        rank_file = file.read()
    runs = code_point_classes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(parse_ranks(rank_file))
        classes = np.repeat(runs[1], np.diff(runs[0], append=0x110000)).astype(np.uint8)
        token_bytes = np.zeros(max(merger.ranks.values()) + 1, np.int32)
        for token, rank in merger.ranks.items():
            token_bytes[rank] = len(token)
        for batch in text_slices(batches, text, BATCH_BYTES):
            texts = [t or "" for t in batch[text].to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            joined = "".join(texts)
            first = np.unique(np.append(0, ends[:-1]))
            starts = piece_starts(joined, first[first < len(joined)], classes) if joined else np.zeros(0, int)
            coded = cut_pieces(joined, starts).dictionary_encode()
            codes = coded.indices.to_numpy()
            distinct = [merger[piece] for piece in coded.dictionary.to_pylist()]
            n_ids = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
            lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_ids))), pa.array(np.frombuffer(b"".join(distinct), np.int32)))
            tokens = lists.take(coded.indices).flatten().to_numpy()
            by_piece = np.append(0, np.cumsum(n_ids[codes]))
            bounds = np.append(0, by_piece[np.searchsorted(starts, ends)])
            if offsets is None:
                yield _replaced(batch, [text], **{ids: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens))})
                continue
            sizes = token_bytes[tokens]
            at = np.append(0, np.cumsum(sizes, dtype=np.int64))
            within = at[:-1] - np.repeat(at[bounds[:-1]], np.diff(bounds))
            lists = pa.array(bounds, pa.int32())
            yield _replaced(
                batch, [text],
                **{ids: pa.ListArray.from_arrays(lists, pa.array(tokens)), offsets: pa.ListArray.from_arrays(lists, pa.array(within, pa.int32()))},
            )

    kept = [f for f in docs.schema.fields if f.name not in (text, ids, offsets)]
    new = [f"`{name}` array<int>" for name in (ids, offsets) if name]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *new])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text)).mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """Adds ``data``, the bytes that the token ids stand for; null or no ids give no bytes.

    An id that the rank file lacks fails the job.
    """
    with open(ranks_path, "rb") as file:
        rank_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(rank_file)
        by_rank = {rank: token for token, rank in ranks.items()}
        token_of = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.large_binary())
        for batch in batches:
            lists = batch[ids]
            tokens = token_of.take(lists.flatten())
            if tokens.null_count:
                raise ValueError("a token id that the rank file lacks")
            bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))
            # The tokens lie one after another in memory, so a text is a slice of them.
            at = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][bounds]
            texts = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(at), tokens.buffers()[2]])
            yield _replaced(batch, [], **{data: texts.cast(pa.binary())})

    kept = [f for f in tokens.schema.fields if f.name != data]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{data}` binary"])
    return tokens.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)


def ids_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by single spaces, in lower-case hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
