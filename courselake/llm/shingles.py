"""Hashed words and word shingles of many texts at once, for use inside tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's
hash comes from differences of one running polynomial over the whole batch, so no word
becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd factor and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)

#: Bytes of text that are hashed together.
BATCH_BYTES = 2_000_000


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHasher:
    """Hashes the words of a list of texts; keeps the tables that all batches share."""

    def __init__(self):
        self.values = _byte_values()
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """One array of 64-bit word hashes per text."""
        joined = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        if len(joined) > len(self.up):
            self.up, self.down = _powers(FACTOR, 2 * len(joined)), _powers(INVERSE, 2 * len(joined))
        word = (joined != 32) & ((joined < 9) | (joined > 13))
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        running = np.append(np.uint64(0), np.cumsum(self.values[joined] * self.up[: len(joined)], dtype=np.uint64))
        hashes = mixed((running[ends] - running[starts]) * self.down[starts])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(hashes, np.searchsorted(starts, text_ends[:-1])) if len(texts) > 1 else [hashes]


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; of a shorter text, the whole sequence is one. No words: empty."""
    if not len(words):
        return words
    n = min(n, len(words))
    last = len(words) - n + 1
    total = np.full(last, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(FACTOR) + words[i : i + last]
    return np.unique(mixed(total))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(size):
            end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + most)))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8; null as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
