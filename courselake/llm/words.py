"""The words of many texts as Arrow arrays, for use inside tasks.

Words are cut out of the joined bytes of a whole batch, so none becomes a Python
object, and Arrow's dictionaries then tell the distinct ones apart by their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes other than ASCII white space.
NOT_WHITE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Each byte with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


#: ASCII letters, and the ASCII characters that end a run of letters without being white space.
LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
MARK = NOT_WHITE & ~LETTER & (np.arange(256) < 128)


def find_words(texts: list[bytes], word_bytes: np.ndarray, lower: bool = False, cut_marks: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The runs of ``word_bytes`` in all texts, and bounds: text i has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    ``word_bytes`` must leave out the line feed. With ``cut_marks``, a word also
    ends where an ASCII letter is followed by an ASCII character that is none.
    """
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = word_bytes[joined]
    begins = ~inside[:-1]
    if cut_marks:
        begins |= LETTER[joined[:-1]] & MARK[joined[1:]]
    starts = np.flatnonzero(inside[1:] & begins) + 1
    data = joined[inside]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts - 1], len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data] if lower else data)])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return words, np.append(0, np.searchsorted(starts, text_ends))
