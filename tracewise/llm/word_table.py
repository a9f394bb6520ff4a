"""Working out something once for each distinct word of many texts.

Words are numbered and put back together by Arrow, so Python code only sees the
distinct ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def byte_letters() -> dict[int, str]:
    """The letters in which byte-level vocabularies write bytes: printable bytes as themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def numbered(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The number of every word, and the distinct words; each one ends where the next starts, the last with ``letters``."""
    ends = np.append(starts, len(letters)).astype("<i4")
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters))])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def together(values: list[bytes], numbers: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each text, the values of its words in a row; text i has the words from ``bounds[i]`` to ``bounds[i + 1]``."""
    taken = pa.array(values, pa.binary()).take(pa.array(numbers))
    _, ends, data = taken.buffers()
    if not len(numbers):
        return [b""] * (len(bounds) - 1)
    at = np.frombuffer(ends, "<i4")[bounds].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(at, at[1:])]


def joined_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and where every text starts, with the total at the end."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
