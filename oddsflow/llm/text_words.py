"""Texts of an Arrow batch as words, so that each distinct word is looked at once.

Two ways to cut: ``spaced_words`` gives the words between white space; ``token_words`` gives pieces that
cover the whole text and that tokenizers treat alone, each with the white space before it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

REMEMBERED = 300_000  # words per worker, of up to 40 bytes
AT_ONCE = 20_000  # words given to a tokenizer together
GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])  # bytes that separate words
# The last bytes of the other characters that count as white space, in UTF-8.
WIDE_GAPS = np.array([int.from_bytes(chr(c).encode()) for c in
                      [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]])


def binary(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)])


def joined(values: pa.LargeBinaryArray, firsts: np.ndarray) -> pa.LargeBinaryArray:
    """Neighbouring values put together: result ``i`` holds values ``firsts[i]`` to ``firsts[i + 1] - 1``."""
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int64)[values.offset:] if len(values) else np.zeros(1, np.int64)
    return binary(data if data is not None else b"", places[firsts])


def coded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """``(codes, distinct)`` of the words that begin at ``starts`` and cover ``data``."""
    words = binary(data, np.append(starts, len(data))).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.LargeBinaryArray, np.ndarray]:
    """``(codes, distinct, firsts)``: the words between white space, and the first word of each text."""
    inside = ~GAPS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    firsts = np.searchsorted(starts, offsets)
    codes, distinct = coded(data[inside], np.flatnonzero(begins[inside]))
    return codes, distinct, firsts


def token_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.LargeBinaryArray, np.ndarray]:
    """``(codes, distinct, firsts)``: a word begins at a space or line feed that follows no white space."""
    begins = (data == 32) | (data == 10)
    begins[:1] = False
    before = data[:-1]
    begins[1:] &= (before > 32) & (before != 127)
    wide = np.flatnonzero(begins[1:] & (before > 127)) + 1
    last = [data[np.maximum(wide - i, 0)].astype(np.int64) for i in (1, 2, 3)]
    two = last[1] << 8 | last[0]
    begins[wide[np.isin(two, WIDE_GAPS) | np.isin(last[2] << 16 | two, WIDE_GAPS)]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    codes, distinct = coded(data, starts)
    return codes, distinct, np.searchsorted(starts, offsets)


class WordIds:
    """Token ids of words as packed 32-bit numbers; those of common words are remembered."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self.encode, self.seen = encode, {}

    def __call__(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        words = words.to_pylist()
        ids = list(map(self.seen.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        for start in range(0, len(new), AT_ONCE):
            some = new[start:start + AT_ONCE]
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
            for i, found in zip(some, self.encode([words[i] for i in some])):
                ids[i] = found
                if len(words[i]) <= 40:
                    self.seen[words[i]] = found
        return pa.array(ids, pa.large_binary())
