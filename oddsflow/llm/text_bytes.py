"""Texts of an Arrow batch as one array of UTF-8 bytes, and hashes of their words and shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21  # texts are worked on in slices of about this size, or one text
MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of the texts; text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``, null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts holding about ``size`` bytes each."""
    start, last = 0, len(offsets) - 1
    while start < last:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, min(end, last)
        start = min(end, last)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, BASE, np.uint64)) if n else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: a 64-bit hash per word in order, and the number of words of each text.

    ``letters`` maps each byte to the byte it counts as, or to 0 where it separates words.
    """
    codes = letters[data]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(first[at]) - 1
    place = at - starts[word]
    weighted = codes[at].astype(np.uint64) * powers(int(place.max()) + 1)[place]
    hashes = np.add.reduceat(weighted, np.searchsorted(at, starts))
    return mix(hashes), np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, k: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``k`` words; fewer words make one shingle."""
    words, counts = word_hashes(data, offsets, letters)
    scale = mix(powers(k))
    rolled = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i in range(k):
        rolled += words[i:i + len(rolled)] * (scale[i] | np.uint64(1))
    rolled = mix(rolled)
    ends = np.cumsum(counts)
    sets = []
    for end, n in zip(ends, counts):
        if n >= k:
            sets.append(np.unique(rolled[end - n:end - k + 1]))
        elif n:
            few = (words[end - n:end] * (scale[:n] | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([few], np.uint64)))
        else:
            sets.append(rolled[:0])
    return sets
