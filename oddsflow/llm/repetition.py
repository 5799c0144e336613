"""Finding passages in which a text repeats itself over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that no
neighbouring word extends.  Reported are runs of at least ``LEAST_WORDS`` words that hold their
period at least ``LEAST_TIMES`` times.

Suffixes of a text that begin alike are united into classes in the order of how many words they
share, the most first (Kruskal's order over the suffix array).  Each class keeps its places in
order.  Two places that become neighbours in a class and lie no further apart than the words they
share start a run: the distance is its period.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.text_bytes import mix, slices, utf8
from oddsflow.llm.text_words import spaced_words

LEAST_WORDS, LEAST_TIMES = 6, 4
SHARED = LEAST_WORDS - 1  # words that two places of a run share at least
BLOCK = 1000  # places in a block of an ordered set
SLICE = 1 << 23  # bytes of text worked on at a time


class Places:
    """A set of places in order, in blocks, so that adding one moves few others."""

    def __init__(self, place: int):
        self.blocks, self.least = [[place]], [place]

    def add(self, place: int) -> tuple[int | None, int | None]:
        """Add a new place and return its neighbours."""
        b = max(bisect(self.least, place) - 1, 0)
        block = self.blocks[b]
        at = bisect(block, place)
        before = block[at - 1] if at else None
        after = block[at] if at < len(block) else self.least[b + 1] if b + 1 < len(self.least) else None
        block.insert(at, place)
        self.least[b] = block[0]
        if len(block) > BLOCK:
            self.blocks[b:b + 1] = block[:BLOCK // 2], block[BLOCK // 2:]
            self.least[b:b + 1] = block[0], block[BLOCK // 2]
        return before, after

    def __iter__(self):
        return (place for block in self.blocks for place in block)


def suffix_ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each suffix of ``keys``, by doubling the length that is compared."""
    size, step = len(keys), 1
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[inverse]
    open_ = np.flatnonzero(counts[inverse] > 1)
    while len(open_):
        ahead = np.where(open_ + step < size, rank[np.minimum(open_ + step, size - 1)], -1)
        order = np.lexsort((ahead, rank[open_]))
        open_, ahead, old = open_[order], ahead[order], rank[open_[order]]
        index = np.arange(len(open_))
        new_class = np.append(True, old[1:] != old[:-1])
        new_part = new_class | np.append(True, ahead[1:] != ahead[:-1])
        first = np.maximum.accumulate(np.where(new_part, index, 0))
        rank[open_] = old + first - np.maximum.accumulate(np.where(new_class, index, 0))
        alone = new_part & np.append(new_part[1:], True)
        open_, step = open_[~alone], step * 2
    return rank


def shared_lengths(keys: list[int], order: list[int], rank: list[int], wanted: list[int]) -> list[int]:
    """How many keys the suffixes at the ``wanted`` places share with the suffix ranked before them."""
    out, length, last, size = [], 0, -2, len(keys)
    for place in wanted:
        length = max(length - (place - last), 0)
        last = place
        if rank[place]:
            a, b = place + length, order[rank[place] - 1] + length
            while a < size and b < size and keys[a] == keys[b]:
                a, b = a + 1, b + 1
            length = a - place
        else:
            length = 0
        out.append(length)
    return out


def seeds(keys: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, distance, shared)`` of places that start a run; ``repeated`` marks where a phrase recurs."""
    ranks = suffix_ranks(keys)
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    wanted = np.flatnonzero(repeated)
    order, rank = order.tolist(), ranks.tolist()
    lengths = np.array(shared_lengths(keys.tolist(), order, rank, wanted.tolist()), np.int64)
    wanted, lengths = wanted[lengths >= SHARED], lengths[lengths >= SHARED]
    most_first = np.argsort(-lengths, kind="stable")
    parent, classes, found = {}, {}, []

    def top(suffix: int) -> int:
        while (above := parent.get(suffix, suffix)) != suffix:
            parent[suffix] = suffix = parent.get(above, above)
        return suffix

    for suffix, shared in zip(ranks[wanted[most_first]].tolist(), lengths[most_first].tolist()):
        a, b = top(suffix - 1), top(suffix)
        sets = classes.pop(a, None), classes.pop(b, None)
        small, large = sorted(((s[1] if s else 1, r, s) for r, s in zip((a, b), sets)), key=lambda x: x[0])
        parent[small[1]] = large[1]
        places = large[2][0] if large[2] else Places(order[large[1]])
        for place in small[2][0] if small[2] else (order[small[1]],):
            for other in places.add(place):
                if other is not None:
                    distance = abs(place - other)
                    if shared >= (LEAST_TIMES - 1) * distance:
                        found.append((min(place, other), distance, shared))
        classes[large[1]] = places, small[0] + large[0]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def find_runs(codes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs by start, then period.

    ``codes`` are the words of several texts; text ``i`` begins at ``firsts[i]``.
    """
    none = np.zeros((3, 0), np.int64)
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    if len(keys) < LEAST_WORDS:
        return tuple(none)
    # Only texts in which some phrase recurs can hold a run.  Equal hashes may only add texts.
    spread = mix(keys.astype(np.uint64))
    phrases = np.zeros(len(keys) - SHARED + 1, np.uint64)
    for i in range(SHARED):
        phrases = mix(phrases + spread[i:i + len(phrases)])
    order = np.argsort(phrases)
    same = phrases[order[1:]] == phrases[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    some = np.zeros(len(counts), bool)
    some[text[repeated]] = True
    kept = np.flatnonzero(some[text])
    if not len(kept):
        return tuple(none)
    _, local = np.unique(keys[kept], return_inverse=True)
    start, period, shared = seeds(local, repeated[kept])
    end = start + period + shared
    # A longer run shows the same words at other places too: keep those that nothing extends.
    padded = np.concatenate([[-1], local, [-2]])
    whole = (padded[start] != padded[start + period]) & (padded[end + 1] != padded[end + 1 - period]) & (end - start >= LEAST_WORDS)
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return kept[start[order]], (end - start)[order], period[order]


SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def repetition_of(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text with one turn of each run."""
    data, offsets = utf8(texts)
    parts = [pa.array([], pa.struct([("runs", pa.list_(SPAN)), ("collapsed", pa.string())]))]
    for a, b in slices(offsets, SLICE):
        codes, distinct, firsts = spaced_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        start, length, period = find_runs(codes, firsts)
        change = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(start + length, minlength=len(codes) + 1)
        kept = np.append(np.cumsum(change)[:-1] == 0, False)
        places = np.append(0, np.cumsum(kept))[firsts]
        words = distinct.take(pa.array(codes[kept[:-1]])).cast(pa.string())
        collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(places, pa.int32()), words), " ")
        first_run = np.searchsorted(start, firsts)
        own = np.repeat(firsts[:-1], np.diff(first_run))
        runs = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)], fields=list(SPAN))
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(first_run, pa.int32()), runs), collapsed], ["runs", "collapsed"]))
    return pa.concat_arrays(parts)


def find_repetition(documents: DataFrame, name: str = "repetition") -> DataFrame:
    """Add ``name``, a struct of ``runs`` and ``collapsed``.

    ``runs`` lists each run's ``start`` (a word number from 0), ``length`` and ``period`` in words, by start,
    then period.  ``collapsed`` is the text with single spaces and without the words that lie in a run after
    its first turn.  Null, empty and blank texts have no runs and an empty ``collapsed``.  A column ``name``
    is replaced; an empty table stays empty.
    """
    return documents.withColumn(name, F.arrow_udf(repetition_of, FOUND)("text"))
