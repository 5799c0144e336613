r"""Finding passages of benchmark items in training documents.

A window is 13 consecutive words of an item; an item of fewer words is one window.  Each
Arrow batch of documents is a shard with a phrase index of its own; all windows are
searched in it and the places found are merged into spans of words to remove.  Words that
no item holds cannot be part of a window, so the index leaves them out, and with them
every stretch between two of them that is too short for a window.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.fm_index import PhraseIndex
from oddsflow.llm.text_bytes import slices, utf8, word_hashes
from oddsflow.session import reliable_checkpoint

# Bytes as words see them: digits, letters and all of non-ASCII; A-Z lower-cased; the rest separates.
LETTERS = np.zeros(256, np.uint8)
LETTERS[48:58] = np.arange(48, 58)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)

FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(word hashes, words per text)``."""
    data, offsets = utf8(texts)
    parts = [word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], LETTERS) for a, b in slices(offsets)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class Windows:
    """The distinct windows of some items, by length, and which items hold each."""

    def __init__(self, ids: list[str | None], texts: list[str | None], length: int):
        hashes, counts = numbered_words(pa.array(texts, pa.string()))
        self.vocabulary = np.unique(hashes)
        words = np.searchsorted(self.vocabulary, hashes) + 1  # 0 is for words of no item
        holders: dict[int, dict[tuple, set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, (end, n) in enumerate(zip(np.cumsum(counts), counts)):
            own = words[end - n:end].tolist()
            size = min(n, length)
            for i in range(n - size + 1 if n else 0):
                holders[int(size)][tuple(own[i:i + size])].add(item)
        self.by_length = {size: (np.array(list(held)), [{ids[i] for i in x} - {None} for x in held.values()]) for size, held in holders.items()}
        self.shortest = min(self.by_length, default=0)

    def search(self, texts: pa.Array) -> pa.Array:
        """Per text its number of words, the merged spans of window words and the items found."""
        hashes, counts = numbered_words(texts)
        ends = np.cumsum(counts)
        spans, items = [[] for _ in counts], [set() for _ in counts]
        if self.by_length and len(hashes):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            words = np.where(self.vocabulary[at] == hashes, at + 1, 0)
            text, places = self._stretches(words, ends)
            index = PhraseIndex(text, len(self.vocabulary) + 1)
            for size, (phrases, holders) in self.by_length.items():
                which, where = index.find(phrases)
                start = places[where]
                document = np.searchsorted(ends, start, side="right")
                inside = start - ends[document] + counts[document]
                for phrase, doc, first in zip(which.tolist(), document.tolist(), inside.tolist()):
                    spans[doc].append((first, first + size))
                    items[doc].update(holders[phrase])
        return pa.array([{"n_words": n, "spans": merged(s), "items": sorted(i)} for n, s, i in zip(counts.tolist(), spans, items)],
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   ("items", pa.list_(pa.string()))]))

    def _stretches(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of item words within one text that can hold a window, each closed by a 0."""
        known = words > 0
        first = known.copy()
        first[1:] &= ~known[:-1]
        borders = ends[ends < len(words)]
        first[borders] = known[borders]
        starts = np.flatnonzero(first)
        run = np.cumsum(first) - 1
        lengths = np.bincount(run[known], minlength=len(starts))
        long = lengths >= self.shortest
        starts, lengths = starts[long], lengths[long] + 1
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        text = words[np.minimum(places, len(words) - 1)]
        text[np.cumsum(lengths) - 1] = 0
        return text, places


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": a, "end": b} for a, b in out]


def _searching(windows):
    def search(text: pa.Array) -> pa.Array:
        return windows.value.search(text)

    return F.arrow_udf(search, FOUND)


def _blocks(benchmark: DataFrame, most: int):
    """The items in blocks of about ``most`` characters, streamed to the driver one after the other; one block at least."""
    ids, texts, held, given = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1])
        if held >= most:
            yield ids, texts
            ids, texts, held, given = [], [], 0, True
    if ids or not given:
        yield ids, texts


def covered(spans: Column) -> Column:
    """Words under at least one of the spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["words"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("words")),
        lambda seen: seen["words"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                       block_chars: int = 8_000_000) -> DataFrame:
    """Add ``n_words, n_hit, items, spans, contaminated`` to each document.

    ``spans`` are the words to remove, ``[start, end)`` counted from 0; ``items`` the ids, as sorted
    text, of the items found; ``contaminated`` is true if at least ``percent`` of the words are hit.

    Benchmark items reach the executors in blocks of ``block_chars``.  Only one block is held at a time:
    a larger benchmark costs one more pass over the documents, and a checkpoint, for each further block.
    Null and empty texts have no words and no hits, items without
    words are never found, items without id count as hits but are not listed.  Columns of the added
    names are replaced; repeated rows are judged alike; an empty table gives an empty result.
    """
    spark, added = documents.sparkSession, ("n_words", "n_hit", "items", "spans", "contaminated")
    own = F.struct(*(c for c in documents.columns if c not in added)).alias("document")
    found, windows = documents.select(own, F.col("text").alias("searched")), None
    for ids, texts in _blocks(benchmark, block_chars):
        if windows:
            found = reliable_checkpoint(found)
            windows.destroy()
        windows = spark.sparkContext.broadcast(Windows(ids, texts, window))
        found = found.withColumn("now", _searching(windows)("searched"))
        both = (lambda name: F.concat(name, f"now.{name}")) if "spans" in found.columns else (lambda name: F.col(f"now.{name}"))
        found = found.select("document", "searched", F.col("now.n_words").alias("n_words"), both("spans").alias("spans"), both("items").alias("items"))
    found = found.withColumn("spans", F.array_sort("spans")).withColumn("n_hit", covered(F.col("spans")))
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return found.select("document.*", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), "spans", contaminated.alias("contaminated"))
