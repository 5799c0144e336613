"""The language of a text by how few phrases of known text it can be put together from.

Each language has a suffix automaton of labelled text, which accepts exactly the strings
that occur in it.  A text is parsed greedily: follow the automaton as far as the match goes,
count a phrase, start again.  The language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.text_bytes import slices, utf8

UNKNOWN = "und"
BLOCK = 4096  # longer texts are parsed in blocks of so many bytes, all at the same time; each begins a phrase

# Bytes of lower-cased text that count: a-z and all of non-ASCII; the rest is one space between words.
SPACE = 32
LETTERS = np.full(256, SPACE, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters with single spaces between words: ``(bytes, offsets)``."""
    data, offsets = utf8(pc.utf8_lower(texts))
    data = LETTERS[data]
    keep = data != SPACE
    keep[1:] |= data[:-1] != SPACE
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton of all substrings; state 0 is the start."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] > length[p] + 1:
                copy = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return follow


class LanguageModel:
    """One automaton per language as a table: the next state after each byte, and whether it begins a phrase."""

    def __init__(self, samples: dict[str, bytes]):
        """``samples`` holds letters and single spaces as made by ``letters_only``."""
        self.languages = sorted(samples)
        seen = sorted({b for text in samples.values() for b in text})
        self.number = np.zeros(256, np.uint8)  # 0 stands for bytes in no sample
        self.number[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 1
        self.tables = [self._table(samples[x]) for x in self.languages]

    def _table(self, text: bytes) -> np.ndarray:
        """Rows are states, and one more for where no phrase is open: every byte then begins one."""
        follow = suffix_automaton(text)
        start = np.full(self.width, len(follow) * self.width * 2 + 1, np.int32)  # an unseen byte is a phrase of its own
        for c, state in follow[0].items():
            start[self.number[c]] = state * self.width * 2 + 1
        table = np.tile(start, (len(follow) + 1, 1))
        for state, steps in enumerate(follow):
            for c, after in steps.items():
                table[state, self.number[c]] = after * self.width * 2
        return table.ravel()

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language, one row per text."""
        blocks = -(-np.diff(offsets) // BLOCK)
        owner = np.repeat(np.arange(len(blocks)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        first = offsets[owner] + nth * BLOCK
        size = np.minimum(offsets[owner + 1] - first, BLOCK)
        longest = np.argsort(-size, kind="stable")
        owner, first, size = owner[longest], first[longest], size[longest]
        codes = self.number[data]
        open_at = np.searchsorted(-size, -np.arange(BLOCK), side="left")  # blocks longer than each step
        counts = np.zeros((len(blocks), len(self.tables)))
        steps = [codes[first[:n] + i] for i, n in enumerate(open_at) if n]
        for language, table in enumerate(self.tables):
            state, begun = np.full(len(owner), len(table) - self.width, np.int32), np.zeros(len(owner), np.int32)
            for step in steps:
                n = len(step)
                after = table[state[:n] + step]
                begun[:n] += after & 1
                state[:n] = after >> 1
            counts[:, language] = np.bincount(owner, begun, len(blocks))
        return counts

    def predict(self, texts: pa.Array) -> pa.Array:
        """``struct<lang, score>`` per text; the score compares the best language with the next."""
        offsets = utf8(texts)[1]
        parts = [self._predict(texts.slice(a, b - a)) for a, b in slices(offsets)]
        names, scores = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in (0, 1))
        return pa.StructArray.from_arrays([pa.array(names.tolist(), pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        readable = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        data, offsets = letters_only(texts)
        need = self.phrases(data, offsets) / np.maximum(np.diff(offsets), 1)[:, None]
        order = np.sort(need, axis=1)
        other = order[:, 1] if order.shape[1] > 1 else np.full(len(need), 1.0)
        score = np.where(readable, other / np.maximum(order[:, 0] + other, 1e-9), 0.0)
        names = np.where(readable, np.array(self.languages, object)[need.argmin(axis=1)], UNKNOWN)
        return names, np.clip(score, 0, 1)


def fit_languages(rows: list, sample_bytes: int = 20_000) -> LanguageModel:
    """A model from ``(text, label)`` rows, of which each language uses the first ``sample_bytes`` letters."""
    texts = defaultdict(list)
    for row in rows:
        texts[row["label"]].append(row["text"])
    samples = {}
    for language, own in texts.items():
        share = max(sample_bytes // len(own), 200)  # a piece of every text, so no single one decides
        data, offsets = letters_only(pa.array(own, pa.string()))
        pieces = [data[a:min(b, a + share)].tobytes() for a, b in zip(offsets, offsets[1:])]
        samples[language] = b" ".join(pieces)[:sample_bytes]
    return LanguageModel(samples)


def detect_language(documents: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add ``name``, ``struct<lang: string, score: double>``: the language of the whole text.

    ``und`` with score 0 if the text is null or has no letter, or no language was learned.  Among
    equals the first language by name wins.  A column ``name`` is replaced; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(text: pa.Array) -> pa.Array:
        return shared.value.predict(text)

    return documents.withColumn(name, F.arrow_udf(predict, "struct<lang: string, score: double>")("text"))
