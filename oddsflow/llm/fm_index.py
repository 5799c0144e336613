"""A full-text index over a sequence of word numbers: count and locate phrases by backward search.

The Burrows-Wheeler transform of the sequence is kept as a wavelet matrix, one bit
vector with running counts per bit of a word number, so the occurrences of a word before
any place are counted in as many steps as a number has bits.  Phrases are searched all at
once, last word first.  Places in the text are known for every ``SAMPLE``-th word and
reached from the others by stepping back.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the sorted length; a shorter suffix comes first."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    n, width = len(text), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] if width < n else 0
        pair = rank * (n + 2) + after
        order = np.argsort(pair, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], pair[order][1:] != pair[order][:-1]]))
        if rank[order[-1]] == n:
            return order
        width *= 2


class PhraseIndex:
    def __init__(self, text: np.ndarray, words: int):
        """``text`` holds numbers from 0 to ``words - 1``."""
        text = np.append(text.astype(np.int64) + 1, 0)  # 0 ends the text and sorts first
        order = suffix_array(text)
        last = text[order - 1]  # the word before each suffix
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=words + 1))])
        self.zeros, self.ones = [], []
        self.levels = range(int(words).bit_length() - 1, -1, -1)
        column = last
        for level in self.levels:
            bit = (column >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(int(len(bit) - self.ones[-1][-1]))
            column = np.concatenate([column[bit == 0], column[bit == 1]])
        self.last = last
        known = order % SAMPLE == 0
        self.known, self.known_before = known, np.cumsum(known) - known
        self.places = order[known]

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word stands among the first ``at`` of the transform."""
        low = np.zeros_like(at)
        for level, ones, zeros in zip(self.levels, self.ones, self.zeros):
            bit = ((word >> level) & 1).astype(bool)
            low = np.where(bit, zeros + ones[low], low - ones[low])
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, place)`` of every occurrence.  Phrases of one length, a row each."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for i in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[which, i].astype(np.int64) + 1
            low = self.before[word] + self.rank(word, low)
            high = self.before[word] + self.rank(word, high)
            left = low < high
            which, low, high = which[left], low[left], high[left]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps = np.full(len(rows), -1, np.int64), 0
        open_at = np.arange(len(rows))
        while len(open_at):
            at = rows[open_at]
            known = self.known[at]
            places[open_at[known]] = self.places[self.known_before[at[known]]] + steps
            open_at, at = open_at[~known], at[~known]
            rows[open_at] = self.before[self.last[at]] + self.rank(self.last[at], at)
            steps += 1
        return places
