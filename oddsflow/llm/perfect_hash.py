"""A minimal perfect hash: numbers n known keys from 0 to n - 1, in a few bits per key.

Keys are thrown at a field of bits; those that meet no other key stay there, the rest go on to
the next, smaller field.  A key's number is the count of bits set before its own.  Any other key
may get a number too, so users compare the key kept under that number.
"""

from __future__ import annotations

import numpy as np

from oddsflow.llm.text_bytes import BASE, mix

ROOM = 2  # bits of a field per key that is thrown at it


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct unsigned 64-bit numbers."""
        self.size, self.fields, rest, before = len(keys), [], np.asarray(keys, np.uint64), 0
        while len(rest):
            words = len(rest) * ROOM // 64 + 1
            place = self._place(rest, len(self.fields), words)
            alone = np.bincount(place, minlength=words * 64) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.fields.append((bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            rest = rest[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, field: int, words: int) -> np.ndarray:
        shift = np.uint64(int(BASE) * (field + 1) % 2**64)
        return (mix(keys + shift) % np.uint64(words * 64)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that are not known."""
        keys = np.asarray(keys, np.uint64)
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for field, (bits, ranks) in enumerate(self.fields):
            place = self._place(keys[rest], field, len(bits))
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[rest[found]] = (ranks[place >> 6] + below)[found]
            rest = rest[~found]
        return out
