"""Byte-level byte-pair encoding and decoding in two tiers.

A text is cut into pre-tokens by a pattern.  A minimal perfect hash finds those that are in the
vocabulary as a whole; the others are merged byte by byte, the next pair coming from a heap over
a linked list of parts.  Tokens are kept as token files keep them: unsigned 32-bit numbers, the
lowest byte first.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.perfect_hash import PerfectHash
from oddsflow.llm.text_bytes import mix, powers, slices, utf8
from oddsflow.llm.text_words import WordIds, binary, joined, token_words

# The split pattern that the published rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 22  # bytes of text worked on at a time


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base 64 and its number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def key_hashes(keys: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each value; values must not be empty."""
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset:keys.offset + len(keys) + 1]
    data = np.frombuffer(keys.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers(int(sizes.max()))[place], starts))


class BytePairs:
    """A vocabulary of byte strings, all 256 single bytes among them, with their ranks as ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        keys = pa.array(ranks, pa.large_binary())
        hashes = key_hashes(keys)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two tokens have the same 64-bit hash")
        self.whole = PerfectHash(hashes)
        order = np.argsort(self.whole.numbers(hashes))
        self.keys, self.ids = keys.take(pa.array(order)), np.fromiter(ranks.values(), "<u4", len(ranks))[order]
        self.words = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": None}

    def merge(self, token: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary: the lowest pair first, the leftmost on ties."""
        ranks, n = self.ranks, len(token)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(token[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if not start < middle < end or after[middle] != end:
                continue  # one of the two parts has been merged since
            after[start], after[middle] = end, 0
            if end < n:
                before[end] = start
                if (rank := ranks.get(token[start:after[end]])) is not None:
                    heappush(heap, (rank, start, after[end]))
            left = before[start]
            if left >= 0 and (rank := ranks.get(token[left:end])) is not None:
                heappush(heap, (rank, left, end))
        out, start = [], 0
        while start < n:
            out.append(ranks[token[start:after[start]]])
            start = after[start]
        return out

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        import regex

        if not words:
            return []
        split = regex.compile(self.pattern).findall
        parts = [split(word.decode("utf-8", "replace")) for word in words]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        tokens = pa.array(chain.from_iterable(parts), pa.large_string()).cast(pa.large_binary())
        place = self.whole.numbers(key_hashes(tokens))
        found = place >= 0
        found[found] = pc.equal(self.keys.take(pa.array(place[found])), tokens.filter(pa.array(found))).to_numpy(zero_copy_only=False)
        packed = np.empty(len(tokens), object)
        packed[found] = binary(self.ids[place[found]], np.arange(found.sum() + 1) * 4).to_pylist()
        missing = tokens.filter(pa.array(~found)).to_pylist()
        packed[~found] = [np.array(self.merge(token), "<u4").tobytes() for token in missing]
        return joined(pa.array(packed, pa.large_binary()), np.append(0, np.cumsum(counts))).to_pylist()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text."""
        self.words = self.words or WordIds(self.encode_words)
        data, offsets = utf8(texts)
        out = [pa.array([], pa.binary())]
        for a, b in slices(offsets, SLICE):
            codes, distinct, firsts = token_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            out.append(joined(self.words(distinct).take(pa.array(codes)), firsts).cast(pa.binary()))
        return pa.concat_arrays(out)

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The bytes of packed ids."""
        table = np.full(int(self.ids.max()) + 1, -1, np.int32)
        table[self.ids] = np.arange(len(self.ids))
        tokens = pc.fill_null(tokens.cast(pa.large_binary()), b"")
        out, offsets = [pa.array([], pa.binary())], np.frombuffer(tokens.buffers()[1] or bytes(8), np.int64)[tokens.offset:]
        for a, b in slices(offsets[:len(tokens) + 1], SLICE):
            ids = np.frombuffer(tokens.buffers()[2], "<u4", (offsets[b] - offsets[a]) // 4, offsets[a])
            out.append(joined(self.keys.take(pa.array(table[ids])), (offsets[a:b + 1] - offsets[a]) // 4).cast(pa.binary()))
        return pa.concat_arrays(out)


def encode_texts(documents: DataFrame, encoding: BytePairs, name: str = "tokens") -> DataFrame:
    """Add ``name``: the tokens of the whole text as packed 32-bit ids, without special tokens.

    Null and empty texts have no tokens (an empty value, never null).  A column ``name`` is replaced; an
    empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoding)

    def encode(text: pa.Array) -> pa.Array:
        return shared.value.encode(text)

    return documents.withColumn(name, F.arrow_udf(encode, "binary")("text"))


def round_trip(documents: DataFrame, encoding: BytePairs, name: str = "round_trip") -> DataFrame:
    """Add ``name``, a struct of the ``tokens`` of the whole text and the bytes that they are ``decoded`` to.

    Rules as for ``encode_texts``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoding)

    def both(text: pa.Array) -> pa.Array:
        tokens = shared.value.encode(text)
        return pa.StructArray.from_arrays([tokens, shared.value.decode(tokens)], ["tokens", "decoded"])

    return documents.withColumn(name, F.arrow_udf(both, "tokens binary, decoded binary")("text"))


def decode_tokens(documents: DataFrame, encoding: BytePairs, tokens: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add ``name``: the bytes that the packed ids in column ``tokens`` stand for; none for null."""
    shared = documents.sparkSession.sparkContext.broadcast(encoding)

    def decode(ids: pa.Array) -> pa.Array:
        return shared.value.decode(ids)

    return documents.withColumn(name, F.arrow_udf(decode, "binary")(tokens))
