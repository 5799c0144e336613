"""Aligning the tokens of two tokenizers, and learning which tokens stand for each other.

Both tokenizers encode a space and the text.  Where a token of each ends at the same byte, the text is
cut; the tokens between two cuts form a group.  Every token of the one in a group is linked with every
token of the other.

The first pass counts in how many documents each id pair is linked.  A minimal perfect hash numbers
the distinct pairs, so counts are dense vectors, summed in a tree.  The second pass aligns the documents
again and looks the counts up.  Both passes look at each distinct word once per worker and slice.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.byte_pairs import PATTERN
from oddsflow.llm.perfect_hash import PerfectHash
from oddsflow.llm.text_bytes import slices, utf8
from oddsflow.llm.text_words import WordIds, binary, joined, token_words
from oddsflow.session import reliable_checkpoint

SLICE = 1 << 22  # bytes of text worked on at a time
PAIRS_AT_ONCE = 4_000_000  # distinct id pairs whose counts are held in memory together
CHUNK, BRANCHES = 1 << 16, 32  # counts in a row while vectors are summed; sums on the way to the total
NOTHING = pa.scalar("", pa.large_string())
LIMB = np.int64(1 << 32)  # an id pair is kept as first id * LIMB + second id


def byte_letters() -> dict[str, int]:
    """The bytes behind the letters of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_table(tokens: dict[int, bytes]) -> pa.LargeBinaryArray:
    """The bytes of each id from 0 on."""
    return pa.array([tokens.get(i, b"") for i in range(max(tokens, default=0) + 1)], pa.large_binary())


class ByteTokenizer:
    """A byte-level tokenizer file (JSON) whose ids follow the order of its merges, as published ones do.

    Special tokens inside texts are plain text.
    """

    def __init__(self, content: bytes):
        from tiktoken import Encoding

        model, letters = json.loads(content)["model"], byte_letters()
        vocabulary = {token: i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids do not follow the order of merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.tokens = token_table({i: token for token, i in ranks.items()})
        self.tokenizer = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return list(map(self.tokenizer.encode_ordinary, words))


class PieceTokenizer:
    """A SentencePiece file in which no piece crosses a line feed or the space before a word."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = p = SentencePieceProcessor(model_proto=content)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        if any("\n" in piece or "▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("some pieces cross the start of a word")
        self.tokens = token_table({i: bytes([int(piece[3:5], 16)]) if p.is_byte(i) else piece.replace("▁", " ").encode()
                                   for i, piece in enumerate(pieces) if not (p.is_control(i) or p.is_unknown(i))})
        # Each word is encoded after a line feed, so that the space it may begin with is its own.
        self.lead = len(p.encode("\n"))

    def encode(self, words: list[str]) -> list[list[int]]:
        return [ids[self.lead:] for ids in self.processor.encode(["\n" + word for word in words], num_threads=1)]


@dataclass
class AlignedWords:
    """The words of a slice of texts; arrays have an entry per distinct word unless said otherwise."""

    codes: np.ndarray  # the word at each place of the slice
    firsts: np.ndarray  # per text, its first place
    valid: np.ndarray  # both tokenizers give back the word's bytes
    ids: tuple[np.ndarray, np.ndarray]  # of each tokenizer, per token
    sizes: tuple[np.ndarray, np.ndarray]  # tokens of each tokenizer
    group: tuple[np.ndarray, np.ndarray]  # per token, its group
    groups: np.ndarray
    pairs: np.ndarray  # per link, its id pair
    links: np.ndarray


def ragged(counts: np.ndarray) -> np.ndarray:
    """0 to ``counts[i] - 1`` for each ``i``, one after the other."""
    return np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers, and where each list begins and ends."""
    ends = np.append(0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))))
    return np.fromiter(chain.from_iterable(lists), np.int32, ends[-1]), ends


class Aligner:
    """Two tokenizer files; they are loaded when a worker first needs them."""

    def __init__(self, first: bytes, second: bytes):
        self.files, self.tokenizers = (first, second), None

    def __getstate__(self) -> dict:
        return {"files": self.files, "tokenizers": None}

    def load(self) -> None:
        self.tokenizers = ByteTokenizer(self.files[0]), PieceTokenizer(self.files[1])
        self.lengths = [np.diff(np.frombuffer(t.tokens.buffers()[1], np.int64)) for t in self.tokenizers]
        self.known = WordIds(self.encode)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Per word the number of its first ids, these, and its second ids; nothing if the bytes do not come back."""
        texts, valid = [word.decode("utf-8", "replace") for word in words], np.ones(len(words), bool)
        both = [t.encode(texts) for t in self.tokenizers]
        for t, lists in zip(self.tokenizers, both):
            ids, ends = flat(lists)
            valid &= pc.equal(joined(t.tokens.take(pa.array(ids)), ends), pa.array(words, pa.large_binary())).to_numpy(zero_copy_only=False)
        ids, ends = flat([[len(a), *a, *b] if v else [] for a, b, v in zip(*both, valid.tolist())])
        return binary(ids, ends * 4).to_pylist()

    def words(self, texts: pa.Array) -> Iterator[tuple[int, int, AlignedWords]]:
        """``(first text, end, words)`` of each slice of the texts."""
        if self.tokenizers is None:
            self.load()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(NOTHING, texts, pa.scalar(" ", pa.large_string())))
        data, offsets = utf8(spaced)
        for a, b in slices(offsets, SLICE):
            codes, distinct, firsts = token_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            yield a, b, self.align(codes, distinct, firsts)

    def align(self, codes: np.ndarray, distinct: pa.LargeBinaryArray, firsts: np.ndarray) -> AlignedWords:
        packed = self.known(distinct)
        offsets = np.frombuffer(packed.buffers()[1] or bytes(8), np.int64) // 4
        numbers, counts = np.frombuffer(packed.buffers()[2] or b"", np.int32)[:offsets[-1]], np.diff(offsets)
        valid = counts > 0
        sizes = np.zeros(len(distinct), np.int64)
        sizes[valid] = numbers[offsets[:-1][valid]]
        place = ragged(counts)
        first = place <= np.repeat(sizes, counts)
        sizes = [sizes, np.maximum(counts - sizes - 1, 0)]
        ids = [numbers[first & (place > 0)], numbers[~first]]
        ends = [np.cumsum(length[i]) for i, length in zip(ids, self.lengths)]
        shared = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, bool)
        shared[ends[0]] = True
        cuts = ends[1][shared[ends[1]]]
        group = [np.searchsorted(cuts, e) for e in ends]
        held = [np.bincount(g, minlength=len(cuts)) for g in group]
        # Every token of the first is repeated for each token of the second in its group.
        each = held[1][group[0]]
        other = np.repeat((np.cumsum(held[1]) - held[1])[group[0]], each) + ragged(each)
        pairs = np.repeat(ids[0].astype(np.int64), each) * LIMB + ids[1][other]
        word = np.repeat(np.arange(len(distinct)), sizes[0])
        last = np.append(group[0][1:] != group[0][:-1], True)[:len(word)]
        return AlignedWords(codes, firsts, valid, tuple(ids), tuple(sizes), tuple(group), np.bincount(word[last], minlength=len(distinct)),
                            pairs, np.bincount(word, each, len(distinct)).astype(np.int64))


def per_text(words: AlignedWords, values: np.ndarray) -> np.ndarray:
    """Sums of a number per distinct word over the words of each text; 0 for texts that a tokenizer changes."""
    total = lambda v: np.diff(np.append(0, np.cumsum(v[words.codes]))[words.firsts])
    return np.where(total(~words.valid) > 0, 0, total(values))


def group_texts(words: AlignedWords) -> pa.Array:
    """Per text its groups, written ``a1,a2|b1;a3|b2,b3``."""
    ids, group = np.concatenate(words.ids), np.concatenate(words.group)
    side = np.repeat([0, 1], [len(i) for i in words.ids])
    order = np.lexsort((side, group))
    ids, group, side = ids[order], group[order], side[order]
    after = np.where(np.append(group[1:] != group[:-1], True)[:len(ids)], 2, np.where(np.append(side[1:] != side[:-1], True)[:len(ids)], 1, 0))
    numbers = pa.array(ids).cast(pa.large_string())
    tokens = pc.binary_join_element_wise(numbers, pa.array([",", "|", ";"], pa.large_string()).take(pa.array(after)), NOTHING).cast(pa.large_binary())
    each = joined(tokens, np.append(0, np.cumsum(words.sizes[0] + words.sizes[1])))
    whole = joined(each.take(pa.array(words.codes)), words.firsts).cast(pa.large_string())
    return pc.if_else(pa.array(per_text(words, words.groups) > 0), pc.utf8_slice_codeunits(whole, 0, -1), "")


def distinct_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def pair_documents(words: AlignedWords) -> tuple[np.ndarray, np.ndarray]:
    """``(pairs, documents)``: the distinct id pairs of a slice and how many texts hold each."""
    pairs, number = np.unique(words.pairs, return_inverse=True)
    first = np.append(0, np.cumsum(words.links))
    text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    sound = (per_text(words, np.ones(len(words.valid), np.int64)) > 0)[text]
    # A word counts once per text, then a pair once per text.
    seen = distinct_values(text[sound] * np.int64(len(words.valid)) + words.codes[sound])
    text, word = np.divmod(seen, max(len(words.valid), 1))
    count = words.links[word]
    held = np.repeat(text, count) * np.int64(max(len(pairs), 1)) + number[np.repeat(first[word], count) + ragged(count)]
    documents = np.bincount(distinct_values(held) % max(len(pairs), 1), minlength=len(pairs))
    return pairs[documents > 0], documents[documents > 0]


@dataclass
class PairCounts:
    """Documents per id pair, found by the pair's number, and the highest count of each first id."""

    hash: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(whether it is the first id's highest, count)``; 0 for pairs that are not held here."""
        number = self.hash.numbers(pairs)
        known = number >= 0
        known[known] = self.pairs[number[known]] == pairs[known]
        count = np.zeros(len(pairs), np.int64)
        count[known] = self.counts[number[known]]
        return known & (count == self.highest[np.where(known, pairs // LIMB, 0)]), count


def count_vector(partial: DataFrame, pairs: np.ndarray) -> PairCounts:
    """The counts of the given distinct pairs, added up from ``partial`` (part, pair, documents)."""
    numbered = PerfectHash(pairs)
    shared = partial.sparkSession.sparkContext.broadcast(numbered)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector, part = np.zeros(shared.value.size, np.int64), 0
        for batch in batches:
            parts, pair, documents = (c.to_numpy() for c in batch.columns)
            vector += np.bincount(shared.value.numbers(pair), documents, len(vector)).astype(np.int64)
            part = int(parts[0])
        for chunk in range(0, len(vector) if vector.any() else 0, CHUNK):
            yield pa.RecordBatch.from_pydict({"chunk": [chunk // CHUNK], "branch": [part % BRANCHES], "counts": [vector[chunk:chunk + CHUNK].tobytes()]})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        for chunk, total in totals.items():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "branch": [0], "counts": [total.tobytes()]})

    schema = "chunk bigint, branch bigint, counts binary"
    branches = partial.mapInArrow(dense, schema).repartition("chunk", "branch").mapInArrow(added, schema)
    total = branches.repartition("chunk").mapInArrow(added, schema).select("chunk", "counts").collect()
    counts = np.frombuffer(b"".join(row.counts for row in sorted(total)), np.int64)
    by_number = np.empty(len(pairs), np.int64)
    by_number[numbered.numbers(pairs)] = pairs
    highest = np.zeros(int(pairs.max(initial=0) // LIMB) + 1, np.int64)
    np.maximum.at(highest, by_number // LIMB, counts)
    return PairCounts(numbered, by_number, counts, highest)


NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
SCHEMA = f"groups string, {', '.join(f'{n} bigint' for n in NUMBERS)}"


def align_tokenizers(documents: DataFrame, first: bytes, second: bytes, name: str = "alignment",
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Add ``name``, a struct on how the tokens of two tokenizer files match in the whole text.

    ``first`` is the content of a byte-level tokenizer file, ``second`` that of a SentencePiece file.  The
    struct has ``groups`` (ids written ``a1,a2|b1;a3|b2,b3``), the tokens of each (``n_a``, ``n_b``),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in as many documents as any pair of that
    first id) and ``count_sum`` (over all links, the documents that hold the pair).

    Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no groups and
    zeros.  Repeated rows count as documents of their own.  A column ``name`` is replaced; an empty table
    stays empty.  Beyond ``pairs_at_once`` distinct pairs, the second pass is made once for each part of them.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(Aligner(first, second))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pairs = counts = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, words in shared.value.words(batch.column(0)):
                more_pairs, more = pair_documents(words)
                pairs, number = np.unique(np.append(pairs, more_pairs), return_inverse=True)
                counts = np.bincount(number, np.append(counts, more), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": np.full(len(pairs), TaskContext.get().partitionId()), "pair": pairs, "documents": counts})

    def look_up(table):
        def added(text: pa.Array, best: pa.Array, total: pa.Array) -> pa.Array:
            parts = [pa.array([], pa.struct([("groups", pa.string()), *((n, pa.int64()) for n in NUMBERS)]))]
            for a, b, words in shared.value.words(text):
                number = np.repeat(np.arange(len(words.valid)), words.links)
                found = [np.bincount(number, x, len(words.valid)).astype(np.int64) for x in table.value.look_up(words.pairs)]
                numbers = [per_text(words, n) for n in (*words.sizes, words.groups, words.links, *found)]
                numbers[4:] = [n + before[a:b].to_numpy() for n, before in zip(numbers[4:], (best, total))]
                parts.append(pa.StructArray.from_arrays([group_texts(words).cast(pa.string()), *map(pa.array, numbers)], ["groups", *NUMBERS]))
            return pa.concat_arrays(parts)

        return F.arrow_udf(added, SCHEMA)

    partial = reliable_checkpoint(documents.select(F.col("text").cast("string")).mapInArrow(count, "part bigint, pair bigint, documents bigint"))
    distinct = partial.select("pair").distinct()
    passes = max(-(-distinct.count() // pairs_at_once), 1)
    before = [F.lit(0).cast("bigint")] * 2
    for i in range(passes):
        # All pairs of a first id fall into the same part.
        own = F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(passes)) == i
        pairs = distinct.where(own).toArrow()["pair"].to_numpy()
        table = spark.sparkContext.broadcast(count_vector(partial.where(own), pairs))
        documents = documents.withColumn(name, look_up(table)("text", *before))
        if i + 1 < passes:
            documents = reliable_checkpoint(documents)
            before = [F.col(f"{name}.n_best"), F.col(f"{name}.count_sum")]
    return documents
