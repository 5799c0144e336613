"""Counting the tokens of a unigram tokenizer without making them.

An Aho-Corasick automaton finds every vocabulary piece in a text; a Viterbi pass carries only
the best score and the number of pieces up to each place.  Ties go to the piece that starts
first, and a character that no piece covers costs the worst score less ten, as in the public
implementations.  No piece crosses the start of a word, so words are counted one by one and
the counts of common words are remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
UNKNOWN_PENALTY = 10.0
REMEMBERED = 300_000  # words per worker, of up to 40 characters


class TokenCounter:
    def __init__(self, pieces: dict[str, float], byte_fallback: bool = True):
        """``pieces`` maps each piece to its score; with ``byte_fallback`` an uncovered character counts its
        UTF-8 bytes, without it a run of them counts one."""
        import ahocorasick

        self.byte_fallback = byte_fallback
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.words = re.compile(r"(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces in the best split of ``word``."""
        best, count, uncovered = [0.0], [0], [False]
        found = self.automaton.iter(word)  # by end, the longest piece first
        last, piece = next(found, (-1, None))
        for end in range(1, len(word) + 1):
            top, pieces, single = None, 0, False
            while last == end - 1:
                size, score = piece
                total = best[end - size] + score
                if top is None or total > top:
                    top, pieces = total, count[end - size] + 1
                single = single or size == 1
                last, piece = next(found, (-1, None))
            unknown = not single and (top is None or best[-1] + self.unknown > top)
            if unknown:
                top = best[-1] + self.unknown
                cost = len(word[end - 1].encode()) if self.byte_fallback else int(not uncovered[-1])
                pieces = count[-1] + cost
            best.append(top)
            count.append(pieces)
            uncovered.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Pieces in a normalised text, spaces written as in the vocabulary."""
        total, seen = 0, self.seen
        for word in self.words.findall(text):
            n = seen.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= 40:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[word] = n
            total += n
        return total


def vocabulary(model: bytes) -> tuple[dict[str, float], bool]:
    """The ordinary pieces of a SentencePiece model with their scores, and whether it falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    pieces = {processor.id_to_piece(i): processor.get_score(i) for i in ids
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))}
    return pieces, any(processor.is_byte(i) for i in ids)


@lru_cache(maxsize=2)
def _loaded(model: bytes):
    """A worker builds the automaton once per model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model), TokenCounter(*vocabulary(model))


def count_tokens(documents: DataFrame, model: bytes, name: str = "n_tokens") -> DataFrame:
    """Add ``name``: how many tokens the whole text has under the pieces and scores of ``model``.

    ``model`` is the content of a SentencePiece file; its normalisation is applied.  Null and empty texts
    have 0 tokens.  A column ``name`` is replaced; an empty table stays empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(text: pa.Array) -> pa.Array:
        processor, counter = _loaded(shared.value)
        return pa.array([counter.count(processor.normalize(t.as_py())) if t.is_valid else 0 for t in text], pa.int64())

    return documents.withColumn(name, F.arrow_udf(count, "bigint")("text"))
