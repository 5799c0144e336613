"""Tokens and repeated words, compared with the public libraries and with plain searches."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from oddsflow.llm.byte_pairs import PATTERN, BytePairs, decode_tokens, encode_texts, read_ranks, round_trip
from oddsflow.llm.perfect_hash import PerfectHash
from oddsflow.llm.queries import repetition_report, tokenizer_file
from oddsflow.llm.repetition import find_repetition, repetition_of
from oddsflow.llm.token_alignment import align_tokenizers

# Made up: scripts, white space of all kinds, control characters and strings that look like special tokens.
PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "　", "\xa0", "\x85", "é", "é", "日本", "1", "٣", "!", "...", "\x1c", "\x00", " ",
         "'s", " the", "ing", "\r\n", ";\r", "🙂", "<s>", "<|endoftext|>"]


def odd_texts(n: int, seed: int = 1) -> list:
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(n)] + [None, "", " ", " x", "x ", "\n", "x▁y", "a" * 20000]


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 30000))
    known = PerfectHash(keys)
    assert sorted(known.numbers(keys).tolist()) == list(range(len(keys)))
    assert PerfectHash(keys[:0]).numbers(keys[:3]).tolist() == [-1, -1, -1]


def test_byte_pairs_equal_the_public_library(spark):
    import tiktoken

    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoding, texts = BytePairs(ranks), odd_texts(3000)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'mine' AS tokens")
    for r in decode_tokens(encode_texts(table, encoding), encoding).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == public.encode_ordinary(text), text
        assert r.decoded == text.encode()
    assert all(tuple(r.round_trip) == (r.tokens, (r.text or "").encode()) for r in round_trip(encode_texts(table, encoding), encoding).collect())
    assert encode_texts(table.limit(0), encoding).collect() == []


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """By trying every period."""
    best = {}
    for period in range(len(words), 0, -1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    best[start, end - start] = period
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    draw, texts = random.Random(3), [None, "", " \n", "a " * 30000]
    for _ in range(2500):
        words = draw.choices("abc"[:draw.randint(1, 3)], k=draw.randint(0, 30))
        for _ in range(draw.randint(0, 2)):
            words += (draw.choices("ab", k=draw.randint(1, 6)) * 9)[:draw.randint(0, 40)] + draw.choices("abc") * draw.randint(0, 8)
        texts.append("\t ".join(words))
    found = repetition_of(pa.array(texts)).to_pylist()
    assert found[3] == {"runs": [{"start": 0, "length": 30000, "period": 1}], "collapsed": "a"}
    for text, got in zip(texts, found):
        if text and len(text) < 10000:
            words = text.split()
            runs = plain_runs(words)
            assert [tuple(r.values()) for r in got["runs"]] == runs, text
            repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert got["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_repetition_report_of_odd_rows(spark):
    # Ties go to the run that starts first: 7 words of period 1 twice, then 14 of period 2.
    rows = [(1, "x x x x x x x y z z z z z z z u v u v u v u v u v u v u v"), (2, None), (2, None), (3, "no repeats here")]
    table = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "7 AS most", "8 AS runs")
    got = {r.doc_id: r for r in repetition_report(table).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 0, 7, 1, 7000)
    assert got[2].n_runs == 0 and got[2].start is None and got[2].runs_sha256 == got[3].runs_sha256
    assert find_repetition(table.limit(0)).collect() == []


def plain_alignment(texts: list, first: bytes, second: bytes) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side, groups = Tokenizer.from_str(first.decode()), SentencePieceProcessor(model_proto=second), []
    a_side.encode_special_tokens = True
    spell = lambda piece: bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()
    for text in texts:
        whole = f" {text or ''}"
        a = a_side.encode(whole, add_special_tokens=False) if text else None
        b = b_side.encode(text) if text else []
        # A byte-level vocabulary writes each byte as one letter, so letters count bytes.
        raw_a = [a_side.id_to_token(i) for i in a.ids] if text else []
        raw_b = [spell(b_side.id_to_piece(i)) for i in b]
        if not text or b"".join(raw_b) != whole.encode():
            groups.append([])
            continue
        a_ends, b_ends = list(accumulate(map(len, raw_a))), list(accumulate(map(len, raw_b)))
        cuts = sorted(set(a_ends) & set(b_ends))
        part = lambda ids, ends, low, high: [i for i, end in zip(ids, ends) if low < end <= high]
        groups.append([(part(a.ids, a_ends, low, high), part(b, b_ends, low, high)) for low, high in zip([0, *cuts], cuts)])
    links = [[(x, y) for xs, ys in text for x in xs for y in ys] for text in groups]
    documents = Counter(pair for text in links for pair in set(text))
    highest = {}
    for (x, _), n in documents.items():
        highest[x] = max(n, highest.get(x, 0))
    number = lambda ids: ",".join(map(str, ids))
    return [(";".join(f"{number(x)}|{number(y)}" for x, y in g), sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(l),
             sum(documents[p] == highest[p[0]] for p in l), sum(documents[p] for p in l)) for g, l in zip(groups, links)]


@pytest.mark.parametrize("pairs_at_once", [10**6, 800])
def test_alignment_equals_whole_texts_encoded_alone(spark, pairs_at_once):
    first, second, texts = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), odd_texts(1200, seed=2)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS alignment").repartition(5)
    got = {r.doc_id: tuple(r.alignment) for r in align_tokenizers(table, first, second, pairs_at_once=pairs_at_once).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts, first, second)
    assert align_tokenizers(table.limit(0), first, second).collect() == []
