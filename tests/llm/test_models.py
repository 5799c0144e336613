"""Models and per-text operators on small made-up texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from oddsflow.llm.chat_format import conversation_digests, format_conversations, read_back
from oddsflow.llm.fm_index import PhraseIndex
from oddsflow.llm.labelled import labelled_sample
from oddsflow.llm.language import BLOCK, LanguageModel, detect_language, fit_languages, letters_only
from oddsflow.llm.nearest import nearest_neighbours
from oddsflow.llm.personal_data import Tagger, added_spans, base_spans, find_personal_data, fit_tagger, rewritten, tagged_spans
from oddsflow.llm.quality import HALF, STRIDE, WIDTH, QualityNetwork, fit_quality, score_quality
from oddsflow.llm.text_bytes import utf8
from oddsflow.llm.token_counts import TokenCounter, count_tokens


def sentences(letters: str, n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(60)]
    return [" ".join(draw.choices(words, k=30)) for _ in range(n)]


def test_chat_reads_back_into_its_turns(spark):
    # Made up: texts and roles full of marks and escapes.
    turns = [(1, 0, "user", "<|assistant|>\\ hi <|>\n"), (1, 1, "assistant", "\\\\<|"), (2, 0, "assistant", None), (2, 1, None, "x"),
             (None, 3, "a>|<|b", "<"), (3, 0, "user", "q"), (3, 0, "user", "q")]
    out = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = {r.conv_id: r for r in out.withColumn("back", read_back(F.col("formatted"))).collect()}
    for conv_id in (1, 2, 3, None):
        assert [tuple(t) for t in rows[conv_id].back] == [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        assert "".join(s.text for s in rows[conv_id].segments) == rows[conv_id].formatted
    assert [rows[c].valid_order for c in (1, 2, 3, None)] == [True, False, False, False]
    digests = {r.conv_id: r for r in conversation_digests(out).collect()}
    assert digests[1].loss_chars == 4 and digests[2].loss_chars == 0 and digests[3].n_turns == 2


def test_phrase_index_finds_every_place():
    draw = np.random.default_rng(1)
    text = draw.integers(0, 4, 400)
    index = PhraseIndex(text, 4)
    phrases = draw.integers(0, 4, (30, 3))
    which, where = index.find(phrases)
    expected = [(p, i) for p, phrase in enumerate(phrases) for i in range(398) if (text[i:i + 3] == phrase).all()]
    assert sorted(zip(which.tolist(), where.tolist())) == expected


def test_language_of_unseen_text(spark):
    known = {"low": "abcdefgh", "high": "mnopqrsté"}
    model = fit_languages([Row(text=t, label=name) for name, x in known.items() for t in sentences(x, 20, 1)])
    unseen = [(t, name) for name, x in known.items() for t in sentences(x, 10, 1)[5:]] + [(None, "und"), ("", "und"), ("12 .", "und")]
    rows = detect_language(spark.createDataFrame(unseen, "text string, expected string"), model).collect()
    assert all(r.language.lang == r.expected and 0 <= r.language.score <= 1 for r in rows)
    assert detect_language(spark.createDataFrame([("a",)], "text string"), fit_languages([])).first().language.lang == "und"


def test_quality_network_learns_and_its_gradient_is_right(spark):
    good, bad = sentences("abcdefgh", 60, 2), [" ".join([w + "!!" for w in t.split()]) for t in sentences("abcdefgh", 60, 3)]
    network = fit_quality([Row(text=t, label=1) for t in good[:40]] + [Row(text=t, label=0) for t in bad[:40]], steps=120)
    rows = score_quality(spark.createDataFrame([(t,) for t in [*good[40:], *bad[40:], None, ""]], "text string"), network).collect()
    scores = [r.quality for r in rows]
    assert min(scores[:20]) > max(scores[20:40]) and all(0 <= s <= 1 for s in scores)

    fresh, labels = QualityNetwork(1), np.array([1.0, 0.0], np.float32)
    data, offsets = utf8(pa.array([good[0] * 3, bad[0]]))
    loss = lambda: -np.log(np.abs(1 - labels - fresh.score(data, offsets))).mean()
    gradient = fresh.gradients(data, offsets, labels, np.ones(2, np.float32))
    for name in ("last", "evidence", "filters"):
        at = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        fresh.weights[name][at] += 1e-3
        up = loss()
        fresh.weights[name][at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[name][at], rel=0.05)
        fresh.weights[name][at] += 1e-3


def test_phrase_counts_equal_a_plain_parse():
    known = {"low": " ".join(sentences("abcdefgh", 3, 1)), "high": " ".join(sentences("mnopqrsté", 3, 2))}
    texts = [*sentences("abcdxyz", 10, 3), *sentences("mnoé漢", 10, 4), "", "x", "é", "zz a"]
    data, offsets = letters_only(pa.array(texts))
    samples = {name: letters_only(pa.array([text]))[0].tobytes() for name, text in known.items()}
    got = LanguageModel(samples).phrases(data, offsets)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        text = data[a:b].tobytes()
        assert len(text) < BLOCK
        for j, name in enumerate(sorted(samples)):
            count, at = 0, 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at:at + size + 1] in samples[name]:
                    size += 1
                count, at = count + 1, at + size
            assert got[i, j] == count, (texts[i], name)


def test_sample_takes_the_lowest_hashes_of_each_label(spark):
    table = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 10 = 0, 'rare', 'usual') AS label", "string(id) AS text")
    rows = labelled_sample(table.select("doc_id", "label"), table.select("doc_id", "text"), 40)
    first = table.withColumn("n", F.expr("row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id))")).where("n <= 40")
    assert sorted(r["text"] for r in rows) == sorted(r.text for r in first.collect()) and len(rows) == 80


def plain_score(network: QualityNetwork, text: str) -> float:
    """One text, window by window."""
    w, data = network.weights, text.encode()
    halves = max((len(data) + WIDTH + HALF - 1) // HALF, 2)
    vectors = w["bytes"][np.frombuffer(data.ljust((halves + 1) * HALF, b"\0"), np.uint8)]
    answers = [max((vectors[i:i + WIDTH].reshape(-1) @ w["filters"] for i in range(h * HALF, (h + 1) * HALF, STRIDE)), key=lambda a: a[f])[f]
               for h in range(halves) for f in range(w["filters"].shape[1])]
    answers = np.array(answers).reshape(halves, -1)
    evidence = [np.maximum(np.maximum(a, b) + w["shift"], 0) @ w["evidence"] + w["evidence_shift"] for a, b in zip(answers, answers[1:])]
    logit = np.maximum(np.max(evidence, axis=0), 0) @ w["last"] + w["last_shift"]
    return float(1 / (1 + np.exp(-logit[0])))


def test_a_text_scores_the_same_beside_any_other():
    network, texts = QualityNetwork(4), ["", "x" * 118, "y" * 121, "z" * 250, *sentences("abcdefgh", 6, 9)]
    score = lambda some: network.score(*utf8(pa.array(some)))
    for neighbour in ("", "!" * 300, texts[-1]):
        for text, got in zip(texts, score([t for text in texts for t in (text, neighbour)])[::2]):
            assert got == pytest.approx(plain_score(network, text), abs=1e-5)


def test_nearest_neighbours_with_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.standard_normal(6).round(2).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # one vector many times
    odd = [(900, None), (901, [0.0] * 6), (902, [float("nan")] + [1.0] * 5), (903, [None] + [1.0] * 5), (904, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    cosine = lambda a, b: round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12)
    for query, got in found.items():
        assert got == sorted((i for i in exact if i != query), key=lambda i: (-cosine(exact[query], exact[i]), i))[:5]
    assert sorted(found) == [0, 50, 100, 150, 200, 250, 300] and found[0] == [300, 301, 302, 303, 304]


def test_token_counts_equal_a_public_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    draw = random.Random(5)
    pieces = {c: -9.0 for c in "▁abc"} | {"".join(draw.choices("▁abc", k=1) + draw.choices("abc", k=draw.randint(1, 3))): float(-draw.randint(2, 12)) for _ in range(40)}
    exact = Tokenizer(models.Unigram([("<unk>", -12.0), *pieces.items()], 0, False))
    counter = TokenCounter(pieces | {"a": -9.0}, byte_fallback=False)
    counter.unknown = -12.0 - 10
    for _ in range(300):
        text = "".join(draw.choices("▁abcx", weights=[2, 3, 3, 3, 1], k=30))
        assert counter.count(text) == len(exact.encode(text, add_special_tokens=False).ids), text


def test_token_counts_of_odd_texts(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = spark.createDataFrame([(None,), ("",), ("a word",), ("日本語 🙂" * 3000,)], "text string")
        counts = [r.n_tokens for r in count_tokens(table, file.read()).collect()]
    assert counts[:2] == [0, 0] and 2 <= counts[2] <= 6 and counts[3] > 9000


# Made up: addresses and numbers in the formats that are looked for.
MADE_UP = "write to a.b+c@mail.example.com, 10.0.0.256 or 10.0.0.25; card 4111 1111-1111 1111, call +1 (555) 010-9999."


def test_patterns():
    assert [(k, MADE_UP[a:b]) for k, a, b in base_spans(MADE_UP)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    zeros = "0" * 5000
    assert base_spans(f"{zeros}1.2.3.4 {zeros}256.1.1.1") == [("ip", 0, 5007)]
    assert base_spans("x@y@z.w") == [("email", 2, 7)] and base_spans("é 1.2.3.4")[0] == ("ip", 2, 9)


def test_tagger_gradient_and_additions(spark):
    draw = np.random.default_rng(1)
    tagger, codes, labels = Tagger(1), draw.integers(1, 129, (12, 3)), draw.integers(0, 5, (12, 3))

    def loss():
        scores, follow = tagger.scores(codes).astype(float), tagger.weights["next"].astype(float)
        ahead, gold = scores[0], scores[0][np.arange(3), labels[0]]
        for t in range(1, 12):
            ahead = np.log(np.exp(ahead[:, :, None] + follow).sum(axis=1)) + scores[t]
            gold = gold + follow[labels[t - 1], labels[t]] + scores[t][np.arange(3), labels[t]]
        return (np.log(np.exp(ahead).sum(axis=1)) - gold).mean()

    gradient = tagger.gradients(codes, labels)
    for name in ("next", "out", "right_state", "left_letters"):
        at = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        tagger.weights[name][at] += 2e-3
        up = loss()
        tagger.weights[name][at] -= 4e-3
        assert (up - loss()) / 4e-3 == pytest.approx(gradient[name][at], rel=0.1, abs=2e-3)
        tagger.weights[name][at] += 2e-3

    plain = sentences("abcdefgh", 80, 6)
    texts = [f"{t} {draw.choice(['4111111111111111', '+1 (555) 010-9999', 'x.y@mail.example.com'])} {t}" for t in plain]
    learned = fit_tagger(texts, steps=120)
    table = spark.createDataFrame([(None,), ("",), (plain[0] * 40,), (f"{plain[1]} 4111.1111.1111.1111 {plain[2]}",), (MADE_UP,)], "text string")
    found = [r.personal_data for r in find_personal_data(table, learned).collect()]
    assert found[0] == found[1] == found[2] == []
    assert [(s.kind, s.added) for s in found[3]] == [("card", True)]
    assert sum(not s.added for s in found[4]) == 4


def test_rewritten_data_of_unseen_documents_is_found(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where("text RLIKE '[0-9]'")
    texts = [r.text for r in documents.orderBy(F.xxhash64("doc_id")).select("text").collect()]
    known, unseen = texts[:len(texts) * 6 // 10], texts[len(texts) * 6 // 10:]
    tagger, draw, cases = fit_tagger(known), np.random.default_rng(9), []
    for text in unseen:
        for kind, a, b in base_spans(text)[:1]:
            new, low = rewritten(kind, text[a:b], draw), max(a - 300, 0)
            changed, want = text[low:a] + new + text[b:b + 300], (kind, a - low, a - low + len(new))
            if not any(x < want[2] and y > want[1] for _, x, y in base_spans(changed)):
                cases.append((changed, want))
    found = [added_spans(text, spans, base_spans(text)) for (text, _), spans in zip(cases, tagged_spans(tagger, [t for t, _ in cases]))]
    right = sum(want in spans for (_, want), spans in zip(cases, found))
    assert len(cases) > 100 and right > 0.9 * len(cases) and right > 0.9 * sum(map(len, found))
    # Nothing is added to texts that nobody has changed.
    assert sum(len(added_spans(t, s, base_spans(t))) for t, s in zip(unseen, tagged_spans(tagger, unseen))) <= 2


def test_index_finds_most_neighbours_and_all_of_them_at_full_depth(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = (centres[draw.integers(0, 40, 4000)] + draw.standard_normal((4000, 16)) * 0.6).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = {}
    for query in range(0, 4000, 50):
        cosine = unit @ unit[query]
        cosine[query] = -2
        exact[query] = set(np.argsort(-cosine)[:5].tolist())

    def recall(part: float) -> float:
        rows = nearest_neighbours(table, table.where("vec_id % 50 = 0"), reranked=part).collect()
        return sum(r.vec_id in exact[r.query_id] for r in rows) / sum(map(len, exact.values()))

    assert recall(0.25) >= 0.9 and recall(1.0) == 1.0
