"""The document operators against brute force, on small made-up texts with nulls, repeats and ties."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from oddsflow.llm.decontamination import find_contamination
from oddsflow.llm.mixing import block_quotas, mix_sources, mixed_documents
from oddsflow.llm.near_duplicates import near_duplicate_groups
from oddsflow.llm.sharding import shard_documents, text_bytes

DDL = "doc_id bigint, text string, source string, size string, component string"


def made_up_documents() -> list[tuple]:
    """Random word salad with near-copies of every degree, shared passages and odd rows."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(draw.choices(words, k=40))
    texts: list[str | None] = []
    for base in range(12):
        own = draw.choices(words, k=draw.choice([3, 5, 8, 40, 150]))
        for copy in range(draw.choice([1, 2, 6])):
            changed = [draw.choice(words) if copy and draw.random() < 0.012 * copy else w for w in own]
            texts.append(" ".join(changed) + (f"\n{passage}" if base % 3 == 0 else ""))
    texts += [None, "", " \t\n", "same", "SAME", "ünï   code", "a" * 5000]
    return [(i, t, [None, "b", "a"][i % 3], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DDL)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(rows, documents):
    sets = {r[0]: shingles(r[1]) for r in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}
    assert len({root(i) for i in sets}) < len(sets) - 5


def test_near_duplicates_with_odd_ids(spark):
    rows = [(None, "one two three four five six"), (3, "one two three four five six"), (3, "one two three four five six"), (9, "One two three four five six")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (3, 3), (9, 3)]


def test_contamination_equals_brute_force(spark, rows, documents):
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    # Made up: items cut from the documents, one shorter than a window, and items without words.
    items = [(i, " ".join(tokens(r[1])[3:3 + n])) for i, (r, n) in enumerate(zip(rows[::4], itertools.cycle([30, 13, 4])))]
    items += [(90, None), (91, "..."), (None, " ".join(tokens(rows[1][1])[:20]))]
    windows = {}
    for item, text in items:
        words = tokens(text)
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    for block in (10_000, 100):
        found = {r.doc_id: r for r in find_contamination(documents, spark.createDataFrame(items, "item_id int, text string"), block_chars=block).collect()}
        for doc_id, text, *_ in rows:
            words, hit, seen = tokens(text), set(), set()
            for window, holders in windows.items():
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        seen |= {str(h) for h in holders if h is not None}
            got = found[doc_id]
            assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(seen))
            assert got.contaminated == (0 < len(hit) and 20 * len(hit) >= len(words))


def test_mix_meets_its_targets(documents):
    mixed = mix_sources(documents, block=4).collect()
    again = mix_sources(documents.repartition(3), block=4).collect()
    assert sorted((r.doc_id, r.taken) for r in mixed) == sorted((r.doc_id, r.taken) for r in again)
    by_source = {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        total = by_source.setdefault(r.source, [r.source_size, r.target, 0, 0])
        total[2] += r.size
        total[3] += r.taken
    assert set(by_source) == {"a", "b", None}
    for size, target, words, taken in by_source.values():
        assert size == words and target <= 3 * size and abs(taken - target) <= 4
    assert abs(sum(x[1] for x in by_source.values()) - sum(x[0] for x in by_source.values())) < 1e-6
    assert mixed_documents(documents, block=4).columns == documents.columns


def test_every_shard_of_the_mix_gets_its_quota(documents):
    sizes = mix_sources(documents, block=4).select("source", "source_size", "target").distinct()
    quotas = {(r.source, r.shard): r.quota for r in block_quotas(sizes, 4, 3).collect()}
    got = {}
    for r in mix_sources(documents, block=4, shards=3).collect():
        assert sum(r.shard_words) == r.taken and min(r.shard_words) >= 0
        for shard, words in enumerate(r.shard_words, 1):
            got[r.source, shard] = got.get((r.source, shard), 0) + words
    # The last shard ends where a source would be taken more than three times.
    full = {r.source: 3 * r.source_size for r in sizes.collect()}
    for (source, shard), quota in quotas.items():
        before = sum(quotas[source, s] for s in range(1, shard))
        assert got[source, shard] == min((before + quota) * 4, full[source]) - min(before * 4, full[source])

    # Highest quotients, one block at a time, give the same quotas.
    rows = sorted(sizes.collect(), key=lambda r: (r.source is None, r.source or ""))
    seats, held = round(sum(r.target for r in rows) / 4), [0] * len(rows)
    for _ in range(seats):
        best = max(range(len(rows)), key=lambda i: (rows[i].target / (2 * held[i] + 1), -i))
        held[best] += 1
    assert held == [sum(quotas[r.source, s] for s in (1, 2, 3)) for r in rows]


def test_shards_hold_equal_bytes(documents):
    sized = documents.select("doc_id", "text", text_bytes(F.col("text")).alias("bytes"))
    rows = shard_documents(sized, shards=4).collect()
    sums = [sum(r.bytes for r in rows if r.shard == s) for s in range(4)]
    largest = max(r.bytes for r in rows)
    assert max(sums) - min(sums) <= largest + 0.02 * sum(sums)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_one_text_that_fills_the_table_is_split(spark):
    rows = shard_documents(spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text")), 8).collect()
    counts = [sum(r.shard == s for r in rows) for s in range(8)]
    assert max(counts) - min(counts) <= 4


def test_pipeline_stages_keep_the_users_columns_and_odd_rows(spark, rows, tmp_path):
    import corpus_pipeline

    own = ["items", "spans", "n_words", "text_key", "row_key", "size", "taken", "document", "contaminated"]
    table = spark.createDataFrame([(i, t, "en", s) for i, t, s, *_ in rows], "doc_id bigint, text string, lang string, source string")
    table = table.select("*", *(F.lit(name).alias(name) for name in own))
    spark.createDataFrame([(1, rows[0][1])], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, table, str(tmp_path))
        assert [c for c in left.columns if c not in ("shard", "slot")] == table.columns, name
        kept = left.collect()
        assert all(r[c] == c for r in kept for c in own), name
        ids = {r.doc_id for r in kept}
        texts = {i: t for i, t, *_ in rows}
        if name == "language":
            assert ids == {i for i, t in texts.items() if t and any(c.isalpha() for c in t)}
        elif name == "near duplicates":
            assert {r[0] for r in rows if not shingles(r[1])} <= ids and len(ids) < len(rows)
        elif name == "benchmark decontamination":
            assert 0 not in ids and {i for i, t in texts.items() if not t} <= ids
        elif name == "shards":
            assert len(kept) == len(rows)
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert find_contamination(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert mix_sources(none).count() == 0
    assert shard_documents(none).count() == 0


