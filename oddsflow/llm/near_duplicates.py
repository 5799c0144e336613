r"""Documents that share most of their word shingles, by an exact set-similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  All shingles are put in one order, rare ones first, by how often their
hash cell occurs in the whole corpus.  Sets that link must agree on part of their
first shingles, their prefix, so only prefixes are indexed: rare shingles one by one,
frequent ones in pairs, since a frequent shingle alone is shared by too many.  A
prefix is extended by as many shingles as the pairs need to stay exact:

* a document can lack at most ``size - ceil(threshold * size)`` of its shingles in a
  partner, so a prefix whose entries cannot all be broken by that many losses keeps one;
* frequent shingles are dealt into classes and paired within a class.  Losing one costs
  a class at most all its pairs once only one shingle is left, so each class adds one
  shingle to the prefix.  The number of classes follows the set's size, up to powers of
  two that partners, being of similar size, have in common.

Sets found under the same entry gather around the smallest of them.  Coarse histograms of
their shingles first rule out members that differ too much from all others: two sets differ
by at least as much as their histograms do.  The full sets of the rest are then compared, but
never both ways and not among those that already belong together, so a group of many
near-copies costs about one comparison per copy.  A group too large for one task is compared
in blocks.  Only links leave the tasks, and no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.llm.text_bytes import mix, shingle_sets, slices, utf8
from oddsflow.operators.components import connected_components
from oddsflow.session import reliable_checkpoint

CELL_BITS = 19  # cells of the frequency table: its size is fixed, 4 bytes a cell
CUTS = 64  # pieces in which partial tables are added up
BLOCK_SHINGLES = 2_000_000  # of one block of sets, 8 bytes each
PAIRED_FROM = 16  # shingles from which frequent ones are paired

# Bytes as words see them: A-Z lower-cased, white space (9 to 13 and 32) between words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[9, 10, 11, 12, 13, 32]] = 0
LETTERS_WITH_NUL = LETTERS.astype(np.uint16)
LETTERS_WITH_NUL[0] = 256  # the NUL character is a letter like any other


def _each(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for a, b in slices(offsets):
            sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], LETTERS_WITH_NUL, k)
            for i, found in enumerate(sets, a):
                yield batch, i, found


PROFILE = ["doc_id", "n_shingles", "set_id", "cut", "counts"]


def set_id(found: np.ndarray) -> int:
    return int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).view(np.int64))


def histogram(found: np.ndarray) -> bytes:
    """Shingles per hash class, with a quarter to an eighth as many classes (a power of two) as shingles."""
    classes = 1 << max(len(found).bit_length() - 3, 0)
    counts = np.bincount((found & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 65535).astype(np.uint16).tobytes()


def _profiles(k: int):
    """Per document its set's size and fingerprint, then the partition's counts per hash cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        ids, sizes, prints, coarse = [], [], [], []

        def flush():
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                pa.nulls(len(ids), pa.int32()), pa.array(coarse, pa.binary())], PROFILE)

        for batch, i, found in _each(batches, k):
            ids.append(batch.column("doc_id")[i].as_py())
            sizes.append(len(found))
            prints.append(set_id(found) if len(found) else None)
            coarse.append(histogram(found))
            np.add.at(counts, (found >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
            if len(ids) >= 10_000:
                yield flush()
                ids, sizes, prints, coarse = [], [], [], []
        if ids:
            yield flush()
        if counts.any():
            nothing = pa.nulls(CUTS, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [nothing, nothing, nothing, pa.array(range(CUTS), pa.int32()),
                 pa.array([c.tobytes() for c in np.split(counts, CUTS)], pa.binary())],
                PROFILE)
    return run


def _add_counts(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group.column("counts").to_pylist())
    return pa.table({"cut": group.column("cut")[:1], "counts": pa.array([np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()], pa.binary())})


def shingle_order(profiles: DataFrame) -> tuple[np.ndarray, int]:
    """``(rank of each hash cell by its count, first rank of the frequent ones)``.

    The counts cover every document.  They are added up in two steps of bounded groups, and what
    reaches the driver has a fixed size of ``4 << CELL_BITS`` bytes.
    """
    parts = profiles.where("cut IS NOT NULL").select("cut", "counts", (F.spark_partition_id() % 256).alias("part"))
    schema = "cut int, counts binary"
    some = parts.groupBy("cut", "part").applyInArrow(_add_counts, schema)
    rows = some.groupBy("cut").applyInArrow(_add_counts, schema).collect()
    counts = np.zeros((CUTS, (1 << CELL_BITS) // CUTS), np.int64)
    for row in rows:
        counts[row["cut"]] = np.frombuffer(row["counts"], np.int32)
    counts = counts.ravel()
    ranks = np.empty(len(counts), np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint32)
    usual = counts.mean()
    return ranks, int((counts <= usual + 6 * math.sqrt(usual) + 8).sum())


def entries(found: np.ndarray, ranks: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """The index entries of one set: its rare prefix shingles, and pairs of frequent ones by class."""
    n = len(found)
    losses = n - -(-percent * n // 100)
    low = np.uint64(64 - CELL_BITS)
    order = np.sort((ranks[(found >> low).astype(np.int64)].astype(np.uint64) << low) | (found & ((np.uint64(1) << low) - np.uint64(1))))
    rare = int(np.searchsorted(order, np.uint64(frequent) << low)) if frequent < len(ranks) else n
    if rare > losses:
        return order[:losses + 1]
    out = [order[:rare]]
    for level in {int(math.log2(n * percent / 100)) if n * percent >= 100 else 0, int(math.log2(n)), int(math.log2(n * 100 / percent))}:
        if 1 << level < PAIRED_FROM:
            out.append(order[:losses + 1])
            continue
        classes = (1 << level) // 4
        rest = order[rare:]
        dealt = (mix(rest) % np.uint64(classes)).astype(np.int64)
        # A shingle adds to what must be lost unless it is the first of its class.
        first = np.zeros(len(rest), bool)
        first[np.unique(dealt, return_index=True)[1]] = True
        need = np.searchsorted(rare + np.cumsum(~first), losses + 1) + 1
        rest, dealt = rest[:need], dealt[:need]
        by_class = np.lexsort((rest, dealt))
        rest, dealt = rest[by_class], dealt[by_class]
        for gap in range(1, int(np.bincount(dealt).max())):
            same = dealt[gap:] == dealt[:-gap]
            out.append(mix(rest[:-gap][same] * np.uint64(3) + mix(rest[gap:][same]) + np.uint64(level)))
    return np.unique(np.concatenate(out))


def _index(k: int, ranks, frequent: int, percent: int):
    """The entries of every set, ``(entry, set_id)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        ids, lists, held = [], [], 0

        def flush():
            owners = np.repeat(np.array(ids, np.int64), [len(x) for x in lists])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists).view(np.int64)), pa.array(owners)], ["entry", "set_id"])

        for _, _, found in _each(batches, k):
            if len(found):
                ids.append(set_id(found))
                lists.append(entries(found, table, frequent, percent))
                held += len(lists[-1])
                if held > 200_000:
                    yield flush()
                    ids, lists, held = [], [], 0
        if ids:
            yield flush()
    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for a, b in slices(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], LETTERS_WITH_NUL, k)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id")[a:b], pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))],
                    ["set_id", "shingles"])
    return run


def alike(histograms: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of some sets could link with another, by their histograms and sizes."""
    rows = [np.frombuffer(h, np.uint16).astype(np.int32) for h in histograms]
    classes = np.array([len(r) for r in rows])
    out = np.zeros(len(rows), bool)
    most = (100 - percent) / (100 + percent) + 1e-9  # of both sizes, that the sets may differ in
    for width in np.unique(classes):
        # Sizes of partners are close, so a partner has as many classes or half as many.
        wide = np.flatnonzero(classes == width)
        for other in {width, width // 2} - {0}:
            own = np.array([rows[i].reshape(-1, other).sum(axis=0) for i in wide])
            partners = wide if other == width else np.flatnonzero(classes == other)
            table = own if other == width else np.array([rows[i] for i in partners]).reshape(-1, other)
            for i, row in zip(wide, own):
                near = np.abs(table - row).sum(axis=1) <= most * (sizes[partners] + sizes[i])
                near &= partners != i
                out[partners[near]] = True
                out[i] |= near.any()
    return out


def _plausible(percent: int):
    def keep(group: pa.Table) -> pa.Table:
        possible = alike(group.column("histogram").to_pylist(), group.column("n_shingles").to_numpy(), percent)
        return group.select(["hub", "set_id"]).filter(pa.array(possible))
    return keep


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets belonging together, as pairs of places in the list.

    A set is skipped once it belongs with the first one: its links to others show when those are compared.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    posted = owners[np.argsort(number, kind="stable")]
    ends = np.cumsum(np.bincount(number, minlength=len(shingles)))
    counts = np.diff(ends, prepend=0)
    own = np.cumsum(sizes) - sizes
    out = []
    for i in range(len(sets)):
        if i and root(i) == root(0):
            continue
        mine = number[own[i]:own[i] + sizes[i]]
        many = counts[mine]
        at = np.repeat(ends[mine] - np.cumsum(many), many) + np.arange(many.sum())
        shared = np.bincount(posted[at], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)).tolist():
            if root(i) != root(j):
                parent[root(j)] = root(i)
                out.append((i, j))
    return out


def _links(percent: int):
    def link(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_pylist()
        lists = group.column("shingles").combine_chunks()
        ends = np.asarray(lists.offsets)
        flat = np.asarray(lists.values)
        pairs = linked([flat[a:b] for a, b in zip(ends, ends[1:])], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})
    return link


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each hub into groups ``(hub, i, j)`` in which every two of them meet.

    Nearly all hubs have one group; a block holds about ``BLOCK_SHINGLES``.
    """
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "hub").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "own", "other"))


def near_duplicate_groups(documents: DataFrame, percent: int = 80, k: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``(doc_id, text)``.

    Documents link when ``100 * shared >= percent * union`` over their distinct ``k``-word shingles;
    fewer words make one shingle.  ``component_id`` is the smallest id reachable by links.  Null and
    empty texts have no shingles and link with nothing.  Rows that repeat an id are one document to
    the links; a null id links with nothing and its ``component_id`` is null.  An empty table gives an
    empty result.  Sets and shingles are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    profiles = reliable_checkpoint(texts.mapInArrow(
        _profiles(k), "doc_id long, n_shingles long, set_id long, cut int, counts binary"))
    ranks, frequent = shingle_order(profiles)
    rows = profiles.where("cut IS NULL").select("doc_id", "n_shingles", "set_id", F.col("counts").alias("histogram"))
    owners = reliable_checkpoint(
        rows.where("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("histogram").alias("histogram")))

    # An entry's sets come sorted, so its smallest one is at hand without holding the others.  A group
    # of near-copies shares many entries, which spreads it over as many tasks.
    index = texts.select("text").mapInArrow(
        _index(k, spark.sparkContext.broadcast(ranks), frequent, percent), "entry long, set_id long")
    smallest = F.first("set_id").over(Window.partitionBy("entry").orderBy("set_id"))
    met = reliable_checkpoint(index.withColumn("hub", smallest).where(F.col("set_id") != F.col("hub"))
                              .select("hub", "set_id").distinct())
    members = (met.unionByName(met.select("hub", F.col("hub").alias("set_id")).distinct())
               .join(owners.select("set_id", "n_shingles", "histogram"), "set_id"))
    possible = reliable_checkpoint(
        _in_blocks(members).groupBy("hub", "i", "j").applyInArrow(_plausible(percent), "hub long, set_id long").distinct())

    wanted = owners.join(possible.select("set_id").distinct(), "set_id").select("set_id", "doc_id", "n_shingles")
    sets = (texts.join(wanted.select("set_id", "doc_id"), "doc_id").select("set_id", "text")
            .mapInArrow(_sets(k), "set_id long, shingles array<long>").dropDuplicates(["set_id"]))
    compared = _in_blocks(possible.join(wanted.select("set_id", "n_shingles"), "set_id")).join(sets, "set_id")
    links = reliable_checkpoint(compared.groupBy("hub", "i", "j").applyInArrow(_links(percent), "a long, b long"))

    # Documents with the same set follow their set's smallest id.
    components = connected_components(links, "a", "b").select(F.col("id").alias("set_id"), F.col("component").alias("_set"))
    named = (owners.select("set_id", F.col("doc_id").alias("first")).join(components, "set_id", "left")
             .withColumn("_set", F.coalesce("_set", "set_id")))
    smallest_id = named.groupBy("_set").agg(F.min("first").alias("component_id"))
    return (rows.join(named.join(smallest_id, "_set").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
