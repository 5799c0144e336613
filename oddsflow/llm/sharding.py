"""Splitting documents into shards of equal bytes by a histogram sort.

Documents are sorted by a hash of their text, then a hash of their id.  Boundaries
between shards are found before any document moves: each round counts, over all
partitions, the exact bytes between candidate boundaries, and then looks closer only
where a boundary still misses its aim.  The documents are exchanged once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.running_totals import running_total
from oddsflow.session import reliable_checkpoint

KEY_BITS = 62  # of a 64-bit hash, so that differences of keys cannot overflow


def hash_key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, plus one for the line end; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


@dataclass(frozen=True)
class Stretch:
    """Keys from ``low`` to ``high``: of texts, or of the documents that share the text key ``text``."""

    low: int
    high: int
    text: int | None = None

    @property
    def step(self) -> int:
        return (self.high - self.low) // PROBES + 1

    def holds(self) -> Column:
        if self.text is None:
            return F.col("text_key").between(self.low, self.high)
        return (F.col("text_key") == self.text) & F.col("row_key").between(self.low, self.high)

    def key(self) -> Column:
        return F.col("text_key" if self.text is None else "row_key")


PROBES = 256


def _histogram(keys: DataFrame, stretches: list[Stretch]) -> dict[Stretch, list]:
    """Exact bytes between the probes of each stretch: at most ``PROBES`` rows for each."""
    cells = F.array(*[
        F.when(s.holds(), F.struct(F.lit(i).alias("stretch"), F.floor((s.key() - s.low) / F.lit(s.step)).alias("cell"),
                                   s.key().alias("key"))) for i, s in enumerate(stretches)])
    rows = (keys.select("size", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
            .groupBy("c.stretch", "c.cell")
            .agg(F.sum("size").alias("size"), F.min("c.key").alias("low"), F.max("c.key").alias("high")).collect())
    return {s: sorted((r for r in rows if r["stretch"] == i), key=lambda r: r["low"]) for i, s in enumerate(stretches)}


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The first ``(text_key, row_key)`` of every shard but the first.

    A boundary is settled once the bytes before it miss their aim by at most ``tolerance`` of a
    shard.  Equal texts stay together unless that would break the tolerance.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    aims = {i: total * i / shards for i in range(1, shards)} if total else {}
    open_at = {i: (Stretch(0, 2**KEY_BITS - 1), 0) for i in aims}
    found: dict[int, tuple[int, int]] = {}
    while open_at:
        counts = _histogram(keys, list(dict.fromkeys(s for s, _ in open_at.values())))
        for i, (stretch, below) in list(open_at.items()):
            for cell in counts[stretch]:
                if below + cell["size"] >= aims[i]:
                    break
                below += cell["size"]
            at = (lambda key: (key, 0)) if stretch.text is None else (lambda key: (stretch.text, key))
            short, over = aims[i] - below, below + cell["size"] - aims[i]
            single = cell["low"] == cell["high"]
            if min(short, over) <= allowed or (single and stretch.text is not None):
                found[i] = at(cell["low"] if short <= over else cell["high"] + 1)
                del open_at[i]
            elif single:
                open_at[i] = (Stretch(0, 2**KEY_BITS - 1, cell["low"]), below)
            else:
                open_at[i] = (Stretch(cell["low"], cell["high"], stretch.text), below)
    return [found[i] for i in sorted(found)]


def shard_documents(documents: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the document's gapless place in it.

    Shards hold equal bytes, to within ``tolerance`` of a shard or half a document.  Columns of these
    names are replaced.  Null texts count as one byte; repeated rows keep their number; an empty table
    gives an empty result.  Only the keys are read to find the boundaries.
    """
    own = F.struct(*(c for c in documents.columns if c not in ("shard", "slot"))).alias("document")  # no name can clash with ours
    keyed = documents.select(own, hash_key(F.coalesce("text", F.lit(""))).alias("text_key"), hash_key(F.col("doc_id")).alias("row_key"))
    keys = reliable_checkpoint(keyed.select("text_key", "row_key", text_bytes(F.col("document.text")).alias("size")))
    shard = F.lit(0)
    for text_key, row_key in find_splitters(keys, shards, tolerance):
        after = (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("row_key") >= row_key))
        shard = shard + after.cast("int")
    placed = running_total(keyed.withColumn("shard", shard), F.col("shard"), [F.col("text_key"), F.col("row_key")], F.lit(1), "slot")
    return placed.select("document.*", "shard", "slot")
