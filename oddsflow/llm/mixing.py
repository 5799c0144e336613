r"""Mixing sources to target weights by apportioning equal blocks of words.

Each source's documents form one long stream of words in a seeded order, cut into
blocks of equal size.  The mix has as many blocks as all sources together; Sainte-Laguë
apportionment gives blocks to sources one by one, always to the highest quotient
``target / (2 * blocks so far + 1)``, so any stretch of the sequence is close to the
target shares and each output shard gets its own whole-number quota.  Each shard then draws its
quota of blocks from the source's seeded stream, where the shard before it stopped; the stream
starts again when it ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsflow.llm.running_totals import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words of all
    sources.  No target exceeds ``max_repeats`` times its source's size; what lies above is shared
    again by weight.  The fixed point is found at once: sources are sorted by the level at which they
    fill up, and the common level is where the words run out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
               .withColumn("_cap", F.col("source_size").cast("double") * max_repeats)
               .withColumn("_fills", F.col("_cap") / F.col("_weight")))
    everything = Window.partitionBy()
    before = Window.orderBy("_fills", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / weight_left)
    # The first source that does not fill up sets the level for itself and all after it.
    first = F.min(F.when(F.col("_fills") > F.col("_level"), F.struct("_fills", "_level"))).over(everything)
    target = F.least("_cap", F.coalesce(first["_level"], F.max("_fills").over(everything)) * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, block: int, shards: int) -> DataFrame:
    """Whole blocks per source and shard, ``(source, shard, quota)``, by Sainte-Laguë.

    The sequence of blocks is cut into ``shards`` equal stretches; a shard's quota is what a source has
    at the end of its stretch less what it had before.  Rounding the exact shares settles all but a few
    blocks; those go to the highest quotients.  The candidates stay in proportion to the sources.
    """
    all_sources, one_shard = Window.partitionBy(), Window.partitionBy("shard")
    shares = (targets
              .withColumn("_total", F.sum("target").over(all_sources))
              .withColumn("_sources", F.count(F.lit(1)).over(all_sources))
              .where(F.col("_total") > 0)
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
              .withColumn("_seats", F.floor(F.round(F.col("_total") / block) * F.col("shard") / shards))
              .withColumn("_share", F.col("target") / F.col("_total"))
              .withColumn("_near", F.floor(F.col("_seats") * F.col("_share") + 0.5)))
    # Each source's rounding is off by at most its part of all roundings together, and one.
    gap = F.abs(F.col("_seats") - F.sum("_near").over(one_shard))
    reach = F.ceil(F.col("_share") * (gap + F.col("_sources"))) + 1
    sure = (shares.withColumn("_reach", reach)
            .withColumn("_sure", F.greatest(F.col("_near") - F.col("_reach"), F.lit(0)))
            .withColumn("_open", F.col("_seats") - F.sum("_sure").over(one_shard)))
    seat = F.explode(F.sequence(F.col("_sure") + 1, F.col("_near") + F.col("_reach")))
    by_quotient = one_shard.orderBy((F.col("target") / (2 * F.col("_seat") - 1)).desc(), F.col("source").asc_nulls_last())
    held = (sure.withColumn("_seat", seat).withColumn("_place", F.row_number().over(by_quotient))
            .groupBy("source", "shard", "_sure")
            .agg(F.sum((F.col("_place") <= F.col("_open")).cast("bigint")).alias("_won"))
            .withColumn("_held", F.col("_sure") + F.col("_won")))
    earlier = F.lag("_held", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return held.select("source", "shard", (F.col("_held") - earlier).alias("quota"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
                block: int = 64, shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``size, source_size, target, taken, shard_words`` to each document: how many of its words the mix takes.

    ``shard_words`` holds the words that go to each shard, ``taken`` their sum.  Both count
    repeats: a source above its own size is gone through again from the start.  A source's taken words differ from its target by less than a block, and no document is taken more
    than ``max_repeats`` times.  The same rows and seed give the same mix.

    Columns of these names are replaced.  A null source is a source of its own; null and empty texts
    have size 0 and nothing is taken of them; an empty table gives an empty result.
    """
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source")))
    sized = documents.withColumn("size", word_count(F.col("text"))).withColumn("_key", key)
    sources = sized.groupBy("_key", "source").agg(F.sum("size").alias("source_size")).drop("_key")
    targets = source_targets(sources, weights, max_repeats)
    so_far = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    quotas = (block_quotas(targets, block, shards).withColumn("_blocks", so_far).groupBy(F.col("source").alias("_source"))
              .agg(F.array_sort(F.collect_list("_blocks")).alias("_blocks")))
    words = F.transform("_blocks", lambda blocks: F.least(blocks * block, F.col("source_size") * max_repeats))
    plan = (targets.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_key", key)
            .select("_key", "source_size", "target", F.coalesce(words, F.array().cast("array<bigint>")).alias("_stops")))
    placed = running_total(sized, F.col("_key"), [F.col("doc_id"), F.col("size")], F.col("size"), "_passed", seed)

    def taken_before(stop: Column) -> Column:
        """The document's words among the first ``stop`` words of its source's stream."""
        last_round = F.least(F.greatest(stop % F.col("source_size") - F.col("_passed"), F.lit(0)), F.col("size"))
        whole_rounds = F.floor(stop / F.col("source_size")) * F.col("size")
        return F.when(F.col("source_size") > 0, whole_rounds + last_round).otherwise(0).cast("bigint")

    own = [c for c in placed.columns if c not in ("source_size", "target", "taken", "shard_words")]
    per_shard = F.transform("_stops", lambda stop, shard: taken_before(stop) - taken_before(
        F.coalesce(F.get("_stops", shard - 1), F.lit(0))))
    return (placed.select(own).join(plan, "_key")
            .withColumn("taken", taken_before(F.coalesce(F.array_max("_stops"), F.lit(0))))
            .withColumn("shard_words", per_shard)
            .drop("_key", "_stops", "_passed"))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as many times as it is taken, to the nearest whole document."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    names = documents.columns
    numbered = documents.select([F.col(c).alias(f"_{i}") for i, c in enumerate(names)]
                                + [F.col(c) for c in ("doc_id", "source", "text")])
    return (mix_sources(numbered, **settings)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select([F.col(f"_{i}").alias(c) for i, c in enumerate(names)]))
