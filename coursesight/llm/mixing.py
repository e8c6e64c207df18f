"""Mixing the sources of a corpus to target weights, dealt out over output shards.

Each source takes as many words as its weight gives it: all of its documents a
whole number of times, then a random part of them once more.  Its documents lie
in blocks in a random order.  A splitting tree halves the shards again and
again and draws from a multivariate hypergeometric distribution how many of each
source's blocks go to either half, so every shard gets whole blocks, none twice,
in the proportions of a random deal.  Shards take their blocks in a random
order, and documents get a random place within their shard.
"""

from __future__ import annotations

from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursesight.llm.batches import small_table
from coursesight.session import checkpoint_root

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCUMENTS = 200
SHARD_WORDS = 2_000_000
_SMALL = 500_000  # blocks, of 24 bytes each, that are sent to all tasks

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """How many runs of characters other than ASCII white space a text has; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: str, n: str) -> Column:
    """The first ``n`` words of a text, joined by single spaces."""
    return F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), F.lit(1), F.col(n).cast("int")), " ")


def targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Shares of the sum of the sizes by weight, none above ``max_repeats`` times its
    size; what is above goes to the others by weight."""
    given, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    rest = float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or open_:
            given[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        rest -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return given


def split_blocks(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """For each shard, how many blocks of each source it gets."""
    draw = np.random.default_rng(seed)

    def split(left: np.ndarray, n: int) -> list[list[int]]:
        if n == 1:
            return [left.tolist()]
        half = n // 2
        part = draw.multivariate_hypergeometric(left, int(left.sum()) * half // n, method="marginals")
        return split(part, half) + split(left - part, n - half)

    return split(np.array(blocks, np.int64), shards)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                shard_words: int = SHARD_WORDS, seed: int = 7, source: str = "source", text: str = "text") -> DataFrame:
    """Documents as often as the mix takes them, with their place in it.

    Sources sorted by code point, null last, get the given weights in turn and share
    the words of the corpus.  Returns the columns of ``documents`` as a struct ``row``,
    its ``size`` in words, ``source_size`` and ``target`` of its source, the words ``taken``
    in all, and for each ``copy`` (from 0) its ``words``, ``shard`` and ``place``, by which
    shards are to be sorted.  A document that is not taken has one row with 0 words
    and no shard; the last document that a source takes may be taken up to a word.

    Null and empty texts have size 0 and are never taken; repeated rows are
    taken alike, and share what is left for them if they are the last; an empty table
    gives no rows.  The table of sources, a row for each, is read to the driver.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    everything = [F.col(f"`{c}`") for c in documents.columns]
    sized = documents.select(F.struct(*everything).alias("row"), F.col(f"`{source}`").cast("string").alias("source"),
                             n_words(f"`{text}`").alias("size"),
                             F.shiftrightunsigned(F.xxhash64(F.lit(seed), *everything), 1).alias("at"))
    slim = sized.select("source", "size", "at").checkpoint()
    found = sorted(slim.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                   key=lambda s: (s.source is None, s.source or ""))
    goals = targets([s.size for s in found], list(islice(cycle(weights), len(found))), max_repeats)
    rounds = [min(int(goal // s.size), max_repeats) if s.size else 0 for goal, s in zip(goals, found)]
    plan = small_table(
        spark,
        [(i, s.source, s.size, goal, r, round(goal) - r * s.size, -(-s.n // BLOCK_DOCUMENTS))
         for i, (s, goal, r) in enumerate(zip(found, goals, rounds))],
        "id int, source string, source_size long, target double, rounds int, rest long, blocks long")

    # Documents lie in the order of their hash; a source's blocks are equal ranges of it.
    block = F.shiftright(F.shiftright("at", 32) * F.col("blocks"), 31)
    placed = slim.join(F.broadcast(plan), slim.source.eqNullSafe(plan.source)).where("rest > 0").select("id", "rest", "size", "at", block.alias("block"))

    def last(rows: DataFrame, by: str) -> DataFrame:
        """Of each source, the group of rows that reaches the rest, and the words before and in it."""
        order = Window.partitionBy("id").orderBy(by)
        return (rows.groupBy("id", "rest", by).agg(F.sum("size").alias("held"))
                .withColumn("before", F.sum("held").over(order) - F.col("held"))
                .where("before < rest and rest <= before + held"))

    edge = last(placed, "block").select("id", "block", "before")
    inner = (placed.join(edge, ["id", "block"]).select("id", "block", "at", "size", (F.col("rest") - F.col("before")).alias("rest")))
    ends = {e.id: e for e in last(inner, "at").join(edge.select("id", "block"), "id").collect()}
    parts = small_table(spark, [(i, e["at"], (e.rest - e.before) / e.held) for i, e in ends.items()],
                        "id int, end_at long, part double")
    plan_rows = F.broadcast(plan.join(parts, "id", "left"))  # a row for each source, from the driver

    taken_blocks = [r * -(-s.n // BLOCK_DOCUMENTS) + (ends[i].block + 1 if i in ends else 0)
                    for i, (s, r) in enumerate(zip(found, rounds))]
    shards = max(1, min(-(-sum(s.size for s in found) // shard_words), sum(taken_blocks)))
    quotas, before = [], [0] * len(found)
    for shard, counts in enumerate(split_blocks(taken_blocks, shards, seed) if found else []):
        for i, n in enumerate(counts):
            if n:
                quotas.append((i, shard, before[i], before[i] + n - 1))
                before[i] += n
    draws = (small_table(spark, quotas, "id int, shard int, first long, last long")
             .select("id", "shard", F.explode(F.sequence("first", "last")).alias("position")))
    order = Window.partitionBy("id").orderBy(F.xxhash64(F.lit(seed), "id", "drawn"), "drawn")
    dealt = (small_table(spark, [(i, n, -(-s.n // BLOCK_DOCUMENTS)) for i, (n, s) in enumerate(zip(taken_blocks, found)) if n],
                         "id int, n long, blocks long")
             .select("id", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("drawn"))
             .withColumn("position", F.row_number().over(order).cast("long") - 1).join(draws, ["id", "position"])
             .select(F.col("id").alias("of"), F.expr("cast(drawn div blocks as int)").alias("turn"), (F.col("drawn") % F.col("blocks")).alias("block"), "shard"))

    if sum(taken_blocks) <= _SMALL:
        dealt = F.broadcast(dealt)

    more = (F.when(F.col("at") < F.col("end_at"), F.col("size"))
            .when(F.col("at") == F.col("end_at"), F.floor(F.col("size") * F.col("part") + 1e-9)).otherwise(0).cast("long"))
    copies = F.filter(F.concat(F.array_repeat("size", F.col("rounds")), F.array("more")), lambda words: words > 0)
    mixed = (sized.join(plan_rows, sized.source.eqNullSafe(plan_rows.source)).withColumn("more", more)
             .select("row", "size", "source_size", "target", (F.col("size") * F.col("rounds") + F.col("more")).alias("taken"),
                     "id", "at", block.alias("own"), F.posexplode_outer(copies).alias("copy", "words")))
    return (mixed.join(dealt, (F.col("id") == F.col("of")) & (F.col("copy") == F.col("turn")) & (F.col("own") == F.col("block")), "left")
            .select("row", "size", "source_size", "target", "taken", F.coalesce("copy", F.lit(0)).alias("copy"),
                    F.coalesce("words", F.lit(0)).alias("words"), F.when(F.col("words") > 0, F.col("shard")).alias("shard"),
                    F.xxhash64(F.lit(seed), "at", "copy").alias("place")))
