"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest ``NEAREST`` of 64 reference points, the
pivots.  Vectors that point the same way have most of them in common, so only
vectors that share ``SHARED`` pivots are compared.  The inverted lists are keyed
by sets of that many pivots: two vectors share that many exactly if they meet in
a list.  A pair that meets in several lists counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.llm.batches import tidy, with_end
from coursesight.llm.components import connected_components
from coursesight.llm.vectors import matrix, unit, usable
from coursesight.session import checkpoint_root

PIVOTS, NEAREST, SHARED = 64, 7, 4
_TOGETHER = 1000  # vectors of one list that are compared at once
_SETS = np.array(list(combinations(range(NEAREST), SHARED)))


def nearest_pivots(rows: np.ndarray, seed: int = 3) -> np.ndarray:
    """The nearest pivots of unit vectors, in ascending order of pivot number."""
    pivots = unit(np.random.default_rng(seed).normal(size=(PIVOTS, rows.shape[1])))
    return np.sort(np.argpartition(-(rows @ pivots.T), NEAREST - 1, axis=1)[:, :NEAREST], axis=1)


def _list_keys(near: np.ndarray) -> np.ndarray:
    """For each vector, its sets of shared pivots as bit masks."""
    return np.bitwise_or.reduce(np.uint64(1) << near[:, _SETS].astype(np.uint64), axis=2)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the symmetric matrix ``linked`` connects."""
    links, left = [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        if not left[first]:
            continue
        left[first], reached = False, [first]
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            links += [(at, x) for x in new]
            reached += new.tolist()
    return links


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, vec_id: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (the smallest
    ``vec_id`` that links reach, itself included) and ``kept`` (whether that is its own).

    Vectors with equal labels are linked if their cosine is at least ``min_cosine``.
    Null labels, and vectors that are null, empty, zero or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths.  Equal
    vectors are compared once for all; repeated rows count as vectors of their own;
    a null ``vec_id`` stays null and takes part like any other; an empty table gives
    no rows.  Of links with a cosine of exactly 0.98, the index finds about 998 in
    1,000, and more of closer ones.
    """
    checkpoint_root(vectors.sparkSession)
    every = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                           F.when(usable(vector), F.col(f"`{vector}`")).alias("vector"))
    # Equal vectors of a label are one point, named by a hash.
    named = every.withColumn("point", F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    points = (named.where("point is not null").groupBy("point")
              .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("label").alias("label"), F.first("vector").alias("vector"))
              .withColumn("group", F.xxhash64("label", F.size("vector"))).drop("label").checkpoint())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes):  # one, as a rule
                part = batch.filter(pa.array(sizes == size))
                near = nearest_pivots(unit(matrix(part.column(2))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.bitwise_or.reduce(np.uint64(1) << near.astype(np.uint64), axis=1).view(np.int64)),
                     pa.array(list(_list_keys(near).view(np.int64)))], ["point", "group", "near", "lists"])

    listed = (points.select("point", "group", "vector").mapInArrow(tidy(describe), "point bigint, group bigint, near bigint, lists array<bigint>")
              .select("point", "near", "group", F.explode("lists").alias("list")).checkpoint())
    met = listed.groupBy("group", "list").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _TOGETHER).cast("int")
    own = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    # A long list is put into blocks, and each pair of blocks is compared on its own.
    pairs = (listed.join(met, ["group", "list"]).withColumn("blocks", blocks).withColumn("own", own)
             .select("point", "near", "group", "list", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
             .select("point", "near", "list", "own", F.xxhash64("group", "list", F.least("own", "with"), F.greatest("own", "with")).alias("task"),
                     (F.col("own") != F.col("with")).alias("mixed")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in with_end(batches):
            if batch is not None:
                kept = pa.Table.from_batches([*(kept.to_batches() if kept else []), batch]).combine_chunks()
            if not kept:
                continue
            tasks = kept["task"].to_numpy()
            starts = np.append(np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1])), len(tasks))
            whole = len(starts) - (1 if batch is None else 2)  # the last group may go on
            points, near, lists, own, mixed, copies = (kept[c].to_numpy() for c in ("point", "near", "list", "own", "mixed", "copies"))
            vectors, found, links = kept["vector"].combine_chunks(), [], []
            for a, b in zip(starts[:whole], starts[1:whole + 1]):
                if b - a < 2:
                    continue
                rows = unit(matrix(vectors.slice(a, b - a)))
                common = near[a:b, None] & near[None, a:b]
                upto = (1 << int(lists[a]).bit_length() & (1 << 64) - 1) - 1 if lists[a] > 0 else (1 << 64) - 1
                first = common.view(np.uint64) & np.uint64(upto) == lists[a:b].view(np.uint64)
                linked = (rows @ rows.T >= min_cosine) & first
                if mixed[a]:
                    linked &= own[a:b, None] != own[None, a:b]
                np.fill_diagonal(linked, False)
                counts = linked @ copies[a:b]
                at = np.flatnonzero(counts)
                found.append((points[a + at], points[a + at], counts[at]))
                if len(at):
                    links += [(points[a + x], points[a + y], 0) for x, y in _spanning(linked)]
            columns = [np.concatenate([np.asarray(c, np.int64) for c in x]) for x in zip(*found, tuple(np.array(links, np.int64).reshape(-1, 3).T))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])
            kept = kept.slice(starts[whole])

    compared = (pairs.join(points.select("point", "copies", "vector"), "point").repartition("task").sortWithinPartitions("task")
                .mapInArrow(tidy(verify), "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint())
    roots = connected_components(compared.where("a <> b").select("a", "b"))
    counted = (points.select("point", "copies", "least")
               .join(compared.where("a = b").select(F.col("a").alias("point"), "n"), "point", "left")
               .join(roots, F.col("point") == F.col("node"), "left")
               .select("point", "least", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "point").alias("root")))
    least = counted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (named.select("vec_id", "point").join(counted.join(least, "root").select("point", "n_links", "component_id"), "point", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

