"""Nearest neighbours by shifted space-filling curves, completed by an exact search.

Vectors are projected to a few dimensions and put in order along several Hilbert
curves, each over differently shifted projections.  Neighbours in space tend to
be neighbours on some curve, so each query is first ranked against the vectors
next to it on every curve.  The merged ranking gives a score that its true
neighbours must reach.  Blocks of vectors along the first curve are then
searched for all that reach it: in many dimensions near vectors can be far apart
on every curve, and no window of bounded size finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursesight.llm.batches import tidy
from coursesight.llm.vectors import matrix, unit, usable
from coursesight.session import checkpoint_root

CURVES, DIMENSIONS, BITS = 3, 6, 10
WINDOW = 100   # neighbours on either side of a query along each curve
BLOCK = 4096   # vectors, or queries, in one row of the exact search
SHARE = 16     # blocks that one copy of the queries is compared with, in large tables
_FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with whole coordinates below ``2**bits``."""
    x, n = cells.astype(np.int64).T.copy(), cells.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of each level's sub-cubes
        for i in range(n):
            turned = x[i] & q != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & q - 1)
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q != 0, q - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def curve_keys(rows: np.ndarray, curve: int, seed: int = 5) -> np.ndarray:
    """Positions of vectors along one of the shifted curves."""
    draw = np.random.default_rng((seed, curve))
    axes = draw.normal(size=(rows.shape[1], DIMENSIONS))
    flat = unit(rows) @ axes / 8 + 0.5 + draw.uniform(-0.1, 0.1, DIMENSIONS)  # nearly all lie in the unit cube
    return hilbert_keys((np.clip(flat, 0, 1 - 2**-BITS) * (1 << BITS)).astype(np.int64), BITS)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of each row of scores the ``k`` best that reach ``least``, ties to smaller ids, without the query itself."""
    scores = np.where(queries[:, None] == ids[None, :], -np.inf, scores)
    reach = scores >= least[:, None]
    if scores.shape[1] > k and np.count_nonzero(reach) > 4 * k * len(scores):  # else sorting the few is cheaper
        least = np.maximum(least, -np.partition(-scores, k - 1, axis=1)[:, k - 1])
        reach = scores >= least[:, None]
    row, column = np.nonzero(reach & np.isfinite(scores))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[rank < k], column[rank < k]
    return queries[row], ids[column], scores[row, column]


def _rows(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                                      ["query_id", "vec_id", "score"])


def _dot(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return queries @ rows.T


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest
    inner product in double precision: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``; fewer candidates are all returned.  Vectors that
    are null, empty, zero or hold null or non-finite components, and rows without an
    id, take no part.  Vectors are compared with those of the same length, a search for
    each length there is.  Of rows that repeat an id, the one with the smallest hash
    takes part.  An empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.where(usable(vector) & F.col(f"`{vec_id}`").isNotNull())
            .select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v")))
    lengths = sorted(r.n for r in rows.select(F.size("v").alias("n")).distinct().collect())
    valid = rows.groupBy("id").agg(F.min_by("v", F.xxhash64("v")).alias("v"))
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, [_search(valid.where(F.size("v") == n), every, k) for n in lengths] or [none])


def _search(valid: DataFrame, every: int, k: int) -> DataFrame:
    """``nearest_vectors`` among rows (id, v) with usable vectors of one length."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(1))
            keys = np.stack([curve_keys(rows, c) for c in range(CURVES)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys))], ["id", "v", "keys"])

    kind = valid.schema["v"].dataType.simpleString()
    placed = valid.mapInArrow(tidy(place), f"id bigint, v {kind}, keys array<bigint>").checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None  # a window's width of the rows before
        for batch in batches:
            table = pa.Table.from_batches([*(tail.to_batches() if tail else []), batch]).combine_chunks()
            ids, curves, rows = table["id"].to_numpy(), table["curve"].to_numpy(), matrix(table["v"].combine_chunks())
            for at in np.flatnonzero(ids % every == 0):
                near = slice(max(0, at - WINDOW), at + WINDOW + 1)
                same = curves[near] == curves[at]
                yield _rows(*_best(ids[at:at + 1], ids[near][same], _dot(rows[at:at + 1], rows[near][same]), np.full(1, -np.inf), k))
            tail = table.slice(max(0, len(ids) - WINDOW))

    along = (placed.select("id", "v", F.posexplode("keys").alias("curve", "key"))
             .repartitionByRange("curve", "key").sortWithinPartitions("curve", "key"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = (along.select("id", "v", "curve").mapInArrow(tidy(windows), _FOUND)
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))  # curves may differ in the last bits
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
             .select(F.col("query_id").alias("id"), F.col("score").alias("least")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, table = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part.column(0).to_numpy().tobytes()], pa.binary()),
                     pa.array([part.column(1).to_numpy(zero_copy_only=False).astype("<f8").tobytes()], pa.binary()),
                     pa.array([matrix(part.column(2)).tobytes()], pa.binary())], ["block", "ids", "least", "vectors"])
                block += 1

    packed = "block bigint, ids binary, least binary, vectors binary"
    by_curve = placed.select("id", F.lit(0.0).alias("least"), "v", F.col("keys")[0].alias("key"))
    blocks = (by_curve.repartitionByRange("key").sortWithinPartitions("key").select("id", "least", "v").mapInArrow(tidy(pack), packed)
              .drop("least").checkpoint())
    # Each share of the blocks meets one copy of the queries; a small table has enough shares to use every core.
    n_blocks, n_parts = blocks.count(), blocks.rdd.getNumPartitions()
    shares = max(1, min(n_blocks, 2 * valid.sparkSession.sparkContext.defaultParallelism), -(-n_blocks // SHARE))
    number = F.shiftright("block", 32) + F.col("block").bitwiseAND(F.lit((1 << 32) - 1)) * n_parts
    blocks = blocks.select(F.pmod(number, F.lit(shares)).alias("share"), "ids", "vectors").repartition(4 * shares, "share")
    queries = (by_curve.drop("least").where(F.col("id") % every == 0).join(first, "id", "left")
               .select("id", F.coalesce("least", F.lit(float("-inf"))).alias("least"), "v", "key")
               .repartitionByRange("key").sortWithinPartitions("key").select("id", "least", "v").mapInArrow(tidy(pack), packed)
               .select(F.col("ids").alias("query_ids"), "least", F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share"))
               .repartition(4 * shares, "share"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, floor = np.empty(0, np.int64), np.empty(0)
        for batch in batches:
            for query_ids, least, queries, ids, rows in zip(*(c for c in batch.columns)):
                query_ids, ids = (np.frombuffer(x.as_buffer(), "<i8") for x in (query_ids, ids))
                least, queries, rows = (np.frombuffer(x.as_buffer(), "<f8") for x in (least, queries, rows))
                queries, rows = queries.reshape(len(query_ids), -1), rows.reshape(len(ids), -1)
                if not np.array_equal(query_ids, last):
                    last, floor = query_ids.copy(), least.copy()
                for i in range(0, len(query_ids), 256):
                    part = slice(i, i + 256)
                    # Scores of the windows and of other blocks may differ in the last bits from those computed here.
                    slack = np.where(np.isfinite(floor[part]), floor[part] - 1e-9 * np.abs(floor[part]), -np.inf)
                    found = _best(query_ids[part], ids, _dot(queries[part], rows), slack, k)
                    yield _rows(*found)
                    # Where this block alone gives k vectors, later ones must reach the last of them.
                    full = np.flatnonzero(found[0][k - 1:] == found[0][:max(0, len(found[0]) - k + 1)])
                    at = i + np.flatnonzero(np.isin(query_ids[part], found[0][full]))
                    floor[at] = np.maximum(floor[at], found[2][full + k - 1])

    # Copies of the queries are large; sent to every machine they would pass through the driver.
    found = (queries.hint("merge").join(blocks, "share").select("query_ids", "least", "queries", "ids", "vectors")
             .mapInArrow(tidy(search), _FOUND))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
