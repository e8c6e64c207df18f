"""Word vectors: cosine neighbours, seed weights and fitting.

Exact nearest neighbours compare every query with every candidate.  The query
side here is a seed lexicon (a fixed, size-checked table), so it is packed once
into an array value and each candidate row scores itself against all queries
in the JVM.  The per-query top-k then goes through a window whose rank filter
Spark turns into a partial group limit before the shuffle, so each task sends
at most ``k`` rows per query, however large the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursesight.operators.lookup import array_value
from coursesight.session import checkpoint_root


def norm(v) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a, b, norm_a, norm_b) -> Column:
    """Cosine similarity; 0 when either vector is all zeros."""
    return F.when((norm_a > 0) & (norm_b > 0), dot(a, b) / (norm_a * norm_b)).otherwise(F.lit(0.0))


def similarity_pairs(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, neighbour, cosine) for every query word and every vocabulary word.

    ``queries`` (word, vector) is bounded and packed; ``vectors`` (word, vector)
    is the vocabulary and may be any size.  A query paired with itself is
    included with cosine exactly 1 (0 for a zero vector).
    """
    q = queries.select(F.struct(
        F.col("word").alias("w"), F.col("vector").alias("v"), norm("vector").alias("n")).alias("q"))
    packed = array_value(q, "q")
    cand = vectors.select(F.col("word").alias("neighbour"), F.col("vector"), norm("vector").alias("nv"),
                          packed.alias("__queries"))
    scored = cand.select(
        "neighbour",
        F.explode(F.transform(F.col("__queries"), lambda x: F.struct(
            x["w"].alias("word"),
            F.when(x["w"] == F.col("neighbour"), F.when(x["n"] > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(cosine(x["v"], F.col("vector"), x["n"], F.col("nv"))).alias("cosine"),
        ))).alias("p"),
    )
    return scored.select(F.col("p.word").alias("word"), "neighbour", F.col("p.cosine").alias("cosine"))


def top_neighbours(pairs: DataFrame, k: Column, max_k: int, include_self: bool) -> DataFrame:
    """Rank neighbours per word by cosine (ties by neighbour) and keep the first ``k``.

    ``k`` may vary per word; ``max_k`` bounds it and lets Spark cut each task's
    candidates before the shuffle.
    """
    if not include_self:
        pairs = pairs.where(F.col("word") != F.col("neighbour"))
    w = Window.partitionBy("word").orderBy(F.col("cosine").desc(), F.col("neighbour").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(max_k))
    return ranked.where(F.col("rank") <= k)


def seed_weights(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Weight of each distinct seed word in both lookup modes.

    k is the seed's length in characters.  ``weight_by_word`` sums the positive
    cosines of the k most similar other words; ``weight_by_vector`` lets the
    seed itself compete (cosine 1).  Seeds without a vector weigh 0.
    Output: word, weight_by_word, weight_by_vector.
    """
    words = seeds.select("word").where(F.col("word").isNotNull()).distinct()
    queries = vectors.join(words, "word", "left_semi")
    max_k = scalar_int(words, F.max(F.length("word")))
    pairs = similarity_pairs(queries, vectors)
    # One ranking serves both modes: the rank among the other words is the rank
    # minus one for rows ranked after the seed itself.
    order = Window.partitionBy("word").orderBy(F.col("cosine").desc(), F.col("neighbour").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(max_k + 1))
    is_self = F.col("neighbour") == F.col("word")
    self_rank = F.max(F.when(is_self, F.col("rank"))).over(Window.partitionBy("word"))
    ranked = ranked.withColumn("self_rank", self_rank)
    rank_other = F.when(F.col("self_rank").isNotNull() & (F.col("rank") > F.col("self_rank")),
                        F.col("rank") - 1).otherwise(F.col("rank"))
    k = F.length("word")
    positive = F.when(F.col("cosine") > 0, F.col("cosine")).otherwise(F.lit(0.0))
    weights = ranked.groupBy("word").agg(
        F.sum(F.when(~is_self & (rank_other <= k), positive).otherwise(F.lit(0.0))).alias("weight_by_word"),
        F.sum(F.when(F.col("rank") <= k, positive).otherwise(F.lit(0.0))).alias("weight_by_vector"))
    return (words.join(weights, "word", "left")
            .select("word",
                    F.coalesce("weight_by_word", F.lit(0.0)).alias("weight_by_word"),
                    F.coalesce("weight_by_vector", F.lit(0.0)).alias("weight_by_vector")))


def scalar_int(df: DataFrame, agg: Column) -> int:
    """A small aggregate fetched to the driver (used for plan-time constants such as max k)."""
    value = df.select(agg).first()[0]
    return int(value or 0)


_CHUNK = 50_000  # tokens whose contexts are summed at once


def _context_sums(dim: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows of tokens and their hashes to words with the number and the summed signatures of the
    tokens up to ``window`` places around them, one row per word and chunk of rows."""
    def chunk(tokens: pa.Array, hashes: pa.Array) -> pa.RecordBatch:
        words, ends = tokens.flatten(), np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        n = len(words)
        bits = hashes.flatten().flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        # Signs of 1 or -1 from the bits of each token's hashes, and a 1 to count it; nulls are no context.
        signs = np.ones((n, dim + 1), np.int64)
        for j in range(dim):
            signs[:, j] -= 2 * (bits[:, j // 64] >> (j % 64) & 1)
        known = words.is_valid().to_numpy(zero_copy_only=False)
        signs[~known] = 0
        before = np.concatenate([np.zeros((1, dim + 1), np.int64), np.cumsum(signs, axis=0)])
        at = np.arange(n)
        row = np.searchsorted(ends, at, side="right")
        first = np.where(row > 0, ends[row - 1], 0)
        near = before[np.minimum(at + window + 1, ends[row])] - before[np.maximum(at - window, first)] - signs
        coded = words.filter(pa.array(known)).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(codes, kind="stable")
        starts = np.searchsorted(codes[order], np.arange(len(coded.dictionary)))
        sums = np.add.reduceat(near[known][order], starts) if len(starts) else near[:0]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1) * dim, pa.int32()), pa.array(sums[:, :dim].ravel()))
        return pa.RecordBatch.from_arrays([coded.dictionary, pa.array(sums[:, dim]), lists], ["word", "n", "sums"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, hashes = batch.columns
            places = np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False)) // _CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield chunk(tokens.slice(start, end - start), hashes.slice(start, end - start))

    return work


def fit_word_vectors(token_lists: DataFrame, tokens: str, dim: int, seed: int, window: int = 5) -> DataFrame:
    """Fit vectors on a column of token arrays and return (word, vector array<double>).

    Random indexing: every word has a random signature of signs, and a word's vector
    is the mean signature of the words up to ``window`` places around it, less the mean
    over the whole corpus.  Words that share contexts get similar vectors.  Signatures
    are summed as whole numbers, so the same seed gives the same vectors however the rows
    are partitioned.  Every token is kept; one that never has a neighbour gets a zero vector.
    """
    t = F.col(tokens)
    hashes = F.transform(t, lambda w: F.array(*[F.xxhash64(F.lit(seed + i), w) for i in range(-(-dim // 64))]))
    found = (token_lists.where(F.size(t) > 0).select(t, hashes.alias("hashes"))
             .mapInArrow(_context_sums(dim, window), "word string, n bigint, sums array<bigint>"))
    sums = found.groupBy("word").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[j]) for j in range(dim)]).alias("sums"))
    checkpoint_root(token_lists.sparkSession)
    sums = sums.checkpoint()
    total = sums.agg(F.sum("n"), *[F.sum(F.col("sums")[j]) for j in range(dim)]).first()  # one row of sums
    means = F.array(*[F.lit(float(s) / total[0] if total[0] else 0.0) for s in total[1:]])
    vector = F.when(F.col("n") > 0, F.zip_with("sums", means, lambda s, m: s / F.col("n") - m))
    return sums.select("word", F.coalesce(vector, F.array_repeat(F.lit(0.0), dim)).alias("vector"))
