"""Removing passages that occur more than once in a corpus, word for word.

A passage counts as repeated if it is at least ``min_words`` long.  Windows are
found by level-wise doubling: first windows of half that length are counted,
and only those that occur more than once are extended to the full length and
counted again.

At the first level, each full window elects one half-length window in it, the
one with the smallest hash.  Equal windows elect equal ones, so the others need
no counting.  Neighbouring full windows that elect equal ones form a run; runs
that are equal as a whole are repeated as a whole, and only one of them has to be
extended, as a partner for windows that are repeated without their run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursesight.llm.batches import bound_batches, tidy, with_end
from coursesight.session import checkpoint_root

MIN_WORDS = 35
_BASES = np.array([0x9E3779B97F4A7C13, 0xC2B2AE3D27D4EB4B], np.uint64)  # odd, so that they have inverses
_ROWS = 200_000  # in one output batch

RUN = "seed bigint, run bigint, doc bigint, start int, windows int, again boolean"
WINDOW = "h bigint, h2 bigint, doc bigint, start int, windows int"


class _Powers:
    """Powers of a base and of its inverse modulo 2^64, as many as the longest text has needed."""

    def __init__(self, base: np.uint64):
        self.base = int(base)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 14)
            grown = [np.full(size, b % (1 << 64), np.uint64) for b in (self.base, pow(self.base, -1, 1 << 64))]
            for powers in grown:
                powers[0] = 1
            self.up, self.down = (np.multiply.accumulate(powers) for powers in grown)
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(base) for base in _BASES]


def _word_hashes(text: bytes | None) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = (text or b"").split()  # at ASCII white space
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """Hashes of the word sequences between the given positions."""
    up, down = _POWERS[which].upto(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)))
    return (sums[ends] - sums[starts]) * down[starts]


def _runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Of each run of windows with equal elections: its elected hash, the hash of all
    its words, its first window, how many windows it has, and whether what it
    elects occurs in it again, as in a line that repeats one word."""
    half = (min_words + 1) // 2
    n = len(words) - min_words + 1
    first = np.arange(len(words) - half + 1)
    halves = _range_hashes(words, first, first + half)
    elected = first[:n] + np.lib.stride_tricks.sliding_window_view(halves, min_words - half + 1).argmin(1)
    chosen = halves[elected]
    starts = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    ends = np.append(starts[1:], n)
    return (chosen[starts], _range_hashes(words, starts, ends + min_words - 1), starts, ends - starts,
            elected[starts] != elected[ends - 1])


def _batch(names: str, columns: list) -> pa.RecordBatch:
    kinds = {"bigint": (np.uint64, np.int64, pa.int64()), "int": (np.int32, np.int32, pa.int32()), "boolean": (bool, bool, pa.bool_())}
    fields = [x.split() for x in names.split(", ")]
    arrays = []
    for (_, kind), column in zip(fields, columns):
        held, seen, arrow = kinds[kind]
        arrays.append(pa.array(np.asarray(column).astype(held, copy=False).view(seen), arrow))
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _gathered(parts: Iterator[tuple], names: str) -> Iterator[pa.RecordBatch]:
    """Tuples of equally long arrays as batches of many rows."""
    waiting, rows = [], 0
    for part in parts:
        waiting.append(part)
        rows += len(part[0])
        if rows >= _ROWS:
            yield _batch(names, [np.concatenate(c) for c in zip(*waiting)])
            waiting, rows = [], 0
    if waiting:
        yield _batch(names, [np.concatenate(c) for c in zip(*waiting)])


def _neighbours(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]]:
    """For rows sorted by their first columns: the columns, whether the row before has
    the same first 1, 2, ... ``keys`` columns, and whether the row after has them.

    One row is held back from each batch, so a group of any size takes no memory.
    """
    held, before = None, None
    for batch in with_end(batches):
        if batch is not None:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
        if not held or not len(held[0]):
            continue
        same = np.ones(len(held[0]) - 1, bool)
        up, down = [], []
        for k in range(keys):
            same = same & (held[k][1:] == held[k][:-1])
            up.append(np.append(before[k] if before else False, same))
            down.append(np.append(same, False))
        cut = len(held[0]) if batch is None else len(held[0]) - 1
        yield [c[:cut] for c in held], [u[:cut] for u in up], [d[:cut] for d in down]
        before = [bool(u[-1]) for u in up]
        held = [c[cut:] for c in held]



def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS, text: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also starts
    anywhere else in the corpus, the same document included.

    Words are runs of characters other than ASCII white space.  Windows are judged on
    the input, not on what is left.  Returns the columns of ``documents`` but the text
    as a struct ``row``, the original ``text``, the words left joined by single spaces as
    ``kept``, and the counts ``n_words`` and ``n_removed``.

    Null and empty texts have no words and ``kept`` is empty; repeated rows remove each
    other; an empty table gives no rows.  Rows are told apart by a 64-bit hash of all
    their columns.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    others = [F.col(f"`{c}`") for c in documents.columns if c != text]
    checkpoint_root(documents.sparkSession)
    bound_batches(documents)
    source = documents.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col(text).alias("text"),
                              F.xxhash64(*others, F.col(text)).alias("doc"))

    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for doc, words in zip(batch.column(0).to_numpy(), batch.column(1)):
                    hashes = _word_hashes(words.as_py())
                    if len(hashes) >= min_words:
                        seeds, runs, *rest = _runs(hashes, min_words)
                        yield seeds, runs, np.full(len(seeds), doc).view(np.uint64), *rest
        yield from _gathered(parts(), RUN)

    def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, doc, start, windows, again), (seed_up, run_up), (seed_down, run_down) in _neighbours(batches, 2):
            found = seed_up | seed_down | again
            yield _batch("doc bigint, start int, windows int, whole boolean, extend boolean",
                         [doc[found], start[found], windows[found], (run_up | run_down)[found], ~run_up[found]])

    runs = (source.select("doc", F.col("text").cast("binary")).mapInArrow(tidy(elect), RUN)
            .repartition("seed").sortWithinPartitions("seed", "run")
            .mapInArrow(tidy(judge_runs), "doc bigint, start int, windows int, whole boolean, extend boolean").checkpoint())
    by_doc = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "whole", "extend")).alias("runs"))
    # The texts are dealt out by document once; both joins below read the same shuffle.
    texts = source.repartition("doc")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for doc, words, found in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2)):
                    at = [np.arange(r["start"], r["start"] + r["windows"]) for r in found.as_py()]
                    if at:
                        at, hashes = np.concatenate(at), _word_hashes(words.as_py())
                        h, h2 = (_range_hashes(hashes, at, at + min_words, which) for which in (0, 1))
                        # Equal windows that follow each other are one row.
                        new = np.flatnonzero(np.concatenate(
                            ([True], (h[1:] != h[:-1]) | (h2[1:] != h2[:-1]) | (at[1:] != at[:-1] + 1))))
                        yield (h[new], h2[new], np.full(len(new), doc).view(np.uint64), at[new],
                               np.diff(np.append(new, len(at))))
        yield from _gathered(parts(), WINDOW)

    def judge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, doc, start, windows), (_, up), (_, down) in _neighbours(batches, 2):
            found = up | down | (windows > 1)
            yield _batch("doc bigint, start int, windows int", [doc[found], start[found], windows[found]])

    windows = (texts.join(by_doc.hint("shuffle_hash"), "doc")
               .select("doc", F.col("text").cast("binary"), F.filter("runs", lambda r: r["extend"]).alias("runs"),
                       "row")  # not used, but without it the texts would be shuffled anew for this join
               .mapInArrow(tidy(extend), WINDOW)
               .repartition("h").sortWithinPartitions("h", "h2")
               .mapInArrow(tidy(judge_windows), "doc bigint, start int, windows int"))
    spans = (runs.where("whole").select("doc", "start", "windows")
             .unionByName(windows)
             .groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for words, starts, sizes in zip(batch.column(1), batch.column(2), batch.column(3)):
                words, starts = (words.as_py() or "").encode().split(), starts.values
                n_words.append(len(words))
                if starts is not None and len(starts):
                    edges = np.zeros(len(words) + 1, np.int64)  # +1 where a passage starts, -1 after its end
                    starts = starts.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + sizes.values.to_numpy() + min_words - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], ["row", "text", "kept", "n_words", "n_removed"])

    schema = T.StructType([*source.select("row", "text").schema, T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return (texts.join(spans.hint("shuffle_hash"), "doc", "left")
            .select("row", "text", "starts", "windows").mapInArrow(tidy(cut), schema))
