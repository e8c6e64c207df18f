"""Near-duplicate texts by 64-bit SimHash fingerprints, compared at the anchors of a covering code.

Two fingerprints with at most four differing bits differ in at most two bits of
one of their 32-bit halves.  The anchors of a half are the words of a Hamming
code of 31 bits with the last bit free: every 32-bit value lies within one bit
of an anchor.  The value midway between two such halves is one bit from either
at most, so an anchor lies within one bit of it and within two bits of both.
Each fingerprint is therefore replicated to all anchors within two bits of each
half (17 at most), and only fingerprints that meet at an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesight.llm.batches import bound_batches, tidy, with_end
from coursesight.llm.components import connected_components
from coursesight.session import checkpoint_root

MAX_BITS = 4
_SEED = 42
_TOGETHER = 20_000  # fingerprints of one anchor that a task compares
_SHINGLES = 1 << 16  # whose bits are counted at once


def _fingerprint(text: bytes | None, words: int) -> int:
    """Majority of each bit over the hashes of all word shingles of the text."""
    from xxhash import xxh64_intdigest

    found = (text or b"").lower().split()  # of UTF-8 bytes: only A-Z and ASCII white space
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    last = ends[words - 1:] - 1 if len(found) >= words else ends[-1:] - 1
    first = np.concatenate(([0], ends[:len(last) - 1]))
    ones, pairs = np.zeros(64, np.int64), list(zip(first.tolist(), last.tolist()))
    for i in range(0, len(pairs), _SHINGLES):
        hashes = np.array([xxh64_intdigest(line[a:b], _SEED) for a, b in pairs[i:i + _SHINGLES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(pairs), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """All columns of ``documents`` but the text as a struct ``row``, and its ``fingerprint``."""
    rest = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text], F.lit(0).alias("_"))
    source = documents.select(rest.alias("row"), F.col(text).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["row", "fingerprint"])

    schema = source.select("row", F.lit(0).cast("long").alias("fingerprint")).schema
    return source.mapInArrow(tidy(compute), schema)


def _anchor_masks() -> list[list[int]]:
    """By the syndrome of a 31-bit value: what to flip in a 32-bit value to reach each anchor within two bits."""
    free, bit = 1 << 31, lambda position: 1 << position - 1
    return [[0, free]] + [[bit(s), bit(s) | free] + [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s and i != s]
                          for s in range(1, 32)]


def _anchors(half: Column) -> Column:
    checks = [sum(1 << i - 1 for i in range(1, 32) if i >> k & 1) for k in range(5)]
    syndrome = sum((F.bit_count(half.bitwiseAND(F.lit(c))) % 2 * (1 << k) for k, c in enumerate(checks)), F.lit(0))
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _anchor_masks()])
    return F.transform(F.get(masks, syndrome), lambda mask: half.bitwiseXOR(mask))


def _forest(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of the group as linking every close pair would."""
    links, left = [], group
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                links += [(at, x) for x in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (the one column of ``prints``) that
    leave the same ones connected as all pairs of at most ``max_bits`` differing bits.

    An anchor where more than ``_TOGETHER`` fingerprints meet is dealt out: they are
    put into blocks, and each pair of blocks is compared on its own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    p = prints.toDF("p").distinct()
    low, high = F.col("p").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("p", 32)
    other = F.lit(1 << 32)
    at = (p.select("p", F.explode(F.concat(_anchors(low), F.transform(_anchors(high), lambda x: x + other))).alias("anchor"))
          .repartition("anchor"))
    met = at.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _TOGETHER).cast("int")
    own = F.pmod(F.xxhash64("p"), F.col("blocks")).cast("int")
    groups = (at.join(met, "anchor").withColumn("blocks", blocks)
              .select("anchor", "p", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
              .select(F.xxhash64("anchor", F.least("own", "with"), F.greatest("own", "with")).alias("g"), "p"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), np.uint64)  # bitwise_count takes a signed number's absolute value
        for batch in with_end(batches):
            if batch is not None:
                kept = np.concatenate((kept, [c.to_numpy().view(np.uint64) for c in batch.columns]), axis=1)
            if not kept.shape[1]:
                continue
            g, values = kept
            starts = np.flatnonzero(np.concatenate(([True], g[1:] != g[:-1])))
            whole = len(g) if batch is None else starts[-1]  # the last group may go on
            sizes = np.diff(np.append(starts, len(g)))
            links = []
            pairs = starts[(sizes == 2) & (starts < whole)]
            near = np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits
            links += list(zip(values[pairs[near]], values[pairs[near] + 1]))
            for start, size in zip(starts, sizes):
                if size > 2 and start < whole:
                    links += _forest(values[start:start + size], max_bits)
            kept = kept[:, whole:]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (groups.repartition("g").sortWithinPartitions("g").mapInArrow(tidy(compare), "a bigint, b bigint").distinct())



def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that links of at most ``max_bits`` differing bits reach, itself included.

    Texts without words (null and empty ones too) have the fingerprint zero and link
    like any other; texts shorter than a shingle are one shingle.  Repeated rows all
    come back; a null ``doc_id`` takes its group's smallest id, null if there is
    none; an empty table gives no rows; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    bound_batches(documents)
    docs = (fingerprints(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), shingle_words)
            .select("row.doc_id", "fingerprint").checkpoint())
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_links(prints.select("fingerprint"), max_bits))
    named = (prints.join(roots, prints.fingerprint == roots.node, "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    groups = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return (docs.join(groups.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
