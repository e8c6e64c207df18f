"""Frequent phrases and collocations by dynamic itemset counting.

Documents are dealt into shards, which are scanned in turn and then again from
the first.  Counting starts with single words.  A longer phrase joins in at the
next shard once both phrases that it is made of (all its words but the last, all
but the first) have reached the threshold, and leaves after one full cycle, when
its count is complete.  Lengths are so counted side by side, and most phrases that
cannot be frequent are never counted.

The threshold is tested shard by shard, each against its share: what is frequent
in all shards together is so in at least one of them.  So no scan has to add up
the counts of those before it.

What has reached the threshold is kept as a bitmap of fixed size, which tasks
look phrases up in.  Two phrases may share a bit; one that joins in by mistake is
counted in full too, so that costs time but changes no result.  The bitmaps only
gain bits: a phrase is active from the first one that has both its parts, until
that one is a cycle old.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.llm.batches import tidy
from coursesight.session import checkpoint_root

_BITS = 1 << 27               # of a bitmap: 16 MB
_CHARACTERS = 4_000_000       # split into words at once
_WORDS = 3_000_000            # counted at once
_VOCABULARY = 1_000_000       # words a task remembers
_ROWS = 200_000               # in one output batch

# A-Z in lower case, tabs as spaces, and one sign for all that ends a piece: . , ; : ! ? and U+000A to U+000D.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_GAP, _END = 0, 1             # codes of no word at all and of a piece's end

COUNTS = "lang string, phrase string, n bigint"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads differences over all 64 bits."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _first(word_hashes: np.ndarray, lang: str) -> np.ndarray:
    """Hashes of phrases of one word."""
    return _mixed(word_hashes + np.uint64(xxhash.xxh64_intdigest(lang)))


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return _mixed(phrases * np.uint64(0xD6E8FEB86659FD93) + words)


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Hashes(dict):
    """Hashes of words, remembered: phrases repeat their words."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def phrase_hashes(langs: pa.Array, phrases: pa.Array, known: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of words of each phrase."""
    lists = pc.split_pattern(phrases, " ")
    starts = lists.offsets.to_numpy()
    lengths = np.diff(starts)
    words = pc.dictionary_encode(lists.flatten())
    words = np.fromiter(map(known.__getitem__, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))[words.indices.to_numpy()]
    if len(known) > _VOCABULARY:
        known.clear()
    langs = pc.dictionary_encode(langs)
    of_lang, found = langs.indices.to_numpy(), np.zeros(len(lengths), np.uint64)
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        at = np.flatnonzero(of_lang == k)
        found[at] = _first(words[starts[at]], lang)
        for n in range(1, lengths[at].max()):
            at = at[lengths[at] > n]
            found[at] = _longer(found[at], _first(words[starts[at] + n], lang))
    return found, lengths


class _Words(dict):
    """Codes of words in order of appearance, and their hashes."""

    def __init__(self):
        super().__init__({b"": _GAP, b"\n": _END})
        self.hashes = [0, 0]

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return code


class _Counter:
    """Counts the phrases that one scan is to count.

    ``reached`` is the bitmap of now, ``over`` the one of a cycle ago, each compressed or None.
    """

    def __init__(self, longest: int, words: bool, reached: bytes | None, over: bytes | None):
        self.longest, self.count_words = longest, words
        self.bitmaps = [None if b is None else np.frombuffer(zlib.decompress(b), np.uint8) for b in (reached, over)]
        self.words, self.waiting, self.size = _Words(), defaultdict(list), 0

    def add(self, lang: str, texts: list[str]) -> None:
        plain = "\n".join(texts).encode().translate(_PLAIN).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([plain], pa.binary()), b" ").flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        self.waiting[lang] += [codes[codes != _GAP], [_END] * self.longest]
        self.size += len(codes)

    def _active(self, bitmap: np.ndarray | None, hashes: list[np.ndarray], real: np.ndarray) -> list[np.ndarray]:
        """For each length from 2 on: where phrases start whose parts are in the bitmap."""
        if bitmap is None:
            return [np.zeros(len(real) - n, bool) for n in range(1, self.longest)]
        found = real
        starts = []
        for hashed in hashes[:-1]:
            at = np.flatnonzero(found)
            known = np.zeros(len(found), bool)
            known[at] = _known(bitmap, hashed[at])
            found = known[:-1] & known[1:]
            starts.append(found)
        return starts

    def counts(self) -> Iterator[pa.RecordBatch]:
        """What has been added since the last call."""
        names, word_hashes = pa.array(self.words, pa.binary()).cast(pa.string()), np.array(self.words.hashes, np.uint64)
        for lang, parts in self.waiting.items():
            codes = np.concatenate(parts).astype(np.int64)
            word = _first(word_hashes[codes], lang)
            hashes = [word]
            for n in range(1, self.longest):
                hashes.append(_longer(hashes[-1][:-1], word[n:]))
            real = codes != _END
            now, over = (self._active(bitmap, hashes, real) for bitmap in self.bitmaps)
            for n in range(1, self.longest + 1):
                at = np.flatnonzero(now[n - 2] & ~over[n - 2]) if n > 1 else np.flatnonzero(real) if self.count_words else ()
                if not len(at):
                    continue
                kinds = codes[at]
                for k in range(1, n):  # the same number for the same words
                    kinds = pd.factorize(kinds << 32 | codes[at + k])[0]
                kinds, _ = pd.factorize(kinds)
                times = np.bincount(kinds)
                first = np.empty(len(times), np.int64)
                first[kinds[::-1]] = at[::-1]
                for a in range(0, len(first), _ROWS):
                    some = first[a:a + _ROWS]
                    phrase = pc.binary_join_element_wise(*[names.take(pa.array(codes[some + k])) for k in range(n)], " ")
                    key = pc.binary_join_element_wise(pa.scalar(lang), phrase, "\n")
                    yield pa.RecordBatch.from_arrays([key, pa.array(times[a:a + _ROWS].astype(np.int64))], ["key", "n"])
        self.waiting.clear()
        self.size = 0
        if len(self.words) > _VOCABULARY:
            self.words = _Words()


def _scan(shard: DataFrame, longest: int, words: bool, reached: Broadcast, over: Broadcast) -> DataFrame:
    """Counts of the phrases of one shard that are active."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(longest, words, reached.value, over.value)
        texts, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                texts[lang.as_py()].append(text.as_py())
                size += len(texts[lang.as_py()][-1])
                if size > _CHARACTERS:
                    for each in texts.items():
                        counter.add(*each)
                    texts, size = defaultdict(list), 0
                if counter.size > _WORDS:
                    yield from counter.counts()
        for each in texts.items():
            counter.add(*each)
        yield from counter.counts()

    # One key, as these rows are most of what is shuffled; phrases hold no line feed.
    rows = shard.select("lang", "text").mapInArrow(tidy(scan), "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    phrase = F.substring_index("key", "\n", -1)
    return rows.select(F.expr("left(key, length(key) - length(substring_index(key, '\\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "n")


def _with_bits(bitmap: np.ndarray, phrases: DataFrame, longest: int) -> np.ndarray:
    """The bitmap with the bits of all phrases that can be part of another: one row of at most 4 KB for each of its parts."""
    last = np.uint64(len(bitmap) * 8 - 1)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            hashes, words = phrase_hashes(batch.column(0), batch.column(1), known)
            yield pa.RecordBatch.from_arrays([pa.array((hashes[words < longest] & last).astype(np.int64))], ["bit"])

    parts = (phrases.select("lang", "phrase").mapInArrow(bits, "bit bigint").groupBy(F.expr("bit div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.expr("bit % 32768")).alias("bits")))
    new = bitmap.copy()
    for part, found in parts.collect():
        found = np.frombuffer(found, np.uint8)[:len(new)]
        new[part * 4096:part * 4096 + len(found)] |= found
    return new


def _total(counts: DataFrame, reached: Broadcast, longest: int) -> DataFrame:
    """Sums over all scans, of single words and of what may be frequent."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, known = np.frombuffer(zlib.decompress(reached.value), np.uint8), _Hashes()
        for batch in batches:
            hashes, words = phrase_hashes(batch.column(0), batch.column(1), known)
            yield batch.filter(pa.array((words == 1) | (words == longest) | _known(bitmap, hashes)))

    sums = counts.mapInArrow(kept, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return sums.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n")


def count_phrases(documents: DataFrame, threshold: int = 30, longest: int = 4, shards: int = 4, bits: int = _BITS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases that may be frequent.

    A phrase is up to ``longest`` words in a row; A-Z count as a-z, and a phrase ends
    at ``.,;:!?`` and line ends.  ``n`` is exact: it counts every occurrence,
    overlapping ones too.  All single words are returned, and all longer phrases
    with ``threshold`` occurrences or more; some others may be among them.

    Languages are counted apart.  A null ``lang`` is ``und``, a null text is empty,
    repeated rows count each time, other columns are ignored, and an empty table
    gives no rows.  ``bits`` is a power of two of at least 8.
    """
    if bits & bits - 1 or bits < 8:
        raise ValueError("bits must be a power of two of at least 8")
    spark = documents.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    (texts.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    dealt = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    bitmap, unchanged = np.zeros(bits // 8, np.uint8), 0
    reached = [spark.sparkContext.broadcast(None)] * (shards + 1)  # the bitmaps before each of the last scans
    for scan in count():
        _scan(dealt.where(F.col("shard") == scan % shards), longest, scan < shards, reached[-1], reached[0]).write.parquet(f"{folder}/scan-{scan}")
        frequent = _counts(spark, folder, [scan]).where(F.col("n") >= -(-threshold // shards))
        before, bitmap = bitmap, _with_bits(bitmap, frequent, longest)
        unchanged = unchanged + 1 if (before == bitmap).all() else 0
        if scan + 1 >= shards and unchanged >= shards:  # every phrase has had its cycle
            return _total(_counts(spark, folder, range(scan + 1)), spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1)), longest)
        if (oldest := reached.pop(0)) is not reached[0]:
            oldest.destroy()
        reached.append(reached[-1] if unchanged else spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1)))


def _counts(spark: SparkSession, folder: str, scans: Iterable[int]) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(*[f"{folder}/scan-{scan}" for scan in scans])


def collocations(documents: DataFrame, threshold: int = 30, longest: int = 4, covered_percent: int = 80, top: int = 2000,
                 **counting) -> DataFrame:
    """The phrases of each language whose words belong together most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do
    where it is cut at its weakest point, and ``n`` the number of words of the
    language.  ``score`` is ``2000000 * a / (l + r)``, rounded down; equal cuts go to
    the first.  Phrases that lie within a longer one at ``covered_percent`` of their
    occurrences or more are left out.  Ranks follow the score, then ``a``, then the
    phrase.  For odd rows see ``count_phrases``.
    """
    checkpoint_root(documents.sparkSession)
    counted = count_phrases(documents, threshold, longest, **counting)
    counted = counted.where((F.col("n") >= threshold) | (F.col("words") == 1)).checkpoint()
    totals = counted.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= threshold)
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    longer = phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.expr("sequence(2, words - 1)")).alias("length"))
    inside = longer.select("lang", "a", "w", "length", F.explode(F.expr("sequence(1, words - length + 1)")).alias("start"))
    most = inside.select("lang", joined(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    left = (phrases.join(most, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (whole("within") * 100 < whole("a") * covered_percent)))

    cuts = left.select("lang", "phrase", "a", "w", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    times = frequent.select("lang", "phrase", "n")
    scored = (cuts.join(times.toDF("lang", "first", "l"), ["lang", "first"]).join(times.toDF("lang", "rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr("2000000BD * cast(a as decimal(30,0)) div (cast(l as decimal(30,0)) + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
