"""Languages of texts by a fitted language model, worked out in batches inside tasks.

A text has several features for each of its characters.  As an array of strings they
take far longer to build and to hash than to weigh, so a batch of texts is kept as
one array of bytes, and features are hashed where they lie in it.  They are those
of ``classify.language_features``, and the labels are those of the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import col_of
from coursesight.operators.classify import SCRIPTS, FittedClassifier
from coursesight.session import ship_by_value

ship_by_value(__name__)

_CHARACTERS = 200_000  # worked on at once, but for longer texts


def _mixed(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(0xCC9E2D51)
    return (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(0x1B873593)


def term_columns(text: bytes, starts: np.ndarray, lengths: np.ndarray, columns: int) -> np.ndarray:
    """The columns in which ``HashingTF`` counts the terms that lie at ``starts`` in ``text``.

    That is their MurmurHash3 (32 bits, seed 42) modulo ``columns``.
    """
    # The four bytes from each place on, as one number.
    fours = np.ndarray(len(text) + 1, "<u4", text + bytes(4), strides=(1,))
    hashes = np.full(len(starts), 42, np.uint32)
    done, left = 0, np.flatnonzero(lengths >= 4)
    while len(left):
        h = hashes[left] ^ _mixed(fours[starts[left] + done])
        hashes[left] = (h << np.uint32(13) | h >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
        done += 4
        left = left[lengths[left] >= done + 4]
    rest = lengths % 4
    hashes ^= _mixed(fours[starts + lengths - rest] & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)[rest])
    hashes ^= lengths.astype(np.uint32)
    hashes = (hashes ^ hashes >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return (hashes ^ hashes >> np.uint32(16)).view(np.int32).astype(np.int64) % columns


def feature_counts(texts: list[str], systems: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, column and count of all features that lower-case texts have, in this order."""
    joined = "".join(texts)
    utf8 = joined.encode()
    of_text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = np.append(np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80), len(utf8))
    grams = np.flatnonzero(of_text[:-2] == of_text[2:])
    first, end = starts[grams], starts[grams + 3]

    words = [text.encode().split() for text in texts]
    terms = [b"w:" + word for word in chain.from_iterable(words)]
    of_term = np.repeat(np.arange(len(texts)), np.fromiter(map(len, words), np.int64, len(texts)))
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    # Java's matcher also starts at the second half of a surrogate pair, which no encoding has.
    halves = np.flatnonzero(codes[grams] > 0xFFFF)
    terms += [b"?" + utf8[a + 4:b] for a, b in zip(first[halves], end[halves])]
    of_term = np.append(of_term, of_text[grams[halves]])
    lengths = np.fromiter(map(len, terms), np.int64, len(terms))

    tags = [name.encode() for name, _ in SCRIPTS]
    tag_lengths = np.array([*map(len, tags)])
    tag_columns = term_columns(b"".join(tags), np.cumsum(tag_lengths) - tag_lengths, tag_lengths, columns)
    system = systems[codes]
    letters = np.flatnonzero(system < len(SCRIPTS))
    found, counts = np.unique(np.concatenate([
        of_text[grams] * columns + term_columns(utf8, first, end - first, columns),
        of_term * columns + term_columns(b"".join(terms), np.cumsum(lengths) - lengths, lengths, columns),
        of_text[letters] * columns + tag_columns[system[letters]]]), return_counts=True)
    return found // columns, found % columns, counts


@lru_cache(maxsize=1)
def writing_systems(spark: SparkSession) -> np.ndarray:
    """For each code point the place of its writing system in ``SCRIPTS``, or their number if it has none."""
    character = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    system = F.coalesce(*[F.when(character.rlike(pattern), F.lit(i)) for i, (_, pattern) in enumerate(SCRIPTS)])
    known = (spark.range(0xD800).union(spark.range(0xE000, 0x110000)).select("id", system.alias("system"))
             .where("system is not null").toArrow())
    systems = np.full(0x110000, len(SCRIPTS), np.uint8)
    systems[known["id"].to_numpy()] = known["system"].to_numpy()
    return systems


def predicted_language(spark: SparkSession, model: FittedClassifier, text: Column | str) -> Column:
    """The label that ``model``, fitted on ``language_features``, gives each text."""
    indexer, hashing, bayes, _ = model.model.stages
    labels, columns = np.array(indexer.labels, object), hashing.getNumFeatures()
    weights, priors = np.ascontiguousarray(bayes.theta.toArray()), bayes.pi.toArray()
    systems = writing_systems(spark)

    @F.pandas_udf("string")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = np.cumsum(batch.str.len().to_numpy(np.int64)) // _CHARACTERS
            found = []
            for _, texts in batch.groupby(parts):
                row, column, times = feature_counts(texts.tolist(), systems, columns)
                scores = [np.bincount(row, of_label[column] * times, len(texts)) + prior for of_label, prior in zip(weights, priors)]
                found.append(labels[np.argmax(scores, axis=0)])
            yield pd.Series(np.concatenate(found) if found else [], dtype=object)

    return label(F.lower(F.coalesce(col_of(text), F.lit(""))))
