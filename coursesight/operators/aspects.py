"""Aspect scoring: review scores from a weighted seed lexicon, and course ratings.

For each review and each of the eight (aspect, polarity) lists, the score is
the sum of the seed weights of the review's tokens that equal a seed of that
list.  A review is good when its positive total is at least its negative
total.  Per course, each score is min-max normalised over the course's reviews
(``10 * (mean - min) / (max - min)``, 0 when all are equal), and an aspect's
rating is ``clamp(n_positive - n_negative + 3, 1, 5)``.

The lexicon is compiled into a constant so that scoring is a row-local expression; the
only shuffle of the whole job is the per-course aggregate, which Spark
pre-aggregates in each task, so a course holding a third of all reviews costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursesight.functions.text import col_of
from coursesight.operators.lookup import constant_lookup

# Aspects in output order; a high ``level`` means the course is easy.
ASPECTS = ("level", "teaching", "reference", "practice")
POLARITIES = (("positive", "pos"), ("negative", "neg"))
SCORE_COLUMNS = tuple(f"{a}_{p}" for a in ASPECTS for _, p in POLARITIES)
# Output names of the four ratings.
RATING_NAMES = {"level": "level", "teaching": "teaching_quality",
                "reference": "reference", "practice": "practice"}


def lexicon_weights(seeds: DataFrame, weights: DataFrame, weight_col: str) -> DataFrame:
    """One row per seed word with its weight in each of the eight lists (0 elsewhere).

    ``seeds``: aspect, polarity, word.  ``weights``: word and ``weight_col``.
    A word listed under several lists carries its weight in each of them.
    """
    joined = seeds.join(weights.select("word", F.col(weight_col).alias("w")), "word", "left")
    sums = [
        F.sum(F.when((F.col("aspect") == a) & (F.col("polarity") == pol),
                     F.coalesce(F.col("w"), F.lit(0.0))).otherwise(F.lit(0.0))).alias(f"{a}_{p}")
        for a in ASPECTS for pol, p in POLARITIES
    ]
    return joined.groupBy("word").agg(*sums)


Lexicon = Callable[[Column], Column]  # from a token to the struct of its eight weights, or NULL


def lexicon_map(lexicon: DataFrame) -> Lexicon:
    """A weighted lexicon, read once, as a constant for row-local scoring."""
    rows = lexicon.where(F.col("word").isNotNull()).select("word", *SCORE_COLUMNS).collect()
    weights = {r["word"]: {c: float(r[c]) for c in SCORE_COLUMNS} for r in rows}
    return constant_lookup(weights, "struct<" + ",".join(f"{c}:double" for c in SCORE_COLUMNS) + ">")


def lexicon_hits(tokens, lookup: Lexicon) -> Column:
    """array<struct<eight weights>> of the tokens that are seeds, in order."""
    return F.filter(F.transform(col_of(tokens), lookup), lambda hit: hit.isNotNull())


def score_tokens(hits) -> list[Column]:
    """The eight review scores (rounded to 6 decimals) from an array of hits."""
    h = F.col(hits) if isinstance(hits, str) else hits
    return [F.round(F.aggregate(h, F.lit(0.0), _adder(c)), 6).alias(c) for c in SCORE_COLUMNS]


def _adder(field: str):
    return lambda acc, h: acc + h[field]


def with_scores(df: DataFrame, tokens, lookup: Lexicon) -> DataFrame:
    """Add the eight score columns and ``polarity`` (1 good, -1 bad) to ``df``."""
    hit = df.withColumn("__hits", lexicon_hits(tokens, lookup))
    scored = hit.select("*", *score_tokens("__hits")).drop("__hits")
    pos = sum((F.col(f"{a}_pos") for a in ASPECTS), F.lit(0.0))
    neg = sum((F.col(f"{a}_neg") for a in ASPECTS), F.lit(0.0))
    return scored.withColumn(
        "polarity", F.when(F.round(pos - neg, 6) >= 0, F.lit(1)).otherwise(F.lit(-1)))


def minmax10(mean: Column, lo: Column, hi: Column) -> Column:
    """``10 * (mean - lo) / (hi - lo)``; 0 when the range is empty."""
    return F.when(hi > lo, F.lit(10.0) * (mean - lo) / (hi - lo)).otherwise(F.lit(0.0))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Bound ``c`` to [lo, hi]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).when(c < lo, F.lit(float(lo))) \
        .when(c > hi, F.lit(float(hi))).otherwise(c)


def course_ratings(scored: DataFrame, key: str | list[str]) -> DataFrame:
    """Per ``key`` (a column or a list of columns): the four aspect ratings and the
    good and bad review counts."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = []
    for c in SCORE_COLUMNS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.avg(c).alias(f"{c}_avg")]
    aggs += [F.count_if(F.col("polarity") == 1).alias("good"),
             F.count_if(F.col("polarity") == -1).alias("bad")]
    stats = scored.groupBy(*keys).agg(*aggs)

    def n(c):
        return minmax10(F.col(f"{c}_avg"), F.col(f"{c}_min"), F.col(f"{c}_max"))

    ratings = [clamp(n(f"{a}_pos") - n(f"{a}_neg") + F.lit(3.0), 1, 5).alias(RATING_NAMES[a])
               for a in ASPECTS]
    return stats.select(*keys, *ratings, "good", "bad")
