"""Comments that back up the scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.functions.text import space_tokens
from coursesight.operators.aspects import ASPECTS, lexicon_map, with_scores
from coursesight.operators.morphology import MorphemeDictionary
from coursesight.plans.scorecards import seeds_of, weighted_lexicon
from coursesight.session import spread
from coursesight.sources.tables import read_table


def commented_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(platform, course_id, comment) of every review of a catalogued course, with its eight aspect scores."""
    vectors = read_table(spark, data_dir, "word_vectors")
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    sites = [
        ("inflearn", "lecture_reviews", "lecture_id", "lectures", "lecture_id", morphemes.content_tokens("comment"),
         weighted_lexicon(seeds_of(spark, data_dir, "ko"), vectors, "weight_by_word")),
        ("udemy", "course_reviews", "course_id", "courses", "id", space_tokens("comment"),
         weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector", drop_stop_words=True)),
    ]
    scored = []
    for platform, reviews, reviewed, catalogue, course, tokens, lexicon in sites:
        known = read_table(spark, data_dir, catalogue).select(F.col(course).alias("course_id"))
        comments = (read_table(spark, data_dir, reviews).where("comment is not null")
                    .select(F.lit(platform).alias("platform"), F.col(reviewed).alias("course_id"), "comment")
                    .join(known, "course_id", "left_semi"))
        scored.append(with_scores(spread(comments).withColumn("tokens", tokens), "tokens", lexicon_map(lexicon)).drop("tokens"))
    return scored[0].unionByName(scored[1])


def aspect_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 3) -> DataFrame:
    """The ``top`` comments that speak most for and most against each aspect of a course.

    A comment's balance is its positive score of the aspect less its negative one.  Comments
    that say nothing about any aspect are dropped where they are read, and equal ones of
    a course count once; ties go to the first comment in code-point order.
    """
    balances = F.array(*[F.struct(F.lit(a).alias("aspect"), F.round(F.col(f"{a}_pos") - F.col(f"{a}_neg"), 6).alias("balance"))
                         for a in ASPECTS])
    telling = (commented_scores(spark, data_dir)
               .select("platform", "course_id", "comment", F.filter(balances, lambda b: b["balance"] != 0).alias("balances"))
               .where(F.size("balances") > 0).distinct())
    rows = telling.select("platform", "course_id", "comment", F.inline("balances")).withColumn(
        "polarity", F.when(F.col("balance") > 0, "positive").otherwise("negative"))
    strongest = Window.partitionBy("platform", "course_id", "aspect", "polarity").orderBy(F.abs("balance").desc(), "comment")
    return (rows.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
            .select("platform", "course_id", "aspect", "polarity", "rank", "comment", "balance"))
