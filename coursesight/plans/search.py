"""Text search over both catalogues: a stored word index, and the best matches of a term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.functions.text import col_of
from coursesight.operators.lookup import scalar_value
from coursesight.session import output_root, write_parquet
from coursesight.sources.tables import read_table

# BM25: how soon repeats of a word stop counting, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def index_words(text) -> Column:
    """Lower-cased runs of letters and digits of a text, mark-up left out; NULL gives an empty array."""
    plain = F.regexp_replace(F.coalesce(col_of(text), F.lit("")), "<[^>]*>", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def catalogue_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(platform, course_id, words): the words of each course's texts, those of a repeated text once."""
    lectures = read_table(spark, data_dir, "lectures").select(
        F.lit("inflearn").alias("platform"), F.col("lecture_id").alias("course_id"), F.array("title", "description", "skills").alias("texts"))
    courses = read_table(spark, data_dir, "courses").groupBy(F.col("id").alias("course_id")).agg(
        F.concat(*[F.sort_array(F.collect_set(field)) for field in ("title", "headline", "topic")]).alias("texts"))
    texts = lectures.unionByName(courses.withColumn("platform", F.lit("udemy")))
    return texts.select("platform", "course_id", F.flatten(F.transform("texts", index_words)).alias("words"))


def search(index: DataFrame, documents: DataFrame, terms: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents that match each term best by BM25: term, rank, platform, course_id, score.

    ``index`` has (word, platform, course_id, f, length), ``documents`` a row with its
    ``length`` for each document, ``terms`` (term, language).  A word of a term also finds
    longer words that start with it if the term is Korean, as particles follow nouns there.
    Terms without a match are absent.
    """
    asked = terms.distinct().select("term", "language", F.explode(F.array_distinct(index_words("term"))).alias("asked"),
                                    (F.col("language") == "ko").alias("open"))
    # Beginnings are compared for equality, so the vocabulary is joined, not searched once per word.
    beginnings = index.select("word").distinct().select("word", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word")), lambda n: F.substring("word", 1, n))).alias("asked"))
    meant = (beginnings.join(asked.select("asked", "open").distinct(), "asked")
             .where("open or asked = word"))
    found = index.join(meant, "word").groupBy("asked", "open", "platform", "course_id", "length").agg(F.sum("f").alias("f"))
    n_documents, mean_length = scalar_value(documents, F.count(F.lit(1))), scalar_value(documents, F.avg("length"))
    rarity = found.groupBy("asked", "open").agg(F.count(F.lit(1)).alias("n")).select(
        "asked", "open", F.log(1 + (n_documents - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    weighed = found.join(rarity, ["asked", "open"]).withColumn(
        "weight", F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back))
    scored = (weighed.join(asked, ["asked", "open"]).groupBy("term", "language", "platform", "course_id")
              .agg(F.sum("weight").alias("score")))
    best = Window.partitionBy("term", "language").orderBy(F.round("score", 6).desc(), "platform", "course_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("term", "rank", "platform", "course_id", "score"))


def catalogue_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten best matches of every topic term in both catalogues.

    Keeps two tables for later searches: ``catalogue_index``, in order of its words so that a
    search reads only the files and row groups that hold them, and ``catalogue_lengths``.
    """
    out = output_root(spark, data_dir, out_dir)
    documents = catalogue_documents(spark, data_dir).withColumn("length", F.size("words").cast("long"))
    counted = (documents.select("platform", "course_id", "length", F.explode("words").alias("word"))
               .groupBy("word", "platform", "course_id", "length").agg(F.count(F.lit(1)).alias("f")))
    index = write_parquet(counted.repartitionByRange("word", "platform", "course_id").sortWithinPartitions("word"), f"{out}/catalogue_index")
    lengths = write_parquet(documents.drop("words"), f"{out}/catalogue_lengths")
    return search(index, lengths, read_table(spark, data_dir, "topic_terms"))
