"""Topics across both sites: the best courses on each, and how many learners they draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursesight.functions.text import parse_number, split_list, strip_space
from coursesight.functions.times import iso_time, quarter_name, quarter_number
from coursesight.operators.lookup import scalar_value
from coursesight.plans.reviews import latest_course_reviews, unique_lecture_reviews
from coursesight.sources.tables import read_table

# Ratings at the overall mean that every course's score starts from.
PRIOR_RATINGS = 10


def course_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(platform, course_id, topic): lower-cased skills of lectures and topics of courses, each once."""
    lectures = read_table(spark, data_dir, "lectures").select(
        F.lit("inflearn").alias("platform"), F.col("lecture_id").alias("course_id"), F.explode(split_list("skills")).alias("topic"))
    courses = read_table(spark, data_dir, "courses").select(F.lit("udemy"), "id", "topic")
    named = lectures.unionAll(courses).withColumn("topic", F.lower(strip_space("topic")))
    return named.where(F.col("topic") != "").distinct()


def course_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(platform, course_id, reviews, total): number and sum of a course's ratings from 0.5 to 5, each review once."""
    lectures = unique_lecture_reviews(read_table(spark, data_dir, "lecture_reviews")).select(
        F.lit("inflearn").alias("platform"), F.col("lecture_id").alias("course_id"), "rating")
    courses = latest_course_reviews(read_table(spark, data_dir, "course_reviews")).select(
        F.lit("udemy"), "course_id", parse_number("rating"))
    return (lectures.unionAll(courses).where(F.col("rating").between(0.5, 5))
            .groupBy("platform", "course_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total")))


def best_courses_by_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 10) -> DataFrame:
    """The ``top`` best-rated courses on each topic of both sites.

    The score is the mean of a course's ratings and ``PRIOR_RATINGS`` more at the overall
    mean, so that a few good ratings do not outrank many.
    """
    rated = course_ratings(spark, data_dir)
    mean = scalar_value(rated, F.sum("total") / F.sum("reviews"))
    scored = rated.select("platform", "course_id", "reviews", (F.col("total") / F.col("reviews")).alias("rating"),
                          ((F.col("total") + PRIOR_RATINGS * mean) / (F.col("reviews") + PRIOR_RATINGS)).alias("score"))
    order = [F.round("score", 6).desc(), F.desc("reviews"), "platform", "course_id"]
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(*order))
    ranked = course_topics(spark, data_dir).join(scored, ["platform", "course_id"]).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= top).select("topic", "rank", "platform", "course_id", "score", "rating", "reviews")


def topic_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per quarter and topic: enrolments, learners, and the courses there are by then.

    Every topic has a row in every quarter from the first enrolment to the last.
    """
    topics = course_topics(spark, data_dir)
    enrolments = read_table(spark, data_dir, "enrolments").select(
        "platform", F.col("lecture_id").alias("course_id"), "user_id", quarter_number("enrolled_at").alias("quarter"))
    first, last = (scalar_value(enrolments, end("quarter")) for end in (F.min, F.max))
    # A heavy user's repeats are counted before they meet the topics.
    taken = enrolments.groupBy("platform", "course_id", "user_id", "quarter").agg(F.count(F.lit(1)).alias("n"))
    demand = (taken.join(topics, ["platform", "course_id"]).groupBy("topic", "quarter")
              .agg(F.sum("n").alias("enrolments"), F.count_distinct("user_id").alias("learners")))

    lectures = read_table(spark, data_dir, "lectures").select(
        F.lit("inflearn").alias("platform"), F.col("lecture_id").alias("course_id"), iso_time("published_at").alias("published"))
    courses = read_table(spark, data_dir, "courses").select(F.lit("udemy"), "id", iso_time("published_time"))
    published = lectures.unionAll(courses).groupBy("platform", "course_id").agg(F.min("published").alias("published"))
    since = F.greatest(F.coalesce(quarter_number("published"), first), first)
    new = (topics.join(published, ["platform", "course_id"]).withColumn("quarter", since)
           .groupBy("topic", "quarter").agg(F.count(F.lit(1)).alias("new")))

    every = topics.select("topic").distinct().select("topic", F.explode(F.sequence(first, last)).alias("quarter"))
    offered = F.sum(F.coalesce("new", F.lit(0))).over(Window.partitionBy("topic").orderBy("quarter"))
    rows = every.join(new, ["topic", "quarter"], "left").withColumn("courses", offered).join(demand, ["topic", "quarter"], "left")
    learners = F.coalesce("learners", F.lit(0))
    return rows.select(quarter_name("quarter").alias("quarter"), "topic", F.coalesce("enrolments", F.lit(0)).alias("enrolments"),
                       learners.alias("learners"), "courses",
                       F.when(F.col("courses") > 0, learners / F.col("courses")).alias("learners_per_course"))
