"""Review and catalogue housekeeping jobs: stacking, counting, cleaning, de-duplicating.

These are the relational steps that feed the scorecards and keyword jobs.
Every aggregate is pre-aggregated in each task before its shuffle, so a course
or lecture that holds a large share of the reviews does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import parse_number, split_list, strip_space
from coursesight.operators.lookup import scalar_value
from coursesight.session import output_root, write_parquet
from coursesight.sources.csv import write_csv
from coursesight.sources.tables import read_table


def all_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both sites' reviews in one table, with a platform label and a numeric rating."""
    lectures = read_table(spark, data_dir, "lecture_reviews").select(
        F.lit("inflearn").alias("platform"), F.col("lecture_id").alias("course_id"),
        F.col("username").alias("user_name"), F.col("rating"), "comment", "fetched_at")
    courses = read_table(spark, data_dir, "course_reviews").select(
        F.lit("udemy").alias("platform"), "course_id", "user_name",
        parse_number("rating").alias("rating"), "comment", "fetched_at")
    return lectures.unionByName(courses)


def lecture_review_counts_of(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("lecture_id").isNotNull() & F.col("comment").isNotNull())
            .groupBy("lecture_id").agg(F.count(F.lit(1)).alias("comment_count")))


def lecture_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews with text (empty or blank included) per lecture."""
    return lecture_review_counts_of(read_table(spark, data_dir, "lecture_reviews"))


def review_counts_below_max(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lecture review counts without every lecture tied at the largest count.

    The maximum is a scalar subquery, so no row moves to a single partition.
    """
    counts = lecture_review_counts(spark, data_dir)
    top = scalar_value(counts, F.max("comment_count"))
    return counts.where(F.col("comment_count") < top)


def course_review_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews per course (null comments and repeats included), most reviewed first."""
    reviews = read_table(spark, data_dir, "course_reviews").where(F.col("course_id").isNotNull())
    counts = reviews.groupBy("course_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.orderBy(F.col("review_count").desc(), F.col("course_id").asc())


def language_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue rows and distinct courses per declared language (NULL is its own group)."""
    courses = read_table(spark, data_dir, "courses")
    per_id = courses.groupBy("language", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("language").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("id").alias("course_count"))


def development_sample(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       n: int = 5000) -> DataFrame:
    """A fixed ``n``-row sample of course reviews, by a total order over all columns.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by one merge of
    at most ``n`` rows per task, never a global sort.  Written as one CSV file.
    """
    out = output_root(spark, data_dir, out_dir)
    reviews = read_table(spark, data_dir, "course_reviews")
    order = [F.col(c).asc_nulls_first() for c in
             ("review_id", "fetched_at", "created", "course_id", "rating", "user_name", "comment")]
    sample = reviews.orderBy(*order).limit(n)
    sample = write_parquet(sample, f"{out}/development_sample")
    write_csv(sample, f"{out}/development_sample_csv", single_file=True)
    return sample


def unique_lecture_reviews(reviews: DataFrame) -> DataFrame:
    keys = ["user_id", "username", "rating", "created_at", "comment", "is_reply", "lecture_id"]
    return reviews.groupBy(*keys).agg(F.min("fetched_at").alias("fetched_at"))


def dedupe_lecture_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct lecture review, with the earliest fetch time of its copies."""
    out = output_root(spark, data_dir, out_dir)
    return write_parquet(unique_lecture_reviews(read_table(spark, data_dir, "lecture_reviews")), f"{out}/lecture_reviews_unique")


def latest_course_reviews(reviews: DataFrame) -> DataFrame:
    cols = ["review_id", "course_id", "user_name", "rating", "comment", "created", "fetched_at"]
    rank = F.struct(*[F.col(c) for c in
                      ("fetched_at", "comment", "rating", "user_name", "course_id", "created")])
    return reviews.groupBy("review_id").agg(F.max_by(F.struct(*cols), rank).alias("r")).select("r.*")


def dedupe_course_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per review id: the most recently fetched copy.

    Ties on fetch time go to the greatest (comment, rating, user_name,
    course_id, created), NULL lowest; ``max_by`` keeps this a partial aggregate.
    """
    out = output_root(spark, data_dir, out_dir)
    return write_parquet(latest_course_reviews(read_table(spark, data_dir, "course_reviews")), f"{out}/course_reviews_unique")


def rating_check(text) -> tuple:
    """(rating, reason) for rating text; reason is NULL when the row is accepted."""
    t = strip_space(text)
    empty = t.isNull() | (t == "") | (F.upper(t) == "N/A")
    number = parse_number(text)
    ok_range = (number >= 0.5) & (number <= 5.0)
    rating = F.when(empty, F.lit(None).cast("double")).when(ok_range, number)
    reason = (F.when(empty, F.lit(None).cast("string"))
              .when(number.isNull(), F.lit("not_a_number"))
              .when(~ok_range, F.lit("out_of_range")))
    return rating, reason


def validate_course_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Course reviews with a numeric rating; unreadable ratings go to a quarantine table."""
    out = output_root(spark, data_dir, out_dir)
    reviews = read_table(spark, data_dir, "course_reviews")
    rating, reason = rating_check("rating")
    checked = reviews.select("*", rating.alias("rating_value"), reason.alias("reason"))
    rejected = checked.where(F.col("reason").isNotNull()).drop("rating_value")
    write_parquet(rejected, f"{out}/course_reviews_quarantine")
    accepted = checked.where(F.col("reason").isNull()).select(
        "review_id", "course_id", "user_name", F.col("rating_value").alias("rating"),
        "comment", "created", "fetched_at")
    return write_parquet(accepted, f"{out}/course_reviews_clean")


def clean_lecture_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed lecture catalogue: numeric star rating and list columns as arrays."""
    out = output_root(spark, data_dir, out_dir)
    lectures = read_table(spark, data_dir, "lectures")
    typed = lectures.select(
        "lecture_id", "title", parse_number("star_rate").alias("star"), "level",
        split_list("skills").alias("skills"),
        split_list("parent_categories").alias("parent_categories"),
        split_list("child_categories").alias("child_categories"),
        "price", "instructor_id")
    return write_parquet(typed, f"{out}/lecture_catalogue")


def courses_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue with one folder per category; returns every catalogue row.

    The folder of courses whose category is '' is named ``(empty)``, as a folder
    name cannot tell '' from null.
    """
    out = output_root(spark, data_dir, out_dir)
    cols = ["id", "title", "category", "subcategory", "language"]
    courses = read_table(spark, data_dir, "courses").select(*cols)
    folders = courses.withColumn("category", F.when(F.col("category") == "", "(empty)").otherwise(F.col("category")))
    write_parquet(folders, f"{out}/courses_by_category", partition_by=["category"])
    return courses
