"""How complete and how timely the collected tables are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.times import iso_time, utc_date
from coursesight.operators.quantiles import exact_quantiles
from coursesight.sources.tables import read_table


def missing_courses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Courses that reviews or enrolments name but their site's catalogue lacks, for the next crawl to fetch.

    Mentions are counted per course before they meet the catalogue.
    """
    found = []
    enrolments = read_table(spark, data_dir, "enrolments")
    for platform, reviews, review_id, catalogue, course_id in (
            ("inflearn", "lecture_reviews", "lecture_id", "lectures", "lecture_id"),
            ("udemy", "course_reviews", "course_id", "courses", "id")):
        one, none = F.lit(1).alias("reviews"), F.lit(0)
        named = (read_table(spark, data_dir, reviews).select(F.col(review_id).alias("course_id"), one, none.alias("enrolments"))
                 .unionAll(enrolments.where(F.col("platform") == platform).select("lecture_id", none, F.lit(1))))
        counts = named.groupBy("course_id").agg(F.sum("reviews").alias("reviews"), F.sum("enrolments").alias("enrolments"))
        known = read_table(spark, data_dir, catalogue).select(F.col(course_id).alias("course_id"))
        found.append(counts.where(F.col("course_id").isNotNull()).join(known, "course_id", "left_anti")
                     .select(F.lit(platform).alias("platform"), "course_id", "reviews", "enrolments"))
    return found[0].unionAll(found[1])


def review_fetch_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seconds from a review's creation to its fetch, per site and month of creation.

    Exact percentiles over all rows, to set the watermarks of the review streams by.
    """
    lectures = read_table(spark, data_dir, "lecture_reviews").select(
        F.lit("inflearn").alias("platform"), iso_time("created_at").alias("created"), "fetched_at")
    courses = read_table(spark, data_dir, "course_reviews").select(F.lit("udemy"), "created", "fetched_at")
    rows = lectures.unionAll(courses)
    # Months are those of UTC, whatever the session's time zone.
    month = F.date_format(utc_date("created"), "yyyy-MM")
    lags = rows.select("platform", month.alias("month"), (F.unix_micros("fetched_at") - F.unix_micros("created")).alias("lag"))
    percentiles = {"p50_lag": 50, "p95_lag": 95, "p99_lag": 99}
    found = exact_quantiles(lags, ["platform", "month"], "lag", percentiles)
    return found.select("platform", "month", F.col("n").alias("reviews"),
                        *[(F.col(c) / 1e6).alias(c) for c in percentiles], (F.col("max") / 1e6).alias("max_lag"))
