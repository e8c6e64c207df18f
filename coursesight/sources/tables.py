"""Declared schemas of the raw input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable from run to run and lets the Parquet reader prune columns and push
filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "lectures": (
        "lecture_id bigint, slug string, title string, description string, thumbnail_url string, "
        "review_count bigint, student_count bigint, like_count bigint, star_rate string, "
        "is_exclusive boolean, is_new boolean, is_updated boolean, updated_at string, "
        "published_at string, instructor_id bigint, instructor_name string, level string, "
        "skills string, parent_categories string, child_categories string, price double"
    ),
    "lecture_reviews": (
        "user_id bigint, username string, rating double, created_at string, comment string, "
        "is_reply boolean, lecture_id bigint, fetched_at timestamp"
    ),
    "courses": (
        "id bigint, title string, is_paid boolean, price double, headline string, "
        "num_subscribers bigint, avg_rating double, num_reviews bigint, num_comments bigint, "
        "num_lectures bigint, content_length_min double, published_time string, "
        "last_update_date string, category string, subcategory string, topic string, "
        "language string, course_url string, instructor_name string, instructor_url string"
    ),
    "course_reviews": (
        "review_id bigint, course_id bigint, user_name string, rating string, comment string, "
        "created timestamp, fetched_at timestamp"
    ),
    "enrolments": (
        "seq bigint, user_id bigint, platform string, name string, lecture_id bigint, "
        "enrolled_at timestamp"
    ),
    "api_responses": (
        "response_id bigint, kind string, course_id bigint, category string, page int, "
        "attempt int, status int, body string, fetched_at timestamp"
    ),
    "listing_html": "page_id bigint, url string, fetched_at timestamp, html string",
    "rated_comments": "comment_id bigint, comment string, stars int, split string",
    "aspect_seeds": "aspect string, polarity string, word string, language string",
    "topic_terms": "term string, language string",
    "morphemes": "surface string, tag string",
    "word_vectors": "word string, vector array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
