"""Streaming jobs: review counts, the lecture scorecard and review-page ingestion.

``source_dir`` is a folder where new Parquet files of the raw table land; each
run processes what has arrived since the last one (``availableNow``) and can be
scheduled as often as needed, or switched to a continuous trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import parse_number
from coursesight.operators.aspects import (
    ASPECTS, RATING_NAMES, SCORE_COLUMNS, clamp, lexicon_map, minmax10, with_scores,
)
from coursesight.operators.morphology import MorphemeDictionary
from coursesight.plans.ingest import REVIEW_COLUMNS
from coursesight.plans.scorecards import LECTURE_COLUMNS, seeds_of, weighted_lexicon
from coursesight.sources.responses import ITEM_PATHS, field, items, quarantine_reason
from coursesight.sources.tables import SCHEMAS, read_table
from coursesight.streaming.sink import batch_writer, latest_per_key, run_available


def _source(spark: SparkSession, table: str, source_dir: str, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", str(files_per_trigger)).parquet(source_dir))


# ---------------------------------------------------------------- review counts

COUNTS_SCHEMA = "course_id bigint, review_count bigint"


def run_review_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1) -> None:
    """Process newly landed course-review files into running counts per course."""
    reviews = _source(spark, "course_reviews", source_dir, files_per_trigger)
    counts = (reviews.where(F.col("course_id").isNotNull()).groupBy("course_id")
              .agg(F.count(F.lit(1)).alias("review_count")))
    query = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_available(query)


def review_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current review count of every course seen by the stream."""
    return latest_per_key(spark, table_dir, ["course_id"], COUNTS_SCHEMA)


# ---------------------------------------------------------------- lecture scorecard

STATS_COLUMNS = [f"{c}_{s}" for c in SCORE_COLUMNS for s in ("min", "max", "sum")]
STATS_SCHEMA = ("lecture_id bigint, " + ", ".join(f"{c} double" for c in STATS_COLUMNS)
                + ", reviews bigint, good bigint, bad bigint")


def run_lecture_scorecard(spark: SparkSession, data_dir: str, source_dir: str, table_dir: str,
                          checkpoint_dir: str, files_per_trigger: int = 1,
                          scorecard_dir: str | None = None) -> None:
    """Fold newly landed lecture reviews into per-lecture score statistics.

    Lexicon, morphemes and vectors are static tables read from ``data_dir``;
    every review is scored row-locally and only min, max, sum, count and the
    good/bad counts per lecture are kept as state.  With ``scorecard_dir`` the
    current scorecard is written there (overwritten) once the run has caught up.
    """
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "ko"), vectors, "weight_by_word")
    reviews = _source(spark, "lecture_reviews", source_dir, files_per_trigger)
    tokens = reviews.select("lecture_id", "comment", morphemes.content_tokens("comment").alias("tokens"))
    scored = with_scores(tokens.select("lecture_id", "tokens"), "tokens", lexicon_map(lexicon))
    aggs = []
    for c in SCORE_COLUMNS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.sum(c).alias(f"{c}_sum")]
    aggs += [F.count(F.lit(1)).alias("reviews"),
             F.count_if(F.col("polarity") == 1).alias("good"),
             F.count_if(F.col("polarity") == -1).alias("bad")]
    stats = scored.groupBy("lecture_id").agg(*aggs)
    query = (stats.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_available(query)
    if scorecard_dir:
        lecture_scorecard(spark, data_dir, table_dir).write.mode("overwrite").parquet(scorecard_dir)


def lecture_scorecard(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """The current lecture scorecard from the streamed statistics."""
    stats = latest_per_key(spark, table_dir, ["lecture_id"], STATS_SCHEMA)

    def n(c):
        mean = F.col(f"{c}_sum") / F.col("reviews")
        return minmax10(mean, F.col(f"{c}_min"), F.col(f"{c}_max"))

    ratings = [clamp(n(f"{a}_pos") - n(f"{a}_neg") + F.lit(3.0), 1, 5).alias(RATING_NAMES[a])
               for a in ASPECTS]
    card = stats.select("lecture_id", *ratings, "good", "bad")
    lectures = read_table(spark, data_dir, "lectures").select(
        "lecture_id", parse_number("star_rate").alias("rating"))
    return (card.join(lectures, "lecture_id").withColumn("lecture_type", F.lit("INFLEARN"))
            .select(*LECTURE_COLUMNS))


# ---------------------------------------------------------------- review pages

PAGES_SCHEMA = ("course_id bigint, page int, user_id bigint, username string, rating double, "
                "date string, comment string, isReply boolean, lecture_id bigint")


def run_review_pages(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, files_per_trigger: int = 1) -> None:
    """Keep, per (course, page), the reviews of its best usable response so far.

    The state is one row per page (its highest attempt); when a higher attempt
    arrives, that page's rows are rewritten.  Unparsable status-200 bodies are
    appended to ``quarantine_dir`` by a second query.
    """
    responses = _source(spark, "api_responses", source_dir, files_per_trigger)
    pages = responses.where((F.col("kind") == "review_page") & (F.col("status") == 200))
    good = pages.where(F.try_parse_json("body").isNotNull())
    best = good.groupBy("course_id", "page").agg(
        F.max_by("body", F.struct("attempt", "fetched_at")).alias("body"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("payload", F.try_parse_json("body"))
        flat = parsed.select("course_id", "page", F.explode_outer(
            items("payload", ITEM_PATHS["review_page"])).alias("it"))
        _page_rows(flat).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    query = (best.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{checkpoint_dir}/pages").trigger(availableNow=True).start())
    bad = (pages.withColumn("reason", quarantine_reason(F.col("kind"), F.try_parse_json("body")))
           .where(F.col("reason").isNotNull()).select("response_id", "kind", "reason", "body"))
    quarantine = (bad.writeStream.outputMode("append").format("parquet").option("path", quarantine_dir)
                  .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                  .trigger(availableNow=True).start())
    run_available(query)
    run_available(quarantine)


def _page_rows(flat: DataFrame) -> DataFrame:
    """Review rows of exploded page items; a page without items keeps one empty marker row."""
    it = F.col("it")
    replies = F.size(field(it, "$.comments", "array<variant>"))
    return flat.select(
        "course_id", "page",
        field(it, "$.userId", "bigint").alias("user_id"),
        field(it, "$.userName", "string").alias("username"),
        field(it, "$.star", "double").alias("rating"),
        field(it, "$.createdAt", "string").alias("date"),
        field(it, "$.body", "string").alias("comment"),
        F.when(it.isNotNull(), F.coalesce(replies > 0, F.lit(False))).alias("isReply"),
        F.when(it.isNotNull(), F.col("course_id")).alias("lecture_id"),
    )


def ingested_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current review rows: for each page, the rows of the latest batch that rewrote it."""
    rows = spark.read.schema(PAGES_SCHEMA + ", batch_id long").parquet(table_dir)
    latest = rows.groupBy(F.col("course_id").alias("c"), F.col("page").alias("p")).agg(
        F.max("batch_id").alias("last"))
    match = (F.col("course_id").eqNullSafe(F.col("c")) & F.col("page").eqNullSafe(F.col("p"))
             & (F.col("batch_id") == F.col("last")))
    current = rows.join(latest, match)
    return current.where(F.col("isReply").isNotNull()).select(*REVIEW_COLUMNS)
