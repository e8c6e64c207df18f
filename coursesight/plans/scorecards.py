"""Course scorecards: four aspect ratings and good/bad review counts per course.

Two presets share one scoring core (``operators.aspects``):

* lectures (Korean site): review words are tagged with the longest morpheme
  prefix and content words are kept; seed weights look neighbours up by word,
  which excludes the seed itself.
* courses (international site): reviews are split on single spaces; English
  stop words are dropped; seed weights look neighbours up by vector, which
  counts the seed itself at cosine 1.

Seed weights come either from supplied word vectors or from vectors fitted on
the review tokens themselves (the ``*_fitted`` jobs).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import english_stop_words, parse_number, remove_stop_words, space_tokens
from coursesight.operators.aspects import course_ratings, lexicon_map, lexicon_weights, with_scores
from coursesight.operators.morphology import CONTENT_TAGS, MorphemeDictionary
from coursesight.operators.vectors import fit_word_vectors as fit_vectors, seed_weights, similarity_pairs, top_neighbours
from coursesight.session import output_root, spread, write_parquet
from coursesight.sources.csv import strip_column_names, write_csv
from coursesight.sources.tables import read_table

LECTURE_COLUMNS = ["lecture_id", "level", "teaching_quality", "reference", "practice",
                   "good", "bad", "lecture_type", "rating"]
COURSE_COLUMNS = ["lecture_udemy_id", "level", "teaching_quality", "reference", "practice",
                  "rating", "good", "bad"]


# ---------------------------------------------------------------- lexicons

def seeds_of(spark: SparkSession, data_dir: str, language: str) -> DataFrame:
    return (read_table(spark, data_dir, "aspect_seeds")
            .where(F.col("language") == language).select("aspect", "polarity", "word"))


def weighted_lexicon(seeds: DataFrame, vectors: DataFrame, mode: str,
                     drop_stop_words: bool = False) -> DataFrame:
    """Seed lexicon with per-list weights; ``mode`` is weight_by_word or weight_by_vector.

    With ``drop_stop_words`` seeds that are English stop words (compared
    case-insensitively) get no entry: stop words are removed from the reviews
    before matching, so such a seed can never match.
    """
    if drop_stop_words:
        seeds = seeds.where(~F.lower("word").isin(list(english_stop_words())))
    weights = seed_weights(seeds, vectors)
    return lexicon_weights(seeds, weights, mode)


# ---------------------------------------------------------------- lectures

def lecture_tokens(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    """(lecture_id, tokens): content-word tokens of every review row, of the stored table or the given one."""
    reviews = reviews or read_table(spark, data_dir, "lecture_reviews")
    reviews = spread(reviews.select("lecture_id", "comment"))
    morphemes = MorphemeDictionary.from_table(read_table(spark, data_dir, "morphemes"))
    tagged = morphemes.with_tagged(reviews, {"tagged": ("comment", CONTENT_TAGS)})
    return tagged.select("lecture_id", F.transform("tagged", lambda t: t["surface"]).alias("tokens"))


def lecture_scorecard_from(spark: SparkSession, data_dir: str, tokens: DataFrame,
                           lexicon: DataFrame, lectures: DataFrame | None = None) -> DataFrame:
    """Scorecard of the tokens' lectures; ``lectures`` has lecture_id and rating, else the stored catalogue has."""
    scored = with_scores(tokens, "tokens", lexicon_map(lexicon))
    ratings = course_ratings(scored, "lecture_id")
    lectures = lectures or read_table(spark, data_dir, "lectures").select(
        "lecture_id", parse_number("star_rate").alias("rating"))
    return (ratings.join(lectures, "lecture_id")
            .withColumn("lecture_type", F.lit("INFLEARN")).select(*LECTURE_COLUMNS))


def rated_lectures(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None,
                   lectures: DataFrame | None = None) -> DataFrame:
    """The lecture scorecard with the supplied word vectors, of the stored tables or the given ones; writes nothing."""
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "ko"), vectors, "weight_by_word")
    return lecture_scorecard_from(spark, data_dir, lecture_tokens(spark, data_dir, reviews), lexicon, lectures)


def lecture_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate each reviewed lecture on four aspects from its review text.

    Seed weights come from the supplied word vectors.  Writes the scorecard
    table (overwriting) and a CSV copy with a header.
    """
    out = output_root(spark, data_dir, out_dir)
    card = write_parquet(rated_lectures(spark, data_dir), f"{out}/lecture_scorecard")
    write_csv(card, f"{out}/lecture_scorecard_csv")
    return card


def fit_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     seed: int = 7) -> DataFrame:
    """100-dimensional vectors fitted on the content-word tokens of every lecture review.

    Every token is kept however rare.  Writes the vectors as a table.
    """
    out = output_root(spark, data_dir, out_dir)
    tokens = lecture_tokens(spark, data_dir)
    vectors = fit_vectors(tokens, "tokens", dim=100, seed=seed)
    return write_parquet(vectors, f"{out}/lecture_word_vectors_{seed}")


def lecture_scorecard_fitted(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             seed: int = 7) -> DataFrame:
    """Lecture scorecard whose seed weights come from vectors fitted on the review tokens."""
    out = output_root(spark, data_dir, out_dir)
    tokens = lecture_tokens(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = write_parquet(fit_vectors(tokens, "tokens", dim=100, seed=seed),
                            f"{out}/lecture_word_vectors_{seed}")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "ko"), vectors, "weight_by_word")
    card = write_parquet(lecture_scorecard_from(spark, data_dir, tokens, lexicon),
                         f"{out}/lecture_scorecard_fitted_{seed}")
    tokens.unpersist()
    return card


def similar_words_fitted(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         seed: int = 7) -> DataFrame:
    """Nearest fitted-vocabulary words of each Korean seed (k = characters of the seed)."""
    vectors = fit_vectors(lecture_tokens(spark, data_dir), "tokens", dim=100, seed=seed).checkpoint()
    seeds = seeds_of(spark, data_dir, "ko").select("word").distinct()
    queries = vectors.join(seeds, "word", "left_semi")
    max_k = _max_length(seeds)
    pairs = similarity_pairs(queries, vectors)
    ranked = top_neighbours(pairs, F.length("word"), max_k, include_self=False)
    return ranked.select("word", F.col("rank").cast("int"), "neighbour", "cosine")


# ---------------------------------------------------------------- courses

def course_review_rows(spark: SparkSession, data_dir: str, catalogued_only: bool) -> DataFrame:
    reviews = spread(strip_column_names(read_table(spark, data_dir, "course_reviews")))
    if catalogued_only:
        ids = read_table(spark, data_dir, "courses").select(F.col("id").alias("course_id")).distinct()
        reviews = reviews.join(ids, "course_id", "left_semi")
    return reviews


def course_scorecard_from(spark: SparkSession, data_dir: str, reviews: DataFrame,
                          lexicon: DataFrame) -> DataFrame:
    scored = with_scores(reviews.select("course_id", space_tokens("comment").alias("tokens")),
                         "tokens", lexicon_map(lexicon))
    ratings = course_ratings(scored, "course_id")
    catalogue = (read_table(spark, data_dir, "courses")
                 .select(F.col("id").alias("course_id"), F.col("avg_rating").alias("rating")).distinct())
    return (ratings.join(catalogue, "course_id")
            .withColumnRenamed("course_id", "lecture_udemy_id").select(*COURSE_COLUMNS))


def rated_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course scorecard with the supplied word vectors; writes nothing."""
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    return course_scorecard_from(spark, data_dir, course_review_rows(spark, data_dir, catalogued_only=True), lexicon)


def course_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate each reviewed, catalogued course on four aspects from whitespace tokens.

    Stop words never match: the lexicon drops seeds that are English stop words,
    which is the same as removing stop words from every review first but costs
    nothing per review.  One row per course and distinct catalogue rating.
    Writes the scorecard as a table and as CSV with a header.
    """
    out = output_root(spark, data_dir, out_dir)
    card = write_parquet(rated_courses(spark, data_dir), f"{out}/course_scorecard")
    write_csv(card, f"{out}/course_scorecard_csv")
    return card


def course_scorecard_fitted(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            seed: int = 7) -> DataFrame:
    """Course scorecard with 10-dimensional vectors fitted on the kept reviews' tokens.

    The vectors are trained on the token lists after stop-word removal of the
    reviews of catalogued courses only.
    """
    out = output_root(spark, data_dir, out_dir)
    reviews = course_review_rows(spark, data_dir, catalogued_only=True).select("course_id", "comment")
    reviews = reviews.persist(StorageLevel.MEMORY_AND_DISK)
    corpus = reviews.select(remove_stop_words(space_tokens("comment")).alias("tokens"))
    vectors = write_parquet(
        fit_vectors(corpus, "tokens", dim=10, seed=seed),
        f"{out}/course_word_vectors_{seed}")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    card = write_parquet(course_scorecard_from(spark, data_dir, reviews, lexicon),
                         f"{out}/course_scorecard_fitted_{seed}")
    write_csv(card, f"{out}/course_scorecard_fitted_{seed}_csv")
    reviews.unpersist()
    return card


def review_aspect_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eight aspect scores and the polarity of every international-site review row."""
    reviews = course_review_rows(spark, data_dir, catalogued_only=False)
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    scored = with_scores(reviews.select("review_id", "course_id", space_tokens("comment").alias("tokens")),
                         "tokens", lexicon_map(lexicon))
    return scored.drop("tokens").withColumn("polarity", F.col("polarity").cast("int"))


# ---------------------------------------------------------------- lexicon reports

def seed_weight_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weight of every aspect seed in both lookup modes, from the supplied vectors."""
    seeds = read_table(spark, data_dir, "aspect_seeds")
    weights = seed_weights(seeds, read_table(spark, data_dir, "word_vectors"))
    return seeds.join(weights, "word", "left").select(
        "language", "aspect", "polarity", "word",
        F.coalesce("weight_by_word", F.lit(0.0)).alias("weight_by_word"),
        F.coalesce("weight_by_vector", F.lit(0.0)).alias("weight_by_vector"))


def nearest_words(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  k: int = 10) -> DataFrame:
    """The ``k`` most similar other words of each distinct seed word that has a vector."""
    vectors = read_table(spark, data_dir, "word_vectors")
    seeds = read_table(spark, data_dir, "aspect_seeds").select("word").distinct()
    queries = vectors.join(seeds, "word", "left_semi")
    ranked = top_neighbours(similarity_pairs(queries, vectors), F.lit(k), k, include_self=False)
    return ranked.select("word", F.col("rank").cast("int"), "neighbour", "cosine")


def _max_length(words: DataFrame) -> int:
    value = words.select(F.max(F.length("word"))).first()[0]
    return int(value or 0)


# ---------------------------------------------------------------- serving views

def combined_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both sites' scorecards as one serving table keyed by course and platform."""
    out = output_root(spark, data_dir, out_dir)
    lectures = rated_lectures(spark, data_dir).select(
        F.col("lecture_id").alias("course_id"), "lecture_type", "level", "teaching_quality",
        "reference", "practice", "good", "bad", "rating")
    courses = rated_courses(spark, data_dir).select(
        F.col("lecture_udemy_id").alias("course_id"), F.lit("UDEMY").alias("lecture_type"), "level",
        "teaching_quality", "reference", "practice", "good", "bad", "rating")
    return write_parquet(lectures.unionByName(courses), f"{out}/serving_scorecard")


def course_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One display row per English course: title, aspect ratings, counts and five tags."""
    from coursesight.plans.keywords import english_tags

    courses = read_table(spark, data_dir, "courses").where(F.col("language") == "English")
    titles = courses.groupBy("id").agg(
        F.min_by("title", F.struct("category", "subcategory")).alias("title"))
    card = rated_courses(spark, data_dir)
    best = card.groupBy(F.col("lecture_udemy_id").alias("id")).agg(F.max_by(
        F.struct("level", "teaching_quality", "reference", "practice", "good", "bad"),
        F.struct(F.col("rating").isNotNull(), F.col("rating"))).alias("s"))
    tags = english_tags(spark, data_dir)
    return (titles.join(best, "id", "left").join(tags, "id", "left")
            .select("id", "title", "s.level", "s.teaching_quality", "s.reference", "s.practice",
                    "s.good", "s.bad", *[f"topword{i}" for i in range(1, 6)]))


def scorecard_serving_export(spark: SparkSession, data_dir: str, url: str, table: str,
                             properties: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Overwrite the serving database's lecture detail table with the lecture scorecard."""
    from coursesight.sources.jdbc import overwrite_table

    card = lecture_scorecard(spark, data_dir, out_dir)
    overwrite_table(card, url, table, properties, num_partitions=8)
    return card


def course_aspect_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aspect ratings of each catalogued course per calendar quarter of review creation.

    Scoring is the course scorecard's; normalisation runs within each
    (course, quarter), so the ratings show how the course's perceived level,
    teaching, material and practice move over time.  Reviews without a creation
    time are left out.
    """
    reviews = course_review_rows(spark, data_dir, catalogued_only=True).where(F.col("created").isNotNull())
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    rows = reviews.select("course_id", F.date_trunc("quarter", "created").cast("date").alias("quarter"),
                          space_tokens("comment").alias("tokens"))
    scored = with_scores(rows, "tokens", lexicon_map(lexicon))
    trend = course_ratings(scored, ["course_id", "quarter"])
    return trend.select("course_id", "quarter", "level", "teaching_quality", "reference", "practice",
                        "good", "bad")


def instructor_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aspect ratings per instructor over the reviews of all their catalogued courses.

    Reviews are scored as in the course scorecard and normalised within each
    instructor, so the ratings compare instructors rather than single courses.
    Instructors are told apart by their URL, as some have no name.  A review counts once
    for every instructor listed for its course.
    """
    reviews = course_review_rows(spark, data_dir, catalogued_only=False)
    courses = read_table(spark, data_dir, "courses")
    owners = courses.select(F.col("id").alias("course_id"), "instructor_url").distinct()
    names = courses.groupBy("instructor_url").agg(F.min("instructor_name").alias("instructor_name"))
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    scored = with_scores(reviews.select("course_id", space_tokens("comment").alias("tokens")),
                         "tokens", lexicon_map(lexicon))
    owned = scored.drop("tokens").join(owners, "course_id")
    return course_ratings(owned, "instructor_url").join(names, "instructor_url").select(
        "instructor_url", "instructor_name", "level", "teaching_quality", "reference", "practice", "good", "bad")


def category_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aspect ratings per catalogue category and subcategory over their courses' reviews.

    Shows which subjects reviewers find hard, poorly documented or short of
    practice.  A course listed under two categories counts in both.
    """
    reviews = course_review_rows(spark, data_dir, catalogued_only=False)
    listed = (read_table(spark, data_dir, "courses")
              .select(F.col("id").alias("course_id"), "category", "subcategory").distinct())
    vectors = read_table(spark, data_dir, "word_vectors")
    lexicon = weighted_lexicon(seeds_of(spark, data_dir, "en"), vectors, "weight_by_vector",
                               drop_stop_words=True)
    scored = with_scores(reviews.select("course_id", space_tokens("comment").alias("tokens")),
                         "tokens", lexicon_map(lexicon))
    placed = scored.drop("tokens").join(listed, "course_id")
    return course_ratings(placed, ["category", "subcategory"]).select(
        "category", "subcategory", "level", "teaching_quality", "reference", "practice", "good", "bad")
