"""Language identification and review sentiment.

The language model learns from the catalogue's declared languages (titles and
headlines) and labels titles and reviews; the sentiment model learns five star
classes from rated comments of other sites.  Both models are saved with their held-out
accuracy next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import normalize_text
from coursesight.operators.classify import (
    FittedClassifier, accuracy, fit_naive_bayes, holdout, language_features, language_label,
    sentiment_features,
)
from coursesight.operators.text_language import predicted_language
from coursesight.session import output_root, spread, write_parquet
from coursesight.sources.csv import write_csv
from coursesight.sources.tables import read_table

# Additive smoothing of the language model: small, as n-gram counts are sparse.
LANGUAGE_SMOOTHING = 0.1


def title_text(courses: DataFrame) -> DataFrame:
    return courses.withColumn("text", F.concat_ws(" ", "title", "headline")).withColumn(
        "features", language_features("text"))


def training_titles(courses: DataFrame) -> DataFrame:
    return title_text(courses).where(F.col("language").isNotNull() & (F.col("text") != ""))


def fit_language_model(courses: DataFrame) -> FittedClassifier:
    return fit_naive_bayes(training_titles(courses), "features", "language", smoothing=LANGUAGE_SMOOTHING)


def detect_title_language(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          seed: int = 42) -> DataFrame:
    """Train on 80% of course ids, report held-out accuracy, label every title.

    The model is saved as a table-backed Spark ML pipeline; the accuracy
    (with the majority-class baseline) is written as a one-row table.
    """
    out = output_root(spark, data_dir, out_dir)
    courses = read_table(spark, data_dir, "courses")
    labelled = training_titles(courses)
    model = fit_naive_bayes(labelled.where(~holdout("id", seed)), "features", "language",
                            smoothing=LANGUAGE_SMOOTHING)
    model.model.write().overwrite().save(f"{out}/language_model_{seed}")
    predicted = predicted_language(spark, model, "text")
    test = labelled.where(holdout("id", seed)).withColumn("predicted", predicted)
    write_parquet(accuracy(test, "language", "predicted"), f"{out}/language_model_{seed}_accuracy")
    return title_text(courses).select("id", "category", language_label("text", predicted).alias("language"))


def review_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """review_id, course_id, comment, rating and the detected language of every review row."""
    model = fit_language_model(read_table(spark, data_dir, "courses"))
    reviews = spread(read_table(spark, data_dir, "course_reviews"))
    return reviews.select("review_id", "course_id", "comment", "rating",
                          language_label("comment", predicted_language(spark, model, "comment")).alias("language"))


def detect_review_language(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A language label for every course review row, from the title-trained model."""
    return review_languages(spark, data_dir).select("review_id", "course_id", "language")


def review_language_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review rows per detected language."""
    return (detect_review_language(spark, data_dir).groupBy("language")
            .agg(F.count(F.lit(1)).alias("review_count")))


def rated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rated comments with their features; ``label`` is the class 0..4, one below the stars."""
    rated = read_table(spark, data_dir, "rated_comments").where(F.col("stars").between(1, 5))
    return rated.select("comment_id", "split", "stars", sentiment_features(normalize_text("comment")).alias("features"),
                        (F.col("stars") - 1).cast("string").alias("label"))


def fit_sentiment_model(rated: DataFrame) -> FittedClassifier:
    """Five star classes, learned from the comments of the training split."""
    return fit_naive_bayes(rated.where(F.col("split") == "train"), "features", "label")


def held_out(model: FittedClassifier, rated: DataFrame) -> DataFrame:
    """Comments that the model was not trained on, with their ``predicted`` class."""
    return model.predict(rated.where(F.col("split") == "test"), "features", "predicted")


def sentiment_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many held-out comments of each number of stars the sentiment model puts in each class."""
    rated = rated_comments(spark, data_dir)
    return (held_out(fit_sentiment_model(rated), rated)
            .groupBy("stars", F.col("predicted").cast("int").alias("sentiment")).agg(F.count(F.lit(1)).alias("comments")))


def review_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-class sentiment of each English review, by a model of star-rated comments.

    Writes the model's accuracy on comments held out from training, and the labelled
    reviews as one CSV folder.
    """
    out = output_root(spark, data_dir, out_dir)
    rated = rated_comments(spark, data_dir)
    model = fit_sentiment_model(rated)
    write_parquet(accuracy(held_out(model, rated), "label", "predicted"), f"{out}/sentiment_model_accuracy")
    # Labels are written before filtering: a filter on the predicted language
    # would otherwise be pushed below the prediction and run the model twice.
    labelled_reviews = write_parquet(review_languages(spark, data_dir), f"{out}/review_languages")
    reviews = labelled_reviews.where(F.col("language") == "English").withColumn(
        "features", sentiment_features(normalize_text("comment")))
    sentiment = F.col("predicted").cast("int")
    result = model.predict(reviews, "features", "predicted").select(
        "review_id", "course_id", "comment", "language", sentiment.alias("sentiment"),
        F.when(sentiment > 2, F.lit("positive")).otherwise(F.lit("negative")).alias("sentiment_label"))
    result = write_parquet(result, f"{out}/review_sentiment")
    write_csv(result, f"{out}/review_sentiment_csv")
    return result


def sentiment_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positive and negative predicted reviews per course."""
    labelled = review_sentiment(spark, data_dir, out_dir)
    return labelled.groupBy("course_id").agg(
        F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative"))
