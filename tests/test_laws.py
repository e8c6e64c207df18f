"""Properties of the jobs whose exact output depends on a fitted model, and
brute-force checks of the user profiles."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coursesight.plans import languages, profiles, scorecards
from coursesight.sources.tables import read_table
from tests.conftest import data_root


def review_counts(spark, data_dir, table, key, catalogue=None):
    df = read_table(spark, data_dir, table)
    if catalogue is not None:
        df = df.join(catalogue, key, "left_semi")
    return {r[0]: r[1] for r in df.groupBy(key).count().collect()}


@pytest.mark.parametrize("job, table, key", [
    ("lecture_scorecard_fitted", "lecture_reviews", "lecture_id"),
    ("course_scorecard_fitted", "course_reviews", "course_id"),
])
def test_fitted_scorecards_keep_their_laws(spark, out_dir, job, table, key):
    data_dir = os.path.join(data_root(), "odd")
    fn = getattr(scorecards, job)
    first = fn(spark, data_dir, out_dir, seed=3).collect()
    again = fn(spark, data_dir, out_dir + "-again", seed=3).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    catalogue = None
    if table == "course_reviews":
        catalogue = read_table(spark, data_dir, "courses").select(F.col("id").alias(key)).distinct()
    counts = review_counts(spark, data_dir, table, key, catalogue)
    id_col = "lecture_id" if key == "lecture_id" else "lecture_udemy_id"
    for r in first:
        aspects = [r["level"], r["teaching_quality"], r["reference"], r["practice"]]
        assert all(1.0 <= a <= 5.0 for a in aspects)
        assert r["good"] >= 0 and r["bad"] >= 0
        assert r["good"] + r["bad"] == counts[r[id_col]]
        if counts[r[id_col]] == 1:
            assert aspects == [3.0, 3.0, 3.0, 3.0]


def test_title_language_beats_majority(spark, out_dir):
    from coursesight.session import output_root

    data_dir = os.path.join(data_root(), "sf0.01")
    labels = languages.detect_title_language(spark, data_dir, out_dir, seed=42)
    assert labels.count() == read_table(spark, data_dir, "courses").count()
    acc = spark.read.parquet(output_root(spark, data_dir, out_dir) + "/language_model_42_accuracy").first()
    assert acc["accuracy"] >= acc["majority_accuracy"] + 0.10


def test_review_language_laws(spark, out_dir):
    data_dir = os.path.join(data_root(), "odd")
    labelled = languages.review_languages(spark, data_dir).cache()
    assert labelled.count() == read_table(spark, data_dir, "course_reviews").count()
    blank = labelled.where(F.col("comment").isNull() | (F.trim("comment") == ""))
    assert blank.where(F.col("language") != "Unknown").count() == 0
    hangul_only = labelled.where(F.col("comment").rlike(r"^[\s\p{IsHangul}]*\p{IsHangul}[\s\p{IsHangul}]*$"))
    assert hangul_only.count() > 0
    assert hangul_only.where(F.col("language") != "Korean").count() == 0
    per_text = labelled.groupBy("comment").agg(F.countDistinct("language").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0


def test_sentiment_label_follows_class(spark, out_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    result = languages.review_sentiment(spark, data_dir, out_dir)
    rows = result.collect()
    assert rows and all(r["language"] == "English" for r in rows)
    assert all(r["sentiment_label"] == ("positive" if r["sentiment"] > 2 else "negative") for r in rows)
    assert all(0 <= r["sentiment"] <= 4 for r in rows)


def test_sentiment_model_beats_the_most_common_stars(spark, out_dir):
    data_dir = os.path.join(data_root(), "sf0.01")
    counts = languages.sentiment_evaluation(spark, data_dir).collect()
    assert sorted(counts) == sorted(languages.sentiment_evaluation(spark, data_dir).collect())
    per_stars = {}
    for r in counts:
        per_stars[r["stars"]] = per_stars.get(r["stars"], 0) + r["comments"]
    held_out = read_table(spark, data_dir, "rated_comments").where("split = 'test' and stars between 1 and 5")
    assert per_stars == {r[0]: r[1] for r in held_out.groupBy("stars").count().collect()}
    assert sum(r["comments"] for r in counts if r["stars"] == r["sentiment"] + 1) > max(per_stars.values())


def test_sentiment_ignores_case_punctuation_and_what_follows_64_words(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    model = languages.fit_sentiment_model(languages.rated_comments(spark, data_dir))
    words = "great helpful boring course clear waste excellent poor".split() * 8
    texts = [" ".join(words), "  ".join(words).upper() + "!!!", ", ".join(words) + " poor waste" * 50]
    rows = spark.createDataFrame([(t,) for t in texts], "comment string").select(
        languages.sentiment_features(languages.normalize_text("comment")).alias("features"))
    assert model.predict(rows, "features", "predicted").select("predicted").distinct().count() == 1


def brute_force_profiles(enrol: pd.DataFrame, tags: pd.DataFrame):
    weights = [3.0, 2.5, 2.0, 1.5, 1.0]
    kept = enrol[enrol["platform"] == "udemy"].merge(tags, left_on="lecture_id", right_on="id")
    totals, first_seen, group_first = {}, {}, {}
    for row in kept.sort_values("seq").itertuples():
        group = (row.user_id, row.platform, row.name)
        group_first.setdefault(group, row.seq)
        for slot in range(5):
            tag = getattr(row, f"topword{slot + 1}")
            if tag is None or pd.isna(tag):
                continue
            key = group + (tag,)
            totals[key] = totals.get(key, 0.0) + weights[slot]
            first_seen.setdefault(key, (row.seq, slot + 1))
    chosen = {}
    for group, seq in sorted(group_first.items(), key=lambda kv: kv[1]):
        chosen.setdefault(group[0], group)
    result = {}
    for user, group in chosen.items():
        tagged = [(k[3], w) for k, w in totals.items() if k[:3] == group]
        tagged.sort(key=lambda tw: (-tw[1], first_seen[group + (tw[0],)], tw[0]))
        top = [t for t, _ in tagged[:5]] + [None] * (5 - min(5, len(tagged)))
        result[user] = (group[1], group[2], *top)
    return totals, result


def test_profiles_match_brute_force(spark, out_dir):
    data_dir = os.path.join(data_root(), "odd")
    got = {r["user_id"]: tuple(r)[1:] for r in profiles.user_profiles(spark, data_dir, out_dir).collect()}
    weights = {(r["user_id"], r["name"], r["tag"]): r["weight"]
               for r in profiles.user_tag_weights(spark, data_dir, out_dir).collect()}
    tags = profiles.course_tags(spark, data_dir).toPandas()
    enrol = read_table(spark, data_dir, "enrolments").toPandas()
    totals, expected = brute_force_profiles(enrol, tags)
    assert got == expected
    assert weights == {(k[0], k[2], k[3]): w for k, w in totals.items()}
