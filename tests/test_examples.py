"""Worked examples and brute-force checks built from small hand-made rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from coursesight.functions.text import space_tokens
from coursesight.operators.aspects import SCORE_COLUMNS, course_ratings, lexicon_map, with_scores
from coursesight.operators.morphology import MorphemeDictionary
from coursesight.operators.packing import pack_groups
from coursesight.plans.keywords import candidate_weights, pick_tags
from coursesight.plans.profiles import profiles_of, tag_totals, weighted_tags


def lexicon(spark, entries):
    rows = []
    for word, column, weight in entries:
        rows.append(tuple([word] + [weight if c == column else 0.0 for c in SCORE_COLUMNS]))
    schema = "word string, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_scorecard_example(spark):
    lex = lexicon(spark, [("easy", "level_pos", 2.0), ("hard", "level_neg", 1.0), ("code", "practice_pos", 0.5)])
    reviews = spark.createDataFrame(
        [(1, "easy easy"), (1, "hard"), (1, "easy hard"), (1, None),
         (2, "easy code"), (3, "code"), (3, ""), (4, "hard"), (4, "meh")],
        "course_id long, comment string")
    scored = with_scores(reviews.select("course_id", space_tokens("comment").alias("t")), "t", lexicon_map(lex))
    got = {r["course_id"]: r for r in course_ratings(scored, "course_id").collect()}
    expected = {1: (1.75, 3.0, 3, 1), 2: (3.0, 3.0, 1, 0), 3: (3.0, 5.0, 2, 0), 4: (1.0, 3.0, 1, 1)}
    for course, (level, practice, good, bad) in expected.items():
        r = got[course]
        assert r["level"] == pytest.approx(level)
        assert r["practice"] == pytest.approx(practice)
        assert r["teaching_quality"] == 3.0 and r["reference"] == 3.0
        assert (r["good"], r["bad"]) == (good, bad)


def test_course_tags_example(spark):
    docs = spark.createDataFrame(
        [(1, ["learn", "python", "fast", "web", "guide", "tips"]),
         (2, ["learn", "guide", "cooking"]), (3, ["learn", "x", "fast"])],
        "id long, keywords array<string>")
    dictionary = spark.createDataFrame([("python",), ("web",)], "term string")
    tags = {r["id"]: tuple(r)[1:] for r in pick_tags(docs, candidate_weights(docs), dictionary).collect()}
    assert tags[1] == ("python", "web", "tips", "fast", "guide")
    assert tags[2] == ("cooking", "guide", "learn", None, None)
    assert tags[3] == ("fast", "learn", "x", None, None)


def test_candidate_weights_are_unit_length(spark):
    docs = spark.createDataFrame(
        [(1, ["learn", "python", "python"]), (2, ["learn", "web"]), (3, ["a", "b"])],
        "id long, keywords array<string>")
    norms = candidate_weights(docs).groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert {r["id"] for r in norms} == {1, 2}
    assert all(r["n"] == pytest.approx(1.0) for r in norms)


def test_user_profile_example(spark):
    tags = spark.createDataFrame(
        [(1, "python", "web", "tips", "fast", "guide"), (2, "cooking", "guide", "learn", None, None),
         (3, None, None, None, None, None)],
        "id long, topword1 string, topword2 string, topword3 string, topword4 string, topword5 string")
    enrolments = spark.createDataFrame(
        [(1, 7, "udemy", "ann", 1), (2, 7, "udemy", "ann", 2),
         (3, 8, "udemy", "bob", 3), (4, 9, "inflearn", "cy", 1)],
        "seq long, user_id long, platform string, name string, lecture_id long")
    weighted = weighted_tags(enrolments, tags)
    totals = {r["tag"]: r["weight"] for r in tag_totals(weighted).where("user_id = 7").collect()}
    assert totals == {"guide": 3.5, "python": 3.0, "cooking": 3.0, "web": 2.5, "tips": 2.0,
                      "learn": 2.0, "fast": 1.5}
    profiles = {r["user_id"]: tuple(r)[3:] for r in profiles_of(weighted).collect()}
    assert profiles[7] == ("guide", "python", "cooking", "web", "tips")
    assert profiles[8] == (None,) * 5
    assert 9 not in profiles


def sequential_chunks(counts, threshold):
    chunk, filled, out = 1, 0, {}
    for key in sorted(counts):
        out[key] = chunk
        filled += counts[key]
        if filled >= threshold:
            chunk, filled = chunk + 1, 0
    return out


def test_group_packing_example(spark):
    counts = spark.createDataFrame([(k, 3) for k in range(1, 6)], "course_id long, row_count long")
    got = {r["course_id"]: r["chunk"] for r in pack_groups(counts, "course_id", "row_count", 4).collect()}
    assert [got[k] for k in range(1, 6)] == [1, 1, 2, 2, 3]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_group_packing_matches_sequential_scan(spark, seed):
    rnd = random.Random(seed)
    counts = {k: rnd.choice([1, 1, 2, 5, 40]) for k in rnd.sample(range(10_000), 300)}
    threshold = rnd.choice([3, 17, 60])
    df = spark.createDataFrame(list(counts.items()), "course_id long, row_count long")
    got = {r["course_id"]: r["chunk"] for r in
           pack_groups(df, "course_id", "row_count", threshold, partitions=7).collect()}
    assert got == sequential_chunks(counts, threshold)


def test_longest_prefix_tagging(spark):
    morphemes = MorphemeDictionary.from_table(spark.createDataFrame(
        [("강의", "NNG"), ("강", "NNG"), ("좋", "VA"), ("가", "JKS")], "surface string, tag string"))
    docs = spark.createDataFrame([("강의가 좋아요",), ("없는말 강",), (None,), ("",)], "text string")
    got = [r["t"] for r in docs.withColumns({"t": morphemes.content_tokens("text")}).collect()]
    assert got == [["강의", "좋"], ["강"], [], []]
