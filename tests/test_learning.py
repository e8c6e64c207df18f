"""Curricula, keyword files and exact quantiles against brute force on made-up rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from coursesight.operators.quantiles import exact_quantiles
from coursesight.plans import keywords, learning
from coursesight.plans.learning import best_matches
from coursesight.sources.csv import write_csv
from coursesight.sources.tables import read_table
from tests.compare import duck
from tests.conftest import data_root


def test_best_matches_equal_scoring_every_course(spark):
    """One user has taken most courses, one tag is on nearly all of them, and scores tie."""
    chance = random.Random(4)
    tags = {course: {"python"} if course % 9 else set() for course in range(120)}
    for own in tags.values():
        own.update(chance.sample(["web", "data", "sql", "ml", "go", "Web", "ios"], chance.randint(0, 6)))
    popularity = {course: chance.choice([None, 5, 5, 80, 900]) for course in tags if course % 10}
    wishes = {user: list(zip(chance.sample(["python", "web", "data", "sql", "ml", "go", "rare"], chance.randint(1, 5)), [3., 2.5, 2., 1.5, 1.]))
              for user in range(25)}
    taken = {(user, chance.randrange(120)) for user in range(25) for _ in range(user)} | {(3, course) for course in range(112)}
    got = best_matches(
        spark.createDataFrame(list(wishes.items()), "user_id int, interests array<struct<tag: string, weight: double>>"),
        spark.createDataFrame([(course, tag) for course, own in tags.items() for tag in own], "course_id int, tag string"),
        spark.createDataFrame(list(taken), "user_id int, course_id int"),
        spark.createDataFrame(list(popularity.items()), "course_id int, num_subscribers int"), length=4)
    want = []
    for user, wish in wishes.items():
        scored = [(-sum(w for tag, w in wish if tag in own), -(popularity.get(course) or -1), course)
                  for course, own in tags.items() if (user, course) not in taken]
        want += [(user, i + 1, course, -match) for i, (match, _, course) in enumerate(sorted(s for s in scored if s[0])[:4])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_more_users_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(learning, "WANTED_A_TASK", 40)
    users = spark.range(400).withColumnRenamed("id", "user_id")
    found = best_matches(
        users.withColumn("interests", F.expr("array(named_struct('tag', 'web', 'weight', 3D))")),
        spark.createDataFrame([(7, "web")], "course_id long, tag string"),
        users.limit(0).withColumn("course_id", F.lit(1)), spark.createDataFrame([(7, 1)], "course_id long, num_subscribers long"))
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in tasks) == 400 and len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_quantiles_of_groups_that_span_partitions(spark):
    chance = random.Random(8)
    values = {"many": [chance.randint(-50, 3000) for _ in range(4000)] + [7] * 1500, "one": [3], "two": [1, 2], None: [5, 5, 9]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs] + [("one", None)], "g string, v long")
    found = exact_quantiles(rows, ["g"], "v", {"p50": 50, "p99": 99}).collect()
    smallest = lambda vs, p: next(v for i, v in enumerate(sorted(vs), 1) if 100 * i >= p * len(vs))
    assert {tuple(r) for r in found} == {(g, len(vs), max(vs), smallest(vs, 50), smallest(vs, 99)) for g, vs in values.items()}


def test_tags_from_a_file_equal_those_from_the_catalogue(spark, out_dir, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    candidates = keywords.english_candidates(read_table(spark, data_dir, "courses")).collect()
    lines = [(r.id, repr(list(r.keywords))) for r in candidates] + [(-1, "no list"), (-2, None)]
    write_csv(spark.createDataFrame(lines, "id long, keywords string"), str(tmp_path / "file"))
    tags = keywords.tags_from_keyword_file(spark, str(tmp_path / "file"), data_dir, out_dir)
    assert sorted(tags.collect()) == sorted(keywords.english_tags(spark, data_dir).collect())
    assert sorted(r.id for r in spark.read.parquet(f"{out_dir}/quarantine_keyword_file").collect()) == [-2, -1]


def test_awkward_keywords_survive_the_file(spark, out_dir, tmp_path):
    """Made-up keywords with quotes, commas, brackets and backslashes."""
    items = ["it's", 'say "hi"', "a,b", "[x]", "back\\slash", "여행", "two\nlines"]
    write_csv(spark.createDataFrame([(1, repr(items[:5])), (2, repr(items[5:]))], "id long, keywords string"), str(tmp_path / "file"))
    tags = keywords.tags_from_keyword_file(spark, str(tmp_path / "file"), os.path.join(data_root(), "sf0.001"), out_dir)
    got = {r.id: {x for x in r[1:] if x is not None} for r in tags.collect()}
    assert got == {1: set(items[:5]), 2: set(items[5:])}


def test_backtest_builds_a_curriculum_only_where_one_changes(spark, monkeypatch):
    from coursesight.plans import learning

    seen, build = [], learning.curricula
    monkeypatch.setattr(learning, "curricula", lambda enrolments, *rest: seen.append(enrolments) or build(enrolments, *rest))
    folder = f"{data_root()}/sf0.001"
    learning.curriculum_backtest(spark, folder)
    years = spark.read.parquet(f"{folder}/enrolments.parquet").where("platform = 'udemy'").groupBy("user_id").agg(
        F.count_distinct(F.year("enrolled_at")).alias("n")).agg(F.sum(F.col("n") - 1)).first()[0]
    assert seen[0].select("user_id").distinct().count() == years
