"""Jobs that are run again, or after a run that was stopped."""

import os

from coursesight.functions.text import parse_number, split_list
from coursesight.plans import reviews


def test_empty_and_null_categories_keep_apart(spark, out_dir, tmp_path):
    row = "id bigint, title string, category string, subcategory string, language string"
    courses = spark.createDataFrame([(1, "a", "", "s", "en"), (2, "b", None, "s", "en"), (3, "c", "x", "s", "en")], row)
    courses.write.parquet(f"{tmp_path}/courses.parquet")
    assert {r.id: r.category for r in reviews.courses_by_category(spark, str(tmp_path), out_dir).collect()} == {1: "", 2: None, 3: "x"}
    assert spark.read.parquet(f"{out_dir}/courses_by_category/category=(empty)").first().id == 1


def test_any_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t4.5 \n", "\ta ,　b\n, ")], "n string, l string").select(parse_number("n"), split_list("l")).first()
    assert tuple(row) == (4.5, ["a", "b"])
