"""Column functions and sources on small made-up rows, including awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursesight.functions.text import (
    normalize_text, parse_number, read_list_column, split_list, whitespace_words,
)
from coursesight.plans.reviews import rating_check
from coursesight.sources.csv import read_csv, write_csv


def test_parse_number(spark):
    df = spark.createDataFrame([(" 4.5 ",), ("5",), ("N/A",), ("",), (None,), ("abc",), ("1e3",), (".5",)],
                               "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [4.5, 5.0, None, None, None, None, None, 0.5]


def test_rating_check_accepts_and_rejects(spark):
    df = spark.createDataFrame([(" 4.0 ",), ("n/a",), ("",), (None,), ("7",), ("0",), ("bad",)], "rating string")
    rating, reason = rating_check("rating")
    got = [tuple(r) for r in df.select(rating, reason).collect()]
    assert got == [(4.0, None), (None, None), (None, None), (None, None),
                   (None, "out_of_range"), (None, "out_of_range"), (None, "not_a_number")]


def test_split_list_and_words(spark):
    df = spark.createDataFrame([("a, b,,  c ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(split_list("t")).collect()] == [["a", "b", "c"], [], []]
    df = spark.createDataFrame([("  two\tword\nlines  ",), (None,)], "t string")
    assert [r[0] for r in df.select(whitespace_words("t")).collect()] == [["two", "word", "lines"], []]


def test_normalize_text_keeps_unicode_letters(spark):
    df = spark.createDataFrame([("Great course!!! 강의 최고 :) fácil_2",)], "t string")
    assert df.select(normalize_text("t")).first()[0] == "great course 강의 최고  fácil_2"


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up review comments with quotes, commas, new lines and padding.
    rows = [(1, 'said "great", then left'), (2, "line one\nline two"), (3, ""), (4, None),
            (5, "  padded  "), (6, '""'), (7, "\\N"), (8, "쉼표, 와 \"따옴표\"")]
    df = spark.createDataFrame(rows, "course_id long, comment string")
    path = str(tmp_path / "csv")
    write_csv(df, path, max_records_per_file=3)
    back = read_csv(spark, path, "course_id bigint, comment string")
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])
    assert back.select(F.input_file_name()).distinct().count() >= 3


def test_read_list_column(spark):
    df = spark.createDataFrame([("['python', \"web dev\", 'c++']",), ("[]",), ("not a list",), (None,)], "t string")
    got = [r[0] for r in df.select(read_list_column("t")).collect()]
    assert got == [["python", "web dev", "c++"], [], None, None]


def test_python_lists_come_back_as_they_were(spark):
    """Made-up keywords with every quote, bracket and escape that a list's text can hold."""
    lists = [["it's", '"quoted"', "both ' and \""], ["a\\b", "tab\t", "line\nfeed", "\x00\x1f\x7f", "\u2028"], ["[x, 'y']", ", ", ""],
             ["한국어", "é", "\U0001f600"], ["\\'", "\\\\"], []]
    wrong = ["['open'", "[1]", "['a', None]", "('a',)", "{'a'}", "['a' 'b' + 'c']", "__import__('os')", "", "[" * 5000, None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*map(repr, lists), *wrong])], "i int, t string")
    got = [r[1] for r in df.select("i", read_list_column("t")).orderBy("i").collect()]
    assert got == lists + [None] * len(wrong)
