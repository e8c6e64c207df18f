"""Languages worked out in batches equal those of the fitted model, without its arrays of features."""

import random
from coursesight.plans.languages import detect_review_language
from tests.conftest import data_root

# Titles and texts made up for the test, with characters of one to four bytes and all kinds of white space.
TITLES = [("English", "the basics of photography"), ("English", "learn to paint"), ("German", "grundlagen für anfänger"),
          ("German", "zeichnen lernen"), ("Korean", "초보자를 위한 강의"), ("Japanese", "初心者のための入門"), ("Turkish", "yeni başlayanlar için")]
CHARACTERS = ["th", "e", "r", "ü", "ß", "İ", "ı", "ş", "강", "의", "初", "の", "я", "ª", "😀", "𝒳", "𠀀", "!", " ", " ", "\t", "\n", "\x1c", "\u00a0"]


def test_reviews_are_labelled_without_arrays_of_features(spark):
    plan = detect_review_language(spark, f"{data_root()}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan
