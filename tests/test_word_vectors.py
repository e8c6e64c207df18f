"""Fitted word vectors: repeatable under any partitioning, and alike for words that share contexts."""

import os

import numpy as np

from coursesight.operators.vectors import fit_word_vectors
from coursesight.plans import keywords, profiles, scorecards
from tests.conftest import data_root


def made_up_sentences() -> list[tuple[list[str]]]:
    """Sentences made up for the test: cat and dog stand among the same words, as do red and blue."""
    draw = np.random.default_rng(1)
    rows = []
    for _ in range(300):
        pet, colour = draw.choice(["cat", "dog"]), draw.choice(["red", "blue"])
        rows.append(([str(pet), *map(str, draw.choice(["eats", "sleeps", "runs", "barks"], 3))],))
        rows.append(([str(colour), *map(str, draw.choice(["paint", "light", "wall", "dress"], 3))],))
    return rows + [(["alone"],), ([],), (None,), ([None, "cat"],)]


def test_vectors_repeat_and_follow_contexts(spark):
    rows = spark.createDataFrame(made_up_sentences(), "tokens array<string>")
    one, eight = ({r.word: r.vector for r in fit_word_vectors(rows.repartition(n), "tokens", 100, 7).collect()} for n in (1, 8))
    assert one == eight and set(one) == {t for (ts,) in made_up_sentences() for t in ts or [] if t}
    assert all(len(v) == 100 and np.isfinite(v).all() for v in one.values()) and not any(one["alone"])
    cosine = lambda a, b: np.dot(one[a], one[b]) / np.linalg.norm(one[a]) / np.linalg.norm(one[b])
    assert min(cosine("cat", "dog"), cosine("red", "blue")) > 0.5 > max(cosine("cat", "red"), cosine("dog", "blue"))


def test_fitted_jobs_keep_their_laws(spark, out_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    vectors = {r.word: r.vector for r in scorecards.fit_word_vectors(spark, data_dir, out_dir).collect()}
    near = scorecards.similar_words_fitted(spark, data_dir, out_dir).collect()
    assert near and all(r.neighbour in vectors and r.neighbour != r.word and abs(r.cosine) <= 1 + 1e-9 for r in near)
    counts = {r.word: 0 for r in near}
    for r in near:
        counts[r.word] += 1
    assert all(n == min(len(word), len(vectors) - 1) for word, n in counts.items())
    for card in (scorecards.lecture_scorecard_fitted(spark, data_dir, out_dir), scorecards.course_scorecard_fitted(spark, data_dir, out_dir)):
        rows = card.collect()
        assert rows and all(1 <= r[c] <= 5 for r in rows for c in ("level", "teaching_quality", "reference", "practice"))


def test_results_survive_jobs_that_build_on_them(spark, out_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    tags = keywords.course_tags_en(spark, data_dir, out_dir)
    profiles.user_profiles(spark, data_dir, out_dir)
    assert tags.count() > 0


def test_contexts_are_summed_before_they_leave_a_task():
    import numpy as np
    import pyarrow as pa

    from coursesight.operators.vectors import _context_sums

    # Words and hashes made up for the test: of a hash, the lowest two bits give the signs.
    rows = [["a", "b", None, "a"], ["c"], ["b", "a"] * 40]
    hashes = {"a": 0, "b": 1, "c": 2, None: 3}
    batch = pa.RecordBatch.from_arrays([pa.array(rows), pa.array([[[hashes[w]] for w in row] for row in rows], pa.list_(pa.list_(pa.int64())))], ["t", "h"])
    (found,) = _context_sums(2, 2)(iter([batch]))
    expected = {w: np.zeros(3, int) for w in "abc"}
    for row in rows:
        for i, w in enumerate(row):
            near = [x for j, x in enumerate(row) if x and 0 < abs(i - j) <= 2]
            if w:
                expected[w] += [len(near), *(sum(1 - 2 * (hashes[x] >> bit & 1) for x in near) for bit in (0, 1))]
    assert {r["word"]: [r["n"], *r["sums"]] for r in found.to_pylist()} == {w: x.tolist() for w, x in expected.items()}
