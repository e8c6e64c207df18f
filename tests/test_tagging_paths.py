"""Tagging and scoring with dictionaries far larger than the usual ones."""

from coursesight.functions.text import space_tokens
from coursesight.operators.aspects import SCORE_COLUMNS, lexicon_map, with_scores
from coursesight.operators.morphology import MorphemeDictionary


def test_large_dictionary_tags_in_batch_and_stream(spark, tmp_path):
    surfaces = {f"w{i:x}": "NNG" if i % 2 else "VV" for i in range(30_000)}
    morphemes = MorphemeDictionary.from_table(spark.createDataFrame(list(surfaces.items()), "surface string, tag string"))
    texts = ["w1 w700 wzz  x\tw2f1-tail", "", None, "wbb7fff"]
    expected = [[next(w[:n] for n in range(len(w), 0, -1) if w[:n] in surfaces) for w in (t or "").split()
                 if any(w[:n] in surfaces for n in range(len(w) + 1))] for t in texts]
    spark.createDataFrame(list(enumerate(texts)), "i int, t string").write.parquet(f"{tmp_path}/in")
    columns = {"found": ("t", None)}
    tagged = morphemes.with_tagged(spark.read.parquet(f"{tmp_path}/in"), columns)
    assert [[x.surface for x in r.found] for r in tagged.orderBy("i").collect()] == expected
    stream = morphemes.with_tagged(spark.readStream.schema("i int, t string").parquet(f"{tmp_path}/in"), columns)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c")
             .trigger(availableNow=True).start(f"{tmp_path}/out"))
    query.awaitTermination()
    assert [[x.surface for x in r.found] for r in spark.read.parquet(f"{tmp_path}/out").orderBy("i").collect()] == expected


def test_large_lexicon_scores(spark):
    lexicon = spark.range(30_000).selectExpr("concat('s', id) AS word", *[f"double(id % {k + 2}) AS {c}" for k, c in enumerate(SCORE_COLUMNS)])
    scored = with_scores(spark.createDataFrame([("s3 s999 none s3",)], "t string"), space_tokens("t"), lexicon_map(lexicon)).first()
    assert [scored[c] for c in SCORE_COLUMNS] == [float(2 * (3 % k) + 999 % k) for k in range(2, 10)]
