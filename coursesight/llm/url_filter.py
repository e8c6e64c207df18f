"""Judging URLs by a short list of rules and, where none fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_URLS = 20_000
_FEATURES = 1 << 14
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_column(rules: dict[str, str], then) -> Column:
    """``then(rule)`` of the longest rule that fits host and path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(then(rule))).otherwise(found)
    return found


def _ngrams(column: str, mark: str) -> Column:
    """All substrings of 3 and 4 characters of the marked text."""
    text = F.concat(F.lit(mark), F.col(column), F.lit(mark))
    return F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - (n - 1))), lambda i, n=n: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))
        for n in (3, 4)]))


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", F.concat(_ngrams("host", "^"), _ngrams("path", "$")))
    return HashingTF(numFeatures=_FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None,
               url: str = "url", training_urls: int = TRAINING_URLS) -> DataFrame:
    """The columns of ``pages`` as a struct ``row``, with ``host``, ``path``, the longest
    ``rule`` that fits (null if none does), the ``verdict``, ``allow`` or ``block``, and the
    classifier's ``block_score``.

    ``rules`` maps rules such as ``example.com/de/`` to verdicts.  A rule fits its host and
    all subdomains where the path starts with the rule's.  ``labelled`` has ``url`` and
    ``verdict``; at most ``training_urls`` of its distinct rows, picked by hash, train the
    classifier.  Without it, the URLs of ``pages`` that rules decide are its labels, and
    it carries the rules over to URLs that look alike.

    A null URL and one without ``://`` have empty host and path and are judged like any
    other; repeated rows all come back; if the labels hold one verdict only, or
    none, it is every URL's, or ``allow``.
    """
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), F.col(f"`{url}`").cast("string").alias("url"))
    judged = judged.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", _rule_column(rules, str)).withColumn("by_rule", _rule_column(rules, rules.get))
    if labelled is None:
        known = judged.where("by_rule is not null").select("host", "path", F.col("by_rule").alias("verdict"))
    else:
        known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict")
    known = (known.where("verdict in ('allow', 'block')").distinct().withColumn("h", F.xxhash64("host", "path"))
             .orderBy("h", "verdict").limit(training_urls).persist())
    verdicts = {r.verdict for r in known.select("verdict").distinct().collect()}
    if len(verdicts) < 2:
        scored = judged.withColumn("block_score", F.lit(float("block" in verdicts)))
    else:
        training = _features(known.withColumn("label", (F.col("verdict") == "block").cast("double")))
        model = LogisticRegression(maxIter=40, regParam=1e-3, probabilityCol="probability").fit(training)
        scored = model.transform(_features(judged)).withColumn("block_score", vector_to_array("probability")[1])
    known.unpersist()
    by_model = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("row", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "block_score")
