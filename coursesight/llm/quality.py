"""Document quality from a text classifier and from the site a document comes from.

The classifier is a logistic regression on which words a text has and what it
looks like.  Sites are judged by hierarchical empirical Bayes: the mean quality
of a path is shrunk towards that of its host, and a host's towards that of the
corpus, the more the fewer documents there are.  A document's posterior odds are
those of its path times the evidence of its text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.llm.batches import bound_batches, tidy

TRAINING_DOCUMENTS = 8_000
LEAST_QUALITY = 0.5
_WORDS = 1 << 17   # hashed words
_LEVELS = 16       # steps of each measure of a text's looks
_SMALL = 200_000   # sites that are sent to all tasks
_RARE = 5          # words of fewer training documents are ignored

_CLASSES = np.zeros(256, np.int64)  # of bytes: 0 letters of other scripts and the rest
_CLASSES[[*range(ord("a"), ord("z") + 1)]] = 1
_CLASSES[[*range(ord("A"), ord("Z") + 1)]] = 2
_CLASSES[[*range(ord("0"), ord("9") + 1)]] = 3
_CLASSES[[*b" \t\n\v\f\r"]] = 4
_CLASSES[[*b".,;:'\"()?-"]] = 5
_CLASSES[[*b"!#$%&*+/<=>@[\\]^_`{|}~"]] = 6


def features(text: bytes | None) -> np.ndarray:
    """Numbers of the hashed words of a text and of what it looks like, each once."""
    from xxhash import xxh32_intdigest

    text = text or b""
    words = text.lower().split()
    hashed = np.fromiter((xxh32_intdigest(w.strip(b".,;:!?\"'()")) % _WORDS for w in set(words)), np.int64)
    shares = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=7) / max(1, len(text))
    again = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    looks = [*shares, again, min(len(words), 1000) / 1000, min(len(text) / max(1, len(words)), 32) / 32]
    steps = np.minimum((np.sqrt(looks) * _LEVELS).astype(np.int64), _LEVELS - 1)
    return np.concatenate((np.unique(hashed), _WORDS + np.arange(len(looks)) * _LEVELS + steps))


_FEATURES = _WORDS + 10 * _LEVELS


def fit(rows: list[np.ndarray], good: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression on present features, and the log-odds of a good document."""
    base = float(np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5)))
    weights = np.zeros(_FEATURES)
    if not 0 < good.sum() < len(good):
        return weights, base
    lengths, at = np.array([len(r) for r in rows]), np.concatenate(rows)
    common = np.bincount(at, minlength=_FEATURES) >= _RARE
    row = np.repeat(np.arange(len(rows)), lengths)[common[at]]
    at = at[common[at]]
    mean, spread = np.zeros(_FEATURES), np.zeros(_FEATURES)
    for step in range(1, steps + 1):  # Adam, on all rows at once
        odds = base + np.bincount(row, weights[at], len(rows))
        slope = np.bincount(at, (1 / (1 + np.exp(-odds)) - good)[row], _FEATURES) / len(rows) + 2e-4 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights, base


def train(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
          doc_id: str = "doc_id", text: str = "text") -> Callable[[str], object]:
    """A function that turns a text column into the evidence for a good document, as log-odds.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic`` (1 is not).  At most
    ``training_documents`` labelled documents, picked by hash, are read to the driver.
    """
    bound_batches(documents)
    known = (labels.where("doc_id is not null and (quality is not null or toxic = 1)")
             .groupBy("doc_id").agg(F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1), 1).otherwise(0)).alias("good"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents))
    texts = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def describe(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.int64()))],
                                             ["good", "features"])

    sample = (texts.join(F.broadcast(known), "doc_id").select("good", "text")
              .mapInArrow(tidy(describe), "good int, features array<bigint>").toArrow())
    weights, _ = fit([np.array(x.values) for x in sample["features"]], sample["good"].to_numpy()) if len(sample) else (np.zeros(_FEATURES), 0)
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights[features(t.as_py())].sum()) for t in texts], pa.float64())

    # Never null. Unless the plan knows that, a condition on the evidence first works it out once more to drop nulls.
    return lambda column: F.coalesce(evidence(F.col(column).cast("binary")), F.lit(0.0))


def _strength(groups: DataFrame, mean: str) -> float:
    """How many documents' worth a parent's mean counts in its groups, from how far their means lie from it."""
    p = F.col("good") / F.col("n")
    found = groups.agg(F.sum(F.col("n") * (p - F.col(mean)) ** 2).alias("between"), F.count("*").alias("groups"),
                       F.sum("n").alias("n"), F.sum(F.col("n") * F.col(mean) * (1 - F.col(mean))).alias("within")).first()
    if not found.n or not found.within:
        return 1.0
    within = found.within / found.n
    excess = (found.between - found.groups * within) / found.n
    return float(min(max(within / excess if excess > 0 else 1e4, 1.0), 1e4))


def judge_quality(documents: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                  doc_id: str = "doc_id", text: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The columns of ``documents`` as a struct ``row``, with the log-odds ``evidence`` of its
    text, ``site_quality``, the share of good documents expected of its path, and
    ``quality``, the probability that the document is good.

    Null and empty texts are judged by their looks like any other; null hosts and paths
    are sites of their own; repeated rows all come back; an empty table gives no rows.
    If the labels hold one class only, or none, texts give no evidence.
    """
    evidence = train(documents, labels, training_documents, doc_id, text)
    site = [F.col(f"`{host}`").alias("host"), F.col(f"`{path}`").alias("path")]
    good = labels.agg(F.avg(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1), 1.0).otherwise(0.0))).first()[0]
    prior = min(max(good if good is not None else 0.5, 0.01), 0.99)
    odds = float(np.log(prior / (1 - prior)))
    paths = (documents.select(*site, evidence(f"`{text}`").alias("evidence"))
             .groupBy("host", "path").agg(F.sum(1 / (1 + F.exp(-F.col("evidence") - odds))).alias("good"), F.count("*").alias("n")).persist())
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    hosts = hosts.withColumn("all", F.lit(total.good / total.n if total.n else prior))
    m = _strength(hosts, "all")
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("good") + m * F.col("all")) / (F.col("n") + m)).alias("host_quality"))
    paths_ = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    m = _strength(paths_, "host_quality")
    sites = paths_.select(F.col("host").alias("h"), F.col("path").alias("p"),
                          ((F.col("good") + m * F.col("host_quality")) / (F.col("n") + m)).alias("site_quality"))
    if paths.count() <= _SMALL:
        sites = F.broadcast(sites)
    judged = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), *site, evidence(f"`{text}`").alias("evidence"))
    q = F.least(F.greatest("site_quality", F.lit(1e-6)), F.lit(1 - 1e-6))
    return (judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .select("row", "evidence", "site_quality", (1 / (1 + (1 - q) / q * F.exp(-F.col("evidence")))).alias("quality")))
