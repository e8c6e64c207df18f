"""TF-IDF in long form: (document, term) rows weighted with a document-frequency join.

Terms are counted per document and kept; document frequencies are one aggregate
over those counts, joined back by term.  Adaptive execution broadcasts them if they
are small and splits hot terms if not.  Two weightings:

* ``idf_plain``:  ``tf * ln((N + 1) / (df + 1))``
* ``idf_smooth``: ``tf * (ln((N + 1) / (df + 1)) + 1)``, then each document is
  divided by its Euclidean norm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root


def document_terms(docs: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """(keys..., term, tf): one row per distinct term of each document row."""
    rows = docs.select(*keys, F.monotonically_increasing_id().alias("_row"), F.col(tokens).alias("_tokens"))
    return (rows.select(*keys, "_row", F.explode("_tokens").alias("term"))
            .groupBy("_row", *keys, "term").agg(F.count(F.lit(1)).alias("tf")).drop("_row"))


def with_idf(doc_terms: DataFrame, n_docs: Column, smooth: bool) -> DataFrame:
    """Add ``weight`` = tf * idf to (…, term, tf) rows, one row per (document, term)."""
    checkpoint_root(doc_terms.sparkSession)
    doc_terms = doc_terms.checkpoint()  # read twice: the terms are counted once
    df = doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    if smooth:
        idf = idf + F.lit(1.0)
    weights = df.select("term", idf.alias("idf"))
    joined = doc_terms.join(weights, "term")
    return joined.withColumn("weight", F.col("tf") * F.col("idf")).drop("idf")


def l2_normalise(weighted: DataFrame, doc_key: list[str]) -> DataFrame:
    """Divide each document's weights by their Euclidean norm."""
    w = Window.partitionBy(*doc_key)
    return weighted.withColumn(
        "weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)))
