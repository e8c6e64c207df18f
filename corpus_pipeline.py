"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns documents for the
next one, which reads them from Parquet; the last returns packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.llm.mixing import first_words, mix_sources
from coursesight.llm.packing import pack_documents
from coursesight.llm.quality import LEAST_QUALITY, judge_quality
from coursesight.llm.repeats import remove_repeats
from coursesight.llm.simhash import near_duplicate_groups
from coursesight.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    judged = judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.where(F.col("quality") >= LEAST_QUALITY).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the first one stored.

    Rows are told apart by their place in the table, not by ``doc_id``: of a group
    exactly one stays, also where ids are missing or repeat.  Null and texts without
    words form one group.
    """
    rows = docs.withColumn("_place", F.monotonically_increasing_id())
    groups = near_duplicate_groups(rows, doc_id="_place")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_place"))
    return rows.join(first, "_place", "left_semi").select(*[f"`{c}`" for c in docs.columns])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that repeat in the corpus; those that lose nothing stay as they are."""
    cut = remove_repeats(docs).where("n_removed = 0 or kept <> ''")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept"))
    return cut.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for, shuffled within output shards."""
    mixed = mix_sources(docs).where("words > 0")
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(first_words("row.text", "words"))
    return (mixed.withColumn("text", text).repartition("shard").sortWithinPartitions("shard", "place")
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1,024 ids."""
    return pack_documents(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of each group of near duplicates", keep_one_of_each),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each to what the one before has written."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
