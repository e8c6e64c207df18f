"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.llm.byte_pairs import encode_texts
from coursesight.llm.mixing import mix_sources
from coursesight.llm.nearest import nearest_vectors
from coursesight.llm.packing import pack_documents
from coursesight.llm.phrases import collocations
from coursesight.llm.quality import LEAST_QUALITY, judge_quality
from coursesight.llm.repeats import remove_repeats
from coursesight.llm.simhash import near_duplicate_groups
from coursesight.llm.token_files import read_token_files, write_token_files
from coursesight.llm.url_filter import judge_urls
from coursesight.llm.vector_links import link_vectors
from coursesight.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; Python workers on this machine find this package as the caller did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of 1,024 tokens: where each piece lies, and its ids' checksum."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that repeat: word counts, and a digest of the rest."""
    cut = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as binary token files and read back: position, length and checksum of each."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    shards = write_token_files(_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(shards, folder, with_ids=False)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn, and
    the shard and place there of its first copy."""
    mixed = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.where("copy = 0").select("row.doc_id", "size", "source_size", "target", "taken", "shard", "place")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL, and the rule that gave it, if one did."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each vector to others of its label with a cosine of 0.98 or more, and its group."""
    return link_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, and whether to keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text"), _table(spark, data_dir, "labels"))
    return judged.select("row.doc_id", "evidence", "site_quality", "quality", (F.col("quality") >= LEAST_QUALITY).alias("keep"))


def mined_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that belong together most."""
    return collocations(_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded and decoded again: number of ids, and digests of the ids and of the decoded bytes."""
    encoded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), decoded="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
