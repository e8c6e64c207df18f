"""Review exports: row-capped CSV files, their merge back, and chunk packing by course."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesight.functions.text import strip_commas
from coursesight.operators.packing import pack_groups
from coursesight.session import output_root, write_parquet
from coursesight.sources.csv import read_csv, write_csv
from coursesight.sources.tables import read_table

EXPORT_SCHEMA = "course_id bigint, comment string"


def export_reviews(reviews: DataFrame, path: str, max_rows_per_file: int = 10_000) -> None:
    """Write course id and comment as CSV files of at most ``max_rows_per_file`` rows."""
    write_csv(reviews.select("course_id", "comment"), path, max_records_per_file=max_rows_per_file)


def export_review_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         max_rows_per_file: int = 10_000) -> DataFrame:
    """Export every review's course id and comment; returns the files read back."""
    out = output_root(spark, data_dir, out_dir)
    path = f"{out}/review_exports"
    export_reviews(read_table(spark, data_dir, "course_reviews"), path, max_rows_per_file)
    return read_csv(spark, path, EXPORT_SCHEMA)


def existing_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """The listed files that exist, each once, in first-listed order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    seen: list[str] = []
    for p in paths:
        if p in seen:
            continue
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            seen.append(p)
    return seen


def merge_review_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read many export files as one table, with each row's source file name.

    Listed files that do not exist are skipped and a name listed twice is read
    once.  The schema is declared, not inferred.
    """
    files = existing_files(spark, paths)
    if not files:
        return spark.createDataFrame([], EXPORT_SCHEMA + ", source_file string")
    df = read_csv(spark, files, EXPORT_SCHEMA)
    return df.select("course_id", "comment", F.col("_metadata.file_name").alias("source_file"))


def export_file_list(folder: str) -> list[str]:
    """CSV part files of an export folder on the local file system, sorted by name."""
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


def pack_review_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       threshold: int = 500_000) -> DataFrame:
    """Number chunks of whole courses, each closed once it holds ``threshold`` rows.

    Writes the reviews partitioned by chunk, with commas removed from comments.
    Returns one row per course: course_id, chunk, row_count.
    """
    out = output_root(spark, data_dir, out_dir)
    reviews = read_table(spark, data_dir, "course_reviews").where(F.col("course_id").isNotNull())
    counts = reviews.groupBy("course_id").agg(F.count(F.lit(1)).alias("row_count"))
    chunks = write_parquet(pack_groups(counts, "course_id", "row_count", threshold),
                           f"{out}/review_chunk_map_{threshold}")
    placed = reviews.join(chunks.select("course_id", "chunk"), "course_id")
    placed = placed.withColumn("comment", strip_commas("comment"))
    # Rows of a chunk lie together, so a task writes to few chunks; a large course is still split.
    placed = placed.repartitionByRange("chunk", "review_id")
    placed.write.mode("overwrite").partitionBy("chunk").parquet(f"{out}/review_chunks_{threshold}")
    return chunks
