"""Idempotent per-batch upserts into a folder of Parquet batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function writing each micro-batch to ``table_dir/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The most recent row of every key over all written batches."""
    rows = spark.read.schema(schema + ", batch_id long").parquet(table_dir)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select(*keys, "v.*")


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its source, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
