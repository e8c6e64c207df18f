"""Session helpers: where jobs write and where they checkpoint."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.coursesight.outputDir"


def build_session(master: str = "local[*]", app_name: str = "coursesight",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for the outputs derived from one input folder."""
    path = os.path.abspath(data_dir.rstrip("/"))
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(path)}-{digest}"


def output_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder that receives every table a job writes for the inputs in ``data_dir``.

    Order of precedence: the explicit ``out_dir``; the session setting
    ``spark.coursesight.outputDir``; the session's warehouse folder.
    """
    if out_dir:
        return out_dir.rstrip("/")
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/coursesight"
    return f"{root.rstrip('/')}/{dataset_tag(data_dir)}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    When the session names none (a laptop or a test), one is set under the
    warehouse folder so that checkpoints never land in a machine-local temp folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (cuts the lineage)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        # Declared schema: partition values keep their types (no inference from folder names).
        return reader.schema(df.schema).parquet(path).select(*df.columns)
    return reader.parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when they run in Python workers.

    Pandas functions defined in this package then reach executors even where the
    package is not installed there (no ``--py-files`` needed).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a skinny input over the cluster's cores before CPU-heavy row work.

    A table stored as one large Parquet row group arrives as a single partition,
    so per-row tagging or scoring would run in one task.  Inputs already split
    into at least ``min_partitions`` (default: the session's parallelism) -- the
    normal case for large tables -- are returned unchanged, so no shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
