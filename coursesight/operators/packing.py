"""Group packing: whole groups into numbered chunks, each closed at a row threshold.

Keys are visited in ascending order; each key's whole group joins the open
chunk, and the chunk closes as soon as it holds at least ``threshold`` rows.
Where a chunk ends depends on where the one before it ended, so the rule is
evaluated in two passes over per-key counts, however many partitions there are:

1. Every range partition works out how it would end for each number of rows that
   the open chunk may hold when the partition starts.  Chunks that start at
   different keys soon end at the same ones, so few outcomes differ; only these
   reach the driver, which follows them from partition to partition.
2. Every partition numbers its chunks from the state it is then known to start in.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from functools import partial
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

_OUTCOME_SCHEMA = "part int, least long, left long, closed long"
_ASSIGN_SCHEMA = "key long, chunk int, row_count long"


def _whole(batches: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, np.ndarray] | None:
    """A partition's keys with their counts, and the rows held by its first 0, 1, 2, ... keys."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return None
    rows = pd.concat(found, ignore_index=True)
    return rows, np.concatenate(([0], np.cumsum(rows["row_count"].to_numpy())))


def _outcomes(batches: Iterator[pd.DataFrame], threshold: int) -> Iterator[pd.DataFrame]:
    """For open chunks of at least ``least`` rows: rows ``left`` in the last chunk, and chunks ``closed``.
    If none is closed, the rows left add to those of the open chunk."""
    if (partition := _whole(batches)) is None:
        return
    rows, held = partition
    n = len(rows)
    after = np.searchsorted(held, held + threshold).tolist()  # keys read when a chunk closes that starts here
    left, closed = (held[n] - held).tolist(), [0] * (n + 1)
    for i in range(n, -1, -1):
        if after[i] <= n:
            left[i], closed[i] = left[after[i]], closed[after[i]] + 1
    found = [(0, left[0], 0)] if after[0] > n else []
    for i in range(min(n, after[0]), 0, -1):
        if not found or found[-1][1:] != (left[i], closed[i] + 1):
            found.append((max(0, threshold - int(held[i])), left[i], closed[i] + 1))
    yield pd.DataFrame(found, columns=["least", "left", "closed"]).assign(part=int(rows["part"][0]))[
        ["part", "least", "left", "closed"]]


def _assign(batches: Iterator[pd.DataFrame], entries: dict[int, tuple[int, int]],
            threshold: int) -> Iterator[pd.DataFrame]:
    if (partition := _whole(batches)) is None:
        return
    rows, held = partition
    carry, number = entries[int(rows["part"][0])]
    ends, at = [], np.searchsorted(held, threshold - carry)
    while at <= len(rows):
        ends.append(at)
        at = np.searchsorted(held, held[at] + threshold)
    chunks = number + np.searchsorted(np.array(ends, np.int64), np.arange(len(rows)), side="right")
    yield pd.DataFrame({"key": rows["key"], "chunk": chunks.astype("int32"), "row_count": rows["row_count"]})


def pack_groups(counts: DataFrame, key: str, count: str, threshold: int,
                partitions: int | None = None) -> DataFrame:
    """Assign each key of ``counts`` (one row per key) to a chunk numbered from 1.

    Returns (key, chunk, row_count) under the original key name.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    spark = counts.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (counts.where(F.col(key).isNotNull())
              .select(F.col(key).cast("long").alias("key"), F.col(count).cast("long").alias("row_count"))
              .repartitionByRange(n_parts, "key").sortWithinPartitions("key")
              .withColumn("part", F.spark_partition_id())
              .checkpoint())

    outcomes = defaultdict(list)
    for r in ranged.mapInPandas(partial(_outcomes, threshold=threshold), _OUTCOME_SCHEMA).collect():
        outcomes[r.part].append((r.least, r.left, r.closed))
    entries, carry, number = {}, 0, 1
    for part in sorted(outcomes):
        entries[part] = carry, number
        _, left, closed = outcomes[part][bisect_right(outcomes[part], carry, key=lambda o: o[0]) - 1]
        carry, number = left if closed else carry + left, number + closed
    assigned = ranged.mapInPandas(partial(_assign, entries=entries, threshold=threshold), _ASSIGN_SCHEMA)
    return assigned.withColumnRenamed("key", key)
