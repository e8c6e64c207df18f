"""Arrow batches that tasks exchange with Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BYTES = "8m"  # texts can be long, and several batches are in memory at once


def bound_batches(rows: DataFrame) -> None:
    """Send rows to Python workers in small batches, whatever their length, in this session."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BYTES)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work``, giving back the memory of its batches at the end: workers wait for further tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc keeps freed memory and has this
            trim(0)

    return run


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows from the driver as a table. They go to Spark by Arrow: from a list of tuples
    ``createDataFrame`` makes a job that starts further Python workers, which then stay."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    fields = [pa.field(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]
    columns = zip(*rows) if rows else [()] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], pa.schema(fields)))


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None
