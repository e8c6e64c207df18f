"""Flat binary files of token ids with an index of document offsets.

A folder holds one pair of files for each shard of documents, in ascending
order of document id:

* ``<shard>.bin``: the ids of all its documents, one after the other, as
  little-endian unsigned integers of 2 bytes, or of 4 if the vocabulary needs it;
* ``<shard>.idx``: 64-bit little-endian integers: the document ids (the smallest
  integer stands for null), then where each document starts in the shard and
  where the last one ends, counted in ids.

Readers map both files into memory.  A shard's base, the number of ids in all
shards before it, is a prefix sum over the shards' sizes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.llm.batches import bound_batches, tidy
from coursesight.llm.tokens import encoder, tokenizer_path

_NULL_ID = np.iinfo("<i8").min
_TEXTS = 2000  # encoded at once

SHARD = "shard int, name string, width int, documents bigint, tokens bigint"


def write_token_files(documents: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and write the ids as token files.

    Returns one row for each shard, with ``base``, the ids in all shards before it.
    ``folder`` (a URI or an absolute path) must be on storage that all executors share.

    A null or empty text is the end id alone.  A null ``doc_id`` sorts first, equal
    ones by text, so repeated rows stand side by side; an empty table gives no
    shards; other columns are ignored.  Each attempt of a task writes files of its
    own, and the returned rows name those of the attempts that succeeded.
    """
    bound_batches(documents)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        tokens = encoder(tokenizer_path(tokenizer))
        width = 2 if max(tokens.vocabulary_size - 1, end_id) < 1 << 16 else 4
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, root = fs.FileSystem.from_uri(folder)
        keys, starts, at, out = [], [0], 0, None
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(i, _TEXTS)
                out = out or store.open_output_stream(f"{root}/{name}.bin")
                keys += part.column(0).to_pylist()
                for ids in tokens.encode(part.column(1).to_pylist()):
                    row = np.append(np.frombuffer(ids, "<u4"), end_id).astype(f"<u{width}")
                    out.write(row.tobytes())
                    at += len(row)
                    starts.append(at)
        tokens.forget()
        if out:
            out.close()
            with store.open_output_stream(f"{root}/{name}.idx") as index:
                index.write(np.array([_NULL_ID if k is None else k for k in keys] + starts, "<i8").tobytes())
            yield pa.RecordBatch.from_pylist([dict(shard=shard, name=name, width=width, documents=len(keys), tokens=at)],
                                             pa.schema([("shard", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
                                                        ("documents", pa.int64()), ("tokens", pa.int64())]))

    from pyarrow import fs

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    ordered = (documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
               .repartitionByRange(F.col("key").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("key").asc_nulls_first(), F.xxhash64("text")))
    shards = sorted(ordered.mapInArrow(tidy(write), SHARD).collect())  # a row for each file
    bases = accumulate((s.tokens for s in shards), initial=0)
    return documents.sparkSession.createDataFrame([(*s, base) for s, base in zip(shards, bases)],
                                                  f"{SHARD}, base bigint")


def read_token_files(shards: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of the token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, the ``ids_crc32`` of its ids as little-endian unsigned
    32-bit integers and, unless ``with_ids`` is false, those ``ids`` themselves."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)

        def mapped(name: str) -> pa.Buffer:
            if isinstance(store, fs.LocalFileSystem):
                return pa.memory_map(f"{root}/{name}").read_buffer()
            with store.open_input_file(f"{root}/{name}") as file:
                return file.read_buffer()

        for batch in batches:
            for s in batch.to_pylist():
                index = np.frombuffer(mapped(f"{s['name']}.idx"), "<i8")
                keys, starts = index[:s["documents"]], index[s["documents"]:]
                ids = np.frombuffer(mapped(f"{s['name']}.bin"), f"<u{s['width']}")
                for i in range(0, len(keys), _TEXTS):
                    rows = [ids[a:b].astype("<u4").tobytes()
                            for a, b in zip(starts[i:i + _TEXTS], starts[i + 1:i + 1 + _TEXTS])]
                    key = keys[i:i + _TEXTS]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(key, mask=key == _NULL_ID), pa.array(s["base"] + starts[i:i + len(key)]),
                        pa.array([len(r) // 4 for r in rows], pa.int64()), pa.array([zlib.crc32(r) for r in rows], pa.int64()),
                        pa.array(rows if with_ids else [None] * len(rows), pa.binary())], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    tasks = max(1, shards.count())
    found = shards.repartition(tasks, "shard").mapInArrow(
        tidy(read), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    return found if with_ids else found.drop("ids")
