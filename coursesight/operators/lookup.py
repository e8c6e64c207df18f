"""Small dictionaries turned into values that every task can read.

A lexicon, a morpheme dictionary or a stop list is a fixed reference table.  Instead
of joining every token occurrence against it (a shuffle or a broadcast join per use),
it is packed once into a value that Spark ships with the tasks, so lookups happen
row-locally in the JVM:

* ``array_value`` / ``scalar_value``: an uncorrelated scalar subquery that
  Spark evaluates once per query;
* ``constant_lookup``: one constant in the plan, which streams can use as well.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constant_lookup(entries: Mapping[str, object], value_type: str) -> Callable[[Column], Column]:
    """A function from a text column to the value of the entry it equals, or NULL.

    Values are of the SQL type ``value_type``, structs given as dictionaries.  Spark
    searches maps from end to end, so the entries are dealt over many small ones by the
    checksum of their text: a lookup reads one or two entries, however many there are.
    """
    maps: list[dict] = [{} for _ in range(2 * len(entries) + 1)]
    for text, value in entries.items():
        maps[zlib.crc32(text.encode("utf-8")) % len(maps)][text] = value
    table = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), f"array<map<string, {value_type}>>")
    return lambda text: F.element_at(F.get(table, (F.crc32(text) % len(maps)).cast("int")), text)


def array_value(df: DataFrame, column: Column | str) -> Column:
    """An array column holding every value of ``column`` in ``df``."""
    c = F.col(column) if isinstance(column, str) else column
    return df.select(F.collect_list(c)).scalar()


def scalar_value(df: DataFrame, agg: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a column anywhere."""
    return df.select(agg).scalar()
