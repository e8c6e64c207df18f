"""CSV at the edges: quoted multi-line fields that read back exactly.

Spark's CSV defaults trim values on write and escape quotes with a backslash;
both corrupt free-text reviews.  These helpers quote with doubled quotes, keep
white space, and read multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# The writer leaves NULL unquoted and empty and quotes an empty string ("").  The
# reader maps the unquoted empty field to its null marker; a marker that no text
# holds (NUL) keeps the quoted "" an empty string, so both read back exactly.
_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def flatten_arrays(df: DataFrame, sep: str = ",") -> DataFrame:
    """Array columns to delimited text, as CSV has no array type."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name), sep).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              bom: bool = False, max_records_per_file: int | None = None,
              partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header.

    ``single_file`` funnels the rows through one task and must only be used for
    outputs with a known small size (a sample, a report).  ``bom`` prefixes the
    header with a UTF-8 byte-order mark, which spreadsheet tools need to detect
    the encoding of Korean text.
    """
    out = flatten_arrays(df)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode).options(**_WRITE_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, paths, schema: str | None = None) -> DataFrame:
    """Read CSV files with a header and quoted multi-line fields.

    With a ``schema`` the types are declared, not inferred.  Header names are
    trimmed of surrounding white space (and of a byte-order mark).
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "true")
    df = reader.csv(paths)
    return strip_column_names(df)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space and a byte-order mark from column names."""
    return df.toDF(*[c.replace(BOM, "").strip() for c in df.columns])
