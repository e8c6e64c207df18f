"""Serving-database edge: overwrite a table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    num_partitions: int | None = None) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``.

    ``num_partitions`` caps the number of concurrent connections the write opens.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})
