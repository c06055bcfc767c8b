"""Bulk export to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10000,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in batches of ``batch_size`` rows per statement.

    Each task holds one connection; ``partitions`` bounds the number of
    concurrent connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
