"""Tables stored in buckets, so that joining or grouping them by their keys needs no shuffle.

Spark keeps the layout of bucketed files in its catalog alone, and a folder would lose it with
the session. So a note of the layout stands beside the folder, which has a name in the catalog
only while it is written or opened. Without the note, its files are still a plain Parquet table.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinelake.sources import files

#: Rows for which a table gets another bucket, and the fewest and most buckets, as powers of two.
ROWS_PER_BUCKET = 1 << 20
FEWEST, MOST = 3, 16

_NOTE = "{}.layout/buckets"


def bucket_count(rows: int) -> int:
    """How many buckets suit a table: a power of two, so that it changes only when a table doubles."""
    return 1 << min(MOST, max(FEWEST, (rows // ROWS_PER_BUCKET).bit_length()))


@contextmanager
def _catalog_name(spark: SparkSession):
    name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the table is external, so its files stay


def _note(spark: SparkSession, path: str) -> dict | None:
    note = _NOTE.format(path.rstrip("/"))
    return json.loads(spark.read.text(note).first()[0]) if files.exists(spark, note) else None


def layout(spark: SparkSession, path: str) -> tuple[list[str], int] | None:
    """The columns and the number of buckets of the table in ``path``; None if it has no buckets."""
    note = _note(spark, path)
    return (note["columns"], note["count"]) if note else None


def write_bucketed(df: DataFrame, path: str, columns: list[str], count: int) -> None:
    """Write ``df`` to the new folder ``path`` in ``count`` buckets by the hash of ``columns``.

    Every task writes a file for each bucket that it has rows of, so rows should come
    partitioned by ``columns``. The columns should tell rows apart: one task reads a bucket.
    """
    spark = df.sparkSession
    # First, so that finished tables always have it: one without rows has no file to tell its columns.
    note = {"columns": columns, "count": count, "schema": df.schema.jsonValue()}
    files.write_new(spark, _NOTE.format(path.rstrip("/")), json.dumps(note))
    with _catalog_name(spark) as name:
        df.write.format("parquet").bucketBy(count, *columns).option("path", path).saveAsTable(name)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table in ``path``, with its buckets if it has any."""
    note = _note(spark, path)
    if note is None:
        return spark.read.parquet(path)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in StructType.fromJson(note["schema"]))
    keys = ", ".join(f"`{column}`" for column in note["columns"])
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    with _catalog_name(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({keys}) INTO {note['count']} BUCKETS LOCATION '{place}'")
        return spark.table(name)
