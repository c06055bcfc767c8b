"""Surrogate keys that grow with input order, assigned without a global sort.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
changes with the partitioning, so neither gives stable keys at scale. Instead
rows are cut into ordered ranges; each range is numbered locally and shifted by
the total weight of the ranges before it. Only one row per range (bounded by the
partition count) ever meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of an integer column as a Python int (``default`` when empty)."""
    row = df.agg(F.max(column).alias("m")).first()
    return default if row is None or row["m"] is None else int(row["m"])


def ordered_offsets(
    df: DataFrame, order_cols: list[str], weight_col: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Add ``_offset``: the summed weight (1 per row by default) of all earlier rows.

    Rows are range-partitioned on ``order_cols``; the partition of each row is
    frozen by a reliable checkpoint in the session's shared checkpoint folder, so
    a lost executor cannot reshuffle rows between ranges.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weight = F.col(weight_col) if weight_col else F.lit(1)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_weight", weight.cast("long"))
        .checkpoint(eager=True)
    )
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        ranged.groupBy("_bucket")
        .agg(F.sum("_weight").alias("_total"))
        .select("_bucket", F.coalesce(F.sum("_total").over(earlier_buckets), F.lit(0)).alias("_base"))
    )
    earlier_rows = (
        Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumn("_local", F.coalesce(F.sum("_weight").over(earlier_rows), F.lit(0)))
        # At most one row per bucket: a bounded broadcast.
        .join(F.broadcast(bases), "_bucket")
        .withColumn("_offset", F.col("_base") + F.col("_local"))
        .drop("_bucket", "_weight", "_local", "_base")
    )


def with_input_position(batch: DataFrame, position_col: str, lines: DataFrame | None = None) -> DataFrame:
    """Add each row's place in input order ``(src_file, src_line)``, counted from 1.

    Missing lines leave gaps, and copies of a line share its place. Only per-file line
    ranges are ordered, one row per file, so a file holding a third of all rows costs no
    more than any other. ``lines``, a cheaper plan holding at least the batch's source lines,
    may supply the ranges when ``batch`` is the end of a long plan.
    """
    spans = (lines if lines is not None else batch).groupBy("src_file").agg(
        F.min("src_line").alias("_lo"), F.max("src_line").alias("_hi")
    )
    offsets = ordered_offsets(
        spans.withColumn("_span", F.col("_hi") - F.col("_lo") + 1), ["src_file"], "_span"
    ).select("src_file", "_lo", "_offset")
    return (
        # One row per file.
        batch.join(F.broadcast(offsets), "src_file")
        .withColumn(position_col, F.col("_offset") + (F.col("src_line") - F.col("_lo")) + F.lit(1))
        .drop("_lo", "_offset")
    )


def ids_by_source_line(
    batch: DataFrame, start_after: int, id_col: str, lines: DataFrame | None = None
) -> DataFrame:
    """Number rows of a drop batch in input order, see :func:`with_input_position`.

    Keys are unique, greater than ``start_after`` and increase with input order.
    """
    return with_input_position(batch, id_col, lines).withColumn(id_col, F.lit(start_after) + F.col(id_col))


def dense_ids(df: DataFrame, order_cols: list[str], start_after: int, id_col: str) -> DataFrame:
    """Consecutive keys ``start_after + 1, + 2, ...`` in the order of ``order_cols``."""
    return (
        ordered_offsets(df, order_cols)
        .withColumn(id_col, F.lit(start_after) + F.col("_offset") + F.lit(1))
        .drop("_offset")
    )
