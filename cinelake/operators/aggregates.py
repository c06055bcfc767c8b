"""Grouping, ranking and per-movie pre-aggregation helpers.

Rating facts are folded to one row per movie (sum, count) before they meet the
movie dimension, so joins shuffle partial aggregates instead of raw ratings and
a movie with a tenth of all ratings costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def safe_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a double, NULL when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count)


def rating_totals(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``n_rows`` (rows), ``n_ratings`` (non-null ratings), ``rating_sum``."""
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def combine_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Re-group per-key totals to coarser ``keys``, adding ``avg_rating``."""
    return (
        totals.groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .withColumn("avg_rating", safe_mean(F.col("rating_sum"), F.col("n_ratings")))
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed partial top-k, no full sort)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """``top_k`` with a 1-based rank; the ranking window only sees ``k`` rows."""
    top = top_k(df, order, k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows in ``order`` with a 1-based rank."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
