"""Approximate and sampled summaries of the rating data.

Sketches keep a small, fixed memory per group and merge across tasks, so they
aggregate partially on the map side like any other Spark aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import epoch_day, genre_list
from cinelake.plans.common import VALID_RATINGS_SQL, table, valid_rating_rows
from cinelake.session import scratch_path

# log2 of the HLL sketch's bucket count: 4096 buckets, about 1.6% standard
# error, exact counting while a group holds few distinct values.
HLL_LG_K = 12


def _distinct_estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), HLL_LG_K))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct raters per movie in the incoming drops."""
    return valid_rating_rows(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), _distinct_estimate("user_id").alias("n_users_est")
    )


def approx_daily_active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct raters per UTC day of rating time."""
    rows = valid_rating_rows(spark, tables_dir).withColumn("day", epoch_day(F.col("timestamp")))
    return (
        rows.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"), _distinct_estimate("user_id").alias("n_users_est"))
    )


def approx_rating_quantiles_by_genre(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of ratings per single genre.

    ``accuracy`` bounds the rank error to ``n / accuracy`` per genre.
    """
    movies = table(spark, tables_dir, "movie_store")
    names = movies.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
    ratings = table(spark, tables_dir, "rating_store").filter(F.col("rating").isNotNull()).select("movie_id", "rating")
    quantiles = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    per_genre = ratings.join(names, "movie_id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), quantiles.alias("_q")
    )
    return per_genre.select(
        "genre", "n_ratings", F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90")
    )


# Values that a sketch of ages keeps at each level; ranks are then off by about 0.3%.
AGE_SKETCH_K = 1000


def movie_age_summaries(ratings: DataFrame) -> DataFrame:
    """``movie_id, n_ratings, ages``: per movie a mergeable sketch of how long after its first rating the others came."""
    timed = ratings.where(F.col("timestamp").isNotNull()).select("movie_id", "timestamp")
    first = timed.groupBy("movie_id").agg(F.min("timestamp").alias("first"))
    ages = timed.join(first, "movie_id").withColumn("age", F.col("timestamp") - F.col("first"))
    return ages.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.kll_sketch_agg_bigint("age", F.lit(AGE_SKETCH_K)).alias("ages")
    )


def interest_span_quantiles(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Ages by which half and nine tenths of the ratings came, per genre and per release year.

    One summary per movie is saved, and all groups are answered from the summaries.
    """
    path = summaries_dir or scratch_path(spark, "movie-ages")
    movie_age_summaries(table(spark, tables_dir, "rating_store")).write.parquet(path)
    movies = table(spark, tables_dir, "movie_store")
    genres = movies.select("movie_id", F.lit("genre").alias("grouping"), F.explode(genre_list(F.col("genres"))).alias("name"))
    years = movies.select("movie_id", F.lit("year").alias("grouping"), F.col("year").cast("string").alias("name"))
    merged = (
        spark.read.parquet(path)
        .join(genres.unionByName(years), "movie_id")
        .groupBy("grouping", "name")
        .agg(F.sum("n_ratings").alias("n_ratings"), F.kll_merge_agg_bigint("ages", F.lit(AGE_SKETCH_K)).alias("ages"))
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("ages", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
    return merged.select("grouping", "name", "n_ratings", *quantiles)


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Movies with at least ``share`` of all incoming rating rows, with their row counts.

    One pass over the rows builds per-movie counts (partially aggregated per
    task, one entry per movie); the total is the sum of those counts, taken as
    a scalar subquery over the same aggregate, so the rows are read only once.
    The counts are exact, well inside the allowed error.
    """
    counts = valid_rating_rows(spark, tables_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.filter(F.col("est_rows") >= F.lit(share) * total)


APPROX_HEAVY_HITTER_MOVIES_SQL = f"""
WITH r AS ({VALID_RATINGS_SQL}), c AS (SELECT movie_id, COUNT(*) AS est_rows FROM r GROUP BY movie_id)
SELECT movie_id, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT COUNT(*) FROM r)
"""


def user_sample_key(user_id: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) per user, fixed by ``seed`` and independent of the ratings."""
    h = F.xxhash64(F.lit(seed), user_id)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(float(2**53))


def sample_ratings_by_user(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All ratings of a reproducible random sample of raters, each in with ``fraction``."""
    ratings = table(spark, tables_dir, "rating_store")
    return ratings.filter(F.col("user_id").isNotNull() & (user_sample_key(F.col("user_id"), seed) < fraction))
