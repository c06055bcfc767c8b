"""Validation of raw drops: one typed row per accepted source line, and a
quarantine of rejected lines with the first rule they break.

A drop file may be delivered twice, so rows with equal ``(src_file, src_line)``
are copies and count once. The de-duplication is a hash aggregate with a
map-side partial step, so a file copied many times collapses before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import null_if_missing, release_year

SOURCE_KEY = ["src_file", "src_line"]
MAX_TEXT_CHARS = 255


@dataclass(frozen=True)
class Validated:
    """Accepted rows and rejected rows of one drop."""

    valid: DataFrame
    rejected: DataFrame


def distinct_lines(drop: DataFrame) -> DataFrame:
    """One row per source line; repeated deliveries of a file count once."""
    return drop.dropDuplicates(SOURCE_KEY)


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, NULL when none does."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def movie_rules(title: Column, genres: Column) -> list[tuple[str, Column]]:
    return [
        ("missing_id", F.col("movieId").isNull()),
        ("missing_title", title.isNull()),
        ("title_too_long", F.coalesce(F.char_length(title) > MAX_TEXT_CHARS, F.lit(False))),
        ("genres_too_long", F.coalesce(F.char_length(genres) > MAX_TEXT_CHARS, F.lit(False))),
    ]


def check_movies(drop: DataFrame) -> DataFrame:
    """Every source line once, with title and genres normalized and a ``reason``.

    ``reason`` is NULL for accepted lines. Raw columns stay beside the
    normalized ``_title`` and ``_genres`` so one pass feeds both outputs.
    """
    title = null_if_missing(F.col("title"))
    genres = null_if_missing(F.col("genres"))
    return distinct_lines(drop).select(
        "src_file",
        "src_line",
        "movieId",
        "title",
        "genres",
        title.alias("_title"),
        genres.alias("_genres"),
        first_failed_rule(movie_rules(title, genres)).alias("reason"),
    )


def accepted_movies(checked: DataFrame) -> DataFrame:
    """Typed rows: movie_id, title, genres, year, src_file, src_line."""
    return checked.filter(F.col("reason").isNull()).select(
        F.col("movieId").alias("movie_id"),
        F.col("_title").alias("title"),
        F.col("_genres").alias("genres"),
        release_year(F.col("_title")).alias("year"),
        "src_file",
        "src_line",
    )


def rejected_movies(checked: DataFrame) -> DataFrame:
    """Rejected lines with their raw movieId, title and genres and the reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "src_file", "src_line", "movieId", "title", "genres", "reason"
    )


def validate_movies(drop: DataFrame) -> Validated:
    """Normalize missing-value tokens in title and genres, then validate."""
    checked = check_movies(drop)
    return Validated(accepted_movies(checked), rejected_movies(checked))


def rating_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_user", F.col("userId").isNull()),
        ("missing_movie", F.col("movieId").isNull()),
        ("missing_time", F.col("timestamp").isNull()),
    ]


def check_delivered_ratings(drop: DataFrame) -> DataFrame:
    """Every line as often as it was delivered, with a ``reason`` (NULL for accepted lines)."""
    return drop.withColumn("reason", first_failed_rule(rating_rules()))


def check_ratings(drop: DataFrame) -> DataFrame:
    """Every source line once with a ``reason`` (NULL for accepted lines)."""
    return check_delivered_ratings(distinct_lines(drop))


def accepted_ratings(checked: DataFrame) -> DataFrame:
    """Typed rows: user_id, movie_id, rating (float), timestamp, src_file, src_line."""
    return checked.filter(F.col("reason").isNull()).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.col("rating").cast("float").alias("rating"),
        "timestamp",
        "src_file",
        "src_line",
    )


def rejected_ratings(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        "src_file", "src_line", "userId", "movieId", "rating", "timestamp", "reason"
    )


def validate_ratings(drop: DataFrame) -> Validated:
    """Reject rows without user, movie or time; no range check on the values.

    Lines are checked and dealt out by their place before copies are dropped. A task then holds
    its share of either result, not of all that it has read.
    """
    checked = check_delivered_ratings(drop)
    tasks = int(drop.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid, rejected = (rows.repartition(tasks, *SOURCE_KEY) for rows in (accepted_ratings(checked), rejected_ratings(checked)))
    return Validated(distinct_lines(valid), distinct_lines(rejected))
