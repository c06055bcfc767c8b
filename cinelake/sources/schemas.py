"""Fixed schemas of the raw drops and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVIE_DROP = _schema(
    ("movieId", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("src_file", StringType()),
    ("src_line", LongType()),
)

RATING_DROP = _schema(
    ("userId", LongType()),
    ("movieId", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
    ("src_file", StringType()),
    ("src_line", LongType()),
)

LOOKUP_CACHE = _schema(
    ("title_clean", StringType()),
    ("director", StringType()),
    ("plot", StringType()),
    ("box_office", StringType()),
)

LOOKUP_ANSWERS = _schema(
    ("title_clean", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# Saved requests; those without an answer have no status.
LOOKUP_ATTEMPTS = _schema(
    ("title_clean", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("asked_by", StringType()),
)

LOOKUP_RESPONSES = _schema(
    ("title_clean", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampNTZType()),
)

MOVIES = _schema(
    ("movie_id", LongType()),
    ("title", StringType()),
    ("genres", StringType()),
    ("director", StringType()),
    ("plot", StringType()),
    ("box_office", StringType()),
    ("year", IntegerType()),
)

RATINGS = _schema(
    ("rating_id", LongType()),
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", FloatType()),
    ("timestamp", LongType()),
)

GENRES = _schema(("genre_id", LongType()), ("genre", StringType()))

MOVIE_GENRES = _schema(("movie_id", LongType()), ("genre_id", LongType()))

MOVIE_DELETIONS = _schema(
    ("movie_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("reason", StringType()),
)

DECODED_DETAILS = _schema(
    ("title_clean", StringType()),
    ("director", StringType()),
    ("plot", StringType()),
    ("box_office", StringType()),
    ("cacheable", BooleanType()),
)

# Stored and raw tables by name, as laid out in a tables folder.
TABLES = {
    "movie_catalog": MOVIE_DROP,
    "rating_events": RATING_DROP,
    "lookup_cache": LOOKUP_CACHE,
    "lookup_responses": LOOKUP_RESPONSES,
    "movie_store": MOVIES,
    "rating_store": RATINGS,
    "genre_store": GENRES,
    "movie_genre_store": MOVIE_GENRES,
    "movie_deletions": MOVIE_DELETIONS,
    "deletion_log": MOVIE_DELETIONS,
}
