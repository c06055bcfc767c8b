"""Loads and table maintenance: each function takes the current table state
and a batch and returns the next state, which the caller writes to a new folder.

"Last row wins" picks are maxima by the input position ``(src_file, src_line)``;
they combine partially on the map side, so a key that holds a third of all rows
still shuffles only one row per task. Upserted ratings are the exception: their pairs
of user and movie hardly repeat, so rows are dealt out by pair first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import genre_names
from cinelake.operators.ids import dense_ids, ids_by_source_line, max_value, with_input_position

MOVIE_COLUMNS = ["movie_id", "title", "genres", "director", "plot", "box_office", "year"]
RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "timestamp"]
RATING_PAIR = ["user_id", "movie_id"]
INPUT_ORDER = ["src_file", "src_line"]


def last_per_key(batch: DataFrame, keys: list[str], values: list[str], order: list[str] = INPUT_ORDER) -> DataFrame:
    """For each key, the values of its last row in ``order``."""
    picked = F.max(F.struct(*order, *values)).alias("_last")  # max_by would shuffle the order twice
    return batch.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values + order])


def upsert_movies(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or overwrite movies by ``movie_id``; the last batch row wins, NULLs too.

    Stored movies absent from the batch keep their row unchanged.
    """
    latest = last_per_key(batch, ["movie_id"], MOVIE_COLUMNS[1:]).select(*MOVIE_COLUMNS)
    kept = current.select(*MOVIE_COLUMNS).join(latest.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(latest)


def known_movie_ids(*movie_tables: DataFrame) -> DataFrame:
    ids = [t.select("movie_id") for t in movie_tables]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.filter(F.col("movie_id").isNotNull()).distinct()


def admit_ratings(batch: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Batch ratings whose movie is known; orphans are dropped without error."""
    return batch.join(movie_ids, "movie_id", "left_semi")


def orphan_ratings(batch: DataFrame, movie_ids: DataFrame) -> DataFrame:
    return batch.join(movie_ids, "movie_id", "left_anti")


def append_ratings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Append every admitted batch row; keys above the stored maximum, in input order.

    Repeated user-movie pairs are all kept, as no natural key exists.
    """
    start = max_value(current, "rating_id")
    added = ids_by_source_line(batch, start, "rating_id").select(*RATING_COLUMNS)
    return current.select(*RATING_COLUMNS).unionByName(added)


def dedupe_ratings(current: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id), NULLs equal: the row with the largest ``rating_id``."""
    # Plain columns over a number keep the aggregate hash-based; structs would sort all rows.
    latest = [F.max_by(name, "rating_id").alias(name) for name in ("rating", "timestamp")]
    return current.groupBy("user_id", "movie_id").agg(F.max("rating_id").alias("rating_id"), *latest).select(*RATING_COLUMNS)


def last_by_position(batch: DataFrame, keys: list[str], buckets: int | None = None) -> DataFrame:
    """For each key, ``rating`` and ``timestamp`` of its row with the largest ``position``.

    Rows are dealt out by key before they are compared: keys that tell most rows apart leave
    little to combine earlier, and a task then holds only its share of them.
    """
    dealt = batch.select(*keys, "position", "rating", "timestamp").repartition(*([buckets] if buckets else []), *keys)
    # Plain columns over a number keep the aggregate hash-based; structs would sort all rows.
    values = [F.max_by(name, "position").alias(name) for name in ("rating", "timestamp")]
    return dealt.groupBy(*keys).agg(F.max("position").alias("position"), *values)


def merge_ratings(current: DataFrame, latest: DataFrame) -> DataFrame:
    """``current`` with the ratings of ``latest``, which has one row with a ``position`` per pair.

    A stored pair keeps its key; a new one gets its position, counted from the largest stored key.
    """
    start = max_value(current, "rating_id")
    joined = dedupe_ratings(current).alias("s").join(latest.alias("b"), RATING_PAIR, "full_outer")
    in_batch = F.col("b.position").isNotNull()
    return joined.select(
        F.coalesce("s.rating_id", F.lit(start) + F.col("b.position")).alias("rating_id"),
        *RATING_PAIR,
        *(F.when(in_batch, F.col(f"b.{name}")).otherwise(F.col(f"s.{name}")).alias(name) for name in ("rating", "timestamp")),
    )


def upsert_ratings(
    current: DataFrame,
    batch: DataFrame,
    movie_ids: DataFrame | None = None,
    buckets: int | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """One row per (user_id, movie_id) found on either side.

    A stored pair is represented by its row with the largest ``rating_id``; when
    the batch holds the pair, rating and timestamp come from its last batch row
    in input order and the stored key stays. New pairs get keys above every
    stored key. Applying the same batch twice changes nothing, and copies of a line in the
    batch change nothing either. With ``movie_ids``, ratings of other movies are dropped, after
    the batch has shrunk to one row per pair: a join on ``movie_id`` before that would leave a
    hot movie's rows in one task.

    If ``current`` is stored in buckets by pair, ``buckets`` is their number: its rows are not
    shuffled and stay in their buckets, and new pairs join them there. ``lines`` may hold the
    source lines of ``batch`` in a cheaper plan, copies included, to number new pairs by.
    """
    latest = last_by_position(with_input_position(batch, "position", lines), RATING_PAIR, buckets)
    return merge_ratings(current, latest if movie_ids is None else admit_ratings(latest, movie_ids))


def cascade_delete(tables: dict[str, DataFrame], deleted_ids: DataFrame, key: str = "movie_id") -> dict[str, DataFrame]:
    """Remove every row whose ``key`` is in ``deleted_ids`` from each table."""
    doomed = deleted_ids.select(key).filter(F.col(key).isNotNull()).distinct()
    return {name: df.join(doomed, key, "left_anti") for name, df in tables.items()}


def movie_genre_names(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for every distinct genre name of every movie."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_names(F.col("genres")))).alias("genre"))


def load_genres(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Add every genre name of ``movies`` that ``current`` lacks; stored ids stay.

    New ids are consecutive above the stored maximum, in code-point order of name.
    """
    names = movie_genre_names(movies).select("genre").distinct()
    new_names = names.join(current.select("genre"), "genre", "left_anti")
    start = max_value(current, "genre_id")
    added = dense_ids(new_names, ["genre"], start, "genre_id")
    return current.select("genre_id", "genre").unionByName(added.select("genre_id", "genre"))


def load_movie_genres(current: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """All stored pairs plus a pair for each movie and each of its genre names.

    Stored pairs are never removed. Output: movie_id, genre_id, genre (the name
    of genre_id, NULL for an id the genre table lacks).
    """
    wanted = movie_genre_names(movies).join(genres.select("genre", "genre_id"), "genre").select("movie_id", "genre_id")
    pairs = current.select("movie_id", "genre_id").unionByName(wanted).distinct()
    return pairs.join(genres.select("genre_id", "genre"), "genre_id", "left").select("movie_id", "genre_id", "genre")
