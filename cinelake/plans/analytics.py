"""Analytical questions over the stored warehouse tables.

The first five are the core catalog questions (best movie, best genre
strings, most prolific director, rating by release year, best single genres);
the rest summarize movies, directors, raters, genres and time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinelake.functions import box_office_dollars, clean_title, decade, epoch_year, genre_list
from cinelake.functions.text import fold_case_and_accents
from cinelake.operators.aggregates import (
    combine_totals,
    rating_totals,
    ranked_top_k,
    safe_mean,
    top_k,
    top_k_per_group,
)
from cinelake.plans.common import clean_title_sql, genre_list_sql, table
from cinelake.sources.warehouse import Warehouse


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "movie_store")


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rating_store")


def _movie_totals(spark: SparkSession, tables_dir: str, *movie_cols: str) -> DataFrame:
    """Per stored, rated movie: rating totals joined with the movie columns."""
    totals = rating_totals(_ratings(spark, tables_dir), ["movie_id"])
    return totals.join(_movies(spark, tables_dir).select("movie_id", *movie_cols), "movie_id")


def _movie_genre_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movie_id, genre) for each distinct genre name of each stored movie."""
    movies = _movies(spark, tables_dir)
    return movies.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))


# ---- core questions: best movie, genre strings, director, year, single genres ------


def top_rated_movie(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Highest average rating per (movie_id, title); no minimum vote count."""
    per_movie = combine_totals(_movie_totals(spark, tables_dir, "title"), ["movie_id", "title"])
    order = [F.desc_nulls_last("avg_rating"), F.asc("movie_id")]
    return top_k(per_movie, order, k).select("title", "avg_rating")


TOP_RATED_MOVIE_SQL = """
SELECT m.title, AVG(r.rating) AS avg_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title
ORDER BY avg_rating DESC NULLS LAST, m.movie_id ASC
LIMIT 1
"""


def top_genre_combinations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Best average rating per unsplit genres text; ``Drama|Comedy`` and ``Comedy|Drama`` differ."""
    per_genres = combine_totals(_movie_totals(spark, tables_dir, "genres"), ["genres"])
    order = [F.desc_nulls_last("avg_rating"), F.asc_nulls_first("genres")]
    return top_k(per_genres, order, k).select(F.col("genres").alias("genre"), "avg_rating")


TOP_GENRE_COMBINATIONS_SQL = """
SELECT m.genres AS genre, AVG(r.rating) AS avg_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY m.genres
ORDER BY avg_rating DESC NULLS LAST, genre ASC NULLS FIRST
LIMIT 5
"""


def most_prolific_director(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Director text on the most stored movies; placeholders and NULL count as directors."""
    counts = _movies(spark, tables_dir).groupBy("director").agg(F.count(F.lit(1)).alias("movie_count"))
    return top_k(counts, [F.desc("movie_count"), F.asc_nulls_first("director")], k)


MOST_PROLIFIC_DIRECTOR_SQL = """
SELECT director, COUNT(*) AS movie_count
FROM movie_store
GROUP BY director
ORDER BY movie_count DESC, director ASC NULLS FIRST
LIMIT 1
"""


def avg_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per release year, weighted per rating row, NULL year first."""
    per_year = combine_totals(_movie_totals(spark, tables_dir, "year"), ["year"])
    return per_year.select("year", "avg_rating").orderBy(F.asc_nulls_first("year"))


AVG_RATING_BY_YEAR_SQL = """
SELECT m.year, AVG(r.rating) AS avg_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY m.year
ORDER BY m.year ASC NULLS FIRST
"""


def top_genres(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Best average rating per single genre through the genre dimension and bridge.

    A rating counts once for every genre pair of its movie.
    """
    totals = rating_totals(_ratings(spark, tables_dir), ["movie_id"])
    pairs = table(spark, tables_dir, "movie_genre_store").join(
        table(spark, tables_dir, "genre_store"), "genre_id"
    )
    per_genre = combine_totals(totals.join(pairs, "movie_id"), ["genre"])
    order = [F.desc_nulls_last("avg_rating"), F.asc("genre")]
    return top_k(per_genre, order, k).select("genre", "avg_rating")


TOP_GENRES_SQL = """
SELECT g.genre, AVG(r.rating) AS avg_rating
FROM rating_store r
JOIN movie_genre_store mg ON mg.movie_id = r.movie_id
JOIN genre_store g ON g.genre_id = mg.genre_id
GROUP BY g.genre
ORDER BY avg_rating DESC NULLS LAST, g.genre ASC
LIMIT 5
"""


def core_answers(spark: SparkSession, tables_dir: str | Warehouse) -> DataFrame:
    """The answers to the five core questions in one table, ranked from 1 within each question."""

    def ranked(question: str, rows: DataFrame, answer: str, value: str, *order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("question").orderBy(*order, F.asc_nulls_first(answer)))
        return rows.withColumn("question", F.lit(question)).select(
            "question", rank.alias("rank"), F.col(answer).cast("string").alias("answer"), F.col(value).cast("double").alias("value")
        )

    best, most = F.desc_nulls_last("avg_rating"), F.desc("movie_count")
    answers = [
        ranked("top_rated_movie", top_rated_movie(spark, tables_dir), "title", "avg_rating", best),
        ranked("top_genre_combinations", top_genre_combinations(spark, tables_dir), "genre", "avg_rating", best),
        ranked("most_prolific_director", most_prolific_director(spark, tables_dir), "director", "movie_count", most),
        ranked("avg_rating_by_year", avg_rating_by_year(spark, tables_dir), "year", "avg_rating"),
        ranked("top_genres", top_genres(spark, tables_dir), "genre", "avg_rating", best),
    ]
    return reduce(DataFrame.unionByName, answers)


# ---- movie, director and genre summaries -------------------------------------------


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated stored movie: row and rating counts, mean, minimum and maximum."""
    stats = _ratings(spark, tables_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return stats.join(_movies(spark, tables_dir).select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "n_rows", "n_ratings", "avg_rating", "min_rating", "max_rating"
    )


MOVIE_RATING_SUMMARY_SQL = """
SELECT m.movie_id, m.title, COUNT(*) AS n_rows, COUNT(r.rating) AS n_ratings,
       AVG(r.rating) AS avg_rating, MIN(r.rating) AS min_rating, MAX(r.rating) AS max_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY m.movie_id, m.title
"""


def director_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies per exact director text."""
    return _movies(spark, tables_dir).groupBy("director").agg(F.count(F.lit(1)).alias("movie_count"))


DIRECTOR_MOVIE_COUNTS_SQL = """
SELECT director, COUNT(*) AS movie_count FROM movie_store GROUP BY director
"""


def avg_rating_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per release decade; NULL decade for no year or year 0."""
    totals = _movie_totals(spark, tables_dir, "year").withColumn("decade", decade(F.col("year")))
    return combine_totals(totals, ["decade"]).select("decade", "n_ratings", "avg_rating")


AVG_RATING_BY_DECADE_SQL = """
SELECT CASE WHEN m.year <> 0 THEN m.year - m.year % 10 END AS decade,
       COUNT(r.rating) AS n_ratings, AVG(r.rating) AS avg_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY 1
"""


def director_counts_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies per director when spellings differing only in case or accents are one.

    Only the distinct spellings pass through Python (a pandas UDF); the movie
    rows are counted in Spark first.
    """
    fold = F.pandas_udf(lambda names: names.map(fold_case_and_accents, na_action="ignore"), StringType())
    spellings = _movies(spark, tables_dir).groupBy("director").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("_key", fold(F.col("director")))
    return keyed.groupBy("_key").agg(
        F.min("director").alias("director"),
        F.count("director").alias("spellings"),
        F.sum("n").alias("movie_count"),
    ).drop("_key")


DIRECTOR_COUNTS_CASE_INSENSITIVE_SQL = """
SELECT MIN(director) AS director, COUNT(DISTINCT director) AS spellings, COUNT(*) AS movie_count
FROM movie_store
GROUP BY lower(strip_accents(director))
"""


def top_movies_min_votes(spark: SparkSession, tables_dir: str, min_votes: int = 50, k: int = 10) -> DataFrame:
    """Best mean rating among stored movies with at least ``min_votes`` ratings."""
    per_movie = combine_totals(_movie_totals(spark, tables_dir, "title"), ["movie_id", "title"])
    qualified = per_movie.filter(F.col("n_ratings") >= min_votes)
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    return ranked_top_k(qualified, order, k).select(
        F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "avg_rating"
    )


TOP_MOVIES_MIN_VOTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM (
    SELECT m.movie_id, m.title, COUNT(r.rating) AS n_ratings, AVG(r.rating) AS avg_rating
    FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
    HAVING COUNT(r.rating) >= 50
)
ORDER BY rank
LIMIT 10
"""


def top_movies_per_genre(spark: SparkSession, tables_dir: str, k: int = 3, min_votes: int = 20) -> DataFrame:
    """Per genre of the bridge table, the best-rated stored movies with enough ratings."""
    per_movie = combine_totals(_movie_totals(spark, tables_dir, "title"), ["movie_id", "title"]).filter(
        F.col("n_ratings") >= min_votes
    )
    pairs = table(spark, tables_dir, "movie_genre_store").join(table(spark, tables_dir, "genre_store"), "genre_id")
    rows = per_movie.join(pairs.select("movie_id", "genre").distinct(), "movie_id")
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    return top_k_per_group(rows, ["genre"], order, k).select(
        "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "avg_rating"
    )


TOP_MOVIES_PER_GENRE_SQL = """
WITH per_movie AS (
    SELECT m.movie_id, m.title, COUNT(r.rating) AS n_ratings, AVG(r.rating) AS avg_rating
    FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
    HAVING COUNT(r.rating) >= 20
), rows AS (
    SELECT DISTINCT g.genre, p.*
    FROM per_movie p
    JOIN movie_genre_store mg ON mg.movie_id = p.movie_id
    JOIN genre_store g ON g.genre_id = mg.genre_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n_ratings, avg_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS rank
    FROM rows
) WHERE rank <= 3
"""


def top_movies_per_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per release year, the stored movies with the most rating rows."""
    per_movie = _movie_totals(spark, tables_dir, "title", "year").filter(F.col("year").isNotNull())
    order = [F.desc("n_rows"), F.asc("movie_id")]
    return top_k_per_group(per_movie, ["year"], order, k).select(
        "year", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_rows"
    )


TOP_MOVIES_PER_YEAR_SQL = """
SELECT year, CAST(rank AS INTEGER) AS rank, movie_id, title, n_rows FROM (
    SELECT m.year, m.movie_id, m.title, COUNT(*) AS n_rows,
           row_number() OVER (PARTITION BY m.year ORDER BY COUNT(*) DESC, m.movie_id) AS rank
    FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
    WHERE m.year IS NOT NULL
    GROUP BY m.year, m.movie_id, m.title
) WHERE rank <= 3
"""


def avg_rating_by_genre_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per single genre and UTC calendar year of rating."""
    ratings = (
        _ratings(spark, tables_dir)
        .filter(F.col("rating").isNotNull())
        .withColumn("rating_year", epoch_year(F.col("timestamp")))
        .filter(F.col("rating_year").isNotNull())
    )
    totals = rating_totals(ratings, ["movie_id", "rating_year"])
    per_genre = combine_totals(totals.join(_movie_genre_names(spark, tables_dir), "movie_id"), ["genre", "rating_year"])
    return per_genre.select("genre", "rating_year", "n_ratings", "avg_rating")


def _genre_names_sql(source: str = "movie_store") -> str:
    return f"SELECT movie_id, UNNEST({genre_list_sql('genres')}) AS genre FROM {source}"


AVG_RATING_BY_GENRE_AND_YEAR_SQL = f"""
WITH names AS ({_genre_names_sql()}),
rated AS (
    SELECT movie_id, rating, CAST(year(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS INTEGER) AS rating_year
    FROM rating_store
    WHERE rating IS NOT NULL AND "timestamp" IS NOT NULL
      AND "timestamp" BETWEEN -62135596800 AND 253402300799
)
SELECT n.genre, r.rating_year, COUNT(*) AS n_ratings, AVG(r.rating) AS avg_rating
FROM rated r JOIN names n ON n.movie_id = r.movie_id
GROUP BY n.genre, r.rating_year
"""


def director_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact director text: rated movies, ratings and the mean rating."""
    totals = _movie_totals(spark, tables_dir, "director")
    return totals.groupBy("director").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        safe_mean(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
    )


DIRECTOR_RATING_SUMMARY_SQL = """
SELECT m.director, COUNT(DISTINCT m.movie_id) AS n_movies, COUNT(r.rating) AS n_ratings,
       AVG(r.rating) AS avg_rating
FROM movie_store m JOIN rating_store r ON m.movie_id = r.movie_id
GROUP BY m.director
"""


def genre_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies per unordered pair of genre names they carry together.

    Pairs are formed inside each movie's own list, which validation bounds to 255
    characters, so a movie yields a bounded number of pairs.
    """
    movies = _movies(spark, tables_dir)
    names = F.array_sort(genre_list(F.col("genres")))
    pairs = F.flatten(
        F.transform(
            names,
            lambda a, i: F.transform(
                F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = movies.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


GENRE_PAIR_COOCCURRENCE_SQL = f"""
WITH names AS ({_genre_names_sql()})
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS n_movies
FROM names a JOIN names b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def box_office_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean box office per release year over plain dollar amounts only."""
    movies = _movies(spark, tables_dir).withColumn("dollars", box_office_dollars(F.col("box_office")))
    per_year = movies.groupBy("year").agg(
        F.count("dollars").alias("n_movies"),
        F.sum("dollars").alias("total_box_office"),
        F.avg("dollars").alias("avg_box_office"),
    )
    return per_year.filter(F.col("n_movies") > 0)


BOX_OFFICE_BY_YEAR_SQL = """
WITH parsed AS (
    SELECT year,
           CASE WHEN regexp_full_match(box_office, '\\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)')
                THEN TRY_CAST(replace(replace(box_office, '$', ''), ',', '') AS BIGINT) END AS dollars
    FROM movie_store
)
SELECT year, COUNT(dollars) AS n_movies, CAST(SUM(dollars) AS BIGINT) AS total_box_office,
       AVG(dollars) AS avg_box_office
FROM parsed GROUP BY year HAVING COUNT(dollars) > 0
"""


def movie_genre_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored movie's genres as a list of distinct names in first-seen order."""
    return _movies(spark, tables_dir).select("movie_id", genre_list(F.col("genres")).alias("genre_list"))


MOVIE_GENRE_LISTS_SQL = f"""
SELECT movie_id, {genre_list_sql('genres')} AS genre_list FROM movie_store
"""


def distinct_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre name used by stored movies, with the number of movies carrying it."""
    return _movie_genre_names(spark, tables_dir).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


DISTINCT_GENRES_SQL = f"""
WITH names AS ({_genre_names_sql()})
SELECT genre, COUNT(DISTINCT movie_id) AS movie_count FROM names GROUP BY genre
"""


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater and single genre: rating count and mean rating."""
    ratings = _ratings(spark, tables_dir).filter(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    totals = rating_totals(ratings, ["user_id", "movie_id"])
    per_pair = combine_totals(totals.join(_movie_genre_names(spark, tables_dir), "movie_id"), ["user_id", "genre"])
    return per_pair.select("user_id", "genre", "n_ratings", "avg_rating")


USER_GENRE_PREFERENCES_SQL = f"""
WITH names AS ({_genre_names_sql()})
SELECT r.user_id, n.genre, COUNT(*) AS n_ratings, AVG(r.rating) AS avg_rating
FROM rating_store r JOIN names n ON n.movie_id = r.movie_id
WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL
GROUP BY 1, 2
"""


def rating_distribution_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (movie_id, stored rating value), NULL rating its own value."""
    return _ratings(spark, tables_dir).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_rows"))


RATING_DISTRIBUTION_BY_MOVIE_SQL = """
SELECT movie_id, rating, COUNT(*) AS n_rows FROM rating_store GROUP BY movie_id, rating
"""


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rater: rows, distinct movies, mean rating, first and last rating time."""
    return _ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS avg_rating,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM rating_store GROUP BY user_id
"""


def user_rating_bias(spark: SparkSession, tables_dir: str, min_ratings: int = 5) -> DataFrame:
    """Per rater: mean of (rating - the rated movie's mean rating), for active raters."""
    ratings = _ratings(spark, tables_dir).filter(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    movie_mean = ratings.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    per_pair = rating_totals(ratings, ["user_id", "movie_id"]).join(movie_mean, "movie_id")
    deviation = F.col("rating_sum") - F.col("n_ratings") * F.col("movie_mean")
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum(deviation).alias("_dev")
    )
    return per_user.filter(F.col("n_ratings") >= min_ratings).select(
        "user_id", "n_ratings", (F.col("_dev") / F.col("n_ratings")).alias("bias")
    )


USER_RATING_BIAS_SQL = """
WITH r AS (SELECT * FROM rating_store WHERE user_id IS NOT NULL AND rating IS NOT NULL),
mm AS (SELECT movie_id, AVG(rating) AS movie_mean FROM r GROUP BY movie_id)
SELECT r.user_id, COUNT(*) AS n_ratings, AVG(r.rating - mm.movie_mean) AS bias
FROM r JOIN mm ON mm.movie_id = r.movie_id
GROUP BY r.user_id HAVING COUNT(*) >= 5
"""


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored movies without any stored rating row (a NULL rating still counts)."""
    return (
        _movies(spark, tables_dir)
        .join(_ratings(spark, tables_dir).select("movie_id"), "movie_id", "left_anti")
        .select("movie_id", "title", "year")
    )


UNRATED_MOVIES_SQL = """
SELECT movie_id, title, year FROM movie_store m
WHERE NOT EXISTS (SELECT 1 FROM rating_store r WHERE r.movie_id = m.movie_id)
"""


def remake_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean titles shared by two or more stored movies, which share one lookup record."""
    keyed = _movies(spark, tables_dir).withColumn("title_clean", clean_title(F.col("title")))
    groups = keyed.groupBy("title_clean").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    return groups.filter(F.col("n_movies") >= 2)


REMAKE_GROUPS_SQL = f"""
SELECT {clean_title_sql('title')} AS title_clean, COUNT(*) AS n_movies,
       list_sort(list(movie_id)) AS movie_ids, MIN(year) AS min_year, MAX(year) AS max_year
FROM movie_store GROUP BY 1 HAVING COUNT(*) >= 2
"""


def release_to_first_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated stored movie with a year: UTC year of its first rating and the gap."""
    first = (
        _ratings(spark, tables_dir)
        .filter(F.col("timestamp").isNotNull())
        .groupBy("movie_id")
        .agg(F.min("timestamp").alias("first_ts"))
    )
    movies = _movies(spark, tables_dir).filter(F.col("year").isNotNull() & (F.col("year") != 0))
    joined = movies.select("movie_id", "year").join(first, "movie_id")
    first_year = epoch_year(F.col("first_ts"))
    return joined.select(
        "movie_id",
        "year",
        first_year.alias("first_rating_year"),
        (first_year - F.col("year")).alias("years_to_first"),
    )


RELEASE_TO_FIRST_RATING_SQL = """
WITH f AS (SELECT movie_id, MIN("timestamp") AS ts FROM rating_store WHERE "timestamp" IS NOT NULL GROUP BY movie_id)
SELECT m.movie_id, m.year, CAST(year(make_timestamp(f.ts * 1000000)) AS INTEGER) AS first_rating_year,
       CAST(year(make_timestamp(f.ts * 1000000)) AS INTEGER) - m.year AS years_to_first
FROM movie_store m JOIN f ON f.movie_id = m.movie_id
WHERE m.year IS NOT NULL AND m.year <> 0
"""


def movie_running_average(spark: SparkSession, tables_dir: str, chunk_seconds: int = 3600) -> DataFrame:
    """Each stored rating with its movie's running count and mean in time order.

    Order per movie is (timestamp with NULL first, rating_id). Rows are cut into
    time chunks: a window inside each (movie, chunk) gives local running totals,
    and a window over the chunk totals of a movie (at most one row per chunk)
    gives the totals of all earlier chunks. A movie with a tenth of all ratings
    is thereby spread over its chunks instead of one task.
    """
    null_chunk = F.lit(-(2**62))
    rows = _ratings(spark, tables_dir).select(
        "rating_id",
        "movie_id",
        "timestamp",
        "rating",
        F.coalesce(F.floor(F.col("timestamp") / F.lit(chunk_seconds)), null_chunk).alias("_chunk"),
    )
    chunk_totals = rows.groupBy("movie_id", "_chunk").agg(
        F.count("rating").alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s")
    )
    before = Window.partitionBy("movie_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_base = chunk_totals.select(
        "movie_id",
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_base_s"),
    )
    upto = (
        Window.partitionBy("movie_id", "_chunk")
        .orderBy(F.asc_nulls_first("timestamp"), "rating_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.select(
        "rating_id",
        "movie_id",
        "timestamp",
        "_chunk",
        F.count("rating").over(upto).alias("_n"),
        F.coalesce(F.sum(F.col("rating").cast("double")).over(upto), F.lit(0.0)).alias("_s"),
    )
    running_n = F.col("_base_n") + F.col("_n")
    return local.join(chunk_base, ["movie_id", "_chunk"]).select(
        "rating_id",
        "movie_id",
        "timestamp",
        running_n.alias("running_n"),
        safe_mean(F.col("_base_s") + F.col("_s"), running_n).alias("running_avg"),
    )


MOVIE_RUNNING_AVERAGE_SQL = """
SELECT rating_id, movie_id, "timestamp",
       COUNT(rating) OVER w AS running_n,
       AVG(rating) OVER w AS running_avg
FROM rating_store
WINDOW w AS (PARTITION BY movie_id ORDER BY "timestamp" ASC NULLS FIRST, rating_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def stale_genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge pairs the movie's genres no longer support, and pairs a movie lacks."""
    movies = _movies(spark, tables_dir)
    genres = table(spark, tables_dir, "genre_store")
    bridge = table(spark, tables_dir, "movie_genre_store")
    supported = _movie_genre_names(spark, tables_dir).join(genres, "genre").select("movie_id", "genre_id")
    stale = (
        bridge.join(movies.select("movie_id"), "movie_id", "left_semi")
        .join(supported, ["movie_id", "genre_id"], "left_anti")
        .join(genres, "genre_id", "left")
        .select(F.lit("stale").alias("kind"), "movie_id", "genre_id", "genre")
    )
    missing = (
        supported.join(bridge, ["movie_id", "genre_id"], "left_anti")
        .join(genres, "genre_id")
        .select(F.lit("missing").alias("kind"), "movie_id", "genre_id", "genre")
    )
    return stale.unionByName(missing).distinct()


STALE_GENRE_PAIRS_SQL = f"""
WITH names AS ({_genre_names_sql()}),
supported AS (SELECT DISTINCT n.movie_id, g.genre_id FROM names n JOIN genre_store g ON g.genre = n.genre)
SELECT DISTINCT 'stale' AS kind, b.movie_id, b.genre_id, g.genre
FROM movie_genre_store b
LEFT JOIN genre_store g ON g.genre_id = b.genre_id
WHERE b.movie_id IN (SELECT movie_id FROM movie_store)
  AND NOT EXISTS (SELECT 1 FROM supported s WHERE s.movie_id = b.movie_id AND s.genre_id = b.genre_id)
UNION ALL
SELECT DISTINCT 'missing', s.movie_id, s.genre_id, g.genre
FROM supported s JOIN genre_store g ON g.genre_id = s.genre_id
WHERE NOT EXISTS (SELECT 1 FROM movie_genre_store b WHERE b.movie_id = s.movie_id AND b.genre_id = s.genre_id)
"""


def warehouse_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per key and reference rule of the stored tables, zero counts included."""
    movies = _movies(spark, tables_dir)
    ratings = _ratings(spark, tables_dir)
    genres = table(spark, tables_dir, "genre_store")
    bridge = table(spark, tables_dir, "movie_genre_store")

    def repeated(df: DataFrame, keys: list[str]) -> DataFrame:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
        return counts.agg(F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias("v"))

    def beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
        return counts.agg(F.sum(F.col("c") - 1).alias("v"))

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("v"))

    rules = [
        ("movie_id_repeated", repeated(movies, ["movie_id"])),
        ("movie_title_missing", rows(movies.filter(F.col("title").isNull()))),
        ("rating_id_repeated", repeated(ratings, ["rating_id"])),
        ("rating_movie_missing", rows(ratings.join(movies.select("movie_id"), "movie_id", "left_anti"))),
        ("rating_pair_repeated", beyond_first(ratings, ["user_id", "movie_id"])),
        ("genre_name_repeated", repeated(genres, ["genre"])),
        ("pair_movie_missing", rows(bridge.join(movies.select("movie_id"), "movie_id", "left_anti"))),
        ("pair_genre_missing", rows(bridge.join(genres.select("genre_id"), "genre_id", "left_anti"))),
    ]
    out = None
    for name, counted in rules:
        part = counted.select(F.lit(name).alias("rule"), F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


WAREHOUSE_INTEGRITY_REPORT_SQL = """
SELECT 'movie_id_repeated' AS rule, CAST(coalesce(SUM(c), 0) AS BIGINT) AS violations
  FROM (SELECT COUNT(*) AS c FROM movie_store GROUP BY movie_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'movie_title_missing', COUNT(*) FROM movie_store WHERE title IS NULL
UNION ALL SELECT 'rating_id_repeated', CAST(coalesce(SUM(c), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS c FROM rating_store GROUP BY rating_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'rating_movie_missing', COUNT(*) FROM rating_store r
  WHERE r.movie_id IS NULL OR r.movie_id NOT IN (SELECT movie_id FROM movie_store)
UNION ALL SELECT 'rating_pair_repeated', CAST(coalesce(SUM(c - 1), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS c FROM rating_store GROUP BY user_id, movie_id)
UNION ALL SELECT 'genre_name_repeated', CAST(coalesce(SUM(c), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS c FROM genre_store GROUP BY genre HAVING COUNT(*) > 1)
UNION ALL SELECT 'pair_movie_missing', COUNT(*) FROM movie_genre_store
  WHERE movie_id NOT IN (SELECT movie_id FROM movie_store)
UNION ALL SELECT 'pair_genre_missing', COUNT(*) FROM movie_genre_store
  WHERE genre_id NOT IN (SELECT genre_id FROM genre_store)
"""
