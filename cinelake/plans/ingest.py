"""Ingest of the raw movie and rating drops, and reports on the incoming rows.

Validation runs in one pass per drop: every source line is written once, tagged
``accepted`` or ``rejected``, into a folder partitioned by that status. The
accepted partition is the typed staging table and the rejected partition is the
quarantine; reading either one prunes the other away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import clean_title, decade, epoch_day, epoch_month, local_time, release_year
from cinelake.operators import validate
from cinelake.operators.loads import known_movie_ids, last_per_key, orphan_ratings as drop_known
from cinelake.plans.common import (
    VALID_MOVIES_SQL,
    VALID_RATINGS_SQL,
    MISSING_LIST_SQL,
    clean_title_sql,
    table,
    valid_movie_rows,
    valid_rating_rows,
)
from cinelake.session import scratch_path

def stage_drop(checked: DataFrame, out_dir: str) -> str:
    """Write checked source lines partitioned by status; returns the folder."""
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    checked.withColumn("status", status).write.partitionBy("status").parquet(out_dir)
    return out_dir


def _staged(spark: SparkSession, path: str, status: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("status") == status).drop("status")


def stage_movie_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> validate.Validated:
    """Validate the movie drop, write staging and quarantine, return both as read back."""
    path = out_dir or scratch_path(spark, "movie-lines")
    stage_drop(validate.check_movies(table(spark, tables_dir, "movie_catalog")), path)
    return validate.Validated(
        validate.accepted_movies(_staged(spark, path, "accepted").withColumn("reason", F.lit(None).cast("string"))),
        validate.rejected_movies(_staged(spark, path, "rejected")),
    )


def stage_rating_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> validate.Validated:
    """Validate the rating drop, write staging and quarantine, return both as read back."""
    path = out_dir or scratch_path(spark, "rating-lines")
    stage_drop(validate.check_ratings(table(spark, tables_dir, "rating_events")), path)
    return validate.Validated(
        validate.accepted_ratings(_staged(spark, path, "accepted").withColumn("reason", F.lit(None).cast("string"))),
        validate.rejected_ratings(_staged(spark, path, "rejected")),
    )


def ingest_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated movie lines: one row per accepted source line."""
    return stage_movie_catalog(spark, tables_dir).valid


INGEST_MOVIE_CATALOG_SQL = VALID_MOVIES_SQL


def ingest_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated rating lines: one row per accepted source line."""
    return stage_rating_events(spark, tables_dir).valid


INGEST_RATING_EVENTS_SQL = VALID_RATINGS_SQL


def quarantine_movie_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected movie lines with the first failed rule."""
    return validate.validate_movies(table(spark, tables_dir, "movie_catalog")).rejected


QUARANTINE_MOVIE_ROWS_SQL = f"""
SELECT * FROM (
    SELECT src_file, src_line, movieId, title, genres,
           CASE WHEN movieId IS NULL THEN 'missing_id'
                WHEN t IS NULL THEN 'missing_title'
                WHEN length(t) > 255 THEN 'title_too_long'
                WHEN length(g) > 255 THEN 'genres_too_long' END AS reason
    FROM (
        SELECT DISTINCT movieId, title, genres, src_file, src_line,
               CASE WHEN title IN ({MISSING_LIST_SQL}) THEN NULL ELSE title END AS t,
               CASE WHEN genres IN ({MISSING_LIST_SQL}) THEN NULL ELSE genres END AS g
        FROM movie_catalog
    )
) WHERE reason IS NOT NULL
"""


def quarantine_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rating lines with the first failed rule."""
    return validate.validate_ratings(table(spark, tables_dir, "rating_events")).rejected


QUARANTINE_RATING_ROWS_SQL = """
SELECT * FROM (
    SELECT DISTINCT src_file, src_line, userId, movieId, rating, "timestamp",
           CASE WHEN userId IS NULL THEN 'missing_user'
                WHEN movieId IS NULL THEN 'missing_movie'
                WHEN "timestamp" IS NULL THEN 'missing_time' END AS reason
    FROM rating_events
) WHERE reason IS NOT NULL
"""


def parse_movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release year, decade and lookup key of every catalog title."""
    lines = validate.distinct_lines(table(spark, tables_dir, "movie_catalog")).filter(F.col("title").isNotNull())
    year = release_year(F.col("title"))
    return lines.select(
        "src_file",
        "src_line",
        F.col("movieId").alias("movie_id"),
        "title",
        year.alias("year"),
        decade(year).alias("decade"),
        clean_title(F.col("title")).alias("title_clean"),
    )


PARSE_MOVIE_TITLES_SQL = f"""
SELECT src_file, src_line, movie_id, title, year,
       CASE WHEN year <> 0 THEN year - year % 10 END AS decade, title_clean
FROM (
    SELECT DISTINCT src_file, src_line, movieId AS movie_id, title,
           TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS year,
           {clean_title_sql('title')} AS title_clean
    FROM movie_catalog WHERE title IS NOT NULL
)
"""


# ---- reports on the incoming rating rows --------------------------------------------


def daily_active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct raters and rows per UTC day of rating time."""
    rows = valid_rating_rows(spark, tables_dir).withColumn("day", epoch_day(F.col("timestamp")))
    return (
        rows.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))
    )


_IN_DATE_RANGE = '"timestamp" BETWEEN -62135596800 AND 253402300799'

DAILY_ACTIVE_RATERS_SQL = f"""
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
       COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_rows
FROM ({VALID_RATINGS_SQL}) WHERE {_IN_DATE_RANGE}
GROUP BY 1
"""


def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, raters, movies and mean rating per UTC calendar month of rating time."""
    rows = valid_rating_rows(spark, tables_dir).withColumn("month", epoch_month(F.col("timestamp")))
    return (
        rows.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("avg_rating"),
        )
    )


MONTHLY_RATING_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month,
       COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT movie_id) AS n_movies,
       AVG(rating) AS avg_rating
FROM ({VALID_RATINGS_SQL}) WHERE {_IN_DATE_RANGE}
GROUP BY 1
"""


def rating_local_times(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Wall-clock time in ``tz`` of every rating line with a time."""
    lines = validate.distinct_lines(table(spark, tables_dir, "rating_events")).filter(F.col("timestamp").isNotNull())
    return lines.select("src_file", "src_line", "timestamp", local_time(F.col("timestamp"), tz).alias("rated_at"))


RATING_LOCAL_TIMES_SQL = """
SELECT src_file, src_line, "timestamp",
       CASE WHEN "timestamp" BETWEEN -62135596800 - 172800 AND 253402300799 + 172800
             AND year(timezone('UTC', to_timestamp("timestamp"))) BETWEEN 1 AND 9999
            THEN timezone('UTC', to_timestamp("timestamp")) END AS rated_at
FROM (SELECT DISTINCT src_file, src_line, "timestamp" FROM rating_events WHERE "timestamp" IS NOT NULL)
"""


def rating_hour_of_day(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Rows and mean rating per local hour of day in ``tz``."""
    rows = valid_rating_rows(spark, tables_dir).withColumn("hour", F.hour(local_time(F.col("timestamp"), tz)))
    return (
        rows.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating"))
    )


RATING_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS hour, COUNT(*) AS n_rows,
       AVG(rating) AS avg_rating
FROM ({VALID_RATINGS_SQL}) WHERE {_IN_DATE_RANGE}
GROUP BY 1
"""


def rating_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Each rater's incoming ratings cut into sessions at gaps longer than ``gap`` seconds.

    Rows are first folded into (user, gap-wide time bucket) summaries with a
    partial aggregate: rows inside one bucket are never more than ``gap`` apart,
    so a bucket never splits. Sessions are then found over the buckets, of which
    a rater has at most (time span / gap) however many rows they rate, so a
    very active rater does not pile all their rows into one task.
    """
    rows = valid_rating_rows(spark, tables_dir).withColumn(
        "_bucket", F.floor(F.col("timestamp") / F.lit(gap))
    )
    # One partial aggregate feeds both the session bounds and the distinct movies.
    per_movie = rows.groupBy("user_id", "_bucket", "movie_id").agg(
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    buckets = per_movie.groupBy("user_id", "_bucket").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.sum("_n").alias("_n")
    )
    by_time = Window.partitionBy("user_id").orderBy("_bucket")
    starts = buckets.withColumn(
        "_new", F.coalesce((F.col("_lo") - F.lag("_hi").over(by_time)) > gap, F.lit(True)).cast("int")
    ).withColumn("_session", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    # Both uses of the per-movie aggregate read all its columns, so its shuffle is
    # planned once and reused.
    joined = per_movie.join(starts.select("user_id", "_bucket", "_session"), ["user_id", "_bucket"])
    return joined.groupBy("user_id", "_session").agg(
        F.min("_lo").alias("session_start"),
        F.max("_hi").alias("session_end"),
        F.sum("_n").alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
    ).drop("_session")


RATING_SESSIONS_SQL = f"""
WITH r AS ({VALID_RATINGS_SQL}),
flagged AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= 1800
                   THEN 0 ELSE 1 END AS new_session
    FROM r
),
numbered AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY user_id ORDER BY "timestamp", new_session DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
)
SELECT user_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end,
       COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies
FROM numbered GROUP BY user_id, sid
"""


def _known_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return known_movie_ids(table(spark, tables_dir, "movie_store"), valid_movie_rows(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid incoming ratings whose movie is neither stored nor in the incoming catalog.

    Unknown movies are found by their ids alone, so that only their ratings are validated, and
    a movie with very many ratings does not meet the known ones in a single task.
    """
    events = table(spark, tables_dir, "rating_events")
    unknown = drop_known(events.select(F.col("movieId").alias("movie_id")).distinct(), _known_movies(spark, tables_dir))
    lines = events.join(unknown.withColumnRenamed("movie_id", "movieId"), "movieId", "left_semi")
    return validate.validate_ratings(lines).valid.select("src_file", "src_line", "user_id", "movie_id", "rating", "timestamp")


ORPHAN_RATINGS_SQL = f"""
SELECT src_file, src_line, user_id, movie_id, rating, "timestamp" FROM ({VALID_RATINGS_SQL}) r
WHERE movie_id NOT IN (SELECT movie_id FROM movie_store)
  AND movie_id NOT IN (SELECT movie_id FROM ({VALID_MOVIES_SQL}))
"""


def repeated_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie pairs rated more than once in the drops, with the rating that counts."""
    rows = valid_rating_rows(spark, tables_dir)
    last = F.max_by(F.struct("rating", "timestamp"), F.struct("src_file", "src_line"))
    per_pair = rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        last.alias("_last"),
        F.max("timestamp").alias("newest_timestamp"),
        F.countDistinct("rating").alias("distinct_ratings"),
    )
    return per_pair.filter(F.col("n_rows") >= 2).select(
        "user_id",
        "movie_id",
        "n_rows",
        F.col("_last.rating").alias("last_rating"),
        F.col("_last.timestamp").alias("last_timestamp"),
        "newest_timestamp",
        "distinct_ratings",
    )


REPEATED_USER_RATINGS_SQL = f"""
SELECT user_id, movie_id, COUNT(*) AS n_rows,
       arg_max({{'r': rating, 't': "timestamp"}}, (src_file, src_line)).r AS last_rating,
       arg_max({{'r': rating, 't': "timestamp"}}, (src_file, src_line)).t AS last_timestamp,
       MAX("timestamp") AS newest_timestamp, COUNT(DISTINCT rating) AS distinct_ratings
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id, movie_id HAVING COUNT(*) >= 2
"""


def movie_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """new, changed, unchanged or store_only per movie, with the changed fields."""
    incoming = last_per_key(valid_movie_rows(spark, tables_dir), ["movie_id"], ["title", "genres", "year"])
    stored = table(spark, tables_dir, "movie_store").select("movie_id", "title", "genres", "year")
    joined = incoming.alias("i").join(stored.alias("s"), "movie_id", "full_outer")
    in_batch = F.col("i.src_file").isNotNull()
    in_store = F.col("s.title").isNotNull()
    fields = ["title", "genres", "year"]
    diffs = [F.when(~F.col(f"i.{f}").eqNullSafe(F.col(f"s.{f}")), F.lit(f)) for f in fields]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    change = (
        F.when(in_batch & ~in_store, F.lit("new"))
        .when(~in_batch, F.lit("store_only"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "movie_id",
        change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


MOVIE_CHANGE_REPORT_SQL = f"""
WITH i AS (
    SELECT movie_id, v.title, v.genres, v.year FROM (
        SELECT movie_id, arg_max({{'title': title, 'genres': genres, 'year': year}}, (src_file, src_line)) AS v
        FROM ({VALID_MOVIES_SQL}) GROUP BY movie_id
    )
)
SELECT coalesce(i.movie_id, s.movie_id) AS movie_id,
       CASE WHEN s.movie_id IS NULL THEN 'new'
            WHEN i.movie_id IS NULL THEN 'store_only'
            WHEN i.title IS DISTINCT FROM s.title OR i.genres IS DISTINCT FROM s.genres
                 OR i.year IS DISTINCT FROM s.year THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN i.movie_id IS NOT NULL AND s.movie_id IS NOT NULL THEN
            list_filter([CASE WHEN i.title IS DISTINCT FROM s.title THEN 'title' END,
                         CASE WHEN i.genres IS DISTINCT FROM s.genres THEN 'genres' END,
                         CASE WHEN i.year IS DISTINCT FROM s.year THEN 'year' END], lambda x: x IS NOT NULL)
            ELSE [] END AS changed_fields
FROM i FULL OUTER JOIN movie_store s ON i.movie_id = s.movie_id
"""


# Epoch seconds from this value on (the year 5138) are taken as times sent in milliseconds.
MILLISECOND_TIME_FROM = 100_000_000_000


def incoming_rating_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted incoming rating lines per data-quality rule, zero counts included.

    Rules: rating_missing, rating_out_of_range (outside 0.5 to 5.0),
    rating_not_half_step (in range but not a multiple of 0.5),
    time_in_milliseconds, movie_unknown (neither stored nor in the catalog). A line
    can break several rules. Validation keeps all of these lines, so this report
    shows what the loads will carry into the warehouse.
    """
    rows = valid_rating_rows(spark, tables_dir)
    known = _known_movies(spark, tables_dir).withColumn("_known", F.lit(True))
    tagged = rows.join(known, "movie_id", "left")
    rating = F.col("rating")
    in_range = rating.between(0.5, 5.0)
    rules = [
        ("rating_missing", rating.isNull()),
        ("rating_out_of_range", ~in_range),
        ("rating_not_half_step", in_range & ((rating * 2) != F.floor(rating * 2))),
        ("time_in_milliseconds", F.col("timestamp") >= MILLISECOND_TIME_FROM),
        ("movie_unknown", F.col("_known").isNull()),
    ]
    counts = tagged.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules])
    stacked = ", ".join(f"'{name}', {name}" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, n_rows)")


INCOMING_RATING_ANOMALIES_SQL = f"""
WITH r AS ({VALID_RATINGS_SQL}),
k AS (SELECT movie_id FROM movie_store UNION SELECT movie_id FROM ({VALID_MOVIES_SQL})),
t AS (SELECT r.*, r.movie_id IN (SELECT movie_id FROM k) AS known FROM r)
SELECT 'rating_missing' AS rule, COUNT(*) FILTER (WHERE rating IS NULL) AS n_rows FROM t
UNION ALL SELECT 'rating_out_of_range', COUNT(*) FILTER (WHERE NOT (rating BETWEEN 0.5 AND 5.0)) FROM t
UNION ALL SELECT 'rating_not_half_step',
       COUNT(*) FILTER (WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 <> floor(rating * 2)) FROM t
UNION ALL SELECT 'time_in_milliseconds', COUNT(*) FILTER (WHERE "timestamp" >= 100000000000) FROM t
UNION ALL SELECT 'movie_unknown', COUNT(*) FILTER (WHERE NOT known) FROM t
"""


def rater_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first rating, the raters who are active again so many months later.

    Each rater's ratings shrink to the set of their active months before anything is
    shuffled. Months without an active rater have no row.
    """
    active = valid_rating_rows(spark, tables_dir).select("user_id", epoch_month(F.col("timestamp")).alias("month"))
    raters = active.where("month is not null").groupBy("user_id").agg(
        F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")
    )
    number = lambda month: F.year(month) * 12 + F.month(month)
    since = (number(F.col("month")) - number(F.col("cohort_month"))).alias("months_since")
    counted = (
        raters.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since)
        .agg(F.count("*").alias("n_users"))
    )
    size = F.max("n_users").over(Window.partitionBy("cohort_month"))  # all are active in their first month
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("n_users") / F.col("cohort_size"))


RATER_RETENTION_BY_COHORT_SQL = f"""
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month
    FROM ({VALID_RATINGS_SQL}) WHERE {_IN_DATE_RANGE}
),
raters AS (SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM raters GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       COUNT(*) AS n_users, cohort_size, COUNT(*) / cohort_size AS retention
FROM active JOIN raters USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""


def movie_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each movie's title and genres, with the source lines that start and replace it.

    Unchanged lines are dropped within each file first, so that a movie delivered very
    often leaves only its changes, and one line per file, to be ordered together.
    """
    text = F.struct("title", "genres")

    def changes(lines: DataFrame, *keys: str) -> DataFrame:
        before = F.lag(text).over(Window.partitionBy(*keys).orderBy("src_file", "src_line"))
        return lines.withColumn("_same", before.eqNullSafe(text)).where("not _same").drop("_same")

    versions = changes(changes(valid_movie_rows(spark, tables_dir), "movie_id", "src_file"), "movie_id")
    order = Window.partitionBy("movie_id").orderBy("src_file", "src_line")
    return versions.select(
        "movie_id",
        F.row_number().over(order).alias("version"),
        "title",
        "genres",
        "year",
        F.col("src_file").alias("from_file"),
        F.col("src_line").alias("from_line"),
        F.lead("src_file").over(order).alias("to_file"),
        F.lead("src_line").over(order).alias("to_line"),
    )


MOVIE_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER w AS n, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
    FROM ({VALID_MOVIES_SQL}) WINDOW w AS (PARTITION BY movie_id ORDER BY src_file, src_line)
)
SELECT movie_id, row_number() OVER v AS version, title, genres, year, src_file AS from_file, src_line AS from_line,
       lead(src_file) OVER v AS to_file, lead(src_line) OVER v AS to_line
FROM marked WHERE n = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres
WINDOW v AS (PARTITION BY movie_id ORDER BY src_file, src_line)
"""


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered line of each drop file, so that a load can be shown to lose none.

    A line is rejected, an orphan, superseded by a later line of its movie or of its rater
    and movie, or current.
    """
    known = _known_movies(spark, tables_dir)
    movies, ratings = valid_movie_rows(spark, tables_dir), valid_rating_rows(spark, tables_dir)
    orphans = drop_known(ratings.groupBy("src_file", "movie_id").agg(F.count("*").alias("n")), known)
    current = last_per_key(ratings, ["user_id", "movie_id"], []).join(known, "movie_id", "left_semi")

    def audit(source: str, drop: DataFrame, checked: DataFrame, latest: DataFrame) -> DataFrame:
        delivered = drop.groupBy("src_file").agg(F.count("*").alias("n_delivered"))
        lines = checked.groupBy("src_file").agg(
            F.count("*").alias("n_lines"), F.count_if(F.col("reason").isNotNull()).alias("n_rejected")
        )
        kept = latest.groupBy("src_file").agg(F.count("*").alias("n_current"))
        return delivered.join(lines, "src_file").join(kept, "src_file", "left").withColumn("source", F.lit(source))

    movie_drop, rating_drop = table(spark, tables_dir, "movie_catalog"), table(spark, tables_dir, "rating_events")
    movie_files = audit("movies", movie_drop, validate.check_movies(movie_drop), last_per_key(movies, ["movie_id"], []))
    rating_files = audit("ratings", rating_drop, validate.check_ratings(rating_drop), current)
    files = movie_files.withColumn("n_orphans", F.lit(0).cast("long")).unionByName(
        rating_files.join(orphans.groupBy("src_file").agg(F.sum("n").alias("n_orphans")), "src_file", "left")
    )
    filled = files.fillna(0, ["n_orphans", "n_current"])
    return filled.select(
        "source", "src_file", "n_delivered", "n_lines", "n_rejected", "n_orphans",
        F.expr("n_lines - n_rejected - n_orphans - n_current").alias("n_superseded"),
        "n_current",
    )


LOAD_AUDIT_BY_FILE_SQL = f"""
WITH movies AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, src_line DESC) AS n FROM ({VALID_MOVIES_SQL})
),
ratings AS (
    SELECT *, movie_id NOT IN (SELECT movie_id FROM movie_store) AND movie_id NOT IN (SELECT movie_id FROM movies) AS orphan,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY src_file DESC, src_line DESC) AS n
    FROM ({VALID_RATINGS_SQL})
),
delivered AS (
    SELECT 'movies' AS source, src_file, COUNT(*) AS n_delivered, COUNT(DISTINCT src_line) AS n_lines
    FROM movie_catalog GROUP BY src_file
    UNION ALL
    SELECT 'ratings', src_file, COUNT(*), COUNT(DISTINCT src_line) FROM rating_events GROUP BY src_file
),
valid AS (
    SELECT 'movies' AS source, src_file, FALSE AS orphan, n FROM movies
    UNION ALL SELECT 'ratings', src_file, orphan, n FROM ratings
)
SELECT source, src_file, n_delivered, n_lines, n_lines - COUNT(n) AS n_rejected,
       COUNT(n) FILTER (orphan) AS n_orphans, COUNT(n) FILTER (NOT orphan AND n > 1) AS n_superseded,
       COUNT(n) FILTER (NOT orphan AND n = 1) AS n_current
FROM delivered LEFT JOIN valid USING (source, src_file)
GROUP BY source, src_file, n_delivered, n_lines
"""
