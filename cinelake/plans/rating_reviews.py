"""Checks and corrections around a load of ratings, for the people who run it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import loads, validate
from cinelake.operators.compare import compare_states
from cinelake.operators.ids import with_input_position
from cinelake.operators.latest_event import with_latest_event
from cinelake.plans.common import VALID_RATINGS_SQL, table, valid_rating_rows
from cinelake.plans.loads import UPSERT_RATINGS_SQL, upsert_ratings
from cinelake.session import scratch_path

PAIR = ["user_id", "movie_id"]


def ratings_after_deletion_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming ratings given after deletion of their movie was requested, with the latest such request."""
    logs = table(spark, tables_dir, "deletion_log").unionByName(table(spark, tables_dir, "movie_deletions"))
    requests = logs.groupBy("movie_id", "requested_at").agg(F.min("reason").alias("reason"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("requested_at"))
    # Rating times are whole seconds, so a request counts from the next whole second on.
    second = ((micros + F.pmod(-micros, F.lit(1_000_000))) / 1_000_000).cast("long")
    events = requests.groupBy("movie_id", second.alias("at")).agg(F.max_by(F.struct("requested_at", "reason"), "requested_at").alias("event"))
    ratings = valid_rating_rows(spark, tables_dir).drop("rating").withColumn("at", F.col("timestamp"))
    return with_latest_event(ratings, events, "movie_id").select("src_file", "src_line", *PAIR, "timestamp", "event.*")


RATINGS_AFTER_DELETION_REQUEST_SQL = f"""
WITH requests AS (
    SELECT movie_id, requested_at, MIN(reason) AS reason
    FROM (SELECT * FROM deletion_log UNION ALL SELECT * FROM movie_deletions) GROUP BY ALL
)
SELECT r.src_file, r.src_line, r.user_id, r.movie_id, r."timestamp", q.requested_at, q.reason
FROM ({VALID_RATINGS_SQL}) r
JOIN requests q ON q.movie_id = r.movie_id AND epoch_us(q.requested_at) <= CAST(r."timestamp" AS HUGEINT) * 1000000
QUALIFY row_number() OVER (PARTITION BY r.src_file, r.src_line ORDER BY q.requested_at DESC) = 1
"""


def compare_rating_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rating that the incoming drops remove, add or change."""
    after = upsert_ratings(spark, tables_dir)
    found = compare_states(table(spark, tables_dir, "rating_store"), after, "rating_id", ["rating", "timestamp"])
    return found.select(
        "change",
        "before.rating_id",
        *(F.coalesce(f"before.{name}", f"after.{name}").alias(name) for name in PAIR),
        *(F.col(f"{state}.{name}").alias(f"{age}_{name}") for age, state in (("old", "before"), ("new", "after")) for name in ("rating", "timestamp")),
    )


COMPARE_RATING_STATES_SQL = f"""
WITH after AS ({UPSERT_RATINGS_SQL.replace("SELECT coalesce(s.user_id", "SELECT s.s.id AS rating_id, coalesce(s.user_id")})
SELECT CASE WHEN b.rating_id IS NULL THEN 'added' WHEN a.movie_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.rating_id, coalesce(b.user_id, a.user_id) AS user_id, coalesce(b.movie_id, a.movie_id) AS movie_id,
       b.rating AS old_rating, b."timestamp" AS old_timestamp, a.rating AS new_rating, a."timestamp" AS new_timestamp
FROM rating_store b FULL OUTER JOIN after a ON a.rating_id = b.rating_id
WHERE b.rating_id IS NULL OR a.movie_id IS NULL
   OR b.rating IS DISTINCT FROM a.rating OR b."timestamp" IS DISTINCT FROM a."timestamp"
"""


def without_file(loaded: DataFrame, stored: DataFrame, batch: DataFrame, file: str) -> DataFrame:
    """The ratings that ``loaded`` would hold if ``file`` had never been in the ``batch`` put into ``stored``.

    A pair of user and movie in the file goes back to its last rating in other files, else to
    the stored one, and goes if there is neither. Keys stay as the load gave them. Each of the
    three tables is shuffled once, by pair.
    """
    place = F.when(F.col("src_file") != file, F.col("position"))
    dealt = with_input_position(batch, "position").select(*PAIR, place.alias("place"), "rating", "timestamp").repartition(*PAIR)
    values = [F.max_by(name, "place").alias(f"other_{name}") for name in ("rating", "timestamp")]
    in_file = F.bool_or(F.col("place").isNull()).alias("in_file")
    touched = dealt.groupBy(*PAIR).agg(in_file, F.max("place").alias("place"), *values).where("in_file")
    earlier = loads.dedupe_ratings(stored).withColumnsRenamed({name: f"earlier_{name}" for name in ("rating_id", "rating", "timestamp")})
    found = loaded.join(touched, PAIR, "left").join(earlier, PAIR, "left")

    def value(name: str) -> Column:
        restored = F.when(F.col("place").isNotNull(), F.col(f"other_{name}")).otherwise(F.col(f"earlier_{name}"))
        return F.when(F.col("in_file"), restored).otherwise(F.col(name)).alias(name)

    kept = F.col("in_file").isNull() | F.col("place").isNotNull() | F.col("earlier_rating_id").isNotNull()
    return found.where(kept).select("rating_id", *PAIR, value("rating"), value("timestamp"))


def withdraw_rating_file(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """The ratings table after a load of all drop files and the withdrawal of one, by default the last."""
    loaded, drop = upsert_ratings(spark, tables_dir), table(spark, tables_dir, "rating_events")
    batch = validate.accepted_ratings(validate.check_delivered_ratings(drop))
    if file is None:
        file = drop.agg(F.max("src_file")).first()[0]
    path = scratch_path(spark, "ratings-corrected")
    without_file(loaded, table(spark, tables_dir, "rating_store"), batch, file or "").write.parquet(path)
    return spark.read.parquet(path)


WITHDRAW_RATING_FILE_SQL = UPSERT_RATINGS_SQL.replace(
    "WITH admitted AS (\n    SELECT * FROM (" + VALID_RATINGS_SQL + ")\n    WHERE ",
    "WITH admitted AS (\n    SELECT * FROM (" + VALID_RATINGS_SQL + ")\n"
    "    WHERE src_file < (SELECT MAX(src_file) FROM rating_events) AND ",
)
