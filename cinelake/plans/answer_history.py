"""The answers to the rating questions after every load of a day's drops.

A load changes few movies. Its new ratings meet the ones they replace, which gives what to add
to and take from each movie's sum and count, and from these totals every answer follows. Loads
that wait are applied several at a time: each keeps its own answers, but the ratings table is
written once for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators import loads, validate
from cinelake.operators.aggregates import rating_totals, safe_mean, top_k_per_group
from cinelake.operators.ids import with_input_position
from cinelake.plans.common import VALID_RATINGS_SQL, table
from cinelake.session import scratch_path
from cinelake.sources.warehouse import Warehouse

#: Loads that are applied in one go.
LOADS_AT_ONCE = 64
PAIR = ["user_id", "movie_id"]
TOTALS = ["n_rows", "n_ratings", "rating_sum"]
ANSWERS = "load string, question string, rank int, answer string, value double"


def load_name(src_file: Column) -> Column:
    """The folder of a drop file: everything up to the last slash."""
    return F.when(F.contains(src_file, F.lit("/")), F.regexp_replace(src_file, r"/[^/]*\z", "")).otherwise("")


def changes_by_load(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Per movie and load, what to add to the totals of ``current``.

    ``versions`` has the last rating of each pair in each load, loads being numbered from 0.
    """
    pairs = versions.select(*PAIR).distinct()
    before = current.join(pairs, PAIR, "left_semi").select(*PAIR, F.lit(-1).alias("load"), "rating")
    history = before.unionByName(versions.select(*PAIR, "load", "rating"))
    one_pair = Window.partitionBy(*PAIR).orderBy("load")
    steps = history.withColumns({"_old": F.lag("rating").over(one_pair), "_new_pair": F.lag("load").over(one_pair).isNull()})

    def value(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    return steps.where("load >= 0").groupBy("movie_id", "load").agg(
        F.sum(F.col("_new_pair").cast("long")).alias("n_rows"),
        F.sum(F.col("rating").isNotNull().cast("long") - F.col("_old").isNotNull().cast("long")).alias("n_ratings"),
        F.sum(value("rating") - value("_old")).alias("rating_sum"),
    )


def _averages(changes: DataFrame, keys: list[str], n_loads: int) -> DataFrame:
    """The average of each group after each load, from the first one in which it has ratings."""
    changes = changes.groupBy(*keys, "load").agg(*(F.sum(name).alias(name) for name in TOTALS))
    one_group = Window.partitionBy(*keys).orderBy("load")
    so_far = changes.withColumns({name: F.sum(name).over(one_group) for name in TOTALS})
    until = F.coalesce(F.lead("load").over(one_group), F.lit(n_loads)) - 1
    every = so_far.withColumn("_until", until).withColumn("load", F.explode(F.sequence("load", "_until")))
    return every.select("load", *keys, safe_mean(F.col("rating_sum"), F.col("n_ratings")).alias("avg_rating"))


def answers_after_loads(changes: DataFrame, movies: DataFrame, pairs: DataFrame, n_loads: int) -> DataFrame:
    """``load, question, rank, answer, value`` for loads 0 to ``n_loads`` - 1.

    ``changes`` are those of :func:`changes_by_load` together with the totals before, as part
    of load 0. ``pairs`` has the ``genre`` names of each movie.
    """
    best = F.desc_nulls_last("avg_rating")

    def ranked(question: str, averages: DataFrame, answer: str, order: list[Column], k: int) -> DataFrame:
        top = top_k_per_group(averages, ["load"], order, k)
        value = F.col("avg_rating").alias("value")
        return top.select("load", F.lit(question).alias("question"), "rank", F.col(answer).cast("string").alias("answer"), value)

    of_movies = changes.join(movies.select("movie_id", "title", "genres", "year"), "movie_id")
    by_movie = _averages(of_movies, ["movie_id", "title"], n_loads)
    by_genres, by_year = (_averages(of_movies, [key], n_loads) for key in ("genres", "year"))
    by_genre = _averages(changes.join(pairs, "movie_id"), ["genre"], n_loads)
    every_year = 2**31 - 1
    answers = [
        ranked("top_rated_movie", by_movie, "title", [best, F.asc("movie_id")], 1),
        ranked("top_genre_combinations", by_genres, "genres", [best, F.asc_nulls_first("genres")], 5),
        ranked("avg_rating_by_year", by_year, "year", [F.asc_nulls_first("year")], every_year),
        ranked("top_genres", by_genre, "genre", [best, F.asc("genre")], 5),
    ]
    return reduce(DataFrame.unionByName, answers)


def track_answers(spark: SparkSession, tables_dir: str, warehouse: Warehouse, loads_at_once: int = LOADS_AT_ONCE) -> None:
    """Apply all loads after the last finished one and publish ratings, totals and answers.

    Loads count by name. One that arrives with a name before the last finished load is not
    applied any more.
    """
    movies = table(spark, tables_dir, "movie_store")
    pairs = table(spark, tables_dir, "movie_genre_store").join(table(spark, tables_dir, "genre_store"), "genre_id")
    name = load_name(F.col("src_file"))
    waiting = table(spark, tables_dir, "rating_events").select(name.alias("load")).distinct()
    finished = None
    if base := warehouse.latest():
        finished = warehouse.table("answers").agg(F.max("load")).first()[0]
        waiting = waiting.where(F.col("load") > finished)
    names = [row["load"] for row in waiting.orderBy("load").collect()]  # one name for each load

    for start in range(0, len(names), loads_at_once):
        part = names[start : start + loads_at_once]
        run_id = f"loads-{base['seq'] if base else 0}-{len(part)}"

        def built(step: str, df: DataFrame) -> DataFrame:
            paths[step] = warehouse.write_step(run_id, step, df)
            return spark.read.parquet(paths[step])

        paths: dict[str, str] = {}
        numbers = spark.createDataFrame(list(enumerate(part)), "load int, name string")
        if base:
            current, totals, answers = (spark.read.parquet(base["tables"][x]) for x in ("ratings", "rating_totals", "answers"))
        else:
            current = built("deduplicated", loads.dedupe_ratings(table(spark, tables_dir, "rating_store")))
            totals, answers = rating_totals(current, ["movie_id"]), spark.createDataFrame([], ANSWERS)

        # Copies of a line cannot change which one is the last, so they need not be dropped.
        lines = validate.accepted_ratings(validate.check_delivered_ratings(table(spark, tables_dir, "rating_events")))
        files = lines.select("src_file").distinct().withColumn("name", name).join(numbers, "name").select("src_file", "load")
        rows = with_input_position(lines.join(F.broadcast(files), "src_file"), "position")
        last = loads.last_by_position(rows, [*PAIR, "load"])
        versions = built("versions", loads.admit_ratings(last, loads.known_movie_ids(movies)))
        changes = built("changes", changes_by_load(current, versions))

        everything = totals.withColumn("load", F.lit(0)).unionByName(changes)
        found = answers_after_loads(everything, movies, pairs, len(part)).join(F.broadcast(numbers), "load")
        built("answers", answers.unionByName(found.drop("load").withColumnRenamed("name", "load")))
        built("rating_totals", everything.groupBy("movie_id").agg(*(F.sum(x).alias(x) for x in TOTALS)))
        # By load and not by position, as files are not always in the order of their folders.
        newest = versions.groupBy(*PAIR).agg(*(F.max_by(x, "load").alias(x) for x in ("position", "rating", "timestamp")))
        built("ratings", loads.merge_ratings(current, newest))
        base = warehouse.publish(run_id, {x: paths[x] for x in ("ratings", "rating_totals", "answers")}, base)


def answers_by_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Best movie, genre texts and genres, and the average by release year, after each load of ratings."""
    warehouse = Warehouse(spark, warehouse_root or scratch_path(spark, "answers"))
    track_answers(spark, tables_dir, warehouse)
    if warehouse.latest() is None:
        return spark.createDataFrame([], ANSWERS)
    return warehouse.table("answers")


ANSWERS_BY_LOAD_SQL = f"""
WITH names AS (
    SELECT DISTINCT src_file, CASE WHEN contains(src_file, '/') THEN regexp_replace(src_file, '/[^/]*$', '') ELSE '' END AS load
    FROM rating_events
),
numbered AS (SELECT load, row_number() OVER (ORDER BY load) AS n FROM (SELECT DISTINCT load FROM names)),
versions AS (
    SELECT user_id, movie_id, 0 AS n, arg_max({{'r': rating}}, rating_id) AS v FROM rating_store GROUP BY ALL
    UNION ALL
    SELECT user_id, movie_id, n, arg_max({{'r': rating}}, (src_file, src_line)) AS v
    FROM ({VALID_RATINGS_SQL}) JOIN names USING (src_file) JOIN numbered USING (load)
    WHERE movie_id IN (SELECT movie_id FROM movie_store) GROUP BY ALL
),
state AS (
    SELECT l.load, user_id, movie_id, (arg_max(v, v.n)).r AS rating
    FROM numbered l JOIN versions v ON v.n <= l.n GROUP BY ALL
),
rated AS (SELECT * FROM state JOIN movie_store USING (movie_id)),
averages AS (
    SELECT load, 'top_rated_movie' AS question, title AS answer, movie_id AS tie, AVG(rating) AS value FROM rated GROUP BY ALL
    UNION ALL
    SELECT load, 'top_genre_combinations', genres, 0, AVG(rating) FROM rated GROUP BY ALL
    UNION ALL
    SELECT load, 'top_genres', genre, 0, AVG(rating)
    FROM state JOIN movie_genre_store USING (movie_id) JOIN genre_store USING (genre_id) GROUP BY ALL
)
SELECT load, question,
       CAST(row_number() OVER (PARTITION BY load, question ORDER BY value DESC NULLS LAST, tie,
            CASE WHEN question <> 'top_rated_movie' THEN answer END NULLS FIRST) AS INTEGER) AS rank,
       answer, value
FROM averages QUALIFY rank <= CASE WHEN question = 'top_rated_movie' THEN 1 ELSE 5 END
UNION ALL
SELECT load, 'avg_rating_by_year', CAST(row_number() OVER (PARTITION BY load ORDER BY year NULLS FIRST) AS INTEGER),
       CAST(year AS VARCHAR), value
FROM (SELECT load, year, AVG(rating) AS value FROM rated GROUP BY ALL)
"""
