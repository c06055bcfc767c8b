"""Graph, similarity and learned-model jobs over the stored ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.aggregates import top_k_per_group
from cinelake.operators.best_partners import best_unrated_movies, similar_movies
from cinelake.operators.ids import dense_ids
from cinelake.operators.loads import dedupe_ratings
from cinelake.plans.common import table
from cinelake.session import checkpoint_dir, scratch_path

#: Blocks of movies to compare, also if they have few ratings, so that several tasks share the work.
FEWEST_BLOCKS = 4
#: Raters and movies whose factors meet in one task.
RATERS_AT_ONCE, MOVIES_AT_ONCE = 20_000, 1_000_000


def _rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user_id, movie_id): among the pair's rows with a rating, the latest loaded."""
    ratings = table(spark, tables_dir, "rating_store").filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )
    return dedupe_ratings(ratings).select("user_id", "movie_id", "rating", "timestamp", "rating_id")


# ---- connected components --------------------------------------------------------------


def rater_movie_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the rater-movie graph, labelled by their smallest movie id.

    Label propagation: every user takes the smallest label of its movies, every
    movie the smallest label of its users, then labels jump along label links.
    Each round is a pair of joins and ``min`` aggregates (partially combined, so
    a hub user or movie stays cheap); the labels are checkpointed each round so
    the plan does not grow, and the loop stops when no label changes.
    """
    checkpoint_dir(spark)
    ratings = table(spark, tables_dir, "rating_store").filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    )
    edges = ratings.select("user_id", "movie_id").distinct().checkpoint()
    labels = edges.select("movie_id").distinct().withColumn("label", F.col("movie_id")).checkpoint()
    changed = 1
    while changed:
        user_label = edges.join(labels, "movie_id").groupBy("user_id").agg(F.min("label").alias("label"))
        via_users = edges.join(user_label, "user_id").groupBy("movie_id").agg(F.min("label").alias("via"))
        stepped = labels.join(via_users, "movie_id").select(
            "movie_id", F.least("label", "via").alias("label")
        )
        # Jump: a movie takes the label of the movie its label points at. Few labels remain
        # soon, and a small table of them spares the largest component a task of its own.
        pointed = stepped.select(F.col("label").alias("movie_id")).distinct().join(stepped, "movie_id")
        further = pointed.select(F.col("movie_id").alias("label"), F.col("label").alias("further"))
        jumped = stepped.join(further, "label").select("movie_id", F.least("label", "further").alias("label")).checkpoint()
        changed = jumped.join(labels, ["movie_id", "label"], "left_anti").count()
        labels = jumped
    movie_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_movies"))
    user_counts = (
        edges.join(labels, "movie_id")
        .groupBy("user_id")
        .agg(F.min("label").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    return (
        labels.join(movie_counts, "label")
        .join(user_counts, "label")
        .select("movie_id", F.col("label").alias("component_id"), "n_movies", "n_users")
    )


# ---- item-item cosine similarity ----------------------------------------------------------


def movie_similarity_pairs(
    spark: SparkSession, tables_dir: str, min_common: int = 5, k: int = 10, block_size: int = 2_000_000
) -> DataFrame:
    """Per movie, the ``k`` most similar movies by cosine similarity of rater vectors.

    Movies are dealt to blocks of about ``block_size`` ratings, and one task compares two blocks.
    So the ratings are shuffled once for each block, but never the products of all pairs.
    """
    pairs = _rated_pairs(spark, tables_dir).select("user_id", "movie_id", "rating")
    # The others have no neighbors: all their raters together are too few.
    enough = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common)
    path = scratch_path(spark, "rated-pairs")
    pairs.join(enough.select("movie_id"), "movie_id", "left_semi").write.parquet(path)
    kept = spark.read.schema(pairs.schema).parquet(path)
    n_ratings, n_movies = kept.agg(F.count(F.lit(1)), F.countDistinct("movie_id")).first()
    blocks = max(FEWEST_BLOCKS, min(n_movies, -(-n_ratings // block_size)))
    found = similar_movies(kept, min_common, k, blocks)
    ranked = top_k_per_group(found, ["movie_id"], [F.desc("similarity"), F.asc("neighbor_id")], k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "similarity", "n_common")


MOVIE_SIMILARITY_PAIRS_SQL = """
WITH p AS (
    SELECT user_id, movie_id, CAST(arg_max(rating, rating_id) AS DOUBLE) AS r FROM (
        SELECT * FROM rating_store WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    ) GROUP BY user_id, movie_id
), v AS (SELECT * FROM p WHERE r IS NOT NULL),
norms AS (SELECT movie_id, sqrt(SUM(r * r)) AS norm FROM v GROUP BY movie_id),
dots AS (
    SELECT a.movie_id AS a, b.movie_id AS b, SUM(a.r * b.r) AS dot, COUNT(*) AS n_common
    FROM v a JOIN v b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2 HAVING COUNT(*) >= 5
), scored AS (
    SELECT d.a AS movie_id, d.b AS neighbor_id, d.dot / (na.norm * nb.norm) AS similarity, d.n_common
    FROM dots d JOIN norms na ON na.movie_id = d.a JOIN norms nb ON nb.movie_id = d.b
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity, n_common FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbor_id) AS rank FROM scored
) WHERE rank <= 10
"""


# ---- rating prediction and recommendation ------------------------------------------------


def _holdout_split(pairs: DataFrame, min_pairs: int = 5) -> tuple[DataFrame, DataFrame]:
    """Each user's newest pair (ties by larger rating_id) held out, for users with enough pairs."""
    newest = F.max_by(F.struct("movie_id", "rating"), F.struct("timestamp", "rating_id"))
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), newest.alias("_h"))
    holdout = per_user.filter(F.col("_n") >= min_pairs).select(
        "user_id", F.col("_h.movie_id").alias("movie_id"), F.col("_h.rating").alias("rating")
    )
    train = pairs.join(holdout.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    return train, holdout


def _fit_biases(train: DataFrame, reg: float = 5.0):
    """Global mean, regularized movie biases and user biases (one pass each)."""
    mu = train.agg(F.avg("rating")).first()[0]
    movie_bias = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_m")
    )
    user_bias = (
        train.join(movie_bias, "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - F.lit(mu) - F.col("b_m")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_u"))
    )
    return mu, movie_bias, user_bias


def _numbered(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id, user`` and ``movie_id, item``: small numbers for ids, as the factor model takes 32 bits only."""
    users = dense_ids(pairs.select("user_id").distinct(), ["user_id"], 0, "user")
    items = dense_ids(pairs.select("movie_id").distinct(), ["movie_id"], 0, "item")
    return (
        users.select("user_id", F.col("user").cast("int")).checkpoint(),
        items.select("movie_id", F.col("item").cast("int")).checkpoint(),
    )


def _factor_blocks(n_ratings: int) -> int:
    """Blocks for the factor model, so that none holds much more than two million ratings."""
    return max(10, -(-n_ratings // 2_000_000))


def _fit_factors(train: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame, rank: int, seed: int):
    """ALS on what the biases leave unexplained."""
    from pyspark.ml.recommendation import ALS

    residual = (
        train.join(movie_bias, "movie_id")
        .join(user_bias, "user_id")
        .select(
            "user",
            "item",
            (F.col("rating") - F.lit(mu) - F.col("b_m") - F.col("b_u")).cast("float").alias("residual"),
        )
    )
    blocks = _factor_blocks(train.count())
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=10,
        regParam=0.5,
        userCol="user",
        itemCol="item",
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    return als.fit(residual)


def _predict(pairs: DataFrame, mu: float, movie_bias: DataFrame, user_bias: DataFrame, model) -> DataFrame:
    factored = model.transform(pairs.fillna(0, ["user", "item"]))  # 0 is nobody's number: no factors
    score = (
        F.lit(mu)
        + F.coalesce(F.col("b_m"), F.lit(0.0))
        + F.coalesce(F.col("b_u"), F.lit(0.0))
        + F.coalesce(F.nanvl(F.col("prediction"), F.lit(0.0)), F.lit(0.0))
    )
    return (
        factored.join(movie_bias, "movie_id", "left")
        .join(user_bias, "user_id", "left")
        .withColumn("predicted", F.least(F.lit(5.0), F.greatest(F.lit(0.5), score)))
    )


def predict_ratings(spark: SparkSession, tables_dir: str, rank: int = 8, seed: int = 7) -> DataFrame:
    """Predicted rating of each active user's newest pair, learned from all their other pairs.

    The model is the global mean plus regularized movie and user biases, plus
    ALS factors fitted to what the biases leave.
    """
    checkpoint_dir(spark)
    train, holdout = _holdout_split(_rated_pairs(spark, tables_dir))
    train = train.checkpoint()
    users, items = _numbered(train)
    train = train.join(users, "user_id").join(items, "movie_id").checkpoint()
    holdout = holdout.join(users, "user_id", "left").join(items, "movie_id", "left")
    mu, movie_bias, user_bias = _fit_biases(train)
    model = _fit_factors(train, mu, movie_bias, user_bias, rank, seed)
    scored = _predict(holdout, mu, movie_bias, user_bias, model)
    return scored.select("user_id", "movie_id", F.col("rating").alias("actual"), F.col("predicted").cast("double"))


def recommend_movies_for_users(spark: SparkSession, tables_dir: str, k: int = 10, rank: int = 8, seed: int = 7) -> DataFrame:
    """For each rater, the ``k`` stored movies they have not rated with the best predicted rating.

    Predictions are the mean rating plus ALS factors. Every rater's factors meet those of all
    stored movies, in blocks, and each task returns only the best movies that the rater has not rated.
    """
    from pyspark.ml.recommendation import ALS

    checkpoint_dir(spark)
    pairs = _rated_pairs(spark, tables_dir).checkpoint()
    users, items = _numbered(pairs)
    mu = pairs.agg(F.avg("rating")).first()[0]
    centered = pairs.join(users, "user_id").join(items, "movie_id").select(
        "user",
        "item",
        (F.col("rating") - F.lit(mu)).cast("float").alias("residual"),
    )
    blocks = _factor_blocks(pairs.count())
    als = ALS(
        rank=rank, maxIter=10, regParam=0.5, userCol="user", itemCol="item", ratingCol="residual", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks,
    )
    model = als.fit(centered)
    raters = model.userFactors.join(users, F.col("id") == F.col("user")).select("user_id", "features")
    stored = table(spark, tables_dir, "movie_store").select("movie_id")
    movies = model.itemFactors.join(items, F.col("id") == F.col("item")).join(stored, "movie_id", "left_semi").select("movie_id", "features")
    counts = [-(-side.count() // size) for side, size in ((users, RATERS_AT_ONCE), (items, MOVIES_AT_ONCE))]
    best = best_unrated_movies(raters, movies, pairs, k, *(max(1, n) for n in counts))
    unrated = best.withColumn("score", F.lit(mu) + F.col("score"))
    ranked = top_k_per_group(unrated, ["user_id"], [F.desc("score"), F.asc("movie_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", F.col("score").cast("double"))
