"""Sketch accuracy, sampling, graph components, similarity and prediction quality."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from cinelake.operators.best_partners import best_cells
from cinelake.plans import approximate as P
from cinelake.plans import learning as M
from cinelake.plans.common import VALID_RATINGS_SQL
from tests.oracle import assert_same, duck, duck_rows, spark_rows


def test_distinct_raters_estimate_within_bounds(spark, sf01):
    est = {r["movie_id"]: (r["n_rows"], r["n_users_est"]) for r in P.approx_distinct_raters_per_movie(spark, sf01).collect()}
    exact = dict(
        duck(sf01).execute(f"SELECT movie_id, COUNT(DISTINCT user_id) FROM ({VALID_RATINGS_SQL}) GROUP BY 1").fetchall()
    )
    assert set(est) == set(exact)
    for movie, n in exact.items():
        got = est[movie][1]
        if n <= 100:
            assert got == n
        assert abs(got - n) <= 0.15 * n


def test_daily_estimate_within_bounds(spark, sf01):
    from cinelake.plans.ingest import daily_active_raters

    exact = {r["day"]: r["n_users"] for r in daily_active_raters(spark, sf01).collect()}
    est = {r["day"]: r["n_users_est"] for r in P.approx_daily_active_raters(spark, sf01).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[d] - n) <= 0.15 * n for d, n in exact.items())


def test_quantiles_are_group_values_near_the_exact_rank(spark, sf01):
    from cinelake.plans.analytics import _movie_genre_names

    rows = (
        spark.read.parquet(f"{sf01}/rating_store.parquet")
        .filter(F.col("rating").isNotNull())
        .join(_movie_genre_names(spark, sf01), "movie_id")
        .groupBy("genre")
        .agg(F.sort_array(F.collect_list("rating")).alias("values"))
        .collect()
    )
    values = {r["genre"]: r["values"] for r in rows}
    for r in P.approx_rating_quantiles_by_genre(spark, sf01).collect():
        sorted_values = values[r["genre"]]
        n = len(sorted_values)
        assert r["n_ratings"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - math.floor(0.01 * n)), min(n, rank + math.floor(0.01 * n))
            assert got in sorted_values[lo - 1 : hi]


def test_heavy_hitters(spark, odd):
    assert_same(spark_rows(P.approx_heavy_hitter_movies(spark, odd)), duck_rows(duck(odd), P.APPROX_HEAVY_HITTER_MOVIES_SQL))


def test_sample_keeps_whole_users_and_is_reproducible(spark, sf01):
    a = P.sample_ratings_by_user(spark, sf01, fraction=0.2, seed=3)
    b = P.sample_ratings_by_user(spark, sf01, fraction=0.2, seed=3)
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))
    ratings = spark.read.parquet(f"{sf01}/rating_store.parquet")
    users = a.select("user_id").distinct()
    assert ratings.join(users, "user_id", "left_semi").count() == a.count()
    n_users = ratings.filter(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    sd = math.sqrt(n_users * 0.2 * 0.8)
    assert abs(users.count() - 0.2 * n_users) <= 3 * sd


def test_similarity_matches_brute_force(spark, sf01):
    assert_same(spark_rows(M.movie_similarity_pairs(spark, sf01)), duck_rows(duck(sf01), M.MOVIE_SIMILARITY_PAIRS_SQL))


def test_similarity_blocks_do_not_change_the_result(spark, sf001):
    whole = spark_rows(M.movie_similarity_pairs(spark, sf001, block_size=100000))
    split = spark_rows(M.movie_similarity_pairs(spark, sf001, block_size=3))
    assert_same(split, whole)


def test_components_match_union_find(spark, sf001):
    edges = (
        spark.read.parquet(f"{sf001}/rating_store.parquet")
        .filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .select("user_id", "movie_id")
        .distinct()
        .collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        parent[find(("u", u))] = find(("m", m))
    groups = {}
    for u, m in edges:
        groups.setdefault(find(("m", m)), set()).add(m)
    expected = {m: min(ms) for ms in groups.values() for m in ms}
    got = {r["movie_id"]: r["component_id"] for r in M.rater_movie_components(spark, sf001).collect()}
    assert got == expected


def test_prediction_beats_movie_mean_baseline(spark, sf01):
    pred = M.predict_ratings(spark, sf01).toPandas()
    assert pred["predicted"].between(0.5, 5.0).all()
    rmse = math.sqrt(((pred.actual - pred.predicted) ** 2).mean())
    train, hold = M._holdout_split(M._rated_pairs(spark, sf01))
    mu = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    err = hold.join(means, "movie_id", "left").select(((F.col("rating") - F.coalesce("m", F.lit(mu))) ** 2).alias("e"))
    baseline = math.sqrt(err.agg(F.avg("e")).first()[0])
    assert rmse <= 0.97 * baseline


def test_recommendations_exclude_rated_movies(spark, sf001):
    recs = M.recommend_movies_for_users(spark, sf001, k=5)
    rated = spark.read.parquet(f"{sf001}/rating_store.parquet").select("user_id", "movie_id")
    assert recs.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    # Everyone gets five movies, or all that they have not rated.
    movies = spark.read.parquet(f"{sf001}/movie_store.parquet").select("movie_id").join(rated, "movie_id", "left_semi").count()
    pairs = rated.join(M._rated_pairs(spark, sf001).select("user_id", "movie_id"), ["user_id", "movie_id"], "left_semi").distinct()
    left = {r["user_id"]: movies - r["count"] for r in pairs.groupBy("user_id").count().collect()}
    given = {r["user_id"]: r["count"] for r in recs.groupBy("user_id").count().collect()}
    assert given and all(given.get(user, 0) == min(5, n) for user, n in left.items())


def test_rating_models_take_64_bit_ids(spark, tmp_path):
    big = 1 << 40
    rows = [(n, big + n % 7, big + n % 5, 1.0 + n % 5, n) for n in range(35)]
    ratings = spark.createDataFrame(rows, "rating_id long, user_id long, movie_id long, rating double, timestamp long")
    ratings.where("rating_id < 30").selectExpr("rating_id", "user_id", "movie_id", "float(rating) as rating", "timestamp").write.parquet(
        str(tmp_path / "rating_store.parquet")
    )
    spark.range(big, big + 6).selectExpr(
        "id as movie_id", "'T' as title", "'' as genres", "'' as director", "'' as plot", "'' as box_office", "2000 as year"
    ).write.parquet(str(tmp_path / "movie_store.parquet"))
    recommended = M.recommend_movies_for_users(spark, str(tmp_path), k=2).collect()
    assert recommended and all(row.user_id >= big and row.movie_id >= big for row in recommended)
    assert all(row.user_id >= big for row in M.predict_ratings(spark, str(tmp_path)).collect())


def test_similarity_never_shuffles_the_products_of_all_pairs(spark, sf001):
    plan = M.movie_similarity_pairs(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "CoGroup" in plan


def test_recommendations_pass_over_movies_that_are_not_stored(spark, tmp_path):
    # Made-up ratings of 60 movies, of which three are stored.
    rows = [(20 * u + n, u, (7 * u + 3 * n) % 60, float(1 + (u + n) % 5), n) for u in range(20) for n in range(20)]
    ratings = spark.createDataFrame(rows, "rating_id long, user_id long, movie_id long, rating float, timestamp long")
    ratings.write.parquet(str(tmp_path / "rating_store.parquet"))
    spark.range(0, 3).selectExpr(
        "id as movie_id", "'T' as title", "'' as genres", "'' as director", "'' as plot", "'' as box_office", "2000 as year"
    ).write.parquet(str(tmp_path / "movie_store.parquet"))
    given = {(r.user_id, r.movie_id) for r in M.recommend_movies_for_users(spark, str(tmp_path), k=3).collect()}
    rated = {(user, movie) for _, user, movie, _, _ in rows}
    assert given == {(user, movie) for user in range(20) for movie in range(3)} - rated


def test_best_cells_hold_the_largest_scores_of_each_row():
    scores = np.round(np.random.default_rng(1).random((7, 1000)), 2).astype("float32")
    scores[:, ::3] = -np.inf
    rows, columns = best_cells(scores, 5)
    found = set(zip(rows.tolist(), columns.tolist()))
    for row in range(7):
        fifth = np.sort(scores[row])[-5]
        assert {(row, int(column)) for column in np.flatnonzero(scores[row] >= fifth)} <= found
    assert len(found) < 1000 and all(scores[cell] > -np.inf for cell in found)
