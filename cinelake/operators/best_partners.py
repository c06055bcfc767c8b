"""The best partners of every movie or rater, found block against block.

Comparing everything with everything is quadratic, and so would be a table of all the products.
Both sides are therefore cut into blocks that fit a task. Each task meets one pair of blocks,
works in arrays of bounded size and returns no more than the best of each row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores that a task holds at once.
CELLS = 1 << 22
#: Cells whose largest value stands for them when the best of a row are looked for.
_STRIDE = 64


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def best_cells(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of at least the ``k`` largest scores of each row, ties included, without those at -inf."""
    n, width = scores.shape
    groups = width // _STRIDE
    finite = np.finfo(scores.dtype).min
    if groups <= k:
        return np.nonzero(scores >= finite)
    # Every 64 columns are one group. The k best maxima are k cells, so the k-th is a lower bound.
    grouped = scores[:, : groups * _STRIDE].reshape(n, _STRIDE, groups)
    maxima = grouped.max(axis=1)
    least = np.maximum(finite, np.partition(maxima, groups - k, axis=1)[:, groups - k])
    row, group = np.nonzero(maxima >= least[:, None])
    at, nth = np.nonzero(grouped[row, :, group] >= least[row, None])
    rest_row, rest = np.nonzero(scores[:, groups * _STRIDE :] >= least[:, None])
    return np.concatenate([row[at], rest_row]), np.concatenate([nth * groups + group[at], rest + groups * _STRIDE])


def _similar_movies(min_common: int, k: int) -> Callable:
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, right = left.sort_values("movie_id"), right.sort_values("user_id")
        movies, start, size = np.unique(left["movie_id"].to_numpy(), return_index=True, return_counts=True)
        others, col = np.unique(right["movie_id"].to_numpy(), return_inverse=True)
        mine, theirs = left["rating"].to_numpy("float64"), right["rating"].to_numpy("float64")
        norms = np.sqrt(np.bincount(col, theirs * theirs))
        users, raters = right["user_id"].to_numpy(), left["user_id"].to_numpy()
        first, last = np.searchsorted(users, raters, "left"), np.searchsorted(users, raters, "right")
        found = [(movies[:0], others[:0], mine[:0], col[:0])]  # gives the columns if there is nothing else
        for movie, begin, end in zip(movies, start, start + size):
            dot, common = np.zeros(len(others)), np.zeros(len(others), "int32")
            for i in begin + np.flatnonzero(last[begin:end] > first[begin:end]):
                at = col[first[i] : last[i]]  # one rater's ratings, all of different movies
                dot[at] += mine[i] * theirs[first[i] : last[i]]
                common[at] += 1
            at = np.flatnonzero(common >= min_common)
            at = at[(norms[at] > 0) & (others[at] != movie)]
            norm = np.sqrt(np.dot(mine[begin:end], mine[begin:end]))
            if norm == 0 or not len(at):  # similarity is undefined for a movie that was only ever rated 0
                continue
            similarity = dot[at] / (norm * norms[at])
            if len(at) > k:
                best = similarity >= np.partition(similarity, len(at) - k)[len(at) - k]  # ties stay
                at, similarity = at[best], similarity[best]
            found.append((np.full(len(at), movie), others[at], similarity, common[at].astype("int64")))
        names = ["movie_id", "neighbor_id", "similarity", "n_common"]
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    return run


def similar_movies(ratings: DataFrame, min_common: int, k: int, blocks: int) -> DataFrame:
    """For every movie at least its ``k`` most similar ones: ``movie_id, neighbor_id, similarity, n_common``.

    ``ratings`` has one ``rating`` per ``user_id`` and ``movie_id``. Similarity is the cosine of
    the movies' ratings; movies with fewer than ``min_common`` raters in common do not count.
    """
    rows = ratings.select("user_id", "movie_id", "rating").withColumn("block", block_of("movie_id", blocks))
    left = rows.withColumnRenamed("block", "a").withColumn("b", every_block(blocks))
    right = rows.withColumnRenamed("block", "b").withColumn("a", every_block(blocks))
    schema = "movie_id long, neighbor_id long, similarity double, n_common long"
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_similar_movies(min_common, k), schema)


def _best_unrated(k: int) -> Callable:
    def run(raters: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        is_rated = raters["features"].isna()
        rated, raters = raters[is_rated], raters[~is_rated].sort_values("user_id")
        movies = movies.sort_values("movie_id")
        users, ids = raters["user_id"].to_numpy(), movies["movie_id"].to_numpy()
        found = [(users[:0], ids[:0], np.zeros(0))]
        if len(users) and len(ids):
            of_users, of_movies = np.stack(raters["features"]).astype("float32"), np.stack(movies["features"]).astype("float32").T.copy()
            rated = rated[rated["movie_id"].isin(ids)].sort_values("user_id")
            row, col = np.searchsorted(users, rated["user_id"]), np.searchsorted(ids, rated["movie_id"])
            at_once = max(16, CELLS // len(ids))
            for start in range(0, len(users), at_once):
                scores = of_users[start : start + at_once] @ of_movies
                begin, end = np.searchsorted(row, [start, start + at_once])
                scores[row[begin:end] - start, col[begin:end]] = -np.inf
                a, b = best_cells(scores, k)
                found.append((users[start + a], ids[b], scores[a, b].astype("float64")))
        return pd.DataFrame(dict(zip(["user_id", "movie_id", "score"], map(np.concatenate, zip(*found)))))

    return run


def best_unrated_movies(
    raters: DataFrame, movies: DataFrame, rated: DataFrame, k: int, rater_blocks: int, movie_blocks: int
) -> DataFrame:
    """For every rater at least the ``k`` unrated movies with the largest product of factors.

    ``raters`` and ``movies`` have a ``user_id`` or ``movie_id`` and its ``features``; ``rated``
    has the pairs to leave out. Returns ``user_id, movie_id, score``.
    """
    features = "array<float>"
    factors = raters.select("user_id", F.lit(None).cast("long").alias("movie_id"), "features", every_block(movie_blocks).alias("b"))
    pairs = rated.select("user_id", "movie_id", F.lit(None).cast(features).alias("features"), block_of("movie_id", movie_blocks).alias("b"))
    left = factors.unionByName(pairs).withColumn("a", block_of("user_id", rater_blocks))
    right = movies.select("movie_id", "features", block_of("movie_id", movie_blocks).alias("b"), every_block(rater_blocks).alias("a"))
    met = left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
    return met.applyInPandas(_best_unrated(k), "user_id long, movie_id long, score double")
