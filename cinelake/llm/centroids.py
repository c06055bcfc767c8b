"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

The nearest of k centroids is found by a tournament. The points as near to one centroid as
to another form a plane, and the sign of one linear form tells the side a vector is on; the
loser is out for good, so k - 1 signs leave the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import scratch_path

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
#: Components count in steps of one in so many.
STEPS = 256
#: Components beyond this many steps are refused, as squared distances would pass 64 bits.
LARGEST = 1 << 27
#: Vectors that take part in one sign test at a time.
BLOCK = 4096


def whole_vectors(embeddings: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have exactly ``dimensions`` finite components, and those rows in whole steps."""
    sizes = np.asarray(embeddings.value_lengths().fill_null(-1))
    kept = sizes == dimensions
    values = np.asarray(embeddings.filter(pa.array(kept)).flatten().cast(pa.float64()).fill_null(np.nan))
    values = values.reshape(-1, dimensions)
    finite = np.isfinite(values).all(1)
    kept[np.flatnonzero(kept)[~finite]] = False
    steps = np.floor(STEPS * values[finite])
    if len(steps) and np.abs(steps).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // STEPS} are not supported")
    return kept, steps.astype("int64")


class Tournament:
    """The nearest centroid of whole vectors, equal distances going to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(1)
        #: For a pair of centroids: a vector is nearer to the second if its product with the normal is above the threshold.
        self._normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self._thresholds = squares[None, :] - squares[:, None]

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the squared distance to it."""
        winners = np.zeros(len(vectors), "int64")
        for start in range(0, len(vectors), BLOCK):
            block, winner = vectors[start : start + BLOCK], winners[start : start + BLOCK]
            for rival in range(1, len(self.centroids)):
                sides = np.einsum("ij,ij->i", block, self._normals[winner, rival])
                winner[sides > self._thresholds[winner, rival]] = rival
        return winners, ((vectors - self.centroids[winners]) ** 2).sum(1)


def _first_centroids(vectors: DataFrame, clusters: int, dimensions: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, steps = whole_vectors(batch["embedding"], dimensions)
            ids = batch["vec_id"].filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(steps), pa.list_(pa.int64()))], ["vec_id", "steps"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.mapInArrow(keep, "vec_id long, steps array<long>").orderBy(order, "steps").limit(clusters).collect()
    return np.array([r["steps"] for r in first], "int64").reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of the vectors nearest to it, rounded down; those without any stay."""
    clusters, dimensions = centroids.shape
    nearest = Tournament(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), "int64")
        for batch in batches:
            steps = whole_vectors(batch["embedding"], dimensions)[1]
            winners = nearest(steps)[0]
            order = np.argsort(winners, kind="stable")
            found, starts = np.unique(winners[order], return_index=True)
            if len(found):
                sums[found, :-1] += np.add.reduceat(steps[order], starts)
                sums[found, -1] += np.diff([*starts, len(steps)])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    cells = vectors.select("embedding").mapInArrow(add_up, "cell long, total long")
    sums = {r["cell"]: int(r["total"]) for r in cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    moved, width = centroids.copy(), dimensions + 1
    for cluster in range(clusters):
        if count := sums.get(cluster * width + dimensions):
            moved[cluster] = [sums.get(cluster * width + i, 0) // count for i in range(dimensions)]
    return moved


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every usable vector, and the final centroids in whole steps.

    Only rows of ``vec_id, embedding`` with exactly ``dimensions`` components, all finite, take
    part. Repeated rows count one by one, and rows without an id are clustered like any other.
    With fewer vectors than ``clusters`` each is a centroid; without any the result is empty.
    Tasks send home one sum per centroid and component, whatever the number of vectors.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    centroids = _first_centroids(vectors, clusters, dimensions, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    nearest = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, steps = whole_vectors(batch["embedding"], dimensions)
            winners, distances = nearest(steps)
            columns = [batch["vec_id"].filter(pa.array(kept)), pa.array(winners, pa.int32()), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding with the spread of that cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    path = scratch_path(spark, "clustered")
    found.write.parquet(path)
    placed = spark.read.parquet(path)
    spread = {r["cluster"]: int(r["spread"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(cluster, inertia, sum(spread.values()), digests[cluster]) for cluster, inertia in spread.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
