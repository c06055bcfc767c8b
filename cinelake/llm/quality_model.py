"""Document quality from text statistics: ridge regression over random Fourier features.

The features approximate a Gaussian kernel, so that the fit needs only sums over the
labelled rows. Partitions add up their share and the driver solves a system of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.labelled import is_held_out, training_labels
from cinelake.session import scratch_path

FEATURES = 160
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
#: Scores are calibrated over so many equal steps of the regression's value.
STEPS = 2000

_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", "#*$%&|<>", "!?", ".,;:'\"()-")
_KIND_OF = np.full(256, len(_KINDS) + 1, "uint8")  # the rest of ASCII
_KIND_OF[128:] = len(_KINDS)
for _kind, _letters in enumerate(_KINDS):
    _KIND_OF[list(_letters.encode())] = _kind
_ALL = len(_KINDS) + 2
STATISTICS = _ALL + len(_KINDS) + 7


def describe(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, alone and doubled, and how much words and lines vary."""
    data = np.frombuffer((text or "").encode(), "uint8")
    kinds = _KIND_OF[data]
    size = max(1, len(data))
    alone = np.bincount(kinds, minlength=_ALL) / size
    doubled = np.bincount(kinds[1:][kinds[1:] == kinds[:-1]], minlength=_ALL)[: len(_KINDS)] / size
    words, lines = (text or "").split(), (text or "").split("\n")
    n = max(1, len(words))
    different = len(set(words))
    rest = (
        np.log1p(len(words)),
        len(data) / n / 10,
        different / n,
        np.log1p(len(words)) - np.log1p(different),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    )
    return np.concatenate([np.sqrt(alone), np.sqrt(doubled), rest]).astype("float32")


class FourierFeatures:
    """Cosines whose products approximate a Gaussian kernel over standardised statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 11):
        random = np.random.default_rng(seed)
        self._mean, self._deviation = mean, np.maximum(deviation, 1e-3)
        self._waves = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
        self._shifts = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: pd.Series) -> np.ndarray:
        standard = np.clip((np.stack(statistics.to_numpy()) - self._mean) / self._deviation, -6, 6)
        waves = np.cos(standard @ self._waves + self._shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])


def fit_ridge(labelled: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Weights of the ridge regression of ``label`` on the features of ``statistics``."""
    upper = np.triu_indices(FEATURES + 2)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if len(batch):
                rows = np.column_stack([features(batch["statistics"]), batch["label"]])
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = labelled.mapInPandas(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    sums = np.zeros((FEATURES + 2, FEATURES + 2))
    sums[upper[0][found["cell"]], upper[1][found["cell"]]] = found["value"]
    sums = np.triu(sums) + np.triu(sums, 1).T
    products, right = sums[:-1, :-1], sums[:-1, -1]
    return np.linalg.solve(products + RIDGE * max(1.0, products[-1, -1]) * np.eye(len(right)) / FEATURES, right)


def isotonic(values: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising line through the share of ``good`` rows at ascending ``values``."""
    blocks: list[list[float]] = []
    for value, hits, n in zip(values, good, counts, strict=True):
        blocks.append([value * n, hits, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([(b[1] + 0.01) / (b[2] + 0.02) for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, quality_score`` from 0 to 1 for every row of ``docs``, higher for good texts.

    Trains on all labelled documents that are not held out. Null texts count as empty and
    are scored like any other; repeated rows are scored one by one. Without labels of both
    kinds every score is the one label's share, or 0.5 without any.
    """
    spark = docs.sparkSession

    @F.pandas_udf("array<float>")
    def statistics_of(text: pd.Series) -> pd.Series:
        return pd.Series([describe(x) for x in text])

    path = scratch_path(spark, "text-statistics")
    docs.select(
        F.col("doc_id").cast("long"), statistics_of(F.col("text").cast("string")).alias("statistics")
    ).write.parquet(path)
    described = spark.read.parquet(path)
    labelled = described.join(training_labels(labels, "quality"), "doc_id").select("statistics", "label")
    spread = labelled.agg(
        F.count("*").alias("rows"),
        *(f(F.col("statistics")[i]).alias(f"{name}{i}") for i in range(STATISTICS) for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))),
    ).first()
    if not spread["rows"]:
        return described.select("doc_id", F.lit(0.5).alias("quality_score"))
    features = FourierFeatures(*(np.array([spread[f"{name}{i}"] for i in range(STATISTICS)]) for name in ("mean", "deviation")))
    weights = fit_ridge(labelled, features)

    @F.pandas_udf("double")
    def value(statistics: pd.Series) -> pd.Series:
        return pd.Series(features(statistics) @ weights)

    steps = (
        labelled.select("label", F.round(value("statistics") * STEPS).alias("step"))
        .groupBy("step")
        .agg(F.sum("label").alias("good"), F.count("*").alias("n"))
        .orderBy("step")
        .toPandas()
    )
    points = isotonic(steps["step"].to_numpy() / STEPS, steps["good"].to_numpy(), steps["n"].to_numpy())

    @F.pandas_udf("double")
    def calibrated(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.interp(features(statistics) @ weights, *points))

    return described.select("doc_id", calibrated("statistics").alias("quality_score"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, with ``held_out`` for those whose labels training did not read."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = score_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
