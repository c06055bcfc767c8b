"""Toxic texts, found by a small convolutional network trained here.

A word's vector is the mean of hashed vectors for the word and its beginnings, so that
inflected and compound forms share what is learned. Filters over one, two and three words
feed a max pooling over the whole text: one insult in a long document still counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.labelled import is_held_out, labelled_sample

TABLE = 1 << 17
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 5, 6, 64)
#: Training reads at most so many documents of either label, none longer than this.
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 10_000
#: Filters answer at every word, so texts are read in groups of about so many characters.
CHARS_AT_ONCE = 1_000_000
#: Scores from here on call a text toxic.
CUT = 0.7


class Words:
    """The words of some texts as numbers, and the hashed parts of each different word."""

    def __init__(self, texts: Iterable[str | None]):
        split = [(text or "").lower().split() for text in texts]
        numbers: dict[str, int] = {}
        for words in split:
            numbers.update(dict.fromkeys(words))
        for n, word in enumerate(numbers):
            numbers[word] = n
        self.lengths = np.array([len(words) for words in split], "int64")
        self.ids = np.fromiter((numbers[w] for words in split for w in words), "int32", self.lengths.sum())
        crc = zlib.crc32
        parts = [crc(word[:n].encode()) + n for word in numbers for n in PREFIXES]
        self.parts = (np.array(parts, "int64") % TABLE).reshape(-1, len(PREFIXES))


@dataclass
class ToxicityModel:
    """Weights of the network; ``thresholds`` are logits, by language, from which texts are rejected."""

    table: np.ndarray
    taps: list[np.ndarray]
    out: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def pooled(self, words: Words, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of each filter in each text, zero at least, and where it was found."""
        texts, columns = len(words.lengths), len(self.taps) * FILTERS
        best, at = np.zeros((texts, columns), "float32"), np.zeros((texts, columns), "int64")
        vectors = self.table[words.parts].mean(1)
        ends = np.cumsum(words.lengths)
        for k, (width, taps) in enumerate(zip(WIDTHS, self.taps, strict=True)):
            long_enough = np.flatnonzero(words.lengths >= width)
            if not len(long_enough):
                continue
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            shown = [(vectors @ tap)[words.ids] for tap in taps]
            answers = shown[0].copy()
            for j in range(1, width):
                answers[:-j] += shown[j][j:]
            starts = (ends - words.lengths)[long_enough]
            for j in range(1, width):
                answers[ends[words.lengths >= 1] - j] = -np.inf  # windows must not leave their text
            top = np.maximum.reduceat(answers, starts, axis=0)
            if places:
                text_of = np.repeat(np.arange(texts), words.lengths)
                full = np.full((texts, FILTERS), np.inf, "float32")
                full[long_enough] = top
                hits, filters = np.nonzero(answers == full[text_of])
                at[text_of[hits], own.start + filters] = hits
            best[long_enough, own] = np.maximum(top, 0)
        return best, at

    def logits(self, texts: Iterable[str | None]) -> np.ndarray:
        found, waiting, size = [np.zeros(0)], [], 0
        texts = list(texts)
        for n, text in enumerate(texts, 1):
            waiting.append(text)
            size += len(text or "")
            if size >= CHARS_AT_ONCE or n == len(texts):
                found.append(self.pooled(Words(waiting))[0] @ self.out + self.bias)
                waiting, size = [], 0
        return np.concatenate(found)

    def scores(self, logits: np.ndarray) -> np.ndarray:
        """From 0 to 1, with ``CUT`` where the threshold for all languages lies."""
        return 1 / (1 + np.exp(-np.clip(self.scale * (logits - self.threshold) + np.log(CUT / (1 - CUT)), -30, 30)))


def train(sample: pd.DataFrame, epochs: int = 12, batch: int = 256, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fits the network to ``text, lang, label`` rows and sets its thresholds.

    The vectors' first coordinate starts at each part's log-odds between the labels; max
    pooling passes gradients to few words, which would otherwise take long to find the
    telling ones. A quarter of the rows of each label only sets the thresholds. With fewer
    than two rows of either label nothing is called toxic.
    """
    random = np.random.default_rng(seed)
    label = sample["label"].to_numpy("float32")
    model = ToxicityModel(
        random.normal(0, 0.02, (TABLE, DIMENSIONS)).astype("float32"),
        [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype("float32") for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.3, "float32"),
        bias=-1.0,
        threshold=np.inf,
    )
    apart = (sample.groupby("label").cumcount() % 4 == 0).to_numpy(bool)
    fitted = random.permutation(np.flatnonzero(~apart))
    if len(set(label[fitted])) < 2:
        return model
    model.table[:, 0] = _log_odds(Words(sample["text"].iloc[fitted]), label[fitted])
    for taps in model.taps:
        taps[:, 0, 0] = 1.0
    share = label[fitted].mean()
    parts = np.array_split(fitted, -(-len(fitted) // batch))
    batches = [(Words(sample["text"].iloc[rows]), label[rows]) for rows in parts]
    moments: dict[str, list[np.ndarray]] = {}
    for step in range(epochs * len(batches)):
        words, truth = batches[step % len(batches)]
        _descend(model, words, truth, np.where(truth == 1, 0.5 / share, 0.5 / (1 - share)), moments, step + 1, rate)
    _calibrate(model, sample[apart], label[apart])
    return model


def _descend(
    model: ToxicityModel, words: Words, truth: np.ndarray, weight: np.ndarray, moments: dict, step: int, rate: float
) -> None:
    """One step of Adam on the weighted cross entropy of a batch."""
    best, at = model.pooled(words, places=True)
    chance = 1 / (1 + np.exp(-np.clip(best @ model.out + model.bias, -30, 30)))
    error = weight * (chance - truth) / len(truth)
    back = np.where(best > 0, error[:, None] * model.out, 0).astype("float32")
    vectors = model.table[words.parts].mean(1)
    gradients = {"out": best.T @ error, "bias": np.array(error.sum()), "table": np.zeros_like(model.table)}
    weights = {"out": model.out, "bias": np.array(model.bias), "table": model.table}
    for k, (width, taps) in enumerate(zip(WIDTHS, model.taps, strict=True)):
        weights[f"taps{k}"], gradients[f"taps{k}"] = taps, np.zeros_like(taps)
        for f in range(FILTERS):
            column = k * FILTERS + f
            active = np.flatnonzero(back[:, column])
            for j in range(width):
                seen = words.ids[at[active, column] + j]
                gradients[f"taps{k}"][j, :, f] = back[active, column] @ vectors[seen]
                passed = np.outer(back[active, column], taps[j, :, f]) / len(PREFIXES)
                for part in words.parts[seen].T:
                    np.add.at(gradients["table"], part, passed)
    for name, gradient in gradients.items():
        mean, square = moments.setdefault(name, [np.zeros_like(gradient), np.zeros_like(gradient)])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weights[name] -= change.astype(weights[name].dtype)
    model.bias = float(weights["bias"])


def _log_odds(words: Words, truth: np.ndarray) -> np.ndarray:
    """Log-odds of each part of a word between texts of label 1 and 0, shrunk to zero where rare."""
    text_of = np.repeat(np.arange(len(truth)), words.lengths)
    pairs = np.unique(text_of.astype("int64") * len(words.parts) + words.ids)
    texts, ids = np.divmod(pairs, max(1, len(words.parts)))
    counts = np.zeros((2, TABLE))
    for part in words.parts.T:
        np.add.at(counts, (truth[texts].astype(int), part[ids]), 1)
    rates = (counts + 0.5) / np.array([(truth == 0).sum() + 1, (truth == 1).sum() + 1])[:, None]
    seen = counts.sum(0)
    return (np.clip(np.log(rates[1] / rates[0]), -4, 4) * seen / (seen + 20)).astype("float32")


def _calibrate(model: ToxicityModel, sample: pd.DataFrame, label: np.ndarray) -> None:
    """Sets the thresholds that tell the labels apart best, for all languages and for each.

    Languages with fewer than 20 toxic sample texts keep the common threshold.
    """
    logits = model.logits(sample["text"])
    model.threshold = _best_threshold(logits, label)
    spread = np.abs(logits - model.threshold)
    model.scale = float(4 / max(np.median(spread), 1e-3))
    for lang, rows in sample.groupby("lang").indices.items():
        if label[rows].sum() >= 20 and (label[rows] == 0).sum() >= 20:
            model.thresholds[lang] = _best_threshold(logits[rows], label[rows])


def _best_threshold(logits: np.ndarray, label: np.ndarray) -> float:
    """The middle of the gap between neighbouring logits that leaves the fewest errors."""
    order = np.argsort(logits)
    logits, label = logits[order], label[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum(label[::-1] == 0)[::-1], [0]])
    at = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    widths = edges[at + 1] - edges[at]
    best = at[np.argmax(widths)]
    return float((edges[best] + edges[best + 1]) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``toxic``, by the threshold of the row's language, to all rows.

    A null or empty text has no toxic word and scores low. A null or unknown language
    uses the common threshold. Columns of these names are replaced.
    """
    judged = docs.withColumn("toxicity", _judgement(docs, model))
    return judged.withColumns({"toxic": F.col("toxicity.toxic"), "toxicity": F.col("toxicity.score")})


def _judgement(docs: DataFrame, model: ToxicityModel) -> Column:
    """``score`` and ``toxic`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score double, toxic boolean>")
    def judge(text: pd.Series, lang: pd.Series) -> pd.DataFrame:
        network = shared.value
        logits = network.logits(text)
        cuts = np.array([network.thresholds.get(x, network.threshold) for x in lang], "float64")
        return pd.DataFrame({"score": network.scores(logits).astype("float64"), "toxic": logits >= cuts})

    return judge(F.col("text").cast("string"), F.col("lang").cast("string"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on a bounded sample of the labelled documents that are not held out."""
    return train(labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS, SAMPLE_CHARS))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model does not reject, with their own columns."""
    return docs.where(~_judgement(docs, fit_toxicity(docs, labels))["toxic"])


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, with ``held_out`` for those whose labels training did not read."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= CUT).cast("int").alias("predicted"),
        F.col("toxic").alias("rejected"),
    )
