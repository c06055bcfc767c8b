"""Labelled documents for training the classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels no training may read; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of the rows that training may read; ids with both labels are left out."""
    return (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .drop("most")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> pd.DataFrame:
    """At most ``per_class`` documents of either label, drawn by a hash of their ids.

    Documents of more than ``max_chars`` characters are left out, so that the sample fits
    in memory however long single texts are. Returns ``text, lang, label``.
    """
    allowed = training_labels(labels, label)
    drawn = [
        allowed.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    return (
        texts.where(F.length("text") <= max_chars)
        .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
        .dropDuplicates(["doc_id"])
        .orderBy("doc_id")
        .select("text", "lang", "label")
        .toPandas()
    )
