"""Removal of runs of lines that repeat across documents.

A hash rolls over every text, two lines at a time, so that a repeated passage of two or more
lines is found wherever it stands and whatever surrounds it. Pairs of lines that occurred
before, in order of ``doc_id`` and position, are removed once their text is known to match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import scratch_path


def line_pairs(lines: list[str]) -> list[tuple[int, int]]:
    """Where each pair of neighbouring lines begins and ends; empty lines between the two belong to it."""
    return [(a, b + 1) for a, b in pairwise(n for n, line in enumerate(lines) if line)]


def chunks(text: str | None) -> list[str]:
    """The text of every pair of neighbouring lines, in order; neighbours share a line."""
    lines = (text or "").split("\n")
    return ["\n".join(lines[begin:end]) for begin, end in line_pairs(lines)]


def _places(docs: DataFrame) -> DataFrame:
    """``doc_id, chunk, hash`` of every pair of lines."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, n, xxhash.xxh64_intdigest(chunk.encode()) - (1 << 63))
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for n, chunk in enumerate(chunks(text))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "chunk", "hash"]).astype({"hash": "int64"})

    return docs.mapInPandas(find, "doc_id long, chunk int, hash long")


def without_repeated_lines(docs: DataFrame, count: str | None = "removed_chunks") -> DataFrame:
    """``docs`` with the repeated runs of lines cut from ``text``, and their number as ``count`` unless it is None.

    A line goes if it and a neighbour stood together before, in an earlier document or
    further up in the same one. Single lines never go, however often they repeat. Null
    texts stay null, a text of repeated lines alone becomes empty, and no row is dropped.
    Rows without an id stay as they are; rows that share an id are taken for one document.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "line-chunks")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null and text is not null"
    )
    _places(texts).distinct().write.parquet(path)
    places = spark.read.parquet(path)
    repeated = places.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "chunk")).alias("first")).where("n > 1")
    wanted = repeated.select("first.doc_id", F.col("first.chunk").alias("chunk"), "hash")

    @F.pandas_udf("array<string>")
    def pick(text: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([[cut[n] for n in some if n < len(cut)] for cut, some in zip(map(chunks, text), numbers, strict=True)])

    listed = wanted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "hash"))).alias("first"))
    originals = (
        texts.dropDuplicates(["doc_id"]).join(listed, "doc_id")
        .select("first.hash", pick("text", "first.chunk").alias("original"))
        .select(F.inline(F.arrays_zip("hash", "original")))
    )
    # A pair that shares a line with the first of its kind is part of that one.
    later = places.join(repeated, "hash").where("doc_id > first.doc_id or chunk > first.chunk + 1").select("doc_id", "chunk", "hash")
    cuts = (
        later.join(originals, "hash")
        .groupBy(F.col("doc_id").alias("_cut_id"))
        .agg(F.collect_list(F.struct("chunk", "original")).alias("_cuts"))
    )

    @F.pandas_udf("struct<text string, removed int>")
    def cut(text: pd.Series, numbers: pd.Series, originals: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, some, same in zip(text, numbers, originals, strict=True):
            if some is None or whole is None:
                rows.append((whole, 0))
                continue
            lines = whole.split("\n")
            places, gone = line_pairs(lines), bytearray(len(lines))
            for n, original in zip(some, same, strict=True):
                begin, end = places[n] if n < len(places) else (0, 0)
                if "\n".join(lines[begin:end]) == original:
                    gone[begin:end] = b"\1" * (end - begin)
            kept = [line for line, out in zip(lines, gone, strict=True) if not out]
            rows.append(("\n".join(kept), sum(a < b for a, b in pairwise(b"\0" + gone))))
        return pd.DataFrame(rows, columns=["text", "removed"])

    joined = docs.join(cuts, docs["doc_id"] == cuts["_cut_id"], "left")
    done = joined.withColumn("_done", cut(F.col("text").cast("string"), F.col("_cuts.chunk"), F.col("_cuts.original")))
    new = {"text": F.col("_done.text")} | ({count: F.col("_done.removed")} if count else {})
    return done.withColumns(new).drop("_cut_id", "_cuts", "_done")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the runs of lines that occurred before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return without_repeated_lines(docs.select("doc_id", "text"))
