"""Near-duplicate documents by SimHash, searched with vantage-point trees.

Each fingerprint is cut in two halves; two fingerprints that differ in few bits have a
half that differs in at most half as many. For each half a tree of vantage points deals
fingerprints out by their Hamming distance to the point of each node. A fingerprint lives
in one leaf and visits every other leaf that the triangle inequality cannot rule out, so
leaves are searched on their own and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import smallest_reachable
from cinelake.session import scratch_path

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Different fingerprints that a leaf holds on average, and most that a task compares with each other.
LEAF = 512
BLOCK = 8192
#: Random halves of 32 bits lie about as often within this distance of a point as beyond it.
RADIUS = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all word shingles, 0 for no words.

    ASCII letters count in lower case, and ASCII white space separates words. A text
    with fewer words than a shingle has one shingle of them all.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(x), 42) for x in zip(*(words[i:] for i in range(n)))), "<u8"
    )
    ones = np.zeros(64, "int64")
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view("uint8").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in text], "uint64").view("int64"))

    return docs.select(F.col("doc_id").cast("long"), of(F.col("text").cast("string")).alias("fingerprint"))


def _points(tree: int, nodes: np.ndarray) -> np.ndarray:
    """The vantage point of each node, the same in every task."""
    x = nodes.astype("uint64") * np.uint64(0x9E3779B97F4A7C15) + np.uint64(tree + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(32)).astype("uint32")


def leaves(halves: np.ndarray, tree: int, depth: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, leaf and whether the row lives there, for every leaf within ``reach`` of a row."""
    rows, nodes, home = np.arange(len(halves)), np.ones(len(halves), "int64"), np.ones(len(halves), bool)
    for _ in range(depth):
        away = np.bitwise_count(halves[rows] ^ _points(tree, nodes)).astype("int64")
        near, far = away - reach <= RADIUS, away + reach > RADIUS
        rows = np.concatenate([rows[near], rows[far]])
        home = np.concatenate([(home & (away <= RADIUS))[near], (home & (away > RADIUS))[far]])
        nodes = np.concatenate([2 * nodes[near], 2 * nodes[far] + 1])
    return rows, nodes, home


def _spanning_links(visitors: np.ndarray, living: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs of at most ``max_bits`` different bits connect, one per row at most."""
    values, places = np.unique(np.concatenate([visitors, living]), return_inverse=True)
    parent = np.arange(len(values))
    visiting, resident = places[: len(visitors)], places[len(visitors) :]
    for start in range(0, len(visitors), 512):
        part = visitors[start : start + 512]
        bits = np.bitwise_count((part[:, None] ^ living[None, :]).view("uint64"))  # signed values count as absolute
        a, b = np.nonzero(bits <= max_bits)
        a, b = visiting[start + a], resident[b]
        while len(a):
            a, b = parent[a], parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent != (up := parent[parent])).any():
                parent = up
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return values[linked], values[parent[linked]]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all of the different ``fingerprint`` values within ``max_bits`` bits.

    Leaves that hold more than ``BLOCK`` values, such as a large group of near copies, are
    compared block by block in tasks of their own.
    """
    spark = fingerprints.sparkSession
    path = scratch_path(spark, "fingerprint-leaves")
    depth = max(0, int(np.ceil(np.log2(max(1, fingerprints.count()) / LEAF))))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy("int64")
            for tree in (0, 1):
                halves = (values.view("uint64") >> np.uint64(32 * tree)).astype("uint32")
                for start in range(0, len(values), 4096):
                    rows, nodes, home = leaves(halves[start : start + 4096], tree, depth, max_bits // 2)
                    yield pd.DataFrame({"leaf": 2 * nodes + tree, "home": home, "fingerprint": values[start + rows]})

    fingerprints.mapInPandas(deal, "leaf long, home boolean, fingerprint long").write.parquet(path)
    dealt = spark.read.parquet(path)
    sizes = dealt.groupBy("leaf").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("home_blocks"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    placed = dealt.join(sizes.where("home_blocks > 0"), "leaf")
    own = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("home"), F.col("home_blocks")).otherwise(F.lit(1)))
    as_resident = placed.where("home").select(
        "leaf", own.alias("home_block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "home", "fingerprint"
    )
    as_visitor = placed.select(
        "leaf",
        F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1)).alias("home_block"),
        F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block"),
        F.lit(False).alias("home"),
        "fingerprint",
    )

    def search(found: pd.DataFrame) -> pd.DataFrame:
        values, home = found["fingerprint"].to_numpy("int64"), found["home"].to_numpy(bool)
        a, b = _spanning_links(values[~home], values[home], max_bits)
        return pd.DataFrame({"a": a, "b": b})

    return as_resident.unionByName(as_visitor).groupBy("leaf", "home_block", "block").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Exact copies share one
    fingerprint and meet only as one value. Texts without words, null ones too, have
    fingerprint 0 and are linked like any other. Rows that repeat an id are kept.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    with_fingerprints(docs, shingle_words).write.parquet(path)
    marked = spark.read.parquet(path)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = smallest_reachable(near_links(values.select("fingerprint"), max_bits))
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of each group, as they are; rows without an id are kept."""
    others = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(others, docs["doc_id"] == others["_copy"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint, as 16 hexadecimal digits, and the group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
