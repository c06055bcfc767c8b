"""Phrases whose words belong together, counted on a weighted de Bruijn graph.

Nodes are runs of four words and edges the runs of five that join two of them, each with the
number of its occurrences. Only edges, and the shorter runs where a piece of text ends, are
counted over the corpus. A node occurs as often as its outgoing edges and its piece ends do
together, and so do shorter phrases. Stretches that every text passes through whole, such as
licence lines, are compacted to one path each.

Most runs hold two neighbours that meet too rarely for any phrase. A first pass over the texts
finds those pairs, and the second one ends its runs there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir, scratch_path

LONGEST = 5
MIN_COUNT = 100
PER_LANGUAGE = 2000
#: Pairs of words share counters of this many bits. Shared ones only let more runs through.
COUNTER_BITS = 26
#: Words that are numbered together; a packed run of five must fit 63 bits.
SLICE = 1 << 20
#: Bytes of text that a task gathers before it splits them, and pairs before it adds them up.
GATHERED = 1 << 22
#: Decimals of 38 digits hold both products for up to a quadrillion words.
SCORE = "(1000 * cast(a AS decimal(16)) * cast(n AS decimal(16))) div (cast(l AS decimal(16)) * cast(r AS decimal(16)))"

_KIND = np.zeros(256, "uint8")
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def split_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case, and for each whether the next one follows it in the same piece."""
    letters = np.frombuffer(text.lower(), "uint8")
    kinds = _KIND[letters]
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype("int64")
    pieces = np.searchsorted(np.flatnonzero(kinds == 2), starts)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])]
    )
    return words, np.append(pieces[1:] == pieces[:-1], [False] * bool(len(starts)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, int]]:
    """Language, vocabulary, word numbers, whether the next word follows, and how many words start here.

    The last few words of a slice start in the next one and only end runs.
    """

    def cut(lang: str, texts: list[bytes]):
        words, joined = split_words(b"\n".join(texts))
        for start in range(0, len(words), SLICE):
            part = words[start : start + SLICE + LONGEST - 1].dictionary_encode()
            own = min(SLICE, len(words) - start)
            yield lang, part.dictionary, np.asarray(part.indices), joined[start : start + len(part)], own

    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > GATHERED:
                for found in waiting.items():
                    yield from cut(*found)
                waiting, size = {}, 0
    for found in waiting.items():
        yield from cut(*found)


def _counters(vocabulary: pa.Array, words: np.ndarray) -> np.ndarray:
    """The counter of each pair of neighbouring ``words``, the same in every task."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), "uint64", len(vocabulary))
    mixed = hashes[words[:-1]] * np.uint64(0x9E3779B97F4A7C15) + hashes[words[1:]]
    return ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - COUNTER_BITS)).astype("int32")


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit per counter, set if the pairs that share it occur ``min_count`` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def add_up(found):
            counters, times = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(counters), pa.array(times.astype("int32"))], ["counter", "times"])

        found, size = [], 0
        for _, vocabulary, words, joined, own in _slices(batches):
            found.append(_counters(vocabulary, words)[:own][joined[:-1][:own]])
            size += len(found[-1])
            if size > GATHERED:
                yield add_up(found)
                found, size = [], 0
        if found:
            yield add_up(found)

    often = texts.mapInArrow(count, "counter int, times int").groupBy("counter").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count)
    place = F.col("counter") + 1  # these functions count from 1
    maps = often.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << COUNTER_BITS) // 8, "uint8")
    for row in maps.collect():  # at most one bit per counter, 8 MB together
        start = (row["part"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(row["bits"], "uint8")
    return bits


def count_runs(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang, run, size, times``: from every word one run of up to five, ended early by its piece or a rare pair.

    A phrase that occurs ``min_count`` times begins as many runs.
    """
    bits = frequent_pairs(texts, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words, joined, own in _slices(batches):
            counters = _counters(vocabulary, words)
            goes_on = np.zeros(len(words) + LONGEST, bool)
            goes_on[: len(counters)] = joined[:-1] & (bits[counters >> 3] >> (counters & 7) & 1).astype(bool)
            for size, first, times in _distinct_runs(words, goes_on, own):
                columns = [vocabulary.take(pa.array(words[first + i])) for i in range(size)]
                run = reduce(lambda a, b: pc.binary_join_element_wise(a, b, pa.scalar(b" ", pa.large_binary())), columns)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(first)), run.cast(pa.string()), pa.array(np.full(len(first), size, "int32")), pa.array(times)],
                    ["lang", "run", "size", "times"],
                )

    found = texts.mapInArrow(count, "lang string, run string, size int, times long")
    return found.groupBy("lang", "run", "size").agg(F.sum("times").alias("times"))


def _distinct_runs(words: np.ndarray, goes_on: np.ndarray, own: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, first place and number of occurrences of the different runs that start at the first ``own`` words."""
    start, open_end = np.arange(own), np.ones(own, bool)
    numbers = words.astype("int64")
    for size in range(1, LONGEST + 1):
        further = open_end & goes_on[size - 1 : size - 1 + own] if size < LONGEST else np.zeros(own, bool)
        ended = start[open_end & ~further]
        open_end = further
        if not len(ended):
            continue
        pairs = [numbers[ended + i] << 21 | (numbers[ended + i + 1] if i + 1 < size else 0) for i in range(0, size, 2)]
        key = pairs[0]
        for pair in pairs[1:]:
            # numbering what is distinct so far keeps the packed key within 63 bits
            key = np.unique(key, return_inverse=True)[1] << 42 | pair
        _, first, times = np.unique(key, return_index=True, return_counts=True)
        yield size, ended[first], times


def _words(run: str | Column, count: int | Column) -> Column:
    """The first ``count`` words of ``run``, or its last ones for a negative count."""
    return F.call_function("substring_index", F.col(run) if isinstance(run, str) else run, F.lit(" "), F.lit(count))


def compact_paths(runs: DataFrame, min_count: int) -> DataFrame:
    """``lang, path, times``: edges seen ``min_count`` times or more, joined where no text turns off.

    Two edges join at a node that occurs just as often as each of them. Texts are finite, so no
    path is a ring. Every edge looks ahead twice as far in each round, and each round is
    checkpointed.
    """
    checkpoint_dir(runs.sparkSession)
    node = LONGEST - 1
    flows = (
        runs.where(F.col("size") >= node)
        .groupBy("lang", _words("run", node).alias("node"))
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") >= min_count)
    )
    edges = runs.where((F.col("size") == LONGEST) & (F.col("times") >= min_count)).select("lang", "run", "times")
    entering = edges.withColumn("node", _words("run", -node)).join(flows, ["lang", "node", "times"])
    leaving = edges.withColumn("node", _words("run", node)).join(flows, ["lang", "node", "times"])
    links = entering.withColumnRenamed("run", "head").join(leaving, ["lang", "node", "times"]).select("lang", "run", "head")
    placed = (
        edges.join(links, ["lang", "run"], "left")
        .select("lang", "run", "times", F.coalesce("head", "run").alias("head"), F.col("head").isNotNull().cast("int").alias("steps"))
        .checkpoint()
    )
    while True:
        further = placed.where("steps > 0").select("lang", F.col("run").alias("head"), F.col("head").alias("_head"), F.col("steps").alias("_steps"))
        if not placed.join(further, ["lang", "head"], "left_semi").limit(1).count():
            break
        steps = F.col("steps") + F.coalesce("_steps", F.lit(0))
        placed = placed.join(further, ["lang", "head"], "left").select(
            "lang", "run", "times", F.coalesce("_head", "head").alias("head"), steps.alias("steps")
        ).checkpoint()
    words = F.array_sort(F.collect_list(F.struct("steps", _words("run", -1).alias("word"))))
    rest = F.transform(F.slice(words, 2, F.count("*").cast("int")), lambda x: x["word"])
    return placed.groupBy("lang", "head", "times").agg(rest.alias("rest")).select(
        "lang", F.array_join(F.concat(F.array("head"), "rest"), " ").alias("path"), "times"
    )


def phrase_counts(runs: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, size, a``: all phrases of up to five words that occur ``min_count`` times or more."""
    edges = compact_paths(runs, min_count).select("lang", F.split("path", " ").alias("words"), "times")
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - LONGEST + 1)).alias("start")
    edges = edges.select("lang", "words", "times", starts).select(
        "lang", F.array_join(F.slice("words", F.col("start"), LONGEST), " ").alias("run"), F.lit(LONGEST).alias("size"), "times"
    )
    others = runs.where((F.col("size") < LONGEST) | (F.col("times") < min_count)).select("lang", "run", "size", "times")
    begun = edges.unionByName(others).select("lang", "run", "times", F.explode(F.sequence(F.lit(1), "size")).alias("size"))
    counted = begun.groupBy("lang", _words("run", F.col("size")).alias("phrase"), "size").agg(F.sum("times").alias("a"))
    return counted.where(F.col("a") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE, covered_percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language whose words attract each other most.

    ``score`` is 1000 times the count ``a`` of the phrase over what its two parts, seen ``l``
    and ``r`` times among ``n`` words, would give by chance; the weakest cut counts, the first
    one of equals. Phrases inside a longer one with ``covered_percent`` of their count or more
    are left out. Null texts count as empty, null languages as ``und``, and repeated rows
    one by one. Ids and other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    path = scratch_path(spark, "word-runs")
    count_runs(texts, min_count).write.parquet(path)
    runs = spark.read.parquet(path)
    path = scratch_path(spark, "phrases")
    phrase_counts(runs, min_count).write.parquet(path)
    phrases = spark.read.parquet(path)
    sizes = runs.groupBy("lang").agg(F.sum("times").alias("n"))
    several = phrases.where("size > 1").join(sizes, "lang")

    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    weakest = (
        cuts.withColumns({"left": _words("phrase", F.col("cut")), "right": _words("phrase", F.col("cut") - F.col("size"))})
        .join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "size", "a", "n")
        .agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("weakest"))
    )
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner")
    windows = phrases.where("size > 2").select("lang", "phrase", "size", "a", inner)
    windows = windows.select("lang", "phrase", "a", "inner", F.explode(F.sequence("inner", "size")).alias("end"))
    part = _words(_words("phrase", F.col("end")), -F.col("inner"))
    covering = windows.groupBy("lang", part.alias("phrase")).agg(F.max("a").alias("longer"))
    free = weakest.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
