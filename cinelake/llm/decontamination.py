"""Documents that contain benchmark passages, found by spaced seeds.

A seed hashes five words out of up to seven. The masks skip different positions, chosen so
that every window that is similar enough shares a seed with its source, whichever words were
exchanged. Around each shared seed, all windows of the benchmark item that contain it are
then compared word by word. Items too short for a seed are sought as whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that a seed reads (1) and ignores (0).
MASKS = ("11111", "1111001", "1110101", "1101101")
#: Words of an item that are compared at once, all of them in shorter items.
WINDOW = 13
SIMILARITY = 0.8
#: Items of fewer words turn up by chance with a word changed, and must be there unchanged.
CHANGEABLE = 7
#: Items of fewer words turn up by chance in clean texts, and must be all that a text says.
EMBEDDED = 5
#: Seeds broadcast at once, each with the words around it: under 100 MB.
SEEDS_PER_BLOCK = 100_000


def _seeds(hashes: str) -> str:
    """SQL for the seeds of all masks at every word, mask after mask, and a short text's own seed."""
    whole = f"if(size({hashes}) between 1 and {EMBEDDED - 1}, array(xxhash64({hashes})), cast(array() as array<bigint>))"
    reads = [[f"get({hashes}, i + {at})" for at, read in enumerate(mask) if read == "1"] for mask in MASKS]
    return f"concat({', '.join(f'transform({hashes}, (h, i) -> xxhash64({", ".join(x)}, {n}))' for n, x in enumerate(reads))}, {whole})"


def _with_words(texts: DataFrame, key: str) -> DataFrame:
    """``key, words``; words are runs of letters and digits in lower case."""
    words = F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+")
    return texts.where("text is not null").select(F.col(key), F.array_remove(words, "").alias("words"))


def _with_seeds(texts: DataFrame, key: str) -> DataFrame:
    """``key, words, seeds`` with the seeds of all masks at every word.

    To be exploded with ``posexplode_outer``: for a plain explode the optimizer filters the
    texts by the size of ``seeds``, and works every hash out anew for each seed.
    """
    return (
        _with_words(texts, key)
        .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
        .select(key, "words", F.expr(_seeds("hashes")).alias("seeds"))
    )


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    """Each seed of an item with the words of all windows that contain it, and its place in those."""
    placed = _with_seeds(benchmark.select(F.col("item_id"), "text"), "item_id").select(
        "item_id", "words", F.posexplode_outer("seeds").alias("n", "seed")
    )
    size = F.size("words")
    spans = F.array(*(F.lit(len(mask)) for mask in MASKS), size)
    return (
        placed.where(size > 0)
        .withColumn("at", F.expr("int(n % size(words))"))
        .withColumn("end", F.col("at") + F.get(spans, F.expr("int(n div size(words))")))
        .where(F.col("end") <= size)
        .withColumn("begin", F.greatest(F.lit(0), F.col("end") - WINDOW))
        .select(
            "item_id", "seed", (F.col("at") - F.col("begin")).alias("lead"),
            F.expr(f"slice(words, begin + 1, at + {WINDOW} - begin)").alias("around"),
        )
    )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, matching_seeds`` for each item that a document contains.

    A document contains an item if, somewhere, at least ``SIMILARITY`` of the words in a
    window of the item stand in the same places in the document; ``similarity`` is that of
    the best window. Items of five or six words count only unchanged, and shorter ones only
    if the document has no other words. Null and empty texts contain nothing and are
    contained in nothing. Rows that repeat an id count together.
    The benchmark is broadcast in blocks of bounded size, one scan of the documents each.
    """
    seeds = _item_seeds(benchmark)
    blocks = max(1, -(-seeds.count() // SEEDS_PER_BLOCK))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Rows with one seed each must stay small: the words join only the few that are hits.
    placed = _with_seeds(texts, "doc_id").select("doc_id", F.size("words").alias("size"), F.posexplode_outer("seeds").alias("n", "seed"))

    def search(block: int) -> DataFrame:
        own = seeds.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)
        begin = F.expr("int(n % size) - lead").alias("begin")
        return placed.join(F.broadcast(own), "seed").select("doc_id", "item_id", "around", begin)

    hits = reduce(DataFrame.unionByName, map(search, range(blocks)))
    # Words before the start or after the end of the document equal nothing.
    equal = "transform(around, (w, i) -> int(coalesce(w = get(words, begin + i), false)))"
    size = f"least(size(around), {WINDOW})"
    most = f"array_max(transform(sequence(1, size(equal) - {size} + 1), i -> aggregate(slice(equal, i, {size}), 0, (a, x) -> a + x)))"
    return (
        hits.join(_with_words(texts, "doc_id"), "doc_id")
        .withColumn("equal", F.expr(equal))
        .select("doc_id", "item_id", "around", F.expr(f"{most} / {size}").alias("similarity"))
        .where(F.col("similarity") >= F.when(F.size("around") < CHANGEABLE, 1.0).otherwise(SIMILARITY))
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.count("*").alias("matching_seeds"))
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, as they are; rows without an id are kept."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_contaminated")).distinct()
    return docs.join(found, docs["doc_id"] == found["_contaminated"], "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, over the whole ``documents`` table."""
    return benchmark_overlaps(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
