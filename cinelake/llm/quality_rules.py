"""Rule-based statistics and a log-likelihood ratio that decide which documents to keep.

N-grams are words, punctuation and neighbouring pairs of both. Those that labelled documents
share are counted each on its own in the whole corpus, all others together. A document is
judged by how much likelier its n-grams are among trusted documents than in the whole corpus,
per n-gram. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.labelled import training_labels
from cinelake.session import scratch_path

#: N-grams with a count of their own make up more than one in so many of those in labelled
#: documents. So there are fewer of them than this, and they can be broadcast at any size.
SHARED = 2_000_000
#: Further occurrences that each of them is taken to have, in the usual proportion.
PRIOR = 1
#: Labelled documents whose n-grams are counted apart, at most; the good ones are the trusted target.
LABELLED_DOCUMENTS = 50_000
#: One labelled document in so many is not among them and helps to set the threshold instead.
THRESHOLD_SHARE = 3
REPEAT_WINDOW = 5
#: Scores are compared with the labels in steps of this size.
STEP = 0.002

_SPACE = r"[\x20\x09-\x0D]+"
_TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that the fixed rules read; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
        .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    )
    following = ", ".join(f"get(hashes, i + {n})" for n in range(REPEAT_WINDOW))
    last = F.greatest(F.size("hashes") - REPEAT_WINDOW + 1, F.lit(0))
    windows = counted.withColumn("windows", F.expr(f"transform(hashes, (h, i) -> xxhash64({following}))")).withColumn(
        "windows", F.slice("windows", F.lit(1), last)
    )
    # Sorting brings equal windows together; only texts that repeat one need it.
    ordered = windows.withColumn(
        "ordered",
        F.expr(
            "if(size(array_distinct(windows)) < size(windows),"
            " array_sort(transform(windows, (h, i) -> struct(h, i))), array())"
        ),
    )
    repeated = ordered.withColumn(
        "repeated",
        F.expr(
            "sort_array(transform(filter(ordered, (x, n) -> x.h <=> get(ordered, n - 1).h or x.h <=> get(ordered, n + 1).h),"
            " x -> x.i))"
        ),
    )
    covered = (
        f"aggregate(repeated, struct(0L as n, -{REPEAT_WINDOW} as last),"
        f" (a, i) -> struct(a.n + least({REPEAT_WINDOW}, i - a.last) as n, i as last), a -> a.n)"
    )
    return repeated.withColumn("n_repeat_words", F.expr(covered)).select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )


def _grams(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``gram``, the 64-bit hash of every n-gram, one row each time it occurs."""
    tokens = texts.withColumn("tokens", F.expr(f"transform(regexp_extract_all(text, r'{_TOKENS}', 0), t -> xxhash64(t))"))
    pairs = "transform(tokens, (t, i) -> xxhash64(t, get(tokens, i + 1)))"
    # Outer: for a plain explode the optimizer would filter by the size of the array, made anew per element.
    return tokens.select(*keys, F.explode_outer(F.expr(f"concat(tokens, {pairs})")).alias("gram")).where("gram is not null")


def _ratios(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``row_key, ratio`` for every text with n-grams; ``texts`` has ``row_key, text, trusted``.

    ``sizes`` has ``row_key, trusted, n_grams``. An n-gram adds the logarithm of its share in
    trusted documents over its share in all. The many that no two labelled documents share are
    one event, so a text is scored where it is read and no n-gram of it is shuffled.
    """
    spark = texts.sparkSession
    in_labelled = F.sum(F.when(F.col("trusted").isNotNull(), F.col("n_grams")))
    total, labelled, own = sizes.agg(F.sum("n_grams"), in_labelled, F.sum(F.col("trusted") * F.col("n_grams"))).first()
    if not own:
        return sizes.select("row_key", F.lit(0.0).alias("ratio")).distinct()
    path = scratch_path(spark, "shared-n-grams")
    (
        _grams(texts.where("trusted is not null"), "row_key", "trusted")
        .groupBy("gram")
        .agg(F.sum("trusted").alias("own"), F.count("*").alias("n"), (F.min("row_key") < F.max("row_key")).alias("shared"))
        .where(F.col("shared") & (F.col("n") * SHARED > labelled))
        .select("gram", "own")
        .write.parquet(path)
    )
    shared = F.broadcast(spark.read.parquet(path))
    path = scratch_path(spark, "n-gram-weights")
    _grams(texts).join(shared, "gram").groupBy("gram", "own").agg(F.count("*").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    own_shared, n_shared = counts.agg(F.coalesce(F.sum("own"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    others = math.log((own - own_shared + 1) / (total - n_shared + 1))
    # Whole millionths add up to the same sum in any order.
    share = (F.col("own") + PRIOR * own / total) / (F.col("n") + PRIOR)
    more = F.round(1e6 * (F.log(share) - others)).cast("long")
    weights = F.broadcast(counts.select("gram", more.alias("more")))
    found = _grams(texts, "row_key").join(weights, "gram").groupBy("row_key").agg(F.sum("more").alias("more"))
    # Rows that repeat a document share a key, and both sums.
    size = sizes.where("n_grams > 0").groupBy("row_key").agg(F.sum("n_grams").alias("n_grams"))
    ratio = F.lit(math.log(total / own) + others) + F.coalesce("more", F.lit(0)) / (1e6 * F.col("n_grams"))
    return size.join(found, "row_key", "left").select("row_key", ratio.alias("ratio"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule statistics of every row with ``base_failed``, ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio per n-gram, 0 for texts without any. Of the
    documents that pass the fixed rules, those from a threshold on are kept; it is where
    the labels are told apart with the fewest errors. Without labels of both kinds the
    fixed rules decide alone.
    """
    spark = docs.sparkSession
    known = training_labels(labels, "quality")
    sets_threshold = F.pmod(F.xxhash64("doc_id"), F.lit(THRESHOLD_SHARE)) == 0
    trusted = (
        known.where(~sets_threshold)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_DOCUMENTS)
        .select("doc_id", F.col("label").alias("trusted"))
    )
    key = F.xxhash64("doc_id", "text").alias("row_key")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    path = scratch_path(spark, "rule-statistics")
    (
        with_rule_statistics(docs)
        .withColumns({"row_key": key, "n_grams": 2 * F.regexp_count("text", F.lit(_TOKENS)).cast("long")})
        .drop("text")
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
        .join(F.broadcast(trusted), "doc_id", "left")
        .write.parquet(path)
    )
    counted = spark.read.parquet(path)
    ratios = _ratios(texts.join(F.broadcast(trusted), "doc_id", "left").select(key, "text", "trusted"), counted)
    path = scratch_path(spark, "judged")
    (
        counted.join(ratios, "row_key", "left")
        .withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed")
        .write.parquet(path)
    )
    judged = spark.read.parquet(path)
    threshold = _fewest_errors(judged.where("not base_failed").join(known.where(sets_threshold), "doc_id"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def _fewest_errors(labelled: DataFrame) -> float:
    """The middle of the widest gap between steps of ``ratio`` that parts the labels with fewest errors."""
    steps = (
        labelled.groupBy(F.floor(F.col("ratio") / STEP).alias("step"))
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .orderBy("step")
        .collect()
    )
    bad = sum(r["bad"] for r in steps)
    if not bad or bad == sum(r["good"] + r["bad"] for r in steps):
        return -math.inf
    errors, choices, before = bad, [], steps[0]["step"] - 1
    for r in steps:
        choices.append((errors, before - r["step"], (before + 1 + r["step"]) / 2 * STEP))
        errors, before = errors + r["good"] - r["bad"], r["step"]
    return min(choices)[2]


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))
