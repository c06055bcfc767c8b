"""Enrichment of catalog rows with director, plot and box office.

The cache is keyed by the clean title (exact bytes), holds saved failures as
well as successes, and is consulted before the lookup service: a cached key is
never requested, and each missing key is requested once however many movies
(remakes, re-delivered rows) share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import (
    DATA_NOT_AVAILABLE,
    clean_title,
    is_valid_json,
    json_fields,
)

DETAIL_COLUMNS = ["director", "plot", "box_office"]


def with_title_clean(rows: DataFrame, title_col: str = "title") -> DataFrame:
    return rows.withColumn("title_clean", clean_title(F.col(title_col)))


def cache_misses(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct non-null clean titles of ``rows`` that are not keys of ``cache``."""
    keys = rows.select("title_clean").filter(F.col("title_clean").isNotNull()).distinct()
    return keys.join(cache.select("title_clean"), "title_clean", "left_anti")


def classify_answers(answers: DataFrame) -> DataFrame:
    """Raw answers with their ``fields`` and their ``outcome``.

    An answer is ``found`` if its status is 200 and its body a JSON object whose ``Response``
    is the text ``True``. Other answers of status 200 are ``unreadable`` if they are not JSON
    and else ``not_found``; all others are an ``http_error``.
    """
    found = F.col("fields").getItem("Response") == "True"
    outcome = (
        F.when(F.col("status") != 200, "http_error").when(~F.col("_readable"), "unreadable").when(found, "found").otherwise("not_found")
    )
    readable = answers.withColumn("_readable", is_valid_json(F.col("body")))
    parsed = readable.withColumn("fields", F.when(F.col("_readable"), json_fields(F.col("body"))))
    return parsed.withColumn("outcome", outcome).drop("_readable")


def decode_answers(answers: DataFrame, *also: str) -> DataFrame:
    """Director, plot and box office of each raw answer, and whether it may be cached.

    ``also`` names further columns of :func:`classify_answers` to keep. A JSON null gives NULL,
    a missing field or a failed lookup the default text.
    """

    def value(key: str):
        supplied = (F.col("outcome") == "found") & F.map_contains_key("fields", F.lit(key))
        return F.when(supplied, F.col("fields").getItem(key)).otherwise(F.lit(DATA_NOT_AVAILABLE))

    return classify_answers(answers).select(
        "title_clean",
        value("Director").alias("director"),
        value("Plot").alias("plot"),
        value("BoxOffice").alias("box_office"),
        (F.col("outcome") != "unreadable").alias("cacheable"),
        *also,
    )


def refreshed_cache(cache: DataFrame, decoded: DataFrame) -> DataFrame:
    """All cached rows plus decoded answers for new keys, unreadable answers left out."""
    new_rows = (
        decoded.filter(F.col("cacheable"))
        .join(cache.select("title_clean"), "title_clean", "left_anti")
        .select("title_clean", *DETAIL_COLUMNS)
    )
    return cache.select("title_clean", *DETAIL_COLUMNS).unionByName(new_rows)


def attach_details(rows: DataFrame, cache: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add director, plot and box office to rows by ``title_clean``.

    Cached values win and are used as stored (NULL included); otherwise the
    decoded answer; a key with neither gets the default text in all three.
    """
    cached = cache.select("title_clean", *DETAIL_COLUMNS)
    answered = decoded.select("title_clean", *DETAIL_COLUMNS).join(
        cached.select("title_clean"), "title_clean", "left_anti"
    )
    details = cached.unionByName(answered).withColumn("_known", F.lit(True))
    joined = rows.join(details, "title_clean", "left")
    known = F.col("_known").isNotNull()
    return joined.select(
        *[c for c in rows.columns],
        *[F.when(known, F.col(c)).otherwise(F.lit(DATA_NOT_AVAILABLE)).alias(c) for c in DETAIL_COLUMNS],
    )
