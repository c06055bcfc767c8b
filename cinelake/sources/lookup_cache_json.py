"""Import of a legacy lookup cache kept as one indented JSON object in one file.

The file maps each clean title to ``[director, plot, box_office]``. It is cut where an entry
ends and its line with it, so that many tasks can parse a large file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.lookup import is_valid_json
from cinelake.sources.schemas import LOOKUP_CACHE

#: Stands between two entries and never within one: JSON texts hold no raw line feed.
BETWEEN_ENTRIES = "],\n"
_ENTRIES = "map<string,array<string>>"


def read_lookup_cache_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per object key (title_clean, director, plot, box_office).

    A missing file gives an empty cache; a file that is not one valid JSON object makes the
    job fail. A file without line feeds is read as well, by a single task.
    """
    try:
        pieces = spark.read.text(path, lineSep=BETWEEN_ENTRIES).select(
            "value",
            F.col("value").rlike(r"^\s*\{").alias("opens"),
            F.col("value").rlike(r"\}\s*$").alias("closes"),
            F.col("_metadata.file_path").alias("file"),
            F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        )
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], LOOKUP_CACHE)
        raise
    # Only the first piece of a file may open the object, and only the last may close it.
    once = (F.count_if("opens") == 1) & (F.count_if("closes") == 1)
    whole = once & F.min_by("opens", "place") & F.max_by("closes", "place")
    if not pieces.groupBy("file").agg(whole.alias("whole")).agg(F.min("whole")).first()[0]:
        raise ValueError(f"lookup cache file {path} is not a JSON object")
    text = F.concat(F.when(~F.col("opens"), "{").otherwise(""), "value", F.when(~F.col("closes"), "]}").otherwise(""))
    parsed = pieces.select("opens", text.alias("text")).select(
        F.from_json("text", _ENTRIES, {"mode": "FAILFAST"}).alias("entries"),
        (is_valid_json(F.col("text")) & (F.col("opens") | F.col("text").contains("["))).alias("valid"),
    )
    checked = F.when(F.col("valid") & F.col("entries").isNotNull(), F.col("entries")).otherwise(
        F.raise_error(F.lit("lookup cache file is not a JSON object"))
    )
    return parsed.select(F.explode(checked).alias("title_clean", "values")).select(
        "title_clean",
        F.get("values", F.lit(0)).alias("director"),
        F.get("values", F.lit(1)).alias("plot"),
        F.get("values", F.lit(2)).alias("box_office"),
    )
