"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has kept and writes its result to the shared
checkpoint folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.decontamination import without_benchmark_passages
from cinelake.llm.line_dedup import without_repeated_lines
from cinelake.llm.packing import pack_documents
from cinelake.llm.simhash import one_of_each_group
from cinelake.llm.tokens import default_tokenizer
from cinelake.llm.toxicity import without_toxic
from cinelake.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Null and empty texts hold nothing toxic and stay. Without labels of both kinds all rows do.
    """
    return without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without runs of lines that occurred before; ``n_chars`` follows the text.

    Null texts stay null. Rows without an id stay as they are, and rows that share one count as
    one document.
    """
    cut = without_repeated_lines(docs, count=None)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts without words are duplicates of each other. Rows without an id stay, and rows that
    share one stay or go together.
    """
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages; null and empty texts, and rows without an id, stay."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's tokens in the training sequences.

    A null or empty text is its end mark alone, and repeated rows are packed one by one.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
