"""Token files: the ids of all documents in order of ``doc_id``, in compressed blocks.

A file is a Parquet part whose rows are blocks. A block holds whole documents, their ids
in the format of ``range_coder``, and where it begins in its shard, so it can be read on
its own. Shards are ranges of ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.range_coder import compress, expand
from cinelake.llm.tokens import default_tokenizer, encoder
from cinelake.session import scratch_path

END_OF_DOCUMENT = 0
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 20

_BLOCK = "shard int, start long, doc_ids array<long>, lengths array<long>, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Writes every text's ids, each followed by ``end_id``, to a new folder.

    A null or empty text has ``end_id`` alone. Rows without an id come first; rows that
    share one stand next to each other. An empty table makes files without blocks.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, shard, end = encoder(tokenizer).encode, TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        start, total, doc_ids, lengths, parts = 0, 0, [], [], []

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"shard": [shard], "start": [start], "doc_ids": [doc_ids], "lengths": [lengths], "ids": [compress(ids)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                parts.append((ids_of(text) if text else b"") + end)
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                lengths.append(len(parts[-1]) // 4)
                total += lengths[-1]
                if total - start >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, lengths, parts = total, [], [], []
        if doc_ids:
            yield block()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(encode, _BLOCK)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the folder, ``ids`` as unsigned 32-bit little-endian bytes.

    ``start`` counts the ids of all documents before. Damaged blocks stop the job.
    """
    blocks = spark.read.parquet(path)
    ends = blocks.groupBy("shard").agg(F.max(F.col("start") + F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("ids"))
    before, total = {}, 0
    for row in ends.orderBy("shard").collect():  # one row per file
        before[row["shard"]], total = total, total + row["ids"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, start, doc_ids, lengths, block in batch.itertuples(index=False, name=None):
                ends = np.cumsum(lengths)
                ids = expand(block).tobytes()
                found = pd.DataFrame({"doc_id": doc_ids, "start": before[shard] + start + ends - lengths, "n_tokens": lengths})
                found["ids"] = [ids[4 * (end - n) : 4 * end] for end, n in zip(ends, lengths, strict=True)]
                yield found.astype({"doc_id": "Int64"})

    columns = blocks.select("shard", "start", "doc_ids", "lengths", "ids")
    return columns.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the whole ``documents`` table to token files and lists what they hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
