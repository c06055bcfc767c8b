"""The stages of the corpus pipeline on odd rows, and all of them in a row."""

from __future__ import annotations

import random

import corpus_pipeline as P
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import sentence

TAKEN = {"toxic": "mine", "toxicity": "mine", "removed_chunks": "mine", "score": "mine"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, odd_docs):
    """A folder with made-up labels and benchmark items, one of which document 20 repeats."""
    folder, r = str(tmp_path_factory.mktemp("tables")), random.Random(3)
    item = sentence(r, 30)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [(20, f"{sentence(r, 20)} {item} {sentence(r, 20)}")]
    texts += [(i, sentence(r, 60) + " vile" * 5 * int(i % 5 == 0)) for i in range(100, 160)]
    more = spark.createDataFrame(texts, "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("name,stage", P.STAGES[:-1], ids=[name for name, _ in P.STAGES[:-1]])
def test_stages_keep_columns_and_clean_rows(spark, tables, no_docs, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({k: F.lit(v) for k, v in TAKEN.items()})
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(row[column] == value for row in rows for column, value in TAKEN.items())
    ids = [row["doc_id"] for row in rows]
    gone = {row["doc_id"] for row in docs.collect()} - set(ids)
    # Documents 1 and 2 have no words, as 0 has none; 6 repeats 5.
    expected = {"toxicity": set(range(100, 160, 5)), "line dedup": set(), "near duplicates": {1, 2, 6}, "decontamination": {20}}[name]
    assert gone == expected if name != "toxicity" else gone <= expected
    assert None in ids and ids.count(5) == 2
    assert stage(spark, no_docs, tables).count() == 0


def test_all_stages_in_a_row(spark, tables):
    packed = P.run(spark, tables).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    lengths = {row["doc_id"]: row["n"] for row in packed}
    assert lengths[0] == 1 and 20 not in lengths and 6 not in lengths and {3, 4, 5, 7, None} <= set(lengths)
