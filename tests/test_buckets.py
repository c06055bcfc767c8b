"""Tables stored in buckets: same rows, and no shuffle of stored ratings in a load."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from cinelake.operators.loads import dedupe_ratings
from cinelake.sources.buckets import FEWEST, MOST, ROWS_PER_BUCKET, bucket_count, layout, read_stored, write_bucketed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_rows_read_back(spark, tmp_path):
    rows = spark.range(500).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("it's b"))
    path = f"{tmp_path}/it's here"
    write_bucketed(rows, path, ["a", "it's b"], 8)
    back = read_stored(spark, path)
    assert layout(spark, path) == (["a", "it's b"], 8)
    assert back.exceptAll(rows).count() == 0 and back.count() == 500
    assert "Exchange" not in _plan(back.groupBy("a", "it's b").count())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]


def test_tables_without_buckets_or_rows(spark, tmp_path):
    rows = spark.range(3)
    rows.write.parquet(f"{tmp_path}/plain")
    assert layout(spark, f"{tmp_path}/plain") is None
    assert read_stored(spark, f"{tmp_path}/plain").count() == 3
    write_bucketed(rows.limit(0), f"{tmp_path}/empty", ["id"], 8)
    assert read_stored(spark, f"{tmp_path}/empty").count() == 0


def test_bucket_count_grows_with_the_table():
    assert bucket_count(0) == 1 << FEWEST
    assert bucket_count(100 * ROWS_PER_BUCKET) == 128
    assert bucket_count(1 << 50) == 1 << MOST
