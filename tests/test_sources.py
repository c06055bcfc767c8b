"""Sources: CSV drop readers, schema checks and warehouse snapshots."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cinelake.sources.lookup_cache_json import read_lookup_cache_json


def test_wrong_column_type_fails(spark):
    from cinelake.sources.schemas import RATING_DROP
    from cinelake.sources.tables import SchemaMismatch, check_schema

    df = spark.createDataFrame([("1", 2, 3.0, 4, "f", 2)], "userId string, movieId long, rating double, timestamp long, src_file string, src_line long")
    with pytest.raises(SchemaMismatch):
        check_schema(df, RATING_DROP)


def test_warehouse_publishes_all_tables_together(spark, tmp_path):
    from cinelake.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.latest() is None
    a = wh.write_step("r1", "a", spark.range(3))
    b = wh.write_step("r1", "b", spark.range(5))
    assert wh.latest() is None  # nothing visible before the manifest
    wh.publish("r1", {"a": a, "b": b})
    assert wh.table("a").count() == 3 and wh.table("b").count() == 5
    # A finished step is reused, not rewritten.
    assert wh.write_step("r1", "a", spark.range(100)) == a
    c = wh.write_step("r2", "a", spark.range(7))
    wh.publish("r2", {"a": c})
    assert wh.table("a").count() == 7 and wh.table("b").count() == 5


def test_surrogate_keys_follow_input_order(spark):
    from cinelake.operators.ids import ids_by_source_line

    rows = [(f"f{f}", line) for f in (3, 1, 2) for line in (5, 2, 9)]
    df = spark.createDataFrame(rows, "src_file string, src_line long")
    out = ids_by_source_line(df, 100, "id").orderBy("id").collect()
    assert [(r["src_file"], r["src_line"]) for r in out] == sorted(rows)
    assert all(r["id"] > 100 for r in out)
    assert len({r["id"] for r in out}) == len(rows)


def test_local_time_daylight_saving_and_range(spark):
    from cinelake.functions import local_time

    df = spark.createDataFrame([(1719835200,), (1704110400,), (1500000000000,)], "ts long")
    got = df.select(local_time(F.col("ts"), "Europe/Paris").cast("string").alias("t")).collect()
    assert [r["t"] for r in got] == ["2024-07-01 14:00:00", "2024-01-01 13:00:00", None]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from cinelake.__main__ import find_job, main

    assert find_job("avg_rating_by_year").__name__ == "avg_rating_by_year"
    out = tmp_path / "out"
    main(["top_genres", sf001, str(out), "--param", "k=3"])
    assert spark.read.parquet(str(out)).count() == 3


def test_json_cache_is_read_in_parts(spark, tmp_path):
    """A made-up cache whose texts look like ends of entries, cut at many places."""
    cache = {f"t{n} ],\n": ["],\n  {", None if n % 3 else "é\\", '}"],' * (n % 7)] for n in range(200)}
    pretty, dense = tmp_path / "pretty.json", tmp_path / "dense.json"
    pretty.write_text(json.dumps(cache, indent=2), encoding="utf-8")
    dense.write_text(json.dumps(cache, ensure_ascii=False), encoding="utf-8")
    expected = sorted((title, *values) for title, values in cache.items())
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (default, "997", "64"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            for path in (pretty, dense):
                rows = read_lookup_cache_json(spark, str(path)).collect()
                assert sorted(tuple(row) for row in rows) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


@pytest.mark.parametrize(
    "text",
    [
        "", "[1]", '{"a": ["x"]', '"a": ["x"]}', '{"a": ["x"]} {"b": ["y"]}', '{"a": ["x"],\n}', '{"a": ["x"],\n{"b": ["y"]}',
        '{"a": ["x"]},\n"b": ["y"]}', '{"a": ["x"],\n"b" ["y"],\n"c": ["z"]}', '{"a": ["x"]}]<html>',
    ],
)
def test_damaged_json_caches_fail(spark, tmp_path, text):
    path = tmp_path / "cache.json"  # deliberately broken
    path.write_text(text, encoding="utf-8")
    with pytest.raises(Exception):
        read_lookup_cache_json(spark, str(path)).collect()


def test_empty_and_missing_json_caches_hold_nothing(spark, tmp_path):
    (tmp_path / "cache.json").write_text("{}\n", encoding="utf-8")
    assert read_lookup_cache_json(spark, str(tmp_path / "cache.json")).count() == 0
    assert read_lookup_cache_json(spark, str(tmp_path / "absent.json")).count() == 0
