"""Reviews and corrections of rating loads against reference SQL and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinelake.operators.compare import compare_states
from cinelake.operators.latest_event import with_latest_event
from cinelake.plans import rating_reviews as R
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    (R.ratings_after_deletion_request, R.RATINGS_AFTER_DELETION_REQUEST_SQL),
    (R.compare_rating_states, R.COMPARE_RATING_STATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    expected = duck_rows(duck(tables_dir), sql)
    assert expected
    assert_same(spark_rows(job(spark, tables_dir)), expected)


def test_withdrawal_shuffles_each_table_once(spark):
    columns = "rating_id long, user_id long, movie_id long, rating float, timestamp long"
    stored = spark.createDataFrame([(1, 1, 1, 3.0, 5), (2, None, 1, 2.0, 5)], columns)
    lines = [(1, 1, 4.0, 6, "b", 1), (2, 1, 1.0, 8, "a", 1), (2, 1, 5.0, 9, "b", 2), (3, 1, 5.0, 9, "b", 3), (3, 1, 5.0, 9, "b", 3)]
    batch = spark.createDataFrame(lines, "user_id long, movie_id long, rating float, timestamp long, src_file string, src_line long")
    loaded = spark.createDataFrame([(1, 1, 1, 4.0, 6), (2, None, 1, 2.0, 5), (3, 2, 1, 5.0, 9), (4, 3, 1, 5.0, 9)], columns)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = R.without_file(loaded, stored, batch, "b")
        assert left._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 3
        assert sorted(map(tuple, left.collect())) == [(1, 1, 1, 3.0, 5), (2, None, 1, 2.0, 5), (3, 2, 1, 1.0, 8)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_latest_event_equals_brute_force(spark):
    rng = random.Random(5)
    events = {(rng.choice("abc"), rng.randrange(-50, 400)): i for i in range(60)}
    rows = [(rng.choice("abcd"), rng.randrange(-60, 450), i) for i in range(500)]
    told = spark.createDataFrame([(k, at, (i,)) for (k, at), i in events.items()], "name string, at long, event struct<i:int>")
    got = with_latest_event(spark.createDataFrame(rows, "name string, at long, row int"), told, "name", stretch=30)
    expected = {}
    for name, at, row in rows:
        past = [(t, i) for (k, t), i in events.items() if k == name and t <= at]
        if past:
            expected[row] = max(past)[1]
    assert {r["row"]: r["event"]["i"] for r in got.collect()} == expected


def test_differences_between_states(spark):
    before = [(i, i % 5 or None, "x") for i in range(0, 400, 2)] + [(-3, 1, "x")]
    after = dict((i, (v, t)) for i, v, t in before)
    after[10], after[12], after[15] = (1, "x"), (7, "y"), (None, "x")
    del after[300], after[-3]
    schema = "id long, v int, t string"
    states = (spark.createDataFrame(rows, schema) for rows in (before, [(i, *v) for i, v in after.items()]))
    found = compare_states(*states, "id", ["v", "t"], width=16).collect()
    got = {(r["change"], (r["before"] or r["after"])["id"]) for r in found}
    assert got == {("changed", 10), ("changed", 12), ("added", 15), ("removed", 300), ("removed", -3)} and len(found) == 5
    same = spark.createDataFrame(before, schema)
    assert compare_states(same, same.withColumn("v", F.col("v")), "id", ["v"]).isEmpty()
