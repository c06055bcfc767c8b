"""Warehouse loads: upserts, appends, deletes, genre loads and the end-to-end pipeline."""

from __future__ import annotations

import pytest

from cinelake.operators.loads import admit_ratings, known_movie_ids
from cinelake.plans.common import table, valid_rating_rows


def _admitted_count(con):
    from cinelake.plans.common import VALID_MOVIES_SQL, VALID_RATINGS_SQL

    return con.execute(
        f"""SELECT COUNT(*) FROM ({VALID_RATINGS_SQL}) WHERE movie_id IN
            (SELECT movie_id FROM movie_store UNION SELECT movie_id FROM ({VALID_MOVIES_SQL}))"""
    ).fetchall()[0][0]


def test_new_pairs_are_numbered_by_lines_of_a_cheaper_plan(spark):
    from cinelake.operators.loads import upsert_ratings
    from cinelake.sources.schemas import RATINGS

    columns = "user_id long, movie_id long, rating float, timestamp long, src_file string, src_line long"
    batch = spark.createDataFrame([(1, 5, 3.0, 0, "a", 4), (1, 5, 4.0, 1, "b", 2), (2, 5, 1.0, 0, "b", 3)], columns)
    stored = spark.createDataFrame([(7, 9, 9, 2.0, 0)], RATINGS)
    alone = sorted(tuple(row) for row in upsert_ratings(stored, batch).collect())
    assert alone == sorted(tuple(row) for row in upsert_ratings(stored, batch, lines=batch.unionByName(batch)).collect())
    assert [row[1:4] for row in alone] == [(9, 9, 2.0), (1, 5, 4.0), (2, 5, 1.0)]


class WaitingService:
    """Made-up service that answers once a file or folder exists, and gives up after half a minute."""

    def __init__(self, awaited):
        self.awaited = awaited

    def fetch(self, key, timeout):
        import glob
        import time

        until = time.monotonic() + 30
        while not glob.glob(self.awaited):
            if time.monotonic() > until:
                return None
            time.sleep(0.1)
        return 200, '{"Response":"True","Director":"D"}'


def test_an_upsert_shuffles_each_table_once(spark):
    from cinelake.operators.loads import upsert_ratings

    columns = "rating_id long, user_id long, movie_id long, rating float, timestamp long"
    stored = spark.createDataFrame([(1, 1, 1, 3.0, 5), (2, None, 1, 2.0, 5)], columns)
    lines = [(1, 1, 4.0, 6, "f", 1), (1, 1, None, 7, "f", 2), (2, 1, 1.0, 8, "f", 4), (1, 1, 4.0, 6, "f", 1)]
    batch = spark.createDataFrame(lines, "user_id long, movie_id long, rating float, timestamp long, src_file string, src_line long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged = upsert_ratings(stored, batch)
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 2
        assert sorted(map(tuple, merged.collect())) == [(1, 1, 1, None, 7), (2, None, 1, 2.0, 5), (6, 2, 1, 1.0, 8)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
