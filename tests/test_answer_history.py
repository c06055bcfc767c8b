"""Answers after every load, and summaries that are merged instead of read again."""

from __future__ import annotations

import shutil
from math import ceil

import pytest

from cinelake.plans import answer_history as H
from cinelake.plans.approximate import interest_span_quantiles
from tests.oracle import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_answers_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(spark_rows(H.answers_by_load(spark, tables_dir)), duck_rows(duck(tables_dir), H.ANSWERS_BY_LOAD_SQL))


def test_loads_shuffle_no_copies_of_the_drops(spark, tmp_path, sf001, monkeypatch):
    """Whole lines with their file names never meet to drop copies, which cost more than the answers."""
    monkeypatch.setattr(H.validate, "distinct_lines", None)
    H.track_answers(spark, sf001, H.Warehouse(spark, f"{tmp_path}/warehouse"))


def test_ages_are_within_one_percent(spark, sf01):
    con = duck(sf01)
    con.execute("""CREATE VIEW ages AS SELECT year, "timestamp" - MIN("timestamp") OVER (PARTITION BY movie_id) AS age
                   FROM rating_store JOIN movie_store USING (movie_id) WHERE "timestamp" IS NOT NULL""")
    found = [r for r in interest_span_quantiles(spark, sf01).collect() if r["grouping"] == "year"]
    assert len(found) == con.execute("SELECT COUNT(DISTINCT coalesce(year, -1)) FROM ages").fetchone()[0]
    for row in found:
        year = "IS NULL" if row["name"] is None else f"= {row['name']}"
        ages = sorted(a for (a,) in con.execute(f"SELECT age FROM ages WHERE year {year}").fetchall())
        assert len(ages) == row["n_ratings"]
        for q in (0.5, 0.9):
            value, rank = row[f"p{int(100 * q)}"], ceil(q * len(ages))
            assert any(a == value and abs(i - rank) <= 0.01 * len(ages) for i, a in enumerate(ages, 1)), (row["name"], q)
