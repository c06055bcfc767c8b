"""Ingest, quarantine and incoming-row reports against their reference SQL."""

from __future__ import annotations

import pytest

from cinelake.plans import ingest as I
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    (I.ingest_movie_catalog, I.INGEST_MOVIE_CATALOG_SQL),
    (I.ingest_rating_events, I.INGEST_RATING_EVENTS_SQL),
    (I.quarantine_movie_rows, I.QUARANTINE_MOVIE_ROWS_SQL),
    (I.quarantine_rating_rows, I.QUARANTINE_RATING_ROWS_SQL),
    (I.parse_movie_titles, I.PARSE_MOVIE_TITLES_SQL),
    (I.daily_active_raters, I.DAILY_ACTIVE_RATERS_SQL),
    (I.monthly_rating_volume, I.MONTHLY_RATING_VOLUME_SQL),
    (I.rating_local_times, I.RATING_LOCAL_TIMES_SQL),
    (I.rating_hour_of_day, I.RATING_HOUR_OF_DAY_SQL),
    (I.rating_sessions, I.RATING_SESSIONS_SQL),
    (I.orphan_ratings, I.ORPHAN_RATINGS_SQL),
    (I.repeated_user_ratings, I.REPEATED_USER_RATINGS_SQL),
    (I.movie_change_report, I.MOVIE_CHANGE_REPORT_SQL),
    (I.incoming_rating_anomalies, I.INCOMING_RATING_ANOMALIES_SQL),
    (I.rater_retention_by_cohort, I.RATER_RETENTION_BY_COHORT_SQL),
    (I.movie_version_history, I.MOVIE_VERSION_HISTORY_SQL),
    (I.load_audit_by_file, I.LOAD_AUDIT_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql))


def test_every_line_is_accepted_or_rejected_once(spark, odd):
    staged = I.stage_movie_catalog(spark, odd)
    lines = spark.read.parquet(f"{odd}/movie_catalog.parquet").select("src_file", "src_line").distinct()
    valid = staged.valid.select("src_file", "src_line")
    rejected = staged.rejected.select("src_file", "src_line")
    assert valid.count() + rejected.count() == lines.count()
    assert valid.intersect(rejected).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_dropped_where_their_lines_meet(spark):
    from cinelake.operators.validate import validate_ratings
    from cinelake.sources.schemas import TABLES

    checked = validate_ratings(spark.createDataFrame([(1, 5, 3.0, 0, "r", 2)] * 2, TABLES["rating_events"]))
    for rows in (checked.valid, checked.rejected):
        above, _, below = _plan(rows).rpartition("Exchange hashpartitioning(src_file")
        assert "Aggregate" in above and "Aggregate" not in below


def test_only_ratings_of_unknown_movies_are_validated(spark, tmp_path):
    from cinelake.sources.schemas import TABLES

    tables = {"rating_events": [(1, 5, 3.0, 0, "r", 2), (1, 6, 3.0, 0, "r", 3)], "movie_catalog": [(5, "T", "G", "m", 2)], "movie_store": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    orphans = I.orphan_ratings(spark, str(tmp_path))
    assert [tuple(row) for row in orphans.collect()] == [("r", 3, 1, 6, 3.0, 0)]
    above, _, below = _plan(I.orphan_ratings(spark, str(tmp_path))).partition("Exchange hashpartitioning(src_file")
    assert "LeftSemi" in below and "Join" not in above


def test_missing_source_column_fails(spark, tmp_path, odd):
    from cinelake.sources.tables import SchemaMismatch

    broken = tmp_path / "broken"
    spark.read.parquet(f"{odd}/movie_catalog.parquet").drop("title").write.parquet(str(broken / "movie_catalog.parquet"))
    with pytest.raises(SchemaMismatch):
        I.ingest_movie_catalog(spark, str(broken))


def test_rating_sessions_gap_boundaries(spark):
    # Made-up rows: gaps of exactly 1800 s stay in one session, 1801 s split.
    rows = [(1, 10, 0), (1, 11, 1800), (1, 12, 3601), (1, 12, 3601), (2, 10, 5)]
    df = spark.createDataFrame(
        [(u, m, 3.0, t, "f", i + 2) for i, (u, m, t) in enumerate(rows)],
        "userId long, movieId long, rating double, timestamp long, src_file string, src_line long",
    )
    from cinelake.operators import validate
    import cinelake.plans.ingest as ingest

    original = ingest.valid_rating_rows
    ingest.valid_rating_rows = lambda spark, d: validate.validate_ratings(df).valid
    try:
        got = sorted(tuple(r) for r in ingest.rating_sessions(spark, "unused").collect())
    finally:
        ingest.valid_rating_rows = original
    assert got == [(1, 0, 1800, 2, 2), (1, 3601, 3601, 2, 1), (2, 5, 5, 1, 1)]
