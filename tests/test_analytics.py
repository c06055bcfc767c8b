"""Warehouse analytics against their reference SQL on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from cinelake.plans import analytics as A
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = [
    (A.top_rated_movie, A.TOP_RATED_MOVIE_SQL, False),
    (A.top_genre_combinations, A.TOP_GENRE_COMBINATIONS_SQL, True),
    (A.most_prolific_director, A.MOST_PROLIFIC_DIRECTOR_SQL, False),
    (A.avg_rating_by_year, A.AVG_RATING_BY_YEAR_SQL, True),
    (A.top_genres, A.TOP_GENRES_SQL, True),
    (A.movie_rating_summary, A.MOVIE_RATING_SUMMARY_SQL, False),
    (A.director_movie_counts, A.DIRECTOR_MOVIE_COUNTS_SQL, False),
    (A.avg_rating_by_decade, A.AVG_RATING_BY_DECADE_SQL, False),
    (A.director_counts_case_insensitive, A.DIRECTOR_COUNTS_CASE_INSENSITIVE_SQL, False),
    (A.top_movies_min_votes, A.TOP_MOVIES_MIN_VOTES_SQL, True),
    (A.top_movies_per_genre, A.TOP_MOVIES_PER_GENRE_SQL, False),
    (A.top_movies_per_year, A.TOP_MOVIES_PER_YEAR_SQL, False),
    (A.avg_rating_by_genre_and_year, A.AVG_RATING_BY_GENRE_AND_YEAR_SQL, False),
    (A.director_rating_summary, A.DIRECTOR_RATING_SUMMARY_SQL, False),
    (A.genre_pair_cooccurrence, A.GENRE_PAIR_COOCCURRENCE_SQL, False),
    (A.box_office_by_year, A.BOX_OFFICE_BY_YEAR_SQL, False),
    (A.movie_genre_lists, A.MOVIE_GENRE_LISTS_SQL, False),
    (A.distinct_genres, A.DISTINCT_GENRES_SQL, False),
    (A.user_genre_preferences, A.USER_GENRE_PREFERENCES_SQL, False),
    (A.rating_distribution_by_movie, A.RATING_DISTRIBUTION_BY_MOVIE_SQL, False),
    (A.user_activity_summary, A.USER_ACTIVITY_SUMMARY_SQL, False),
    (A.user_rating_bias, A.USER_RATING_BIAS_SQL, False),
    (A.unrated_movies, A.UNRATED_MOVIES_SQL, False),
    (A.remake_groups, A.REMAKE_GROUPS_SQL, False),
    (A.release_to_first_rating, A.RELEASE_TO_FIRST_RATING_SQL, False),
    (A.movie_running_average, A.MOVIE_RUNNING_AVERAGE_SQL, False),
    (A.stale_genre_pairs, A.STALE_GENRE_PAIRS_SQL, False),
    (A.warehouse_integrity_report, A.WAREHOUSE_INTEGRITY_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    assert_same(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql), ordered=ordered)
