"""Shared pieces of the jobs: table access and SQL fragments for the reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions.text import MISSING_TOKENS
from cinelake.operators import validate
from cinelake.operators.enrich import with_title_clean
from cinelake.sources.schemas import TABLES
from cinelake.sources.tables import check_schema, read_table
from cinelake.sources.warehouse import STORED_TABLES, Warehouse


def table(spark: SparkSession, tables_dir: str | Warehouse, name: str) -> DataFrame:
    """The named table of a tables folder, or of the newest state that a warehouse has published."""
    if isinstance(tables_dir, Warehouse):
        published = next(ours for ours, stored in STORED_TABLES.items() if stored == name)
        return check_schema(tables_dir.table(published), TABLES[name], published)
    return read_table(spark, tables_dir, name)


def valid_movie_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted catalog lines (movie_id, title, genres, year, src_file, src_line)."""
    return validate.validate_movies(table(spark, tables_dir, "movie_catalog")).valid


def valid_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rating lines (user_id, movie_id, rating, timestamp, src_file, src_line)."""
    return validate.validate_ratings(table(spark, tables_dir, "rating_events")).valid


def catalog_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted catalog lines with their lookup key ``title_clean``."""
    return with_title_clean(valid_movie_rows(spark, tables_dir))


# ---- SQL fragments (DuckDB dialect) used by the reference queries -------------

MISSING_LIST_SQL = ", ".join("'" + token + "'" for token in MISSING_TOKENS)

# Characters with the Unicode White_Space property, as an RE2 character class.
WHITE_SPACE_CLASS_SQL = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

VALID_MOVIES_SQL = f"""
    SELECT movieId AS movie_id, t AS title, g AS genres,
           TRY_CAST(NULLIF(regexp_extract(t, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS year,
           src_file, src_line
    FROM (
        SELECT DISTINCT movieId, title, genres, src_file, src_line,
               CASE WHEN title IN ({MISSING_LIST_SQL}) THEN NULL ELSE title END AS t,
               CASE WHEN genres IN ({MISSING_LIST_SQL}) THEN NULL ELSE genres END AS g
        FROM movie_catalog
    )
    WHERE movieId IS NOT NULL AND t IS NOT NULL
      AND length(t) <= 255 AND coalesce(length(g), 0) <= 255
"""

VALID_RATINGS_SQL = """
    SELECT DISTINCT userId AS user_id, movieId AS movie_id, CAST(rating AS FLOAT) AS rating,
           "timestamp", src_file, src_line
    FROM rating_events
    WHERE userId IS NOT NULL AND movieId IS NOT NULL AND "timestamp" IS NOT NULL
"""


def clean_title_sql(expr: str) -> str:
    """DuckDB expression for the lookup key of a title expression."""
    no_years = f"regexp_replace({expr}, '\\([0-9]{{4}}\\)', '', 'g')"
    ws = WHITE_SPACE_CLASS_SQL
    return f"regexp_replace({no_years}, '^{ws}+|{ws}+$', '', 'g')"


def genre_list_sql(expr: str) -> str:
    """DuckDB expression: distinct stripped non-empty names in order of first appearance."""
    ws = WHITE_SPACE_CLASS_SQL
    pieces = f"list_transform(string_split({expr}, '|'), lambda x: regexp_replace(x, '^{ws}+|{ws}+$', '', 'g'))"
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN "
        f"list_filter(list_transform(list_zip({pieces}, range(1, len({pieces}) + 1)), "
        f"lambda p: CASE WHEN p[1] <> '' AND NOT list_contains(({pieces})[1:p[2] - 1], p[1]) THEN p[1] END), "
        f"lambda x: x IS NOT NULL) END"
    )
